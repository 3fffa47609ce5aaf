"""File and directory utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _paths_from_statuses(spark: SparkSession, statuses) -> list[str]:
    """Return the paths in ``statuses``, fetched from the JVM in one call regardless of listing size."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark uses for ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def resolved_uri(spark: SparkSession, path: str) -> str:
    """Like ``qualified_uri``, but also resolve mount tables so that non-Spark readers can use the URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    missing_suffix = ""
    while not fs.exists(hadoop_path):
        hadoop_path, missing_suffix = (
            hadoop_path.getParent(),
            f"/{hadoop_path.getName()}{missing_suffix}",
        )
    return fs.resolvePath(hadoop_path).toUri().toASCIIString().rstrip("/") + quote(
        missing_suffix
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}")


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``path``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (
        child.rpartition("/")[2]
        for child in _paths_from_statuses(spark, fs.listStatus(hadoop_path))
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching the glob ``pattern``, which must contain a wildcard."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(_paths_from_statuses(spark, fs.globStatus(hadoop_path)))


def file_names(spark: SparkSession, path: str) -> DataFrame:
    """List the full path of each ``file`` at ``path`` without opening it. Unlike a scan, this includes empty files."""
    paths_rdd = spark._jsc.binaryFiles(path).keys()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd.rdd(), string_encoder).toDF(),
        spark,
    ).toDF("file")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of the file at ``path``, or the total size of all files under it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, failing if ``new_path`` already exists."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}")


def move_files(
    spark: SparkSession, path: str, names: Iterable[str], new_path: str
) -> None:
    """Move the files ``names`` from ``path`` to ``new_path``, creating the target directory if needed."""
    create(spark, new_path)
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    for name in names:
        if not fs.rename(source.suffix(f"/{name}"), target.suffix(f"/{name}")):
            raise OSError(f"Cannot move {path}/{name} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())


@contextmanager
def temporary(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it recursively on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    create(spark, path)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
