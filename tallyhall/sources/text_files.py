"""Readers for text files supplied by users and external systems.

Each reader returns the columns of the corresponding input table. Lines may end in LF or CRLF and are
read verbatim, with no header handling, splitting or trimming. A path can be a file, directory or glob.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.relational.timeline import Timeline, total
from tallyhall.sources import folders
from tallyhall.workspace import materialize

_ROW_ID = "monotonically_increasing_id()"


def _file_ids(df: DataFrame) -> DataFrame:
    """Assign each distinct ``file`` a sequential ``file_id`` in name order, starting at 1."""
    files = materialize(
        df.select("file")
        .distinct()
        .orderBy("file")
        .selectExpr("*", f"{_ROW_ID} AS rank")
    )
    numbered = Timeline.of(files, [], ["rank"]).running(files, file_id=total("1L"))
    return numbered.drop("rank")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``file_id``, ``file`` and ``line_text``, numbering lines from 1 across all files.

    Spark does not preserve line order across splits, so the order is rebuilt from the file, the split
    offset and the line's position within its task. Empty files produce no rows and get no ``file_id``.
    """
    raw_lines = spark.read.text(path).selectExpr(
        "value AS line_text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        f"{_ROW_ID} AS place",
    )
    lines = materialize(raw_lines)
    lines = lines.join(prepare_lookup_table(_file_ids(lines)), "file")
    numbered = Timeline.of(lines, [], ["file_id", "split", "place"]).running(
        lines, line_id=total("1")
    )
    return numbered.select("line_id", "file_id", "file", "line_text")


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read ``opening_id`` and ``holder`` from files with one name per line. Add a ``deposit`` to open accounts."""
    return read_lines(spark, path).selectExpr(
        "line_id AS opening_id", "line_text AS holder"
    )


def read_watchlists(spark: SparkSession, path: str) -> DataFrame:
    """Read watchlists stored as one file per list, with one symbol per line."""
    return read_lines(spark, path).selectExpr(
        "line_id", "file_id AS list_id", "line_text"
    )


def read_screen_list(spark: SparkSession, path: str) -> DataFrame:
    """Read stock screen lines from comma-separated files whose first field is a symbol."""
    return read_lines(spark, path).select("line_id", "line_text")


def read_dumps(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Read dump lines from ``dump_dir/RUN_ID/KIND.txt``, where ``KIND`` is accounts, volume or counter."""
    return read_lines(spark, f"{dump_dir}/*/*.txt").selectExpr(
        "line_id",
        "bigint(split_part(file, '/', -2)) AS run_id",
        "split_part(split_part(file, '/', -1), '.', 1) AS dump_kind",
        "line_text",
    )


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``file``, including empty files, with the full text as ``body``.

    The catalog name is taken from the file's parent directory.
    """
    contents = spark.read.text(path, wholetext=True).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file",
        "_metadata.file_modification_time AS written_at",
        "value",
    )
    files = _file_ids(
        folders.file_names(spark, path).union(contents.select("file"))
    ).join(contents, "file", "left")
    catalog_name_expr = "split_part(file, '/', -2) AS catalog_name"
    return files.selectExpr(
        "file_id",
        catalog_name_expr,
        "written_at",
        "coalesce(value, '') AS body",
        "file",
    )
