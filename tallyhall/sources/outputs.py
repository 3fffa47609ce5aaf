"""Helpers for writing a job's result tables to its output folder."""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhall.sources import folders

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark ``action`` on all ``items`` concurrently, in the caller's job group."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to, whose contents end up at ``path`` when the block succeeds.

    Existing output stays in place until then, so a failed job leaves it intact and a job can read the
    output it replaces. The old output is then archived, never deleted; see ``list_archived_versions``.
    """
    if not folders.exists(spark, path):
        yield path
        return
    archive = _archive_path(path)
    with folders.temporary(spark, archive) as temp_dir:
        yield f"{temp_dir}/new"
        latest = max(
            (
                int(posixpath.basename(version))
                for version in list_archived_versions(spark, path)
            ),
            default=0,
        )
        backup_path = f"{archive}/{latest + 1:06d}"
        folders.rename(spark, path, backup_path)
        try:
            folders.rename(spark, f"{temp_dir}/new", path)
        except BaseException:
            folders.rename(spark, backup_path, path)
            raise
    spark.catalog.refreshByPath(path)


def list_archived_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of the archived versions of ``path``, oldest first. Any of them can be safely deleted."""
    archive = _archive_path(path)
    return [
        f"{archive}/{name}"
        for name in folders.children(spark, archive)
        if name.isdigit()
    ]


def _archive_path(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_replaced", name)


def write_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``rows`` as a Parquet table at ``path`` and return a DataFrame that reads it back."""
    with replacing(rows.sparkSession, path) as target:
        rows.write.partitionBy(*partition_columns).parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save(out: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to ``out/NAME`` and return DataFrames that read them back, keyed by name.

    A rerun replaces these tables and nothing else in ``out``.
    """
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda name: write_table(tables[name], f"{out}/{name}"), tables
            ),
        )
    )
