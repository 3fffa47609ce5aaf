"""Test that reruns replace outputs only after the new write completes, and archive the previous version."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhall.sources import folders
from tallyhall.sources.outputs import list_archived_versions, save, write_table
from tests.support import collect_sorted_rows


def test_failed_rerun_preserves_previous_table(spark, out):
    save(out, numbers=spark.range(2))
    failing_df = spark.range(5).selectExpr(
        "IF(id < 4, id, raise_error('made up for the test')) AS id"
    )
    with pytest.raises(PySparkException, match="made up for the test"):
        save(out, numbers=failing_df)
    assert collect_sorted_rows(spark.read.parquet(f"{out}/numbers")) == [(0,), (1,)]
    assert list_archived_versions(spark, f"{out}/numbers") == []


def test_failed_rename_rolls_back_to_previous_table(spark, out, monkeypatch):
    def failing_rename(session, path, new_path, original_rename=folders.rename):
        if path.endswith("/new"):
            raise OSError("made up for the test")
        original_rename(session, path, new_path)

    save(out, numbers=spark.range(2))
    monkeypatch.setattr(folders, "rename", failing_rename)
    with pytest.raises(OSError, match="made up for the test"):
        save(out, numbers=spark.range(5))
    assert collect_sorted_rows(spark.read.parquet(f"{out}/numbers")) == [(0,), (1,)]


def test_query_can_overwrite_its_source_table(spark, out):
    numbers_df = write_table(spark.range(1), f"{out}/numbers")
    for _ in range(2):
        numbers_df = write_table(
            numbers_df.selectExpr("id + 1 AS id"), f"{out}/numbers/"
        )
    assert collect_sorted_rows(numbers_df) == [(2,)]
    archived_versions = list_archived_versions(spark, f"{out}/numbers")
    assert [
        collect_sorted_rows(spark.read.parquet(version))
        for version in archived_versions
    ] == [[(0,)], [(1,)]]


def test_overwrite_refreshes_cached_table(spark, out):
    cached_df = write_table(spark.range(1), f"{out}/numbers").cache()
    assert cached_df.count() == 1
    assert collect_sorted_rows(write_table(spark.range(7, 9), f"{out}/numbers")) == [
        (7,),
        (8,),
    ]
    cached_df.unpersist()


def test_overwrite_removes_stale_partitions_and_archives_unmanaged_files(spark, out):
    write_table(spark.range(2).selectExpr("id", "id AS day"), f"{out}/days", "day")
    Path(out, "days", "notes.txt").write_text("mine")
    assert collect_sorted_rows(
        write_table(spark.range(1).selectExpr("id", "9L AS day"), f"{out}/days", "day")
    ) == [(0, 9)]
    (archived_version,) = list_archived_versions(spark, f"{out}/days")
    assert Path(archived_version, "notes.txt").read_text() == "mine"


def test_partition_overwrite_hides_previous_version_from_readers(spark, out):
    write_table(spark.range(2).selectExpr("id", "id AS day"), f"{out}/days", "day")
    write_table(spark.range(5, 6), f"{out}/days/day=1")
    assert collect_sorted_rows(spark.read.parquet(f"{out}/days")) == [(0, 0), (5, 1)]
