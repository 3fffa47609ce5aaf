"""Tests for predicate pushdown in bulk key lookups."""

from tallyhall.sources.keyed_files import RunInfo, narrow


def test_large_key_sets_are_pushed_down_only_when_data_can_be_skipped(spark):
    lookup_df = spark.range(3000).selectExpr("string(id) AS holder")
    paths, predicate = narrow(
        {"store": RunInfo(0, "accounts", 2**20, slots=2)}, "holder", lookup_df
    )
    assert sorted(paths) == ["store/slot=0", "store/slot=1"] and predicate == "true"
    _, predicate = narrow(
        {"store": RunInfo(0, "accounts", 2**30, slots=256)}, "holder", lookup_df
    )
    assert predicate.count("X'") == 3000
