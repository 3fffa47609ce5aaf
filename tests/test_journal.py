"""Tests for atomic batch commits and idempotent merges into stores."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhall.operators import accounts, quotes
from tallyhall.operators.ledger import get_latest_openings
from tallyhall.plans import catalog_sql, holdings_sql, settlement
from tallyhall.settings import KEYED_FILE_BYTES
from tallyhall.sources import folders, journal, keyed_files
from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.ranges import seq_ranges
from tallyhall.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    opening,
    request,
    collect_sorted_rows,
    run_sql,
)

NOTES = Table("notes", "name string")
STOCK = Table(
    "stock", "name string, amount bigint", keys=("name",), removed="amount = 0"
)
VERSIONED = Table(
    "versioned",
    "name string, amount bigint, seq bigint",
    ("name",),
    "seq",
    "amount = 0",
)


def stock(spark, name, amount, seq=0):
    return spark.sql(f"SELECT '{name}' AS name, {amount} AS amount, {seq} AS seq")


def test_failed_batch_preserves_committed_data(spark, out):
    Journal(spark, out).commit(
        {STOCK: stock(spark, "a", 1), NOTES: stock(spark, "first", 0)}
    )
    with pytest.raises(PySparkException):
        Journal(spark, out).commit(
            {
                STOCK: stock(spark, "a", "raise_error('lost')"),
                NOTES: stock(spark, "second", 0),
            }
        )
    assert collect_sorted_rows(Journal(spark, out).read(STOCK)) == [("a", 1)]
    assert collect_sorted_rows(Journal(spark, out).read(NOTES)) == [("first",)]

    Journal(spark, out).commit({STOCK: stock(spark, "a", 2)})
    assert collect_sorted_rows(Journal(spark, out).read(STOCK)) == [("a", 2)]


def test_compaction_bounds_files_read_and_preserves_tombstones(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_files, "MERGED_RUNS", 3)
    store = Journal(spark, out)
    for name, amount, seq in [
        ("a", 1, 1),
        ("b", 1, 2),
        ("a", 0, 9),
        ("c", 1, 4),
        ("b", 5, 5),
        ("a", 7, 3),
    ]:
        store.commit(
            {
                STOCK: stock(spark, name, amount),
                VERSIONED: stock(spark, name, amount, seq),
            }
        )
    assert collect_sorted_rows(store.read(STOCK)) == [("a", 7), ("b", 5), ("c", 1)]
    assert collect_sorted_rows(store.read(VERSIONED), "name", "amount") == [
        ("b", 5),
        ("c", 1),
    ]
    assert len(store.read(STOCK).inputFiles()) == 2
    assert store.changes(STOCK).count() == 6


def test_single_holder_upsert_affects_one_bucket_and_failed_batch_affects_none(
    spark, out, monkeypatch
):
    def make_amounts(count, amount):
        return spark.range(count).selectExpr(
            "string(id) AS holder", f"{amount} AS amount"
        )

    monkeypatch.setattr(journal, "COMPACT_AFTER", 2)
    table = Table(
        "amounts",
        "holder string, amount bigint",
        keys=("holder",),
        bucket="pmod(xxhash64(holder), 5)",
    )
    Journal(spark, out).commit({table: make_amounts(100, 1)})
    for amount in (2, 3, 4):
        Journal(spark, out).commit({table: make_amounts(1, amount)})
    with pytest.raises(PySparkException):
        Journal(spark, out).commit(
            {
                table: make_amounts(1, 9),
                NOTES: spark.sql("SELECT raise_error('lost') AS name"),
            }
        )

    holder_df = Journal(spark, out).read(
        table, among=make_amounts(1, 0).select("holder")
    )
    assert (
        collect_sorted_rows(holder_df) == [("0", 4)]
        and len(holder_df.inputFiles()) == 2
    )
    assert len({path.parent for path in Path(out).rglob("*.whole")}) == 1
    assert collect_sorted_rows(
        Journal(spark, out).read(table).groupBy("amount").count()
    ) == [(1, 99), (4, 1)]
    assert Journal(spark, out).changes(table).count() == 103


def test_small_batches_are_compacted_without_rewriting_base_files(
    spark, out, monkeypatch, setting
):
    monkeypatch.setattr(keyed_files, "MERGED_RUNS", 2)
    table = replace(STOCK, looked_up_by="name")
    store = Journal(spark, out)
    with setting(KEYED_FILE_BYTES.key, 64 * 1024):
        store.commit(
            {table: spark.range(30_000).selectExpr("string(id) AS name", "1 AS amount")}
        )
        base_files = set(store.read(table).inputFiles())
        for name, amount in [("7", 2), ("8", 0), ("7", 3), ("new", 4)]:
            store.commit({table: stock(spark, name, amount)})
    files = set(store.read(table).inputFiles())
    assert base_files < files and len(files - base_files) == 1
    lookup_df = spark.sql("SELECT explode(array('6', '7', '8', 'new', NULL)) AS name")
    assert collect_sorted_rows(store.read(table, among=lookup_df)) == [
        ("6", 1),
        ("7", 3),
        ("new", 4),
    ]
    assert store.read(table).count() == 30_000


def test_existing_journal_avoids_listing_batches_even_with_stale_pointer(
    spark, out, monkeypatch
):
    Journal(spark, out, label="first").commit(
        {STOCK: stock(spark, "a", 1), NOTES: stock(spark, "first", 0)}
    )
    with monkeypatch.context() as patch:
        patch.setattr(Journal, "_point_to", lambda *_: None)
        Journal(spark, out).commit({STOCK: stock(spark, "a", 2)})
    listed_paths, list_children = [], folders.children
    monkeypatch.setattr(
        folders,
        "children",
        lambda session, path: listed_paths.append(path) or list_children(session, path),
    )
    monkeypatch.setattr(
        folders, "matches", lambda *_: pytest.fail("searched the batches")
    )

    Journal(spark, out, label="third").commit({STOCK: stock(spark, "b", 3)})
    store = Journal(spark, out, label="first")
    assert (
        store.is_repeat
        and store.batches == range(3)
        and collect_sorted_rows(store.newest(NOTES)) == [("first",)]
    )
    assert collect_sorted_rows(store.read(STOCK)) == [("a", 2), ("b", 3)]
    assert f"{out}/batches" not in listed_paths


def test_failed_commit_does_not_mark_label_as_committed(spark, out):
    with pytest.raises(PySparkException):
        Journal(spark, out, label="mine").commit(
            {STOCK: stock(spark, "a", "raise_error('lost')")}
        )
    Journal(spark, out, label="other").commit({STOCK: stock(spark, "a", 1)})
    assert not Journal(spark, out, label="mine").is_repeat


def test_reopening_does_not_reset_active_account(spark, tables, out):
    openings = [opening(1, "ann", 100), opening(2, "idle", 5)]
    initial_dir = tables(
        account_openings=openings, request_log=[request(1, "ann", "AAA", "BUY", 1, 10)]
    )
    settlement.open_accounts(spark, initial_dir, out)
    settlement.settle_requests_incremental(spark, initial_dir, out, runs=1)
    assert collect_sorted_rows(
        settlement.open_accounts(spark, initial_dir, out), "holder", "cash"
    ) == [("ann", 90), ("idle", 5)]
    updated_dir = tables(
        account_openings=[
            *openings,
            opening(3, "ann", 1),
            opening(4, "idle", 6),
            opening(5, "new", 7),
        ]
    )
    assert collect_sorted_rows(
        settlement.open_accounts(spark, updated_dir, out), "cash"
    ) == [(6,), (7,), (90,)]


def test_snapshot_upserts_are_order_independent_and_idempotent(spark, datasets, out):
    tables_dir = datasets["awkward"]
    store = Journal(spark, out)
    accounts.initialize_account_store(
        store, get_latest_openings(read_table(spark, tables_dir, "account_openings"))
    )
    early_df, middle_df, late_df = seq_ranges(
        read_table(spark, tables_dir, "account_snapshots"), 3
    )
    for batch_df in (late_df, early_df, middle_df, early_df):
        accounts.upsert_snapshots(store, batch_df)
    columns = ("holder", "origin", "seq", "cash")
    expected = run_sql(holdings_sql.ACCOUNT_STORE_MERGE, tables_dir)
    assert collect_sorted_rows(
        store.read(accounts.REPORTED_ACCOUNTS), *columns
    ) == collect_sorted_rows(expected, *columns)


def test_price_history_merge_is_idempotent(spark, datasets, out):
    tables_dir = datasets["awkward"]
    history = Journal(spark, out)
    early_df, late_df = seq_ranges(read_table(spark, tables_dir, "quote_responses"), 2)
    for batch_df in (early_df, early_df.union(late_df), late_df):
        quotes.merge_price_history(history, batch_df)
    assert_same_rows(
        quotes.read_price_history(history),
        run_sql(catalog_sql.PRICE_HISTORY_INTERVALS, tables_dir),
    )
