"""Tests for account lookups and upserts by holder that leave the rest of the store untouched."""

from pathlib import Path

import pytest

from tallyhall.operators.account_store import AccountStore
from tallyhall.plans import holdings, holdings_sql
from tallyhall.settings import KEYED_FILE_BYTES
from tallyhall.sources import keyed_files
from tallyhall.sources.journal import Journal
from tests.support import (
    assert_same_rows,
    at,
    opening,
    outcome,
    position,
    collect_sorted_rows,
    count_scanned_rows,
    run_sql,
    snapshot,
)


def deposits(spark, count):
    return spark.range(count).selectExpr("md5(string(id)) AS holder", "id AS deposit")


def test_get_and_put_single_account(spark, out):
    name = "O'Hara, \\ Zoë"
    store = AccountStore(spark, out)
    store.open(spark.createDataFrame([(name, 5), ("", 7)], ["holder", "deposit"]))
    assert store.get(name.lower()) is None and store.get(name)[1:] == (
        "opening",
        -1,
        5,
        5,
        0,
        [],
    )
    assert store.put(snapshot(-3, name, cash=1, positions=[position("AAA", 2), None]))
    assert not store.put(snapshot(-3, name, cash=2)) and store.put(snapshot(1, "new"))
    account = AccountStore(spark, out).get(name)
    assert (
        account.seq,
        account.cash,
        account.positions[0].shares,
        account.positions[1],
    ) == (-3, 1, 2, None)
    assert store.get("").cash == 7


@pytest.mark.parametrize("accounts", [20_000, 200_000])
def test_rows_scanned_and_bytes_written_are_bounded_by_batch_size(
    spark, out, setting, accounts
):
    store = AccountStore(spark, out)
    lookup_df = deposits(spark, 12)
    with setting(KEYED_FILE_BYTES.key, 256 * 1024):
        store.open(deposits(spark, accounts))
        assert store.put(snapshot(1, lookup_df.first().holder, cash=99))
    result_df = store.fetch(lookup_df)
    assert collect_sorted_rows(result_df, "cash") == [
        (cash,) for cash in (*range(1, 12), 99)
    ]
    assert (
        count_scanned_rows(result_df) <= 12 * keyed_files.GROUP_ROWS + 1
        and len(result_df.inputFiles()) <= 12 + 1
    )
    assert (
        count_scanned_rows(
            store.fetch(spark.range(100).selectExpr("md5(string(~id)) AS holder"))
        )
        <= 1024
    )
    assert (
        sum(
            file.stat().st_size
            for file in Path(out, "batches", "0000000001").rglob("*.parquet")
        )
        < 10_000
    )


def test_bulk_fetch_reads_at_most_twice_the_store_size(spark, out):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    store = AccountStore(spark, out)
    store.open(deposits(spark, 200_000))
    result_df = store.fetch(deposits(spark, 50_000))
    bytes_before = get_bytes_read()
    assert collect_sorted_rows(result_df, "cash") == [(cash,) for cash in range(50_000)]
    assert get_bytes_read() - bytes_before <= 2 * sum(
        file.stat().st_size for file in Path(out).rglob("slot=*/*.parquet")
    )


def test_prunes_files_when_keys_exceed_pushdown_limit(spark, out, setting, monkeypatch):
    monkeypatch.setattr(keyed_files, "MOST_PUSHED_KEYS", 2)
    store = AccountStore(spark, out)
    with setting(KEYED_FILE_BYTES.key, 128):
        store.open(deposits(spark, 20))
    result_df = store.fetch(deposits(spark, 25).filter("deposit >= 17"))
    assert (
        collect_sorted_rows(result_df, "cash") == [(17,), (18,), (19,)]
        and len(result_df.inputFiles()) <= 8
    )


def test_lookup_uses_highest_seq_snapshot_before_request_time(spark, tables):
    positions = [
        position("AAA", 2),
        position("AAA", None),
        position("BBB", 9),
        None,
        position("AAA", 3),
    ]
    snapshots = [
        snapshot(5, cash=50, positions=positions, ts=at(10)),
        snapshot(4, cash=40, ts=at(20)),
    ]
    snapshots += [snapshots[0], snapshot(6, "new", cash=60, ts=at(15))]
    lookups = [
        ("ann", 10),
        ("ann", 11),
        ("ann", 30),
        ("new", 15),
        ("new", 16),
        ("ANN", 30),
    ]
    requests = [
        outcome(seq, name, ts=at(second), accepted=seq > 1)
        for seq, (name, second) in enumerate(lookups)
    ]
    openings = [opening(1, "ann", 1), opening(2, "ann", 2)]
    tables_dir = tables(
        account_openings=openings, account_snapshots=snapshots, trade_outcomes=requests
    )
    result_df = holdings.account_lookup_by_key(spark, tables_dir, batches=4)
    assert collect_sorted_rows(
        result_df, "seq", "account_seq", "cash", "position_count", "position_shares"
    ) == [
        (0, -1, 2, 0, 0),
        (1, 5, 50, 5, 5),
        (2, 5, 50, 5, 5),
        (3, None, None, None, None),
        (4, 6, 60, 0, 0),
        (5, None, None, None, None),
    ]


def test_interrupted_replay_leaves_store_usable_and_resumes(
    spark, datasets, out, monkeypatch
):
    def fail_third_commit(journal, changes, commit=Journal.commit):
        if len(journal.batches) == 2:
            changes = {
                table: df.filter("raise_error('made up for the test')")
                for table, df in changes.items()
            }
        commit(journal, changes)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(Journal, "commit", fail_third_commit)
        holdings.account_lookup_by_key(spark, datasets["small"], out)
    assert AccountStore(spark, out).journal.batches == range(2)
    for _ in range(2):
        result_df = holdings.account_lookup_by_key(spark, datasets["small"], out)
        assert_same_rows(
            result_df, run_sql(holdings_sql.ACCOUNT_LOOKUP_BY_KEY, datasets["small"])
        )
    assert AccountStore(spark, out).journal.batches == range(4)


def test_late_arriving_snapshot_restarts_replay(spark, tables, out):
    for snapshots, cash in (([], 1), ([snapshot(1, cash=9)], 9)):
        logs = {
            "account_snapshots": snapshots,
            "trade_outcomes": [outcome(1, ts=at(5))],
        }
        tables_dir = tables(account_openings=[opening(1, "ann", 1)], **logs)
        assert collect_sorted_rows(
            holdings.account_lookup_by_key(spark, tables_dir, out, batches=1), "cash"
        ) == [(cash,)]
