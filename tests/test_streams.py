"""Streaming jobs across micro-batches, restarts, repeated batches, wiped state and late input."""

import json
from functools import partial
from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyhall.operators.catalogs import get_current_catalog
from tallyhall.settings import REPLAY_BYTES_PER_CORE
from tallyhall.sources import logs
from tallyhall.sources.journal import Journal
from tallyhall.sources.outputs import run_concurrently
from tallyhall.sources.tables import stream_table
from tallyhall.streaming import (
    alerts,
    alerts_sql,
    application,
    catalog,
    catalog_sql,
    views,
    views_sql,
    windows,
    windows_sql,
)
from tallyhall.streaming.runner import replay, wait_for
from tests.awkward import generate_edge_case_rows
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    money,
    opening,
    outcome,
    quote,
    record,
    request,
    collect_sorted_rows,
    run_sql,
    snapshot,
    write_tables,
)


class Inbox:
    """A folder of one input table to which a test adds files."""

    def __init__(self, spark, folder: Path, name: str):
        self.folder, self.name = folder / name, name
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), name)

    def add(self, *rows: dict) -> None:
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.name, list(rows)), self.folder / f"_{name}")
        (self.folder / f"_{name}").rename(self.folder / name)


@pytest.fixture(autouse=True)
def few_state_partitions(setting):
    with setting("spark.sql.shuffle.partitions", 2):
        yield


@pytest.fixture
def inbox(spark, tmp_path):
    return partial(Inbox, spark, tmp_path)


def run_incremental_batches(
    source: Inbox, start, out: str, *deliveries: list[dict]
) -> None:
    """Deliver each list of rows, starting the job anew for each."""
    for rows in deliveries:
        source.add(*rows)
        wait_for(start(source.stream, out=out))


def crash_after_commit(monkeypatch, run) -> None:
    """Fail between a batch's commit and Spark's record of it, so that Spark repeats the batch."""
    commit = Journal.commit

    def commit_and_crash(journal, changes):
        commit(journal, changes)
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "commit", commit_and_crash)
        run()


def test_an_aggregate_counts_a_repeated_batch_once(spark, inbox, out, monkeypatch):
    outcomes = inbox("trade_outcomes")
    crash_after_commit(
        monkeypatch,
        lambda: run_incremental_batches(
            outcomes, views.start_totals_view, out, [outcome(1), outcome(2)]
        ),
    )
    run_incremental_batches(
        outcomes, views.start_totals_view, out, [outcome(seq) for seq in range(3, 259)]
    )
    published = Journal(spark, out).changes(views.COUNTER_LOGS["validCount"])
    assert collect_sorted_rows(published, "key", "value") == [
        ("validCount", count.to_bytes(8, "big")) for count in (2, 258)
    ]
    assert collect_sorted_rows(
        views.read_totals_view(spark, out), "label", "total"
    ) == [("validCount", 258)]


def test_views_are_rebuilt_from_the_logs_when_their_state_is_gone(
    spark, datasets, tmp_path
):
    folder = datasets["awkward"]
    views.trade_views_stream(spark, folder, str(tmp_path / "before"), deliveries=3)
    wiped = copytree(
        tmp_path / "before", tmp_path / "wiped", ignore=ignore_patterns("state")
    )
    rebuilt = views.trade_views_stream(spark, folder, str(wiped), deliveries=3)
    assert_same_rows(rebuilt, run_sql(views_sql.TRADE_VIEWS_STREAM, folder))
    assert_same_rows(
        views.read_ratio_view(spark, f"{wiped}/ratio"),
        run_sql(views_sql.ACCEPTANCE_RATIO_STREAM, folder),
    )


def test_replaying_a_log_that_has_grown_adds_only_its_new_rows(spark, tables, out):
    for length in (3, 5):
        totals = views.request_totals_stream(
            spark, tables(trade_outcomes=[*map(outcome, range(length))]), out
        )
        assert collect_sorted_rows(totals, "total") == [(length,)]


def test_a_long_log_is_replayed_in_more_batches(spark, tables, out, setting):
    folder = tables(trade_outcomes=[outcome(2**power) for power in range(40)])
    size = Path(folder, "trade_outcomes.parquet").stat().st_size
    with setting(
        REPLAY_BYTES_PER_CORE.key,
        size // (4 * spark.sparkContext.defaultParallelism) + 1,
    ):
        replay(
            spark,
            folder,
            ["trade_outcomes"],
            views.start_totals_view,
            out,
            deliveries=2,
        )
    published = collect_sorted_rows(
        Journal(spark, out).changes(views.COUNTER_LOGS["validCount"]), "value"
    )
    assert [int.from_bytes(value) for (value,) in published] == [10, 20, 30, 40]


def test_order_free_jobs_stream_in_place_and_a_rerun_counts_new_files_of_lower_seqs(
    spark, tmp_path, setting
):
    def add_files(later: bool):
        for name, log in logs.items():
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            part = [row for row in log if (row["seq"] % 3 == 0) == later]
            pq.write_table(
                arrow_table(name, part), folder / f"{name}.parquet" / f"{later}.parquet"
            )

    def run(job):
        return job(spark, str(folder), str(tmp_path / job.__name__)).toArrow()

    rows = generate_edge_case_rows(seed=1)
    folder = tmp_path / "tables"
    logs = {
        name: rows[name]
        for name in ("trade_outcomes", "account_snapshots", "quote_responses")
    }
    copytree(
        write_tables(tmp_path / "whole", **rows),
        folder,
        ignore=ignore_patterns(*(f"{name}*" for name in logs)),
    )
    jobs = {
        views.latest_accounts_stream: views_sql.LATEST_ACCOUNTS_STREAM,
        views.symbol_volume_stream: views_sql.SYMBOL_VOLUME_STREAM,
        views.request_totals_stream: views_sql.REQUEST_TOTALS_STREAM,
        windows.sliding_volume_stream: windows_sql.SLIDING_VOLUME_STREAM,
        windows.holder_sessions_stream: windows_sql.HOLDER_SESSIONS_STREAM,
        alerts.unsettled_trades_stream: alerts_sql.UNSETTLED_TRADES_STREAM,
        catalog.catalog_price_upsert_stream: catalog_sql.CATALOG_PRICE_UPSERT_STREAM,
    }
    for later in (False, True):
        add_files(later)
        results = run_concurrently(spark, run, jobs)
    for result, statement in zip(results, jobs.values()):
        assert_same_rows(result, run_sql(statement, str(folder)))
    assert not list(tmp_path.glob("*/inbox")) and len(
        list(tmp_path.glob("*/state/*/commits/1"))
    ) == len(jobs)


@pytest.mark.parametrize(
    "job", [views.symbol_volume_stream, views.window_volume_stream]
)
def test_a_rerun_counts_a_row_that_was_inserted_into_the_log(spark, tmp_path, out, job):
    trades = [
        outcome(10, shares=1),
        outcome(20, shares=2),
        outcome(15, shares=100),
        outcome(30, shares=4),
    ]
    for length, shares in ((2, 3), (4, 107)):
        folder = write_tables(tmp_path / "tables", trade_outcomes=trades[:length])
        assert collect_sorted_rows(job(spark, folder, out), "share_volume") == [
            (shares,)
        ]


def test_state_stays_off_the_heap_in_a_plain_session(plain_session, tmp_path, out):
    outcomes = Inbox(plain_session, tmp_path, "trade_outcomes")
    outcomes.add(outcome(1))
    wait_for(query := windows.start_sliding_volume(outcomes.stream, out=out))
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics


def test_the_whole_brokerage_runs_live_and_passes_its_audits(spark, frame, inbox, out):
    log = inbox("request_log")
    openings = frame("account_openings", [opening(1, "ann", 100)])
    queries = application.start_brokerage(
        log.stream, openings=openings, out=out, every="200 milliseconds"
    )
    try:
        for seq, (side, shares) in enumerate([("BUY", 2), ("SELL", 3)]):
            log.add(request(seq, "ann", "AAA", side, shares, 10))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    audits = application.audit_views(spark, out)
    assert collect_sorted_rows(audits["accounts"]) == [
        ("ann", 1, 1, 100, 100, 0, 0.5, True, True)
    ]
    assert collect_sorted_rows(audits["trade_count"]) == [(1, 1, True)]
    [(key, value)] = collect_sorted_rows(
        Journal(spark, f"{out}/views/volume").read(views.VOLUME_LOG), "key", "value"
    )
    totals = {
        "stock": "AAA",
        "shareVolume": 2,
        "value": 20,
        "avgPrice": 10,
        "purchases": 1,
        "sales": 0,
    }
    assert (key, json.loads(value)) == ("AAA", totals)


@pytest.mark.parametrize(("grace", "first_window"), [(0, 3), (2, 4)])
def test_a_closed_window_stays_closed_after_a_restart(
    spark, inbox, out, grace, first_window
):
    seconds = [
        ("A", 1),
        ("A", 4.999),
        ("A", 2),
        ("B", 5),
        ("A", 3),
        ("A", 9),
        ("A", 6),
        ("A", 4),
    ]
    trades = [
        outcome(seq, symbol=symbol, ts=at(second))
        for seq, (symbol, second) in enumerate(seconds)
    ]
    rejected = outcome(-1, ts=at(60), accepted=False)
    start = partial(views.start_window_view, grace=grace)
    run_incremental_batches(
        inbox("trade_outcomes"),
        start,
        out,
        [rejected, *trades[:4]],
        trades[4:5],
        trades[5:],
    )
    found = collect_sorted_rows(
        views.read_window_view(spark, out), "symbol", "window_start", "trades"
    )
    assert found == [("A", at(0), first_window), ("A", at(5), 2), ("B", at(5), 1)]


def test_an_hour_of_the_window_view_is_read_from_that_hours_files(spark, inbox, out):
    trades = [outcome(seq, ts=at(1200 * (seq // 2))) for seq in range(20)]
    run_incremental_batches(
        inbox("trade_outcomes"), views.start_window_view, out, trades[:7], trades[7:]
    )
    hour = views.read_window_view(spark, out, during=(at(1800), at(5400)))
    assert collect_sorted_rows(hour, "window_start", "trades") == [
        (at(2400), 2),
        (at(3600), 2),
        (at(4800), 2),
    ]
    closed = {
        Path(file).parts[-3] for file in hour.inputFiles() if "open_windows" not in file
    }
    assert closed == {f"bucket={int(at(1800).timestamp()) // 3600}"}

    view = views.read_window_view(spark, out)
    updates = (
        Journal(spark, out)
        .read(views.WINDOW_LOG)
        .select("seq", "window_start", "window_end", "value")
    )
    assert_same_rows(view, logs.WINDOW.decode(updates))
    assert Journal(spark, out).changes(views.FINAL_WINDOWS).count() == view.count() - 1


@pytest.mark.parametrize(("lateness", "counted"), [(None, 2), ("1 hour", 1)])
def test_sliding_windows_drop_late_trades_only_if_asked_to(
    spark, inbox, out, lateness, counted
):
    start = partial(windows.start_sliding_volume, lateness=lateness)
    run_incremental_batches(
        inbox("trade_outcomes"),
        start,
        out,
        [outcome(1), outcome(2, ts=at(days=1))],
        [outcome(3)],
    )
    trades = dict(
        collect_sorted_rows(
            Journal(spark, out).read(windows.SLIDING_VOLUME), "window_start", "trades"
        )
    )
    assert [trades[at(-back)] for back in (0, 15, 30, 45)] == [counted] * 4


def test_a_price_jump_across_a_restart_is_raised_once(spark, inbox, out):
    deliveries = [
        [outcome(1, price=100)],
        [outcome(2, price=105), outcome(3, price=120)],
        [outcome(4, price=121)],
    ]
    run_incremental_batches(
        inbox("trade_outcomes"),
        alerts.start_price_jumps,
        out,
        *deliveries,
        [outcome(5, price=100)],
    )
    assert collect_sorted_rows(
        Journal(spark, out).read(alerts.JUMP_LOG), "seq", "key"
    ) == [(3, "AAA"), (5, "AAA")]


def test_an_older_snapshot_never_replaces_a_newer_one(spark, inbox, out):
    run_incremental_batches(
        inbox("account_snapshots"),
        views.start_accounts_view,
        out,
        [snapshot(5, value=50)],
        [snapshot(2, value=20)],
    )
    assert collect_sorted_rows(
        views.read_accounts_view(spark, out), "seq", "account_value", "first_value"
    ) == [(5, 50, 20)]


def test_a_late_request_joins_two_sessions(spark, inbox, out):
    outcomes = inbox("trade_outcomes")
    apart = [outcome(1, ts=at(0)), outcome(2, ts=at(3600)), outcome(3, ts=at(5401))]
    run_incremental_batches(outcomes, windows.start_sessions, out, apart)
    assert Journal(spark, out).read(windows.SESSIONS).count() == 3
    run_incremental_batches(
        outcomes,
        windows.start_sessions,
        out,
        [outcome(4, ts=at(1800)), outcome(5, ts=at(-5), accepted=False)],
    )
    sessions = collect_sorted_rows(
        Journal(spark, out).read(windows.SESSIONS),
        "first_ts",
        "last_ts",
        "accepted",
        "rejected",
    )
    assert sessions == [(at(-5), at(3600), 3, 1), (at(5401), at(5401), 1, 0)]


def test_either_side_of_a_confirmation_may_come_late(spark, inbox, out):
    outcomes = inbox("trade_outcomes")
    snapshots = inbox("account_snapshots")

    def unconfirmed():
        wait_for(
            alerts.start_unconfirmed_trades(outcomes.stream, snapshots.stream, out=out)
        )
        return [
            seq
            for (seq,) in collect_sorted_rows(
                Journal(spark, out).read(alerts.UNCONFIRMED), "seq"
            )
        ]

    outcomes.add(outcome(1, ts=at(0)), outcome(2, "bob", ts=at(0)))
    snapshots.add(snapshot(1, ts=at(105)))
    assert unconfirmed() == [1, 2]
    snapshots.add(snapshot(2, ts=at(5)), snapshot(3, "bob", ts=at(5.000001)))
    assert unconfirmed() == [2]
    outcomes.add(outcome(3, ts=at(100)), outcome(4, ts=at(99.999999)))
    assert unconfirmed() == [2, 4]


def test_a_streak_is_published_at_three_and_updated_until_it_ends(spark, inbox, out):
    rejections = [outcome(seq, accepted=False) for seq in range(4)]
    deliveries = (
        rejections[:2],
        rejections[2:3],
        [rejections[3], outcome(4), outcome(5, accepted=False)],
    )
    run_incremental_batches(
        inbox("trade_outcomes"), alerts.start_rejection_streaks, out, *deliveries
    )
    assert collect_sorted_rows(
        Journal(spark, out).changes(alerts.STREAKS), "rejections", "ended"
    ) == [(3, False), (4, True)]
    assert collect_sorted_rows(Journal(spark, out).read(alerts.STREAKS)) == [
        (0, "ann", 3, 4, 4, True)
    ]


def test_the_highest_seq_response_decides_whenever_it_arrives(spark, frame, inbox, out):
    entries = [
        {"entry_id": number, "symbol": symbol, "price": money(1)}
        for number, symbol in enumerate("ABC")
    ]
    start = partial(
        catalog.start_price_updates,
        catalog=get_current_catalog(frame("instruments", entries)),
    )
    first = [
        quote(5, "A", {"code": 400}),
        quote(6, "B", {"code": 400}),
        quote(7, "C", None, status=429),
    ]
    second = [
        quote(4, "A", {"price": 2}),
        quote(8, "B", {"price": 3}),
        quote(9, "NEW", {"price": 4}),
    ]
    run_incremental_batches(inbox("quote_responses"), start, out, first, second)
    store = Journal(spark, out)
    assert collect_sorted_rows(
        store.read(catalog.PRICED_CATALOG), "symbol", "price", "quote_seq"
    ) == [("B", 3, 8), ("C", 1, None)]
    assert collect_sorted_rows(store.read(catalog.UNDECIDED), "seq", "action") == [
        (7, "retry")
    ]


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_final_windows_come_once_and_within_their_bounds(spark, datasets, dataset):
    columns = ("symbol", "window_start", "trades", "share_volume")
    rows = collect_sorted_rows(
        windows.closed_windows_stream(spark, datasets[dataset], deliveries=3), *columns
    )
    emitted = {row[:2]: row[2:] for row in rows}
    assert rows and len(emitted) == len(rows)
    for bounds in run_sql(
        windows_sql.CLOSED_WINDOW_BOUNDS, datasets[dataset]
    ).to_pylist():
        trades, shares = emitted.pop((bounds["symbol"], bounds["window_start"]), (0, 0))
        if bounds["closed_for_us"] < 0:
            assert trades == 0
        elif trades or bounds["closed_for_us"] >= 1000:
            assert bounds["least_trades"] <= trades <= bounds["most_trades"]
            assert bounds["least_shares"] <= shares <= bounds["most_shares"]
    assert not emitted


def test_final_windows_do_not_depend_on_the_batches(spark, datasets):
    def replayed(deliveries):
        return windows.closed_windows_stream(
            spark, datasets["medium"], deliveries=deliveries
        )

    assert_same_rows(*run_concurrently(spark, replayed, (2, 8)))
