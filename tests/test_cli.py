"""Tests for running jobs from the CLI and resolving their output directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhall.cli import main
from tallyhall.jobs import JOBS
from tallyhall.sources import logs
from tallyhall.streaming import views
from tallyhall.workspace import resolve_output_dir, get_checkpoint_dir
from tests.support import (
    assert_same_rows,
    at,
    opening,
    outcome,
    request,
    collect_sorted_rows,
)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_writes_result(spark, tables, out):
    outcomes = [
        outcome(1, "bob"),
        outcome(2, "bob", accepted=False),
        *(outcome(seq) for seq in range(3, 9)),
    ]
    tables_dir = tables(trade_outcomes=outcomes)
    assert (
        main(
            [
                "holder_ratio_feed",
                "--tables",
                tables_dir,
                "--holder",
                "bob",
                "--out",
                out,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{out}/result")) == [
        (2, "bob", 1, 1, 0.5)
    ]


def test_live_processes_backlog_forwards_logs_and_runs_audits(spark, tables, out):
    tables_dir = tables(
        account_openings=[opening(1, "ann", 100)],
        request_log=[request(1, "ann", "AAA", "BUY", 1, 10)],
    )
    source_args = ["--tables", tables_dir, "--requests", f"{tables_dir}/request_log*"]
    sink_args = [
        "--sink-format",
        "parquet",
        "--sink-option",
        f"path={out}/copy",
        "--sink-topic",
        "accepted=cleared",
    ]
    assert main(["live", *source_args, *sink_args, "--out", out], spark) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{out}/audits/trade_count")) == [
        (1, 1, True)
    ]
    assert dict(
        collect_sorted_rows(spark.read.parquet(f"{out}/copy"), "topic", "key")
    ) == {
        "cleared": "ann",
        "snapshots": "ann",
        "accounts": "ann",
        "volume": "AAA",
        "window_volume": "AAA@1709562600000/1709562605000",
        "accepted_total": "validCount",
    }

    external_source_args = [
        "--log-format",
        "parquet",
        "--source-option",
        f"path={out}/copy",
        "--source-topic",
        "accepted=cleared",
    ]
    assert (
        main(
            [
                "live",
                "--tables",
                tables_dir,
                "--stage",
                "views",
                *external_source_args,
                "--out",
                f"{out}-elsewhere",
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        views.read_views(spark, f"{out}-elsewhere/views"),
        views.read_views(spark, f"{out}/views"),
    )


def test_partitioned_mode_tracks_event_time_per_partition(spark, tables, out):
    leading = request(0, "ann", "AAA", "BUY", 1, 10, ts=at(60))
    lagging = request(1, "bob", "AAA", "BUY", 2, 10)
    late = request(logs.MAX_TOPIC_PARTITIONS, "ann", "AAA", "BUY", 4, 10)
    tables_dir = tables(
        account_openings=[opening(1, "ann", 99), opening(2, "bob", 99)],
        request_log=[leading, lagging, late],
    )
    common_args = ["live", "--tables", tables_dir, "--out", out]
    assert (
        main(
            [
                *common_args,
                "--requests",
                f"{tables_dir}/request_log*",
                "--partitioned",
                "--stage",
                "settlement",
            ],
            spark,
        )
        == 0
    )
    assert main([*common_args, "--stage", "views", "--sink-format", "noop"], spark) == 0
    windows_df = views.read_window_view(spark, f"{out}/views/window")
    assert collect_sorted_rows(windows_df, "window_start", "share_volume") == [
        (at(0), 2),
        (at(60), 1),
    ]


def test_counter_mismatch_fails_end_to_end_job(spark, tables, monkeypatch):
    tables_dir = tables(
        account_openings=[opening(1, "ann", 100)],
        request_log=[request(1, "ann", "AAA", "BUY", 1, 10)],
    )
    # Inject an off-by-one error into the published counter.
    monkeypatch.setattr(
        logs,
        "counter_bytes",
        lambda count, encode=logs.counter_bytes: encode(f"{count} + 1"),
    )
    assert (
        main(
            [
                "brokerage_end_to_end_stream",
                "--tables",
                tables_dir,
                "--deliveries",
                "1",
            ],
            spark,
        )
        == 1
    )


def test_order_independent_streaming_job_reads_table_without_staging(
    spark, tables, out
):
    tables_dir = tables(trade_outcomes=[outcome(1), outcome(2)])
    assert (
        main(["request_totals_stream", "--tables", tables_dir, "--out", out], spark)
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{out}/result")) == [
        ("validCount", 2, "0000000000000002")
    ]
    assert not Path(out, "inbox").exists()


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (resolve_output_dir(spark, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
