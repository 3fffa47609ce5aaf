"""Batch equivalents of the streaming views: full changelogs, backfills and late data analysis."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.functions.times import utc_date
from tallyhall.operators import verdicts, volume
from tallyhall.sources.logs import VERDICT, verdict_logs
from tallyhall.sources.outputs import save, write_table
from tallyhall.sources.tables import read_outcomes, read_trades
from tallyhall.workspace import resolve_output_dir


def outcome_log_round_trip(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the outcomes to the accepted and rejected logs, and return the decoded union of both."""
    accepted_df, rejected_df = verdict_logs(read_outcomes(spark, tables))
    saved_logs = save(
        resolve_output_dir(spark, "outcome_log_round_trip", out),
        accepted=accepted_df,
        rejected=rejected_df,
    )
    records_df = saved_logs["accepted"].unionByName(saved_logs["rejected"])
    return VERDICT.decode(
        records_df.selectExpr("seq", "log_name", "key AS record_key", "ts", "value")
    )


def holder_request_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each holder's accepted and rejected requests."""
    return verdicts.holder_counts(read_outcomes(spark, tables))


def holder_counts_running(spark: SparkSession, tables: str) -> DataFrame:
    """Return running accepted and rejected counts per holder after each request."""
    return verdicts.running_holder_counts(
        read_outcomes(spark, tables).select("seq", "holder", "accepted")
    )


def holder_ratio_feed(
    spark: SparkSession, tables: str, holder: str | None = None
) -> DataFrame:
    """Return the acceptance ratio history for ``holder``, defaulting to the holder with the most requests."""
    outcomes_df = read_outcomes(spark, tables).select("seq", "holder", "accepted")
    target_holder = verdicts.busiest_holder(outcomes_df) if holder is None else holder
    return verdicts.ratio_updates(
        verdicts.running_holder_counts(
            outcomes_df.filter(col("holder") == target_holder)
        )
    )


def totals_running(spark: SparkSession, tables: str) -> DataFrame:
    """Return the running accepted or rejected count across all holders after each request."""
    return verdicts.running_totals(read_outcomes(spark, tables))


def rejection_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """For each rejected request, report whether a matching trade was later accepted and how long that took."""
    return verdicts.find_recoveries(read_outcomes(spark, tables))


def symbol_volume_running(spark: SparkSession, tables: str) -> DataFrame:
    """Return running volume totals per symbol after each trade."""
    return volume.running_symbol_volume(read_trades(spark, tables))


def window_volume_running(spark: SparkSession, tables: str) -> DataFrame:
    """Return running volume totals per 5-second window after each trade, excluding late arrivals."""
    return volume.running_window_volume(read_trades(spark, tables))


def late_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Return the trades that arrived after their 5-second window had closed."""
    late_trades_df = volume.with_lateness(read_trades(spark, tables)).filter(
        volume.is_late()
    )
    return late_trades_df.selectExpr(
        "seq",
        "symbol",
        "ts",
        "bigint(shares) AS shares",
        "window_end",
        "stream_time",
        "late_us",
    )


def grace_period_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Count the late trades the 5-second window view would drop for each candidate grace period."""
    return volume.late_drops_by_grace_period(read_trades(spark, tables))


def window_volume_backfill(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    date: datetime.date | None = None,
) -> DataFrame:
    """Recompute the 5-second windows, including late trades, and return all stored windows.

    The table is partitioned by UTC date. If ``date`` is set, only that day's trades are read and only
    that partition is overwritten.
    """
    path = f"{resolve_output_dir(spark, 'window_volume_backfill', out)}/windows"
    trades_df = read_trades(spark, tables)
    windows_df = volume.window_volume(trades_df).selectExpr(
        "*", f"{utc_date('window_start')} AS window_date"
    )
    if date is None:
        # Rebalance to write a few large files per date; otherwise every task would write to every date partition.
        write_table(windows_df.hint("rebalance", "window_date"), path, "window_date")
    else:
        next_date = date + datetime.timedelta(days=1)
        daily_trades_df = trades_df.filter(
            f"ts >= TIMESTAMP '{date} 00:00:00Z' AND ts < TIMESTAMP '{next_date} 00:00:00Z'"
        )
        write_table(volume.window_volume(daily_trades_df), f"{path}/window_date={date}")
    return spark.read.schema(windows_df.schema).parquet(path).drop("window_date")
