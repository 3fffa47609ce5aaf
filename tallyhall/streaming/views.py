"""The six live views: accounts, symbol volume, 5-second volume, two totals, and acceptance ratio.

Order-independent views are streaming aggregations. The window and ratio views depend on
record-level ordering, which watermarks cannot express, so they run batch operators on each
micro-batch. The window view builds on the few open windows; the ratio view works backward from
per-holder counts in Spark's state store. Both require input in seq order.

The ``read_*`` functions return a view's current rows from its published updates.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.expressions import (
    MONEY,
    WIDE_MONEY,
    money_sum,
    aggregate_by,
    union_by_name,
)
from tallyhall.functions.times import (
    HOUR,
    MICROS,
    epoch_micros,
    period_index,
    add_seconds,
)
from tallyhall.operators import verdicts, volume
from tallyhall.operators.accounts import HOLDINGS_VALUE
from tallyhall.relational.latest import latest_per_key
from tallyhall.sources import logs
from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.logs import LOG_SCHEMA, to_log_records
from tallyhall.streaming.runner import (
    run_incremental,
    replay,
    rereading,
    start_all,
    start_foreach_batch,
)
from tallyhall.workspace import cached, resolve_output_dir

# ``first_value`` is the account's value in its first snapshot, which the deposit audit needs.
LATEST_ACCOUNTS = Table(
    "accounts",
    f"holder string, seq bigint, ts timestamp, cash {WIDE_MONEY}, account_value {WIDE_MONEY}, "
    f"account_gain {WIDE_MONEY}, positions array<struct<symbol string, company_name string, instrument_type string, "
    f"price {MONEY}, shares bigint, cost_basis {MONEY}, gain {WIDE_MONEY}, position_value {WIDE_MONEY}>>, "
    f"first_value {WIDE_MONEY}",
    keys=("holder",),
)
VOLUME_LOG = Table("volume", LOG_SCHEMA, keys=("key",))
WINDOW_LOG = Table(
    "window_volume",
    f"{LOG_SCHEMA}, window_start timestamp, window_end timestamp",
    keys=("key", "window_start"),
    compacted=False,
)
COUNTER_LOGS = {
    label: Table(
        name,
        "seq bigint, ts timestamp, log_name string, key string, value binary",
        keys=("key",),
    )
    for label, name in (
        (verdicts.ACCEPTED_LABEL, "accepted_total"),
        (verdicts.REJECTED_LABEL, "rejected_total"),
    )
}
RATIO_LOG = Table("ratios", LOG_SCHEMA)

_WINDOW_SCHEMA = (
    "seq bigint, window_start timestamp, window_end timestamp, symbol string, trades bigint, share_volume bigint, "
    f"avg_price double, ts timestamp, traded_value {WIDE_MONEY}"
)
_WINDOW_HOUR = period_index("window_start", HOUR)

# Each window is written to its hour bucket once, when it closes. With a partitioned log, windows are never final.
FINAL_WINDOWS = Table("final_windows", _WINDOW_SCHEMA, bucket=_WINDOW_HOUR)
REVISABLE_WINDOWS = Table(
    "revisable_windows",
    _WINDOW_SCHEMA,
    keys=("symbol", "window_start"),
    bucket=_WINDOW_HOUR,
)
_OPEN_WINDOWS = Table("open_windows", _WINDOW_SCHEMA)

# Published for the audits; the view itself never reads it.
_HOLDER_COUNTS = Table(
    "holder_counts",
    "holder string, seq bigint, valid bigint, invalid bigint",
    keys=("holder",),
    compacted=False,
)

# Trade outcome columns required by the windowed views and the ratio view, respectively.
TRADE_COLUMNS = ("seq", "ts", "accepted", "symbol", "shares", "transaction_value")
_REQUEST_COLUMNS = ("seq", "ts", "accepted", "holder")

_CAUSE = ("max(seq) AS seq", "max_by(ts, seq) AS ts")


def start_accounts_view(
    snapshots: DataFrame, *, out: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each holder's highest-seq snapshot, regardless of arrival order.

    Accepts account rows or snapshot log records. Log records are deduplicated by key before decoding.
    """
    if "value" in snapshots.columns:
        latest_df = latest_per_key(
            snapshots, ["key"], "seq", "min_by(value, seq) AS first"
        )
        first_value_expr = f"from_json(first, '{logs.ACCOUNT_JSON_SCHEMA}').accountValue AS first_value"
        accounts_df = logs.decode_snapshots(latest_df, first_value_expr)
    else:
        accounts_df = latest_per_key(
            snapshots, ["holder"], "seq", "min_by(account_value, seq) AS first_value"
        )
    return start_foreach_batch(
        accounts_df,
        lambda batch_df, journal: journal.commit({LATEST_ACCOUNTS: batch_df}),
        out,
        every,
        mode="update",
    )


def read_accounts_view(spark: SparkSession, out: str) -> DataFrame:
    """Return each holder's latest account with its position count and total holdings value."""
    accounts_df = Journal(spark, out).read(LATEST_ACCOUNTS)
    return accounts_df.selectExpr(
        "*",
        "bigint(size(positions)) AS position_count",
        f"{HOLDINGS_VALUE} AS holdings_value",
    )


def start_volume_view(
    outcomes: DataFrame, *, out: str, every: str | None = None
) -> StreamingQuery:
    """Publish each traded symbol's updated totals as JSON keyed by symbol."""
    totals_df = volume.symbol_volume(outcomes.filter("accepted"), *_CAUSE)
    updates_df = to_log_records(totals_df, VOLUME_LOG.name, "symbol", logs.VOLUME.json)
    return start_foreach_batch(
        updates_df,
        lambda batch_df, journal: journal.commit({VOLUME_LOG: batch_df}),
        out,
        every,
        mode="update",
    )


def read_volume_view(spark: SparkSession, out: str) -> DataFrame:
    """Return the current totals for each symbol."""
    return logs.VOLUME.decode(
        Journal(spark, out).read(VOLUME_LOG).select("seq", "value")
    )


def start_windows(
    outcomes: DataFrame,
    build_outputs: Callable[[DataFrame], dict[Table, DataFrame]],
    out: str,
    every: str | None,
    seconds: int,
    grace: int,
) -> StreamingQuery:
    """Aggregate trades by symbol and window, dropping late trades whose window has closed.

    A window closes as soon as a trade advances stream time to ``grace`` seconds past its end.
    Open windows are prepended to the next batch as rows, which also preserves stream time.
    ``build_outputs`` receives each batch's windows with ``changed`` and ``still_open`` flags.
    """
    trades_df = outcomes.filter("accepted").selectExpr(
        "symbol",
        "seq",
        "ts",
        "1L AS trades",
        "shares AS share_volume",
        "transaction_value AS traded_value",
    )

    @rereading
    def process_batch(batch_df: DataFrame, journal: Journal) -> None:
        open_windows_df = journal.newest(_OPEN_WINDOWS).selectExpr(
            *batch_df.columns, "0L AS is_new"
        )
        combined_df = union_by_name(
            batch_df.selectExpr("*", "1L AS is_new"), open_windows_df
        )
        windows_df = aggregate_by(
            volume.with_lateness(combined_df, seconds, ("is_new", "seq")).filter(
                f"NOT {volume.is_late(grace)}"
            ),
            ["symbol", "window_start", "window_end"],
            "max(seq) AS seq",
            "max(ts) AS ts",
            "sum(trades) AS trades",
            "sum(share_volume) AS share_volume",
            f"{money_sum('traded_value')} AS traded_value",
            "max(is_new) = 1 AS changed",
        )
        with cached(windows_df.selectExpr("*", volume.AVG_PRICE)) as windows_df:
            stream_time_micros = windows_df.selectExpr(
                "coalesce(unix_micros(max(ts)), 0)"
            ).collect()[0][0]
            still_open_expr = f"{add_seconds('window_end', grace)} > timestamp_micros({stream_time_micros}L) AS still_open"
            flagged_df = windows_df.selectExpr("*", still_open_expr)
            journal.commit(
                {
                    **build_outputs(flagged_df),
                    _OPEN_WINDOWS: flagged_df.filter("still_open"),
                }
            )

    return start_foreach_batch(trades_df, process_batch, out, every)


def start_window_view(
    outcomes: DataFrame,
    *,
    out: str,
    every: str | None = None,
    seconds: int = volume.WINDOW_SECONDS,
    grace: int = 0,
) -> StreamingQuery:
    """Publish the volume of each symbol's window whenever it changes, until the window closes."""

    def build_outputs(windows_df: DataFrame) -> dict[Table, DataFrame]:
        return {
            WINDOW_LOG: window_records(windows_df.filter("changed")),
            FINAL_WINDOWS: windows_df.filter("NOT still_open"),
        }

    return start_windows(outcomes, build_outputs, out, every, seconds, grace)


def window_records(windows_df: DataFrame) -> DataFrame:
    """Convert window aggregates to window log records, keyed by symbol and window bounds."""
    return to_log_records(
        windows_df,
        WINDOW_LOG.name,
        "symbol",
        logs.WINDOW.json,
        "window_start",
        "window_end",
    )


def read_window_view(
    spark: SparkSession, out: str, during: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Return totals per symbol and window, optionally only for windows starting in the half-open range ``during``.

    Reads only the matching hour buckets and the open-windows file.
    """
    journal, hours, predicate = Journal(spark, out), None, "true"
    if during:
        start_micros, end_micros = map(epoch_micros, during)
        hours = range(
            start_micros // (HOUR * MICROS), (end_micros - 1) // (HOUR * MICROS) + 1
        )
        predicate = f"window_start >= timestamp_micros({start_micros}L) AND window_start < timestamp_micros({end_micros}L)"
    bucketed_dfs = (
        journal.read(table, buckets=hours)
        for table in (FINAL_WINDOWS, REVISABLE_WINDOWS)
    )
    return (
        union_by_name(*bucketed_dfs, journal.newest(_OPEN_WINDOWS))
        .filter(predicate)
        .drop("ts", "traded_value")
    )


def start_totals_view(
    outcomes: DataFrame, *, out: str, every: str | None = None
) -> StreamingQuery:
    """Publish the accepted and rejected totals as binary counters, each to its own log."""

    @rereading
    def process_batch(batch_df: DataFrame, journal: Journal) -> None:
        def build_counter_records(label: str) -> DataFrame:
            counter_df = batch_df.filter(f"label = '{label}'")
            return to_log_records(
                counter_df,
                COUNTER_LOGS[label].name,
                "label",
                logs.counter_bytes("total"),
            )

        journal.commit(
            {log: build_counter_records(label) for label, log in COUNTER_LOGS.items()}
        )

    return start_foreach_batch(
        verdicts.totals(outcomes, *_CAUSE), process_batch, out, every, mode="update"
    )


def read_totals_view(spark: SparkSession, out: str) -> DataFrame:
    """Return each counter's ``label``, ``total`` and hex-encoded published value."""
    journal = Journal(spark, out)
    counters_df = union_by_name(*map(journal.read, COUNTER_LOGS.values()))
    total_expr = f"{logs.decode_counter('value')} AS total"
    return counters_df.selectExpr(
        "log_name", "seq", "key AS label", total_expr, "hex(value) AS encoded"
    )


def start_ratio_view(
    outcomes: DataFrame, *, out: str, every: str | None = None
) -> StreamingQuery:
    """On each rejection, append the holder's running acceptance ratio as JSON keyed by holder.

    A streaming aggregation maintains the counts and emits them for the holders in each micro-batch.
    """
    requests_df = outcomes.select(*_REQUEST_COLUMNS)
    agg_exprs = (
        "max(seq) AS seq",
        "count_if(accepted) AS valid",
        "count_if(NOT accepted) AS invalid",
    )
    counts_df = aggregate_by(requests_df, ["holder"], *agg_exprs)

    @rereading
    def process_batch(batch_df: DataFrame, journal: Journal) -> None:
        batch_requests_df = batch_df.filter("valid IS NULL").select(requests_df.columns)
        closing_counts_df = batch_df.filter("valid IS NOT NULL")
        ratios_df = verdicts.ratio_updates(
            verdicts.running_counts_from_closing(batch_requests_df, closing_counts_df)
        )
        updates_df = to_log_records(
            ratios_df, RATIO_LOG.name, "holder", logs.RATIO.json
        )
        journal.commit({RATIO_LOG: updates_df, _HOLDER_COUNTS: closing_counts_df})

    return start_foreach_batch(
        union_by_name(requests_df, counts_df), process_batch, out, every, mode="update"
    )


def read_ratio_view(spark: SparkSession, out: str) -> DataFrame:
    """Return all acceptance ratios published so far."""
    return logs.RATIO.decode(
        Journal(spark, out).read(RATIO_LOG).selectExpr("seq", "key AS holder", "value")
    )


def read_holder_counts(spark: SparkSession, out: str) -> DataFrame:
    """Return the per-holder accepted and rejected counts maintained by the ratio view."""
    return Journal(spark, out).read(_HOLDER_COUNTS)


def start_views(
    outcomes: DataFrame,
    snapshots: DataFrame,
    *,
    out: str,
    every: str | None = None,
    window_view: Callable[..., StreamingQuery] | None = start_window_view,
) -> list[StreamingQuery]:
    """Start all six views, with one subdirectory of ``out`` per query.

    Only the window view requires seq to be globally ordered across holders. If it is not, pass a
    different ``window_view``, or ``None`` to skip it.
    """
    start_fns = {
        "ratio": start_ratio_view,
        "volume": start_volume_view,
        "totals": start_totals_view,
    }
    if window_view:
        start_fns["window"] = window_view
    return start_all(
        partial(start_accounts_view, snapshots, out=f"{out}/accounts", every=every),
        *(
            partial(start, outcomes, out=f"{out}/{name}", every=every)
            for name, start in start_fns.items()
        ),
    )


def read_views(spark: SparkSession, out: str) -> DataFrame:
    """Union all six views, summarizing the latest update per key as a ``quantity`` and a ``measure``."""

    def summarize_view(
        df: DataFrame,
        name: str,
        key: str,
        quantity: str,
        measure: str,
        window_start: str = "NULL",
    ) -> DataFrame:
        return df.selectExpr(
            f"{name} AS view_name",
            f"{key} AS record_key",
            f"timestamp({window_start}) AS window_start",
            "seq AS last_seq",
            f"{quantity} AS quantity",
            f"double({measure}) AS measure",
        )

    windows_df = read_window_view(spark, f"{out}/window")
    latest_ratios_df = latest_per_key(
        read_ratio_view(spark, f"{out}/ratio"), ["holder"], "seq"
    )
    return union_by_name(
        summarize_view(
            read_accounts_view(spark, f"{out}/accounts"),
            "'accounts'",
            "holder",
            "position_count",
            "account_value",
        ),
        summarize_view(
            read_volume_view(spark, f"{out}/volume"),
            "'volume'",
            "symbol",
            "share_volume",
            "avg_price",
        ),
        summarize_view(
            windows_df,
            "'window'",
            "symbol",
            "share_volume",
            "avg_price",
            "window_start",
        ),
        summarize_view(
            read_totals_view(spark, f"{out}/totals"),
            "log_name",
            "label",
            "total",
            "NULL",
        ),
        summarize_view(latest_ratios_df, "'ratio'", "holder", "invalid", "ratio"),
    )


def latest_accounts_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Materialize each holder's latest account from the snapshot stream."""
    out = resolve_output_dir(spark, "latest_accounts_stream", out)
    run_incremental(spark, tables, ["account_snapshots"], start_accounts_view, out)
    balance_exprs = (
        f"CAST({name} AS {MONEY}) AS {name}"
        for name in ("cash", "account_value", "account_gain")
    )
    accounts_df = read_accounts_view(spark, out)
    return accounts_df.selectExpr(
        "holder", "seq", "ts", *balance_exprs, "position_count", "holdings_value"
    )


def symbol_volume_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Maintain share volume, traded value, average price and buy/sell counts per symbol."""
    out = resolve_output_dir(spark, "symbol_volume_stream", out)
    run_incremental(spark, tables, ["trade_outcomes"], start_volume_view, out)
    return read_volume_view(spark, out).drop("seq")


def window_volume_stream(
    spark: SparkSession, tables: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain share volume and average price per symbol in 5-second tumbling windows with no grace period."""
    out = resolve_output_dir(spark, "window_volume_stream", out)
    replay(
        spark,
        tables,
        ["trade_outcomes"],
        start_window_view,
        out,
        deliveries,
        columns=TRADE_COLUMNS,
    )
    columns = (
        "symbol",
        "window_start",
        "window_end",
        "trades",
        "share_volume",
        "avg_price",
    )
    return read_window_view(spark, out).selectExpr(*columns)


def request_totals_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Maintain the total counts of accepted and rejected requests as binary counters."""
    out = resolve_output_dir(spark, "request_totals_stream", out)
    run_incremental(spark, tables, ["trade_outcomes"], start_totals_view, out)
    return read_totals_view(spark, out).select("label", "total", "encoded")


def acceptance_ratio_stream(
    spark: SparkSession, tables: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Publish the holder's running acceptance ratio on each rejection."""
    out = resolve_output_dir(spark, "acceptance_ratio_stream", out)
    replay(
        spark,
        tables,
        ["trade_outcomes"],
        start_ratio_view,
        out,
        deliveries,
        columns=_REQUEST_COLUMNS,
    )
    return read_ratio_view(spark, out)


def trade_views_stream(
    spark: SparkSession, tables: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain all six live views in one application and return their combined summary."""
    out = resolve_output_dir(spark, "trade_views_stream", out)
    replay(
        spark,
        tables,
        ["trade_outcomes", "account_snapshots"],
        start_views,
        out,
        deliveries,
    )
    return read_views(spark, out)
