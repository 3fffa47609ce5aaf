"""Additional windowed aggregations over trade outcomes: final-only, sliding, and per-holder session windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.expressions import (
    IS_BUY,
    WIDE_MONEY,
    money_sum,
    safe_divide,
    aggregate_by,
    union_by_name,
)
from tallyhall.functions.times import HOUR, MICROS, micros_between, period_index
from tallyhall.operators.volume import WINDOW_SECONDS
from tallyhall.sources.journal import Journal, Table
from tallyhall.streaming.runner import (
    run_incremental,
    hours_to_look_up,
    replay,
    rereading,
    start_foreach_batch,
)
from tallyhall.streaming.views import TRADE_COLUMNS, start_windows
from tallyhall.workspace import cached, resolve_output_dir

CLOSING_GRACE_SECONDS = 10
SLIDING_SECONDS = 60
SLIDE_SECONDS = 15
SESSION_GAP_SECONDS = 30 * 60

CLOSED_WINDOWS = Table(
    "windows",
    "symbol string, window_start timestamp, window_end timestamp, trades bigint, share_volume bigint",
)
SLIDING_VOLUME = Table(
    "sliding_volume",
    "symbol string, window_start timestamp, trades bigint, bought_shares bigint, sold_shares bigint, "
    "imbalance double, avg_price double",
    keys=("symbol", "window_start"),
    compacted=False,
)
SESSIONS = Table(
    "sessions",
    "holder string, first_ts timestamp, last_ts timestamp, accepted bigint, rejected bigint, "
    f"traded_value {WIDE_MONEY}, absorbed boolean",
    keys=("holder", "first_ts"),
    removed="absorbed",
    compacted=False,
)

# Each session is copied to every hour bucket it overlaps so that it can be looked up by request timestamp.
_SESSIONS_BY_HOUR = Table(
    "sessions_by_hour",
    f"{SESSIONS.schema}, hour bigint",
    (*SESSIONS.keys, "hour"),
    removed="absorbed",
    bucket="hour",
)


def start_closed_windows(
    outcomes: DataFrame,
    *,
    out: str,
    every: str | None = None,
    grace: int = CLOSING_GRACE_SECONDS,
) -> StreamingQuery:
    """Append each symbol's window and evict its state once stream time is ``grace`` seconds past its end.

    Lateness is evaluated per record, so results do not depend on batch boundaries.
    """

    def build_outputs(windows_df: DataFrame) -> dict[Table, DataFrame]:
        return {CLOSED_WINDOWS: windows_df.filter("NOT still_open")}

    return start_windows(
        outcomes.filter("shares > 0"), build_outputs, out, every, WINDOW_SECONDS, grace
    )


def closed_windows_stream(
    spark: SparkSession, tables: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Emit each symbol's 5-second window exactly once, after a 10-second grace period."""
    out = resolve_output_dir(spark, "closed_windows_stream", out)
    replay(
        spark,
        tables,
        ["trade_outcomes"],
        start_closed_windows,
        out,
        deliveries,
        columns=TRADE_COLUMNS,
    )
    return Journal(spark, out).read(CLOSED_WINDOWS)


def start_sliding_volume(
    outcomes: DataFrame,
    *,
    out: str,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Upsert volume and buy-sell imbalance per symbol and sliding window.

    By default all late trades are counted, so every window stays in the state store. Set ``lateness``
    to a watermark delay such as ``"2 days"`` to bound state at the cost of dropping later arrivals.
    """
    trades_df = outcomes.filter("accepted")
    windows_df = aggregate_by(
        trades_df.withWatermark("ts", lateness) if lateness else trades_df,
        [
            "symbol",
            f"window(ts, '{SLIDING_SECONDS} seconds', '{SLIDE_SECONDS} seconds')",
        ],
        "count(*) AS trades",
        f"sum(IF({IS_BUY}, shares, 0)) AS bought_shares",
        f"sum(IF({IS_BUY}, 0, shares)) AS sold_shares",
        "sum(transaction_value) AS traded_value",
    )
    updates_df = windows_df.selectExpr(
        "*",
        "window.start AS window_start",
        f"{safe_divide('bought_shares - sold_shares', 'bought_shares + sold_shares')} AS imbalance",
        f"{safe_divide('traded_value', 'bought_shares + sold_shares')} AS avg_price",
    )
    return start_foreach_batch(
        updates_df,
        lambda batch_df, journal: journal.commit({SLIDING_VOLUME: batch_df}),
        out,
        every,
        mode="update",
    )


def sliding_volume_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Maintain volume and imbalance per symbol over one-minute windows that slide every 15 seconds."""
    out = resolve_output_dir(spark, "sliding_volume_stream", out)
    run_incremental(spark, tables, ["trade_outcomes"], start_sliding_volume, out)
    return Journal(spark, out).read(SLIDING_VOLUME)


def compute_session_updates(
    outcomes: DataFrame, sessions_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return sessions created or updated by ``outcomes``, plus ``absorbed`` tombstones for merged sessions.

    Requests in the same ``gap_seconds`` period always share a session, so they are pre-aggregated. This
    limits their window function input to one row per holder and period, even for high-volume holders.
    """
    spans_df = aggregate_by(
        outcomes,
        ["holder", f"{period_index('ts', gap_seconds)} AS period"],
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "count_if(accepted) AS accepted",
        "count_if(NOT accepted) AS rejected",
        f"{money_sum('transaction_value', 'accepted')} AS traded_value",
    )
    window_spec = "PARTITION BY holder ORDER BY first_ts"
    previous_end_expr = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = union_by_name(spans_df, sessions_df).selectExpr(
        "*",
        f"{micros_between(previous_end_expr, 'first_ts')} <= {gap_seconds * MICROS} AS goes_on",
    )
    merged_df = aggregate_by(
        flagged_df.selectExpr(
            "*", f"max(IF(goes_on, NULL, first_ts)) OVER ({window_spec}) AS start"
        ),
        ["holder", "start"],
        "max(last_ts) AS last_ts",
        "sum(accepted) AS accepted",
        "sum(rejected) AS rejected",
        f"{money_sum('traded_value')} AS traded_value",
        "count(period) > 0 AS changed",
        "collect_list(first_ts) FILTER (WHERE period IS NULL AND first_ts != start) AS former_starts",
    )
    updates_df = merged_df.filter("changed").selectExpr(
        "*", "explode(array_prepend(former_starts, start)) AS first_ts"
    )
    return updates_df.selectExpr("*", "first_ts != start AS absorbed")


def start_sessions(
    outcomes: DataFrame, *, out: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of trading sessions, allowing late requests to extend or merge sessions.

    Spark's built-in session windows either drop late rows or rewrite all sessions in every batch.
    """

    @rereading
    def process_batch(batch_df: DataFrame, journal: Journal) -> None:
        hours = hours_to_look_up(batch_df, journal, SESSION_GAP_SECONDS)
        candidate_sessions_df = (
            journal.read(
                _SESSIONS_BY_HOUR, among=batch_df.select("holder"), buckets=hours
            )
            .drop("hour")
            .distinct()
        )
        hour_expr = f"explode(sequence({period_index('first_ts', HOUR)}, {period_index('last_ts', HOUR)})) AS hour"
        with cached(
            compute_session_updates(batch_df, candidate_sessions_df)
        ) as updates_df:
            journal.commit(
                {
                    SESSIONS: updates_df,
                    _SESSIONS_BY_HOUR: updates_df.selectExpr("*", hour_expr),
                }
            )

    return start_foreach_batch(
        outcomes.select("holder", "ts", "accepted", "transaction_value"),
        process_batch,
        out,
        every,
    )


def holder_sessions_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Group each holder's requests into trading sessions that end after 30 minutes of inactivity."""
    out = resolve_output_dir(spark, "holder_sessions_stream", out)
    run_incremental(spark, tables, ["trade_outcomes"], start_sessions, out)
    return Journal(spark, out).read(SESSIONS).drop("absorbed")
