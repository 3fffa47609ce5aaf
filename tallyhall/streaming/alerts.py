"""Streaming alerts for unconfirmed trades, rejection streaks and price jumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.expressions import MONEY, aggregate_by, union_by_name
from tallyhall.functions.times import add_seconds
from tallyhall.operators.surveillance import price_jumps
from tallyhall.operators.verdicts import rejection_streaks
from tallyhall.relational.timeline import Timeline, last
from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.logs import LOG_SCHEMA, Field, MessageSchema, to_log_records
from tallyhall.streaming.runner import (
    BY_HOUR,
    run_incremental,
    hours_to_look_up,
    replay,
    rereading,
    start_foreach_batch,
)
from tallyhall.workspace import cached, resolve_output_dir

CONFIRM_SECONDS = 5
ALERT_STREAK = 3

UNCONFIRMED = Table(
    "unconfirmed",
    f"seq bigint, ts timestamp, holder string, symbol string, transaction_value {MONEY}, confirmed boolean",
    keys=("seq",),
    removed="confirmed",
    bucket=BY_HOUR,
)
_SNAPSHOT_TIMES = Table(
    "snapshot_times", "seq bigint, ts timestamp, holder string", bucket=BY_HOUR
)

_STREAK_COLUMNS = ("seq", "holder", "side", "accepted")
_STREAK_SCHEMA = "first_seq bigint, holder string, last_seq bigint, rejections bigint, rejected_buys bigint, ended boolean"
STREAKS = Table("streaks", _STREAK_SCHEMA, keys=("first_seq",), compacted=False)
_UNFINISHED_STREAKS = Table(
    "unfinished_streaks",
    _STREAK_SCHEMA,
    keys=("holder", "first_seq"),
    removed="ended",
    looked_up_by="holder",
)

_JUMP_COLUMNS = ("seq", "ts", "symbol", "holder", "price")
JUMP = MessageSchema(
    [
        Field("symbol", "symbol", "string"),
        Field("name", "holder", "string"),
        Field("price", "price", MONEY),
        Field("previousSeq", "previous_seq", "bigint"),
        Field("previousPrice", "previous_price", MONEY),
        Field("move", "move", "double"),
    ]
)
JUMP_LOG = Table("price_jumps", LOG_SCHEMA)
_LAST_PRICES = Table("last_prices", f"symbol string, seq bigint, price {MONEY}")


def start_unconfirmed_trades(
    outcomes: DataFrame,
    snapshots: DataFrame,
    *,
    out: str,
    every: str | None = None,
    seconds: int = CONFIRM_SECONDS,
) -> StreamingQuery:
    """Maintain a table of trades not followed by a snapshot for the same holder within ``seconds``.

    Either stream can be arbitrarily late, which rules out a watermarked stream-stream join. Instead, each
    micro-batch is merged in time order with the stored snapshot times and unconfirmed trades in its hourly buckets.
    """
    trades = outcomes.filter("accepted").select(
        "seq", "ts", "holder", "symbol", "transaction_value"
    )
    events = union_by_name(
        trades.selectExpr("*", "true AS is_new"),
        snapshots.select("seq", "ts", "holder"),
    )
    is_snapshot = "(symbol IS NULL)"

    @rereading
    def process_batch(batch: DataFrame, journal: Journal) -> None:
        hours = hours_to_look_up(batch, journal, seconds)
        snapshot_times = union_by_name(
            batch.filter(is_snapshot), journal.read(_SNAPSHOT_TIMES, buckets=hours)
        ).distinct()
        combined = union_by_name(
            batch.filter("is_new"),
            journal.read(UNCONFIRMED, buckets=hours).drop("confirmed"),
            snapshot_times,
        )
        timeline = Timeline.of(
            batch, ["holder"], ["unix_micros(ts)", f"bigint{is_snapshot}", "seq"]
        )
        with_next_snapshot = timeline.running(
            combined, backward=True, next_snapshot=last(f"IF({is_snapshot}, ts, NULL)")
        )
        trade_statuses = with_next_snapshot.filter(f"NOT {is_snapshot}").selectExpr(
            "*",
            f"coalesce(next_snapshot <= {add_seconds('ts', seconds)}, false) AS confirmed",
        )
        changes = trade_statuses.filter("IF(is_new, NOT confirmed, confirmed)")
        journal.commit(
            {UNCONFIRMED: changes, _SNAPSHOT_TIMES: batch.filter(is_snapshot)}
        )

    return start_foreach_batch(events, process_batch, out, every)


def unsettled_trades_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Detect trades that were accepted but not followed by an account snapshot within five seconds."""
    out = resolve_output_dir(spark, "unsettled_trades_stream", out)
    run_incremental(
        spark,
        tables,
        ["trade_outcomes", "account_snapshots"],
        start_unconfirmed_trades,
        out,
    )
    return Journal(spark, out).read(UNCONFIRMED).drop("confirmed")


def start_rejection_streaks(
    outcomes: DataFrame,
    *,
    out: str,
    every: str | None = None,
    length: int = ALERT_STREAK,
) -> StreamingQuery:
    """Upsert each streak of at least ``length`` rejections when it grows or ends. Input must be in seq order."""

    @rereading
    def process_batch(batch: DataFrame, journal: Journal) -> None:
        open_streaks = journal.read(_UNFINISHED_STREAKS, among=batch.select("holder"))
        with cached(rejection_streaks(batch, open_streaks)) as streaks:
            journal.commit(
                {
                    STREAKS: streaks.filter(f"rejections >= {length}"),
                    _UNFINISHED_STREAKS: streaks,
                }
            )

    return start_foreach_batch(
        outcomes.select(*_STREAK_COLUMNS), process_batch, out, every
    )


def rejection_streaks_stream(
    spark: SparkSession, tables: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Alert on holders whose requests are rejected three or more times in a row."""
    out = resolve_output_dir(spark, "rejection_streaks_stream", out)
    replay(
        spark,
        tables,
        ["trade_outcomes"],
        start_rejection_streaks,
        out,
        deliveries,
        columns=_STREAK_COLUMNS,
    )
    return Journal(spark, out).read(STREAKS)


def start_price_jumps(
    outcomes: DataFrame, *, out: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert, keyed by symbol, for each price jump between consecutive trades. Input must be in seq order."""
    trades = outcomes.filter("accepted AND price > 0").select(*_JUMP_COLUMNS)

    @rereading
    def process_batch(batch: DataFrame, journal: Journal) -> None:
        previous_prices = journal.newest(_LAST_PRICES)
        alerts = to_log_records(
            price_jumps(batch, previous_prices), JUMP_LOG.name, "symbol", JUMP.json
        )
        last_prices = aggregate_by(
            union_by_name(batch, previous_prices),
            ["symbol"],
            "max(seq) AS seq",
            "max_by(price, seq) AS price",
        )
        journal.commit({JUMP_LOG: alerts, _LAST_PRICES: last_prices})

    return start_foreach_batch(trades, process_batch, out, every)


def price_jump_alerts_stream(
    spark: SparkSession, tables: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Alert when a trade's price differs by more than 5% from the previous trade in the same symbol."""
    out = resolve_output_dir(spark, "price_jump_alerts_stream", out)
    replay(
        spark,
        tables,
        ["trade_outcomes"],
        start_price_jumps,
        out,
        deliveries,
        columns=(*_JUMP_COLUMNS, "accepted"),
    )
    return JUMP.decode(Journal(spark, out).read(JUMP_LOG).select("seq", "value"))
