"""The six views over another producer's logs, which have several partitions and no common order.

A holder stays in one partition of each log, and each partition arrives in offset order. A record's
clock is the greatest ts in its partition up to and including it. Only that clock makes a trade
late, so the views don't depend on how the partitions interleave or on how far one of them lags.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.expressions import money_sum, aggregate_by, union_by_name
from tallyhall.operators import verdicts, volume
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.relational.timeline import Timeline, running_max
from tallyhall.sources import logs
from tallyhall.sources.journal import Journal, Table
from tallyhall.streaming import views
from tallyhall.streaming.runner import rereading, start_all, start_foreach_batch
from tallyhall.workspace import cached

RECORD_SCHEMA = "partition int, offset bigint, ts timestamp, key string, value string"

_PARTITION = ["accepted", "partition"]

_CLOCKS = Table("clocks", "accepted boolean, partition int, ts timestamp")

# Ratio view state: each holder's counts as of their latest rejection, and acceptances buffered until a later one.
_STANDINGS = Table(
    "standings",
    "holder string, clock timestamp, valid bigint, invalid bigint",
    keys=("holder",),
    looked_up_by="holder",
)
_WAITING = Table(
    "waiting",
    "holder string, clock timestamp, valid bigint",
    keys=("holder", "clock"),
    removed="valid = 0",
    looked_up_by="holder",
)


def start_views(
    accepted: DataFrame,
    rejected: DataFrame,
    snapshots: DataFrame,
    *,
    out: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start all six views from three ``RECORD_SCHEMA`` streams, writing each view to its own directory under ``out``.

    DataFrames from Spark's Kafka source can be passed in directly.
    """
    outcomes = logs.decode_verdicts(
        union_by_name(_as_log(accepted, "accepted"), _as_log(rejected, "rejected"))
    )
    start_fns = {
        "volume": views.start_volume_view,
        "totals": views.start_totals_view,
        "window": start_window_view,
        "ratio": start_ratio_view,
    }
    return start_all(
        partial(
            views.start_accounts_view,
            _as_log(snapshots, "snapshots"),
            out=f"{out}/accounts",
            every=every,
        ),
        *(
            partial(start_fn, outcomes, out=f"{out}/{name}", every=every)
            for name, start_fn in start_fns.items()
        ),
    )


def read_views(spark: SparkSession, out: str) -> DataFrame:
    """Return the latest update per key from all six views, as ``quantity`` and ``measure`` columns."""
    return views.read_views(spark, out).drop("last_seq")


def start_window_view(
    outcomes: DataFrame, *, out: str, every: str | None = None
) -> StreamingQuery:
    """Publish the volume of each updated window, dropping trades that are late by their partition's clock.

    A lagging partition can still update any window, so all totals are retained. Each micro-batch reads only
    the hours it touches.
    """

    @rereading
    def process_batch(batch: DataFrame, journal: Journal) -> None:
        with_clock, clocks = _with_partition_clocks(batch, journal)
        on_time = volume.with_window(with_clock).filter("window_end > clock")
        metric_exprs = (
            "1L AS trades",
            "shares AS share_volume",
            "transaction_value AS traded_value",
        )
        with cached(
            _window_sums(on_time.selectExpr("*", *metric_exprs))
        ) as batch_totals:
            stored_totals = journal.read(
                views.REVISABLE_WINDOWS,
                among=batch_totals.select(*views.REVISABLE_WINDOWS.keys),
            )
            totals = (
                batch_totals
                if journal.is_empty
                else _merge_window_totals(batch_totals, stored_totals)
            )
            totals = totals.selectExpr("*", volume.AVG_PRICE, "trades AS seq")
            journal.commit(
                {
                    views.WINDOW_LOG: views.window_records(totals),
                    views.REVISABLE_WINDOWS: totals,
                    _CLOCKS: clocks,
                }
            )

    trades = outcomes.filter("accepted").select(
        *_PARTITION, "offset", "ts", "symbol", "shares", "transaction_value"
    )
    return start_foreach_batch(trades, process_batch, out, every)


def start_window_view_of_books(
    outcomes: DataFrame, *, out: str, every: str | None = None
) -> StreamingQuery:
    """Run ``start_window_view`` on a partitioned request log's outcomes, decoding partition and offset from seq."""
    return start_window_view(
        outcomes.selectExpr("*", *logs.PLACE_FROM_SEQ), out=out, every=every
    )


def start_ratio_view(
    outcomes: DataFrame, *, out: str, every: str | None = None
) -> StreamingQuery:
    """Publish each holder's acceptance ratio as of their latest rejection, whenever it changes.

    An acceptance precedes a rejection if its clock is earlier or equal, regardless of arrival order.
    Each update's seq is the number of requests included in the ratio.
    """
    agg_exprs = (
        "max(clock) AS clock",
        "sum(valid) AS valid",
        "sum(invalid) AS invalid",
        "any(is_new) AS is_new",
    )

    @rereading
    def process_batch(batch: DataFrame, journal: Journal) -> None:
        with_clock, clocks = _with_partition_clocks(batch, journal)
        increments = verdicts.with_count_increments(with_clock).selectExpr(
            "*", "true AS is_new"
        )
        holders = batch.select("holder")
        rejections = union_by_name(
            increments.filter("NOT accepted"), journal.read(_STANDINGS, among=holders)
        )
        rejections = prepare_lookup_table(
            aggregate_by(rejections, ["holder"], *agg_exprs)
        )
        acceptances = union_by_name(
            increments.filter("accepted"), journal.read(_WAITING, among=holders)
        )
        acceptances = aggregate_by(
            acceptances, _WAITING.keys, "sum(valid) AS valid", "any(is_new) AS is_new"
        )
        joined = acceptances.join(
            rejections.selectExpr("holder", "clock AS rejected_at"), "holder", "left"
        )
        with cached(
            joined.selectExpr("*", "coalesce(clock <= rejected_at, false) AS precedes")
        ) as joined:
            prior_acceptances = joined.filter("precedes").selectExpr(
                "holder", "valid", "true AS is_new"
            )
            holder_counts = aggregate_by(
                union_by_name(rejections, prior_acceptances), ["holder"], *agg_exprs
            ).filter("is_new")
            ratios = verdicts.ratio_updates(
                holder_counts.selectExpr(
                    "*", "false AS accepted", "valid + invalid AS seq", "clock AS ts"
                )
            )
            buffer_changes = joined.filter("precedes OR is_new").selectExpr(
                "holder", "clock", "IF(precedes, 0, valid) AS valid"
            )
            updates = logs.to_log_records(
                ratios, views.RATIO_LOG.name, "holder", logs.RATIO.json
            )
            journal.commit(
                {
                    views.RATIO_LOG: updates,
                    _STANDINGS: holder_counts,
                    _WAITING: buffer_changes,
                    _CLOCKS: clocks,
                }
            )

    return start_foreach_batch(
        outcomes.selectExpr(*_PARTITION, "offset", "ts", "key AS holder"),
        process_batch,
        out,
        every,
    )


def _as_log(records: DataFrame, log_name: str) -> DataFrame:
    return records.withColumnRenamed("timestamp", "ts").selectExpr(
        "int(partition) AS partition",
        "bigint(offset) AS offset",
        f"bigint(offset) * {logs.MAX_TOPIC_PARTITIONS} + partition AS seq",
        "ts",
        f"'{log_name}' AS log_name",
        "string(key) AS key",
        "string(value) AS value",
    )


def _with_partition_clocks(
    batch: DataFrame, journal: Journal
) -> tuple[DataFrame, DataFrame]:
    """Return the batch with a ``clock`` column added, and the updated clocks for all partitions."""
    rows = union_by_name(
        batch, journal.newest(_CLOCKS).selectExpr("*", "-1L AS offset")
    )
    with_clock = Timeline.of(batch, _PARTITION, ["offset"]).running(
        rows, clock=running_max("ts")
    )
    return with_clock.filter("offset >= 0"), aggregate_by(
        rows, _PARTITION, "max(ts) AS ts"
    )


def _merge_window_totals(batch_totals: DataFrame, before: DataFrame) -> DataFrame:
    """Merge ``batch_totals`` with the stored window totals in ``before``.

    Most windows are new, so only existing windows are re-aggregated.
    """
    join_keys = list(views.REVISABLE_WINDOWS.keys)
    before = prepare_lookup_table(before)
    inserts, updates = (
        batch_totals.join(before.select(join_keys), join_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return union_by_name(inserts, _window_sums(union_by_name(updates, before)))


def _window_sums(rows: DataFrame) -> DataFrame:
    return aggregate_by(
        rows,
        ["symbol", "window_start", "window_end"],
        "max(ts) AS ts",
        "sum(trades) AS trades",
        "sum(share_volume) AS share_volume",
        f"{money_sum('traded_value')} AS traded_value",
    )
