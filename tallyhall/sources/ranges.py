"""Split an archived log into consecutive batches for replay in its original order."""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhall.settings import REPLAY_BYTES_PER_CORE
from tallyhall.sources import folders


class HighWaterMark(NamedTuple):
    """The highest position in a log, with the record count and checksum up to that position."""

    through: int | None = None
    records: int = 0
    checksum: int = 0

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return the high-water mark as a single-row DataFrame with ``HIGH_WATER_MARK_SCHEMA``."""
        return spark.sql("SELECT bigint(?), bigint(?), bigint(?)", list(self)).toDF(
            *self._fields
        )


HIGH_WATER_MARK_SCHEMA = "through bigint, records bigint, checksum bigint"


class LogSplit(NamedTuple):
    """A log's ascending batch upper bounds, its high-water mark, and whether all changes were appends."""

    cuts: list[int]
    mark: HighWaterMark
    only_grown: bool


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of Parquet bytes to process in one batch."""
    return REPLAY_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism


def batch_count(
    spark: SparkSession, tables: str, table_names: Sequence[str], min_batches: int
) -> int:
    """Return the number of batches needed to stay within the batch size limit, at least ``min_batches``."""
    total_bytes = sum(
        folders.size_in_bytes(spark, f"{tables}/{name}.parquet") for name in table_names
    )
    return max(min_batches, math.ceil(total_bytes / max_batch_bytes(spark)))


def split_log(
    log: DataFrame,
    num_batches: int,
    previous_mark: HighWaterMark = HighWaterMark(),
    order_col: str = "seq",
) -> LogSplit:
    """Split ``log`` into at most ``num_batches`` ranges of ``order_col`` and check it against ``previous_mark``.

    Uses a single scan of ``seq`` and ``order_col``, with no joins.
    """
    seen_filter = (
        "false"
        if previous_mark.through is None
        else f"{order_col} <= {previous_mark.through}L"
    )
    stats_template = "count(*) FILTER (WHERE {0}), coalesce(bit_xor(xxhash64(seq, {1})) FILTER (WHERE {0}), 0)"
    quantiles, (max_position, *current_stats), seen_stats = log.selectExpr(
        _quantiles(order_col, num_batches),
        f"struct(max({order_col}), {stats_template.format('true', order_col)})",
        f"struct({stats_template.format(seen_filter, order_col)})",
    ).first()
    bounds = [] if max_position is None else sorted({*quantiles, max_position})
    return LogSplit(
        bounds,
        HighWaterMark(max_position, *current_stats),
        tuple(seen_stats) == previous_mark[1:],
    )


def seq_conditions(log: DataFrame, num_batches: int) -> list[str]:
    """Return SQL predicates for ``num_batches`` consecutive, similarly sized seq ranges that cover every row."""
    if num_batches == 1:
        return ["true"]
    bounds = log.selectExpr(_quantiles("seq", num_batches)).collect()[0][0] or [0] * (
        num_batches - 1
    )
    inner_conditions = [
        f"seq > {low}L AND seq <= {high}L" for low, high in pairwise(bounds)
    ]
    return [f"seq <= {bounds[0]}L", *inner_conditions, f"seq > {bounds[-1]}L"]


def seq_ranges(log: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``log`` into one DataFrame per predicate from ``seq_conditions``."""
    return [log.filter(condition) for condition in seq_conditions(log, num_batches)]


def _quantiles(order_col: str, num_batches: int) -> str:
    fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
    return (
        f"percentile_approx({order_col}, array({fractions}), {20 * num_batches})"
        if num_batches > 1
        else "array()"
    )
