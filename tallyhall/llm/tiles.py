"""Compare the left and right rows of each bucket in bounded-size tiles to handle data skew."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhall.functions.expressions import aggregate_by
from tallyhall.relational.joins import prepare_lookup_table, shuffle_partition_count

_TILE_KEYS = ("bucket", "left_lot", "right_lot")


def replicate_into_tiles(
    df: DataFrame, weight_expr: str, left_limit: int, right_limit: int
) -> DataFrame:
    """Replicate rows (``bucket``, ``is_left``, ``node``) so each left-right pair in a bucket shares exactly one tile.

    Each side is hash-partitioned into blocks whose expected sum of ``weight_expr`` is at most that
    side's limit. ``df`` is scanned twice.
    """
    block_counts = aggregate_by(
        df,
        ["bucket"],
        f"ceil(sum(IF(is_left, {weight_expr}, 0)) / {left_limit}) AS left_lots",
        f"ceil(sum(IF(is_left, 0, {weight_expr})) / {right_limit}) AS right_lots",
    )
    replicated = df.join(
        prepare_lookup_table(block_counts.filter("left_lots > 0 AND right_lots > 0")),
        "bucket",
    ).selectExpr(
        *df.columns,
        "pmod(xxhash64(node), IF(is_left, left_lots, right_lots)) AS own_lot",
        "explode(sequence(0L, IF(is_left, right_lots, left_lots) - 1)) AS other_lot",
    )
    tile_key_exprs = [
        "IF(is_left, own_lot, other_lot) AS left_lot",
        "IF(is_left, other_lot, own_lot) AS right_lot",
    ]
    return replicated.selectExpr(*df.columns, *tile_key_exprs)


def per_tile(
    tiled: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to the rows of each tile."""
    # Set the partition count explicitly: tiles are compute-heavy for their size, and AQE would coalesce them into few tasks.
    return (
        tiled.repartition(shuffle_partition_count(tiled.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(compare, schema)
    )
