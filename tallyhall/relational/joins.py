"""Join utilities that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.session import SKEW_JOIN_CONF, set_defaults
from tallyhall.settings import BROADCAST_BYTES
from tallyhall.workspace import materialize

TILE_ROWS = 512


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    row_size_expr = " + ".join(
        _estimated_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    estimated_bytes = (
        _coalesce_to_cores(df)
        .selectExpr(f"coalesce(sum({row_size_expr}), 0)")
        .collect()[0][0]
    )
    return estimated_bytes <= BROADCAST_BYTES.get(df.sparkSession)


def _estimated_size_expr(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the bytes ``value`` occupies in a hash table row."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_size_expr(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return f"{_estimated_size_expr(f'map_keys({value})', keys_type)} + {_estimated_size_expr(f'map_values({value})', values_type)}"
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value}, 16L, (size, item) -> size + {_estimated_size_expr('item', data_type.elementType)}), 8)"
    return (
        f"16L + coalesce(octet_length({value}), 0)"
        if isinstance(data_type, StringType | BinaryType)
        else "16L"
    )


def _coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per core for cheap scans, since checkpoints retain even empty shuffle partitions."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the one-row-per-key side of a join and choose a join hint based on its size.

    A small table is broadcast to avoid shuffling the other side. Otherwise both sides use a plain
    shuffle, which adaptive query execution (AQE) requires to split skewed partitions. AQE cannot
    split them when one side comes directly from an aggregation on the join key.
    """
    df = materialize(df)
    if fits_broadcast(df):
        return _coalesce_to_cores(df).hint("broadcast")
    set_defaults(df.sparkSession, SKEW_JOIN_CONF)
    return df.hint("merge")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, assuming rows with the same key are identical.

    Designed for wide rows: only the keys and the duplicated rows are shuffled. Scans ``df`` more than once.
    """
    key_counts = aggregate_by(df, [f"{key} AS _repeated"], "count(*) AS copies")
    duplicate_keys = prepare_lookup_table(
        key_counts.filter("copies > 1").drop("copies")
    )
    is_duplicate = df[key].eqNullSafe(duplicate_keys["_repeated"])
    unique_df, duplicates_df = (
        df.join(duplicate_keys, is_duplicate, how) for how in ("left_anti", "left_semi")
    )
    return union_by_name(unique_df, duplicates_df.dropDuplicates([key]))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames of distinct rows, using salting to handle skew on both sides.

    On each side, a skewed key's rows are hashed into salt buckets of about ``tile_rows`` rows. Each
    pair of left and right buckets (a tile) is joined independently. Both inputs are scanned twice.
    """
    tagged_keys = union_by_name(
        left.selectExpr(*keys, "true AS _is_left"),
        right.selectExpr(*keys, "false AS _is_left"),
    )
    bucket_counts = aggregate_by(
        tagged_keys,
        keys,
        f"greatest(ceil(count_if(_is_left) / {tile_rows}), 1) AS _left_lots",
        f"greatest(ceil(count_if(NOT _is_left) / {tile_rows}), 1) AS _right_lots",
    )
    skewed_keys = prepare_lookup_table(
        bucket_counts.filter("_left_lots > 1 OR _right_lots > 1")
    )
    salted_keys = [*keys, "_left_lot", "_right_lot"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = df.join(skewed_keys, list(keys), "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce(_{side}_lots, 1)) AS _{side}_lot",
            f"explode(sequence(0L, coalesce(_{other_side}_lots, 1) - 1)) AS _{other_side}_lot",
        )
        # Use an explicit partition count: tiles are small in bytes, so AQE would coalesce them into one task.
        return salted_df.repartition(
            shuffle_partition_count(df.sparkSession), *salted_keys
        )

    joined_df = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left").hint("merge"), salted_keys
    )
    return joined_df.drop("_left_lot", "_right_lot")
