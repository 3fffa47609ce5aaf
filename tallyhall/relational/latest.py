"""Compact a changelog to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import aggregate_by


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str, *aggregates: str
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, plus any additional ``aggregates``.

    Map-side partial aggregation avoids shuffling every version of a key.
    """
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    latest_df = aggregate_by(
        df, keys, f"max_by(struct({value_cols}), {version}) AS _row", *aggregates
    )
    return latest_df.selectExpr(*keys, "_row.*", *latest_df.columns[len(keys) + 1 :])
