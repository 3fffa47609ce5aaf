"""Time-based train/test split, so that a model is evaluated on unseen dates."""

from pyspark.sql import DataFrame

from tallyhall.functions.times import DAY, MICROS, period_index


def split_last_dates(df: DataFrame, num_dates: int) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (train, test), holding out the last ``num_dates`` distinct UTC dates in ``ts``."""
    test_days = (
        df.selectExpr(f"{period_index('ts', DAY)} AS day")
        .distinct()
        .orderBy("day", ascending=False)
        .take(num_dates)
    )
    cutoff = (
        f"timestamp_micros({test_days[-1].day * DAY * MICROS if test_days else 0}L)"
    )
    return df.filter(f"ts < {cutoff}"), df.filter(f"ts >= {cutoff}")
