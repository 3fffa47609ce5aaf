"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhall.functions.expressions import IS_BUY, MONEY, money_units, aggregate_by
from tallyhall.functions.times import utc_date

# A theta sketch keeps the 2^13 smallest hashes in at most 64 KB. It is exact below that cardinality and
# has a 1.1% standard error above it. Unlike HyperLogLog, its estimate is independent of row order.
HOLDER_SKETCH_BITS = 13

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many items bounds the count error at 0.022% of the total. A 0.075% threshold therefore
# reports every item with a frequency of at least 0.1% and none below 0.05%, so at most 2,000 items.
TRACKED_ITEMS = 10_000
HEAVY_SHARE = 0.00075
MAX_HEAVY_ITEMS = 2_000

# Number of intermediate groups used to combine per-task item sketches before the final merge.
MERGE_GROUPS = 64


def daily_holder_sketches(trades: DataFrame) -> DataFrame:
    """Compute the trade count and a theta sketch of distinct holders per symbol and date."""
    # Hash holder names first because the sketch ignores empty strings.
    sketch_expr = f"theta_sketch_agg(xxhash64(holder), {HOLDER_SKETCH_BITS}) AS sketch"
    return aggregate_by(
        trades,
        ["symbol", f"{utc_date('ts')} AS trade_date"],
        "count(*) AS trades",
        sketch_expr,
    )


def active_holders(sketches: DataFrame) -> DataFrame:
    """Count trades and estimate distinct holders per symbol and date, per symbol, per date and overall."""
    holders_expr = f"theta_sketch_estimate(theta_union_agg(sketch, {HOLDER_SKETCH_BITS})) AS holders"
    return sketches.cube("symbol", "trade_date").agg(
        expr("sum(trades) AS trades"), expr(holders_expr)
    )


def value_quantiles(trades: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of trade value per symbol and side.

    The sketch stores integers in units of 0.0001, so every estimate exactly matches an observed value.
    """
    sketches = aggregate_by(
        trades,
        ["symbol", f"{IS_BUY} AS is_buy"],
        "count(*) AS trades",
        "min(transaction_value) AS min_value",
        "max(transaction_value) AS max_value",
        f"kll_sketch_agg_bigint({money_units('transaction_value')}, {QUANTILE_SKETCH_SIZE}) AS sketch",
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.0001 AS {MONEY}) AS {name}"
        for name, rank in QUANTILES.items()
    )
    return sketches.selectExpr(
        "symbol", "is_buy", "trades", "min_value", *quantile_exprs, "max_value"
    )


def heavy_hitters(
    requests: DataFrame, columns: Sequence[str] = ("holder", "symbol")
) -> DataFrame:
    """Find the frequent values of each of ``columns`` in a single pass over ``requests``."""
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    items = requests.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (kind, item)",
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
    )
    sketch_expr = f"approx_top_k_accumulate(item, {TRACKED_ITEMS}) AS sketch"
    partial_sketches = aggregate_by(
        items, ["kind", "merge_group"], "count(*) AS total", sketch_expr
    )
    merge_expr = f"approx_top_k_combine(sketch, {TRACKED_ITEMS}) AS sketch"
    merged_sketches = aggregate_by(
        partial_sketches, ["kind"], "sum(total) AS total", merge_expr
    )
    item_counts = merged_sketches.selectExpr(
        "kind",
        f"inline(approx_top_k_estimate(sketch, {MAX_HEAVY_ITEMS})) AS (item, requests)",
        "total",
    )
    return item_counts.filter(f"requests >= {HEAVY_SHARE} * total")
