"""Helpers for DataFrame transformations written as SQL expressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Prices and individual amounts have scale 4; balances and sums use the same scale at maximum precision.
MONEY = "decimal(18,4)"
WIDE_MONEY = "decimal(38,4)"

# The match is exact and case-sensitive. Any other side, including 'buy', is treated as a sell.
IS_BUY = "(side = 'BUY')"


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``. Both accept ``AS`` aliases."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prevent_filter_pushdown(df: DataFrame, *col_names: str) -> DataFrame:
    """Prevent downstream filters from recomputing the columns in ``col_names``.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    reparse a JSON string for every field tested. A generator acts as a barrier to this pushdown.
    """
    columns = df.columns
    other_cols = [name for name in columns if name not in col_names]
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(col_names)})))"
    ).selectExpr(*columns)


def safe_divide(dividend: str, divisor: str) -> str:
    """Return a floating-point division expression that is null where the divisor is 0."""
    return f"try_divide(double({dividend}), double({divisor}))"


def wide(amount: str) -> str:
    """Cast ``amount`` to ``WIDE_MONEY``, the type used for balances and sums."""
    return f"CAST({amount} AS {WIDE_MONEY})"


def money_sum(amount: str, where: str | None = None) -> str:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return wide(f"coalesce(sum({amount}){filter_clause}, 0)")


def money_units(amount: str) -> str:
    """Convert a ``MONEY`` amount to an unscaled integer, in units of 0.0001."""
    return f"bigint({amount} * 10000)"
