"""Pairwise correlations and market betas of hourly returns.

Trades are first aggregated to one closing price per symbol and hour. All later steps scale with
the number of symbols and hours, not with the number of trades.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhall.functions.expressions import aggregate_by
from tallyhall.functions.times import HOUR, period_index
from tallyhall.operators.market import log_return
from tallyhall.relational.joins import prepare_lookup_table, shuffle_partition_count
from tallyhall.workspace import materialize

MIN_HOURS = 5
BLOCK_SYMBOLS = 256

# Floating-point tolerance for means of the same values summed in different orders.
_SUMMATION_EPSILON = 1e-15


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute the log return (``change``) from the previous close for each ``symbol`` and ``hour``."""
    closes = aggregate_by(
        trades.where("price > 0"),
        ["symbol", f"{period_index('ts', HOUR)} AS hour"],
        "max_by(price, struct(ts, seq)) AS close",
    )
    with_previous = closes.selectExpr(
        "*", "lag(close) OVER (PARTITION BY symbol ORDER BY hour) AS previous"
    )
    return_expr = f"{log_return('close', 'previous')} AS change"
    return with_previous.where("previous IS NOT NULL").selectExpr(
        "symbol", "hour", return_expr
    )


def market_betas(returns: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each symbol's return on the mean return of all symbols."""
    returns = materialize(returns)
    market_returns = prepare_lookup_table(
        aggregate_by(returns, ["hour"], "avg(change) AS market")
    )
    market_varies = f"max(market) - min(market) > {_SUMMATION_EPSILON}D"
    regressions = aggregate_by(
        returns.join(market_returns, "hour"),
        ["symbol"],
        "count(*) AS observations",
        f"IF({market_varies}, regr_intercept(change, market), NULL) AS alpha",
        f"IF({market_varies}, regr_slope(change, market), NULL) AS beta",
        f"IF({market_varies} AND min(change) < max(change), regr_r2(change, market), NULL) AS r_squared",
    )
    return regressions.where(f"observations >= {MIN_HOURS}")


def return_correlations(
    returns: DataFrame, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Compute the return correlation of each pair of symbols over their common hours.

    The correlation matrix is computed in tiles: symbols are hashed into blocks, and each tile
    holds the series for one pair of blocks. This avoids generating a row per symbol pair and hour.
    """
    series = aggregate_by(
        returns, ["symbol"], "collect_list(struct(hour, change)) AS series"
    )
    series = materialize(series.where(f"size(series) >= {MIN_HOURS}"))
    num_blocks = max(1, math.ceil(series.count() / block_symbols))
    replicated = series.selectExpr(
        "*",
        f"pmod(xxhash64(symbol), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_blocks - 1})) AS partner",
    ).selectExpr(
        "symbol",
        "series",
        "block",
        "least(block, partner) AS first",
        "greatest(block, partner) AS second",
    )
    tiles = replicated.repartition(
        shuffle_partition_count(returns.sparkSession), "first", "second"
    ).groupBy("first", "second")
    correlations = tiles.applyInArrow(
        _correlate_tile,
        "one string, other string, common_hours bigint, correlation double",
    )
    return correlations.selectExpr(
        "least(one, other) AS symbol_a",
        "greatest(one, other) AS symbol_b",
        "common_hours",
        "correlation",
    )


def _correlate_tile(tile: pa.Table) -> pa.Table:
    series = tile["series"].combine_chunks()
    hours, returns = (field.to_numpy() for field in series.flatten().flatten())
    unique_hours, hour_indices = np.unique(hours, return_inverse=True)
    matrix = np.full((len(series), len(unique_hours)), np.nan)
    matrix[series.value_parent_indices().to_numpy(), hour_indices] = returns

    block_ids = tile["block"].to_numpy()
    left_block = tile["first"][0].as_py()
    right_block = tile["second"][0].as_py()
    left_rows = np.flatnonzero(block_ids == left_block)
    right_rows = np.flatnonzero(block_ids == right_block)
    counts = np.zeros((len(left_rows), len(right_rows)), np.int64)
    correlation = np.zeros(counts.shape)
    for i, left_row in enumerate(left_rows):
        valid_hours = np.flatnonzero(~np.isnan(matrix[left_row]))
        counts[i], correlation[i] = _correlate(
            matrix[left_row, valid_hours], matrix[np.ix_(right_rows, valid_hours)]
        )

    rows, cols = np.nonzero(
        (counts >= MIN_HOURS)
        & ((left_block != right_block) | (left_rows[:, None] < right_rows))
    )
    return pa.table(
        {
            "one": tile["symbol"].take(left_rows[rows]),
            "other": tile["symbol"].take(right_rows[cols]),
            "common_hours": counts[rows, cols],
            "correlation": pa.array(correlation[rows, cols], from_pandas=True),
        }
    )


def _correlate(
    series: np.ndarray, other_series: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observation counts and Pearson correlations of ``series`` with each row of ``other_series``.

    Missing values (NaN) in ``other_series`` are skipped. The correlation is NaN if either series is constant.
    """
    valid_mask = ~np.isnan(other_series)
    counts = valid_mask.sum(axis=1)

    def mean_center(values: np.ndarray) -> np.ndarray:
        # Subtract an observed value first so that a constant series centers to exactly zero.
        shifted = np.where(
            valid_mask,
            values - values[np.arange(len(values)), valid_mask.argmax(axis=1)][:, None],
            0.0,
        )
        return np.where(
            valid_mask, shifted - (shifted.sum(axis=1) / counts)[:, None], 0.0
        )

    with np.errstate(invalid="ignore"):
        x = mean_center(np.broadcast_to(series, other_series.shape))
        y = mean_center(other_series)
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return counts, np.clip(correlation, -1.0, 1.0)
