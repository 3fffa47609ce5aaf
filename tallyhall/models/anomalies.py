"""Anomaly scores for each trade's price, size and timing, relative to its holder and symbol.

Each component is scaled like a z-score, so 3 is unusual and 5 is extreme. Baselines are shrunk
toward the market-wide baseline so that a holder's first few trades don't all look anomalous.
"""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import aggregate_by
from tallyhall.functions.times import (
    DAY,
    MICROS,
    micros_between,
    period_index,
    utc_hour,
)
from tallyhall.operators.market import with_latest_quote
from tallyhall.relational.joins import prepare_lookup_table

REVIEW_THRESHOLD = 4.0

# Weight of the market-wide prior in each baseline, as a pseudocount of trades.
PRIOR_TRADES = 10

# Typical relative deviation of a price from others on the same day, and of a day-old quote from the price.
USUAL_PRICE_SPREAD = 0.01
DAILY_QUOTE_DRIFT = 0.02

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def anomaly_scores(trades: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each trade's three component scores, their Euclidean norm, and the largest component."""
    trade_columns = ("seq", "ts", "holder", "symbol", "side", "shares", "price")
    features = trades.selectExpr(
        *trade_columns,
        "ln(price) AS level",
        "log1p(abs(double(transaction_value))) AS size",
        f"{period_index('ts', DAY)} AS day",
        f"{utc_hour('ts')} AS hour",
    )
    baseline_aggs = (
        "count(*) AS trades",
        "avg(size) AS size_mean",
        "var_pop(size) AS size_variance",
        f"array({', '.join(f'count_if(hour = {hour})' for hour in range(24))}) AS hours",
    )
    market_stats = aggregate_by(features, [], *baseline_aggs).collect()[0]
    holder_stats = prepare_lookup_table(
        aggregate_by(features, ["holder"], *baseline_aggs)
    )
    daily_symbol_stats = aggregate_by(
        features,
        ["symbol", "day"],
        "count(level) AS day_prices",
        "percentile_approx(level, array(0.25, 0.5, 0.75), 1000) AS quartiles",
        "count(*) AS day_trades",
        "avg(size) AS day_size_mean",
        "var_pop(size) AS day_size_variance",
    )
    with_quotes = with_latest_quote(features, responses)
    enriched = with_quotes.join(holder_stats, "holder").join(
        prepare_lookup_table(daily_symbol_stats), ["symbol", "day"]
    )

    size_prior = (market_stats.size_mean or 0.0, market_stats.size_variance or 1.0)
    holder_size_score = _size_score("trades", "size_mean", "size_variance", *size_prior)
    symbol_size_score = _size_score(
        "day_trades", "day_size_mean", "day_size_variance", *size_prior
    )
    component_scores = enriched.selectExpr(
        *trade_columns,
        f"{_price_score()} AS price_score",
        f"sqrt({holder_size_score} * {symbol_size_score}) AS size_score",
        f"{_timing_score(market_stats.hours)} AS timing_score",
    )
    scored = component_scores.selectExpr(
        "*",
        "hypot(price_score, hypot(size_score, timing_score)) AS score",
        """CASE greatest(price_score, size_score, timing_score)
            WHEN price_score THEN 'price' WHEN size_score THEN 'size' ELSE 'timing' END AS main_cause""",
    )
    return scored.selectExpr("*", f"score >= {REVIEW_THRESHOLD} AS needs_review")


def _price_score() -> str:
    """Build SQL for the price's scaled deviation from the daily median or the latest quote, whichever is smaller."""
    observed_spread = f"(quartiles[2] - quartiles[0]) / {_NORMAL_IQR}D"
    sample_weight = "greatest(day_prices - 4, 0)"
    spread = f"({sample_weight} * {observed_spread} + {PRIOR_TRADES * USUAL_PRICE_SPREAD}D) / ({sample_weight} + {PRIOR_TRADES})"
    spread = f"greatest({spread}, {USUAL_PRICE_SPREAD / 10}D)"
    drift = f"{DAILY_QUOTE_DRIFT}D * sqrt({micros_between('quote.ts', 'ts')} / {DAY * MICROS}D)"
    median_deviation = (
        f"IF(day_prices >= 3, abs(level - quartiles[1]) / {spread}, NULL)"
    )
    return f"coalesce(least({median_deviation}, abs(level - ln(quote.price)) / hypot({spread}, {drift})), 0D)"


def _size_score(
    count_col: str,
    mean_col: str,
    variance_col: str,
    market_mean: float,
    market_variance: float,
) -> str:
    """Build SQL for the absolute leave-one-out z-score of a trade's log value within its group."""
    weight = f"({count_col} - 1 + {PRIOR_TRADES})"
    smoothed_mean = (
        f"({count_col} * {mean_col} - size + {PRIOR_TRADES * market_mean}D) / {weight}"
    )
    sum_squares = f"greatest({count_col} * ({variance_col} - pow(size - {mean_col}, 2) / greatest({count_col} - 1, 1)), 0)"
    return f"(abs(size - {smoothed_mean}) / sqrt(({sum_squares} + {PRIOR_TRADES * market_variance}D) / {weight}))"


def _timing_score(market_hourly_counts: list[int]) -> str:
    """Build SQL scoring how rare the trade's hour is relative to the holder's most active hour."""
    smoothed_total = sum(market_hourly_counts) + 24
    prior = f"array({', '.join(f'{PRIOR_TRADES * (count + 1) / smoothed_total}D' for count in market_hourly_counts)})"
    return f"sqrt(2 * ln((array_max(hours) + array_max({prior})) / (hours[hour] - 1 + {prior}[hour])))"
