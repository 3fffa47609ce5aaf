"""Forecast the next trading day's share volume per symbol and hour."""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import aggregate_by
from tallyhall.functions.times import DAY, period_index, utc_hour

# Trade count at which a symbol's own hourly profile and the market's are weighted equally.
PROFILE_PRIOR_TRADES = 20_000


def forecast_hourly_volume(trades: DataFrame) -> DataFrame:
    """Return a ``forecast`` for each symbol in ``trades`` and each UTC hour with any market activity.

    A symbol's mean daily volume is distributed by hourly profile. The profile of a thinly traded
    symbol is too noisy to use alone, so it is shrunk toward the market-wide profile.
    """
    bucketed = trades.selectExpr(
        "symbol",
        "shares",
        f"{period_index('ts', DAY)} AS day",
        f"{utc_hour('ts')} AS hour",
    )
    hourly_counts = aggregate_by(bucketed, ["day", "hour"], "count(*) AS trades")
    fraction_exprs = ", ".join(
        f"sum(trades) FILTER (WHERE hour = {hour}) / sum(trades)" for hour in range(24)
    )
    num_days, market_profile = hourly_counts.selectExpr(
        "count(DISTINCT day)", f"array({fraction_exprs})"
    ).collect()[0]

    hour_structs = ", ".join(
        f"struct({hour} AS hour_of_day, {fraction or 0}D AS market_share, sum(IF(hour = {hour}, shares, 0)) AS own)"
        for hour, fraction in enumerate(market_profile)
    )
    symbol_stats = aggregate_by(
        bucketed,
        ["symbol"],
        f"count(*) / (count(*) + {PROFILE_PRIOR_TRADES}) AS trust",
        "sum(shares) AS volume",
        f"array({hour_structs}) AS hours",
    )
    symbol_hours = symbol_stats.selectExpr(
        "symbol", "trust", "volume", "inline(hours)"
    ).filter("market_share > 0")
    forecast_expr = (
        f"(trust * own + (1 - trust) * volume * market_share) / {max(num_days, 1)}"
    )
    return symbol_hours.selectExpr(
        "symbol", "hour_of_day", f"{forecast_expr} AS forecast"
    )


def join_actual_volume(forecasts: DataFrame, trades: DataFrame) -> DataFrame:
    """Join ``forecasts`` to the actual volume of the day's ``trades``."""
    actual = aggregate_by(
        trades, ["symbol", f"{utc_hour('ts')} AS hour_of_day"], "sum(shares) AS actual"
    )
    joined = forecasts.join(actual, ["symbol", "hour_of_day"], "left")
    return joined.selectExpr(
        "symbol", "hour_of_day", "coalesce(actual, 0) AS actual", "forecast"
    )
