"""Investment returns: FIFO tax lot matching and money-weighted growth."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tallyhall.functions.expressions import IS_BUY, money_sum, aggregate_by, wide
from tallyhall.functions.times import DAY, HOUR, MICROS, micros_between, period_index
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.relational.timeline import Timeline, last, total
from tallyhall.workspace import materialize

# Daily growth factors outside [1 / MAX_GROWTH, MAX_GROWTH] are reported as null.
MAX_GROWTH = 1000

# Number of Taylor series terms for intra-hour growth; enough for double precision up to MAX_GROWTH.
_SERIES_TERMS = 13
_MAX_NEWTON_STEPS = 100


def fifo_matches(trades: DataFrame) -> DataFrame:
    """Match sells to buy lots in first-in, first-out order.

    Per holder and symbol, buys form consecutive intervals of cumulative shares, as do sells.
    A buy and a sell match where their intervals overlap, beginning at the later start offset.
    A single pass ordered by start offset therefore finds every match without a range join.
    """
    columns = (
        "holder",
        "symbol",
        "seq",
        "ts",
        "shares",
        "price",
        f"{IS_BUY} AS is_buy",
    )
    lots = trades.filter("shares > 0").selectExpr(*columns)
    intervals = materialize(
        Timeline.of(lots, ["holder", "symbol", "is_buy"]).running(
            lots, stop=total("shares")
        )
    )
    lot_expr = "struct(seq, ts, price, stop)"
    lot_pairs = Timeline.of(
        intervals, ["holder", "symbol"], ["stop - shares", "bigint(is_buy)"]
    ).running(
        intervals,
        buy=last(f"IF(is_buy, {lot_expr}, NULL)"),
        sell=last(f"IF(is_buy, NULL, {lot_expr})"),
    )
    overlaps = lot_pairs.selectExpr(
        "*", "least(buy.stop, sell.stop) - (stop - shares) AS matched_shares"
    )
    return overlaps.filter(
        "buy IS NOT NULL AND sell IS NOT NULL AND matched_shares > 0"
    ).selectExpr(
        "sell.seq AS sell_seq",
        "buy.seq AS buy_seq",
        "holder",
        "symbol",
        "matched_shares",
        f"{wide('matched_shares * (sell.price - buy.price)')} AS gain",
        f"{micros_between('buy.ts', 'sell.ts')} AS held_us",
    )


def money_weighted_growth(trades: DataFrame) -> DataFrame:
    """Compute the daily growth factor that compounds each holder's buys to their value at final prices.

    The equation has one term per buy. To avoid collecting a skewed holder's buys in a single task,
    they are pre-aggregated by hour into the coefficients of a power series in the growth rate.
    The solver then receives at most one row per holder and hour.
    """
    priced = trades.filter("shares > 0 AND price > 0 AND transaction_value > 0")
    final_prices = prepare_lookup_table(
        aggregate_by(
            priced,
            ["symbol"],
            "max_by(price, seq) AS final_price",
            "max(ts) AS last_ts",
        )
    )
    end_day = final_prices.selectExpr(
        f"coalesce({period_index('max(last_ts)', DAY)} + 1, 0)"
    ).collect()[0][0]
    age_micros = f"({end_day * DAY * MICROS}L - unix_micros(ts))"
    buys = priced.filter(IS_BUY).join(final_prices, "symbol")
    hourly = aggregate_by(
        buys.selectExpr(
            "*", f"{age_micros} % {HOUR * MICROS}L / {DAY * MICROS}D AS odd_days"
        ),
        ["holder", f"{age_micros} div {HOUR * MICROS}L AS hours"],
        "count(*) AS buys",
        "sum(transaction_value) AS invested",
        "sum(shares * final_price) AS worth",
        f"array({', '.join(_series_coefficient(power) for power in range(_SERIES_TERMS))}) AS series",
    )
    per_holder = aggregate_by(
        hourly,
        ["holder"],
        "sum(buys) AS buys",
        f"{money_sum('invested')} AS invested",
        f"{money_sum('worth')} AS final_worth",
        "collect_list(array_prepend(series, hours / 24D)) AS terms",
    )
    solve_growth_udf = arrow_udf(_solve_growth, "double")
    with_growth = per_holder.withColumn(
        "growth", solve_growth_udf("terms", expr("double(final_worth)"))
    )
    growth_expr = "IF(final_worth = invested, 1D, growth) AS daily_growth"
    return with_growth.selectExpr(
        "holder", "buys", "invested", "final_worth", growth_expr
    )


def _series_coefficient(power: int) -> str:
    return f"sum(double(transaction_value) * pow(odd_days, {power})) / {math.factorial(power)}"


def _solve_growth(terms: pa.Array, worth: pa.Array) -> pa.Array:
    """Solve for the daily growth factors of a batch of holders using Newton's method.

    Each term is an age in days followed by its series coefficients. The method converges because
    the log of the compounded value is convex and increasing in the log growth rate.
    """
    term_matrix = terms.flatten().flatten().to_numpy().reshape(-1, _SERIES_TERMS + 1)
    days = term_matrix[:, 0]
    coeffs = term_matrix[:, 1:].T
    derivative_coeffs = np.polynomial.polynomial.polyder(coeffs)
    counts = terms.value_lengths().to_numpy()
    offsets = np.cumsum(counts) - counts
    log_target = np.log(worth.to_numpy())
    max_rate = math.log(MAX_GROWTH)

    rate = np.zeros(len(counts))
    for _ in range(_MAX_NEWTON_STEPS):
        term_rate = np.repeat(rate, counts)
        max_exponent = np.maximum.reduceat(term_rate * days, offsets)
        scale = np.exp(term_rate * days - np.repeat(max_exponent, counts))
        value, slope = (
            np.polynomial.polynomial.polyval(term_rate, c, tensor=False)
            for c in (coeffs, derivative_coeffs)
        )
        scaled_sum = np.add.reduceat(scale * value, offsets)
        gradient = np.add.reduceat(scale * (days * value + slope), offsets) / scaled_sum
        previous_rate = rate
        rate = np.clip(
            rate - (np.log(scaled_sum) + max_exponent - log_target) / gradient,
            -max_rate - 0.1,
            max_rate + 0.1,
        )
        if np.all(np.abs(rate - previous_rate) < 1e-13):
            break
    return pa.array(np.exp(rate), mask=np.abs(rate) > max_rate)
