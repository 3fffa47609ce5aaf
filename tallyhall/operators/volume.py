"""Traded volume per symbol and per time window, counting both buys and sells.

The simple aggregations accept both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import (
    IS_BUY,
    money_sum,
    safe_divide,
    aggregate_by,
    wide,
)
from tallyhall.functions.times import MICROS, micros_between, period_start, add_seconds
from tallyhall.relational.timeline import Timeline, running_max, total

# The live view's window duration, and the grace periods in seconds for which dropped late trades are reported.
WINDOW_SECONDS = 5
GRACE_PERIODS = (0, 1, 5, 30, 300, 3600)

AVG_PRICE = f"{safe_divide('traded_value', 'share_volume')} AS avg_price"
_SUMS = (
    "sum(shares) AS share_volume",
    f"{money_sum('transaction_value')} AS traded_value",
)
_SUMMED_AVG_PRICE = (
    f"{safe_divide('sum(transaction_value)', 'sum(shares)')} AS avg_price"
)


def symbol_volume(trades: DataFrame, *aggregates: str) -> DataFrame:
    """Aggregate shares, value, volume-weighted average price (VWAP), and buy and sell counts per symbol."""
    side_counts = (
        f"count_if({IS_BUY}) AS purchases",
        f"count_if(NOT {IS_BUY}) AS sales",
    )
    return aggregate_by(
        trades, ["symbol"], *_SUMS, _SUMMED_AVG_PRICE, *side_counts, *aggregates
    )


def running_symbol_volume(trades: DataFrame) -> DataFrame:
    """Return the running ``symbol_volume`` of each trade's symbol, up to and including that trade."""
    running_totals = Timeline.of(trades, ["symbol"]).running(
        trades,
        share_volume=total("shares"),
        traded_value=total("transaction_value"),
        purchases=total(f"int({IS_BUY})"),
        sales=total(f"int(NOT {IS_BUY})"),
    )
    value_expr = f"{wide('traded_value')} AS traded_value"
    return running_totals.selectExpr(
        "seq", "symbol", "share_volume", value_expr, AVG_PRICE, "purchases", "sales"
    )


def with_window(trades: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add the epoch-aligned tumbling window ``[window_start, window_end)`` that contains each trade's ``ts``."""
    start = period_start("ts", window_seconds)
    return trades.selectExpr(
        "*",
        f"{start} AS window_start",
        f"{add_seconds(start, window_seconds)} AS window_end",
    )


def window_volume(trades: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Aggregate trade count, shares, value and VWAP per symbol and window, including late trades."""
    group_keys = ["symbol", "window_start", "window_end"]
    return aggregate_by(
        with_window(trades, window_seconds),
        group_keys,
        "count(*) AS trades",
        *_SUMS,
        _SUMMED_AVG_PRICE,
    )


def with_lateness(
    trades: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    arrival_order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add each trade's window, the ``stream_time`` at its arrival, and ``late_us``.

    Stream time is the maximum ``ts`` of all earlier trades, across symbols. ``late_us`` is stream time
    minus the window end: negative while the window is open, null for the first trade.
    """
    with_stream_time = Timeline.of(trades, [], arrival_order).running(
        trades, stream_time=running_max("ts", before=True)
    )
    return with_window(with_stream_time, window_seconds).selectExpr(
        "*", f"{micros_between('window_end', 'stream_time')} AS late_us"
    )


def is_late(grace_seconds: int = 0) -> str:
    """Build a SQL predicate for ``with_lateness`` rows that arrived after their window and grace period ended."""
    return f"coalesce(late_us >= {grace_seconds * MICROS}L, false)"


def running_window_volume(
    trades: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the running totals per symbol and window after each trade, excluding late trades."""
    timeline = Timeline.of(
        with_window(trades, window_seconds), ["symbol", "window_start"]
    )
    on_time_trades = with_lateness(trades, window_seconds).filter(f"NOT {is_late()}")
    running_totals = timeline.running(
        on_time_trades,
        share_volume=total("shares"),
        traded_value=total("transaction_value"),
    )
    return running_totals.selectExpr(
        "seq", "symbol", "window_start", "share_volume", AVG_PRICE
    )


def late_drops_by_grace_period(
    trades: DataFrame,
    grace_periods: Sequence[int] = GRACE_PERIODS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Summarize the late trades the windowed view would drop under each grace period, in a single pass."""
    drop_metrics = (
        f"""struct({grace_seconds}L AS grace_seconds,
            count_if({is_late(grace_seconds)}) AS lost_trades,
            coalesce(sum(shares) FILTER (WHERE {is_late(grace_seconds)}), 0) AS lost_shares,
            {money_sum("transaction_value", is_late(grace_seconds))} AS lost_value,
            {safe_divide(f"count_if({is_late(grace_seconds)})", "count(*)")} AS lost_fraction)"""
        for grace_seconds in grace_periods
    )
    summary = aggregate_by(
        with_lateness(trades, window_seconds),
        [],
        f"array({', '.join(drop_metrics)}) AS losses",
    )
    return summary.selectExpr("inline(losses)")
