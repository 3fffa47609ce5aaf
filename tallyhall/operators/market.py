"""Market metrics from the brokerage's own trades: bars, benchmarks, rankings and volatility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.expressions import (
    IS_BUY,
    money_sum,
    money_units,
    safe_divide,
    aggregate_by,
    union_by_name,
    wide,
)
from tallyhall.functions.times import MICROS, micros_between, period_start, utc_date
from tallyhall.operators.quotes import classify_quotes
from tallyhall.operators.volume import AVG_PRICE
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.relational.timeline import Timeline, last, total
from tallyhall.workspace import materialize

TOP_SYMBOLS = 10
TRAILING_SECONDS = 60


def log_return(price: str, previous_price: str) -> str:
    """Build a log return expression. Prices are scaled to integers so equal ratios give identical results."""
    return f"ln({money_units(price)} / {money_units(previous_price)})"


def bars(trades: DataFrame, interval_seconds: int = 60) -> DataFrame:
    """Aggregate trades into OHLCV bars per symbol and interval."""
    price_filter = "FILTER (WHERE price IS NOT NULL)"
    return aggregate_by(
        trades,
        ["symbol", f"{period_start('ts', interval_seconds)} AS bar_start"],
        f"min_by(price, struct(ts, seq)) {price_filter} AS open_price",
        "max(price) AS high_price",
        "min(price) AS low_price",
        f"max_by(price, struct(ts, seq)) {price_filter} AS close_price",
        "count(*) AS trades",
        "sum(shares) AS share_volume",
        f"{safe_divide('sum(transaction_value)', 'sum(shares)')} AS avg_price",
    )


def daily_leaders(
    trades: DataFrame, catalog: DataFrame, top_n: int = TOP_SYMBOLS
) -> DataFrame:
    """Return each day's ``top_n`` symbols by traded value, with their share of the daily total."""
    daily = aggregate_by(
        trades,
        [f"{utc_date('ts')} AS trade_date", "symbol"],
        f"{money_sum('transaction_value')} AS traded_value",
        f"{money_sum(f'IF({IS_BUY}, transaction_value, -transaction_value)')} AS net_bought",
        "count(DISTINCT holder) AS holders",
    )
    daily = materialize(daily)
    day_totals = aggregate_by(daily, ["trade_date"], "sum(traded_value) AS day_value")
    rank_expr = "row_number() OVER (PARTITION BY trade_date ORDER BY traded_value DESC, symbol) AS place"
    ranked = daily.selectExpr("*", rank_expr)
    top_symbols = (
        ranked.filter(f"place <= {top_n}")
        .join(day_totals, "trade_date")
        .join(catalog, "symbol", "left")
    )
    return top_symbols.selectExpr(
        "trade_date",
        "bigint(place) AS place",
        "symbol",
        "company_name",
        "traded_value",
        "net_bought",
        "holders",
        f"{safe_divide('traded_value', 'day_value')} AS day_share",
    )


def rollup(
    outcomes: DataFrame, catalog: DataFrame, screen_symbols: DataFrame
) -> DataFrame:
    """Aggregate verdicts, volume and holders by date, instrument type and screen membership, with subtotals."""
    screen_flags = screen_symbols.selectExpr("symbol", "true AS on_screen")
    attributes = prepare_lookup_table(
        catalog.select("symbol", "instrument_type").join(screen_flags, "symbol", "full")
    )
    dimensions = {
        "trade_date": utc_date("ts"),
        "instrument_type": "coalesce(instrument_type, 'unknown')",
        "on_screen": "coalesce(on_screen, false)",
    }
    # Pre-aggregate by holder, because the cube expands each input row into eight grouping sets.
    per_holder = aggregate_by(
        outcomes.drop("instrument_type").join(attributes, "symbol", "left"),
        [*(f"{expr} AS {name}" for name, expr in dimensions.items()), "holder"],
        "count_if(accepted) AS accepted",
        "count_if(NOT accepted) AS rejected",
        "sum(shares) FILTER (WHERE accepted) AS shares",
        "sum(transaction_value) FILTER (WHERE accepted) AS value",
    )
    agg_exprs = (
        "sum(accepted) AS accepted",
        "sum(rejected) AS rejected",
        "coalesce(sum(shares), 0) AS share_volume",
        f"{money_sum('value')} AS traded_value",
        "count(DISTINCT holder) AS holders",
    )
    return per_holder.cube(*dimensions).agg(*map(F.expr, agg_exprs))


def trailing_volume(
    trades: DataFrame, window_seconds: int = TRAILING_SECONDS
) -> DataFrame:
    """For each trade, compute its symbol's volume and average price over the trailing ``window_seconds``.

    A sliding window frame would be re-aggregated for every trade. Instead, each trade is added to a running
    sum at its ts and subtracted ``window_seconds`` later. Its result is the sum after all updates at its ts.
    """
    ts_micros = "unix_micros(ts)"
    events = trades.selectExpr(
        "seq",
        "symbol",
        "shares",
        "transaction_value",
        f"stack(3, {ts_micros}, 1Y, {ts_micros} + {window_seconds * MICROS}L, -1Y, {ts_micros}, 0Y) AS (micros, step)",
    )
    running_totals = Timeline.of(
        events, ["symbol"], ["micros", "bigint(step = 0)", "seq"]
    ).running(
        events,
        trades=total("step"),
        share_volume=total("step * bigint(shares)"),
        traded_value=total(
            "CASE step WHEN 1 THEN transaction_value WHEN -1 THEN -transaction_value END"
        ),
    )
    return running_totals.filter("step = 0").selectExpr(
        "seq",
        "symbol",
        "timestamp_micros(micros) AS ts",
        "trades",
        "share_volume",
        AVG_PRICE,
    )


def with_latest_quote(trades: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``quote``: the seq, ts and price of the symbol's latest positive quote as of the trade's ts.

    This as-of join unions trades and quotes and orders them per symbol, avoiding a range join.
    """
    quotes = classify_quotes(responses).filter("price > 0")
    trades = trades.selectExpr("*", "1L AS is_trade")
    quote_keys = ("symbol", "ts", "seq", "0L AS is_trade")
    raw_events = union_by_name(trades, responses.selectExpr(*quote_keys))
    timeline = Timeline.of(
        raw_events, ["symbol"], ["unix_micros(ts)", "is_trade", "seq"]
    )
    events = union_by_name(trades, quotes.selectExpr(*quote_keys, "price").distinct())
    with_quotes = timeline.running(
        events, quote=last("IF(is_trade = 0, struct(seq, ts, price), NULL)")
    )
    return with_quotes.filter("is_trade = 1").drop("is_trade")


def slippage(trades: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute each trade's slippage against the latest vendor quote; negative means price improvement."""
    return with_latest_quote(trades, responses).selectExpr(
        "seq",
        "symbol",
        "price",
        "quote.seq AS quote_seq",
        "quote.price AS quote_price",
        f"{micros_between('quote.ts', 'ts')} AS quote_age_us",
        f"{wide(f'IF({IS_BUY}, price - quote.price, quote.price - price) * shares')} AS slippage",
    )


def daily_volatility(trades: DataFrame) -> DataFrame:
    """Compute realized volatility per symbol and day from the log returns between consecutive trades."""
    prices = trades.filter("price > 0").selectExpr(
        "symbol", f"{utc_date('ts')} AS trade_date", "ts", "seq", "price"
    )
    keys = ["symbol", "trade_date"]
    with_previous = Timeline.of(prices, keys, ["unix_micros(ts)", "seq"]).running(
        prices, previous=last("price", before=True)
    )
    returns = with_previous.filter("previous IS NOT NULL").selectExpr(
        *keys, f"{log_return('price', 'previous')} AS move"
    )
    return aggregate_by(
        returns,
        keys,
        "count(*) AS moves",
        "sqrt(sum(move * move)) AS volatility",
        "max(abs(move)) AS largest_move",
    )
