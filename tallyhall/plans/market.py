"""Market data jobs that compute price and volume metrics per symbol."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import comovement, market
from tallyhall.operators.catalogs import get_current_catalog, parse_screen_symbols
from tallyhall.sources.tables import read_outcomes, read_table, read_trades


def symbol_minute_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Build one-minute open, high, low, close and volume (OHLCV) bars per symbol."""
    return market.bars(read_trades(spark, tables), 60).withColumnRenamed(
        "bar_start", "minute_start"
    )


def top_symbols_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's top ten symbols by traded value, with company name and net buy value."""
    return market.daily_leaders(
        read_trades(spark, tables),
        get_current_catalog(read_table(spark, tables, "instruments")),
    )


def volume_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate outcomes and volume by day, instrument type and screen membership, with subtotals."""
    catalog_df = get_current_catalog(read_table(spark, tables, "instruments"))
    screen_symbols_df = parse_screen_symbols(read_table(spark, tables, "screen_lines"))
    return market.rollup(read_outcomes(spark, tables), catalog_df, screen_symbols_df)


def trailing_average_price(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the symbol's trailing one-minute volume and volume-weighted average price (VWAP) at each trade."""
    return market.trailing_volume(read_trades(spark, tables))


def trade_quote_slippage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each trade's slippage against the latest vendor quote as of the trade time."""
    return market.slippage(
        read_trades(spark, tables), read_table(spark, tables, "quote_responses")
    )


def symbol_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from trade-to-trade log returns."""
    return market.daily_volatility(read_trades(spark, tables))


def symbol_return_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation of hourly returns for each symbol pair with enough overlapping hours."""
    return comovement.return_correlations(
        comovement.hourly_returns(read_trades(spark, tables))
    )


def symbol_market_beta(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each symbol's beta by linear regression of its hourly returns on market returns."""
    return comovement.market_betas(
        comovement.hourly_returns(read_trades(spark, tables))
    )
