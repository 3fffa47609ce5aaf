"""Trade surveillance jobs that detect trading patterns for compliance review."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import surveillance
from tallyhall.sources.tables import read_trades


def day_trader_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Flag holders with at least four day trades (same-day buy and sell of a symbol) in five trading days."""
    return surveillance.day_trades(read_trades(spark, tables))


def crossing_trade_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of holders who repeatedly take opposite sides of matching trades."""
    return surveillance.find_rings(
        surveillance.crossing_links(read_trades(spark, tables))
    )


def symbol_rotation_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank symbols by PageRank over rotations, where a holder sells one symbol and then buys another."""
    return surveillance.rotation_ranks(read_trades(spark, tables))
