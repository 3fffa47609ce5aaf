"""Approximate aggregation jobs that accept a stated error bound to reduce shuffle size."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import estimates
from tallyhall.operators.requests import well_formed_requests
from tallyhall.sources.outputs import save
from tallyhall.sources.tables import read_for_parsing, read_trades
from tallyhall.workspace import resolve_output_dir


def approx_active_holders(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Save a distinct-holder sketch per symbol and day, and estimate all rollups from those sketches."""
    sketches = estimates.daily_holder_sketches(read_trades(spark, tables))
    saved_tables = save(
        resolve_output_dir(spark, "approx_active_holders", out),
        holder_sketches=sketches,
    )
    return estimates.active_holders(saved_tables["holder_sketches"])


def approx_trade_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and upper percentiles of trade value per symbol and side."""
    return estimates.value_quantiles(read_trades(spark, tables))


def approx_heavy_hitters(spark: SparkSession, tables: str) -> DataFrame:
    """Find the holders and symbols that account for at least 0.1% of requests, with estimated counts."""
    return estimates.heavy_hitters(
        well_formed_requests(read_for_parsing(spark, tables, "request_log"))
    )
