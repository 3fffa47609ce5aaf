"""Machine learning jobs that train and apply models on trade outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.expressions import IS_BUY
from tallyhall.models import rejection_risk, segments, volume_forecast
from tallyhall.models.anomalies import anomaly_scores
from tallyhall.models.holdout import split_last_dates
from tallyhall.models.recommendations import recommend
from tallyhall.sources.outputs import save
from tallyhall.sources.tables import read_outcomes, read_table, read_trades
from tallyhall.workspace import resolve_output_dir


def rejection_risk_model(
    spark: SparkSession, tables: str, out: str | None = None, test_dates: int = 2
) -> DataFrame:
    """Train and save a rejection risk model, then score the requests from the last ``test_dates`` dates."""
    model_dir = resolve_output_dir(spark, "rejection_risk_model", out)
    train_df, test_df = split_last_dates(read_outcomes(spark, tables), test_dates)
    rejection_risk.train(train_df, model_dir)
    return rejection_risk.score(test_df, model_dir).selectExpr(
        "seq", "holder", "NOT accepted AS rejected", "risk"
    )


def holder_segments(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Cluster holders into five segments by trading behavior, and write a summary of each segment."""
    holder_segments_df = segments.segment_holders(read_outcomes(spark, tables))
    save(
        resolve_output_dir(spark, "holder_segments", out),
        segments=segments.describe_segments(holder_segments_df),
    )
    return holder_segments_df


def symbol_recommendations(
    spark: SparkSession, tables: str, held_out_dates: int = 3
) -> DataFrame:
    """Recommend ten symbols each holder hasn't bought, training on all but the last ``held_out_dates`` dates."""
    train_df, _ = split_last_dates(read_outcomes(spark, tables), held_out_dates)
    return recommend(train_df.filter(f"accepted AND {IS_BUY}"))


def symbol_volume_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each symbol's hourly volume on the last trading day from the preceding days."""
    train_df, test_df = split_last_dates(
        read_trades(spark, tables).filter("shares > 0"), 1
    )
    return volume_forecast.join_actual_volume(
        volume_forecast.forecast_hourly_volume(train_df), test_df
    )


def trade_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each trade for price, size and timing anomalies to support compliance review."""
    return anomaly_scores(
        read_trades(spark, tables), read_table(spark, tables, "quote_responses")
    )
