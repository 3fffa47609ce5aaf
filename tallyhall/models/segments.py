"""Segment holders by trading behavior, using k-means on four standardized features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tallyhall.functions.expressions import IS_BUY, aggregate_by
from tallyhall.sources.outputs import run_concurrently
from tallyhall.workspace import materialize

SEGMENTS = 5

# K-means can converge to a poor local optimum, so keep the best of several initializations.
STARTS = 3

HABITS = {
    "log_requests": "ln(count(*))",
    "buy_share": f"count_if({IS_BUY}) / count(*)",
    "rejected_share": "count_if(NOT accepted) / count(*)",
    "log_value": "log1p(double(sum(abs(transaction_value))) / count(*))",
}


def segment_holders(outcomes: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return each holder's features and ``segment``. Zero-variance features are excluded from clustering."""
    holders = materialize(
        aggregate_by(
            outcomes,
            ["holder"],
            *(f"{expr} AS {name}" for name, expr in HABITS.items()),
        )
    )
    stddevs = holders.selectExpr(
        *(f"IF(min({name}) < max({name}), stddev_pop({name}), NULL)" for name in HABITS)
    )
    scaled_exprs = [
        f"{name} / {stddev}D"
        for name, stddev in zip(HABITS, stddevs.collect()[0])
        if stddev
    ]
    if not scaled_exprs:
        return holders.selectExpr("*", "0 AS segment")
    features = holders.withColumn(
        "features", array_to_vector(array(*map(F.expr, scaled_exprs)))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ).fit(features)

    models = run_concurrently(outcomes.sparkSession, fit, range(STARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def describe_segments(holders: DataFrame) -> DataFrame:
    """Return each segment's size and mean feature values."""
    return aggregate_by(
        holders,
        ["segment"],
        "count(*) AS holders",
        *(f"avg({name}) AS {name}" for name in HABITS),
    )
