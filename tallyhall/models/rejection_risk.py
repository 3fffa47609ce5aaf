"""Estimate the probability that a request is rejected, without live account state.

Fits a logistic regression per trade side on the request's size, the holder's historical rejection
rates, and whether the holder has traded the symbol. A training row's history features exclude its
own day to prevent label leakage.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from tallyhall.functions.expressions import IS_BUY, aggregate_by, union_by_name
from tallyhall.functions.times import DAY, period_index
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.sources.outputs import replacing, save
from tallyhall.workspace import cached

# Prior for smoothing a holder's rejection rates: a pseudocount of requests and their rejection rate.
PRIOR_REQUESTS = 5
PRIOR_RATE = 0.1

_COUNTS = {
    "buys": f"count_if({IS_BUY})",
    "rejected_buys": f"count_if({IS_BUY} AND NOT accepted)",
    "sells": f"count_if(NOT {IS_BUY})",
    "rejected_sells": f"count_if(NOT {IS_BUY} AND NOT accepted)",
}
_DAY = f"{period_index('ts', DAY)} AS day"


def _log_odds(rejected_count: str, request_count: str) -> str:
    smoothed_rejections = (
        f"coalesce({rejected_count}, 0) + {PRIOR_REQUESTS * PRIOR_RATE}D"
    )
    return f"ln(({smoothed_rejections}) / (coalesce({request_count}, 0) + {PRIOR_REQUESTS} - ({smoothed_rejections})))"


_SIGNALS = {
    "constant": "1D",
    "log_shares": "log1p(abs(double(shares)))",
    "log_value": "log1p(abs(double(transaction_value)))",
    "side_odds": _log_odds(
        f"IF({IS_BUY}, rejected_buys, rejected_sells)", f"IF({IS_BUY}, buys, sells)"
    ),
    "holder_odds": _log_odds("rejected_buys + rejected_sells", "buys + sells"),
    "experience": "log1p(coalesce(buys + sells - rejected_buys - rejected_sells, 0))",
    "new_symbol": "IF(first_day != day OR last_day != day, 0D, 1D)",
}
_TERMS = [
    *_SIGNALS,
    "log_shares * log_shares",
    "log_value * log_value",
    "new_symbol * experience",
]
_FEATURES = [f"IF({IS_BUY}, {term}, 0D)" for term in _TERMS] + [
    f"IF({IS_BUY}, 0D, {term})" for term in _TERMS[1:]
]


def _with_features(requests: DataFrame) -> DataFrame:
    signals = requests.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _SIGNALS.items())
    )
    return signals.selectExpr("*", f"array({', '.join(_FEATURES)}) AS features")


def train(outcomes: DataFrame, model_dir: str) -> None:
    """Fit the model on ``outcomes`` and save it to ``model_dir`` with the history tables needed for scoring."""
    with_day = outcomes.selectExpr("*", _DAY)
    count_exprs = [f"{expr} AS {name}" for name, expr in _COUNTS.items()]
    traded = aggregate_by(
        with_day.filter("accepted"),
        ["holder", "symbol"],
        "min(day) AS first_day",
        "max(day) AS last_day",
    )
    history = save(
        model_dir,
        holders=aggregate_by(with_day, ["holder"], *count_exprs),
        traded=traded,
    )
    other_day_counts = aggregate_by(
        with_day, ["holder", "day"], *count_exprs
    ).selectExpr(
        "holder",
        "day",
        *(
            f"sum({name}) OVER (PARTITION BY holder) - {name} AS {name}"
            for name in _COUNTS
        ),
    )
    enriched = with_day.join(prepare_lookup_table(other_day_counts), ["holder", "day"])
    enriched = enriched.join(history["traded"], ["holder", "symbol"], "left")
    examples = _with_features(enriched).selectExpr(
        "double(NOT accepted) AS label", "features"
    )

    # Add one all-zero example per label so the fit is defined even if the history lacks a class.
    dummy_examples = outcomes.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", f"array_repeat(0D, {len(_FEATURES)}) AS features"
    )
    with cached(
        union_by_name(examples, dummy_examples).withColumn(
            "features", array_to_vector("features")
        )
    ) as examples:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, maxIter=12, tol=1e-3
        ).fit(examples)
    with replacing(outcomes.sparkSession, f"{model_dir}/regression") as output_path:
        model.save(output_path)


def score(requests: DataFrame, model_dir: str) -> DataFrame:
    """Add the rejection probability ``risk`` to ``requests``, using the model saved in ``model_dir``."""
    spark = requests.sparkSession
    enriched = (
        requests.selectExpr("*", _DAY)
        .join(spark.read.parquet(f"{model_dir}/holders"), "holder", "left")
        .join(spark.read.parquet(f"{model_dir}/traded"), ["holder", "symbol"], "left")
    )
    model = GeneralizedLinearRegressionModel.load(
        f"{model_dir}/regression"
    ).setPredictionCol("risk")
    scored = model.transform(
        _with_features(enriched).withColumn("features", array_to_vector("features"))
    )
    return scored.selectExpr(*requests.columns, "risk")
