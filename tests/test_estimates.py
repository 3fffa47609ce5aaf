"""Tests that sketch estimates stay within their documented error bounds, even at sketch capacity."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallyhall.operators import estimates
from tallyhall.plans import estimates as jobs
from tallyhall.plans import estimates_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def crowd(spark):
    """Create trades whose cardinality exceeds sketch capacity, with holders near the heavy-hitter thresholds."""
    return spark.range(400_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 3 = 0 THEN '' WHEN id % 999 = 1 THEN 'just heavy' WHEN id % 2010 = 2 THEN 'just light'
            ELSE string(id) END AS holder""",
        "string(id % 2) AS symbol",
        "timestamp_seconds(id) AS ts",
        "'BUY' AS side",
        "CAST(99999999999999.9999 - id * id * 0.0001 AS decimal(18,4)) AS transaction_value",
    )


def assert_holder_estimates(approx_rows, exact_rows):
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(approx[3] - exact[3]) <= 0.03 * exact[3]
        for approx, exact in zip(approx_rows, exact_rows)
    )


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_active_holders(spark, datasets, dataset):
    exact = run_sql(estimates_sql.EXACT_ACTIVE_HOLDERS, datasets[dataset])
    assert_holder_estimates(
        collect_sorted_rows(jobs.approx_active_holders(spark, datasets[dataset])),
        collect_sorted_rows(exact),
    )


def test_holder_sketches_stay_bounded_at_high_cardinality_and_ignore_duplicates(crowd):
    sketches_df = estimates.daily_holder_sketches(crowd)
    dated_df = crowd.selectExpr(
        "*", "date_from_unix_date(int(unix_seconds(ts) div 86400)) AS trade_date"
    )
    exact_df = dated_df.cube("symbol", "trade_date").agg(
        F.count("*"), count_distinct("holder")
    )
    assert_holder_estimates(
        collect_sorted_rows(estimates.active_holders(sketches_df)),
        collect_sorted_rows(exact_df),
    )
    assert (
        max(len(sketch) for (sketch,) in collect_sorted_rows(sketches_df, "sketch"))
        < 66_000
    )
    duplicated_sketches_df = estimates.daily_holder_sketches(
        crowd.union(crowd).repartition(3)
    )
    assert_same_rows(
        *(
            estimates.active_holders(df).drop("trades")
            for df in (duplicated_sketches_df, sketches_df)
        )
    )


def assert_quantiles(approx_rows, values):
    groups = defaultdict(list)
    for symbol, is_buy, value in values:
        groups[symbol, is_buy].append(value)
    assert {row[:2] for row in approx_rows} == set(groups)
    for symbol, is_buy, count, min_value, *quantiles, max_value in approx_rows:
        sorted_values = sorted(groups[symbol, is_buy])
        assert (count, min_value, max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert (
                min_rank <= max_rank
                and min_rank <= math.ceil((probability + 0.005) * count)
                and max_rank >= (probability - 0.005) * count // 1
            )


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_value_quantiles(spark, datasets, dataset):
    values = collect_sorted_rows(run_sql(estimates_sql.TRADE_VALUES, datasets[dataset]))
    assert_quantiles(
        collect_sorted_rows(
            jobs.approx_trade_value_quantiles(spark, datasets[dataset])
        ),
        values,
    )


def test_value_quantiles_with_high_cardinality_18_digit_decimals(crowd):
    trades_df = crowd.filter("holder = ''")
    values = collect_sorted_rows(
        trades_df.selectExpr("symbol", "true", "transaction_value")
    )
    assert_quantiles(collect_sorted_rows(estimates.value_quantiles(trades_df)), values)


def assert_heavy_hitters(approx_rows, counts):
    exact_counts = {(kind, item): count for kind, item, count in counts}
    total = sum(exact_counts.values()) // 2
    assert {key for key, count in exact_counts.items() if count >= 0.001 * total} <= {
        row[:2] for row in approx_rows
    }
    for kind, item, estimate, reported_total in approx_rows:
        assert reported_total == total
        assert (
            exact_counts[kind, item]
            >= 0.0005 * total
            >= abs(estimate - exact_counts[kind, item])
        )


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_heavy_hitters(spark, datasets, dataset):
    counts = collect_sorted_rows(
        run_sql(estimates_sql.EXACT_REQUEST_COUNTS, datasets[dataset])
    )
    assert_heavy_hitters(
        collect_sorted_rows(jobs.approx_heavy_hitters(spark, datasets[dataset])), counts
    )


def test_heavy_hitters_at_high_cardinality(crowd):
    counts_df = (
        crowd.unpivot([], ["holder", "symbol"], "kind", "item")
        .groupBy("kind", "item")
        .count()
    )
    assert_heavy_hitters(
        collect_sorted_rows(estimates.heavy_hitters(crowd)),
        zip(*counts_df.toArrow().to_pydict().values()),
    )
