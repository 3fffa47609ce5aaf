"""Tests that skew-handling utilities match standard Spark results and distribute hot keys across tasks."""

import random

import numpy as np
import pytest

from tallyhall.operators.audits import snapshot_checks
from tallyhall.relational.graphs import DAMPING, connected_components, page_rank
from tallyhall.relational.joins import (
    prepare_lookup_table,
    tiled_join,
    deduplicate_by_key,
)
from tallyhall.relational.timeline import Timeline, last, running_max, total
from tallyhall.settings import BROADCAST_BYTES, EDGES_PER_TASK
from tallyhall.sources.tables import read_snapshots
from tests.support import assert_same_rows, collect_sorted_rows

ROWS = 9_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one key has a third of the rows and `seq` has outliers at both extremes."""
    return spark.range(ROWS, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 500)) AS name",
        "CASE id WHEN 0 THEN -9223372036854775808L WHEN 3 THEN 9223372036854775807L ELSE id * id END AS seq",
        "IF(id % 7 = 0 OR id BETWEEN 3000 AND 6000, NULL, hash(id) % 1000) AS amount",
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", [["name"], []])
@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("before", [False, True])
def test_timeline_matches_window_functions(skewed, keys, backward, before):
    actual_df = Timeline.of(skewed, keys).running(
        skewed,
        backward=backward,
        so_far=total("amount", before=before),
        highest=running_max("amount", before=before),
        recent=last("amount", before=before),
    )
    window = f"""OVER ({"PARTITION BY name" if keys else ""} ORDER BY seq {"DESC" if backward else ""}
        ROWS BETWEEN UNBOUNDED PRECEDING AND {"1 PRECEDING" if before else "CURRENT ROW"})"""
    expected_df = skewed.selectExpr(
        "*",
        f"sum(amount) {window} AS so_far",
        f"max(amount) {window} AS highest",
        f"last(amount, true) {window} AS recent",
    )
    assert_same_rows(actual_df, expected_df)


def test_timeline_splits_only_hot_key_into_small_slices(skewed):
    timeline = Timeline.of(skewed, ["name"])
    slices = skewed.selectExpr("name", f"{timeline.slice_number} AS slice").groupBy(
        "name", "slice"
    )
    slice_sizes = collect_sorted_rows(slices.count())
    assert {
        name for name, slice_number, _ in slice_sizes if slice_number is not None
    } == {"hot"}
    assert max(size for _, _, size in slice_sizes) < ROWS / 16


def test_small_lookup_table_uses_broadcast_join(skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        skewed.join(prepare_lookup_table(skewed.groupBy("name").count()), "name")
    )


def test_large_lookup_table_uses_skew_join(skewed, setting):
    with (
        setting(BROADCAST_BYTES.key, 100),
        setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"),
        setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2),
        setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        plan = get_executed_plan(
            skewed.join(prepare_lookup_table(skewed.groupBy("name").count()), "name")
        )
    assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan


def test_snapshot_audit_uses_skew_join_in_default_session(plain_session, datasets):
    plain_session.conf.set(BROADCAST_BYTES.key, 100)
    plain_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    plain_session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    plain_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    snapshots_df = read_snapshots(plain_session, datasets["medium"]).repartition(6)
    skewed_df = snapshots_df.selectExpr(
        "* EXCEPT (holder)", "IF(xxhash64(seq) % 3 = 0, 'hot', holder) AS holder"
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(snapshot_checks(skewed_df))


def test_tiled_join_matches_standard_join_and_distributes_hot_key(spark):
    left_df = spark.range(300).selectExpr("IF(id < 200, 0, id) AS name", "id AS one")
    right_df = spark.range(260).selectExpr("IF(id < 150, 0, id) AS name", "id AS other")
    joined_df = tiled_join(left_df, right_df, ["name"], tile_rows=20)
    assert_same_rows(joined_df, left_df.join(right_df, "name"))
    partition_sizes = collect_sorted_rows(
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(partition_sizes)[0] < 200 * 150 / 3


@pytest.mark.parametrize("edges_per_task", [1, 20, 1000])
def test_connected_components_of_chain_star_and_cycle(spark, setting, edges_per_task):
    nodes = [f"n{i:03d}" for i in range(90)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:50]
    star = nodes[50:80]
    cycle = nodes[80:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low string, high string"
    )
    with setting(EDGES_PER_TASK.key, edges_per_task), setting(
        "spark.sql.execution.arrow.maxRecordsPerBatch", 1
    ):
        actual = collect_sorted_rows(connected_components(edges_df))
    assert actual == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


@pytest.mark.parametrize("edges_per_task", [30, 1000])
def test_page_rank_matches_closed_form_solution(spark, setting, edges_per_task):
    weights = np.random.default_rng(5).integers(0, 4, (12, 12))
    weights[:3] = weights[:, 0] = 0
    edges = [
        (f"{src:02d}", f"{dst:02d}", int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    edges += [(None, f"{node:02d}", 1) for node in range(12)]
    with setting(EDGES_PER_TASK.key, edges_per_task):
        ranks = collect_sorted_rows(
            page_rank(
                spark.createDataFrame(
                    edges, "source string, node string, weight bigint"
                )
            )
        )
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    raw_scores = np.linalg.solve(
        np.eye(12) - DAMPING * transition_matrix.T, np.ones(12)
    )
    assert [score for _, score in ranks] == pytest.approx(
        raw_scores / raw_scores.sum(), abs=1e-10
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_removes_duplicates_with_and_without_broadcast(spark, setting, broadcast_bytes):
    keys_df = spark.range(300).selectExpr("nullif(id % 280, 7) AS seq")
    df = keys_df.selectExpr("seq", "array(string(seq)) AS wide")
    with setting(BROADCAST_BYTES.key, broadcast_bytes):
        assert_same_rows(deduplicate_by_key(df, "seq"), df.distinct())
