"""Connected components and PageRank on edge lists.

Both algorithms use iterative joins and materialize every iteration. Within an iteration, each task
first processes its own edges locally, like a combiner. This saves iterations and does not affect the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.settings import EDGES_PER_TASK
from tallyhall.workspace import materialize, stored

DAMPING = 0.85

# PageRank has converged once an iteration changes less than this fraction of the total score.
SCORE_TOLERANCE = 1e-11

_BLOCK_SCORES_SCHEMA = "node string, leads_on boolean, score double, moved double"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``low``, ``high``) with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in a
    logarithmic number of iterations even on a long chain. Self-loops are ignored.
    """
    edges = edges_df.select("low", "high")
    while True:
        edges = _contract_local_edges(stored(edges))
        endpoints = edges.selectExpr("explode(array(low, high)) AS node", "low")
        nodes = stored(
            aggregate_by(
                endpoints,
                ["node"],
                "min(low) AS least",
                "min(low) = max(low) AS in_one_star",
            )
        )
        if nodes.filter("NOT in_one_star").isEmpty():
            return nodes.selectExpr("node", "least AS component")
        large_star = edges.join(
            prepare_lookup_table(nodes.selectExpr("node AS low", "least")), "low"
        ).select("high", "least")
        large_star = stored(large_star)
        small_star = large_star.join(
            prepare_lookup_table(
                aggregate_by(large_star, ["high"], "min(least) AS low")
            ),
            "high",
        )
        edges = small_star.selectExpr(
            "low", "IF(least = low, high, least) AS high"
        ).distinct()


def merge_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components connected by the edges (``src``, ``dst``), labeling each with its smallest node index."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def page_rank(edges: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges (``source``, ``node``, ``weight``).

    Every node must appear in ``node``; a row with a null source declares a node without adding an edge.
    Dangling nodes distribute their score evenly over all nodes. Nodes are hash-partitioned into blocks.
    Each iteration sums cross-block contributions with a join, then iterates each block to convergence.
    """
    num_blocks = _tasks(edges)

    def block_id_expr(node_col: str) -> str:
        return f"pmod(xxhash64({node_col}), {num_blocks})"

    out_weights = prepare_lookup_table(
        aggregate_by(
            edges.filter("source IS NOT NULL"), ["source"], "sum(weight) AS outgoing"
        )
    )
    transitions = materialize(
        edges.join(out_weights, "source").selectExpr(
            "source", "node", "weight / outgoing AS chance"
        )
    )
    intra_block, cross_block = (
        transitions.filter(f"{block_id_expr('source')} {op} {block_id_expr('node')}")
        for op in ("=", "!=")
    )
    endpoints = union_by_name(
        edges.select("node"),
        transitions.selectExpr("source AS node", "true AS leads_on"),
    )
    scores = materialize(
        aggregate_by(
            endpoints,
            ["node"],
            "count(leads_on) > 0 AS leads_on",
            "1D AS score",
            "1D AS moved",
        )
    )
    while True:
        agg_exprs = (
            "count(*)",
            "sum(score)",
            "sum(IF(leads_on, score, 0))",
            "sum(moved)",
        )
        num_nodes, total_score, non_dangling_score, delta = scores.selectExpr(
            *agg_exprs
        ).first()
        scores = scores.selectExpr(
            "node", "leads_on", f"score / {total_score or 1}D AS score"
        )
        if not num_nodes or delta < SCORE_TOLERANCE:
            return scores.drop("leads_on")
        contributions = cross_block.join(
            scores.selectExpr("node AS source", "score"), "source"
        )
        incoming_scores = aggregate_by(
            union_by_name(
                contributions.selectExpr("node", "score * chance AS inflow"), scores
            ),
            ["node"],
            f"{(1 - DAMPING * non_dangling_score / total_score) / num_nodes}D + {DAMPING}D * coalesce(sum(inflow), 0) AS arriving",
            "max(score) AS score",
            "max(leads_on) AS leads_on",
        )
        grouped = (
            union_by_name(incoming_scores, intra_block)
            .selectExpr("*", f"{block_id_expr('node')} AS block")
            .groupBy("block")
        )
        scores = materialize(
            grouped.applyInArrow(_solve_block_scores, _BLOCK_SCORES_SCHEMA)
        )


def _tasks(edges: DataFrame) -> int:
    return max(math.ceil(edges.count() / EDGES_PER_TASK.get(edges.sparkSession)), 1)


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving the connected components."""
    target_batch_rows = 2 * EDGES_PER_TASK.get(edges.sparkSession)

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            while (
                len(batch) < target_batch_rows
                and (next_batch := next(batches, None)) is not None
            ):
                batch = pa.concat_batches([batch, next_batch])
            nodes = pa.concat_arrays(batch.columns).unique().sort()
            indices = np.arange(len(nodes))
            roots = merge_component_labels(
                indices,
                *(pc.index_in(column, nodes).to_numpy() for column in batch.columns),
            )
            yield pa.record_batch({"low": nodes.take(roots), "high": nodes}).filter(
                roots != indices
            )

    return stored(
        edges.coalesce(_tasks(edges)).mapInArrow(contract_to_stars, edges.schema)
    )


def _solve_block_scores(block: pa.Table) -> pa.Table:
    """Iterate one block's scores to convergence, holding external contributions (``arriving``) fixed."""
    nodes = block.filter(block["source"].is_null())
    transitions = block.filter(block["source"].is_valid())
    src, dst = (
        pc.index_in(transitions[column], nodes["node"].combine_chunks()).to_numpy()
        for column in ("source", "node")
    )
    probabilities = transitions["chance"].to_numpy()
    incoming = nodes["arriving"].to_numpy()
    initial = nodes["score"].to_numpy()
    scores, delta = initial, 1.0
    while delta >= SCORE_TOLERANCE * scores.sum() / 10:
        previous = scores
        scores = incoming + DAMPING * np.bincount(
            dst, scores[src] * probabilities, len(nodes)
        )
        delta = np.abs(scores - previous).sum()
    node_deltas = np.abs(scores - initial)
    return pa.table(
        {
            "node": nodes["node"],
            "leads_on": nodes["leads_on"],
            "score": scores,
            "moved": node_deltas,
        }
    )
