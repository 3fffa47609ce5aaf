"""Cluster near-duplicate embeddings using an inverted multi-index with exact verification.

Each distinct vector is indexed in its nearest cell and probes its few nearest cells, initially as a
16-byte code. The full vector is shuffled only to cells where its code matched a similar one. Each task
compares the probing vectors with the indexed ones and returns only link counts and a spanning forest,
so pairs within a large cluster of near-duplicates are never shuffled. Skewed cells are split into tiles.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, pmod, xxhash64

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.llm.corpus import join_results
from tallyhall.llm.multi_index import MultiIndex, iter_row_blocks, normalize_vectors
from tallyhall.llm.sign_codes import SignCodes
from tallyhall.llm.task_side import broadcast_model
from tallyhall.llm.tiles import replicate_into_tiles, per_tile
from tallyhall.relational.graphs import connected_components, merge_component_labels
from tallyhall.relational.joins import prepare_lookup_table, shuffle_partition_count
from tallyhall.workspace import stored

_LOG = logging.getLogger(__name__)

# Spark orders NaN above infinity, so one comparison excludes both.
_COMPARABLE = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE) AND exists(embedding, x -> x != 0)"
_KEY = f"IF({_COMPARABLE}, named_struct('high', xxhash64(embedding), 'low', xxhash64(1, embedding)), NULL)"

_FINDINGS = "node bigint, links bigint, joined_to bigint"

# Row capacity multiplier for tiles that hold codes instead of full vectors.
_CODES_PER_VECTOR = 128


@dataclass(frozen=True)
class SearchConfig:
    """Settings for linking vectors with cosine similarity of at least ``threshold``, at a target ``recall``.

    The codebooks are fitted on at most ``sample_rows`` vectors and sized for about ``cell_rows`` vectors
    per cell, sample size permitting. Recall is measured by brute-force search for ``queries`` sampled
    vectors. A tile expects at most ``tile_rows`` indexed vectors and eight times as many probing vectors.
    """

    threshold: float = 0.95
    recall: float = 0.97
    cell_rows: int = 64
    sample_rows: int = 32_768
    queries: int = 512
    tile_rows: int = 1024
    seed: int = 0


class TunedIndex(NamedTuple):
    """A fitted index, the number of cells to probe per vector (``visits``), and the measured ``recall``."""

    index: MultiIndex
    visits: int
    recall: float


def cluster_embeddings(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` to (``vec_id``, ``embedding``) rows.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different dimensions are not linked to each other. Identical vectors are always linked,
    and each row counts as a separate vector even if its id is duplicated. ``component_id`` is null
    only if all ids in the component are null. All rows are preserved, and empty input gives empty
    output. Existing columns with the three output names are overwritten.
    """
    keyed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", f"{_KEY} AS key"
    )
    agg_exprs = [
        "any_value(embedding) AS embedding",
        "count(*) AS copies",
        "min(vec_id) AS least_id",
    ]
    distinct = aggregate_by(keyed, ["key"], *agg_exprs).where("key IS NOT NULL")
    vectors = stored(
        distinct.selectExpr(
            "*",
            "size(embedding) AS dimensions",
            "monotonically_increasing_id() AS node",
        )
    )

    # Dimensionalities whose vectors fit in one tile need no index, so a single job handles all the rare ones.
    large_groups = dict(
        vectors.groupBy("dimensions")
        .count()
        .where(f"count > {config.tile_rows}")
        .collect()
    )
    unindexed = vectors.where(~col("dimensions").isin(*large_groups)).withColumn(
        "cells", array("dimensions")
    )
    results = [
        _compare_in_tiles(
            unindexed.select("node", "copies", "embedding", "cells"), 1, config
        )
    ]
    for dimensions, count in large_groups.items():
        group = vectors.where(f"dimensions = {dimensions}").select(
            "node", "copies", "embedding"
        )
        results.append(
            _compare_neighbours(
                group, dimensions, tune_index(group, dimensions, count, config), config
            )
        )
    results = stored(union_by_name(*results))
    components = connected_components(
        results.selectExpr("joined_to AS low", "node AS high")
    )
    link_counts = aggregate_by(results, ["node"], "sum(links) AS links").join(
        components, "node"
    )
    linked = vectors.join(link_counts, "node", "left").selectExpr(
        "key",
        "least_id",
        "coalesce(component, node) AS component",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    linked = stored(linked.where("n_links > 0"))
    component_ids = prepare_lookup_table(
        aggregate_by(linked, ["component"], "min(least_id) AS component_id")
    )
    defaults = {"n_links": expr("0L"), "component_id": col("vec_id").cast("bigint")}
    clustered = join_results(
        embeddings, linked.join(component_ids, "component"), defaults, key=_KEY
    )
    return clustered.withColumn("kept", expr("vec_id <=> component_id"))


def tune_index(
    vectors: DataFrame, dimensions: int, count: int, config: SearchConfig
) -> TunedIndex:
    """Fit an index for ``count`` distinct vectors and find the smallest probe count that meets the target recall.

    The target must be met both for the queries' true neighbours among all vectors and for synthetic
    neighbours exactly at the threshold, in case the queries have no true neighbours. The actual search
    has higher recall, since either vector of a pair can find the other.
    """
    rng = np.random.default_rng(config.seed)
    sample_key = pmod(xxhash64(lit(config.seed), "embedding"), lit(2**53)) / 2**53
    sample_df = (
        vectors.where(sample_key < (2 * config.sample_rows + 64) / count)
        .orderBy(sample_key)
        .limit(config.sample_rows)
    )
    sample = normalize_vectors(
        sample_df.select("embedding").toArrow()["embedding"], dimensions
    )
    codebook_size = max(
        min(round(math.sqrt(count / config.cell_rows)), len(sample) // 8), 1
    )
    index = MultiIndex.fit(sample, codebook_size, rng)
    queries = sample[: config.queries]

    synthetic_cells = index.nearest_cells(
        _rotate_randomly(queries, config.threshold, rng), 1
    )
    synthetic_weights = pd.Series(
        1.0, np.concatenate(list(map(index.visits_to_reach, queries, synthetic_cells)))
    )
    recall_curves = [
        weights.groupby(level=0).sum().cumsum() / weights.sum()
        for weights in (
            synthetic_weights,
            _neighbour_probe_distribution(vectors, index, queries, config.threshold),
        )
        if len(weights)
    ]
    n_probes = max(
        int((curve >= config.recall - 1e-9).idxmax()) for curve in recall_curves
    )
    tuned = TunedIndex(
        index,
        n_probes,
        min(float(curve.loc[:n_probes].iloc[-1]) for curve in recall_curves),
    )
    _LOG.info(
        "Visiting %d of %d cells gives a measured recall of %.3f",
        n_probes,
        codebook_size**2,
        tuned.recall,
    )
    return tuned


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    noise = rng.normal(size=vectors.shape)
    noise -= vectors * (noise * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    ).clip(1e-9)


def _neighbour_probe_distribution(
    vectors: DataFrame, index: MultiIndex, queries: np.ndarray, threshold: float
) -> pd.Series:
    """Return the fractions of true neighbours by the probe count needed to find them, weighting queries equally."""
    get_model = broadcast_model(vectors.sparkSession, (index, queries))

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, queries = get_model()
        # Round probe counts up to these bins to bound the number of rows collected.
        bins = np.geomspace(1, index.side**2, 100).round().astype(int)
        for batch in batches:
            batch_vectors = normalize_vectors(batch["embedding"], queries.shape[1])
            primary_cells = index.nearest_cells(batch_vectors, 1)[:, 0]
            for query_id, (query, similarities) in enumerate(
                zip(queries, queries @ batch_vectors.T)
            ):
                neighbours = np.flatnonzero(similarities >= threshold)
                if len(
                    neighbours := neighbours[
                        (batch_vectors[neighbours] != query).any(axis=1)
                    ]
                ):
                    n_probes = bins[
                        np.searchsorted(
                            bins,
                            index.visits_to_reach(query, primary_cells[neighbours]),
                        )
                    ]
                    n_probes, n_pairs = np.unique(n_probes, return_counts=True)
                    yield pa.record_batch(
                        {
                            "query": np.full(len(n_probes), query_id),
                            "visits": n_probes,
                            "pairs": n_pairs,
                        }
                    )

    counts = vectors.select("embedding").mapInArrow(
        brute_force_search, "query bigint, visits bigint, pairs bigint"
    )
    counts = (
        aggregate_by(counts, ["query", "visits"], "sum(pairs) AS pairs")
        .toArrow()
        .to_pandas()
        .set_index("visits")
    )
    return counts["pairs"] / counts.groupby("query")["pairs"].transform("sum")


def _compare_neighbours(
    vectors: DataFrame, dimensions: int, tuned: TunedIndex, config: SearchConfig
) -> DataFrame:
    spark = vectors.sparkSession
    n_probes = tuned.visits
    get_model = broadcast_model(
        spark, (tuned.index, SignCodes(dimensions, config.threshold, config.seed))
    )

    @arrow_udf("cells array<int>, code binary")
    def encode_vectors(embeddings: pa.Array) -> pa.Array:
        (index, encoder), normalized = get_model(), normalize_vectors(
            embeddings, dimensions
        )
        cells = pa.ListArray.from_arrays(
            np.arange(len(normalized) + 1) * n_probes,
            index.nearest_cells(normalized, n_probes).ravel(),
        )
        return pa.StructArray.from_arrays(
            [cells, encoder.of(normalized)], ["cells", "code"]
        )

    encoded = stored(
        vectors.select("node", encode_vectors("embedding").alias("place")).select(
            "node", "place.*"
        )
    )
    codes_per_tile = _CODES_PER_VECTOR * config.tile_rows
    cells_per_bucket = max(
        min(
            codes_per_tile // config.cell_rows // 2,
            math.ceil(tuned.index.side**2 / shuffle_partition_count(spark)),
        ),
        1,
    )
    bucket_cells_expr = f"IF(is_left, filter(cells, cell -> cell DIV {cells_per_bucket} = bucket), slice(cells, 1, 1))"
    tiled = _assign_cell_tiles(encoded, cells_per_bucket, codes_per_tile).withColumn(
        "cells", expr(bucket_cells_expr)
    )
    code_matches = per_tile(
        tiled,
        lambda tile: get_model()[1].promising_cells(tile),
        "node bigint, cell int",
    )

    candidate_cells = aggregate_by(
        code_matches, ["node"], "collect_set(cell) AS promising"
    ).join(encoded, "node")
    pruned_cells_expr = "transform(cells, (cell, turn) -> IF(turn = 0 OR array_contains(promising, cell), cell, -1)) AS cells"
    candidates = stored(
        vectors.join(
            prepare_lookup_table(candidate_cells.selectExpr("node", pruned_cells_expr)),
            "node",
        )
    )
    return _compare_in_tiles(
        candidates, max(config.tile_rows // config.cell_rows // 2, 1), config
    )


def _compare_in_tiles(
    vectors: DataFrame, cells_per_bucket: int, config: SearchConfig
) -> DataFrame:
    tiled = _assign_cell_tiles(vectors, cells_per_bucket, config.tile_rows)
    return per_tile(
        tiled, lambda tile: _compare_tile(tile, config.threshold), _FINDINGS
    )


def _assign_cell_tiles(
    df: DataFrame, cells_per_bucket: int, tile_rows: int
) -> DataFrame:
    """Assign rows to tiles, bucketing consecutive cell ids so that one shuffled row can probe several ``cells``."""
    buckets_expr = f"explode(array_distinct(transform(array_remove(cells, -1), cell -> cell DIV {cells_per_bucket}))) AS bucket"
    probe_side = df.selectExpr("*", "true AS is_left", buckets_expr)
    index_side = df.selectExpr(
        "*", "false AS is_left", f"cells[0] DIV {cells_per_bucket} AS bucket"
    )
    return replicate_into_tiles(
        union_by_name(probe_side, index_side), "1", 8 * tile_rows, tile_rows
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = normalize_vectors(tile["embedding"], len(tile["embedding"][0]))
    nodes, copies, is_probe = (
        tile[name].to_numpy() for name in ("node", "copies", "is_left")
    )
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    primary_cells = cells[:, 0]
    link_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for cell in np.unique(primary_cells[~is_probe]):
        indexed_rows = np.flatnonzero(~is_probe & (primary_cells == cell))
        probe_rows = np.flatnonzero(is_probe & (cells == cell).any(axis=1))
        for probe_batch in (
            probe_rows[block]
            for block in iter_row_blocks(len(probe_rows), 4 * len(indexed_rows))
        ):
            is_match = vectors[probe_batch] @ vectors[indexed_rows].T >= threshold
            for source_cell in np.unique(
                primary_cells[probe_batch[is_match.any(axis=1)]]
            ):
                # Vectors that probe each other's cells are compared twice; count only the lower node id's probe.
                in_source = primary_cells[probe_batch] == source_cell
                probes_source = (cells[indexed_rows] == source_cell).any(axis=1)
                is_lower = (
                    nodes[probe_batch[in_source], None]
                    < nodes[indexed_rows[probes_source]]
                )
                is_match[np.ix_(in_source, probes_source)] &= is_lower
            left, right = (
                rows[indices]
                for rows, indices in zip(
                    (probe_batch, indexed_rows), np.nonzero(is_match)
                )
            )
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            labels = merge_component_labels(labels, left, right)
    return pa.table(
        {"node": nodes, "links": link_counts, "joined_to": nodes[labels]}
    ).filter(link_counts > 0)
