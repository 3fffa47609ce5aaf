import math
from collections import Counter

import numpy as np
import pytest

from tallyhall.llm import embedding_duplicates
from tallyhall.llm.embedding_duplicates import (
    SearchConfig,
    cluster_embeddings,
    tune_index,
)
from tallyhall.llm.multi_index import MultiIndex
from tallyhall.llm.queries import embedding_components
from tallyhall.llm.tiles import per_tile
from tests.llm.support import CONFLICTING_COLUMN_NAMES, find_connected_components


def make_noisy_copies(
    num_originals: int, num_copies: int, noise_std: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    vectors = np.repeat(rng.normal(size=(num_originals, 33)), num_copies, axis=0)
    return (vectors + noise_std * rng.normal(size=vectors.shape)) * rng.uniform(
        0.1, 9, (len(vectors), 1)
    )


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


@pytest.fixture
def embeddings(table):
    return lambda vectors: table(list(enumerate(vectors.tolist())), "embeddings")


def test_traversal_visits_cells_in_distance_order():
    vectors = make_noisy_copies(200, 1, 0) / 60
    index = MultiIndex.fit(vectors, 7, np.random.default_rng(0))
    centroids = np.array(
        [np.append(first, second) for first in index.first for second in index.second]
    )
    expected_order = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(axis=1)
    for num_cells in (1, 5, 49):
        assert (
            index.nearest_cells(vectors, num_cells) == expected_order[:, :num_cells]
        ).all()
    assert index.visits_to_reach(vectors[0], expected_order[0]).tolist() == list(
        range(1, 50)
    )


def test_high_recall_and_no_false_positives_near_threshold(embeddings):
    vectors = make_noisy_copies(1500, 2, 0.22)
    config = SearchConfig(cell_rows=8)
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    actual = np.array(
        [
            row.n_links
            for row in sorted(cluster_embeddings(embeddings(vectors), config).collect())
        ]
    )
    assert (
        1000 < expected.sum() < 2400
        and (actual <= expected).all()
        and actual.sum() >= 0.97 * expected.sum()
    )

    tuned = tune_index(embeddings(vectors), 33, len(vectors), config)
    assert tuned.recall >= config.recall and 1 < tuned.visits < tuned.index.side**2 / 5


def test_dense_clusters_split_into_tiles_have_exact_edge_counts(embeddings):
    dense_clusters = make_noisy_copies(2, 300, 0.05)
    vectors = np.vstack(
        [
            make_noisy_copies(600, 1, 0, seed=1),
            dense_clusters,
            np.repeat(dense_clusters[:2], 200, axis=0),
        ]
    )
    adjacency = exact_adjacency_matrix(vectors)
    components = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    result = cluster_embeddings(
        embeddings(vectors), SearchConfig(cell_rows=4, tile_rows=16)
    )
    assert sorted(result["vec_id", "n_links", "component_id", "kept"].collect()) == [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(components)
    ]


def test_isolates_invalid_vectors_and_preserves_null_and_duplicate_ids(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    cases = [
        ((vec_id, vector), (0, vec_id, True))
        for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [
        ((20, [1e300, 0.0]), (4, 20, True)),
        ((21, [1e-300, 0.0]), (4, 20, False)),
        ((21, [1e-300, 0.0]), (4, 20, False)),
        ((None, [2.0, 0.0]), (4, 20, False)),
        ((22, [0.9501, math.sqrt(1 - 0.9501**2)]), (4, 20, False)),
        ((23, [0.9499, -math.sqrt(1 - 0.9499**2)]), (0, 23, True)),
        ((None, [-1.0, 0.0]), (0, None, True)),
        ((30, [1.0]), (1, 30, True)),
        ((31, [5.0]), (1, 30, False)),
        ((32, [1.0, 0.0, 0.0]), (0, 32, True)),
    ]
    result = cluster_embeddings(
        table([row for row, _ in cases], "embeddings", also=["kept", "copies"])
    ).collect()
    assert all(
        row[name] == "extra" for row in result for name in CONFLICTING_COLUMN_NAMES
    )
    actual = Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in result
    )
    assert actual == Counter((row[0], *expected) for row, expected in cases)


def test_shuffles_full_embeddings_only_for_candidate_pairs(embeddings, monkeypatch):
    vectors = np.vstack(
        [make_noisy_copies(5000, 1, 0), make_noisy_copies(50, 2, 0.05, seed=1)]
    )
    shuffled_row_counts = []

    def spy_per_tile(tiled_df, *args):
        if "embedding" in tiled_df.columns:
            shuffled_row_counts.append(tiled_df.count())
        return per_tile(tiled_df, *args)

    monkeypatch.setattr(embedding_duplicates, "per_tile", spy_per_tile)
    assert (
        cluster_embeddings(embeddings(vectors), SearchConfig(cell_rows=8))
        .filter("NOT kept")
        .count()
        == 50
    )
    assert 200 <= sum(shuffled_row_counts) < len(vectors) / 2


def test_query_matches_brute_force_and_threshold_is_inclusive(spark, corpus):
    boundary_pair = np.zeros((2, 33))
    boundary_pair[0, 0], boundary_pair[1, :5] = 1, [19, 6, 1, 1, 1]
    vectors = np.vstack([boundary_pair, make_noisy_copies(40, 3, 0.2)])
    adjacency = exact_adjacency_matrix(vectors)
    components = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    result = embedding_components(
        spark, corpus(embeddings=list(enumerate(vectors.tolist())))
    ).collect()
    assert adjacency[0, 1]
    assert sorted(result) == [
        (n, adjacency[n].sum(), component_id, n == component_id)
        for n, component_id in enumerate(components)
    ]


def test_empty_input_returns_no_rows(spark, corpus):
    assert embedding_components(spark, corpus()).collect() == []
