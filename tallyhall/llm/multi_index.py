"""Inverted multi-index (Babenko and Lempitsky, 2012): two codebooks whose product forms a grid of cells."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LLOYD_ITERATIONS = 8

# Maximum number of elements in an intermediate array.
_MAX_BLOCK_ELEMENTS = 2**21


def normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalize the embeddings in double precision. They must be finite and non-zero."""
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    vectors = list_array.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def iter_row_blocks(num_rows: int, width: int) -> Iterator[slice]:
    """Yield row slices sized to fit the block limit, given ``width`` elements per row."""
    block_size = max(_MAX_BLOCK_ELEMENTS // max(width, 1), 1)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook per half of the dimensions. Cell ``i * side + j`` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Train the codebooks by running k-means independently on each half of the sample's dimensions."""
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        return cls(
            *(
                _k_means(np.ascontiguousarray(half), num_centroids, rng)
                for half in halves
            )
        )

    @property
    def side(self) -> int:
        """The number of centroids in a codebook."""
        return len(self.first)

    def nearest_cells(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest cells, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row, and
        the next cell is the nearest one on the frontier. The full grid is never materialized.
        """
        cells = np.empty((len(vectors), k), np.int32)
        for block in iter_row_blocks(len(vectors), self.side):
            distances = self._distances(vectors[block])
            rows, columns = (
                np.argsort(half, axis=1, kind="stable")[:, :k] for half in distances
            )
            row_dists, col_dists = (
                np.take_along_axis(*pair, axis=1)
                for pair in zip(distances, (rows, columns))
            )
            col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
            query_idx = np.arange(len(rows))
            visited = np.zeros_like(rows)
            frontier = row_dists + col_dists[:, :1]
            for rank in range(k):
                row = frontier.argmin(axis=1)
                column = visited[query_idx, row]
                cells[block, rank] = (
                    rows[query_idx, row] * self.side + columns[query_idx, column]
                )
                visited[query_idx, row] = column + 1
                frontier[query_idx, row] = (
                    row_dists[query_idx, row] + col_dists[query_idx, column + 1]
                )
        return cells

    def visits_to_reach(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of probes needed to reach each of ``cells`` from ``vector``."""
        (row_dists,), (col_dists,) = self._distances(vector[None])
        unique, inverse = np.unique(cells, return_inverse=True)
        radii = row_dists[unique // self.side] + col_dists[unique % self.side] + 1e-12
        sorted_dists = np.sort(col_dists)
        return np.array(
            [
                np.searchsorted(sorted_dists, radius - row_dists).sum()
                for radius in radii
            ],
            int,
        )[inverse]

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split = self.first.shape[1]
        return _distances(vectors[:, :split], self.first), _distances(
            vectors[:, split:], self.second
        )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, omitting each point's own squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit ``k`` centroids. k-means++ initialization avoids placing many in one cluster of near duplicates."""
    centroids, min_dists = np.empty((k, points.shape[1])), np.full(len(points), 4.0)
    squared_norms = (points**2).sum(axis=1)
    for i in range(k):
        centroids[i] = points[rng.choice(len(points), p=min_dists / min_dists.sum())]
        min_dists = np.minimum(
            min_dists, squared_norms + _distances(points, centroids[i : i + 1])[:, 0]
        ).clip(1e-30)
    for _ in range(_LLOYD_ITERATIONS):
        labels = np.concatenate(
            [
                _distances(points[block], centroids).argmin(1)
                for block in iter_row_blocks(len(points), k)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / sizes.clip(1), centroids)
    return centroids
