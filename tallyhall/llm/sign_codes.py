"""SimHash codes that prune most cell probes before any full vectors are shuffled.

A code records which side of each of 128 random hyperplanes a vector lies on. Each bit differs
between two codes with probability equal to the angle between their vectors over pi (Charikar, 2002).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhall.llm.task_side import unflatten_bytes, flatten_bytes

_BITS = 128

# Allowed false negative rate for pairs exactly at the threshold. The rate is far lower for more similar pairs.
_MISS_RATE = 0.002

# Maximum number of elements in an intermediate array.
_MAX_BLOCK_ELEMENTS = 2**18


class SignCodes:
    """SimHash encoder and candidate filter. Codes match if their vectors' cosine may plausibly reach ``threshold``."""

    def __init__(self, dimensions: int, threshold: float, seed: int):
        self._planes = np.random.default_rng([seed, _BITS]).normal(
            size=(dimensions, _BITS)
        )
        flip_prob = math.acos(threshold) / math.pi
        distance_pmf = [
            math.comb(_BITS, k) * flip_prob**k * (1 - flip_prob) ** (_BITS - k)
            for k in range(_BITS + 1)
        ]
        self._radius = int(np.searchsorted(np.cumsum(distance_pmf), 1 - _MISS_RATE))

    def of(self, vectors: np.ndarray) -> pa.Array:
        """Encode ``vectors`` as binary sign codes."""
        bits = np.packbits(vectors @ self._planes > 0)
        return unflatten_bytes(bits, np.arange(len(vectors) + 1) * (_BITS // 8)).cast(
            pa.binary()
        )

    def promising_cells(self, tile: pa.Table) -> pa.Table:
        """Return the (``node``, ``cell``) pairs where the tile's other side has a matching ``code`` in that cell."""
        cell_lists = tile["cells"].combine_chunks()
        nodes = tile["node"].to_numpy()
        is_probe = tile["is_left"].to_numpy()
        codes = (
            flatten_bytes(tile["code"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(nodes), -1)
            .T.copy()
        )
        cells = cell_lists.flatten().to_numpy()
        parent_rows = pc.list_parent_indices(cell_lists).to_numpy()
        order = cells.argsort()
        matched = np.zeros(len(cells), bool)
        for entries in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            probes = entries[is_probe[parent_rows[entries]]]
            members = entries[~is_probe[parent_rows[entries]]]
            matched[probes] = self._have_alike(
                parent_rows[probes], parent_rows[members], codes, nodes
            )
            matched[members] = self._have_alike(
                parent_rows[members], parent_rows[probes[matched[probes]]], codes, nodes
            )
        return pa.table({"node": nodes[parent_rows[matched]], "cell": cells[matched]})

    def _have_alike(
        self,
        rows: np.ndarray,
        candidates: np.ndarray,
        codes: np.ndarray,
        nodes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``rows`` within the Hamming radius of a candidate from a different node.

        Each row stops at its first match, so cost stays linear for large clusters of near duplicates.
        """
        matched, offset = np.zeros(len(rows), bool), 0
        while offset < len(candidates) and len(pending := np.flatnonzero(~matched)):
            pending_rows, block = (
                rows[pending, None],
                candidates[
                    offset : offset + max(_MAX_BLOCK_ELEMENTS // len(pending), 1)
                ],
            )
            distances = sum(
                np.bitwise_count(word[pending_rows] ^ word[block]) for word in codes
            )
            matched[pending] = (
                (distances <= self._radius) & (nodes[pending_rows] != nodes[block])
            ).any(axis=1)
            offset += len(block)
        return matched
