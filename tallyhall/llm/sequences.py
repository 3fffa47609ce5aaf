"""Word shingling, Order MinHash sketches and banded edit distance between shingle sequences."""

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Maximum number of elements in an intermediate array.
_CELLS = 2**20

# Length limit for the bit-parallel algorithm, whose match masks grow quadratically with sequence length.
_LONGEST_BY_BITS = 8192


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` word hashes. Shorter non-empty input produces a single shingle."""
    width = min(width, max(len(word_hashes), 1))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _GOLDEN
    return hashes


def labelled(sequence: np.ndarray) -> np.ndarray:
    """Hash each element with its occurrence index so that duplicates get distinct hashes."""
    sorted_values = np.sort(sequence)
    if (sorted_values[1:] == sorted_values[:-1]).any():
        occurrence = np.empty_like(sequence)
        occurrence[sequence.argsort(kind="stable")] = np.arange(
            len(sorted_values)
        ) - np.searchsorted(sorted_values, sorted_values)
        sequence = sequence + occurrence
    return mix_bits(sequence)


def order_sketch(
    sequence: np.ndarray, multipliers: np.ndarray, minima: int
) -> np.ndarray:
    """Compute an Order MinHash sketch with one signature per odd multiplier.

    Each signature hashes the ``minima`` lowest-ranked elements in text order. Two sequences match on
    a signature with a probability of about their Jaccard similarity to the power ``minima``, or less
    if their shared elements are ordered differently (Marçais et al., 2019).
    """
    elements = labelled(sequence)
    min_indices = np.empty((len(multipliers), min(minima, len(elements))), int)
    block_size = max(_CELLS // len(elements), 1)
    for start in range(0, len(multipliers), block_size):
        ranks = multipliers[start : start + block_size, None] * elements
        for k in range(min_indices.shape[1]):
            min_indices[start : start + block_size, k] = argmins = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), argmins] = 2**64 - 1
    signatures = multipliers
    for column in sequence[np.sort(min_indices)].T:
        signatures = mix_bits(signatures + column)
    return signatures


def max_edit_distance(length: int | np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the largest edit distance with similarity >= ``min_similarity``, given the longer ``length``."""
    return np.floor(np.round((1 - min_similarity) * length, 6)).astype(int)


def is_within_edit_distance(one: np.ndarray, other: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between ``one`` and ``other`` is at most ``limit``.

    The common prefix and suffix need no edits and are trimmed, so shared headers and footers are
    skipped. The rest is aligned with a bit-parallel algorithm, one column at a time, restricted to
    the band that can still reach the final cell (Myers, 1999; Hyyrö, 2003). Very long sequences
    instead track the furthest row reached on each diagonal for each edit count (Ukkonen, 1985).
    Both algorithms are exact.
    """
    one, other = sorted((one, other), key=len)
    length_diff = len(other) - len(one)
    if length_diff > limit:
        return False
    mismatches = one != other[: len(one)]
    if length_diff + np.count_nonzero(mismatches) <= limit:
        return True
    start = mismatches.argmax()
    mismatches = one[start:] != other[start + length_diff :]
    if length_diff + np.count_nonzero(mismatches) <= limit:
        return True
    end = len(one) - mismatches[::-1].argmax()
    one = one[start:end]
    other = other[start : end + length_diff]
    if len(other) <= _LONGEST_BY_BITS:
        return _within_by_bits(one.tolist(), other.tolist(), int(limit))
    centre = limit + 1
    furthest = np.full(2 * centre + 1, -len(other) - limit - 2)
    furthest[centre] = -1
    for edits in range(limit + 1):
        band = np.arange(
            max(-edits, length_diff - limit + edits, -len(one)),
            min(edits, length_diff + limit - edits) + 1,
        )
        indices = centre + band
        rows = np.maximum(
            np.maximum(furthest[indices], furthest[indices + 1]) + 1,
            furthest[indices - 1],
        )
        furthest[indices] = _extend_diagonals(one, other, band, rows)
        if furthest[centre + length_diff] == len(one):
            return True
    return False


def _within_by_bits(shorter: list[int], longer: list[int], limit: int) -> bool:
    """Check that the edit distance is at most ``limit`` using the banded bit-parallel algorithm.

    Bit vectors follow Hyyrö's notation: ``vp`` and ``vn`` mark a column's positive and negative vertical
    deltas, ``hp`` its positive horizontal deltas, and ``d0`` its zero diagonal deltas.
    """
    cost = len(longer) - len(shorter)
    margin = (limit - cost) // 2
    band_mask = (1 << cost + 2 * margin + 1) - 1
    target_bit = 1 << cost + margin
    match_masks = dict.fromkeys(shorter, 0)
    for row, element in enumerate(longer, margin):
        if element in match_masks:
            match_masks[element] |= 1 << row
    vn = (1 << margin) - 1
    vp = band_mask ^ vn
    for column, element in enumerate(shorter):
        matches = match_masks[element] >> column & band_mask
        d0 = (((matches & vp) + vp) ^ vp | matches | vn) & band_mask if matches else vn
        if not d0 & target_bit and (cost := cost + 1) > limit:
            return False
        hp = vn | band_mask ^ (d0 | vp)
        d0_shifted = d0 >> 1
        vp = vp & d0 | band_mask ^ (d0_shifted | hp)
        vn = d0_shifted & hp
    return True


def _extend_diagonals(
    one: np.ndarray, other: np.ndarray, band: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Extend each diagonal from its current row while elements match, using a growing lookahead window."""
    ends = np.minimum(len(one), len(other) - band)
    rows = np.minimum(rows, ends)
    active = np.flatnonzero(
        one.take(rows, mode="clip") == other.take(rows + band, mode="clip")
    )
    stride = 32
    while len(active):
        lookahead = rows[active, None] + np.arange(stride)
        stop_mask = one.take(lookahead, mode="clip") != other.take(
            lookahead + band[active, None], mode="clip"
        )
        stop_mask |= lookahead >= ends[active, None]
        stopped = stop_mask.any(axis=1)
        rows[active] += np.where(stopped, stop_mask.argmax(axis=1), stride)
        active = active[~stopped]
        stride = min(4 * stride, _CELLS // (len(active) + 1) + 1)
    return rows


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit ``values``."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31
