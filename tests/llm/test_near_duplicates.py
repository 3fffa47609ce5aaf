import random
from collections import Counter
from functools import cache
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhall.llm import near_duplicates, sequences
from tallyhall.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyhall.llm.queries import text_classes
from tallyhall.llm.sequences import labelled, order_sketch, is_within_edit_distance
from tallyhall.settings import BROADCAST_BYTES
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    split_words,
)

SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=40)


def edit_distance(left, right) -> int:
    row = np.arange(len(right) + 1)
    offsets, right = row.copy(), np.array(right)
    for item in left:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


@cache
def shingles_of(text: str) -> dict[tuple, int]:
    """Map each (shingle hash, occurrence number) pair to its word offset."""
    words = split_words(text)
    occurrences = Counter()
    positions = {}
    for start in range(max(len(words) - 4, 1)):
        occurrences[shingle := tuple(words[start : start + 5])] += 1
        positions[hash(shingle), occurrences[shingle]] = start
    return positions


def is_anchored(left: str, right: str) -> bool:
    starts = (
        shingles_of(left)[shingle]
        for shingle in shingles_of(left).keys() & shingles_of(right).keys()
    )
    covered = len({start + offset for start in starts for offset in range(5)})
    return covered > 0 and 10 * covered >= 7 * len(split_words(left))


def are_similar(left: str, right: str) -> bool:
    if not (is_anchored(left, right) and is_anchored(right, left)):
        return False
    word_hashes = [list(map(hash, split_words(text))) for text in (left, right)]
    return 5 * edit_distance(*word_hashes) <= max(map(len, word_hashes))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(3)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def collect_class_ids(df) -> list[int]:
    return [row.class_id for row in sorted(df.collect(), key=lambda row: row.doc_id)]


@settings(max_examples=500, deadline=None)
@given(SYMBOLS, SYMBOLS, st.integers(0, 200))
def test_banded_alignment_matches_full_edit_distance(left, right, shared_length):
    left, right = (
        left + list(range(shared_length)) + right[:3],
        right + list(range(shared_length)) + left[:2],
    )
    distance = edit_distance(left, right)
    for limit in {0, max(distance - 1, 0), distance, distance + 3}:
        for max_bit_parallel_length in (0, 1000):
            with patch.object(sequences, "_LONGEST_BY_BITS", max_bit_parallel_length):
                assert is_within_edit_distance(
                    np.array(left), np.array(right), limit
                ) == (distance <= limit)


@settings(max_examples=500, deadline=None)
@given(SYMBOLS, SYMBOLS, SYMBOLS, SYMBOLS, st.integers(0, 40))
def test_common_prefix_and_suffix_do_not_change_edit_distance(
    prefix, left, right, suffix, limit
):
    padded = (np.array(prefix + body + suffix) for body in (left[1:], right))
    assert is_within_edit_distance(*padded, limit) == (
        edit_distance(left[1:], right) <= limit
    )


def test_common_prefix_and_suffix_are_trimmed_before_alignment():
    padding = np.arange(100, 20_000)
    left, right = (
        np.concatenate([padding, body, padding])
        for body in ([1, 2, 3, 4, 5], [2, 3, 4, 6, 7, 8])
    )
    with patch.object(
        sequences, "_within_by_bits", wraps=sequences._within_by_bits
    ) as align_spy:
        assert is_within_edit_distance(left, right, 4) and not is_within_edit_distance(
            left, right, 3
        )
    assert [call.args[:2] for call in align_spy.call_args_list] == [
        ([1, 2, 3, 4, 5], [2, 3, 4, 6, 7, 8])
    ] * 2


def test_sketches_are_sensitive_to_order_and_repetition():
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=4000, dtype=np.uint64) | 1
    )
    sequence = np.random.default_rng(1).integers(2**64, size=500, dtype=np.uint64)

    def collision_rate(other):
        return np.mean(
            order_sketch(sequence, multipliers, 3)
            == order_sketch(other, multipliers, 3)
        )

    assert len(set(labelled(np.tile(sequence, 3)))) == 1500
    assert collision_rate(sequence[:400]) == pytest.approx(0.8**3, abs=0.03)
    assert collision_rate(sequence[::-1]) == 0
    assert collision_rate(np.repeat(sequence, 2)) == pytest.approx(0.5**3, abs=0.03)


def test_threshold_is_inclusive_and_clustering_is_transitive(table):
    words = generate_text(3, 104).split()
    others = generate_text(4, 104).split()
    texts = [
        words,
        words[:84],
        words[:68],
        others,
        others[:83],
        others[52:] + others[:52],
        [f"{w}!" for w in others],
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    assert collect_class_ids(cluster_near_duplicates(table(rows))) == [
        0,
        0,
        0,
        3,
        4,
        5,
        3,
    ]


@pytest.mark.parametrize(
    ("percent", "least", "most"), [(5, 40, 40), (10, 38, 40), (25, 0, 0)]
)
def test_detects_near_duplicates_with_up_to_ten_percent_of_words_replaced(
    table, percent, least, most
):
    rows = []
    for pair in range(40):
        words, replaced = generate_text(pair, 400).split(), set(
            random.Random(pair).sample(range(400), 4 * percent)
        )
        edited = (
            f"new{pos}" if pos in replaced else word for pos, word in enumerate(words)
        )
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(edited))]
    class_ids = collect_class_ids(cluster_near_duplicates(table(rows)))
    assert (
        class_ids[::2] == [*range(0, 80, 2)]
        and least <= 80 - len(set(class_ids)) <= most
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_borderline_clusters_match_brute_force_within_buckets(
    table, setting, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2000)
    minhash, texts = OrderMinHash(minima=1, sketches=3), [generate_text(5, 100)]
    for seed in range(150):
        texts.append(
            apply_random_edits(
                texts[random.Random(seed).randrange(len(texts))],
                11 + 2 * (seed % 6),
                seed,
            )
        )
    texts += [f"{texts[0]} {generate_text(seed, 60)}" for seed in range(100, 130)]
    documents = table(list(enumerate(texts)))
    buckets = [
        set(row[1])
        for row in sorted(
            documents.select("doc_id", minhash.buckets(col("text"))).collect()
        )
    ]
    pairs = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if buckets[a] & buckets[b]
    ]
    expected = find_connected_components(
        len(texts), [(a, b) for a, b in pairs if are_similar(texts[a], texts[b])]
    )
    assert 40 < len(set(expected)) < 150
    with setting(BROADCAST_BYTES.key, broadcast_bytes):
        assert (
            collect_class_ids(
                cluster_near_duplicates(documents.repartition(3), minhash)
            )
            == expected
        )


def test_large_duplicate_clusters_and_shared_passage_skip_tiled_comparison(
    table, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "per_tile", lambda *_: pytest.fail("compared pairs in tiles")
    )
    passage = generate_text(1, 70)
    paired_texts = [
        f"{passage} {generate_text(seed // 2 + 10, 40)} end{seed}"
        for seed in range(300)
    ]
    texts = (
        [generate_text(2, 200)] * 300
        + [apply_random_edits(generate_text(3, 200), 2, seed) for seed in range(300)]
        + paired_texts
    )
    expected = [0] * 300 + [300] * 300 + [600 + i // 2 * 2 for i in range(300)]
    assert (
        collect_class_ids(cluster_near_duplicates(table(list(enumerate(texts)))))
        == expected
    )


def test_sample_corpus_clusters_match_all_pairs_alignment(spark, samples):
    documents = sorted(
        spark.read.parquet(f"{samples(0.001)}/documents.parquet").collect()
    )
    texts = [row.text for row in documents]
    edges = [
        (a, b)
        for a, b in combinations(range(len(documents)), 2)
        if are_similar(texts[a], texts[b])
    ]
    expected = [
        documents[root].doc_id
        for root in find_connected_components(len(documents), edges)
    ]
    assert edges and collect_class_ids(text_classes(spark, samples(0.001))) == expected


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(table):
    documents = table(
        [*make_edge_case_documents(), (None, "X")], also=["kept", "digest"]
    )
    clustered = cluster_near_duplicates(documents).collect()
    assert all(
        row[name] == "extra" for row in clustered for name in CONFLICTING_COLUMN_NAMES
    )
    expected_dropped = [(9002, 9001), (None, 9001), (None, 2**62)]
    assert Counter(
        (row.doc_id, row.class_id) for row in clustered if not row.kept
    ) == Counter(expected_dropped)
    assert sum(row.kept and row.doc_id == row.class_id for row in clustered) == 10
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        {row[:2] for row in clustered if row.kept}
    )


def test_empty_corpus_returns_no_clusters(spark, corpus):
    assert text_classes(spark, corpus()).collect() == []
