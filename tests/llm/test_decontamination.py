import hashlib
import random

import duckdb
import pytest

from tallyhall.llm import decontamination
from tallyhall.llm.decontamination import find_contamination
from tallyhall.llm.queries import benchmark_overlap
from tallyhall.llm.queries_sql import BENCHMARK_OVERLAP
from tallyhall.settings import BROADCAST_BYTES
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support import assert_same_rows

BENCHMARK_WORDS = generate_text(7, 20).split()


def reference_overlap(
    text, items, window_size: int, shingle_size: int, max_mismatches: int
) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        width = min(window_size, len(item_words))
        allowed_mismatches = min(max_mismatches, width // min(shingle_size, width) - 1)
        for item_start in range(len(item_words) - width + 1):
            for doc_start in range(len(words) - width + 1):
                if (
                    sum(
                        map(
                            str.__ne__,
                            item_words[item_start : item_start + width],
                            words[doc_start:],
                        )
                    )
                    <= allowed_mismatches
                ):
                    matched_positions |= set(range(doc_start, doc_start + width))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


def assert_matches_sql(spark, data_dir: str):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = benchmark_overlap(spark, data_dir)
        assert_same_rows(result, connection.sql(BENCHMARK_OVERLAP).to_arrow_table())
    assert not uses_python_udf(result)


def test_window_size_case_folding_and_five_percent_threshold(spark, corpus):
    documents = [
        (1, " ".join(BENCHMARK_WORDS[:12])),
        (2, ", ".join(BENCHMARK_WORDS[3:17]).upper()),
        (3, f"{generate_text(1, 247)} {' '.join(BENCHMARK_WORDS[:13])}"),
        (4, f"{generate_text(1, 248)} {' '.join(BENCHMARK_WORDS[:13])}"),
        (5, "Été_X été x; Été x"),
        (6, None),
    ]
    items = [
        (9, " ".join(BENCHMARK_WORDS)),
        (10, " ".join(BENCHMARK_WORDS[4:17])),
        (11, "Été x"),
        (12, "?!"),
    ]
    expected = [
        (1, 12, 0, 0, "", False),
        (2, 14, 14, 2, "10,9", True),
        (3, 260, 13, 1, "9", True),
        (4, 261, 13, 1, "9", False),
        (5, 6, 4, 1, "11", True),
        (6, 0, 0, 0, "", False),
    ]
    result = benchmark_overlap(
        spark, corpus(documents=documents, benchmark=items)
    ).collect()
    assert sorted(result) == [
        (*row[:4], hashlib.sha256(row[4].encode()).hexdigest(), row[5])
        for row in expected
    ]


@pytest.mark.parametrize(
    ("changed", "broadcast_bytes"), [(0, 2**20), (0, 0), (2, 2**20)]
)
def test_matches_brute_force_on_small_vocabulary(
    table, setting, changed, broadcast_bytes
):
    rng = random.Random(changed)
    items = [
        (length, " ".join(rng.choices("abcd", k=length))) for length in range(2, 16)
    ]
    rows = [(length, " ".join(rng.choices("abcde", k=length))) for length in range(80)]
    documents = table(rows + items, also=["n_words", "n_hit", "item_id", "window"])
    with setting(BROADCAST_BYTES.key, broadcast_bytes):
        options = {"window_words": 7, "shingle_words": 2, "changed_words": changed}
        result = find_contamination(
            documents, table(items, "benchmark"), **options
        ).collect()
    assert len(result) == len(rows + items) and all(
        row[name] == "extra" for row in result for name in CONFLICTING_COLUMN_NAMES
    )
    for row in result:
        assert (row.n_words, row.n_hit, row.item_ids) == reference_overlap(
            row.text, items, 7, 2, changed
        )


def test_shared_preamble_is_verified_once_per_document_position(
    spark, corpus, monkeypatch
):
    preamble = generate_text(0, 30)
    original_occurrences = decontamination._occurrences
    hit_counts = []
    items = [
        (item_id, f"{preamble} {generate_text(item_id, 8)}")
        for item_id in range(1, 301)
    ]
    documents = [
        (doc_id, f"{generate_text(-doc_id, 9)} x {preamble} y")
        for doc_id in range(1, 21)
    ] + [(99, items[6][1])]

    def spy_occurrences(*args):
        hits = original_occurrences(*args)
        hit_counts.append(hits.count())
        return hits

    monkeypatch.setattr(decontamination, "_occurrences", spy_occurrences)
    assert_matches_sql(spark, corpus(documents=documents, benchmark=items))
    assert hit_counts == [20 * (30 - 12) + (38 - 12)]


def test_matches_reference_sql_on_sample_data(spark, samples):
    assert_matches_sql(spark, samples(0.001))


@pytest.mark.parametrize("with_documents", [True, False])
@pytest.mark.parametrize("with_items", [True, False])
def test_matches_reference_sql_on_edge_cases_and_empty_tables(
    spark, corpus, with_documents, with_items
):
    suffix = " ".join(generate_text(1, 30_000).split()[-40:])
    items = [
        (1, suffix),
        (2, "X"),
        (3, "same row"),
        (3, "same row"),
        (3, "that id"),
        (None, "an id"),
        (4, None),
    ]
    assert_matches_sql(
        spark,
        corpus(
            documents=make_edge_case_documents() * with_documents,
            benchmark=items * with_items,
        ),
    )
