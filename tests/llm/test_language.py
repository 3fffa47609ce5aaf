import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.llm import language
from tallyhall.llm.language import fit_languages, identify_languages
from tallyhall.llm.queries import language_predictions
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    generate_text,
)

ALPHABETS = {
    "en": "abcdefghijklmnopqrstuvwxyz",
    "el": "αβγδεζηθ",
    "haw": "aeiouhklmnpw",
}
ROWS = [
    (doc_id, generate_text(doc_id, 80, ALPHABETS[lang]), lang)
    for doc_id, lang in enumerate(list(ALPHABETS) * 12)
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusion."""

    def get_context_byte_pairs(text):
        data = b"\xff" * order + text.encode().lower()
        return [
            (data[offset - order : offset], data[offset])
            for offset in range(order, len(data))
        ]

    counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_byte_pairs(training_text)
    ):
        for backoff in range(order + 1):
            counts[context[backoff:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for backoff in range(order + 1):
            candidates = {
                symbol: count
                for symbol, count in counts[context[backoff:]].items()
                if symbol not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(255 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(table):
    return fit_languages(table(ROWS))


def test_code_lengths_match_reference_across_block_boundaries(model, monkeypatch):
    monkeypatch.setattr(language, "_BLOCK_BYTES", 50)
    texts = [
        ROWS[0][1],
        "",
        generate_text(99, 40, ALPHABETS["el"]),
        "Unseen: 中文 😀\x00",
        "A",
        generate_text(98, 40).upper(),
    ]
    training_sets = [
        [text for _, text, lang in ROWS if lang == model_lang]
        for model_lang in model.languages
    ]
    expected = [
        [
            reference_code_length(training_texts, text, model.order)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    np.testing.assert_allclose(
        model.code_lengths(pa.array(texts)), expected, rtol=1e-10
    )


@pytest.mark.parametrize(
    "context", [b"\xff" * 4, ROWS[2][1][:4].encode(), b"zz a", b"\x01\x02\x03\x04"]
)
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(255)
    assert [
        np.exp2(-tree.code_lengths(ngrams)).sum() for tree in model.trees.values()
    ] == pytest.approx([1, 1, 1])


def test_preserves_edge_case_rows_and_scores_full_text(table, model):
    rows = [
        *make_edge_case_documents(),
        (1, generate_text(1, 500) + generate_text(2, 5000, ALPHABETS["el"])),
    ]
    result = identify_languages(table(rows, also=["score"]), model).collect()
    assert len(result) == len(rows) and all(
        row[name] == "extra" for row in result for name in CONFLICTING_COLUMN_NAMES
    )
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred != "und")
            == (0 < row.score <= 1)
            == (row.bits_per_byte is not None)
            == has_letter
        )
    assert {row.doc_id: row.lang_pred for row in result}.items() >= {
        1: "el",
        9005: "en",
    }.items()


def test_breaks_ties_alphabetically_by_language(table):
    documents = table([(1, "same words", "zz"), (2, "same words", "aa")])
    assert {
        row[:]
        for row in identify_languages(documents, fit_languages(documents))[
            "lang_pred", "score"
        ].collect()
    } == {("aa", 0.5)}


def test_training_sample_is_bounded_and_covers_every_language(table):
    rows = [(doc_id, generate_text(doc_id, 20), "en") for doc_id in range(2000)] + [
        (-1, generate_text(0, 3000, "αβγ"), "el")
    ]
    trees = fit_languages(table(rows), training_bytes=20_000).trees
    assert 8_000 < trees["en"].bytes_seen <= 10_000 < trees["el"].bytes_seen


def test_held_out_rows_are_predicted_accurately_without_leakage(spark, samples, corpus):
    ground_truth = spark.read.parquet(f"{samples(0.01)}/documents.parquet")
    held_out = (
        language_predictions(spark, samples(0.01))
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.99

    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    relabeled_rows = [
        (doc_id, text, "leak" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in ROWS
    ]
    predictions = language_predictions(
        spark, corpus(documents=relabeled_rows)
    ).collect()
    assert sorted(row[:3] for row in predictions) == [
        (doc_id, is_held_out(doc_id), lang) for doc_id, _, lang in ROWS
    ]


def test_empty_or_unlabeled_corpus_identifies_no_language(spark, corpus):
    assert language_predictions(spark, corpus()).collect() == []
    assert language_predictions(spark, corpus(documents=[(None, "words")])).first() == (
        None,
        False,
        "und",
        0,
        None,
    )
