"""The notices here are deliberately garbled or made up for the tests."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tallyhall.llm.license_texts import NAMES, TEMPLATES
from tallyhall.llm.licenses import find_matching_blocks, scan_licenses
from tallyhall.llm.queries import license_labels
from tests.llm.support import make_edge_case_documents, generate_text, split_words


def reference_matches(text, min_containment_percent=80):
    """Yield matches by brute force, comparing the bigrams of every block with those of every template."""
    words = split_words(text)
    for template_id, (label, template) in enumerate(TEMPLATES):
        template_bigrams = set(pairwise(split_words(template)))
        stride = 1
        while stride < len(split_words(template)):
            stride *= 2
        for start in range(0, len(words), stride):
            overlap = len(
                template_bigrams.intersection(
                    pairwise(words[start : start + 2 * stride])
                )
            )
            if 100 * overlap >= min_containment_percent * len(template_bigrams):
                yield start, template_id, label, overlap / len(template_bigrams)


def reference_report(doc_id, text):
    words = split_words(text)
    names = [(label, split_words(name)) for label, name in NAMES]
    mentions = [
        (pos, label)
        for label, name in names
        for pos in range(len(words))
        if words[pos : pos + len(name)] == name
    ]
    starts = [pos for pos, _ in mentions]
    mention_labels = {label for _, label in mentions}
    matches = list(reference_matches(text))
    labels = mention_labels | {label for _, _, label, _ in matches}
    score = (
        1.0
        if mention_labels
        else max((containment for *_, containment in matches), default=0.0)
    )
    start_bounds = (min(starts, default=None), max(starts, default=None))
    return (
        doc_id,
        len(words),
        len(mentions),
        *start_bounds,
        ",".join(sorted(mention_labels)),
        ",".join(sorted(labels)),
        score,
    )


def make_noisy_license_text(seed):
    rng = random.Random(seed)
    notices = (text.split() for _, text in rng.sample(TEMPLATES, 2))
    noisy_notices = (
        " ".join("worn" if rng.random() < 0.07 else word for word in words)
        for words in notices
    )
    return (
        f"{generate_text(seed, seed % 70)} "
        + f" {generate_text(seed, seed % 3)}\n".join(noisy_notices)
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_filters_do_not_drop_matching_blocks(table, percent):
    rows = [(n, make_noisy_license_text(n)) for n in range(200)]
    actual = find_matching_blocks(table(rows + rows[:5]), percent=percent)
    actual = actual.select(
        "key.doc_id", "start", "template", "label", "containment"
    ).collect()
    expected = [
        (n, *match) for n, text in rows for match in reference_matches(text, percent)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_report_matches_brute_force_on_edge_cases(spark, corpus):
    rows = [
        (n, make_noisy_license_text(n)) for n in range(40)
    ] + make_edge_case_documents()
    rows += [
        (50, "it ends with the MIT"),
        (51, "License begins this. cc"),
        (50, "ｍit license"),
    ]
    rows += [(52, "CC-BY cc by; Apache\nLICENSE, mit licenses")]
    rows += [
        (53, generate_text(3, 40_000) + " gnu general public license"),
        (None, "All rights reserved"),
    ]
    result = license_labels(spark, corpus(documents=rows)).collect()
    assert Counter(map(tuple, result)) == Counter(
        reference_report(*row[:2]) for row in rows
    )


def test_containment_threshold_is_inclusive_and_conflicting_columns_are_replaced(table):
    rows = [(1, "a b c d e x"), (2, "a b c d x f"), (3, "f e d c b a")]
    documents = table(rows, also=["labels", "score", "mentions", "n_words", "tokens"])
    result = scan_licenses(
        documents, names=[], templates=[("own", "a b c d e f")]
    ).orderBy("doc_id")
    assert result.columns == documents.columns
    assert [(row.labels, row.score, row.tokens) for row in result.collect()] == [
        (["own"], 0.8, "extra"),
        ([], 0.0, "extra"),
        ([], 0.0, "extra"),
    ]


def test_rejects_single_word_template(table):
    with pytest.raises(ValueError, match="at least 2 words"):
        find_matching_blocks(table([]), [("own", "copyleft")])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, corpus, rows):
    result = license_labels(spark, corpus(documents=rows)).collect()
    assert list(map(tuple, result)) == [reference_report(*row) for row in rows]


def test_report_matches_brute_force_on_sample_data(spark, samples):
    documents = pq.read_table(f"{samples(0.001)}/documents.parquet").to_pylist()
    result = license_labels(spark, samples(0.001)).collect()
    assert Counter(map(tuple, result)) == Counter(
        reference_report(row["doc_id"], row["text"]) for row in documents
    )
