"""The 'toxic' texts here are made up for the test: they are marked by nonsense words."""

import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from tallyhall.llm.queries import toxicity_scores
from tallyhall.llm.toxicity import ClassModels, fit_toxicity, score_toxicity
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

NON_TOXIC_WORDS = [*generate_text(0, 300).split(), "go", "away"]


def text(seed: int, num_words: int, insults: tuple[str, ...] = ()) -> str:
    rng = random.Random(seed)
    words = rng.choices(NON_TOXIC_WORDS, k=num_words)
    for pos in range(0, num_words if insults else 0, 25):
        words[pos] = rng.choice(insults)
    return " ".join(words)


INSULTS = ("grrk", "blarg", "snorf", "go away")
ROWS = [
    (doc_id, text(doc_id, 100, INSULTS if doc_id % 4 == 0 else ()))
    for doc_id in range(400)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(table):
    return fit_toxicity(
        table(ROWS, also=["toxic"]),
        table([*LABELS, (0, 0), (None, 1), (1, None)], "labels"),
    )


def test_probabilities_match_discounting_and_backoff_formula():
    words = pd.DataFrame(
        {
            "word": [1, 2],
            "kinds0": [0, 6],
            "kinds1": [2, 1],
            "shared": [2, 6],
            "telling": [1, 0],
        }
    )
    bigrams = pd.DataFrame(
        {
            "bigram": [2 << 32 | 1],
            "uses0": [0],
            "uses1": [3],
            "context0": [9],
            "context1": [5],
        }
    )
    models = ClassModels(words, Row(kinds0=8, kinds1=4, shared=10), bigrams)
    base_prob = (2 - 0.75) / 10
    toxic_unigram = (2 - 0.75 + 0.75 * base_prob + base_prob) / (4 + 1)
    expected = [
        [base_prob / (8 + 1)] * 2,
        [(3 - 0.75) / 5 + (1 - (3 - 0.75) / 5) * toxic_unigram, toxic_unigram],
    ]
    np.testing.assert_allclose(
        models.chances(np.array([2 << 32 | 1, 7 << 32 | 1])), expected
    )


def test_conditional_probabilities_are_positive_and_sum_to_one(model):
    words = np.append(model.classes.words.to_numpy(), 1)
    for previous in [0, *words]:
        probabilities = model.classes.chances(np.int64(previous) << 32 | words)
        assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_classifies_unseen_texts_by_toxic_word_and_phrase_density(table, model):
    cases = {
        text(1000, 50, ("grrk",)): 1,
        text(1001, 5000, ("BLARG!",)): 1,
        text(1002, 100, ("go away",)): 1,
        text(1003, 100, ("away go",)): 0,
        text(1004, 100): 0,
        text(1005, 5000) + " grrk": 0,
        text(1006, 5000) + " grrk" * 300: 1,
    }
    assert (
        dict(
            score_toxicity(table(list(enumerate(cases))), model)[
                "text", "predicted"
            ].collect()
        )
        == cases
    )


def test_detects_unseen_insult_inflections_by_stem(table):
    def make_inflected_text(seed: int) -> str:
        rng = random.Random(seed)
        return text(
            seed,
            100,
            tuple("Snörf" + "".join(rng.choices("aeiklmnostu", k=5)) for _ in range(4)),
        )

    rows = [
        (doc_id, make_inflected_text(doc_id) if toxic else text(doc_id, 100) + " snöb")
        for doc_id, toxic in LABELS
    ]
    stemmed_model = fit_toxicity(table(rows), table(LABELS, "labels"))
    assert stemmed_model.classes.stems == ["snörf".encode()]
    cases = {
        make_inflected_text(1000): 1,
        text(1001, 100, ("snöb", "unsnörf")): 0,
        text(1002, 100): 0,
    }
    assert (
        dict(
            score_toxicity(table(list(enumerate(cases))), stemmed_model)[
                "text", "predicted"
            ].collect()
        )
        == cases
    )


def test_scores_all_edge_case_rows(table, model):
    result = score_toxicity(
        table(make_edge_case_documents(), also=["score", "margin"]), model
    ).collect()
    assert len(result) == len(make_edge_case_documents()) and all(
        row[name] == "extra" for row in result for name in CONFLICTING_COLUMN_NAMES
    )
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in result)
    assert {(row.margin, row.score) for row in result if not row.text} == {(None, 0)}


def extract_bigrams(text: str) -> list[tuple]:
    return list(pairwise([None, *split_words(text)]))


def fit_reference_model(examples: list[tuple[str, int]], label: int):
    """Return an interpolated Kneser-Ney probability function for one class, fitted directly on the texts."""
    pooled = Counter(
        word
        for _, word in {
            bigram for text, _ in examples for bigram in extract_bigrams(text)
        }
    )
    doc_freq = Counter(
        bigram
        for text, y in set(examples)
        if y == label
        for bigram in set(extract_bigrams(text))
    )
    continuations = Counter(word for _, word in doc_freq)

    def probability(previous: str | None, word: str) -> float:
        base = (
            pooled[word] - 0.75 if word in pooled else 0.75 * len(pooled)
        ) / pooled.total()
        unigram = (
            max(continuations[word] - 0.75, 0) + (0.75 * len(continuations) + 1) * base
        ) / (continuations.total() + 1)
        successor_counts = [
            count for (first, _), count in doc_freq.items() if first == previous
        ]
        return (
            (
                max(doc_freq[previous, word] - 0.75, 0)
                + 0.75 * len(successor_counts) * unigram
            )
            / sum(successor_counts)
            if successor_counts
            else unigram
        )

    return probability


def test_margins_match_reference_model_without_feature_selection(table):
    rows = [*ROWS[:40], (40, ROWS[0][1])]
    p_non_toxic, p_toxic = (
        fit_reference_model([(text, LABELS[doc_id][1]) for doc_id, text in rows], label)
        for label in (0, 1)
    )
    texts = [ROWS[0][1], text(1000, 60), text(1001, 60, INSULTS), "never seen, GRRK"]
    expected = [
        np.mean(
            [
                np.log(p_toxic(*bigram) / p_non_toxic(*bigram))
                for bigram in extract_bigrams(text)
            ]
        )
        for text in texts
    ]
    model = fit_toxicity(table(rows), table(LABELS, "labels"), telling_only=False)
    scored = score_toxicity(table(list(enumerate(texts))), model).orderBy("doc_id")
    assert [row.margin for row in scored.collect()] == pytest.approx(
        expected, abs=1e-12
    )


def test_score_at_threshold_predicts_toxic(table, model):
    constant_model = replace(model, slope=0.0, intercept=0.0)
    assert score_toxicity(table(ROWS[:1]), constant_model)[
        "score", "predicted"
    ].collect() == [(0.5, 1)]


def test_training_sample_limits_bound_model_size(table):
    single_doc_model = fit_toxicity(
        table(ROWS), table(LABELS, "labels"), training_bytes=1
    )
    assert 50 < len(single_doc_model.classes.words) <= 100
    sampled_model = fit_toxicity(table(ROWS), table(LABELS, "labels"), max_labels=200)
    predicted = score_toxicity(table(ROWS), sampled_model)[
        "doc_id", "predicted"
    ].collect()
    assert len(set(map(tuple, predicted)) & set(LABELS)) >= 390


def test_held_out_labels_do_not_leak_into_training(spark, corpus):
    flipped = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, toxic in LABELS
    ]
    assert_same_rows(
        *(
            toxicity_scores(spark, corpus(documents=ROWS, labels=labels))
            for labels in (LABELS, flipped)
        )
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_samples(spark, samples):
    labels = spark.read.parquet(f"{samples(0.1)}/labels.parquet")
    held_out = (
        toxicity_scores(spark, samples(0.1)).where("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_does_not_overfit_to_spurious_phrases_with_few_labels(spark, samples):
    labels = spark.read.parquet(f"{samples(0.01)}/labels.parquet")
    held_out = (
        toxicity_scores(spark, samples(0.01)).where("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(9006, 0)], 0), ([(9006, 1)], 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, corpus, labels, predicted
):
    scores = toxicity_scores(
        spark, corpus(documents=make_edge_case_documents(), labels=labels)
    ).where("margin IS NOT NULL")
    assert [
        row.predicted for row in scores["score", "predicted"].distinct().collect()
    ] == [predicted]


def test_empty_corpus_returns_no_scores(spark, corpus):
    assert toxicity_scores(spark, corpus(labels=LABELS)).collect() == []
