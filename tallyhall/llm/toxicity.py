"""Toxicity scoring with two word-bigram Kneser-Ney models, one for toxic and one for non-toxic text.

Each class discounts its own bigram counts, backs off to its own continuation counts, and then to
continuation counts shared by both classes.

Keeping all counts gives the standard model, but sampling noise from a long text's many harmless
words then outweighs its few insults. By default, class-specific counts are therefore kept only for
*discriminative* n-grams (the ``telling`` flag), whose rates differ significantly between classes;
all others use the shared counts and cancel out. Inflected forms of an insult are individually too
rare to be significant, so in this mode they are counted under their common stem.

In arrays with one row per class, the non-toxic class comes first. A bigram is two word hashes
packed into 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from tallyhall.functions.expressions import aggregate_by
from tallyhall.llm.corpus import TEXT
from tallyhall.llm.task_side import (
    iter_text_chunks,
    broadcast_model,
    split_words,
    word_hashes,
)
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.workspace import materialize, stored

DISCOUNT = 0.75

# Rates differ significantly only if their ratio is at least this and a G-test gives p < 0.001.
_MIN_RATE_RATIO = 3
_G_CRITICAL_VALUE = 10.83

# A stem also matches unseen word forms, so it needs a much higher toxic rate ratio than a single word.
_STEM_RATIO = 10
_SHORTEST_STEM, _LONGEST_STEM = 3, 16

_USAGE_AGGREGATES = ("sum(uses0) AS uses0", "sum(uses1) AS uses1")
_CONTINUATION_AGGREGATES = (
    "count_if(uses0 > 0) AS kinds0",
    "count_if(uses1 > 0) AS kinds1",
    "count(*) AS shared",
)

_START_TOKEN = 0
_WORD_MASK = 0xFFFFFFFF


class ClassModels:
    """Bigram language models for both classes.

    ``words`` holds each known word's continuation counts (``kinds0``, ``kinds1``, ``shared``) and
    whether it is discriminative (``telling``); ``totals`` holds the sums of those counts. ``bigrams``
    holds the counts of the discriminative bigrams (``uses0``, ``uses1``) and of their first words
    (``context0``, ``context1``). Out-of-vocabulary words share the last entry in the tables. Words
    that start with the same one of ``stems`` are also treated as a single word.
    """

    def __init__(
        self,
        words: pd.DataFrame,
        totals: Row,
        bigrams: pd.DataFrame,
        stems: Sequence[bytes] = (),
    ):
        self.stems = stems
        self.words = pd.Index(words["word"])
        self._bigrams = pd.Index(bigrams["bigram"])
        shared_probs = (words["shared"].to_numpy() - DISCOUNT) / max(totals.shared, 1)
        shared_probs = np.append(shared_probs, 1 - shared_probs.sum())
        is_discriminative = np.append(words["telling"], False).astype(bool)
        unigrams = []
        for name in ("kinds0", "kinds1"):
            class_counts = np.append(words[name], 0) * is_discriminative
            residual_counts = (totals[name] - class_counts.sum()) * np.where(
                is_discriminative,
                0,
                shared_probs / shared_probs[~is_discriminative].sum(),
            )
            # Add one pseudocount to the discounted mass so no word has zero probability in either class.
            counts = (
                (class_counts - DISCOUNT).clip(0)
                + (DISCOUNT * np.count_nonzero(class_counts) + 1) * shared_probs
                + residual_counts
            )
            unigrams.append(counts / (totals[name] + 1))
        self._unigrams = np.array(unigrams)

        context_indices, self._contexts = pd.factorize(
            pd.Index(self._bigrams.to_numpy() >> 32 & _WORD_MASK)
        )
        bigram_counts, context_counts = (
            bigrams[[f"{name}0", f"{name}1"]].to_numpy(float).T
            for name in ("uses", "context")
        )
        discounted_probs = (bigram_counts - DISCOUNT).clip(0) / context_counts.clip(1)
        self._direct = np.pad(discounted_probs, ((0, 0), (0, 1)))
        self._backoff = np.array(
            [
                1 - np.bincount(context_indices, probs, len(self._contexts) + 1)
                for probs in discounted_probs
            ]
        )

    def chances(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each bigram's second word given its first."""
        word_indices = self.words.get_indexer(bigrams & _WORD_MASK)
        context_indices = self._contexts.get_indexer(bigrams >> 32 & _WORD_MASK)
        discounted_probs = self._direct.take(self._bigrams.get_indexer(bigrams), axis=1)
        return discounted_probs + self._backoff.take(
            context_indices, axis=1
        ) * self._unigrams.take(word_indices, axis=1)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio of toxic to non-toxic, or NaN if it has no words."""
        margins = np.full(len(texts), np.nan)
        for chunk in iter_text_chunks(texts):
            bigrams, offsets = _bigrams(texts[chunk], self.stems)
            non_toxic_probs, toxic_probs = self.chances(bigrams)
            non_empty_rows = np.flatnonzero(np.diff(offsets))
            log_ratios = np.add.reduceat(
                np.log(toxic_probs / non_toxic_probs), offsets[non_empty_rows]
            )
            margins[chunk.start + non_empty_rows] = (
                log_ratios / np.diff(offsets)[non_empty_rows]
            )
        return margins


@dataclass(frozen=True)
class ToxicityModel:
    """The class models and a linear calibration from margin to log-odds."""

    classes: ClassModels
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, spark: SparkSession, text: Column) -> Column:
        """Return the margin of ``text``, or null if it has no words."""
        get_models = broadcast_model(spark, self.classes)

        @arrow_udf("double")
        def toxic_margin(texts: pa.Array) -> pa.Array:
            return pa.array(get_models().margins(texts), from_pandas=True)

        return toxic_margin(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 50_000,
    training_bytes: int = 256 * 1024 * 1024,
    telling_only: bool = True,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Model size is bounded only by the sample: at most ``max_labels`` labels, selected by id hash and
    cut off once their texts total ``training_bytes``. Sampled texts are counted in full on the
    cluster; duplicate texts count once, as do repeated bigrams within a text. If ``telling_only``
    is false, both classes keep all their counts, which takes several times the sample's size in
    memory on the driver and in every worker.

    Null ids and null labels are ignored; an id with conflicting labels is toxic. If only one class
    occurs, every text is scored with the smoothed class prior, which is below 0.5 with no labels.
    """
    examples = _sample_training_examples(documents, labels, max_labels, training_bytes)
    model = ToxicityModel(_fit_class_models(examples, telling_only))
    margin = model.margin(documents.sparkSession, col("text")).alias("margin")
    margins = examples.select(margin, "toxic").toArrow().drop_null()
    slope, intercept = _fit_calibration(
        margins["margin"].to_numpy(), margins["toxic"].to_numpy() == 1
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``margin``, a ``score`` in [0, 1] that increases with it, and ``predicted`` to ``documents``.

    Scoring reads only the text, without truncation, and needs no shuffle. A text that is null or has
    no words gets a null margin and score 0. A score of exactly 0.5 predicts 1. All rows are preserved,
    empty input gives empty output, and existing columns with these three names are overwritten.
    """
    margin = model.margin(documents.sparkSession, expr(TEXT))
    score = coalesce(1 / (1 + exp(-model.slope * margin - model.intercept)), lit(0.0))
    return documents.withColumns(
        {"margin": margin, "score": score, "predicted": (score >= 0.5).cast("int")}
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_labels: int, training_bytes: int
) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        aggregate_by(valid_labels, ["doc_id"], "max(toxic) AS toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    texts = documents.selectExpr("doc_id", f"{TEXT} AS text").join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )
    examples = aggregate_by(
        texts, ["text", "toxic"], "min(xxhash64(doc_id, text)) AS ticket"
    )
    examples = stored(examples.selectExpr("*", "octet_length(text) AS size"))
    sizes_by_hash = examples.select("ticket", "size").toArrow().sort_by("ticket")
    cutoff = np.searchsorted(sizes_by_hash["size"].to_numpy().cumsum(), training_bytes)
    return examples.where(
        f"ticket <= {sizes_by_hash['ticket'][cutoff]}L"
        if cutoff < len(sizes_by_hash)
        else "true"
    )["text", "toxic"]


def _bigrams(texts: pa.Array, stems: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(texts, stems)
    previous = np.append(_START_TOKEN, words).astype(np.int64)
    previous[offsets] = _START_TOKEN
    return previous[:-1] << 32 | words, offsets


def _document_frequencies(
    term_ids: np.ndarray, offsets: np.ndarray, toxic: pa.Array, num_terms: int
) -> dict[str, np.ndarray]:
    """Count the texts per class that contain each of ``num_terms`` terms, given ``term_ids`` in text order."""
    row_indices = np.repeat(np.arange(len(toxic)), np.diff(offsets))
    row_indices, term_ids = np.divmod(pd.unique(row_indices << 32 | term_ids), 2**32)
    labels = toxic.to_numpy()[row_indices]
    return {
        f"uses{label}": np.bincount(term_ids[labels == label], minlength=num_terms)
        for label in (0, 1)
    }


def _count_word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            words, offsets = split_words(batch["text"][chunk])
            frequencies = _document_frequencies(
                words.indices.to_numpy(),
                offsets,
                batch["toxic"][chunk],
                len(words.dictionary),
            )
            yield pa.record_batch(
                {"form": words.dictionary.cast(pa.binary()), **frequencies}
            )


def _count_bigrams(
    stems: Sequence[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            bigrams, offsets = _bigrams(batch["text"][chunk], stems)
            term_ids, unique_bigrams = pd.factorize(bigrams)
            yield pa.record_batch(
                {
                    "bigram": unique_bigrams,
                    **_document_frequencies(
                        term_ids, offsets, batch["toxic"][chunk], len(unique_bigrams)
                    ),
                }
            )


def _sum_word_counts(words: DataFrame) -> Row:
    """Return the sum of every column except the first, plus the row count as ``words``."""
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in words.columns[1:])
    return words.selectExpr(*sum_exprs, "count(*) AS words").first()


def _find_toxic_stems(examples: DataFrame) -> list[bytes]:
    """Find prefixes shared by many toxic word forms and very few non-toxic ones.

    If one stem is a prefix of another, keep the one with the higher G statistic.
    """
    partial_counts = examples.mapInArrow(
        _count_word_forms, "form binary, uses0 bigint, uses1 bigint"
    )
    forms = stored(aggregate_by(partial_counts, ["form"], *_USAGE_AGGREGATES))
    totals = _sum_word_counts(
        forms.selectExpr("*", "int(uses0 > 0) AS kinds0", "int(uses1 > 0) AS kinds1")
    )
    lengths_expr = f"explode(sequence({_SHORTEST_STEM}, least(length(form), {_LONGEST_STEM}))) AS length"
    prefixes = forms.where(F.length("form") >= _SHORTEST_STEM).selectExpr(
        "*", lengths_expr
    )
    stem_counts = aggregate_by(
        prefixes,
        ["substring(form, 1, length) AS stem"],
        *_USAGE_AGGREGATES,
        *_CONTINUATION_AGGREGATES,
    )
    usage_differs, form_count_differs = (
        _is_discriminative(metric, totals, totals.words) for metric in ("uses", "kinds")
    )
    is_toxic = col("uses1") * float(totals.uses0) >= _STEM_RATIO * col("uses0") * float(
        totals.uses1
    )
    candidates = (
        stem_counts.where(usage_differs & form_count_differs & is_toxic)
        .select(_g_statistic("uses", totals), "stem")
        .collect()
    )

    stems, covered_prefixes = set(), set()
    for _, stem in sorted(candidates, reverse=True):
        stem_prefixes = {stem[:length] for length in range(len(stem) + 1)}
        if stem not in covered_prefixes and stem_prefixes.isdisjoint(stems):
            stems.add(stem)
            covered_prefixes |= stem_prefixes
    return sorted(stems)


def _fit_class_models(examples: DataFrame, telling_only: bool) -> ClassModels:
    stems = _find_toxic_stems(examples) if telling_only else []
    partial_counts = examples.mapInArrow(
        partial(_count_bigrams, stems), "bigram bigint, uses0 bigint, uses1 bigint"
    )
    bigrams = stored(
        aggregate_by(partial_counts, ["bigram"], *_USAGE_AGGREGATES)
    ).withColumn("context", shiftrightunsigned("bigram", 32))
    words = stored(
        aggregate_by(
            bigrams,
            [f"bigram & {_WORD_MASK} AS word"],
            *_USAGE_AGGREGATES,
            *_CONTINUATION_AGGREGATES,
        )
    )
    totals = _sum_word_counts(words)

    # Near-duplicate texts inflate a word's usage count, but not its continuation count.
    usage_differs, continuation_differs = (
        _is_discriminative(metric, totals, totals.words) for metric in ("uses", "kinds")
    )
    vocabulary = words.withColumn(
        "telling", usage_differs & continuation_differs | (not telling_only)
    ).drop("uses0", "uses1")
    selected_bigrams = (
        materialize(bigrams.where(_is_discriminative("uses", totals, totals.shared)))
        if telling_only
        else bigrams
    )
    context_bigrams = bigrams.join(
        prepare_lookup_table(selected_bigrams.select("context").distinct()),
        "context",
        "left_semi",
    )
    context_counts = aggregate_by(
        context_bigrams, ["context"], "sum(uses0) AS context0", "sum(uses1) AS context1"
    )
    selected_bigrams = (
        selected_bigrams.join(context_counts, "context").toArrow().sort_by("bigram")
    )
    return ClassModels(
        vocabulary.toArrow().sort_by("word").to_pandas(),
        totals,
        selected_bigrams.to_pandas(),
        stems,
    )


def _significance_threshold(num_tests: int) -> float:
    """Return the critical G value, corrected for ``num_tests`` comparisons (Foster and George, 1994)."""
    return max(_G_CRITICAL_VALUE, 2 * math.log(max(num_tests, 1)))


def _class_rates(metric: str, totals: Row) -> list[Column]:
    """Return a term's relative frequency in each class, or null for a class with no counts."""
    return [
        try_divide(col(name), lit(float(totals[name])))
        for name in (f"{metric}0", f"{metric}1")
    ]


def _g_statistic(metric: str, totals: Row) -> Column:
    """Return the G statistic for the null hypothesis of equal rates, or 0 if either class has no counts."""
    counts = [col(f"{metric}0"), col(f"{metric}1")]
    pooled_rate = sum(counts) / float(totals[f"{metric}0"] + totals[f"{metric}1"] or 1)
    terms = (
        count * ln(rate / pooled_rate)
        for count, rate in zip(counts, _class_rates(metric, totals))
    )
    return 2 * sum(coalesce(term, lit(0.0)) for term in terms)


def _is_discriminative(metric: str, totals: Row, num_tests: int) -> Column:
    rates = _class_rates(metric, totals)
    return (_g_statistic(metric, totals) >= _significance_threshold(num_tests)) & (
        greatest(*rates) >= _MIN_RATE_RATIO * least(*rates)
    )


def _fit_calibration(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Return the maximum-likelihood slope and the intercept that puts log-odds 0 at the minimum-error threshold.

    Plain logistic regression would let a few extreme margins from very short texts shift the threshold.
    """
    unique_margins, margin_indices = np.unique(margins.round(9), return_inverse=True)
    if len(unique_margins) < 2 or is_toxic.all() or not is_toxic.any():
        return 0.0, float(np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1)))
    errors = np.bincount(margin_indices, np.where(is_toxic, 1, -1)).cumsum()[:-1]
    threshold = unique_margins[errors.argmin() :][:2].mean()
    signed_margins = np.where(is_toxic, margins - threshold, threshold - margins)
    slopes = np.geomspace(0.1, 20, 50) / np.median(np.abs(signed_margins))
    slope = min(
        slopes, key=lambda slope: np.logaddexp(0, -slope * signed_margins).sum()
    )
    return float(slope), float(-slope * threshold)
