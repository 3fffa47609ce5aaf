"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, plus an escape cost for every longer context (method C, with exclusion). The statistics are
frozen during scoring, and a text is assigned to the language that encodes it in the fewest bits.

An n-gram is a byte and its context, packed into an integer with the last byte least significant.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    map_from_arrays,
    octet_length,
    try_divide,
    when,
)

from tallyhall.functions.expressions import aggregate_by
from tallyhall.llm.corpus import TEXT
from tallyhall.llm.task_side import (
    LOWER_CASE,
    flatten_bytes,
    iter_text_chunks,
    broadcast_model,
)
from tallyhall.workspace import stored

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# This byte never occurs in UTF-8. It pads the context at the start of a text and is never encoded itself.
BOUNDARY = 0xFF
ALPHABET = 255

# A text is an outlier for a language if its bits per byte exceed this multiple of the language's order-0 entropy.
FOREIGN_COST = 1.5

_MARGIN = bytes([BOUNDARY]) * 7
_BLOCK_BYTES = 256 * 1024

# Number of code lengths to precompute and cache for the most frequent n-grams.
_READY_LENGTHS = 2**21

# Hash-based sampling priority, which is at least t with probability 2 ** (-t / 8).
_TICKET = (
    "int(-8 * log2((shiftrightunsigned(xxhash64(doc_id, text), 11) + 1) / pow(2, 53)))"
)
_TICKETS = 8 * 53 + 1


class _ContextLevel(NamedTuple):
    """Statistics for contexts of one length. ``excluded`` sums their bytes' counts in the next shorter context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language, built from counts of n-grams with ``order`` bytes of context."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.bytes_seen = int(counts.sum())
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                _truncate_ngrams(ngrams, depth), return_inverse=True
            )
            level_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx, n_symbols = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            excluded = np.zeros(len(contexts))
            if depth:
                parent = self._levels[-1]
                excluded = np.bincount(
                    context_idx,
                    parent.counts[
                        _search_sorted(
                            parent.grams, _truncate_ngrams(level_ngrams, depth - 1)
                        )[0]
                    ],
                )
            self._levels.append(
                _ContextLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    np.bincount(context_idx, level_counts),
                    n_symbols,
                    excluded,
                )
            )

    @property
    def entropy(self) -> float:
        """The order-0 entropy of the training text, in bits per byte."""
        probs = self._levels[0].counts / self.bytes_seen
        return float(-probs @ np.log2(probs))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each n-gram."""
        probs = np.ones(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        excluded_total, excluded_symbols = np.zeros((2, len(ngrams)))
        for depth, level in reversed(list(enumerate(self._levels))):
            level_ngrams = _truncate_ngrams(ngrams, depth)
            context_idx, context_seen = _search_sorted(
                level.contexts, level_ngrams >> 8
            )
            ngram_idx, ngram_seen = _search_sorted(level.grams, level_ngrams)
            escapes = level.kinds[context_idx] - excluded_symbols
            weight = np.where(ngram_seen, level.counts[ngram_idx], escapes)
            # Escaping from a context that contains only excluded bytes costs no bits.
            active = pending & context_seen & (escapes > 0)
            probs[active] *= (
                weight[active]
                / (level.totals[context_idx] - excluded_total + escapes)[active]
            )
            pending &= ~ngram_seen
            excluded_total = np.where(context_seen, level.excluded[context_idx], 0)
            excluded_symbols = np.where(context_seen, level.kinds[context_idx], 0)
        probs[pending] /= ALPHABET - excluded_symbols[pending]
        return -np.log2(probs)


class LanguageModel:
    """One context tree per language, built from a table of ``lang``, ``gram`` and ``count``."""

    def __init__(self, counts: pd.DataFrame, order: int):
        self.order = order
        self.trees = {
            language: ContextTree(
                rows["gram"].to_numpy(), rows["count"].to_numpy(), order
            )
            for language, rows in counts.groupby("lang")
        }
        self.languages = list(self.trees)
        self._limits = [FOREIGN_COST * tree.entropy for tree in self.trees.values()]
        self._common = (
            counts.groupby("gram")["count"]
            .sum()
            .nlargest(_READY_LENGTHS // max(len(self.trees), 1))
            .index
        )
        self._ready = [
            tree.code_lengths(self._common.to_numpy()) for tree in self.trees.values()
        ]

    def is_familiar(self) -> Column:
        """Check that a row from ``identify_languages`` is within its predicted language's bits-per-byte threshold.

        This measures absolute fit, whereas ``score`` is only relative to the other languages.
        """
        thresholds = map_from_arrays(
            lit(self.languages).cast("array<string>"), lit(self._limits)
        )
        return col("bits_per_byte") <= thresholds[col("lang_pred")]

    def familiar_texts(self, texts: pa.Array, language: str) -> pa.Array:
        """Return the ``texts`` that are within the bits-per-byte threshold for ``language``."""
        lang_idx = self.languages.index(language)
        return texts.filter(
            self.code_lengths(texts)[:, lang_idx]
            <= self._limits[lang_idx] * np.diff(flatten_bytes(texts)[1])
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, rows, starts in _iter_ngram_blocks(texts, self.order):
            cache_idx = self._common.get_indexer(ngrams)
            is_padding = ngrams.astype(np.uint8) == BOUNDARY
            padding_idx = np.flatnonzero(is_padding)
            cache_misses = np.flatnonzero((cache_idx < 0) & ~is_padding)
            uncached_ngrams, uncached_idx = np.unique(
                ngrams[cache_misses], return_inverse=True
            )
            for lang_idx, (tree, cached_lengths) in enumerate(
                zip(self.trees.values(), self._ready)
            ):
                lengths = cached_lengths[cache_idx]
                lengths[cache_misses] = tree.code_lengths(uncached_ngrams)[uncached_idx]
                lengths[padding_idx] = 0
                bits[rows, lang_idx] += np.add.reduceat(lengths, starts)
        return bits


def fit_languages(
    documents: DataFrame,
    *,
    order: int = 4,
    training_bytes: int = 16 * 1024 * 1024,
    screened: bool = False,
) -> LanguageModel:
    """Fit one context tree per ``lang`` on untruncated texts, lowercasing A-Z.

    ``training_bytes`` limits the sample size and therefore the model size. The budget is split equally
    among the languages, each of which gets a random sample of at least one text. Rows with a null
    language or a null or empty text are ignored; if no rows remain, the model has no languages.

    A context tree memorizes even a single mislabelled text. If ``screened`` is true, texts whose byte
    frequencies are outliers for their language are removed from the sample before fitting.
    """
    if not 0 <= order < len(_MARGIN):
        raise ValueError(f"The order must be from 0 to {len(_MARGIN) - 1}")
    labelled = documents.selectExpr(
        "string(lang) AS lang", f"{TEXT} AS text", f"{_TICKET} AS ticket"
    )
    sample = _sample_per_language(
        labelled.where("lang IS NOT NULL AND text != ''"), training_bytes
    )
    if not screened:
        return _fit_ngram_model(sample, order)
    sample = stored(sample)
    return _fit_ngram_model(sample, order, screen=_fit_ngram_model(sample, 0))


def _fit_ngram_model(
    sample: DataFrame, order: int, screen: LanguageModel | None = None
) -> LanguageModel:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                if screen:
                    texts = screen.familiar_texts(texts, language.as_py())
                for ngrams, _, _ in _iter_ngram_blocks(texts, order):
                    distinct, counts = np.unique(
                        ngrams[ngrams.astype(np.uint8) != BOUNDARY], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(distinct)),
                            "gram": distinct,
                            "count": counts,
                        }
                    )

    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    return LanguageModel(
        aggregate_by(partial_counts, ["lang", "gram"], "sum(count) AS count")
        .toArrow()
        .to_pandas(),
        order,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``bits_per_byte`` to ``documents`` without a shuffle.

    Predictions use only the text, without truncation. If a text is null or has no letters, or the model
    has no languages, the result is ``und`` with score 0 and null ``bits_per_byte``. Ties are broken
    alphabetically by language. All rows are preserved, and empty input gives empty output. Existing
    columns with the three output names are overwritten.
    """
    get_model = broadcast_model(documents.sparkSession, model)

    @arrow_udf("lang_pred string, score double, bits double")
    def predict_language(texts: pa.Array) -> pa.Array:
        bits = get_model().code_lengths(texts)
        min_bits = bits.min(axis=1)
        score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        labels = pa.array(get_model().languages).take(bits.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [labels, score, min_bits], ["lang_pred", "score", "bits"]
        )

    text = expr(TEXT)
    prediction = expr(
        f"named_struct('lang_pred', '{UNDETERMINED}', 'score', 0D, 'bits', double(NULL))"
    )
    if model.languages:
        prediction = when(text.rlike(r"\p{L}"), predict_language(text)).otherwise(
            prediction
        )
    bits_per_byte = try_divide(prediction["bits"], octet_length(text))
    return documents.withColumns(
        {
            "lang_pred": prediction["lang_pred"],
            "score": prediction["score"],
            "bits_per_byte": bits_per_byte,
        }
    )


def _sample_per_language(labelled: DataFrame, training_bytes: int) -> DataFrame:
    """Sample the highest-priority rows that fit within each language's share of ``training_bytes``."""
    sizes = aggregate_by(
        labelled, ["lang", "ticket"], "sum(octet_length(text)) AS size"
    )
    histograms = defaultdict(list)
    for language, priority, n_bytes in sizes.limit(
        MAX_LANGUAGES * _TICKETS + 1
    ).collect():
        histograms[language].append((priority, n_bytes))
    if len(histograms) > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} different values of lang"
        )
    cutoffs = []
    for language, histogram in histograms.items():
        priorities, n_bytes = np.array(sorted(histogram, reverse=True)).T
        n_within_budget = np.searchsorted(
            n_bytes.cumsum(), training_bytes / len(histograms), side="right"
        )
        cutoffs.append((language, int(priorities[max(n_within_budget, 1) - 1])))
    cutoffs_df = labelled.sparkSession.createDataFrame(
        cutoffs, "lang string, lowest int"
    )
    return (
        labelled.join(broadcast(cutoffs_df), "lang")
        .where("ticket >= lowest")
        .select("lang", "text")
    )


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams of the texts and of the padding between them, in blocks of bounded size.

    Each block also includes the row indices of its texts and their start offsets within the block.
    """
    for chunk in iter_text_chunks(texts):
        padded = pc.binary_join_element_wise(
            texts[chunk].cast(pa.binary()).fill_null(b""), _MARGIN, b""
        )
        data, offsets = flatten_bytes(padded)
        byte_windows = np.ndarray(
            len(data), ">i8", _MARGIN + LOWER_CASE[data].tobytes(), strides=(1,)
        )
        for begin in range(0, len(data), _BLOCK_BYTES):
            end = begin + _BLOCK_BYTES
            rows = np.flatnonzero((offsets[1:] > begin) & (offsets[:-1] < end))
            yield _truncate_ngrams(
                byte_windows[begin:end], order
            ), chunk.start + rows, (offsets[rows] - begin).clip(0)


def _truncate_ngrams(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & (256 ** (depth + 1) - 1)


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``values`` in the sorted ``keys``, and a mask of the values that were found."""
    indices = np.searchsorted(keys, values).clip(max=len(keys) - 1)
    return indices, keys[indices] == values
