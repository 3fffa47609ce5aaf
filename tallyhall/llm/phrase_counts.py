"""Exact phrase counts over a corpus, and Bloom filters that tell tasks which phrases to count.

Text is split into segments at punctuation and line breaks, then into words at spaces and tabs. A
phrase is a word n-gram within one segment, joined by spaces, with ASCII letters lowercased.

Most phrases are rare, so map-side aggregation still leaves nearly one row per word of the corpus.
Phrases are therefore hashed into buckets (the ``lot`` column) and shuffled as one packed row per bucket.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallyhall.functions.expressions import aggregate_by
from tallyhall.llm.sequences import mix_bits
from tallyhall.llm.task_side import (
    unflatten_bytes,
    flatten_bytes,
    extract_lowercase_tokens,
    iter_text_chunks,
    configure_small_batches,
)
from tallyhall.relational.joins import shuffle_partition_count

_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), list(b" \t"))

# Bytes of input text per hash bucket, which bounds how many phrases a task aggregates at once.
_LOT_BYTES = 8 * 1024 * 1024

# Phrases per 64-bit Bloom filter block. The filter size is capped at 16 MB.
_PHRASES_PER_CELL = 3
_MOST_CELLS = 2**21


class WordBatch:
    """The concatenated words of a batch of texts in one language."""

    def __init__(self, language: str, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        words, starts = extract_lowercase_tokens(data, offsets, _IN_WORD[data])
        self.language = language
        self._forms = words.dictionary.cast(pa.binary())
        self._codes = words.indices.to_numpy()
        hashes = map(
            xxhash.xxh3_64_intdigest, self._forms.to_numpy(zero_copy_only=False)
        )
        self._hashes = np.fromiter(hashes, np.uint64, len(self._forms))[self._codes]
        boundaries = np.zeros(len(starts) + 1, np.int32)
        boundaries[
            np.searchsorted(
                starts, np.append(offsets, np.flatnonzero(_ENDS_PIECE[data]))
            )
        ] = 1
        self._pieces = boundaries[:-1].cumsum(dtype=np.int32)

    def places(self, length: int) -> np.ndarray:
        """Return the start positions of all phrases of ``length`` words."""
        end_segments = self._pieces[length - 1 :]
        return np.flatnonzero(self._pieces[: len(end_segments)] == end_segments)

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Hash the language and the phrase at each of ``positions``, deterministically across tasks."""
        weighted = (self._hashes[i:][positions] * (2 * i + 1) for i in range(length))
        return mix_bits(
            sum(weighted, np.uint64(xxhash.xxh3_64_intdigest(self.language.encode())))
        )

    def packs(
        self, positions: np.ndarray, length: int, num_buckets: int
    ) -> pa.RecordBatch:
        """Pack the distinct ``phrases`` at ``positions`` (newline-terminated) and their ``counts`` by hash bucket."""
        phrase_ids = self._codes[positions].astype(np.int64)
        for i in range(1, length):
            phrase_ids, _ = pd.factorize(
                phrase_ids * len(self._forms) + self._codes[i:][positions]
            )
        counts = np.bincount(phrase_ids)
        starts = np.zeros_like(counts)
        starts[phrase_ids] = positions
        starts, counts = starts[counts > 0], counts[counts > 0]
        bucket_ids = (self.hashes(starts, length) >> 32) * num_buckets >> 32
        order = bucket_ids.astype(np.min_scalar_type(num_buckets)).argsort(
            kind="stable"
        )
        bucket_ids, starts = bucket_ids[order].view(np.int64), starts[order]
        bounds = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=num_buckets))
        words = (self._forms.take(self._codes[i:][starts]) for i in range(length))
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(
                pc.binary_join_element_wise(*words, b" "), b"", b"\n"
            )
        )
        columns = {
            "lang": pa.repeat(self.language, len(bounds) - 1),
            "length": pa.repeat(length, len(bounds) - 1),
            "lot": bucket_ids[bounds[:-1]],
            "phrases": unflatten_bytes(data, offsets[bounds]).cast(pa.binary()),
            "counts": unflatten_bytes(counts[order].astype(np.uint32), 4 * bounds).cast(
                pa.binary()
            ),
        }
        return pa.record_batch(columns)


class PhraseBloomFilter:
    """A size-capped blocked Bloom filter built from rows with ``lang`` and a ``phrase`` of ``length`` words.

    It has no false negatives, and its false positives are the same in every task. Beyond a few million
    phrases the false positive rate rises, which affects performance but never the counts.
    """

    def __init__(self, phrases: DataFrame, length: int):
        size = min(phrases.count() // _PHRASES_PER_CELL + 1, _MOST_CELLS)

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for words in _words(batches):
                indices, masks = _bloom_indices_and_masks(
                    words.hashes(words.places(length), length), size
                )
                yield pa.record_batch({"cell": indices, "bits": masks})

        phrase_masks = phrases.selectExpr("lang", "phrase AS text").mapInArrow(
            compute_masks, "cell bigint, bits bigint"
        )
        blocks = aggregate_by(phrase_masks, ["cell"], "bit_or(bits) AS bits").toArrow()
        self._cells = np.zeros(size, np.int64)
        self._cells[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether the filter might contain each phrase, given its hash from ``WordBatch.hashes``."""
        indices, masks = _bloom_indices_and_masks(hashes, len(self._cells))
        return self._cells[indices] & masks == masks


class PhraseCounter:
    """Counts phrases in rows of ``lang`` and ``text``, using one scan and one shuffle per call."""

    def __init__(self, texts: DataFrame):
        configure_small_batches(texts.sparkSession)
        self._texts = texts
        self._tasks = shuffle_partition_count(texts.sparkSession)
        (total_bytes,) = texts.selectExpr(
            "coalesce(sum(octet_length(text)), 0)"
        ).first()
        self._lots = max(total_bytes // _LOT_BYTES, self._tasks)

    def count(
        self,
        least: Mapping[int, int],
        position_filter: Callable[
            [WordBatch, np.ndarray], np.ndarray
        ] = lambda _, positions: positions,
        languages: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``lang``, ``length``, ``phrase`` and ``count`` for phrases seen at least ``least[length]`` times.

        ``position_filter`` selects the start positions to count, and ``languages`` filters the texts.
        """
        num_buckets = self._lots
        group_keys = ("lang", "length", "lot")

        def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words in _words(batches):
                yield from (
                    words.packs(
                        position_filter(words, words.places(length)),
                        length,
                        num_buckets,
                    )
                    for length in least
                )

        def merge_counts(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            phrases, counts = _merge_phrase_counts(batches)
            is_frequent = counts >= least[key[1].as_py()]
            columns = [
                *(pa.repeat(part, is_frequent.sum()) for part in key[:2]),
                phrases.filter(is_frequent).view(pa.string()),
            ]
            yield pa.record_batch(
                [*columns, counts[is_frequent]], [*group_keys[:2], "phrase", "count"]
            )

        texts = (
            self._texts
            if languages is None
            else self._texts.join(languages, "lang", "left_semi")
        )
        partials = texts.mapInArrow(
            pack_counts,
            "lang string, length bigint, lot bigint, phrases binary, counts binary",
        )
        grouped = partials.repartition(self._tasks, *group_keys).groupBy(*group_keys)
        return grouped.applyInArrow(
            merge_counts, "lang string, length bigint, phrase string, count bigint"
        )


def _merge_phrase_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray]:
    """Sum one bucket's counts by phrase, merging incrementally because common phrases appear in every packed row."""

    def merge_partials() -> tuple[pa.Array, np.ndarray]:
        encoded = pa.concat_arrays(
            [phrases for phrases, _ in partials]
        ).dictionary_encode()
        sums = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            sums,
            encoded.indices.to_numpy(),
            np.concatenate([counts for _, counts in partials], dtype=np.int64),
        )
        return encoded.dictionary, sums

    partials = []
    for batch in batches:
        lines = pc.split_pattern(
            pc.binary_slice(batch["phrases"], 0, -1), b"\n"
        ).flatten()
        partials.append((lines, flatten_bytes(batch["counts"])[0].view(np.uint32)))
        if sum(phrases.nbytes for phrases, _ in partials[1:]) > 2 * _LOT_BYTES:
            partials = [merge_partials()]
    return merge_partials()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[WordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks(texts):
                yield WordBatch(language.as_py(), texts[chunk])


def _bloom_indices_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * size >> 32).view(np.int64), masks.view(np.int64)
