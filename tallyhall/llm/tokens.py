"""Tokenize full texts with a ``tokenizers`` file, storing token ids as little-endian binary columns."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Encoding, Tokenizer

from tallyhall.llm.task_side import (
    unflatten_bytes,
    flatten_bytes,
    iter_text_chunks,
    broadcast_model,
)

# A worker clears its cache of encoded words once the cache exceeds this size.
CACHE_BYTES = 48 * 1024 * 1024

_WORDS_PER_RUN = 100

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

_PROBE = (
    "It's the  end of the 1990s.\n\nNew line,\n\tindented \u0301 café ΟΔΟΣ 中文 a\u00a0 \n1 000 (x) ... !\n "
    'A Title of well-known and/or "quoted" words! R&D'
)


class Encoder:
    """Caching tokenizer that encodes each distinct word once, many times faster than encoding full texts.

    A word includes its leading whitespace but not its trailing punctuation. Most tokenizers never
    merge across these boundaries; if splitting changes the ids of a probe text, the encoder falls
    back to full texts. The probe also checks whether it is safe to apply ``_normalize_bytes``,
    which reduces the number of distinct words.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_bytes = 2 if max(self._tokenizer.get_vocab().values()) < 2**16 else 4
        self._forget()
        added_tokens = [
            str(token) for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE, *(f"a {token} b {token.title()} c" for token in added_tokens)]
        )
        data, offsets = flatten_bytes(probe)
        self.levels = self._encode_whole(
            unflatten_bytes(_normalize_bytes(data), offsets)
        ) == self._encode_whole(probe)
        self.by_word = self._encode_by_word(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return each text's token ids as binary, with ``end_id`` appended. Null texts are treated as empty."""
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode_fn = self._encode_by_word if self.by_word else self._encode_whole
        suffix = b"" if end_id is None else end_id.to_bytes(self.id_bytes, "little")
        encoded_chunks = (
            encode_fn(texts[chunk]).cast(pa.binary())
            for chunk in iter_text_chunks(texts)
        )
        return pa.concat_arrays(
            [
                pc.binary_join_element_wise(encoded, suffix, b"")
                for encoded in encoded_chunks
            ]
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        ids = (
            np.array(encoding.ids, f"<u{self.id_bytes}").tobytes()
            for encoding in self._encodings(texts)
        )
        return pa.array(ids, pa.large_binary())

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        data = _normalize_bytes(data) if self.levels else data
        is_boundary = _find_safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        sort_order = hashes.argsort()
        hashes = hashes[sort_order]
        words = words.take(sort_order)
        slots = np.searchsorted(self._hashes, hashes)
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids, self._hashes, self._places = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._encode_in_runs(new_words)]),
            np.insert(self._hashes, slots[is_miss], hashes[is_miss]),
            np.insert(self._places, slots[is_miss], cache_indices[is_miss]),
        )
        return self._ids.take(cache_indices[sort_order.argsort()])

    def _forget(self) -> None:
        """Reset the cache.

        Words and ids are stored in insertion order. A sorted hash index maps to their positions
        and ends with a sentinel that points to the empty word.
        """
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _encode_in_runs(self, words: pa.Array) -> pa.Array:
        """Encode words in runs concatenated at safe boundaries, matching ``_encode_whole`` at half the cost."""
        data, offsets = flatten_bytes(words)
        is_break = ~_find_safe_boundaries(data)[offsets]
        is_break[::_WORDS_PER_RUN] = True
        char_offsets = np.searchsorted(np.flatnonzero(data & 0xC0 != 0x80), offsets)
        ids, token_starts = [], [np.zeros(0, int)]
        runs = zip(
            self._encodings(unflatten_bytes(data, offsets[is_break])),
            pairwise(char_offsets[is_break]),
        )
        for encoding, (run_start, run_end) in runs:
            ids += encoding.ids
            token_starts.append(
                np.minimum(
                    run_start + np.array([start for start, _ in encoding.offsets], int),
                    run_end - 1,
                )
            )
        token_offsets = np.searchsorted(np.concatenate(token_starts), char_offsets)
        return unflatten_bytes(
            np.array(ids, f"<u{self.id_bytes}"), token_offsets * self.id_bytes
        )

    def _encodings(self, texts: pa.Array) -> Iterator[Encoding]:
        for text in texts.cast(pa.large_string()).fill_null(""):
            yield self._tokenizer.encode(text.as_py(), add_special_tokens=False)


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Replace line feeds with spaces and lowercase A-Z after a space, unless a combining accent may follow."""
    data = data.copy()
    data[data == ord("\n")] = ord(" ")
    previous = data[:-2]
    current = data[1:-1]
    following = data[2:]
    current[
        (previous == ord(" "))
        & (current >= ord("A"))
        & (current <= ord("Z"))
        & (following < 0x80)
    ] += ord("a") - ord("A")
    return data


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark spaces and line feeds known not to follow whitespace, and common punctuation after a letter."""
    previous, current = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_non_ascii = np.flatnonzero(is_boundary[1:-1] & (previous > 0x7F)) + 1
    is_boundary[
        after_non_ascii[np.isin(data[after_non_ascii - 2], _WIDE_SPACE_BYTES)]
    ] = False
    previous_lower = previous | 0x20
    is_punctuation = (
        (current >= ord("!")) & (current <= ord("/")) & (current != ord("'"))
    )
    is_boundary[1:-1] |= (
        is_punctuation & (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
    )
    return is_boundary


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer broadcast to the executors. ``id_bytes`` is 2 if all token ids fit in 16 bits, otherwise 4."""

    version: str
    id_bytes: int
    encoder: Callable[[], Encoder]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        file: str = "word_bpe_49k.json",
        folder: str | None = None,
    ) -> Vocabulary:
        """Load ``file`` from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs access to it.

        The version combines the file's stem with a digest of its contents.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], file)
        tokenizer_json = path.read_bytes()
        encoder = Encoder(tokenizer_json.decode())
        return cls(
            f"{path.stem}@{hashlib.sha256(tokenizer_json).hexdigest()[:8]}",
            encoder.id_bytes,
            broadcast_model(spark, encoder),
        )

    def ids(self, text: Column, end_id: int | None = None) -> Column:
        """Return the token ids of ``text`` as binary, followed by ``end_id`` if given."""

        @arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return self.encoder().encode(texts, end_id)

        return encode(text)

    def count(self, text: Column) -> Column:
        """Return the number of tokens in ``text``."""

        @arrow_udf("bigint")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.diff(flatten_bytes(self.encoder().encode(texts))[1]) // self.id_bytes
            )

        return count_tokens(text)

    def crc32(self, ids: Column) -> Column:
        """Return the CRC-32 of binary ``ids`` as unsigned 32-bit integers, regardless of their stored width."""
        dtype = f"<u{self.id_bytes}"

        @arrow_udf("bigint")
        def ids_crc32(values: pa.Array) -> pa.Array:
            uint32_ids = (
                np.frombuffer(value.as_buffer(), dtype).astype("<u4")
                for value in values
            )
            return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

        return ids_crc32(ids)

    def to_array(self, ids: Column) -> Column:
        """Unpack binary ``ids`` into an array of integers."""
        id_bytes = self.id_bytes

        @arrow_udf("array<int>")
        def unpack_ids(values: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(values)
            return pa.ListArray.from_arrays(
                offsets // id_bytes, data.view(f"<u{id_bytes}").astype(np.int32)
            )

        return unpack_ids(ids)
