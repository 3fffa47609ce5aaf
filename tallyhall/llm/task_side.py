"""Executor-side helpers for broadcast models and for processing text as flat byte buffers."""

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tallyhall.session import set_defaults

Model = TypeVar("Model")

# Text is processed in chunks of about this size to bound a task's intermediate arrays.
PORTION_BYTES = 2 * 1024 * 1024

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_WORD = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# Spark's default batch sizes are tuned for small rows.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * PORTION_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_small_batches(spark: SparkSession) -> None:
    """Use small Parquet reader and Arrow batch sizes unless the session already configures them."""
    set_defaults(spark, SMALL_BATCHES)


def _release_memory() -> None:
    """Release unused pool memory. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size and return a getter that deserializes it once per Python worker."""
    configure_small_batches(spark)
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            gc.collect()
            cache["model"] = pickle.loads(cache["packed"])
            _release_memory()
        return cache["model"]

    return get_model


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a string or binary array. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each exceeding ``PORTION_BYTES`` by at most one text."""
    _, offsets = flatten_bytes(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // PORTION_BYTES)) + 1
    yield from (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )
    _release_memory()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize ``texts`` and return the words as bytes, with offsets delimiting each text's words.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
    """
    data, offsets = flatten_bytes(texts)
    words, starts = extract_lowercase_tokens(data, offsets, _IN_WORD[data])
    return words, np.searchsorted(starts, offsets)


def extract_lowercase_tokens(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Extract the byte runs selected by ``token_mask`` from the output of ``flatten_bytes``.

    Return the ASCII-lowercased tokens and the starting byte offset of each.
    """
    follows_token = np.concatenate([[False], token_mask])
    follows_token[offsets] = False
    is_start = token_mask & ~follows_token[:-1]
    tokens = unflatten_bytes(
        LOWER_CASE[data[token_mask]],
        np.flatnonzero(np.append(is_start[token_mask], True)),
    ).dictionary_encode()
    return tokens, np.flatnonzero(is_start)


def word_hashes(
    texts: pa.Array, stems: Sequence[bytes] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return 32-bit hashes. A word starting with one of ``stems`` is hashed as that stem."""
    words, offsets = split_words(texts)
    terms = words.dictionary
    stem_array = pa.array(stems, pa.large_binary())
    for length in set(map(len, stems)):
        prefixes = pc.binary_slice(terms, 0, length)
        terms = pc.if_else(pc.is_in(prefixes, stem_array), prefixes, terms)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, terms.to_numpy(zero_copy_only=False)), np.uint32
    )
    return hashes[words.indices.to_numpy()], offsets
