"""Small synthetic corpora and reference implementations for testing the operators."""

import os
import random
import re
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float64())},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}

# Intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "bucket",
    "node",
    "ids",
    "start",
    "length",
    "size",
    "words",
    "record",
    "position",
    "a.b c",
]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return document rows with nulls in every column, empty and long texts, a duplicate row and a duplicate id."""
    return [
        (
            -5,
            "It's 2 o'clock,  isn't it?\n\n\tYes.\r\nΟΔΟΣ, é ́ İ 中文  x 😀 <|endoftext|>!",
            "en",
            "web",
        ),
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \n ", "en", None),
        (9004, "?! 12 ...", None, "web"),
        (9005, generate_text(1, 30_000), "en", "books"),
        (9006, "the same row twice", "en", "web"),
        (9006, "the same row twice", "en", "web"),
        (9006, "another text under that id", "en", "web"),
        (None, "a text without an id", "en", "web"),
        (None, None, None, None),
        (2**62, "x", "en", "web"),
    ]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


@cache
def tokenizer(file: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def encode_document(text: str | None) -> list[int]:
    """Return a document's token ids, followed by the end-of-document token id."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def compute_crc32(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
