"""Incrementally maintain token totals by source, language and tokenizer version.

Every measure is additive, so each change is a signed delta: an insert adds, a delete subtracts,
and an update subtracts the old row and adds the new one. The cost of a batch depends only on its
size and the totals it affects; the corpus is never rescanned.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.llm.corpus import TEXT
from tallyhall.llm.tokens import Vocabulary
from tallyhall.sources.journal import Journal, Table
from tallyhall.workspace import materialize

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

# The grouping columns are wrapped in a struct so that key comparisons are null-safe.
_SCHEMA = "cell struct<source: string, lang: string, tokenizer: string>, n_documents bigint, n_tokens bigint, n_bytes bigint"
_DELTAS = Table("deltas", _SCHEMA)
_TOTALS = Table("totals", _SCHEMA, keys=("cell",), removed="n_documents = 0")
_INVALID_TOTALS = "least(n_documents, n_tokens, n_bytes) < 0 OR n_documents = 0 AND n_tokens + n_bytes > 0"


def token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes`` for each row.

    Counts cover the full text and exclude the end token. Null text counts as empty. Other columns are ignored.
    """
    return documents.select(
        "doc_id",
        "source",
        "lang",
        lit(vocabulary.version).alias("tokenizer"),
        vocabulary.count(expr(TEXT)).alias("n_tokens"),
        expr(f"bigint(octet_length({TEXT})) AS n_bytes"),
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents, given their ``token_counts`` rows."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace documents' counts or move the documents to another group."""
    return union_by_name(delete_deltas(old_counts), insert_deltas(new_counts))


class TokenRollup:
    """Token totals persisted in ``store_dir``. Supports only one writer at a time.

    A null source or language forms its own group. Every row is counted, including duplicates and
    rows with a null id, and null counts are treated as 0. Groups with no documents are omitted.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self._spark = spark
        self._folder = store_dir

    def commit(self, batch_name: str, *changes: DataFrame) -> bool:
        """Apply ``changes`` atomically and return True, or return False if ``batch_name`` is already committed.

        An empty batch changes no totals but is still recorded as committed. A batch that subtracts
        more from a group than was added raises ``ValueError``.
        """
        if not re.fullmatch(r"[A-Za-z0-9_-]+", batch_name):
            raise ValueError(
                f"A batch name may only have letters, digits, '_' and '-': {batch_name!r}"
            )
        journal = Journal(self._spark, self._folder, label=batch_name)
        if journal.is_repeat:
            return False
        deltas = materialize(_sum_deltas(*changes))
        totals = materialize(
            _sum_deltas(deltas, journal.read(_TOTALS, among=deltas.select("cell")))
        )
        if invalid_row := totals.filter(_INVALID_TOTALS).first():
            raise ValueError(
                f"Batch {batch_name} removes what was never counted, leaving {invalid_row}"
            )
        journal.commit({_DELTAS: deltas, _TOTALS: totals})
        return True

    def totals(self) -> DataFrame:
        """Return the current ``n_documents``, ``n_tokens`` and ``n_bytes`` for each group."""
        return (
            Journal(self._spark, self._folder).read(_TOTALS).select("cell.*", *MEASURES)
        )

    def deltas(self) -> DataFrame:
        """Return the net delta per batch and group. These rows sum to the totals."""
        return (
            Journal(self._spark, self._folder)
            .changes(_DELTAS)
            .select("cell.*", *MEASURES)
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        f"struct({', '.join(f'string({name}) AS {name}' for name in GROUP_COLUMNS)}) AS cell",
        f"{sign}L AS n_documents",
        f"{sign}L * coalesce(n_tokens, 0) AS n_tokens",
        f"{sign}L * coalesce(n_bytes, 0) AS n_bytes",
    )


def _sum_deltas(*deltas: DataFrame) -> DataFrame:
    return aggregate_by(
        union_by_name(*deltas),
        ["cell"],
        *(f"sum({name}) AS {name}" for name in MEASURES),
    )
