"""Read corpus tables and join operator results back to their documents.

Operators do not assume ``doc_id`` is unique or non-null. Documents use a composite key of id and
text hash, so rows that match on both share a result and all others are treated as distinct.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from tallyhall.relational.joins import prepare_lookup_table

TEXT = "coalesce(string(text), '')"
KEY = f"named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64({TEXT}))"


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` from directory ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's ``key`` and ``text``, replacing null text with an empty string."""
    return documents.selectExpr(f"{KEY} AS key", f"{TEXT} AS text")


def join_results(
    df: DataFrame, results: DataFrame, defaults: dict[str, Column], key: str = KEY
) -> DataFrame:
    """Left join ``results`` onto ``df``, adding or replacing the columns named in ``defaults``.

    The join matches the ``key`` expression against the ``key`` column of ``results``. Unmatched rows
    get the values in ``defaults``, so ``results`` only needs the rows with non-default values.
    """
    key_col, result_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    lookup_df = prepare_lookup_table(
        results.select(col("key").alias(key_col), struct(*defaults).alias(result_col))
    )
    joined_df = df.withColumn(key_col, expr(key)).join(lookup_df, key_col, "left")
    columns = {
        name: when(col(result_col).isNull(), default).otherwise(col(result_col)[name])
        for name, default in defaults.items()
    }
    return joined_df.withColumns(columns).drop(key_col, result_col)
