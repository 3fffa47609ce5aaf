"""Queries that run each corpus operator on a full table, replacing large outputs with digests.

Each query takes a SparkSession and the input table directory. Output files are written to a new
directory under ``spark.checkpoint.dir`` unless ``out`` is given.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhall.llm.collocations import mine_collocations
from tallyhall.llm.corpus import TEXT, read_corpus_table
from tallyhall.llm.credentials import CREDENTIAL_PATTERNS, find_secrets
from tallyhall.llm.decontamination import find_contamination
from tallyhall.llm.embedding_duplicates import cluster_embeddings
from tallyhall.llm.language import fit_languages, identify_languages
from tallyhall.llm.licenses import scan_licenses
from tallyhall.llm.near_duplicates import cluster_near_duplicates
from tallyhall.llm.packing import pack_pieces
from tallyhall.llm.records import read_records, write_records
from tallyhall.llm.shuffling import ROW_BYTES, shuffle_into_shards, write_shards
from tallyhall.llm.tokens import Vocabulary
from tallyhall.llm.toxicity import fit_toxicity, score_toxicity
from tallyhall.workspace import resolve_output_dir


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return one row per piece."""
    return checksummed_pieces(_texts(spark, input_dir)).drop("ids")


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Return the packed pieces of ``documents`` with their token ``ids`` and a CRC-32 of those ids."""
    vocabulary = Vocabulary.load(documents.sparkSession)
    checksum = vocabulary.crc32(col("ids")).alias("ids_crc32")
    pieces = pack_pieces(documents, vocabulary)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def record_round_trip(
    spark: SparkSession, input_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write each document's token ids as a binary record, then read back and summarize each record."""
    output_dir = resolve_output_dir(spark, "records", out)
    index = write_records(_texts(spark, input_dir), output_dir, Vocabulary.load(spark))
    return read_records(index, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    documents = read_corpus_table(spark, input_dir, "documents").select(
        "doc_id", "text", "lang", _is_in_fold(4, 2)
    )
    predictions = identify_languages(
        documents, fit_languages(documents.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    documents = _texts(spark, input_dir)
    held_out = _is_in_fold(5, 0)
    model = fit_toxicity(
        documents, read_corpus_table(spark, input_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted", "margin"
    )


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and hash each document's strong findings, and list all its findings as ``kind:start:end``.

    The span of a strong finding covers the full match, so an assignment starts at its keyword.
    """
    strong_kinds = [
        pattern.name for pattern in CREDENTIAL_PATTERNS if pattern.is_strong
    ]

    def to_span(finding: Column) -> Column:
        start = when(
            finding["kind"].isin(*strong_kinds), finding["match_start"]
        ).otherwise(finding["start"])
        return struct(
            start.alias("start"),
            *(finding[name].alias(name) for name in ("rank", "end", "kind")),
        )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, to_span))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(_texts(spark, input_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def embedding_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.95 and mark the first of each connected component as kept."""
    return cluster_embeddings(
        read_corpus_table(spark, input_dir, "embeddings").select("vec_id", "embedding")
    ).select("vec_id", "n_links", "component_id", "kept")


def shuffled_shards(
    spark: SparkSession, input_dir: str, *, shards: int = 40, out: str | None = None
) -> DataFrame:
    """Write all documents in random order to shards of equal row counts, then read back and summarize each row."""
    sharded = shuffle_into_shards(
        read_corpus_table(spark, input_dir, "documents"), shards
    )
    return write_shards(sharded, resolve_output_dir(spark, "shards", out)).selectExpr(
        "doc_id",
        f"{ROW_BYTES} AS size",
        f"crc32({TEXT}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def text_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_texts(spark, input_dir)).select(
        "doc_id", "class_id", "kept"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much of each document overlaps with the benchmark."""
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return find_contamination(
        _texts(spark, input_dir), read_corpus_table(spark, input_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
    )


def top_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations per language."""
    return mine_collocations(read_corpus_table(spark, input_dir, "documents"))


def license_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's license mentions and label it based on its mentions and license notices."""
    return scan_licenses(_texts(spark, input_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def _texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Return a ``held_out`` flag that is true when ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}").alias("held_out")
