"""Five-stage pipeline from raw documents to packed training sequences. Each stage writes a Parquet table.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, including extra columns of any name or type.
Null ids and sources are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyhall.llm.corpus import read_corpus_table
from tallyhall.llm.credentials import find_secrets, redact_secrets
from tallyhall.llm.decontamination import find_contamination
from tallyhall.llm.language import fit_languages, identify_languages
from tallyhall.llm.near_duplicates import drop_near_duplicates
from tallyhall.llm.queries import checksummed_pieces
from tallyhall.llm.task_side import SMALL_BATCHES
from tallyhall.session import passing_defaults
from tallyhall.workspace import resolve_output_dir

# Keep a document if one language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is in an unknown or ambiguous language.

    The languages and their cost thresholds are learned from the ``lang`` column, which is not modified.
    If no document is labeled, there is no training data and every text containing a letter is kept.
    """
    model = fit_languages(docs, screened=True)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_wrap_records(docs), model)
    return scored_df.filter(
        (col("score") >= MIN_LANGUAGE_SCORE) & model.is_familiar()
    ).select("record.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark. Documents without words are kept."""
    flagged_df = find_contamination(
        _wrap_records(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("record.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` if present. All rows are kept; those without findings are unchanged."""
    redacted_text = redact_secrets(col("text"), col("findings")).alias("text")
    redacted_df = find_secrets(_wrap_records(docs)).select(
        "record", redacted_text, (size("findings") > 0).alias("changed")
    )
    record = col("record").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("changed"), length("text")).otherwise(col("record.n_chars"))
        record = record.withField("n_chars", n_chars)
    return redacted_df.select(record.alias("record")).select("record.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the chunks with ids and positions. Null text counts as empty."""
    return checksummed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to a new table at ``out/STAGE``."""
    out = resolve_output_dir(spark, "corpus", out)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with passing_defaults(spark, SMALL_BATCHES):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
            docs = spark.read.parquet(f"{out}/{name}")
    return docs


def _wrap_records(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``record`` so operator outputs can't overwrite its columns."""
    return docs.selectExpr("doc_id", "text", "struct(*) AS record")
