"""Upsert prices into the stored catalog from a stream of vendor quote responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.expressions import MONEY, union_by_name
from tallyhall.operators.catalogs import get_current_catalog
from tallyhall.operators.quotes import classify_quotes, latest_quote_decisions
from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.tables import SCHEMAS, read_table
from tallyhall.streaming.runner import run_incremental, rereading, start_foreach_batch
from tallyhall.workspace import resolve_output_dir

# The highest-seq response takes precedence regardless of arrival order. An entry with no quote has the lowest version.
PRICED_CATALOG = Table(
    "catalog",
    f"symbol string, company_name string, instrument_type string, price {MONEY}, quote_seq bigint",
    keys=("symbol",),
    version="struct(quote_seq)",
    removed="quote_seq IS NOT NULL AND price IS NULL",
)
UNDECIDED = Table("undecided", f"{SCHEMAS['quote_responses']}, action string")


def start_price_updates(
    responses: DataFrame, *, catalog: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Upsert ``catalog`` prices, delete symbols the vendor rejects, and log retries and errors to a separate table."""

    @rereading
    def process_batch(batch: DataFrame, journal: Journal) -> None:
        changes = catalog.drop("price").join(latest_quote_decisions(batch), "symbol")
        failed_responses = batch.filter("action IN ('retry', 'error')")
        journal.commit(
            {
                PRICED_CATALOG: (
                    union_by_name(changes, catalog) if journal.is_empty else changes
                ),
                UNDECIDED: failed_responses,
            }
        )

    return start_foreach_batch(classify_quotes(responses), process_batch, out, every)


def catalog_price_upsert_stream(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Upsert prices from the stream of vendor responses and return the updated catalog."""
    out = resolve_output_dir(spark, "catalog_price_upsert_stream", out)
    start_query = partial(
        start_price_updates,
        catalog=get_current_catalog(read_table(spark, tables, "instruments")),
    )
    run_incremental(spark, tables, ["quote_responses"], start_query, out)
    return Journal(spark, out).read(PRICED_CATALOG)
