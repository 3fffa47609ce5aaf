"""Schemas and readers for the brokerage's input tables, each stored as ``NAME.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.expressions import MONEY
from tallyhall.sources import folders

SNAPSHOT_POSITION = (
    f"struct<symbol string, company_name string, instrument_type string, price {MONEY}, shares int, "
    f"cost_basis {MONEY}, gain {MONEY}, position_value {MONEY}>"
)

SCHEMAS = {
    "account_openings": f"opening_id bigint, holder string, deposit {MONEY}",
    "request_log": "seq bigint, ts timestamp, record_key string, payload string",
    "trade_outcomes": (
        "seq bigint, ts timestamp, accepted boolean, holder string, symbol string, company_name string, "
        f"instrument_type string, side string, shares int, price {MONEY}, transaction_value {MONEY}, message string"
    ),
    "account_snapshots": (
        f"seq bigint, ts timestamp, holder string, cash {MONEY}, account_value {MONEY}, account_gain {MONEY}, "
        f"positions array<{SNAPSHOT_POSITION}>"
    ),
    "dump_lines": "line_id bigint, run_id bigint, dump_kind string, line_text string",
    "order_tickets": (
        "ticket_id bigint, ts timestamp, holder string, symbol string, side string, shares int, "
        "price_factor decimal(9,6)"
    ),
    "quote_responses": "seq bigint, ts timestamp, symbol string, http_status int, body string",
    "watchlist_lines": "line_id bigint, list_id bigint, line_text string",
    "catalog_files": "file_id bigint, catalog_name string, written_at timestamp, body string",
    "instruments": f"entry_id bigint, symbol string, company_name string, price {MONEY}, instrument_type string",
    "lookup_responses": "seq bigint, ts timestamp, endpoint string, symbol string, http_status int, body string",
    "screen_lines": "line_id bigint, line_text string",
}

# Minimum compressed JSON bytes per parsing task, and the size at which Spark splits a scan without a repartition.
PARSE_TASK_BYTES = 128 * 1024
SELF_SPLITTING_BYTES_PER_CORE = 4 * 1024 * 1024


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` from the ``tables`` directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def read_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Read the accepted and rejected requests, which share a single sequence."""
    return read_table(spark, tables, "trade_outcomes")


def read_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Read the trades (accepted requests)."""
    return read_outcomes(spark, tables).filter("accepted")


def read_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Read the full account snapshot taken after each trade. Rows with the same seq are duplicates."""
    return read_table(spark, tables, "account_snapshots")


def read_for_parsing(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table of JSON strings, partitioned so that parsing runs in parallel.

    A small table yields only one or two input splits but can take seconds to parse, so it is
    repartitioned by its first column. A large table is not shuffled.
    """
    df = read_table(spark, tables, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = folders.size_in_bytes(spark, f"{tables}/{name}.parquet")
    num_partitions = min(num_cores, size_bytes // PARSE_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= num_cores * SELF_SPLITTING_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions, df.columns[0])


def stream_table(
    spark: SparkSession, source_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream existing and new Parquet files of table ``name`` from ``source_dir``.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(source_dir)
