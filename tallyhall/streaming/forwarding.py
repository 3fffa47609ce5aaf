"""Forward the application's logs to downstream systems through any Spark streaming sink."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.expressions import union_by_name
from tallyhall.operators import books
from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.logs import ACCOUNT_JSON, to_log_records, records_from_topics
from tallyhall.sources.sinks import FILE_FORMATS, as_messages
from tallyhall.streaming import views
from tallyhall.streaming.runner import writer_with_trigger

RECORD_SCHEMA = "topic string, seq bigint, ts timestamp, key string, value binary"


def published_records(spark: SparkSession, out: str) -> DataFrame:
    """Stream all records published by the books and views in ``out``, with the log name as ``topic``.

    Window records are keyed by symbol followed by the window bounds in epoch milliseconds.
    """

    def read_stream(subdir: str, *tables: Table) -> DataFrame:
        return Journal(spark, f"{out}/{subdir}").follow(*tables)

    window_key = "concat(key, '@', unix_millis(window_start), '/', unix_millis(window_end)) AS key"
    logs = (
        read_stream(
            "books", books.ACCEPTED_LOG, books.REJECTED_LOG, books.SNAPSHOT_LOG
        ),
        to_log_records(
            read_stream("views/accounts", views.LATEST_ACCOUNTS),
            "accounts",
            "holder",
            ACCOUNT_JSON,
        ),
        read_stream("views/volume", views.VOLUME_LOG),
        read_stream("views/window", views.WINDOW_LOG).selectExpr(
            "* EXCEPT (key)", window_key
        ),
        read_stream("views/totals", *views.COUNTER_LOGS.values()),
        read_stream("views/ratio", views.RATIO_LOG),
    )
    return union_by_name(
        *(
            log.selectExpr(
                "log_name AS topic", "seq", "ts", "key", "binary(value) AS value"
            )
            for log in logs
        )
    )


def stream_records(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream records with the ``published_records`` schema from files or message broker topics."""
    reader = spark.readStream.format(source_format)
    if source_format in FILE_FORMATS:
        return reader.schema(RECORD_SCHEMA).options(**options).load()
    return records_from_topics(
        reader.options(includeHeaders="true", startingOffsets="earliest").load(
            **options
        )
    )


def start_forwarding(
    spark: SparkSession,
    out: str,
    sink_format: str,
    options: Mapping[str, str],
    topics: Mapping[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Write the published records to a sink, mapping log names to topic names with ``topics``.

    File sinks get exactly-once delivery, with ``seq`` as a column. Other sinks get at-least-once delivery,
    with records formatted by ``as_messages``. In both cases, the highest seq identifies a key's latest record.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        as_messages(batch).write.format(sink_format).options(**options).mode(
            "append"
        ).save()

    records = published_records(spark, out)
    writer = writer_with_trigger(
        records.replace(dict(topics), subset="topic") if topics else records, every
    )
    writer = (
        writer.format(sink_format)
        if sink_format in FILE_FORMATS
        else writer.foreachBatch(write_batch)
    )
    return (
        writer.option("checkpointLocation", f"{out}/forwarding")
        .options(**options)
        .start()
    )
