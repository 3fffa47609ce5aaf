"""Utilities for starting, awaiting and replaying streaming jobs.

Every job accepts ``every``, a trigger interval such as ``"5 seconds"``. If omitted, the job processes
all available data and stops. Restarting with the same ``out`` resumes from the checkpoint.
"""

import math
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhall.functions.times import HOUR, period_index, add_seconds
from tallyhall.session import AVAILABLE_NOW_CONF, ROCKSDB_STATE_STORE_CONF, set_defaults
from tallyhall.sources import folders
from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.ordered_streams import stream_in_order
from tallyhall.sources.outputs import run_concurrently
from tallyhall.sources.ranges import (
    HIGH_WATER_MARK_SCHEMA,
    LogSplit,
    HighWaterMark,
    max_batch_bytes,
    batch_count,
    split_log,
)
from tallyhall.sources.tables import read_table, stream_table
from tallyhall.workspace import cached, scratch_space

# A batch handler processes one micro-batch and writes its outputs and state to the journal in a single commit.
BatchHandler = Callable[[DataFrame, Journal], None]
Queries = StreamingQuery | Sequence[StreamingQuery]

# Hourly bucket expression for tables that micro-batches look up by event time.
BY_HOUR = period_index("ts", HOUR)

# Trigger interval that starts each micro-batch as soon as possible.
WITHOUT_PAUSE = "0 seconds"

# Spark's error message when a Python source's worker times out at startup, which can happen under load.
_SLOW_START = "Python worker failed to connect back"
START_ATTEMPTS = 4

_INPUT_FILES = Table("files", "path string, length bigint, modificationTime timestamp")


def writer_with_trigger(stream_df: DataFrame, every: str | None) -> DataStreamWriter:
    """Return a stream writer with a processing-time trigger if ``every`` is set, otherwise ``availableNow``."""
    if every:
        return stream_df.writeStream.trigger(processingTime=every)
    set_defaults(stream_df.sparkSession, AVAILABLE_NOW_CONF)
    return stream_df.writeStream.trigger(availableNow=True)


def rereading(step: BatchHandler) -> BatchHandler:
    """Cache each micro-batch so that a handler running multiple actions reads and decodes it only once."""

    def cached_step(batch_df: DataFrame, journal: Journal) -> None:
        with cached(batch_df):
            step(batch_df, journal)

    return cached_step


def start_foreach_batch(
    stream_df: DataFrame,
    step: BatchHandler,
    out: str,
    every: str | None,
    *,
    mode: str = "append",
    rebuild: bool = True,
) -> StreamingQuery:
    """Run ``step`` exactly once per micro-batch of ``stream_df``, using the journal at ``out``.

    Spark retries uncommitted micro-batches; the journal detects duplicates by their label.
    If the checkpoint in ``out/state`` is deleted, the source is reprocessed from the beginning.
    Outputs are then rebuilt from scratch, or updated incrementally if ``rebuild`` is false.
    """
    set_defaults(stream_df.sparkSession, ROCKSDB_STATE_STORE_CONF)
    ingestion_id = max(
        folders.children(stream_df.sparkSession, f"{out}/state"),
        default=_new_ingestion_id(0),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(
            batch_df.sparkSession,
            out,
            label=f"{ingestion_id}-{batch_id}",
            afresh=rebuild and batch_id == 0,
        )
        if journal.is_repeat:
            # The batch must still be consumed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_space(batch_df.sparkSession):
                step(batch_df, journal)

    writer = (
        writer_with_trigger(stream_df, every)
        .outputMode(mode)
        .option("checkpointLocation", f"{out}/state/{ingestion_id}")
    )
    return writer.foreachBatch(process_batch).start()


def hours_to_look_up(
    batch_df: DataFrame, journal: Journal, margin_seconds: int = 0
) -> list[int]:
    """Return the hour buckets within ``margin_seconds`` of any ``ts`` in the batch, or none if the journal is empty."""
    if journal.is_empty:
        return []
    first_hour, last_hour = (
        period_index(add_seconds("ts", seconds), HOUR)
        for seconds in (-margin_seconds, margin_seconds)
    )
    return [
        hour
        for (hour,) in batch_df.selectExpr(
            f"explode(sequence({first_hour}, {last_hour}))"
        )
        .distinct()
        .collect()
    ]


def start_all(
    *start_fns: Callable[[], Queries], in_turn: bool = False
) -> list[StreamingQuery]:
    """Start multiple jobs, running them sequentially if ``in_turn`` is set. Stop all if any fails to start.

    Each job finishes initializing its sources before the next one starts.
    """
    with ExitStack() as cleanup:
        queries = []
        for start in start_fns:
            if in_turn:
                wait_for(queries)
            for query in _as_query_list(start()):
                queries.append(query)
                cleanup.callback(query.stop)
                await_initialization(query)
        cleanup.pop_all()
    return queries


def await_initialization(query: StreamingQuery) -> StreamingQuery:
    """Block until ``query`` has initialized its sources, then return it.

    Python sources in a session share an environment variable map that is not thread-safe, so
    initializing two queries concurrently can corrupt it.
    """
    while query.isActive and query.status["message"].startswith("Initializing"):
        time.sleep(0.05)
    return query


def _as_query_list(queries: Queries) -> list[StreamingQuery]:
    return [queries] if isinstance(queries, StreamingQuery) else list(queries)


def wait_for(queries: Queries, stop: Event | None = None) -> None:
    """Block until all ``queries`` terminate. Stop them all if any fails or the ``stop`` event is set."""
    queries = _as_query_list(queries)
    try:
        active = queries
        while active and not (stop and stop.is_set()):
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def drain(queries: Queries) -> None:
    """Process all available data, then stop ``queries``. Upstream queries must be listed first."""
    with ExitStack() as cleanup:
        for query in _as_query_list(queries):
            cleanup.callback(query.stop)
        for query in _as_query_list(queries):
            query.processAllAvailable()


def retry_on_startup_timeout(run_jobs: Callable[[], None]) -> None:
    """Call ``run_jobs`` to start and await jobs, retrying on source startup timeouts. Other errors propagate."""
    for attempts_left in reversed(range(START_ATTEMPTS)):
        try:
            return run_jobs()
        except StreamingQueryException as exc:
            if not attempts_left or _SLOW_START not in str(exc):
                raise


def run_incremental(
    spark: SparkSession,
    tables: str,
    names: Sequence[str],
    start: Callable[..., Queries],
    out: str,
) -> None:
    """Stream the tables in ``names`` directly from their files through an order-independent job.

    A rerun processes only new files. If a previously read file was modified or deleted, new rows
    cannot be identified, so the job reprocesses all input.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load([f"{tables}/{name}.parquet" for name in names])
        .drop("content")
    )
    input_journal = Journal(spark, f"{out}/inputs")
    if (
        not input_journal.is_empty
        and not input_journal.newest(_INPUT_FILES)
        .select(files_df.columns)
        .subtract(files_df)
        .isEmpty()
    ):
        _reset_checkpoints(spark, out)
    input_journal.commit({_INPUT_FILES: files_df})
    max_bytes = str(max_batch_bytes(spark))
    # Use a glob pattern because the file source only accepts a literal path if it is a directory.
    streams = [
        stream_table(
            spark, f"{tables}/{{{name}.parquet}}", name, maxBytesPerTrigger=max_bytes
        )
        for name in names
    ]
    wait_for(start(*streams, out=out))


def replay(
    spark: SparkSession,
    tables: str,
    names: Sequence[str],
    start: Callable[..., Queries],
    out: str,
    deliveries: int,
    *,
    columns: Sequence[str] = ("*",),
    restarts: int = 0,
    take_inserted: Callable[[], None] | None = None,
) -> None:
    """Replay the archived tables in ``names``, in place and in seq order, through ``start(*streams, out, every)``.

    The selected ``columns`` are delivered in roughly ``deliveries`` consecutive ranges, or more if
    needed to bound micro-batch size. The job is restarted ``restarts`` times during the replay.

    A rerun processes only seqs above the high-water mark. If rows were inserted below it, the job
    reprocesses all input, unless a ``take_inserted`` callback is provided to handle those rows.
    """
    num_batches = batch_count(spark, tables, names, deliveries)
    log_dfs = {
        Table(name, HIGH_WATER_MARK_SCHEMA): read_table(spark, tables, name).select(
            *columns
        )
        for name in names
    }
    input_journal = Journal(spark, f"{out}/inputs")

    def compute_split(mark_table: Table) -> LogSplit:
        return split_log(
            log_dfs[mark_table],
            num_batches,
            HighWaterMark(*input_journal.newest(mark_table).first() or ()),
        )

    splits = dict(zip(log_dfs, run_concurrently(spark, compute_split, log_dfs)))
    if not all(split.only_grown for split in splits.values()):
        (take_inserted or partial(_reset_checkpoints, spark, out))()
    input_journal.commit(
        {mark_table: split.mark.as_row(spark) for mark_table, split in splits.items()}
    )

    def build_stream(mark_table: Table, fraction: float) -> DataFrame:
        boundaries = splits[mark_table].cuts
        path = f"{tables}/{mark_table.name}.parquet"
        return stream_in_order(
            spark,
            path,
            log_dfs[mark_table].schema,
            boundaries[: math.ceil(fraction * len(boundaries))],
        )

    def replay_up_to(fraction: float) -> None:
        drain(
            start(
                *(build_stream(mark_table, fraction) for mark_table in log_dfs),
                out=out,
                every=WITHOUT_PAUSE,
            )
        )

    for run_number in range(1, restarts + 2):
        retry_on_startup_timeout(partial(replay_up_to, run_number / (restarts + 1)))


def _new_ingestion_id(ingestion_count: int) -> str:
    return f"{ingestion_count:06d}{uuid.uuid4().hex}"


def _reset_checkpoints(spark: SparkSession, out: str) -> None:
    """Switch the job at ``out``, or each job directly under it, to a new empty checkpoint."""
    for state_dir in (f"{out}/state", *folders.matches(spark, f"{out}/*/state")):
        if ingestion_ids := folders.children(spark, state_dir):
            folders.create(
                spark, f"{state_dir}/{_new_ingestion_id(len(ingestion_ids))}"
            )
