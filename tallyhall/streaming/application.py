"""End-to-end brokerage streaming pipeline: settle requests, then build views from the settlement logs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.operators import books
from tallyhall.operators.audits import BALANCE_OK, DEPOSIT_OK
from tallyhall.operators.verdicts import ACCEPTED_LABEL
from tallyhall.sources import folders
from tallyhall.sources.journal import Journal
from tallyhall.sources.logs import decode_verdicts, with_seq_from_offsets
from tallyhall.sources.outputs import save
from tallyhall.streaming import partitioned, views
from tallyhall.streaming.runner import start_all
from tallyhall.streaming.settlement import replay_requests, start_settlement
from tallyhall.workspace import resolve_output_dir


def stream_settlement_logs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return streams of decoded verdicts and snapshots from the settlement logs in ``folder``.

    The accepted and rejected logs are read from a single source to keep them in sync.
    """
    journal = Journal(spark, folder)
    verdicts = decode_verdicts(journal.follow(books.ACCEPTED_LOG, books.REJECTED_LOG))
    return verdicts, journal.follow(books.SNAPSHOT_LOG)


def mark_partitioned(spark: SparkSession, out: str) -> None:
    """Persist a marker indicating that ``seq`` orders the settlement logs in ``out`` only per holder."""
    folders.create(spark, f"{out}/books/_partitioned")


def start_views_of_books(
    spark: SparkSession, out: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the six view queries, reading the logs in ``out/books`` and writing to ``out/views``.

    For partitioned logs, whether a request is late for its window depends only on its own partition.
    """
    is_partitioned = folders.exists(spark, f"{out}/books/_partitioned")
    window_view = (
        partitioned.start_window_view_of_books
        if is_partitioned
        else views.start_window_view
    )
    log_streams = stream_settlement_logs(spark, f"{out}/books")
    return views.start_views(
        *log_streams, out=f"{out}/views", every=every, window_view=window_view
    )


def start_views_of_logs(
    records: DataFrame,
    out: str,
    topics: Mapping[str, str] | None = None,
    every: str | None = None,
    *,
    windowed: bool,
) -> list[StreamingQuery]:
    """Start the view queries on records from an external producer, writing to ``out/views``.

    ``records`` must have ``topic``, ``seq``, ``ts``, ``key`` and ``value`` columns. ``topics`` maps
    log names (accepted, rejected, snapshots) to topic names where they differ.
    """
    logs = records.selectExpr(
        "seq", "ts", "topic AS log_name", "string(key) AS key", "string(value) AS value"
    )
    if topics:
        logs = logs.replace(
            {topic: log for log, topic in topics.items()}, subset="log_name"
        )
    verdicts = decode_verdicts(
        logs.filter(
            f"log_name IN ('{books.ACCEPTED_LOG.name}', '{books.REJECTED_LOG.name}')"
        )
    )
    snapshots = logs.filter(f"log_name = '{books.SNAPSHOT_LOG.name}'")
    window_view = views.start_window_view if windowed else None
    return views.start_views(
        verdicts, snapshots, out=f"{out}/views", every=every, window_view=window_view
    )


def start_brokerage(
    log: DataFrame, *, openings: DataFrame, out: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the settlement query, which writes to ``out/books``, and the six downstream view queries.

    Without a trigger interval, the views start after settlement finishes so they process all of its output.
    """
    return start_all(
        partial(
            start_settlement, log, openings=openings, out=f"{out}/books", every=every
        ),
        partial(start_views_of_books, log.sparkSession, out, every),
        in_turn=every is None,
    )


def start_partitioned_windows(
    log: DataFrame, *, openings: DataFrame, out: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start settlement in ``out/books`` and the 5-second trade window view for a log with any number of partitions.

    ``log`` must have ``partition``, ``offset``, ``ts``, ``record_key`` and ``payload`` columns. Each holder
    must map to one partition, and each partition must arrive in offset order, though it may lag the others
    by any amount. The settlement logs are marked as partitioned so that ``start_views_of_books`` can
    resume this view and add the other five.
    """
    spark = log.sparkSession
    mark_partitioned(spark, out)
    trades = decode_verdicts(Journal(spark, f"{out}/books").follow(books.ACCEPTED_LOG))
    return start_all(
        partial(
            start_settlement,
            with_seq_from_offsets(log),
            openings=openings,
            out=f"{out}/books",
            every=every,
        ),
        partial(
            partitioned.start_window_view_of_books,
            trades,
            out=f"{out}/views/window",
            every=every,
        ),
        in_turn=every is None,
    )


def audit_views(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Reconcile the views and write the ``accounts`` and ``trade_count`` audit reports to ``out/audits``.

    The views commit independently, so they are consistent only once all of them have caught up.
    """
    accounts = views.read_accounts_view(spark, f"{out}/views/accounts").selectExpr(
        "*", "first_value AS deposit"
    )
    holder_counts = views.read_holder_counts(spark, f"{out}/views/ratio").drop("seq")
    ratio_log = views.read_ratio_view(spark, f"{out}/views/ratio")
    latest_ratios = aggregate_by(
        ratio_log, ["holder"], "max_by(ratio, seq) AS last_ratio"
    )
    account_report = accounts.join(holder_counts, "holder").join(
        latest_ratios, "holder", "left"
    )
    account_report = account_report.selectExpr(
        "holder",
        "valid AS accepted",
        "invalid AS rejected",
        "first_value",
        "account_value",
        "account_gain",
        "last_ratio",
        f"{BALANCE_OK} AS balance_ok",
        f"{DEPOSIT_OK} AS deposit_ok",
    )

    accepted_total = views.read_totals_view(spark, f"{out}/views/totals").filter(
        f"label = '{ACCEPTED_LABEL}'"
    )
    trade_counts = aggregate_by(
        union_by_name(
            accepted_total, views.read_volume_view(spark, f"{out}/views/volume")
        ),
        [],
        "coalesce(sum(total), 0) AS counter_total",
        "coalesce(sum(purchases + sales), 0) AS volume_total",
    )
    count_report = trade_counts.selectExpr("*", "counter_total = volume_total AS ok")
    return save(f"{out}/audits", accounts=account_report, trade_count=count_report)


def read_audits(spark: SparkSession, out: str) -> list[DataFrame]:
    """Read the latest audit reports written by ``audit_views``."""
    return [
        spark.read.parquet(f"{out}/audits/{name}")
        for name in folders.children(spark, f"{out}/audits")
    ]


def brokerage_end_to_end_stream(
    spark: SparkSession, tables: str, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Replay requests through settlement, the six views and the audits, and return the account audit report."""
    out = resolve_output_dir(spark, "brokerage_end_to_end_stream", out)
    replay_requests(start_brokerage, spark, tables, out, f"{out}/books", deliveries)
    return audit_views(spark, out)["accounts"]
