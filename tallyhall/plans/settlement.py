"""Account opening, settlement and ledger reporting jobs that read the roster and the raw request log.

Each report rebuilds the ledger from the full log unless ``books_folder`` points to the output of an earlier run.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhall.functions.expressions import money_sum, aggregate_by
from tallyhall.operators import books, catalogs, restatement, statements
from tallyhall.operators.deposits import compute_required_deposits
from tallyhall.operators.ledger import (
    VALUED_POSITIONS,
    get_latest_openings,
    create_accounts,
    settle,
)
from tallyhall.operators.requests import (
    REQUEST_FIELDS,
    decode_requests,
    unknown_holders,
    value_mismatches,
    well_formed_requests,
)
from tallyhall.operators.volume import symbol_volume
from tallyhall.sources.journal import Journal
from tallyhall.sources.logs import decode_snapshots, snapshot_log
from tallyhall.sources.outputs import save, write_table
from tallyhall.sources.ranges import seq_ranges
from tallyhall.sources.tables import read_for_parsing, read_table
from tallyhall.sources.text_files import read_roster
from tallyhall.workspace import materialize, resolve_output_dir


def _read_request_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "request_log")


def _read_requests(spark: SparkSession, tables: str) -> DataFrame:
    return well_formed_requests(read_for_parsing(spark, tables, "request_log"))


def _read_initial_accounts(spark: SparkSession, tables: str) -> DataFrame:
    return create_accounts(read_table(spark, tables, "account_openings"))


def _load_or_build_ledger(
    spark: SparkSession, tables: str, stored: str | None, columns: str
) -> DataFrame:
    """Return the ledger's ``columns`` (space-separated), read from ``stored`` if set or else built from the log."""
    if stored:
        return Journal(spark, stored).read(books.LEDGER).selectExpr(*columns.split())
    return settle(
        _read_request_log(spark, tables),
        _read_initial_accounts(spark, tables),
        columns.split(),
    )


def open_accounts(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    roster_files: str | None = None,
    deposit: Decimal = Decimal(10_000),
) -> DataFrame:
    """Open one account per roster name in the account store, and return all stored accounts.

    If ``roster_files`` is set, read the names from those text files and open each account with ``deposit``.
    """
    if roster_files:
        openings_df = read_roster(spark, roster_files).withColumn(
            "deposit", lit(deposit)
        )
    else:
        openings_df = read_table(spark, tables, "account_openings")
    journal = Journal(spark, resolve_output_dir(spark, "open_accounts", out))
    books.open_accounts(journal, openings_df)
    return journal.read(books.ACCOUNTS).selectExpr(
        "holder",
        "opening_id",
        "cash",
        "account_value",
        "account_gain",
        "bigint(size(positions)) AS position_count",
        "replaced",
    )


def request_decode(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Decode the raw log into typed requests, and quarantine malformed records with their raw key and payload.

    Both are written in a single pass, as the ``part=requests`` and ``part=quarantine`` partitions of ``decoded``.
    """
    columns = ("seq", "ts", "well_formed", *REQUEST_FIELDS)
    decoded_df = decode_requests(
        read_for_parsing(spark, tables, "request_log")
    ).selectExpr(
        *columns,
        *(
            f"IF(well_formed, NULL, {col_name}) AS {col_name}"
            for col_name in ("record_key", "payload")
        ),
        "IF(well_formed, 'requests', 'quarantine') AS part",
    )
    path = f"{resolve_output_dir(spark, 'request_decode', out)}/decoded"
    return write_table(decoded_df, path, "part").selectExpr(*columns)


def settle_requests(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Settle the full log starting from the opening deposits, and return the ledger.

    Commits the ledger, the quarantined records, the accepted, rejected and snapshot logs and all accounts as
    one batch, which supersedes any existing state in ``out``. Incremental runs can resume from this batch.
    """
    journal = Journal(
        spark, resolve_output_dir(spark, "settle_requests", out), afresh=True
    )
    books.post_from_openings(
        journal,
        _read_request_log(spark, tables),
        read_table(spark, tables, "account_openings"),
    )
    state_columns = (
        "cash",
        "account_value",
        "account_gain",
        "position_shares",
        "cost_basis",
    )
    return journal.read(books.LEDGER).selectExpr(
        "seq",
        "outcome",
        "reason",
        "IF(outcome = 'quarantined', NULL, holder) AS holder",
        "IF(outcome = 'quarantined', NULL, symbol) AS symbol",
        *state_columns,
    )


def settle_requests_incremental(
    spark: SparkSession, tables: str, out: str | None = None, runs: int = 3
) -> DataFrame:
    """Settle the log into the journal at ``out`` in ``runs`` incremental batches, and return the open positions.

    Each batch starts from the stored accounts and processes only unsettled records.
    """
    journal = Journal(
        spark, resolve_output_dir(spark, "settle_requests_incremental", out)
    )
    books.open_accounts(journal, read_table(spark, tables, "account_openings"))
    for batch_df in seq_ranges(_read_request_log(spark, tables), runs):
        books.post_new_records(journal, batch_df)
    return journal.read(books.ACCOUNTS).selectExpr(
        "holder", f"inline({VALUED_POSITIONS})"
    )


def ledger_restatement(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Void duplicate settlements of resent requests, restate the affected accounts, and return the corrections.

    Any unsettled records are first posted to the journal at ``out``. The original ledger remains readable.
    """
    journal = Journal(spark, resolve_output_dir(spark, "ledger_restatement", out))
    request_log_df = _read_request_log(spark, tables)
    openings_df = read_table(spark, tables, "account_openings")
    books.open_accounts(journal, openings_df)
    books.post_new_records(journal, request_log_df)
    restatement.restate(journal, request_log_df, openings_df)
    return restatement.read_corrections(journal)


def cleared_symbol_volume(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    books_folder: str | None = None,
) -> DataFrame:
    """Write the volume and volume-weighted average price (VWAP) per symbol for accepted requests."""
    ledger_df = _load_or_build_ledger(
        spark, tables, books_folder, "outcome symbol side shares transaction_value"
    )
    volume_df = symbol_volume(ledger_df.filter("outcome = 'accepted'"))
    return save(
        resolve_output_dir(spark, "cleared_symbol_volume", out), volume=volume_df
    )["volume"]


def settle_order_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Price the order tickets, settle them as requests against newly opened accounts, and return their outcomes."""
    catalog_df = catalogs.get_current_catalog(read_table(spark, tables, "instruments"))
    tickets_df = catalogs.price_tickets(
        read_table(spark, tables, "order_tickets"), catalog_df
    )
    request_log_df = materialize(catalogs.tickets_to_requests(tickets_df))
    columns = "seq holder symbol side shares price transaction_value outcome reason cash position_shares"
    return settle(
        request_log_df, _read_initial_accounts(spark, tables), columns.split()
    ).withColumnRenamed("seq", "ticket_id")


def accepted_requests(
    spark: SparkSession, tables: str, books_folder: str | None = None
) -> DataFrame:
    """Return each accepted request with the resulting position and realized gain."""
    columns = "seq ts holder symbol side shares price transaction_value reason position_shares cost_basis realized_gain"
    return (
        _load_or_build_ledger(spark, tables, books_folder, f"{columns} outcome")
        .filter("outcome = 'accepted'")
        .drop("outcome")
    )


def rejected_requests(
    spark: SparkSession, tables: str, books_folder: str | None = None
) -> DataFrame:
    """Return each rejected request with the cash balance and position that caused the rejection."""
    columns = "seq holder symbol side shares transaction_value reason message cash position_shares"
    return (
        _load_or_build_ledger(spark, tables, books_folder, f"{columns} outcome")
        .filter("outcome = 'rejected'")
        .drop("outcome")
    )


def settlement_summary(
    spark: SparkSession, tables: str, books_folder: str | None = None
) -> DataFrame:
    """Compute a run's control totals: record count, shares and value per outcome and reason."""
    return aggregate_by(
        _load_or_build_ledger(
            spark,
            tables,
            books_folder,
            "outcome reason shares transaction_value realized_gain",
        ),
        ["outcome", "reason"],
        "count(*) AS records",
        "coalesce(sum(shares), 0) AS shares",
        f"{money_sum('transaction_value')} AS requested_value",
        f"{money_sum('realized_gain')} AS realized_gain",
    )


def account_snapshot_log(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write a full JSON account snapshot after each accepted request, and return the decoded snapshot log."""
    columns = ["seq", "ts", "outcome", "holder", "snapshot"]
    ledger_df = settle(
        _read_request_log(spark, tables),
        _read_initial_accounts(spark, tables),
        columns,
        once=True,
    )
    accepted_df = ledger_df.filter("outcome = 'accepted'")
    saved_logs = save(
        resolve_output_dir(spark, "account_snapshot_log", out),
        snapshots=snapshot_log(accepted_df),
    )
    decoded_df = decode_snapshots(
        saved_logs["snapshots"], members=("symbol", "shares", "price", "cost_basis")
    )
    return decoded_df.select(
        "seq", "holder", "cash", "account_value", "account_gain", "positions"
    )


def unknown_holder_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Find holders who submitted requests but have no account."""
    return unknown_holders(
        _read_requests(spark, tables), read_table(spark, tables, "account_openings")
    )


def value_mismatch_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Find requests whose transaction value differs from price times shares. Settlement does not validate this."""
    return value_mismatches(_read_requests(spark, tables))


def realized_gains(
    spark: SparkSession, tables: str, books_folder: str | None = None
) -> DataFrame:
    """Report each holder's realized gain per symbol at weighted-average cost."""
    columns = "holder symbol reason shares price transaction_value realized_gain"
    return statements.realized_gains_by_symbol(
        _load_or_build_ledger(spark, tables, books_folder, columns)
    )


def position_episodes(
    spark: SparkSession, tables: str, books_folder: str | None = None
) -> DataFrame:
    """Summarize each position's lifecycle from its opening buy to its closing sell, if any."""
    columns = "seq ts holder symbol side transaction_value outcome reason opened_seq position_shares"
    return statements.build_position_episodes(
        _load_or_build_ledger(spark, tables, books_folder, columns)
    )


def daily_account_statements(
    spark: SparkSession, tables: str, books_folder: str | None = None
) -> DataFrame:
    """Build each holder's daily statement of outcome counts, cash movements and closing balances."""
    columns = "seq holder side transaction_value outcome booked_at cash account_value"
    return statements.daily_statements(
        _load_or_build_ledger(spark, tables, books_folder, columns)
    )


def required_deposit(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the log with unlimited cash to find the deposit that would have covered every buy."""
    return compute_required_deposits(
        _read_requests(spark, tables),
        get_latest_openings(read_table(spark, tables, "account_openings")),
    )
