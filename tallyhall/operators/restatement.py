"""Correct the books when duplicate requests resent by producers were settled again.

The ledger is append-only. A restatement is committed as an additional batch, with new entries and
accounts for the affected holders and a correction for every outcome that changed.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhall.functions.expressions import (
    IS_BUY,
    WIDE_MONEY,
    aggregate_by,
    union_by_name,
    wide,
)
from tallyhall.operators.books import (
    ACCOUNTS,
    LEDGER,
    PROGRESS,
    changed_accounts,
    ledger_entries,
    settled_through,
)
from tallyhall.operators.ledger import create_accounts, settlement
from tallyhall.operators.requests import REQUEST_FIELDS
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.sources.fanout import TableChanges, Fanout
from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.logs import LOG_SCHEMA, Field, MessageSchema, to_log_records
from tallyhall.workspace import stored

RESTATED_ENTRIES = Table("restated_ledger", LEDGER.schema)
CORRECTION_LOG = Table("corrections", LOG_SCHEMA)
_RESTATED = Table("restated", PROGRESS.schema)

# The entries whose outcome changed, and the account state after re-settlement.
_REVERSED = Table("_reversed", f"{LEDGER.schema}, old_outcome string")
_SETTLED_AGAIN = Table("_accounts", ACCOUNTS.schema)

CORRECTION = MessageSchema(
    [
        Field("name", "holder", "string"),
        Field("symbol", "symbol", "string"),
        Field("oldOutcome", "old_outcome", "string"),
        Field("newOutcome", "new_outcome", "string"),
        Field("cashAdjustment", "cash_adjustment", WIDE_MONEY),
        Field("shareAdjustment", "share_adjustment", "bigint"),
    ]
)


def find_duplicate_requests(log: DataFrame) -> DataFrame:
    """Return the ``seq`` of each record with the same ``ts`` and payload as an earlier one."""
    fingerprints = stored(
        log.selectExpr("seq", "ts", "unhex(sha2(payload, 256)) AS fingerprint")
    )
    counts = aggregate_by(
        fingerprints,
        ["ts", "fingerprint"],
        "min(seq) AS first_seq",
        "count(*) AS copies",
    )
    duplicate_keys = prepare_lookup_table(counts.filter("copies > 1"))
    return (
        fingerprints.join(duplicate_keys, ["ts", "fingerprint"])
        .filter("seq > first_seq")
        .select("seq")
    )


def restate(books: Journal, log: DataFrame, openings: DataFrame) -> None:
    """Void the duplicates settled since the last restatement and re-settle their holders' other requests.

    ``log`` and ``openings`` must contain all the input the books were built from. This is a no-op if
    nothing has been settled since the last restatement. Settlement can resume from the restated accounts.
    """
    done = next(
        (row.settled_through for row in books.newest(_RESTATED).collect()), None
    )
    if done == settled_through(books):
        return
    # A duplicate only affects later entries, so no entry is ever restated twice.
    is_new = "true" if done is None else f"seq > {done}L"
    ledger = books.read(LEDGER)
    original_entries = ledger.filter("outcome != 'quarantined'").withColumnRenamed(
        "outcome", "old_outcome"
    )
    flagged = original_entries.join(
        prepare_lookup_table(
            find_duplicate_requests(log).selectExpr("seq", "true AS is_resend")
        ),
        "seq",
        "left",
    )
    duplicates = stored(
        flagged.filter(f"is_resend AND {is_new}").select(
            "seq", "ts", "old_outcome", *REQUEST_FIELDS
        )
    )
    affected_holders = prepare_lookup_table(duplicates.select("holder").distinct())
    affected_entries = flagged.join(affected_holders, "holder", "left_semi")

    current_accounts = stored(
        books.read(ACCOUNTS, among=affected_holders).selectExpr(
            "holder", "opening_id AS used_id", "last_seq"
        )
    )
    initial_accounts = create_accounts(
        openings.join(current_accounts, "holder")
        .filter("opening_id <= used_id")
        .select(openings.columns)
    )
    # Carry each request's old outcome through settlement to avoid joining the two ledgers afterwards.
    deduplicated = stored(
        log.join(
            affected_entries.filter("is_resend IS NULL").select("seq", "old_outcome"),
            "seq",
        )
    )
    settled = settlement(
        deduplicated, initial_accounts, [*ledger.columns, "old_outcome", "account"]
    )
    void_entries = duplicates.selectExpr("*", "'void' AS outcome", "'resend' AS reason")
    select_new_entries = partial(_entries_after, done)
    table_selectors = {
        RESTATED_ENTRIES: select_new_entries,
        _REVERSED: lambda batch: select_new_entries(
            batch.filter(pc.not_equal(batch["outcome"], batch["old_outcome"]))
        ),
        _SETTLED_AGAIN: changed_accounts,
    }

    def finalize_changes(written: TableChanges) -> TableChanges:
        new_corrections = corrections(union_by_name(written[_REVERSED], void_entries))
        return {
            RESTATED_ENTRIES: union_by_name(ledger.limit(0), void_entries),
            CORRECTION_LOG: to_log_records(
                new_corrections, CORRECTION_LOG.name, "holder", CORRECTION.json
            ),
            # Preserve each account's ``last_seq`` so that voided records are refused if they are redelivered.
            ACCOUNTS: written[_SETTLED_AGAIN]
            .drop("last_seq")
            .join(current_accounts, "holder"),
            _RESTATED: books.newest(PROGRESS),
        }

    books.commit(Fanout(settled, table_selectors, finalize_changes))


def _entries_after(done: int | None, settled: pa.RecordBatch) -> pa.RecordBatch:
    entries = ledger_entries(settled)
    return entries if done is None else entries.filter(pc.greater(entries["seq"], done))


def corrections(changed_entries: DataFrame) -> DataFrame:
    """Compute the cash and share adjustments for entries whose outcome differs from their ``old_outcome``."""
    share_sign = f"(int(outcome = 'accepted') - int(old_outcome = 'accepted')) * IF({IS_BUY}, 1, -1)"
    return changed_entries.selectExpr(
        "seq",
        "ts",
        "holder",
        "symbol",
        "old_outcome",
        "outcome AS new_outcome",
        f"{wide(f'-({share_sign}) * transaction_value')} AS cash_adjustment",
        f"{share_sign} * shares AS share_adjustment",
    )


def read_corrections(books: Journal) -> DataFrame:
    """Read all corrections published so far."""
    return CORRECTION.decode(books.read(CORRECTION_LOG).select("seq", "value"))


def read_restated_ledger(books: Journal) -> DataFrame:
    """Read the full ledger with restated entries replacing the originals. Void entries have no balances."""
    restated = books.read(RESTATED_ENTRIES)
    return union_by_name(
        books.read(LEDGER).join(restated, "seq", "left_anti"), restated
    )
