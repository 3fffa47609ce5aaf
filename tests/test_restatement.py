"""Test voiding duplicate requests that have already been settled."""

from tallyhall.operators import restatement
from tallyhall.plans.settlement import ledger_restatement
from tests.support import at, opening, record, request, collect_sorted_rows

OPENINGS = [opening(1, "ann", 100), opening(2, "bob", 50), opening(3, "idle", 7)]
LOG = [
    request(1, "ann", "AAA", "BUY", 4, 10),
    request(2, "ann", "AAA", "BUY", 4, 10),
    request(3, "ann", "BBB", "BUY", 1, 30),
    request(4, "ann", "AAA", "SELL", 8, 11),
    request(5, "bob", "AAA", "BUY", 1, 10),
    request(6, "bob", "AAA", "BUY", 1, 10, ts=at(1)),
    record(7, "{"),
    record(8, "{"),
    request(9, "ann", "AAA", "SELL", 8, 11),
]
CORRECTIONS = [
    (2, "ann", "AAA", "accepted", "void", 40, -4),
    (3, "ann", "BBB", "rejected", "accepted", -30, 1),
    (4, "ann", "AAA", "accepted", "rejected", -88, 8),
    (9, "ann", "AAA", "rejected", "void", 0, 0),
]


def test_restated_entries_are_written_without_intermediate_materialization(
    spark, tables, out, monkeypatch
):
    materialized_columns = []
    original_stored = restatement.stored
    monkeypatch.setattr(
        restatement,
        "stored",
        lambda df: materialized_columns.extend(df.columns) or original_stored(df),
    )
    assert (
        collect_sorted_rows(
            ledger_restatement(
                spark, tables(request_log=LOG, account_openings=OPENINGS), out
            )
        )
        == CORRECTIONS
    )
    assert materialized_columns and "cash" not in materialized_columns
