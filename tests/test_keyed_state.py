"""Micro-batch cost depends on the batch size, not on the total number of holders."""

import pytest
from tallyhall.sources.journal import Journal
from tallyhall.streaming import views
from tests.support import outcome, collect_sorted_rows
from tests.test_streams import Inbox, crash_after_commit, run_incremental_batches


@pytest.fixture
def scanned(monkeypatch):
    """Record the journal table name for each scanned path."""
    table_names, original_scan = [], Journal._scan

    def scan_spy(journal, table, paths):
        paths = list(paths)
        table_names.extend([table.name] * len(paths))
        return original_scan(journal, table, paths)

    monkeypatch.setattr(Journal, "_scan", scan_spy)
    return table_names


def test_ratio_view_resumes_from_state_store_after_crash(
    spark, tmp_path, out, monkeypatch, scanned
):
    outcomes = [
        outcome(seq, holder, accepted=seq % 3 == 1)
        for seq, holder in enumerate("aaabbaab")
    ]
    input_dir = Inbox(spark, tmp_path, "trade_outcomes")
    crash_after_commit(
        monkeypatch,
        lambda: run_incremental_batches(
            input_dir, views.start_ratio_view, out, outcomes[:4]
        ),
    )
    run_incremental_batches(input_dir, views.start_ratio_view, out, outcomes[4:])
    assert not scanned
    ratios = collect_sorted_rows(
        views.read_ratio_view(spark, out), "seq", "holder", "valid", "invalid"
    )
    assert ratios == [(2, "a", 1, 2), (5, "a", 1, 3), (6, "a", 1, 4)]
    assert collect_sorted_rows(views.read_holder_counts(spark, out)) == [
        ("a", 6, 1, 4),
        ("b", 7, 2, 1),
    ]
