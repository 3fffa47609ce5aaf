"""Tests for auditing logged accept/reject decisions against balances derived from the log."""

from tallyhall.plans.audits import failed_checks, verdict_audit
from tests.support import money, opening, outcome, collect_sorted_rows


def test_audit_findings_at_boundary_values(spark, tables):
    outcomes = [
        outcome(1, shares=5, value="99.9999"),
        outcome(2, value="0.0001"),
        outcome(3, side="buy", shares=6, accepted=False),
        outcome(4, side="SELL", shares=7, value=70),
        outcome(5, symbol="BBB", value=70, accepted=False),
        outcome(6, side="SELL", shares=-1, value=-5),
        outcome(7, holder="Ann"),
    ]
    openings = [opening(1, "ann", 5), opening(2, "ann", 100)]
    report_df = verdict_audit(
        spark, tables(trade_outcomes=outcomes, account_openings=openings)
    )
    assert collect_sorted_rows(
        report_df, "seq", "cash_before", "shares_before", "finding"
    ) == [
        (1, 100, 0, "ok"),
        (2, money("0.0001"), 5, "overdraft"),
        (3, 0, 6, "wrongly_rejected"),
        (4, 0, 6, "oversold"),
        (5, 70, 0, "ok"),
        (6, 70, -1, "ok"),
        (7, None, 0, "no_account"),
    ]
    assert failed_checks(report_df) == 4
