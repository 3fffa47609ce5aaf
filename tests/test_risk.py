"""Test value at risk (VaR) against hand-calculated results."""

import pytest

from tallyhall.plans import holdings_sql
from tallyhall.plans.holdings import portfolio_value_at_risk
from tallyhall.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    at,
    position,
    quote,
    collect_sorted_rows,
    run_sql,
    snapshot,
)


def test_tail_risk_includes_hours_without_price_changes_and_total_nets_across_holders(
    spark, tables
):
    closing_prices = [
        ("A", 0, 100),
        ("A", 1, 50),
        ("A", 2, 40),
        ("A", 4, 80),
        ("B", 3, 10),
        ("B", 3, 0),
    ]
    quotes = [
        quote(9 - n, symbol, {"price": price}, ts=at(3600 * hour))
        for n, (symbol, hour, price) in enumerate(closing_prices)
    ]
    quotes.append(quote(99, "A", {"price": 1}, ts=at(3599)))
    snapshots = [
        snapshot(1, "long", positions=[position("A", 1000)]),
        snapshot(
            2,
            "long",
            positions=[
                position("A", 2),
                position("A", 1),
                position("B", 1),
                position("A", None),
            ],
        ),
        snapshot(3, "short", positions=[position("A", -1), position("unknown"), None]),
        snapshot(4, "idle"),
    ]
    risk_df = portfolio_value_at_risk(
        spark, tables(quote_responses=quotes, account_snapshots=snapshots), 50
    )
    assert collect_sorted_rows(risk_df) == [
        ("idle", 0, 0, 0, 0),
        ("long", 250, 1, pytest.approx(48), pytest.approx(84)),
        ("short", -80, 2, 0, pytest.approx(40)),
        (None, 170, 3, pytest.approx(32), pytest.approx(56)),
    ]


def test_value_at_risk_is_null_with_only_one_hour_of_quotes(spark, tables):
    snapshots = [snapshot(1, positions=[position("A", 2)])]
    data_dir = tables(
        quote_responses=[quote(1, "A", {"price": 3})], account_snapshots=snapshots
    )
    assert collect_sorted_rows(portfolio_value_at_risk(spark, data_dir)) == [
        ("ann", 6, 0, None, None),
        (None, 6, 0, None, None),
    ]


def test_results_are_unchanged_when_history_exceeds_broadcast_threshold(
    spark, datasets, setting
):
    with setting(BROADCAST_BYTES.key, 0):
        risk_df = portfolio_value_at_risk(spark, datasets["medium"])
    assert_same_rows(
        risk_df, run_sql(holdings_sql.PORTFOLIO_VALUE_AT_RISK, datasets["medium"])
    )
