"""Tests for report output against hand-computed edge cases, and for cross-report invariants."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pytest import approx

from tallyhall.jobs import JOBS
from tests.support import (
    at,
    money,
    opening,
    outcome,
    position,
    quote,
    record,
    request,
    collect_sorted_rows,
    snapshot,
    write_tables,
)

TODAY, TOMORROW = at().date(), at(days=1).date()
NO_QUOTE = (None,) * 4


def instrument(
    entry_id, symbol, company_name=None, instrument_type=None, price=None
) -> dict:
    details = {
        "company_name": company_name,
        "instrument_type": instrument_type,
        "price": money(price),
    }
    return {"entry_id": entry_id, "symbol": symbol} | details


def ticket(ticket_id, symbol, side, shares) -> dict:
    return {
        "ticket_id": ticket_id,
        "ts": at(),
        "holder": "ann",
        "symbol": symbol,
        "side": side,
        "shares": shares,
    }


def catalog_file(file_id, body) -> dict:
    return {"file_id": file_id, "catalog_name": "all", "written_at": at(), "body": body}


LEDGER = {
    "account_openings": [
        opening(1, "ann", 5),
        opening(2, "ann", 100),
        opening(3, "bob", 20),
    ],
    "request_log": [
        request(1, "ann", "A", "BUY", 2, 10),
        request(2, "ann", "A", "BUY", 2, 20),
        request(3, "ann", "A", "SELL", 5, 30),
        request(4, "ann", "A", "buy", 4, 30, value=119, ts=at(4)),
        request(5, "ann", "A", "BUY", 1, 150, ts=at(5)),
        request(6, "bob", "B", "BUY", 1, 20),
        request(7, "Ann", "B", "BUY", 1, "0.125", value="0.12"),
        request(8, "Ann", "B", "SELL", 1, "0.135", value="0.13"),
        record(9, None),
    ],
    "instruments": [instrument(1, "A", price="24.995")],
    "order_tickets": [
        ticket(1, "A", "BUY", 4),
        *[ticket(2, "A", "BUY", 3)] * 2,
        ticket(3, "Z", "BUY", 1),
    ],
}
LEDGER_REPORTS = {
    "cleared_symbol_volume": [("A", 9, 329, 329 / 9, 3, 1)],
    "required_deposit": [("ann", 3, 1, 91, 100, True), ("bob", 1, 0, 20, 20, False)],
    "realized_gains": [("ann", "A", 1, 4, 119, 60, 60)],
    "position_episodes": [
        (1, "ann", "A", at(), 4, at(4), 3, 4, 60, 119),
        (5, "ann", "A", at(5), None, None, 1, 1, 150, 0),
    ],
    "unknown_holder_requests": [("Ann", 2, 1, money("0.25"), 7, 8)],
    "value_mismatch_requests": [
        (4, "ann", "A", 4, 30, 119, 120, -1),
        (
            8,
            "Ann",
            "B",
            1,
            money("0.135"),
            money("0.13"),
            money("0.14"),
            money("-0.01"),
        ),
    ],
    "accepted_requests": [
        (1, at(), "ann", "A", "BUY", 2, 10, 20, "open", 2, 10, 0),
        (2, at(), "ann", "A", "BUY", 2, 20, 40, "increase", 4, 15, 0),
        (4, at(4), "ann", "A", "buy", 4, 30, 119, "close", 0, None, 60),
        (5, at(5), "ann", "A", "BUY", 1, 150, 150, "open", 1, 150, 0),
    ],
    "settlement_summary": [
        ("accepted", "close", 1, 4, 119, 60),
        ("accepted", "increase", 1, 2, 40, 0),
        ("accepted", "open", 2, 3, 170, 0),
        ("quarantined", "malformed", 1, 0, 0, 0),
        ("quarantined", "unknown_holder", 2, 2, money("0.25"), 0),
        ("rejected", "insufficient_funds", 1, 1, 20, 0),
        ("rejected", "insufficient_shares", 1, 5, 150, 0),
    ],
    "settle_order_tickets": [
        (1, "ann", "A", "BUY", 4, 25, 100, "rejected", "insufficient_funds", 100, 0),
        (2, "ann", "A", "BUY", 3, 25, 75, "accepted", "open", 25, 3),
    ],
}

VIEWS = {
    "trade_outcomes": [
        outcome(1, "ann", "A", "SELL", 9, ts=at(99), accepted=False),
        outcome(2, "ann", "A", "BUY", 1, 10, ts=at(4.999999)),
        outcome(3, "ann", "A", "buy", 3, 20, ts=at(0)),
        outcome(5, "bob", "B", "BUY", 0, 10, ts=at(5)),
        outcome(6, "bob", "A", "BUY", 4, 5, ts=at(4)),
        outcome(7, "bob", "B", "SELL", 2, 7, ts=at(10)),
        outcome(8, "bob", "B", "BUY", 2, 1, ts=at(1)),
        outcome(9, "cy", "A", "BUY", 1, accepted=False),
    ]
}
VIEW_REPORTS = {
    "symbol_volume_running": [
        (2, "A", 1, 10, 10, 1, 0),
        (3, "A", 4, 70, 17.5, 1, 1),
        (5, "B", 0, 0, None, 1, 0),
        (6, "A", 8, 90, 11.25, 2, 1),
        (7, "B", 2, 14, 7, 1, 1),
        (8, "B", 4, 16, 4, 2, 1),
    ],
    "window_volume_running": [
        (2, "A", at(0), 1, 10),
        (3, "A", at(0), 4, 17.5),
        (5, "B", at(5), 0, None),
        (7, "B", at(10), 2, 7),
    ],
    "holder_counts_running": [
        (1, "ann", False, 0, 1),
        (2, "ann", True, 1, 1),
        (3, "ann", True, 2, 1),
        *((seq, "bob", True, seq - 4, 0) for seq in (5, 6, 7, 8)),
        (9, "cy", False, 0, 1),
    ],
    "totals_running": [
        (1, "invalidCount", 1),
        *(
            (seq, "validCount", total)
            for total, seq in enumerate((2, 3, 5, 6, 7, 8), 1)
        ),
        (9, "invalidCount", 2),
    ],
    "late_trades": [
        (6, "A", at(4), 4, at(5), at(5), 0),
        (8, "B", at(1), 2, at(5), at(10), 5_000_000),
    ],
    "grace_period_loss": [
        (0, 2, 6, 22, 2 / 6),
        *((grace, 1, 2, 2, 1 / 6) for grace in (1, 5)),
        *((grace, 0, 0, 0, 0) for grace in (30, 300, 3600)),
    ],
    "holder_request_counts": [
        ("ann", 2, 1, 0, 1, 2 / 3),
        ("bob", 4, 0, 0, 0, 1),
        ("cy", 0, 1, 1, 0, 0),
    ],
    "rejection_recovery": [
        (1, "ann", "A", False, 9, 3, 3, -99_000_000),
        (9, "cy", "A", True, 1, None, None, None),
    ],
}

HOLDINGS = {
    "account_openings": [
        opening(1, "ann", 100),
        opening(2, "bob", 60),
        opening(3, "idle", 7),
    ],
    "account_snapshots": [
        snapshot(1, "ann", 120, 120, 20),
        *[
            snapshot(
                2, "ann", 50, 90, -10, [position("A", 3), position("B", 1)], at(days=1)
            )
        ]
        * 2,
        snapshot(
            3,
            "bob",
            10,
            50,
            -10,
            [position("B", 1), position("A", 3), position("C", 0)],
        ),
        snapshot(4, "cy", 0, 10, 10, [position("C", 1)]),
    ],
    "trade_outcomes": [
        outcome(1, "ann", "A", "BUY", 4, 15),
        outcome(2, "ann", "A", "SELL", 1, 10),
        outcome(3, "bob", "A", "BUY", 2, 10),
        outcome(4, "bob", "A", "BUY", 1, 30, accepted=False),
    ],
    "quote_responses": [
        quote(1, "A", {"price": "12"}),
        quote(2, "A", {"price": 0}),
        quote(3, "B", {"code": 400}),
    ],
}
HOLDING_REPORTS = {
    "reconcile_positions_to_trades": [
        ("ann", "A", 3, 3, 0, True),
        ("ann", "B", 0, 1, 1, False),
        ("bob", "A", 2, 3, 1, False),
        ("bob", "B", 0, 1, 1, False),
        ("bob", "C", 0, 0, 0, True),
        ("cy", "C", 0, 1, 1, False),
    ],
    "reconcile_cash_to_trades": [
        ("ann", 100, 60, 10, 50, 50, True),
        ("bob", 60, 20, 0, 40, 10, False),
        ("cy", None, 0, 0, None, 0, False),
        ("idle", 7, 0, 0, 7, 7, True),
    ],
    "account_positions": [
        ("ann", 1, "A", None, None, 10, 3, None, 0, 30, 0.75),
        ("ann", 2, "B", None, None, 10, 1, None, 0, 10, 0.25),
        ("bob", 1, "B", None, None, 10, 1, None, 0, 10, 0.25),
        ("bob", 2, "A", None, None, 10, 3, None, 0, 30, 0.75),
        ("bob", 3, "C", None, None, 10, 0, None, 0, 0, 0),
        ("cy", 1, "C", None, None, 10, 1, None, 0, 10, 1),
    ],
    "mark_to_market": [
        ("ann", 50, 90, 96, 6, 1),
        ("bob", 10, 50, 56, 6, 2),
        ("cy", 0, 10, 10, 0, 1),
    ],
    "symbol_exposure": [
        ("A", 2, 6, 60, 0, "ann", 0.5),
        ("B", 2, 2, 20, 0, "ann", 0.5),
        ("C", 1, 1, 10, 0, "cy", 1),
    ],
    "account_drawdown": [
        ("ann", 2, 30, 2, 120, 0.25),
        ("bob", 1, 0, 3, 50, 0),
        ("cy", 1, 0, 4, 10, 0),
    ],
    "gain_leaderboard": [
        ("ann", -10, 90, 2, 2 / 3, -0.1),
        ("bob", -10, 50, 2, 2 / 3, -1 / 6),
        ("cy", 10, 10, 1, 1, None),
    ],
    "daily_assets_in_custody": [
        (TODAY, 4, 3, 137, 187, 20),
        (TOMORROW, 4, 1, 67, 157, -10),
    ],
    "co_held_symbol_pairs": [("A", "B", 2, 2, 2, 1.5)],
}

MARKET = {
    "trade_outcomes": [
        outcome(1, "ann", "A", "BUY", 1, 20, ts=at(59)),
        outcome(2, "bob", "A", "BUY", 2, 10, ts=at(0)),
        outcome(3, "ann", "A", "SELL", 1, 40, ts=at(59)),
        outcome(4, "ann", "A", "SELL", 2, 10, ts=at(60)),
        outcome(5, "bob", "B", "BUY", 4, None, value=100),
        outcome(6, "cy", "B", "BUY", 9, 99, accepted=False),
    ],
    "instruments": [
        instrument(1, "A", "Old", "Bond"),
        instrument(2, "A", "New", "Fund"),
    ],
    "screen_lines": [
        {"line_id": 1, "line_text": "A,first"},
        {"line_id": 2, "line_text": "A"},
    ],
    "quote_responses": [
        *(quote(seq, "A", None, 429, at(seq)) for seq in (1, 2, 2)),
        quote(3, "A", {"price": 11}, ts=at(59)),
        quote(4, "A", {"price": 15}, 429, at(59)),
        quote(5, "A", None, 429),
    ],
    "catalog_files": [
        catalog_file(
            1,
            json.dumps(
                [
                    {"symbol": "A", "price": 1},
                    {"symbol": "B"},
                    {"symbol": "D", "price": 2},
                ]
            ),
        ),
        catalog_file(2, "["),
        catalog_file(
            3,
            json.dumps(
                [
                    {"symbol": "A"},
                    {"symbol": "C", "price": 3},
                    {"symbol": "D", "price": "2.00"},
                ]
            ),
        ),
    ],
}
MARKET_REPORTS = {
    "symbol_minute_bars": [
        ("A", at(0), 10, 40, 10, 40, 3, 4, 20),
        ("A", at(60), 10, 10, 10, 10, 1, 2, 10),
        ("B", at(0), None, None, None, None, 1, 4, 25),
    ],
    "top_symbols_daily": [
        (TODAY, 1, "A", "New", 100, -20, 2, 0.5),
        (TODAY, 2, "B", None, 100, 100, 1, 0.5),
    ],
    "volume_rollup": [
        (date, *row)
        for date in (TODAY, None)
        for row in (
            ("Fund", True, 4, 0, 6, 100, 2),
            ("Fund", None, 4, 0, 6, 100, 2),
            ("unknown", False, 1, 1, 4, 100, 2),
            ("unknown", None, 1, 1, 4, 100, 2),
            (None, False, 1, 1, 4, 100, 2),
            (None, True, 4, 0, 6, 100, 2),
            (None, None, 5, 1, 10, 200, 3),
        )
    ],
    "trailing_average_price": [
        (1, "A", at(59), 3, 4, 20),
        (2, "A", at(0), 1, 2, 10),
        (3, "A", at(59), 3, 4, 20),
        (4, "A", at(60), 3, 4, 20),
        (5, "B", at(0), 1, 4, 25),
    ],
    "trade_quote_slippage": [
        (1, "A", 20, 4, 15, 0, 5),
        (2, "A", 10, *NO_QUOTE),
        (3, "A", 40, 4, 15, 0, -25),
        (4, "A", 10, 4, 15, 1_000_000, 10),
        (5, "B", None, *NO_QUOTE),
    ],
    "symbol_volatility": [
        ("A", TODAY, 3, approx(math.sqrt(6) * math.log(2)), approx(math.log(4)))
    ],
    "quote_retry_report": [(1, "A", 2, "keep", 58_000_000), (5, "A", 1, None, None)],
    "catalog_changes": [
        (3, "A", "all", 1, "changed", 1, None, None, None),
        (3, "B", "all", 1, "removed", None, None, None, None),
        (3, "C", "all", 1, "added", None, 3, None, None),
    ],
}

# Every tenth day is a trading day; on days 20 and 30 the sale comes before the purchase.
ROUND_TRIPS = [
    (0, "A"),
    (0, "B"),
    (10, "A"),
    (20, "A"),
    (30, "A"),
    (40, "A"),
    (50, "A"),
]
DAY_TRADES = {
    "trade_outcomes": [
        outcome(
            2 * i + ((side == "BUY") == (day in (20, 30))),
            "ann",
            symbol,
            side,
            ts=at(days=day),
        )
        for i, (day, symbol) in enumerate(ROUND_TRIPS)
        for side in ("BUY", "SELL")
    ]
}
DAY_TRADE_REPORTS = {
    "day_trader_flags": [
        ("ann", at(days=day).date(), *counts)
        for day, *counts in (
            (0, 2, 2, False),
            (10, 1, 3, False),
            (40, 1, 4, True),
            (50, 1, 3, False),
        )
    ]
}

EXAMPLES = [
    (LEDGER, LEDGER_REPORTS),
    (VIEWS, VIEW_REPORTS),
    (HOLDINGS, HOLDING_REPORTS),
    (MARKET, MARKET_REPORTS),
    (DAY_TRADES, DAY_TRADE_REPORTS),
]
EXPECTED = {job: rows for _, reports in EXAMPLES for job, rows in reports.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future for each job's output on its example. Small jobs mostly wait, so run them concurrently."""
    futures = {}
    with ThreadPoolExecutor(5) as pool:
        for rows_by_table, reports in EXAMPLES:
            input_dir = write_tables(
                tmp_path_factory.mktemp("example"), **rows_by_table
            )
            futures |= {
                job: pool.submit(
                    lambda job, path: collect_sorted_rows(JOBS[job](spark, path)),
                    job,
                    input_dir,
                )
                for job in reports
            }
    return futures


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_computed_rows(results, job):
    assert results[job].result() == EXPECTED[job]


def test_reports_reconcile_with_ledger(spark, datasets):
    ledger = collect_sorted_rows(
        JOBS["settle_requests"](spark, datasets["small"]), "reason", "holder"
    )
    deposit_checks = collect_sorted_rows(
        JOBS["required_deposit"](spark, datasets["small"]), "holder", "sufficient"
    )
    underfunded_holders = {
        holder for reason, holder in ledger if reason == "insufficient_funds"
    }
    assert underfunded_holders and underfunded_holders == {
        holder for holder, sufficient in deposit_checks if not sufficient
    }
    unknown_holder_counts = collect_sorted_rows(
        JOBS["unknown_holder_requests"](spark, datasets["small"]), "requests"
    )
    assert sum(count for (count,) in unknown_holder_counts) == sum(
        reason == "unknown_holder" for reason, _ in ledger
    )


def test_every_trade_is_either_late_or_in_running_windows(spark, datasets):
    jobs = ("late_trades", "window_volume_running", "symbol_volume_running")
    late_trades, on_time_trades, all_trades = (
        collect_sorted_rows(JOBS[job](spark, datasets["awkward"]), "seq")
        for job in jobs
    )
    assert late_trades and sorted(late_trades + on_time_trades) == all_trades
