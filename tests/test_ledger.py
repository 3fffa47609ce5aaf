"""Test settlement rules against worked examples and a reference implementation using exact fractions."""

import json
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tallyhall.operators.account_fold import Account, divide_half_even
from tallyhall.operators.ledger import create_accounts, settle, split_accounts
from tallyhall.plans import settlement
from tallyhall.settings import LEDGER_ROWS_PER_PASS, LEDGER_SLICE_ROWS
from tallyhall.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    money,
    opening,
    record,
    request,
    collect_sorted_rows,
)

OPENINGS = [
    opening(i, f"h{i}", deposit)
    for i, deposit in enumerate([1000, 500, 100, 300, 200], 1)
]
REQUESTS = [
    request(1, "h1", "AAA", "SELL", 1, 10),
    request(2, "h1", "AAA", "BUY", 10, 10, companyName="First", type="Fund"),
    request(3, "h1", "AAA", "BUY", 5, 12, companyName="Renamed"),
    request(4, "h2", "BBB", "BUY", 10, 50),
    request(5, "h2", "BBB", "BUY", 9, 50),
    request(6, "h1", "AAA", "SELL", 6, 11),
    request(7, "h1", "AAA", "SELL", 10, 11),
    request(8, "h1", "AAA", "SELL", 9, 9),
    request(9, "h2", "BBB", "buy", 4, 55),
    request(10, "h3", "AAA", "BUY", 20, 10),
    request(11, "h4", "AAA", "BUY", 2, 10, value=25),
    request(12, "H1", "AAA", "BUY", 1, 1),
    # Synthetic test case: a truncated payload.
    record(13, '{"name": "h1", "sym'),
]
STATE_COLUMNS = [
    "seq",
    "reason",
    "cash",
    "account_value",
    "account_gain",
    "position_shares",
    "cost_basis",
    "realized_gain",
]


def build_ledger(spark, data_dir, columns):
    accounts_df = create_accounts(read_table(spark, data_dir, "account_openings"))
    return settle(read_table(spark, data_dir, "request_log"), accounts_df, columns)


def test_settlement_matches_worked_example(spark, tables):
    expected = [
        (1, "insufficient_shares", 1000, 1000, 0, 0, None, 0),
        (2, "open", 900, 1000, 0, 10, 10, 0),
        (3, "increase", 840, 1020, money("19.9995"), 15, money("10.6667"), 0),
        (4, "insufficient_funds", 500, 500, 0, 0, None, 0),
        (5, "open", 50, 500, 0, 9, 50, 0),
        (6, "reduce", 906, 1005, money("4.9995"), 9, money("10.6667"), money("1.9998")),
        (7, "insufficient_shares", 906, 1005, money("4.9995"), 9, money("10.6667"), 0),
        (8, "close", 987, 987, money("-13.0005"), 0, None, money("-15.0003")),
        (9, "reduce", 270, 545, 45, 5, 50, 20),
        (10, "insufficient_funds", 100, 100, 0, 0, None, 0),
        (11, "open", 275, 295, 0, 2, 10, 0),
        (12, "unknown_holder", *[None] * 6),
        (13, "malformed", *[None] * 6),
    ]
    data_dir = tables(account_openings=OPENINGS, request_log=REQUESTS[::-1])
    assert collect_sorted_rows(build_ledger(spark, data_dir, STATE_COLUMNS)) == expected


def test_cost_basis_rounds_half_even_and_resets_when_position_closes(spark, tables):
    requests = [
        request(1, "h1", "AAA", "BUY", 7, "10"),
        request(2, "h1", "AAA", "BUY", 1, "10.01"),
        request(3, "h1", "AAA", "SELL", 8, "10"),
        request(4, "h1", "AAA", "BUY", 7, "10"),
        request(5, "h1", "AAA", "BUY", 1, "10.07"),
    ]
    cost_bases = collect_sorted_rows(
        build_ledger(
            spark,
            tables(account_openings=OPENINGS, request_log=requests),
            ["seq", "cost_basis"],
        )
    )
    assert [basis for _, basis in cost_bases] == [
        10,
        Decimal("10.0012"),
        None,
        10,
        Decimal("10.0088"),
    ]


def test_balances_stay_exact_beyond_64_bits(spark, tables):
    price, shares = "9999999999999.9999", 2**31 - 1
    requests = [
        request(seq, "h1", "AAA", "BUY", shares, price, value=0) for seq in (1, 2, 3)
    ]
    data_dir = tables(account_openings=OPENINGS, request_log=requests)
    expected_value = Decimal(99_999_999_999_999_999 * shares * 3).scaleb(-4)
    assert collect_sorted_rows(
        settlement.settle_requests_incremental(spark, data_dir), "position_value"
    ) == [(expected_value,)]


def test_late_request_uses_current_booking_date(spark, tables):
    timestamps = [at(days=0), at(days=1), at(days=0), at(days=3)]
    requests = [
        request(seq, "h1", "AAA", "BUY", 1, 10, ts=ts)
        for seq, ts in enumerate(timestamps)
    ]
    statements_df = settlement.daily_account_statements(
        spark, tables(account_openings=OPENINGS, request_log=requests)
    )
    assert collect_sorted_rows(
        statements_df, "booking_date", "accepted", "opening_cash", "closing_cash"
    ) == [
        (at(days=0).date(), 1, 1000, 990),
        (at(days=1).date(), 2, 990, 970),
        (at(days=3).date(), 1, 970, 960),
    ]


def test_sliced_settlement_resumes_from_stored_positions_and_skips_redeliveries(
    spark, datasets, setting
):
    requests_df, openings_df = (
        read_table(spark, datasets["awkward"], name)
        for name in ("request_log", "account_openings")
    )
    _, accounts_df = split_accounts(
        settle(
            requests_df.filter("seq < 500"),
            create_accounts(openings_df),
            ["holder", "account"],
        )
    )
    redelivered_df = requests_df.filter("seq > 300").union(
        requests_df.filter("seq % 7 = 0")
    )
    settle_args = (
        redelivered_df,
        accounts_df.checkpoint(),
        [*STATE_COLUMNS, "holder", "account"],
    )
    unsliced_tables = [df.toArrow() for df in split_accounts(settle(*settle_args))]
    with setting(LEDGER_SLICE_ROWS.key, 10):
        for sliced_df, expected in zip(
            split_accounts(settle(*settle_args)), unsliced_tables
        ):
            assert_same_rows(sliced_df, expected)


def test_reports_can_read_stored_ledger(spark, datasets, out):
    settlement.settle_requests(spark, datasets["awkward"], out)
    for report in (
        settlement.realized_gains,
        settlement.position_episodes,
        settlement.daily_account_statements,
    ):
        assert_same_rows(
            report(spark, "", books_folder=out), report(spark, datasets["awkward"])
        )


@pytest.mark.parametrize(("tasks", "leg_rows"), [(8, 100), (32, 10_000)])
def test_slicing_skewed_holders_preserves_results(
    spark, datasets, setting, tasks, leg_rows
):
    columns = [
        *STATE_COLUMNS,
        "holder",
        "booked_at",
        "opened_seq",
        "positions",
        "account",
    ]
    unsliced_tables = [
        df.toArrow()
        for df in split_accounts(build_ledger(spark, datasets["awkward"], columns))
    ]
    with (
        setting(LEDGER_SLICE_ROWS.key, 10),
        setting(LEDGER_ROWS_PER_PASS.key, leg_rows),
        setting("spark.sql.shuffle.partitions", tasks),
        setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7),
    ):
        settled_df = build_ledger(spark, datasets["awkward"], columns)
        assert any("ledger-slices" in file for file in settled_df.inputFiles())
        assert not any("request_log" in file for file in settled_df.inputFiles())
        for sliced_df, expected in zip(split_accounts(settled_df), unsliced_tables):
            assert_same_rows(sliced_df, expected)


def test_skewed_holder_and_malformed_records_are_spread_across_partitions(
    spark, tables, setting
):
    requests = [
        request(seq, "h1", "AAA", "BUY", 1, 1) if seq % 2 else record(seq, None)
        for seq in range(4000)
    ]
    with setting(LEDGER_SLICE_ROWS.key, 10), setting(
        "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        ledger_df = build_ledger(
            spark, tables(account_openings=OPENINGS, request_log=requests), ["holder"]
        )
        counts_df = (
            ledger_df.selectExpr("holder", "spark_partition_id() AS task")
            .groupBy("holder", "task")
            .count()
        )
        assert (
            max(row_count for (row_count,) in collect_sorted_rows(counts_df, "count"))
            < 800
        )


def test_quarantines_all_requests_from_skewed_unknown_holder(spark, tables, setting):
    requests = [request(seq, "stranger", "AAA", "BUY", 1, 1) for seq in range(300)]
    with setting(LEDGER_SLICE_ROWS.key, 10):
        ledger_df = settlement.settle_requests(
            spark, tables(account_openings=OPENINGS, request_log=requests)
        )
    assert collect_sorted_rows(ledger_df, "seq", "reason") == [
        (seq, "unknown_holder") for seq in range(300)
    ]


@given(st.integers(0, 10**30), st.integers(1, 10**12) | st.integers(1, 8))
def test_division_matches_exact_half_even_rounding(dividend, divisor):
    assert divide_half_even(dividend, divisor) == round(Fraction(dividend, divisor))


ORDERS = st.tuples(
    st.sampled_from("AB"),
    st.booleans(),
    st.integers(1, 4),
    st.integers(0, 50),
    st.integers(0, 120),
)


@given(st.integers(0, 300), st.lists(ORDERS, max_size=40), st.integers(0, 40))
def test_account_matches_reference_implementation_for_any_batch_split(
    deposit, orders, split_index
):
    requests = [
        (seq, 0, symbol, None, None, *terms)
        for seq, (symbol, *terms) in enumerate(orders)
    ]
    account = Account("ann", (1, 0, -1, None, None, 0, 0, deposit, deposit, 0, []))
    entries = [
        *account.settle(requests[:split_index]),
        *account.settle(requests[split_index:]),
    ]

    cash = deposit
    realized_gain = 0
    holdings = {"A": 0, "B": 0}
    cost_basis = {"A": 0, "B": 0}
    last_price = {"A": 0, "B": 0}
    for (symbol, is_buy, shares, price, value), entry in zip(
        orders, entries, strict=True
    ):
        if is_buy and cash > value:
            average_cost = round(
                Fraction(
                    cost_basis[symbol] * holdings[symbol] + value,
                    holdings[symbol] + shares,
                )
            )
            cost_basis[symbol] = average_cost if holdings[symbol] else price
            cash, holdings[symbol], last_price[symbol] = (
                cash - value,
                holdings[symbol] + shares,
                price,
            )
        elif not is_buy and holdings[symbol] >= shares:
            realized_gain += (price - cost_basis[symbol]) * shares
            cash, holdings[symbol], last_price[symbol] = (
                cash + value,
                holdings[symbol] - shares,
                price,
            )
        market_value = sum(last_price[ticker] * holdings[ticker] for ticker in holdings)
        total_cost = sum(cost_basis[ticker] * holdings[ticker] for ticker in holdings)
        assert entry[2:5] == (
            cash,
            cash + market_value,
            realized_gain + market_value - total_cost,
        )
        assert cash >= 0
