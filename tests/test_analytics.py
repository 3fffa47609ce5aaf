"""Tests for analytics edge cases that are rare in the sample tables."""

import random

import pytest

from tallyhall.operators import comovement, portfolios
from tallyhall.plans import (
    holdings,
    holdings_sql,
    market,
    market_sql,
    surveillance,
    surveillance_sql,
    views,
)
from tallyhall.sources.tables import read_snapshots, read_trades
from tests.support import (
    assert_same_rows,
    at,
    outcome,
    position,
    collect_sorted_rows,
    run_sql,
    snapshot,
)


@pytest.fixture
def look_alikes(tables):
    """Create near-duplicate portfolios of various sizes, plus 60 that hold the same four symbols."""
    rng = random.Random(2)
    universe = [f"S{i}" for i in range(200)]
    symbol_lists = [universe[:4]] * 60
    for size in (3, 4, 5, 7, 8, 9, 10, 16, 40, 150):
        base = rng.sample(universe, size)
        symbol_lists += [
            base[dropped:] + rng.sample(universe, added)
            for dropped in range(3)
            for added in range(3)
        ]
    return tables(
        account_snapshots=[
            snapshot(seq, f"h{seq}", positions=map(position, symbols))
            for seq, symbols in enumerate(symbol_lists)
        ]
    )


def assert_similar_portfolios(spark, tables_dir):
    expected = run_sql(holdings_sql.SIMILAR_PORTFOLIOS, tables_dir)
    assert expected.num_rows
    assert_same_rows(holdings.similar_portfolios(spark, tables_dir), expected)


def test_similar_portfolios_across_sizes(spark, look_alikes):
    assert_similar_portfolios(spark, look_alikes)


def test_similar_portfolios_in_sample_tables(spark, datasets):
    assert_similar_portfolios(spark, datasets["large"])


def test_co_holding_counts_are_exact_for_wide_portfolios(spark, look_alikes):
    pairs_df = portfolios.co_holding_pairs(
        portfolios.portfolios(read_snapshots(spark, look_alikes)), piece_symbols=6
    )
    assert_same_rows(pairs_df, run_sql(holdings_sql.CO_HELD_SYMBOL_PAIRS, look_alikes))


def test_correlations_are_independent_of_block_size(spark, datasets):
    returns_df = comovement.hourly_returns(read_trades(spark, datasets["medium"]))
    expected = run_sql(market_sql.SYMBOL_RETURN_CORRELATION, datasets["medium"])
    assert_same_rows(
        comovement.return_correlations(returns_df, block_symbols=2), expected
    )


def test_constant_returns_have_null_correlation(spark, tables):
    steady_prices = ["10", "11", "12.1", "13.31", "14.641", "16.1051"]
    prices = {
        "STEADY": steady_prices,
        "UP": [1, 2, 3, 5, 8, 9],
        "TWIN": [2, 4, 6, 10, 16, 18],
    }
    trades = [
        (symbol, hour, price)
        for symbol, series in prices.items()
        for hour, price in enumerate(series)
    ]
    tables_dir = tables(
        trade_outcomes=[
            outcome(seq, symbol=symbol, price=price, ts=at(3600 * hour))
            for seq, (symbol, hour, price) in enumerate(trades)
        ]
    )
    assert collect_sorted_rows(market.symbol_return_correlation(spark, tables_dir)) == [
        ("STEADY", "TWIN", 5, None),
        ("STEADY", "UP", 5, None),
        ("TWIN", "UP", 5, pytest.approx(1)),
    ]
    assert collect_sorted_rows(
        market.symbol_market_beta(spark, tables_dir), "symbol", "beta", "r_squared"
    )[0] == ("STEADY", 0, None)


def test_detects_rings_in_dense_bursts_of_equal_trades(spark, tables):
    rng = random.Random(4)
    trades = []
    for pair in range(150):
        for holder, side in ((pair, "BUY"), (pair + 1, "SELL")):
            start = rng.uniform(0, 5)
            for _ in range(rng.choice([1, 2, 12])):
                ts = at(start + rng.randrange(16) / 8)
                trades.append(
                    outcome(len(trades), f"h{holder:03d}", f"S{pair}", side, ts=ts)
                )
    tables_dir = tables(trade_outcomes=trades)
    expected = run_sql(surveillance_sql.CROSSING_TRADE_RINGS, tables_dir)
    assert 30 < expected.num_rows < 150
    assert_same_rows(surveillance.crossing_trade_rings(spark, tables_dir), expected)


def test_fifo_lots_match_by_cumulative_shares_even_if_buy_follows_sell(spark, tables):
    trades = [("SELL", 3, 12), ("BUY", 2, 10), ("BUY", 5, 11), ("SELL", 9, None)]
    tables_dir = tables(
        trade_outcomes=[
            outcome(seq, "ann", "AAA", *trade) for seq, trade in enumerate(trades)
        ]
    )
    matches = collect_sorted_rows(
        holdings.fifo_lot_matches(spark, tables_dir),
        "sell_seq",
        "buy_seq",
        "matched_shares",
        "gain",
    )
    assert matches == [(0, 1, 2, 4), (0, 2, 1, 1), (3, 2, 4, None)]


def test_daily_growth_handles_long_periods_and_out_of_range_rates(spark, tables):
    midnight = 9.5 * 3600
    trades = [
        outcome(1, "patient", price=1, ts=at(midnight, days=-2000)),
        outcome(2, "doubler", price=25, ts=at(midnight, days=-2)),
        outcome(3, "lucky", price=1, ts=at(midnight - 60)),
        outcome(4, "unlucky", price=200, ts=at(midnight - 60)),
        outcome(5, "even", price=100, ts=at(midnight - 0.000001)),
    ]
    returns_df = holdings.money_weighted_return(spark, tables(trade_outcomes=trades))
    growth = dict(collect_sorted_rows(returns_df, "holder", "daily_growth"))
    assert growth.pop("lucky") is None and growth.pop("unlucky") is None
    assert growth == pytest.approx(
        {"patient": 100 ** (1 / 2000), "doubler": 2, "even": 1}, rel=1e-12
    )


def test_backfill_overwrites_only_target_date(spark, tables, out):
    def write_trades(*shares):
        return tables(
            trade_outcomes=[
                outcome(day, shares=count, ts=at(days=day))
                for day, count in enumerate(shares)
            ]
        )

    views.window_volume_backfill(spark, write_trades(1, 2, 3), out)
    backfilled_df = views.window_volume_backfill(
        spark, write_trades(10, 20, 30), out, at(days=1).date()
    )
    assert collect_sorted_rows(backfilled_df, "window_start", "share_volume") == [
        (at(days=0), 1),
        (at(days=1), 20),
        (at(days=2), 3),
    ]
    date_cleared_df = views.window_volume_backfill(
        spark, write_trades(10, 20), out, at(days=2).date()
    )
    assert collect_sorted_rows(date_cleared_df, "share_volume") == [(1,), (20,)]
