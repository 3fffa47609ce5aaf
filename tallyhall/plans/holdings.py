"""Holdings jobs: the account store, valuations, rankings, tax lots and portfolio similarity."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import accounts, lots, portfolios, risk
from tallyhall.operators.account_store import AccountStore
from tallyhall.operators.ledger import get_latest_openings
from tallyhall.operators.quotes import classify_quotes, latest_market_prices
from tallyhall.sources.journal import Journal
from tallyhall.sources.ranges import batch_count, seq_ranges
from tallyhall.sources.tables import (
    read_for_parsing,
    read_outcomes,
    read_snapshots,
    read_table,
    read_trades,
)
from tallyhall.workspace import resolve_output_dir


def account_store_merge(
    spark: SparkSession, tables: str, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the snapshot log into the store of opened accounts, and return the stored accounts."""
    store = Journal(spark, resolve_output_dir(spark, "account_store_merge", out))
    if store.is_empty:
        accounts.initialize_account_store(
            store, get_latest_openings(read_table(spark, tables, "account_openings"))
        )
    for batch in seq_ranges(read_snapshots(spark, tables), batches):
        accounts.upsert_snapshots(store, batch)
    stored_accounts = store.read(accounts.REPORTED_ACCOUNTS)
    return stored_accounts.selectExpr(
        "* EXCEPT (positions)", "bigint(size(positions)) AS position_count"
    )


def account_lookup_by_key(
    spark: SparkSession, tables: str, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Replay snapshots into a store keyed by holder, and look up the account state as of each logged request."""
    store = AccountStore(spark, resolve_output_dir(spark, "account_lookup_by_key", out))
    deposits = get_latest_openings(read_table(spark, tables, "account_openings"))
    batches = batch_count(
        spark, tables, ["trade_outcomes", "account_snapshots"], batches
    )
    return store.replay(
        deposits, read_outcomes(spark, tables), read_snapshots(spark, tables), batches
    )


def portfolio_value_at_risk(
    spark: SparkSession, tables: str, confidence_percent: int = risk.CONFIDENCE_PERCENT
) -> DataFrame:
    """Compute one-hour historical value at risk (VaR) from vendor prices, per account and overall."""
    quotes = classify_quotes(read_for_parsing(spark, tables, "quote_responses"))
    return risk.value_at_risk(read_snapshots(spark, tables), quotes, confidence_percent)


def account_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each holder's latest snapshot into one row per position, with its portfolio weight."""
    return accounts.positions(read_snapshots(spark, tables))


def mark_to_market(spark: SparkSession, tables: str) -> DataFrame:
    """Revalue every account at the latest vendor prices; the ledger reprices only on a trade."""
    prices = latest_market_prices(
        classify_quotes(read_for_parsing(spark, tables, "quote_responses"))
    )
    return accounts.revalued(read_snapshots(spark, tables), prices)


def symbol_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the total holdings per symbol and the largest holder's share of them."""
    return accounts.exposure(read_snapshots(spark, tables))


def account_drawdown(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the maximum drawdown of each account's value."""
    return accounts.drawdowns(read_snapshots(spark, tables))


def gain_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each trading account's rank and percentile by total gain."""
    return accounts.leaderboard(read_snapshots(spark, tables))


def daily_assets_in_custody(spark: SparkSession, tables: str) -> DataFrame:
    """Sum end-of-day balances across all accounts, including inactive ones."""
    deposits = get_latest_openings(read_table(spark, tables, "account_openings"))
    return accounts.daily_custody(read_snapshots(spark, tables), deposits)


def co_held_symbol_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find symbol pairs that co-occur in portfolios, and compute their lift."""
    return portfolios.co_holding_pairs(
        portfolios.portfolios(read_snapshots(spark, tables))
    )


def similar_portfolios(spark: SparkSession, tables: str) -> DataFrame:
    """Find holders with near-identical portfolios, which may indicate copy trading or common control."""
    return portfolios.find_similar_holders(
        portfolios.portfolios(read_snapshots(spark, tables))
    )


def fifo_lot_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Match sales to purchases in FIFO order to produce tax lots."""
    return lots.fifo_matches(read_trades(spark, tables))


def money_weighted_return(spark: SparkSession, tables: str) -> DataFrame:
    """Solve for the daily money-weighted return on each holder's purchases, assuming none were sold."""
    return lots.money_weighted_growth(read_trades(spark, tables))
