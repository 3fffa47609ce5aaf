"""Reports on a settled ledger. Each is a single aggregation, because settlement handles the order-dependent logic."""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import IS_BUY, money_sum, aggregate_by, wide
from tallyhall.functions.times import utc_date

_BOUGHT = money_sum("transaction_value", f"outcome = 'accepted' AND {IS_BUY}")
_SOLD = money_sum("transaction_value", f"outcome = 'accepted' AND NOT {IS_BUY}")


def realized_gains_by_symbol(ledger: DataFrame) -> DataFrame:
    """Return the proceeds, cost basis and realized gain of accepted sells per holder and symbol."""
    return aggregate_by(
        ledger.filter("reason IN ('reduce', 'close')"),
        ["holder", "symbol"],
        "count(*) AS sales",
        "sum(shares) AS shares_sold",
        f"{money_sum('transaction_value')} AS proceeds",
        f"{money_sum('price * shares - realized_gain')} AS cost",
        f"{money_sum('realized_gain')} AS realized_gain",
    )


def build_position_episodes(ledger: DataFrame) -> DataFrame:
    """Summarize each position from its opening buy to its closing sell, if any."""
    return aggregate_by(
        ledger.filter("outcome = 'accepted'"),
        ["opened_seq AS open_seq", "holder", "symbol"],
        "max(ts) FILTER (WHERE reason = 'open') AS open_ts",
        "max(seq) FILTER (WHERE reason = 'close') AS close_seq",
        "max(ts) FILTER (WHERE reason = 'close') AS close_ts",
        "count(*) AS trades",
        "max(position_shares) AS peak_shares",
        f"{_BOUGHT} AS bought",
        f"{_SOLD} AS sold",
    )


def daily_statements(ledger: DataFrame) -> DataFrame:
    """Return outcome counts, cash movements and closing balances per holder and booking date.

    An account's booking time never decreases, so a late-arriving request cannot reopen a closed day.
    """
    closing_cash = "max_by(cash, seq)"
    return aggregate_by(
        ledger.filter("outcome != 'quarantined'"),
        ["holder", f"{utc_date('booked_at')} AS booking_date"],
        "count_if(outcome = 'accepted') AS accepted",
        "count_if(outcome = 'rejected') AS rejected",
        f"{wide(f'{closing_cash} + {_BOUGHT} - {_SOLD}')} AS opening_cash",
        f"{_BOUGHT} AS bought",
        f"{_SOLD} AS sold",
        f"{closing_cash} AS closing_cash",
        "max_by(account_value, seq) AS closing_value",
    )
