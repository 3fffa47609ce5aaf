"""Reports built from the account snapshot log. Values are not validated here; see ``audits``."""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import (
    MONEY,
    money_sum,
    money_units,
    safe_divide,
    aggregate_by,
    union_by_name,
    wide,
)
from tallyhall.functions.times import utc_date
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.relational.latest import latest_per_key
from tallyhall.relational.timeline import Timeline, running_max, total
from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.tables import SNAPSHOT_POSITION
from tallyhall.workspace import materialize

# Total value of the ``positions`` column, treating null position values as zero.
HOLDINGS_VALUE = f"aggregate(positions.position_value, {wide('0')}, (so_far, amount) -> {wide('so_far + coalesce(amount, 0)')})"

_BALANCES = ("cash", "account_value", "account_gain")

# Any snapshot supersedes the initial account, and a higher seq supersedes a lower one, regardless of batch order.
REPORTED_ACCOUNTS = Table(
    "reported_accounts",
    f"holder string, origin string, seq bigint, cash {MONEY}, account_value {MONEY}, account_gain {MONEY}, "
    f"positions array<{SNAPSHOT_POSITION}>",
    keys=("holder",),
    version="struct(origin = 'snapshot', seq)",
    looked_up_by="holder",
)


def get_latest_snapshots(snapshots: DataFrame, *exprs: str) -> DataFrame:
    """Select ``holder``, ``seq`` and ``exprs`` from each holder's highest-seq snapshot."""
    return latest_per_key(
        snapshots.selectExpr("holder", "seq", *exprs), ["holder"], "seq"
    )


def build_initial_accounts(deposits: DataFrame) -> DataFrame:
    """Return an initial, cash-only account store row for each deposit."""
    return deposits.selectExpr(
        "holder",
        "'opening' AS origin",
        "-1L AS seq",
        "deposit AS cash",
        "deposit AS account_value",
        "0 AS account_gain",
        f"CAST(array() AS array<{SNAPSHOT_POSITION}>) AS positions",
    )


def reported_accounts(snapshots: DataFrame) -> DataFrame:
    """Return each holder's highest-seq snapshot as an account store row."""
    return get_latest_snapshots(
        snapshots, "'snapshot' AS origin", *_BALANCES, "positions"
    )


def initialize_account_store(store: Journal, deposits: DataFrame) -> None:
    """Initialize the store of reported accounts with a cash-only account per deposit."""
    store.commit({REPORTED_ACCOUNTS: build_initial_accounts(deposits)})


def upsert_snapshots(store: Journal, snapshots: DataFrame) -> None:
    """Upsert a batch of snapshots into the store of reported accounts."""
    store.commit({REPORTED_ACCOUNTS: reported_accounts(snapshots)})


def positions(snapshots: DataFrame) -> DataFrame:
    """Return one row per position in each holder's latest snapshot, with its portfolio weight."""
    accounts = get_latest_snapshots(snapshots, "positions").selectExpr(
        "*", f"{HOLDINGS_VALUE} AS holdings_value"
    )
    return accounts.selectExpr(
        "holder", "holdings_value", "posexplode(positions) AS (place, held)"
    ).selectExpr(
        "holder",
        "place + 1L AS position_no",
        "held.symbol",
        "held.company_name",
        "held.instrument_type",
        "held.price",
        "bigint(held.shares) AS shares",
        "held.cost_basis",
        "held.gain",
        "held.position_value",
        f"{safe_divide('held.position_value', 'holdings_value')} AS weight",
    )


def revalued(snapshots: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Revalue each holder's latest snapshot at ``market_prices``; unquoted positions keep their book value."""
    accounts = get_latest_snapshots(
        snapshots,
        "cash",
        "account_value AS book_value",
        "positions.symbol AS symbol",
        "positions.shares AS shares",
        "positions.position_value AS position_value",
    )
    position_rows = accounts.selectExpr(
        "holder",
        "cash",
        "book_value",
        "size(symbol) AS listed",
        "inline_outer(arrays_zip(symbol, shares, position_value))",
    )
    valuations = aggregate_by(
        position_rows.join(prepare_lookup_table(market_prices), "symbol", "left"),
        ["holder", "cash", "book_value"],
        f"cash + {money_sum('coalesce(shares * price, position_value)')} AS market_value",
        "max(listed) - count(shares * price) AS unquoted_positions",
    )
    return valuations.selectExpr(
        "holder",
        "cash",
        "book_value",
        "market_value",
        "market_value - book_value AS revaluation",
        "unquoted_positions",
    )


def exposure(snapshots: DataFrame) -> DataFrame:
    """Return total holdings per symbol and the fraction owned by its largest holder."""
    fields = ("symbol", "shares", "position_value", "gain")
    accounts = get_latest_snapshots(
        snapshots, *(f"positions.{name} AS {name}" for name in fields)
    )
    position_rows = accounts.selectExpr(
        "holder", f"inline(arrays_zip({', '.join(fields)}))"
    )
    holdings = aggregate_by(
        position_rows.filter("symbol IS NOT NULL AND shares > 0"),
        ["holder", "symbol"],
        *(f"sum({name}) AS {name}" for name in fields[1:]),
    )
    return aggregate_by(
        holdings,
        ["symbol"],
        "count(*) AS holders",
        "sum(shares) AS shares",
        f"{money_sum('position_value')} AS position_value",
        f"{money_sum('gain')} AS unrealized_gain",
        "min_by(holder, struct(-shares, holder)) AS top_holder",
        f"{safe_divide('max(shares)', 'sum(shares)')} AS top_share",
    )


def drawdowns(snapshots: DataFrame) -> DataFrame:
    """Return each account's maximum drawdown, its largest peak-to-trough decline in value."""
    account_values = snapshots.select("holder", "seq", "account_value").distinct()
    troughs = aggregate_by(
        Timeline.of(snapshots, ["holder"]).running(
            account_values, peak_value=running_max("account_value")
        ),
        ["holder"],
        "count(*) AS snapshots",
        "min(struct(account_value - peak_value AS change, seq, peak_value)) AS trough",
    )
    return troughs.selectExpr(
        "holder",
        "snapshots",
        f"{wide('-trough.change')} AS max_drawdown",
        "trough.seq AS trough_seq",
        "trough.peak_value",
        f"{safe_divide('-trough.change', 'greatest(trough.peak_value, 0)')} AS drawdown_fraction",
    )


def leaderboard(snapshots: DataFrame) -> DataFrame:
    """Return each trading account's rank and percentile by gain; ties share a rank.

    Ranks come from a running count over the distinct gains, so no single task processes all holders.
    """
    accounts = materialize(
        get_latest_snapshots(snapshots, "account_gain", "account_value")
    )
    num_holders = accounts.count()
    gain_counts = aggregate_by(accounts, ["account_gain"], "count(*) AS tied")
    timeline = Timeline.of(accounts, [], [money_units("account_gain")])
    cumulative_counts = timeline.running(
        gain_counts, backward=True, reached=total("tied")
    )
    rank_offsets = prepare_lookup_table(
        cumulative_counts.selectExpr("account_gain", "reached - tied AS ahead")
    )
    return accounts.join(rank_offsets, "account_gain").selectExpr(
        "holder",
        "account_gain",
        "account_value",
        "ahead + 1 AS place",
        f"{safe_divide(f'{num_holders}L - ahead', f'{num_holders}L')} AS percentile",
        f"{safe_divide('account_gain', 'greatest(account_value - account_gain, 0)')} AS gain_rate",
    )


def daily_custody(snapshots: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return end-of-day totals across all accounts for each date with a snapshot.

    Totals are cumulative sums of each account's deltas on its active days, so inactive accounts
    need not be forward-filled to every date. The windows here hold one row per date.
    """
    daily_balances = aggregate_by(
        snapshots,
        ["holder", f"{utc_date('ts')} AS as_of_date"],
        "max(seq) AS seq",
        *(f"max_by({name}, seq) AS {name}" for name in _BALANCES),
    )
    initial_balances = deposits.selectExpr(
        "holder", "deposit AS cash", "deposit AS account_value", "0 AS account_gain"
    )
    window_prefix = "PARTITION BY holder ORDER BY as_of_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND"
    latest_expr = f"max(struct(seq, {', '.join(_BALANCES)}))"
    transitions = union_by_name(daily_balances, initial_balances).selectExpr(
        "as_of_date",
        f"{latest_expr} OVER ({window_prefix} CURRENT ROW) AS after",
        f"{latest_expr} OVER ({window_prefix} 1 PRECEDING) AS before",
    )
    daily_deltas = aggregate_by(
        transitions,
        ["as_of_date"],
        "count_if(before IS NULL) AS accounts",
        "count(*) AS active_accounts",
        *(
            f"sum(after.{name} - coalesce(before.{name}, 0)) AS {name}"
            for name in _BALANCES
        ),
    )
    cumulative_window = (
        "OVER (ORDER BY as_of_date NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    )
    return daily_deltas.selectExpr(
        "as_of_date",
        f"sum(accounts) {cumulative_window} AS accounts",
        "active_accounts",
        *(
            f"{wide(f'sum({name}) {cumulative_window}')} AS {name}"
            for name in _BALANCES
        ),
    ).filter("as_of_date IS NOT NULL")
