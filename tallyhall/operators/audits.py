"""Consistency and reconciliation checks for the brokerage's outputs.

Each check returns a row with both compared values and the result, so one failure cannot mask another.
"""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import (
    IS_BUY,
    prevent_filter_pushdown,
    money_sum,
    aggregate_by,
    union_by_name,
    wide,
)
from tallyhall.functions.json_fields import (
    balance_at,
    members_at,
    number_at,
    string_at,
    bigint_at,
    with_parsed_json,
)
from tallyhall.operators.accounts import HOLDINGS_VALUE, get_latest_snapshots
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.relational.latest import latest_per_key
from tallyhall.relational.timeline import Timeline, total

# Amounts are compared with a relative tolerance of 1 / TOLERANCE_PARTS.
TOLERANCE_PARTS = 1000

COUNTER_PATTERN = r"^[+-]?[0-9]{1,18}\z"


def within_tolerance(actual: str, expected: str) -> str:
    """Build a SQL predicate testing that ``actual`` is within tolerance of ``expected``, using exact arithmetic."""
    return f"(abs({actual} - ({expected})) * {TOLERANCE_PARTS} <= abs({expected}))"


BALANCE_OK = within_tolerance("account_value", "cash + holdings_value")
DEPOSIT_OK = within_tolerance("deposit", "account_value - account_gain")


def _flag_usable_lines(lines: DataFrame, usable_expr: str) -> DataFrame:
    """Add the ``usable`` flag and keep the raw text only for unusable lines."""
    parsed_columns = [
        name
        for name in lines.columns
        if name not in ("line_id", "run_id", "dump_kind", "line_text")
    ]
    flagged = prevent_filter_pushdown(lines, *parsed_columns).selectExpr(
        "*", f"{usable_expr} AS usable"
    )
    return flagged.selectExpr(
        "* EXCEPT (line_text)", "IF(usable, NULL, line_text) AS line_text"
    )


def parse_account_lines(dumps: DataFrame) -> DataFrame:
    """Parse account dump lines into balances and a ``usable`` flag."""
    merge_expr = wide(
        f"so_far + coalesce({balance_at('member', '$.positionValue')}, 0)"
    )
    fields = with_parsed_json(
        dumps.filter("dump_kind = 'accounts'"), "line_text"
    ).selectExpr(
        *dumps.columns,
        f"{string_at('doc', '$.holder')} AS holder",
        f"{balance_at('doc', '$.cash')} AS cash",
        f"aggregate({members_at('doc', '$.positions')}, {wide('0')}, (so_far, member) -> {merge_expr})"
        " AS holdings_value",
        f"{balance_at('doc', '$.accountValue')} AS account_value",
        f"{balance_at('doc', '$.accountGain')} AS account_gain",
    )
    required_columns = (
        "holder",
        "cash",
        "holdings_value",
        "account_value",
        "account_gain",
    )
    return _flag_usable_lines(
        fields, " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    )


def parse_count_lines(dumps: DataFrame) -> DataFrame:
    """Parse volume and counter dump lines into metrics and a ``usable`` flag."""
    lines = dumps.filter("dump_kind IN ('volume', 'counter')")
    is_counter = f"dump_kind = 'counter' AND line_text RLIKE r'{COUNTER_PATTERN}'"
    parsed = with_parsed_json(
        lines.selectExpr("*", "IF(dump_kind = 'volume', line_text, NULL) AS json"),
        "json",
    )
    fields = parsed.selectExpr(
        *dumps.columns,
        f"{string_at('doc', '$.stock')} AS symbol",
        f"{bigint_at('doc', '$.shareVolume')} AS share_volume",
        f"{number_at('doc', '$.value', 'double')} AS traded_value",
        f"{number_at('doc', '$.avgPrice', 'double')} AS avg_price",
        f"{bigint_at('doc', '$.purchases')} AS purchases",
        f"{bigint_at('doc', '$.sales')} AS sales",
        f"IF({is_counter}, try_cast(line_text AS bigint), NULL) AS counter",
    )
    usable_expr = "(counter IS NOT NULL OR symbol IS NOT NULL AND purchases IS NOT NULL AND sales IS NOT NULL)"
    return _flag_usable_lines(fields, usable_expr)


def filter_unusable_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed dump lines that no check can use."""
    return lines.filter("NOT usable").select(
        "run_id", "line_id", "dump_kind", "line_text"
    )


def account_checks(account_lines: DataFrame) -> DataFrame:
    """Run the balance and deposit checks on the last usable line per run and holder.

    Dumps do not include deposits, so the account value on the holder's first line is used as a proxy.
    """
    balance_columns = ("cash", "holdings_value", "account_value", "account_gain")
    usable_lines = account_lines.filter("usable").select(
        "run_id", "holder", "line_id", *balance_columns
    )
    latest = latest_per_key(
        usable_lines,
        ["run_id", "holder"],
        "line_id",
        "min_by(account_value, line_id) AS deposit",
    )
    return latest.selectExpr(
        "run_id",
        "holder",
        "deposit",
        *balance_columns,
        f"{BALANCE_OK} AS balance_ok",
        f"{DEPOSIT_OK} AS deposit_ok",
    )


def get_latest_volume_lines(count_lines: DataFrame) -> DataFrame:
    """Return the last usable volume line per run and symbol, with the number of ``updates``."""
    metrics = ("share_volume", "traded_value", "avg_price", "purchases", "sales")
    usable_lines = count_lines.filter("usable AND dump_kind = 'volume'").select(
        "run_id", "symbol", "line_id", *metrics
    )
    return latest_per_key(
        usable_lines, ["run_id", "symbol"], "line_id", "count(*) AS updates"
    )


def trade_count_checks(count_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Check that the last counter of each run in ``runs`` equals the trade count in its volume view.

    Missing dumps default to 0 and would match, so ``complete`` indicates whether the run had both.
    A count that overflows bigint fails only its own run.
    """
    latest_counts = aggregate_by(
        count_lines.filter("usable"),
        ["run_id", "dump_kind", "symbol"],
        "max_by(coalesce(counter, CAST(purchases AS decimal(20)) + sales), line_id) AS trades",
    )
    run_totals = aggregate_by(
        union_by_name(latest_counts, runs),
        ["run_id"],
        "bigint(max(trades) FILTER (WHERE dump_kind = 'counter')) AS counter",
        "count_if(dump_kind = 'volume') AS symbols",
        "coalesce(sum(trades) FILTER (WHERE dump_kind = 'volume'), 0) AS volume_total",
    )
    return run_totals.selectExpr(
        "run_id",
        "coalesce(counter, 0) AS counter_total",
        "symbols",
        "try_cast(volume_total AS bigint) AS volume_total",
        "coalesce(counter, 0) = volume_total AS ok",
        "counter IS NOT NULL AND symbols > 0 AS complete",
    )


def snapshot_checks(snapshots: DataFrame) -> DataFrame:
    """Run the balance and deposit checks on every snapshot and aggregate the results per holder."""
    deposits = prepare_lookup_table(
        aggregate_by(snapshots, ["holder"], "min_by(account_value, seq) AS deposit")
    )
    joined = snapshots.selectExpr("*", f"{HOLDINGS_VALUE} AS holdings_value").join(
        deposits, "holder"
    )
    checks = joined.selectExpr(
        "holder",
        "deposit",
        "seq",
        f"{BALANCE_OK} AS balance_ok",
        f"{DEPOSIT_OK} AS deposit_ok",
    )
    return aggregate_by(
        checks.distinct(),
        ["holder", "deposit"],
        "count(*) AS snapshots",
        "count_if(NOT balance_ok) AS balance_failures",
        "count_if(NOT deposit_ok) AS deposit_failures",
        "min(seq) FILTER (WHERE NOT (balance_ok AND deposit_ok)) AS first_failed_seq",
        "max_by(balance_ok AND deposit_ok, seq) AS latest_ok",
    )


def position_checks(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Reconcile each holder's net traded shares per symbol with the position in their latest snapshot."""
    share_deltas = trades.selectExpr(
        "holder", "symbol", f"IF({IS_BUY}, 1L, -1L) * shares AS traded"
    )
    accounts = get_latest_snapshots(
        snapshots, "positions.symbol AS symbol", "positions.shares AS held"
    )
    position_rows = accounts.selectExpr(
        "holder", "inline(arrays_zip(symbol, held))"
    ).filter("symbol IS NOT NULL")
    totals = aggregate_by(
        union_by_name(share_deltas, position_rows),
        ["holder", "symbol"],
        "coalesce(sum(traded), 0) AS traded_shares",
        "coalesce(sum(held), 0) AS snapshot_shares",
    )
    return totals.selectExpr(
        "*", "snapshot_shares - traded_shares AS difference"
    ).selectExpr("*", "difference = 0 AS ok")


def cash_checks(
    deposits: DataFrame, trades: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Reconcile each holder's expected cash (deposit - purchases + sales) with the latest reported cash."""
    cash_flows = aggregate_by(
        trades,
        ["holder"],
        f"{money_sum('transaction_value', IS_BUY)} AS bought",
        f"{money_sum('transaction_value', f'NOT {IS_BUY}')} AS sold",
    )
    reported_cash = aggregate_by(snapshots, ["holder"], "max_by(cash, seq) AS cash")
    joined = deposits.join(cash_flows, "holder", "full").join(
        reported_cash, "holder", "full"
    )
    return joined.selectExpr(
        "holder",
        "deposit",
        "coalesce(bought, 0) AS bought",
        "coalesce(sold, 0) AS sold",
        f"{wide('deposit - coalesce(bought, 0) + coalesce(sold, 0)')} AS expected_cash",
        "coalesce(cash, deposit) AS reported_cash",
    ).selectExpr("*", "coalesce(expected_cash = reported_cash, false) AS ok")


def verdict_checks(deposits: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Validate each verdict against the holder's cash and shares after prior trades, including wrongly accepted ones.

    The log records which requests were accepted, so unlike in settlement both balances are running sums.
    """
    requests = outcomes.select(
        "seq", "holder", "symbol", "accepted", "side", "shares", "transaction_value"
    )
    sign = f"int(accepted) * IF({IS_BUY}, 1, -1)"
    net_shares, net_spend = (
        total(f"{sign} * {expr}", before=True)
        for expr in ("bigint(shares)", "transaction_value")
    )
    running_totals = Timeline.of(requests, ["holder", "symbol"]).running(
        requests, held=net_shares
    )
    running_totals = Timeline.of(requests, ["holder"]).running(
        running_totals, spent=net_spend
    )
    balances = running_totals.join(
        prepare_lookup_table(deposits.select("holder", "deposit")), "holder", "left"
    ).selectExpr(
        "*",
        f"{wide('deposit - coalesce(spent, 0)')} AS cash_before",
        "coalesce(held, 0) AS shares_before",
    )
    finding_expr = f"""CASE WHEN deposit IS NULL THEN 'no_account'
        WHEN accepted = IF({IS_BUY}, cash_before > transaction_value, shares_before >= shares) THEN 'ok'
        WHEN NOT accepted THEN 'wrongly_rejected' WHEN {IS_BUY} THEN 'overdraft' ELSE 'oversold' END AS finding"""
    return balances.selectExpr(
        "seq",
        "holder",
        "symbol",
        "accepted",
        "cash_before",
        "shares_before",
        finding_expr,
    )
