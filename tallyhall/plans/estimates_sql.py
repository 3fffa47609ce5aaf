"""DuckDB reference queries for the exact values that the approximate jobs estimate."""

from tallyhall.plans.common_sql import REQUESTS, TRADES, build_query, utc_date

EXACT_ACTIVE_HOLDERS = build_query(
    TRADES,
    f"""SELECT symbol, trade_date, count(*) AS trades, count(DISTINCT holder) AS holders
    FROM (SELECT *, {utc_date("ts")} AS trade_date FROM trades) GROUP BY CUBE (symbol, trade_date)""",
)

TRADE_VALUES = build_query(
    TRADES, "SELECT symbol, side = 'BUY' AS is_buy, transaction_value FROM trades"
)

EXACT_REQUEST_COUNTS = build_query(
    REQUESTS,
    """SELECT 'holder' AS kind, holder AS item, count(*) AS requests FROM requests GROUP BY holder
    UNION ALL SELECT 'symbol', symbol, count(*) FROM requests GROUP BY symbol""",
)
