"""DuckDB SQL for the final results of the live views."""

from tallyhall.plans.common_sql import (
    ACCOUNTS,
    TRADES_WITH_STREAM_TIME,
    HOLDINGS_VALUE,
    RATIOS,
    TRADES,
    VOLUME_COLUMNS,
    ratio,
    build_query,
)

_AVG_PRICE = ratio("sum(transaction_value)", "sum(shares)")
_LABEL = "CASE WHEN accepted THEN 'validCount' ELSE 'invalidCount' END"

LATEST_ACCOUNTS_STREAM = build_query(
    ACCOUNTS,
    f"""SELECT holder, seq, ts, cash, account_value, account_gain, len(positions) AS position_count,
        {HOLDINGS_VALUE} AS holdings_value
    FROM accounts""",
)

SYMBOL_VOLUME_STREAM = build_query(
    TRADES, f"SELECT {VOLUME_COLUMNS} FROM trades GROUP BY symbol"
)

WINDOW_VOLUME_STREAM = build_query(
    TRADES,
    TRADES_WITH_STREAM_TIME,
    f"""SELECT symbol, window_start, window_end, count(*) AS trades, sum(shares)::BIGINT AS share_volume,
        {_AVG_PRICE} AS avg_price
    FROM on_time GROUP BY symbol, window_start, window_end""",
)

REQUEST_TOTALS_STREAM = f"""
    SELECT {_LABEL} AS label, count(*) AS total, printf('%016X', count(*)) AS encoded
    FROM trade_outcomes GROUP BY accepted"""

ACCEPTANCE_RATIO_STREAM = build_query(RATIOS, "SELECT * FROM ratios")

TRADE_VIEWS_STREAM = build_query(
    TRADES,
    TRADES_WITH_STREAM_TIME,
    ACCOUNTS,
    RATIOS,
    f"""SELECT 'accounts' AS view_name, holder AS record_key, NULL::TIMESTAMPTZ AS window_start, seq AS last_seq,
        len(positions) AS quantity, account_value::DOUBLE AS measure
    FROM accounts
    UNION ALL
    SELECT 'volume', symbol, NULL, max(seq), sum(shares)::BIGINT, {_AVG_PRICE} FROM trades GROUP BY symbol
    UNION ALL
    SELECT 'window', symbol, window_start, max(seq), sum(shares)::BIGINT, {_AVG_PRICE}
    FROM on_time GROUP BY symbol, window_start
    UNION ALL
    SELECT CASE WHEN accepted THEN 'accepted_total' ELSE 'rejected_total' END, {_LABEL}, NULL, max(seq), count(*), NULL
    FROM trade_outcomes GROUP BY accepted
    UNION ALL
    SELECT 'ratio', holder, NULL, max(seq), arg_max(invalid, seq), arg_max(ratio, seq) FROM ratios GROUP BY holder""",
)
