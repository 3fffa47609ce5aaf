"""DuckDB SQL queries that compute the final output of the alert jobs."""

from tallyhall.plans.common_sql import TRADES, build_query

UNSETTLED_TRADES_STREAM = build_query(
    TRADES,
    """SELECT seq, ts, holder, symbol, transaction_value FROM trades t
    WHERE NOT EXISTS (
        SELECT 1 FROM account_snapshots s
        WHERE s.holder = t.holder AND s.ts BETWEEN t.ts AND t.ts + INTERVAL 5 SECOND)""",
)

REJECTION_STREAKS_STREAM = build_query(
    """counted AS (
        SELECT *, count(*) FILTER (accepted) OVER (PARTITION BY holder ORDER BY seq) AS so_far,
            count(*) FILTER (accepted) OVER (PARTITION BY holder) AS in_all
        FROM trade_outcomes)""",
    """SELECT min(seq) AS first_seq, holder, max(seq) AS last_seq, count(*) AS rejections,
        count(*) FILTER (side = 'BUY') AS rejected_buys, so_far < in_all AS ended
    FROM counted WHERE NOT accepted GROUP BY holder, so_far, in_all HAVING count(*) >= 3""",
)

PRICE_JUMP_ALERTS_STREAM = build_query(
    TRADES,
    """SELECT seq, symbol, holder, price, lag(seq) OVER w AS previous_seq, lag(price) OVER w AS previous_price,
        price::DOUBLE / previous_price::DOUBLE - 1 AS move
    FROM trades WHERE price > 0 WINDOW w AS (PARTITION BY symbol ORDER BY seq)
    QUALIFY abs(price::DECIMAL(38,4) - previous_price) > 0.05 * previous_price::DECIMAL(30,4)""",
)
