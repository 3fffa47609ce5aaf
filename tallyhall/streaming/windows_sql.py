"""DuckDB SQL for the final results of the window jobs."""

from tallyhall.plans.common_sql import (
    TRADES_WITH_STREAM_TIME,
    TRADES,
    period_start,
    ratio,
    build_query,
)

# Lower and upper bounds on each final-only window's totals, excluding and including late trades respectively.
CLOSED_WINDOW_BOUNDS = build_query(
    "trades AS (SELECT * FROM trade_outcomes WHERE accepted AND shares > 0)",
    TRADES_WITH_STREAM_TIME,
    """SELECT symbol, window_start, count(*) FILTER (due) AS least_trades, count(*) AS most_trades,
        coalesce(sum(shares) FILTER (due), 0)::BIGINT AS least_shares, sum(shares)::BIGINT AS most_shares,
        epoch_us((SELECT max(ts) FROM trades)) - epoch_us(window_end) - 10000000 AS closed_for_us
    FROM (SELECT *, coalesce(window_end + INTERVAL 10 SECOND > stream_time, true) AS due FROM clocked)
    GROUP BY symbol, window_start, window_end""",
)

CLOSED_WINDOWS_STREAM = f"""SELECT symbol, window_start, window_start + INTERVAL 5 SECOND AS window_end,
    least_trades AS trades, least_shares AS share_volume
FROM ({CLOSED_WINDOW_BOUNDS}) WHERE closed_for_us >= 0 AND least_trades > 0"""

SLIDING_VOLUME_STREAM = build_query(
    TRADES,
    f"""SELECT symbol, {period_start("ts", 15)} - to_seconds(back) AS window_start, count(*) AS trades,
        coalesce(sum(shares) FILTER (side = 'BUY'), 0)::BIGINT AS bought_shares,
        coalesce(sum(shares) FILTER (side != 'BUY'), 0)::BIGINT AS sold_shares,
        {ratio("bought_shares - sold_shares", "sum(shares)")} AS imbalance,
        {ratio("sum(transaction_value)", "sum(shares)")} AS avg_price
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM trades) GROUP BY symbol, window_start""",
)

HOLDER_SESSIONS_STREAM = build_query(
    """gaps AS (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY holder ORDER BY ts, seq) AS gap
        FROM trade_outcomes)""",
    """SELECT holder, min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (s.accepted) AS accepted,
        count(*) FILTER (NOT s.accepted) AS rejected,
        coalesce(sum(transaction_value) FILTER (s.accepted), 0) AS traded_value
    FROM (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY holder ORDER BY ts, seq) AS session
        FROM gaps) s
    GROUP BY holder, session""",
)
