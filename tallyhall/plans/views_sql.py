"""DuckDB SQL equivalents of the batch view jobs."""

from tallyhall.plans.common_sql import (
    TRADES_WITH_STREAM_TIME,
    RATIOS,
    TRADES,
    ratio,
    build_query,
)

OUTCOME_LOG_ROUND_TRIP = """
    SELECT seq, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END AS log_name, holder AS record_key, ts, holder,
        symbol, company_name, instrument_type, side, shares::BIGINT AS shares, price, transaction_value, message
    FROM trade_outcomes"""

HOLDER_REQUEST_COUNTS = """
    SELECT holder, count(*) FILTER (accepted) AS valid, count(*) FILTER (NOT accepted) AS invalid,
        count(*) FILTER (NOT accepted AND side = 'BUY') AS rejected_buys,
        count(*) FILTER (NOT accepted AND side != 'BUY') AS rejected_sells, valid / count(*) AS ratio
    FROM trade_outcomes GROUP BY holder"""

HOLDER_COUNTS_RUNNING = build_query(RATIOS, "SELECT * FROM counted")

HOLDER_RATIO_FEED = build_query(
    RATIOS,
    """SELECT * FROM ratios
    WHERE holder = (SELECT holder FROM trade_outcomes GROUP BY holder ORDER BY count(*) DESC, holder LIMIT 1)""",
)

TOTALS_RUNNING = """
    SELECT seq, CASE WHEN accepted THEN 'validCount' ELSE 'invalidCount' END AS label,
        row_number() OVER (PARTITION BY accepted ORDER BY seq) AS total
    FROM trade_outcomes"""

REJECTION_RECOVERY = build_query(
    "sided AS (SELECT *, side = 'BUY' AS is_buy FROM trade_outcomes)",
    """SELECT r.seq, r.holder, r.symbol, r.is_buy, r.shares::BIGINT AS shares, t.seq AS recovered_seq,
        t.shares::BIGINT AS recovered_shares, epoch_us(t.ts) - epoch_us(r.ts) AS wait_us
    FROM (SELECT * FROM sided WHERE NOT accepted) r ASOF LEFT JOIN (SELECT * FROM sided WHERE accepted) t
        ON t.holder = r.holder AND t.symbol = r.symbol AND t.is_buy = r.is_buy AND r.seq < t.seq""",
)

SYMBOL_VOLUME_RUNNING = build_query(
    TRADES,
    f"""SELECT seq, symbol, sum(shares) OVER w::BIGINT AS share_volume, sum(transaction_value) OVER w AS traded_value,
        {ratio("traded_value", "share_volume")} AS avg_price,
        count(*) FILTER (side = 'BUY') OVER w AS purchases, count(*) FILTER (side != 'BUY') OVER w AS sales
    FROM trades WINDOW w AS (PARTITION BY symbol ORDER BY seq)""",
)

WINDOW_VOLUME_RUNNING = build_query(
    TRADES,
    TRADES_WITH_STREAM_TIME,
    f"""SELECT seq, symbol, window_start, sum(shares) OVER w::BIGINT AS share_volume,
        {ratio("sum(transaction_value) OVER w", "share_volume")} AS avg_price
    FROM on_time WINDOW w AS (PARTITION BY symbol, window_start ORDER BY seq)""",
)

LATE_TRADES = build_query(
    TRADES,
    TRADES_WITH_STREAM_TIME,
    """SELECT seq, symbol, ts, shares::BIGINT AS shares, window_end, stream_time,
        epoch_us(stream_time) - epoch_us(window_end) AS late_us
    FROM clocked WHERE window_end <= stream_time""",
)

GRACE_PERIOD_LOSS = build_query(
    TRADES,
    TRADES_WITH_STREAM_TIME,
    "graces AS (SELECT unnest([0, 1, 5, 30, 300, 3600])::BIGINT AS grace_seconds)",
    f"""SELECT grace_seconds, count(seq) AS lost_trades, coalesce(sum(shares), 0)::BIGINT AS lost_shares,
        coalesce(sum(transaction_value), 0) AS lost_value,
        {ratio("count(seq)", "(SELECT count(*) FROM trades)")} AS lost_fraction
    FROM graces LEFT JOIN clocked ON window_end + to_seconds(grace_seconds) <= stream_time GROUP BY grace_seconds""",
)

WINDOW_VOLUME_BACKFILL = build_query(
    TRADES,
    TRADES_WITH_STREAM_TIME,
    f"""SELECT symbol, window_start, window_end, count(*) AS trades, sum(shares)::BIGINT AS share_volume,
        sum(transaction_value) AS traded_value, {ratio("traded_value", "share_volume")} AS avg_price
    FROM clocked GROUP BY symbol, window_start, window_end""",
)
