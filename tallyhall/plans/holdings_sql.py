"""DuckDB SQL reference queries for the holdings jobs."""

from tallyhall.plans.common_sql import (
    ACCOUNTS,
    DEPOSITS,
    HOLDINGS_VALUE,
    QUOTES,
    SNAPSHOTS,
    TRADES,
    period_start,
    ratio,
    build_query,
    utc_date,
)

_HELD = """held AS (
    SELECT holder, p.symbol, sum(p.shares) AS shares, sum(p.position_value) AS position_value, sum(p.gain) AS gain
    FROM (SELECT holder, unnest(positions) AS p FROM accounts)
    WHERE p.symbol IS NOT NULL AND p.shares > 0 GROUP BY holder, p.symbol)"""

ACCOUNT_STORE_MERGE = build_query(
    ACCOUNTS,
    DEPOSITS,
    """SELECT holder, 'snapshot' AS origin, seq, cash, account_value, account_gain, len(positions) AS position_count
    FROM accounts
    UNION ALL
    SELECT holder, 'opening', -1, deposit, deposit, 0, 0 FROM deposits ANTI JOIN accounts USING (holder)""",
)

ACCOUNT_LOOKUP_BY_KEY = build_query(
    DEPOSITS,
    SNAPSHOTS,
    """stored_at AS (
        SELECT DISTINCT holder, ts, max(seq) OVER (PARTITION BY holder ORDER BY ts) AS stored_seq FROM snapshots)""",
    """asked AS (
        SELECT o.seq, o.holder, o.symbol, stored_seq
        FROM trade_outcomes o ASOF LEFT JOIN stored_at s ON o.holder = s.holder AND o.ts > s.ts)""",
    """SELECT a.seq, a.holder, a.symbol, coalesce(s.seq, CASE WHEN deposit IS NOT NULL THEN -1 END) AS account_seq,
        coalesce(cash, deposit) AS cash, coalesce(account_value, deposit) AS account_value,
        CASE WHEN account_seq IS NOT NULL THEN coalesce(len(positions), 0) END AS position_count,
        CASE WHEN account_seq IS NOT NULL
            THEN coalesce(list_sum([p.shares FOR p IN positions IF p.symbol = a.symbol]), 0)::BIGINT
        END AS position_shares
    FROM asked a LEFT JOIN snapshots s ON s.seq = stored_seq LEFT JOIN deposits d ON d.holder = a.holder""",
)

PORTFOLIO_VALUE_AT_RISK = build_query(
    ACCOUNTS,
    QUOTES,
    f"""closes AS (
        SELECT symbol, {period_start("ts", 3600)} AS hour, last(price ORDER BY ts, seq) AS close FROM quotes
        WHERE price > 0 GROUP BY ALL)""",
    """moves AS (
        SELECT symbol, hour, close::DOUBLE / lag(close::DOUBLE) OVER (PARTITION BY symbol ORDER BY hour) - 1 AS move
        FROM closes)""",
    "scenarios AS (SELECT DISTINCT hour FROM closes WHERE hour > (SELECT min(hour) FROM closes))",
    "owners AS (SELECT holder FROM accounts UNION ALL SELECT NULL)",
    """held AS (
        SELECT unnest([holder, NULL]) AS holder, p.symbol, p.shares * last_close::DECIMAL(38,4) AS worth
        FROM (SELECT holder, unnest(positions) AS p FROM accounts)
        LEFT JOIN (SELECT symbol, arg_max(close, hour) AS last_close FROM closes GROUP BY symbol) c
            ON c.symbol = p.symbol)""",
    """losses AS (
        SELECT o.holder, coalesce(sum(-worth::DOUBLE * move), 0) AS loss
        FROM owners o CROSS JOIN scenarios s LEFT JOIN held h ON h.holder IS NOT DISTINCT FROM o.holder
        LEFT JOIN moves m ON m.symbol = h.symbol AND m.hour = s.hour GROUP BY o.holder, s.hour)""",
    """tails AS (
        SELECT * FROM losses
        QUALIFY row_number() OVER (PARTITION BY holder ORDER BY loss DESC)
            <= (SELECT ceil(count(*) / 20) FROM scenarios))""",
    """SELECT o.holder, coalesce(exposure, 0) AS exposure, coalesce(unquoted, 0) AS unquoted_positions,
        value_at_risk, expected_shortfall
    FROM owners o
    LEFT JOIN (SELECT holder, sum(worth) AS exposure, count(*) - count(worth) AS unquoted FROM held GROUP BY holder) h
        ON h.holder IS NOT DISTINCT FROM o.holder
    LEFT JOIN (SELECT holder, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall FROM tails GROUP BY holder) t
        ON t.holder IS NOT DISTINCT FROM o.holder""",
)

ACCOUNT_POSITIONS = build_query(
    ACCOUNTS,
    f"""SELECT holder, position_no, p.symbol, p.company_name, p.instrument_type, p.price, p.shares::BIGINT AS shares,
        p.cost_basis, p.gain, p.position_value, {ratio("p.position_value", "holdings_value")} AS weight
    FROM (SELECT holder, unnest(positions) AS p, generate_subscripts(positions, 1) AS position_no,
        {HOLDINGS_VALUE} AS holdings_value FROM accounts)""",
)

MARK_TO_MARKET = build_query(
    ACCOUNTS,
    QUOTES,
    """market AS (
        SELECT symbol, arg_max(price, seq)::DECIMAL(38,4) AS price FROM quotes WHERE price > 0 GROUP BY symbol)""",
    """worth AS (
        SELECT holder, sum(coalesce(p.shares * price, p.position_value, 0)) AS worth,
            count(*) FILTER (p.shares IS NULL OR price IS NULL) AS unquoted
        FROM (SELECT holder, unnest(positions) AS p FROM accounts) LEFT JOIN market ON market.symbol = p.symbol
        GROUP BY holder)""",
    """SELECT holder, cash, account_value AS book_value, cash + coalesce(worth, 0) AS market_value,
        market_value - book_value AS revaluation, coalesce(unquoted, 0) AS unquoted_positions
    FROM accounts LEFT JOIN worth USING (holder)""",
)

SYMBOL_EXPOSURE = build_query(
    ACCOUNTS,
    _HELD,
    """SELECT symbol, count(*) AS holders, sum(shares)::BIGINT AS shares,
        coalesce(sum(position_value), 0) AS position_value, coalesce(sum(gain), 0) AS unrealized_gain,
        first(holder ORDER BY shares DESC, holder) AS top_holder, max(shares) / sum(shares) AS top_share
    FROM held GROUP BY symbol""",
)

ACCOUNT_DRAWDOWN = build_query(
    SNAPSHOTS,
    "peaked AS (SELECT *, max(account_value) OVER (PARTITION BY holder ORDER BY seq) AS peak_value FROM snapshots)",
    f"""SELECT holder, count(*) OVER (PARTITION BY holder) AS snapshots,
        peak_value::DECIMAL(38,4) - account_value AS max_drawdown, seq AS trough_seq, peak_value,
        CASE WHEN peak_value > 0 THEN {ratio("max_drawdown", "peak_value")} END AS drawdown_fraction
    FROM peaked QUALIFY row_number() OVER (PARTITION BY holder ORDER BY max_drawdown DESC, seq) = 1""",
)

GAIN_LEADERBOARD = build_query(
    ACCOUNTS,
    f"""SELECT holder, account_gain, account_value, rank() OVER (ORDER BY account_gain DESC) AS place,
        cume_dist() OVER (ORDER BY account_gain) AS percentile,
        CASE WHEN account_value > account_gain
            THEN {ratio("account_gain", "account_value::DECIMAL(38,4) - account_gain")} END AS gain_rate
    FROM accounts""",
)

DAILY_ASSETS_IN_CUSTODY = build_query(
    SNAPSHOTS,
    DEPOSITS,
    f"""states AS (
        SELECT holder, seq, {utc_date("ts")} AS day, cash, account_value, account_gain FROM snapshots
        UNION ALL SELECT holder, NULL, DATE '0001-01-01', deposit, deposit, 0 FROM deposits)""",
    """standing AS (
        SELECT *, bool_or(day = as_of_date) OVER (PARTITION BY as_of_date, holder) AS active
        FROM (SELECT DISTINCT day AS as_of_date FROM states WHERE seq IS NOT NULL) JOIN states ON day <= as_of_date
        QUALIFY row_number() OVER (PARTITION BY as_of_date, holder ORDER BY seq DESC NULLS LAST) = 1)""",
    """SELECT as_of_date, count(*) AS accounts, count(*) FILTER (active) AS active_accounts, sum(cash) AS cash,
        sum(account_value) AS account_value, sum(account_gain) AS account_gain
    FROM standing GROUP BY as_of_date""",
)

CO_HELD_SYMBOL_PAIRS = build_query(
    ACCOUNTS,
    _HELD,
    "sized AS (SELECT holder, symbol, count(*) OVER (PARTITION BY symbol) AS holders FROM held)",
    """SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS holders_both, a.holders AS holders_a,
        b.holders AS holders_b, count(*) * (SELECT count(DISTINCT holder) FROM held) / (a.holders * b.holders) AS lift
    FROM sized a JOIN sized b ON a.holder = b.holder AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol, a.holders, b.holders HAVING count(*) >= 2""",
)

SIMILAR_PORTFOLIOS = build_query(
    ACCOUNTS,
    _HELD,
    "sized AS (SELECT holder, symbol, count(*) OVER (PARTITION BY holder) AS size FROM held QUALIFY size >= 4)",
    """SELECT a.holder AS holder_a, b.holder AS holder_b, count(*) AS common_symbols,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.symbol = b.symbol AND a.holder < b.holder
    GROUP BY a.holder, b.holder, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))""",
)

FIFO_LOT_MATCHES = build_query(
    TRADES,
    """lots AS (
        SELECT *, sum(shares) OVER (PARTITION BY holder, symbol, side = 'BUY' ORDER BY seq) AS stop,
            stop - shares AS start
        FROM trades WHERE shares > 0)""",
    """SELECT s.seq AS sell_seq, b.seq AS buy_seq, holder, symbol,
        (least(s.stop, b.stop) - greatest(s.start, b.start))::BIGINT AS matched_shares,
        matched_shares * (s.price::DECIMAL(38,4) - b.price) AS gain, epoch_us(s.ts) - epoch_us(b.ts) AS held_us
    FROM lots s JOIN lots b USING (holder, symbol)
    WHERE s.side != 'BUY' AND b.side = 'BUY' AND s.start < b.stop AND b.start < s.stop""",
)

# Solve for the daily growth factor by bisection in log space.
MONEY_WEIGHTED_RETURN = build_query(
    TRADES,
    f"""buys AS MATERIALIZED (
        SELECT holder, transaction_value,
            shares * arg_max(price, seq) OVER (PARTITION BY symbol)::DECIMAL(38,4) AS worth,
            (epoch_us({utc_date("max(ts) OVER ()")} + INTERVAL 1 DAY) - epoch_us(ts)) / 86400e6 AS days
        FROM trades WHERE shares > 0 AND price > 0 AND transaction_value > 0 QUALIFY side = 'BUY')""",
    """sums AS (
        SELECT holder, count(*) AS buys, sum(transaction_value) AS invested, sum(worth) AS final_worth
        FROM buys GROUP BY holder)""",
    """search AS (
        SELECT holder, final_worth::DOUBLE AS target, 0::DOUBLE AS rate, 4::DOUBLE AS stride FROM sums
        UNION ALL
        SELECT holder, target,
            rate + stride * CASE WHEN sum(transaction_value * exp(least(rate * days, 600))) < target THEN 1 ELSE -1 END,
            stride / 2
        FROM search JOIN buys USING (holder) WHERE stride > 1e-13 GROUP BY holder, target, rate, stride)""",
    """SELECT sums.*, CASE WHEN exp(rate) BETWEEN 0.001 AND 1000 THEN exp(rate) END AS daily_growth
    FROM sums JOIN search USING (holder) WHERE stride <= 1e-13""",
)
