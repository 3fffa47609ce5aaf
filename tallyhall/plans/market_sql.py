"""DuckDB SQL reference queries for the market data jobs."""

from tallyhall.plans.common_sql import (
    CATALOG,
    QUOTES,
    SCREEN,
    TRADES,
    period_start,
    ratio,
    build_query,
    utc_date,
)

_UNITS = "(price::DECIMAL(38,4) * 10000)::BIGINT"

_RETURNS = f"""closes AS (
    SELECT symbol, {period_start("ts", 3600)} AS hour, last({_UNITS} ORDER BY ts, seq) AS close
    FROM trades WHERE price > 0 GROUP BY ALL),
changes AS (
    SELECT symbol, hour, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY hour)) AS change
    FROM closes QUALIFY change IS NOT NULL)"""

SYMBOL_MINUTE_BARS = build_query(
    TRADES,
    f"""SELECT symbol, {period_start("ts", 60)} AS minute_start,
        first(price ORDER BY ts, seq) FILTER (price IS NOT NULL) AS open_price, max(price) AS high_price,
        min(price) AS low_price, last(price ORDER BY ts, seq) FILTER (price IS NOT NULL) AS close_price,
        count(*) AS trades, sum(shares)::BIGINT AS share_volume,
        {ratio("sum(transaction_value)", "sum(shares)")} AS avg_price
    FROM trades GROUP BY symbol, minute_start""",
)

TOP_SYMBOLS_DAILY = build_query(
    TRADES,
    CATALOG,
    f"""daily AS (
        SELECT {utc_date("ts")} AS trade_date, symbol, sum(transaction_value) AS traded_value,
            sum(CASE WHEN side = 'BUY' THEN transaction_value ELSE -transaction_value END) AS net_bought,
            count(DISTINCT holder) AS holders
        FROM trades GROUP BY ALL)""",
    f"""SELECT trade_date,
        row_number() OVER (PARTITION BY trade_date ORDER BY traded_value DESC, symbol) AS place, symbol,
        company_name, traded_value, net_bought, holders,
        {ratio("traded_value", "sum(traded_value) OVER (PARTITION BY trade_date)")} AS day_share
    FROM daily LEFT JOIN catalog USING (symbol) QUALIFY place <= 10""",
)

VOLUME_ROLLUP = build_query(
    CATALOG,
    SCREEN,
    f"""labelled AS (
        SELECT {utc_date("ts")} AS trade_date, coalesce(catalog.instrument_type, 'unknown') AS instrument_type,
            symbol IN (SELECT symbol FROM screen) AS on_screen, accepted AS cleared, shares, transaction_value, holder
        FROM trade_outcomes LEFT JOIN catalog USING (symbol))""",
    """SELECT trade_date, instrument_type, on_screen, count(*) FILTER (cleared) AS accepted,
        count(*) FILTER (NOT cleared) AS rejected, coalesce(sum(shares) FILTER (cleared), 0)::BIGINT AS share_volume,
        coalesce(sum(transaction_value) FILTER (cleared), 0) AS traded_value, count(DISTINCT holder) AS holders
    FROM labelled GROUP BY CUBE (trade_date, instrument_type, on_screen) HAVING count(*) > 0""",
)

TRAILING_AVERAGE_PRICE = build_query(
    TRADES,
    f"""SELECT seq, symbol, ts, count(*) OVER w AS trades, sum(shares) OVER w::BIGINT AS share_volume,
        {ratio("sum(transaction_value) OVER w", "share_volume")} AS avg_price
    FROM trades WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)""",
)

TRADE_QUOTE_SLIPPAGE = build_query(
    TRADES,
    QUOTES,
    "usable AS (SELECT * FROM quotes WHERE price > 0 QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts))",
    """SELECT t.seq, t.symbol, t.price, q.seq AS quote_seq, q.price AS quote_price,
        epoch_us(t.ts) - epoch_us(q.ts) AS quote_age_us,
        (t.price::DECIMAL(38,4) - q.price) * shares * CASE WHEN side = 'BUY' THEN 1 ELSE -1 END AS slippage
    FROM trades t ASOF LEFT JOIN usable q ON q.symbol = t.symbol AND t.ts >= q.ts""",
)

SYMBOL_VOLATILITY = build_query(
    TRADES,
    f"""moves AS (
        SELECT symbol, {utc_date("ts")} AS trade_date,
            ln({_UNITS} / lag({_UNITS}) OVER (PARTITION BY symbol, trade_date ORDER BY ts, seq)) AS move
        FROM trades WHERE price > 0)""",
    """SELECT symbol, trade_date, count(*) AS moves, sqrt(sum(move * move)) AS volatility,
        max(abs(move)) AS largest_move
    FROM moves WHERE move IS NOT NULL GROUP BY symbol, trade_date""",
)

SYMBOL_RETURN_CORRELATION = build_query(
    TRADES,
    _RETURNS,
    """SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_hours,
        CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END
            AS correlation
    FROM changes a JOIN changes b ON a.hour = b.hour AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol HAVING count(*) >= 5""",
)

SYMBOL_MARKET_BETA = build_query(
    TRADES,
    _RETURNS,
    """SELECT symbol, count(*) AS observations,
        CASE WHEN max(market) - min(market) > 1e-15 THEN regr_intercept(change, market) END AS alpha,
        CASE WHEN alpha IS NOT NULL THEN regr_slope(change, market) END AS beta,
        CASE WHEN alpha IS NOT NULL AND min(change) < max(change) THEN regr_r2(change, market) END AS r_squared
    FROM (SELECT *, avg(change) OVER (PARTITION BY hour) AS market FROM changes)
    GROUP BY symbol HAVING count(*) >= 5""",
)
