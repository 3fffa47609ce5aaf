"""DuckDB SQL reference queries for the trade surveillance jobs."""

from tallyhall.plans.common_sql import TRADES, build_query, utc_date

DAY_TRADER_FLAGS = build_query(
    TRADES,
    f"dated AS (SELECT *, {utc_date('ts')} AS trade_date, dense_rank() OVER (ORDER BY trade_date) AS day FROM trades)",
    """days AS (
        SELECT holder, trade_date, day, count(DISTINCT symbol) AS day_trades
        FROM dated b JOIN dated s USING (holder, symbol, trade_date, day)
        WHERE b.side = 'BUY' AND s.side != 'BUY' AND b.seq < s.seq GROUP BY ALL)""",
    """SELECT d.holder, d.trade_date, d.day_trades, sum(e.day_trades)::BIGINT AS five_day_trades,
        five_day_trades >= 4 AS flagged
    FROM days d JOIN days e ON e.holder = d.holder AND e.day BETWEEN d.day - 4 AND d.day
    GROUP BY d.holder, d.trade_date, d.day_trades""",
)

CROSSING_TRADE_RINGS = build_query(
    TRADES,
    """links AS (
        SELECT least(b.holder, s.holder) AS low, greatest(b.holder, s.holder) AS high
        FROM trades b JOIN trades s USING (symbol, shares, price)
        WHERE shares > 0 AND b.side = 'BUY' AND s.side != 'BUY' AND b.holder != s.holder
            AND abs(epoch_us(b.ts) - epoch_us(s.ts)) <= 2000000
        GROUP BY ALL HAVING count(*) >= 3)""",
    "edges AS MATERIALIZED (SELECT low AS holder, high AS partner FROM links UNION ALL SELECT high, low FROM links)",
    """reached AS (
        SELECT holder, holder AS other FROM edges
        UNION
        SELECT reached.holder, partner FROM reached JOIN edges ON edges.holder = other)""",
    """SELECT holder, min(other) AS ring, count(*) AS ring_size,
        (SELECT count(*) FROM edges WHERE edges.holder = reached.holder) AS partners
    FROM reached GROUP BY holder""",
)

# PageRank scores are proportional to the expected visit counts of random walks that start at every symbol
# and terminate at the first teleport.
SYMBOL_ROTATION_RANK = build_query(
    TRADES,
    """rotations AS MATERIALIZED (
        SELECT symbol AS source, lead(symbol) OVER w AS target
        FROM trades WINDOW w AS (PARTITION BY holder ORDER BY seq)
        QUALIFY side != 'BUY' AND lead(side) OVER w = 'BUY' AND target != symbol)""",
    "moves AS MATERIALIZED (SELECT *, 0.85 / count(*) OVER (PARTITION BY source) AS chance FROM rotations)",
    """visits AS (
        SELECT DISTINCT symbol, 1::DOUBLE AS mass, 0 AS step FROM trades
        UNION ALL
        SELECT target, sum(mass * chance), step + 1 FROM visits JOIN moves ON source = symbol
        WHERE step < 200 GROUP BY target, step)""",
    """SELECT symbol, (SELECT count(*) FROM rotations WHERE target = symbol) AS rotations_in,
        (SELECT count(*) FROM rotations WHERE source = symbol) AS rotations_out,
        sum(mass) / sum(sum(mass)) OVER () AS score
    FROM visits GROUP BY symbol""",
)
