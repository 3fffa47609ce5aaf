"""DuckDB SQL reference queries for the settlement jobs."""

from tallyhall.plans.catalog_sql import ORDER_PRICING_PUBLISH
from tallyhall.plans.common_sql import (
    BRIEF_POSITIONS,
    DEPOSITS,
    REQUESTS,
    VOLUME_COLUMNS,
    ledger_cte,
    build_query,
    utc_date,
)

_RECORDS = """records AS (
    SELECT log.seq,
        CASE WHEN l.accepted THEN 'accepted' WHEN NOT l.accepted THEN 'rejected' ELSE 'quarantined' END AS outcome,
        coalesce(l.reason, CASE WHEN r.seq IS NULL THEN 'malformed' ELSE 'unknown_holder' END) AS reason,
        l.holder, l.symbol, l.cash, l.account_value, l.account_gain, l.position_shares, l.cost_basis,
        r.shares, r.transaction_value, l.realized_gain
    FROM request_log log LEFT JOIN requests r USING (seq) LEFT JOIN ledger l USING (seq))"""

_BOUGHT = (
    "coalesce(sum(transaction_value) FILTER (accepted AND side = 'BUY'), 0) AS bought"
)
_SOLD = (
    "coalesce(sum(transaction_value) FILTER (accepted AND side != 'BUY'), 0) AS sold"
)

OPEN_ACCOUNTS = build_query(
    DEPOSITS,
    """SELECT holder, opening_id, deposit::DECIMAL(38,4) AS cash, deposit::DECIMAL(38,4) AS account_value,
        0::DECIMAL(38,4) AS account_gain, 0::BIGINT AS position_count, replaced
    FROM deposits""",
)

REQUEST_DECODE = build_query(
    REQUESTS,
    """SELECT log.seq, log.ts, r.seq IS NOT NULL AS well_formed, r.* EXCLUDE (seq, ts)
    FROM request_log log LEFT JOIN requests r ON r.seq = log.seq""",
)

SETTLE_REQUESTS = build_query(
    ledger_cte(),
    _RECORDS,
    "SELECT * EXCLUDE (shares, transaction_value, realized_gain) FROM records",
)

SETTLEMENT_SUMMARY = build_query(
    ledger_cte(),
    _RECORDS,
    """SELECT outcome, reason, count(*) AS records, coalesce(sum(shares), 0)::BIGINT AS shares,
        coalesce(sum(transaction_value), 0) AS requested_value, coalesce(sum(realized_gain), 0) AS realized_gain
    FROM records GROUP BY outcome, reason""",
)

SETTLE_REQUESTS_INCREMENTAL = build_query(
    ledger_cte(),
    """SELECT holder, p.symbol, p.company_name, p.instrument_type, p.shares, p.price, p.cost_basis,
        (p.price - p.cost_basis)::DECIMAL(38,4) * p.shares AS gain, p.price::DECIMAL(38,4) * p.shares AS position_value
    FROM (SELECT holder, unnest(arg_max(positions, seq)) AS p FROM ledger GROUP BY holder)""",
)

CLEARED_SYMBOL_VOLUME = build_query(
    ledger_cte(), f"SELECT {VOLUME_COLUMNS} FROM ledger WHERE accepted GROUP BY symbol"
)

SETTLE_ORDER_TICKETS = build_query(
    f"tickets AS (SELECT * FROM ({ORDER_PRICING_PUBLISH}) WHERE status = 'priced')",
    ledger_cte("""requests AS (
            SELECT ticket_id AS seq, holder, symbol, company_name, instrument_type, side, shares,
                price::DECIMAL(18,4) AS price, transaction_value::DECIMAL(18,4) AS transaction_value
            FROM tickets WHERE price >= 0 AND transaction_value < 10000000000000)"""),
    """SELECT ticket_id, r.holder, r.symbol, r.side, r.shares, r.price, r.transaction_value,
        CASE WHEN l.accepted THEN 'accepted' WHEN NOT l.accepted THEN 'rejected' ELSE 'quarantined' END AS outcome,
        coalesce(l.reason, CASE WHEN r.seq IS NULL THEN 'malformed' ELSE 'unknown_holder' END) AS reason,
        l.cash, l.position_shares
    FROM tickets LEFT JOIN requests r ON r.seq = ticket_id LEFT JOIN ledger l ON l.seq = ticket_id""",
)

ACCEPTED_REQUESTS = build_query(
    ledger_cte(),
    """SELECT seq, ts, holder, symbol, side, shares, price, transaction_value, reason, position_shares, cost_basis,
        realized_gain
    FROM ledger WHERE accepted""",
)

REJECTED_REQUESTS = build_query(
    ledger_cte(),
    """SELECT seq, holder, symbol, side, shares, transaction_value, reason,
        CASE WHEN side = 'BUY' THEN 'Insufficient funds' END AS message, cash, position_shares
    FROM ledger WHERE NOT accepted""",
)

ACCOUNT_SNAPSHOT_LOG = build_query(
    ledger_cte(),
    f"SELECT seq, holder, cash, account_value, account_gain, {BRIEF_POSITIONS} AS positions FROM ledger WHERE accepted",
)

UNKNOWN_HOLDER_REQUESTS = build_query(
    REQUESTS,
    """SELECT holder, count(*) AS requests, count(DISTINCT symbol) AS symbols,
        sum(transaction_value) AS requested_value, min(seq) AS first_seq, max(seq) AS last_seq
    FROM requests WHERE holder NOT IN (SELECT holder FROM account_openings) GROUP BY holder""",
)

VALUE_MISMATCH_REQUESTS = build_query(
    REQUESTS,
    """SELECT seq, holder, symbol, shares, price, transaction_value,
        round_even(price::DECIMAL(38,4) * shares, 2)::DECIMAL(38,4) AS expected_value,
        transaction_value - expected_value AS difference
    FROM requests WHERE difference != 0""",
)

REALIZED_GAINS = build_query(
    ledger_cte(),
    """SELECT holder, symbol, count(*) AS sales, sum(shares)::BIGINT AS shares_sold, sum(transaction_value) AS proceeds,
        sum(sold_basis::DECIMAL(38,4) * shares) AS cost, sum(realized_gain) AS realized_gain
    FROM ledger WHERE accepted AND side != 'BUY' GROUP BY holder, symbol""",
)

POSITION_EPISODES = build_query(
    ledger_cte(),
    f"""SELECT min(seq) AS open_seq, holder, symbol, arg_min(ts, seq) AS open_ts,
        max(seq) FILTER (position_shares = 0) AS close_seq, max(ts) FILTER (position_shares = 0) AS close_ts,
        count(*) AS trades, max(position_shares) AS peak_shares, {_BOUGHT}, {_SOLD}
    FROM (SELECT *, sum((reason = 'open')::INT) OVER (PARTITION BY holder, symbol ORDER BY seq) AS episode
        FROM ledger WHERE accepted)
    GROUP BY holder, symbol, episode""",
)

DAILY_ACCOUNT_STATEMENTS = build_query(
    ledger_cte(),
    f"""booked AS (
        SELECT *, {utc_date("max(ts) OVER w")} AS booking_date, coalesce(lag(cash) OVER w, deposit) AS cash_before
        FROM ledger JOIN deposits USING (holder) WINDOW w AS (PARTITION BY holder ORDER BY seq))""",
    f"""SELECT holder, booking_date, count(*) FILTER (accepted) AS accepted, count(*) FILTER (NOT accepted) AS rejected,
        arg_min(cash_before, seq) AS opening_cash, {_BOUGHT}, {_SOLD},
        arg_max(cash, seq) AS closing_cash, arg_max(account_value, seq) AS closing_value
    FROM booked GROUP BY holder, booking_date""",
)

REQUIRED_DEPOSIT = build_query(
    ledger_cte(may_buy="true"),
    """outlays AS (
        SELECT *, sum(CASE WHEN side = 'BUY' THEN transaction_value WHEN accepted THEN -transaction_value END)
            OVER (PARTITION BY holder ORDER BY seq) AS outlay
        FROM ledger)""",
    """SELECT holder, count(*) FILTER (side = 'BUY') AS buys, count(*) FILTER (NOT accepted) AS rejected_sells,
        max(outlay) FILTER (side = 'BUY') AS peak_outlay, deposit, deposit > peak_outlay AS sufficient
    FROM outlays JOIN deposits USING (holder) GROUP BY holder, deposit HAVING buys > 0""",
)

_DEDUPLICATED_REQUESTS = f"""requests AS (
    WITH {REQUESTS} SELECT * FROM requests WHERE seq IN (SELECT min(seq) FROM request_log GROUP BY ts, payload))"""
_MOVEMENTS = """SELECT seq, holder, symbol, IF(accepted, 'accepted', 'rejected') AS outcome,
        IF(accepted, IF(side = 'BUY', -transaction_value, transaction_value), 0) AS cash,
        IF(accepted, IF(side = 'BUY', shares, -shares), 0) AS shares
    FROM ledger"""

LEDGER_RESTATEMENT = f"""
    SELECT seq, o.holder, o.symbol, o.outcome AS old_outcome, coalesce(r.outcome, 'void') AS new_outcome,
        (coalesce(r.cash, 0) - o.cash)::DECIMAL(38,4) AS cash_adjustment,
        coalesce(r.shares, 0) - o.shares AS share_adjustment
    FROM ({build_query(ledger_cte(), _MOVEMENTS)}) o LEFT JOIN ({build_query(ledger_cte(_DEDUPLICATED_REQUESTS), _MOVEMENTS)}) r USING (seq)
    WHERE o.outcome IS DISTINCT FROM r.outcome"""
