"""Pieces shared by the DuckDB statements that specify the jobs' results.

The statements read the input tables as views under their own names. They are written to be
obviously right, with plain windows and joins, and share no code with the jobs.
"""


def build_query(*parts: str) -> str:
    """A query from its common table expressions and, last, its body."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])}\n{parts[-1]}"


def as_json(text: str) -> str:
    """``text`` as JSON, or null."""
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def text_at(doc: str, path: str) -> str:
    """The JSON string at ``path``, or null."""
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def elements_at(doc: str, path: str) -> str:
    """The elements of the JSON array at ``path``, or null."""
    return f"CASE WHEN json_type({doc}, '{path}') = 'ARRAY' THEN json_extract({doc}, '{path}[*]') END"


def number_at(doc: str, path: str, as_type: str = "DECIMAL(38,18)") -> str:
    """The number or numeric string at ``path``, or null."""
    digits = f"json_extract_string({doc}, '{path}')"
    is_number = f"regexp_full_match({digits}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({digits} AS {as_type}) END"


def integer_at(doc: str, path: str) -> str:
    """The whole number at ``path``, or null."""
    number = number_at(doc, path)
    return f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS BIGINT) END"


def price_at(doc: str, path: str) -> str:
    """The number at ``path`` to four places if its magnitude is below 1e13, or null."""
    number = number_at(doc, path)
    return f"CASE WHEN abs({number}) < 10000000000000 THEN round_even({number}, 4)::DECIMAL(18,4) END"


def period_start(ts: str, seconds: int) -> str:
    """The start of the epoch-aligned period that holds ``ts``."""
    width = seconds * 1_000_000
    return f"make_timestamptz(epoch_us({ts}) - (epoch_us({ts}) % {width} + {width}) % {width})"


def utc_date(ts: str) -> str:
    """The UTC date of ``ts``."""
    return f"({ts} AT TIME ZONE 'UTC')::DATE"


def ratio(dividend: str, divisor: str) -> str:
    """Floating-point division, null where the divisor is 0."""
    return f"({dividend})::DOUBLE / nullif({divisor}, 0)::DOUBLE"


TRADES = "trades AS (SELECT * FROM trade_outcomes WHERE accepted)"

DEPOSITS = """deposits AS (
    SELECT *, count(*) OVER (PARTITION BY holder) - 1 AS replaced FROM account_openings
    QUALIFY opening_id = max(opening_id) OVER (PARTITION BY holder))"""

SNAPSHOTS = "snapshots AS (SELECT * FROM account_snapshots QUALIFY row_number() OVER (PARTITION BY seq) = 1)"

ACCOUNTS = """accounts AS (
    SELECT * FROM account_snapshots QUALIFY row_number() OVER (PARTITION BY holder ORDER BY seq DESC) = 1)"""

HOLDINGS_VALUE = "coalesce(list_sum(list_transform(positions, lambda p: p.position_value)), 0)::DECIMAL(38,4)"

CATALOG = "catalog AS (SELECT * FROM instruments QUALIFY entry_id = max(entry_id) OVER (PARTITION BY symbol))"

SCREEN = "screen AS (SELECT DISTINCT split_part(line_text, ',', 1) AS symbol FROM screen_lines)"

QUOTES = f"""quotes AS (
    SELECT seq, symbol, ts,
        CASE WHEN price IS NOT NULL THEN 'keep' WHEN http_status = 429 THEN 'retry'
            WHEN {number_at("doc", "$.code")} = 400 THEN 'drop' ELSE 'error' END AS action,
        price
    FROM (SELECT *, {price_at("doc", "$.price")} AS price
        FROM (SELECT *, {as_json("body")} AS doc FROM (SELECT DISTINCT * FROM quote_responses))))"""

REQUESTS = f"""requests AS (
    SELECT seq, ts, holder, symbol, company_name, instrument_type, side, shares::BIGINT AS shares,
        round_even(price, 4)::DECIMAL(18,4) AS price, round_even(amount, 4)::DECIMAL(18,4) AS transaction_value
    FROM (
        SELECT seq, ts, {text_at("doc", "$.name")} AS holder, {text_at("doc", "$.symbol")} AS symbol,
            {text_at("doc", "$.companyName")} AS company_name, {text_at("doc", "$.type")} AS instrument_type,
            {text_at("doc", "$.transactionType")} AS side, {number_at("doc", "$.shares")} AS shares,
            {number_at("doc", "$.price")} AS price, {number_at("doc", "$.transactionValue")} AS amount
        FROM (SELECT *, {as_json("payload")} AS doc FROM request_log))
    WHERE holder IS NOT NULL AND symbol IS NOT NULL AND side IS NOT NULL
        AND shares BETWEEN 1 AND 2147483647 AND shares = floor(shares)
        AND price >= 0 AND price < 10000000000000 AND amount >= 0 AND amount < 10000000000000)"""

# Needs TRADES. Each trade with its 5-second window and the greatest ts before it.
TRADES_WITH_STREAM_TIME = f"""clocked AS (
    SELECT *, {period_start("ts", 5)} AS window_start, window_start + INTERVAL 5 SECOND AS window_end,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM trades),
on_time AS (SELECT * FROM clocked WHERE stream_time IS NULL OR window_end > stream_time)"""

RATIOS = """counted AS (
    SELECT seq, holder, accepted, sum(accepted::INT) OVER w::BIGINT AS valid,
        sum((NOT accepted)::INT) OVER w::BIGINT AS invalid
    FROM trade_outcomes WINDOW w AS (PARTITION BY holder ORDER BY seq)),
ratios AS (
    SELECT seq, holder, valid, invalid, valid / (valid + invalid) AS ratio FROM counted
    WHERE NOT accepted AND valid > 0)"""


def ledger_cte(
    requests: str = REQUESTS, may_buy: str = "cash > transaction_value"
) -> str:
    """The table ``ledger``: each decided request with its reason and the whole account after it."""
    position = """STRUCT(symbol VARCHAR, company_name VARCHAR, instrument_type VARCHAR, shares BIGINT,
        price DECIMAL(18,4), cost_basis DECIMAL(18,4))"""
    return f"""{requests}, {DEPOSITS},
turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY holder ORDER BY seq) AS turn FROM requests
    WHERE holder IN (SELECT holder FROM deposits)),
walk AS (
    SELECT holder, 0::BIGINT AS turn, NULL::VARCHAR AS reason, deposit::DECIMAL(38,4) AS cash,
        NULL::DECIMAL(18,4) AS sold_basis, []::{position}[] AS positions
    FROM deposits
    UNION ALL
    SELECT holder, turn, verdict,
        cash + CASE WHEN verdict IN ('open', 'increase') THEN -transaction_value
            WHEN verdict IN ('reduce', 'close') THEN transaction_value ELSE 0 END,
        CASE WHEN verdict IN ('reduce', 'close') THEN held.cost_basis END,
        CASE verdict
            WHEN 'open' THEN list_append(others, (symbol, company_name, instrument_type, shares, price,
                price)::{position})
            WHEN 'increase' THEN list_append(others, (symbol, held.company_name, held.instrument_type, more, price,
                (cost // more + (2 * (cost % more) > more OR 2 * (cost % more) = more AND cost // more % 2 = 1)::INT)
                    * 0.0001)::{position})
            WHEN 'reduce' THEN list_append(others, (symbol, held.company_name, held.instrument_type,
                held.shares - shares, price, held.cost_basis)::{position})
            WHEN 'close' THEN others ELSE positions END
    FROM (
        SELECT *, held.shares + shares AS more,
            (held.cost_basis::DECIMAL(38,4) * 10000)::HUGEINT * held.shares
                + (transaction_value::DECIMAL(38,4) * 10000)::HUGEINT AS cost,
            CASE WHEN side = 'BUY' AND NOT ({may_buy}) THEN 'insufficient_funds'
                WHEN side = 'BUY' AND held IS NULL THEN 'open' WHEN side = 'BUY' THEN 'increase'
                WHEN held.shares > shares THEN 'reduce' WHEN held.shares = shares THEN 'close'
                ELSE 'insufficient_shares' END AS verdict
        FROM (
            SELECT r.*, w.cash, w.positions, list_filter(w.positions, lambda p: p.symbol = r.symbol)[1] AS held,
                list_filter(w.positions, lambda p: p.symbol != r.symbol) AS others
            FROM walk w JOIN turns r ON r.holder = w.holder AND r.turn = w.turn + 1))),
ledger AS (
    SELECT turns.*, reason, reason NOT LIKE 'insufficient%' AS accepted, cash, list_sort(positions) AS positions,
        sold_basis, coalesce((price - sold_basis)::DECIMAL(38,4) * shares, 0) AS realized_gain,
        coalesce(list_filter(positions, lambda p: p.symbol = turns.symbol)[1].shares, 0) AS position_shares,
        list_filter(positions, lambda p: p.symbol = turns.symbol)[1].cost_basis AS cost_basis,
        cash + coalesce(list_sum(list_transform(positions, lambda p: p.price::DECIMAL(38,4) * p.shares)), 0)
            AS account_value,
        coalesce(list_sum(list_transform(positions, lambda p: (p.price - p.cost_basis)::DECIMAL(38,4) * p.shares)), 0)
            + sum(realized_gain) OVER (PARTITION BY holder ORDER BY turn) AS account_gain
    FROM walk JOIN turns USING (holder, turn))"""


BRIEF_POSITIONS = """list_transform(positions,
    lambda p: {symbol: p.symbol, shares: p.shares, price: p.price, cost_basis: p.cost_basis})"""

VOLUME_COLUMNS = f"""symbol, sum(shares)::BIGINT AS share_volume, sum(transaction_value) AS traded_value,
    {ratio("sum(transaction_value)", "sum(shares)")} AS avg_price,
    count(*) FILTER (side = 'BUY') AS purchases, count(*) FILTER (side != 'BUY') AS sales"""
