"""DuckDB reference queries for the catalog jobs."""

from tallyhall.plans.common_sql import (
    CATALOG,
    QUOTES,
    SCREEN,
    as_json,
    elements_at,
    price_at,
    build_query,
    text_at,
)

_LOOKUPS = f"""lookups AS (
    SELECT seq, endpoint, symbol, {elements_at("doc", "$.data")} AS data
    FROM (SELECT *, {as_json("body")} AS doc FROM lookup_responses)),
listed AS (
    SELECT seq, entry_no, {text_at("entry", "$.symbol")} AS symbol, {text_at("entry", "$.name")} AS company_name,
        {text_at("entry", "$.type")} AS instrument_type
    FROM (SELECT seq, unnest(data) AS entry, generate_subscripts(data, 1) AS entry_no
        FROM lookups WHERE endpoint = 'listing')
    WHERE symbol IS NOT NULL),
searches AS (
    SELECT seq, symbol, len(data) AS hits, {text_at("data[1]", "$.instrument_name")} AS company_name,
        {text_at("data[1]", "$.instrument_type")} AS instrument_type
    FROM lookups WHERE endpoint = 'search')"""

DECISIONS = """decisions AS (
    SELECT * FROM quotes WHERE action IN ('keep', 'drop') QUALIFY seq = max(seq) OVER (PARTITION BY symbol))"""

_FILES = f"""versions AS (
    SELECT file_id, catalog_name, {elements_at("doc", "$")} AS elements
    FROM (SELECT *, {as_json("body")} AS doc FROM catalog_files) WHERE elements IS NOT NULL),
loaded AS (
    SELECT file_id, symbol, catalog_name, {text_at("entry", "$.companyName")} AS company_name,
        {text_at("entry", "$.type")} AS instrument_type, {price_at("entry", "$.price")} AS price,
        count(*) OVER w AS entries
    FROM (SELECT *, {text_at("entry", "$.symbol")} AS symbol
        FROM (SELECT file_id, catalog_name, unnest(elements) AS entry, generate_subscripts(elements, 1) AS place
            FROM versions))
    WHERE symbol IS NOT NULL WINDOW w AS (PARTITION BY file_id, symbol) QUALIFY place = max(place) OVER w)"""

LISTING_INGEST = build_query(_LOOKUPS, "SELECT * FROM listed")

SYMBOL_SEARCH_INGEST = build_query(_LOOKUPS, "SELECT * FROM searches")

QUOTE_INGEST = build_query(QUOTES, "SELECT * FROM quotes")

CATALOG_REFRESH_FROM_LISTING = build_query(
    _LOOKUPS,
    QUOTES,
    DECISIONS,
    SCREEN,
    """newest AS (
        SELECT * FROM listed WHERE seq = (SELECT max(seq) FROM lookups WHERE endpoint = 'listing' AND data IS NOT NULL)
        QUALIFY entry_no = max(entry_no) OVER (PARTITION BY symbol))""",
    """SELECT symbol, company_name, instrument_type, price, symbol IN (SELECT symbol FROM screen) AS on_screen
    FROM newest JOIN decisions USING (symbol) WHERE action = 'keep'""",
)

CATALOG_REFRESH_FROM_SEARCH = build_query(
    _LOOKUPS,
    QUOTES,
    DECISIONS,
    "found AS (SELECT * FROM searches WHERE hits > 0 QUALIFY seq = max(seq) OVER (PARTITION BY symbol))",
    """SELECT symbol, company_name, instrument_type, price FROM found JOIN decisions USING (symbol)
    WHERE action = 'keep' AND symbol IN (SELECT line_text FROM watchlist_lines)""",
)

CATALOG_SCREEN = build_query(
    CATALOG,
    SCREEN,
    "SELECT symbol, company_name, instrument_type, price FROM catalog JOIN screen USING (symbol)",
)

WATCHLIST_CATALOG_EXPORT = build_query(
    CATALOG,
    """SELECT DISTINCT list_id, line_text AS symbol, entry_id IS NOT NULL AS found, company_name, instrument_type, price
    FROM watchlist_lines LEFT JOIN catalog ON catalog.symbol = line_text""",
)

CATALOG_LOAD = build_query(_FILES, "SELECT * FROM loaded")

CATALOG_CHANGES = build_query(
    _FILES,
    """steps AS (
        SELECT file_id, catalog_name, lag(file_id) OVER (PARTITION BY catalog_name ORDER BY file_id) AS previous_file_id
        FROM versions QUALIFY previous_file_id IS NOT NULL)""",
    """older AS (
        SELECT steps.*, symbol, price, company_name, instrument_type
        FROM steps JOIN loaded ON loaded.file_id = previous_file_id)""",
    "newer AS (SELECT steps.*, symbol, price, company_name, instrument_type FROM steps JOIN loaded USING (file_id))",
    """SELECT file_id, symbol, catalog_name, previous_file_id,
        CASE WHEN o.file_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        o.price AS old_price, n.price AS new_price,
        o.company_name AS old_company_name, n.company_name AS new_company_name
    FROM older o FULL JOIN newer n USING (file_id, catalog_name, previous_file_id, symbol)
    WHERE o.file_id IS NULL OR n.file_id IS NULL OR o.price IS DISTINCT FROM n.price
        OR o.company_name IS DISTINCT FROM n.company_name OR o.instrument_type IS DISTINCT FROM n.instrument_type""",
)

ORDER_PRICING_PUBLISH = build_query(
    CATALOG,
    """decided AS (
        SELECT t.*, CASE WHEN holder IS NULL OR symbol IS NULL OR side IS NULL OR shares IS NULL OR shares < 1
            THEN 'invalid' WHEN entry_id IS NULL THEN 'unknown_symbol' WHEN price IS NULL THEN 'unpriced'
            ELSE 'priced' END AS status
        FROM (SELECT DISTINCT * FROM order_tickets) t LEFT JOIN catalog USING (symbol))""",
    """priced AS (
        SELECT ticket_id, company_name, instrument_type,
            round_even(price::DECIMAL(28,4) * coalesce(price_factor, 1), 2)::DECIMAL(38,2) AS price
        FROM decided JOIN catalog USING (symbol) WHERE status = 'priced')""",
    """SELECT ticket_id, holder, symbol, side, shares::BIGINT AS shares, status, company_name, instrument_type, price,
        price * shares AS transaction_value
    FROM decided LEFT JOIN priced USING (ticket_id)""",
)

PRICE_HISTORY_INTERVALS = build_query(
    QUOTES,
    """marked AS (
        SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY symbol ORDER BY seq) AS starts
        FROM quotes WHERE action IN ('keep', 'drop'))""",
    """runs AS (
        SELECT min(seq) AS from_seq, symbol, price, count(*) AS quotes, arg_min(ts, seq) AS valid_from
        FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY seq) AS run FROM marked)
        GROUP BY symbol, price, run)""",
    """SELECT *, lead(from_seq) OVER w AS to_seq, lead(valid_from) OVER w AS valid_to
    FROM runs WINDOW w AS (PARTITION BY symbol ORDER BY from_seq) QUALIFY price IS NOT NULL""",
)

QUOTE_RETRY_REPORT = build_query(
    QUOTES,
    """SELECT min(r.seq) AS first_seq, r.symbol, count(*) AS retries, e.action AS final_action,
        epoch_us(e.ts) - epoch_us(arg_min(r.ts, r.seq)) AS wait_us
    FROM (SELECT * FROM quotes WHERE action = 'retry') r ASOF LEFT JOIN (SELECT * FROM quotes WHERE action != 'retry') e
        ON e.symbol = r.symbol AND r.seq < e.seq
    GROUP BY r.symbol, e.seq, e.action, e.ts""",
)
