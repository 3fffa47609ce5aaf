"""DuckDB reference queries for the audit jobs."""

from tallyhall.plans.common_sql import (
    ACCOUNTS,
    DEPOSITS,
    HOLDINGS_VALUE,
    SNAPSHOTS,
    TRADES,
    as_json,
    number_at,
    build_query,
    text_at,
    integer_at,
)

BALANCE_OK = (
    "abs(account_value - (cash + holdings_value)) <= 0.001 * abs(cash + holdings_value)"
)
DEPOSIT_OK = "abs(deposit - (account_value - account_gain)) <= 0.001 * abs(account_value - account_gain)"


def _amount(doc: str, path: str) -> str:
    return f"round_even({number_at(doc, path)}, 4)::DECIMAL(38,4)"


_VOLUME_LINES = f"""volume_lines AS (
    SELECT run_id, {text_at("doc", "$.stock")} AS symbol, line_id, {integer_at("doc", "$.shareVolume")} AS share_volume,
        {number_at("doc", "$.value", "DOUBLE")} AS traded_value,
        {number_at("doc", "$.avgPrice", "DOUBLE")} AS avg_price,
        {integer_at("doc", "$.purchases")} AS purchases, {integer_at("doc", "$.sales")} AS sales
    FROM (SELECT *, {as_json("line_text")} AS doc FROM dump_lines WHERE dump_kind = 'volume')
    WHERE symbol IS NOT NULL AND purchases IS NOT NULL AND sales IS NOT NULL),
last_volume AS (
    SELECT *, count(*) OVER w AS updates FROM volume_lines
    WINDOW w AS (PARTITION BY run_id, symbol) QUALIFY line_id = max(line_id) OVER w)"""

AUDIT_ACCOUNT_DUMPS = build_query(
    f"""lines AS (
        SELECT run_id, line_id, {text_at("doc", "$.holder")} AS holder, {_amount("doc", "$.cash")} AS cash,
            coalesce(list_sum(list_transform(json_extract(doc, '$.positions.*'),
                lambda p: {_amount("p", "$.positionValue")})), 0) AS holdings_value,
            {_amount("doc", "$.accountValue")} AS account_value, {_amount("doc", "$.accountGain")} AS account_gain
        FROM (SELECT *, {as_json("line_text")} AS doc FROM dump_lines WHERE dump_kind = 'accounts')
        WHERE holder IS NOT NULL AND cash IS NOT NULL AND account_value IS NOT NULL AND account_gain IS NOT NULL
            AND json_type(doc, '$.positions') = 'OBJECT')""",
    f"""SELECT run_id, holder, arg_min(account_value, line_id) OVER w AS deposit, cash, holdings_value, account_value,
        account_gain, {BALANCE_OK} AS balance_ok, {DEPOSIT_OK} AS deposit_ok
    FROM lines WINDOW w AS (PARTITION BY run_id, holder) QUALIFY line_id = max(line_id) OVER w""",
)

AUDIT_TRADE_COUNT_DUMPS = build_query(
    _VOLUME_LINES,
    """counters AS (
        SELECT run_id, arg_max(line_text, line_id)::BIGINT AS counter FROM dump_lines
        WHERE dump_kind = 'counter' AND regexp_full_match(line_text, '[+-]?[0-9]{1,18}') GROUP BY run_id)""",
    "volumes AS (SELECT run_id, count(*) AS lines, sum(purchases + sales) AS trades FROM last_volume GROUP BY run_id)",
    """SELECT run_id, coalesce(counter, 0) AS counter_total, coalesce(lines, 0) AS symbols,
        coalesce(trades, 0)::BIGINT AS volume_total, counter_total = volume_total AS ok,
        counter IS NOT NULL AND lines IS NOT NULL AS complete
    FROM (SELECT DISTINCT run_id FROM dump_lines) LEFT JOIN counters USING (run_id) LEFT JOIN volumes USING (run_id)""",
)

VOLUME_DUMP_LATEST = build_query(_VOLUME_LINES, "SELECT * FROM last_volume")

SNAPSHOT_BALANCE_AUDIT = build_query(
    SNAPSHOTS,
    f"""checks AS (
        SELECT holder, seq, arg_min(account_value, seq) OVER (PARTITION BY holder) AS deposit,
            {HOLDINGS_VALUE} AS holdings_value, {BALANCE_OK} AS balance_ok, {DEPOSIT_OK} AS deposit_ok
        FROM snapshots)""",
    """SELECT holder, deposit, count(*) AS snapshots, count(*) FILTER (NOT balance_ok) AS balance_failures,
        count(*) FILTER (NOT deposit_ok) AS deposit_failures,
        min(seq) FILTER (NOT balance_ok OR NOT deposit_ok) AS first_failed_seq,
        arg_max(balance_ok AND deposit_ok, seq) AS latest_ok
    FROM checks GROUP BY holder, deposit""",
)

RECONCILE_POSITIONS_TO_TRADES = build_query(
    TRADES,
    ACCOUNTS,
    """traded AS (
        SELECT holder, symbol, sum(CASE WHEN side = 'BUY' THEN shares ELSE -shares::BIGINT END) AS net
        FROM trades GROUP BY holder, symbol)""",
    """held AS (
        SELECT holder, p.symbol, sum(p.shares) AS holding FROM (SELECT holder, unnest(positions) AS p FROM accounts)
        WHERE p.symbol IS NOT NULL GROUP BY holder, p.symbol)""",
    """SELECT holder, symbol, coalesce(net, 0)::BIGINT AS traded_shares,
        coalesce(holding, 0)::BIGINT AS snapshot_shares,
        snapshot_shares - traded_shares AS difference, difference = 0 AS ok
    FROM traded FULL JOIN held USING (holder, symbol)""",
)

RECONCILE_CASH_TO_TRADES = build_query(
    TRADES,
    ACCOUNTS,
    DEPOSITS,
    "holders AS (SELECT holder FROM deposits UNION SELECT holder FROM trades UNION SELECT holder FROM accounts)",
    """SELECT holder, deposit, coalesce(sum(transaction_value) FILTER (side = 'BUY'), 0) AS bought,
        coalesce(sum(transaction_value) FILTER (side != 'BUY'), 0) AS sold, deposit - bought + sold AS expected_cash,
        coalesce(cash, deposit) AS reported_cash, coalesce(expected_cash = reported_cash, false) AS ok
    FROM holders LEFT JOIN deposits USING (holder) LEFT JOIN accounts USING (holder) LEFT JOIN trades USING (holder)
    GROUP BY holder, deposit, cash""",
)

VERDICT_AUDIT = build_query(
    DEPOSITS,
    """balances AS (
        SELECT *, (deposit + coalesce(sum(IF(side = 'BUY', -transaction_value, transaction_value)) FILTER (accepted)
                OVER (PARTITION BY holder ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                0))::DECIMAL(38,4) AS cash_before,
            coalesce(sum(IF(side = 'BUY', shares, -shares::BIGINT)) FILTER (accepted)
                OVER (PARTITION BY holder, symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                0)::BIGINT AS shares_before
        FROM trade_outcomes LEFT JOIN deposits USING (holder))""",
    """judged AS (
        SELECT *, IF(side = 'BUY', cash_before > transaction_value, shares_before >= shares) AS covered
        FROM balances)""",
    """SELECT seq, holder, symbol, accepted, cash_before, shares_before,
        CASE WHEN deposit IS NULL THEN 'no_account' WHEN accepted AND NOT covered AND side = 'BUY' THEN 'overdraft'
            WHEN accepted AND NOT covered THEN 'oversold' WHEN covered AND NOT accepted THEN 'wrongly_rejected'
            ELSE 'ok' END AS finding
    FROM judged""",
)
