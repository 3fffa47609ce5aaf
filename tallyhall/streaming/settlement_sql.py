"""DuckDB SQL for the final results of streaming settlement and request deduplication."""

from tallyhall.plans.common_sql import BRIEF_POSITIONS, ledger_cte, build_query

SETTLE_REQUESTS_STREAM = build_query(
    ledger_cte(),
    f"""SELECT holder, coalesce(max(seq) FILTER (l.accepted), -1) AS seq, count(*) FILTER (l.accepted) AS accepted,
        count(*) FILTER (NOT l.accepted) AS rejected, coalesce(arg_max(cash, seq), deposit) AS cash,
        coalesce(arg_max(account_value, seq), deposit) AS account_value,
        coalesce(arg_max(account_gain, seq), 0) AS account_gain,
        coalesce(arg_max({BRIEF_POSITIONS}, seq), []) AS positions
    FROM deposits LEFT JOIN ledger l USING (holder) GROUP BY holder, deposit""",
)

REQUEST_DEDUPE_STREAM = (
    "SELECT * FROM request_log QUALIFY seq = min(seq) OVER (PARTITION BY ts, payload)"
)
