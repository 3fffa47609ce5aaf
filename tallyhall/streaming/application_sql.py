"""DuckDB SQL query that computes the final audit report of the end-to-end streaming pipeline."""

from tallyhall.plans.audits_sql import BALANCE_OK, DEPOSIT_OK
from tallyhall.plans.common_sql import ledger_cte, build_query

BROKERAGE_END_TO_END_STREAM = build_query(
    ledger_cte(),
    """counted AS (
        SELECT *, sum(accepted::INT) OVER (PARTITION BY holder ORDER BY seq) / turn AS ratio,
            coalesce(list_sum(list_transform(positions, lambda p: p.price::DECIMAL(38,4) * p.shares)), 0) AS held
        FROM ledger)""",
    """holders AS (
        SELECT holder, count(*) FILTER (accepted) AS acceptances, count(*) FILTER (NOT accepted) AS rejected,
            arg_min(account_value, seq) FILTER (accepted) AS deposit, arg_max(cash, seq) AS cash,
            arg_max(held, seq) AS holdings_value, arg_max(account_value, seq) AS account_value,
            arg_max(account_gain, seq) AS account_gain,
            nullif(arg_max(ratio, seq) FILTER (NOT accepted), 0) AS last_ratio
        FROM counted GROUP BY holder)""",
    f"""SELECT holder, acceptances AS accepted, rejected, deposit AS first_value, account_value, account_gain,
        last_ratio, {BALANCE_OK} AS balance_ok, {DEPOSIT_OK} AS deposit_ok
    FROM holders WHERE acceptances > 0""",
)
