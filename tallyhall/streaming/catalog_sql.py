"""DuckDB SQL query that computes the final contents of the repriced catalog."""

from tallyhall.plans.catalog_sql import DECISIONS
from tallyhall.plans.common_sql import CATALOG, QUOTES, build_query

CATALOG_PRICE_UPSERT_STREAM = build_query(
    CATALOG,
    QUOTES,
    DECISIONS,
    """SELECT symbol, company_name, instrument_type, coalesce(decisions.price, catalog.price) AS price, seq AS quote_seq
    FROM catalog LEFT JOIN decisions USING (symbol) WHERE action IS DISTINCT FROM 'drop'""",
)
