"""Decode the raw request log and build the reports that don't require settlement."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import (
    MONEY,
    prevent_filter_pushdown,
    money_sum,
    aggregate_by,
    wide,
)
from tallyhall.functions.json_fields import (
    AMOUNT_LIMIT,
    as_money,
    number_at,
    string_at,
    with_parsed_json,
)
from tallyhall.sources.logs import REQUEST, Field

MAX_SHARES = 2**31 - 1

REQUEST_FIELDS = tuple(field.column for field in REQUEST.fields)

# Values that need no unescaping, range check or rounding.
_SIMPLE_VALUE_PATTERNS = {
    "string": r'[^"\\\x00-\x1f]++',
    "bigint": "[1-9][0-9]{0,8}+",
    MONEY: "(?:0|[1-9][0-9]{0,12}+)(?:[.][0-9]{1,4}+)?",
}

# If a payload has no escape sequences, its holder names can be extracted verbatim.
_HOLDER_JSON_KEY = REQUEST.fields[REQUEST_FIELDS.index("holder")].name
_HAS_ESCAPES = r"contains(payload, '\\')"
_RAW_HOLDER_NAMES = (
    rf"""regexp_extract_all(payload, r'"{_HOLDER_JSON_KEY}"\s*+:\s*+"([^"]*+)"')"""
)


def decode_requests(log: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the typed payload fields to ``log``. The fields are all null if malformed.

    A well-formed payload is a single JSON object with a holder, a symbol and a side as strings, a
    positive integer share count, and a non-negative price and value.

    Decoding is the main cost of every job on the log. Nearly all payloads take a single-regex fast
    path and are flagged ``plain``; only the rest fall back to the JSON parser.
    """
    extracted = log.selectExpr("*", f"{_extract_simple_fields('payload')} AS parts")
    with_fallback = extracted.selectExpr(
        "*", "IF(array_contains(parts, ''), payload, NULL) AS irregular"
    )
    parsed = with_parsed_json(with_fallback, "irregular").selectExpr(
        *with_fallback.columns, *map(_parsed_field_expr, REQUEST.fields)
    )
    validated = parsed.selectExpr(
        "*",
        f"""holder IS NOT NULL AND symbol IS NOT NULL AND side IS NOT NULL
            AND shares >= 1 AND shares <= {MAX_SHARES} AND shares = bigint(shares)
            AND price >= 0 AND price < {AMOUNT_LIMIT}BD
            AND transaction_value >= 0 AND transaction_value < {AMOUNT_LIMIT}BD AS passes""",
    )
    typed = validated.selectExpr(
        *log.columns,
        "irregular IS NULL AS plain",
        *map(_final_field_expr, REQUEST.fields),
    )
    decoded = prevent_filter_pushdown(typed, *REQUEST_FIELDS)
    return decoded.selectExpr(
        *log.columns, "holder IS NOT NULL AS well_formed", *REQUEST_FIELDS, "plain"
    )


def _simple_field_pattern(field: Field) -> str:
    quote = '"' if field.type == "string" or field.quoted else ""
    return f'{field.name}":{quote}({_SIMPLE_VALUE_PATTERNS[field.type]}){quote}'


def _extract_simple_fields(payload_col: str) -> str:
    """Build a SQL expression that splits a simple payload into its field values and closing brace.

    A simple payload has exactly the request's fields, in any order, with simple values and no spaces.
    Any other payload yields at least one empty element.
    """
    alternatives = "|".join(map(_simple_field_pattern, REQUEST.fields))
    field_pattern = f'"(?:{alternatives})' + '(?:,(?=")|(?=[}]))'
    object_pattern = (
        "[{]" + f"(?:{field_pattern}){{{len(REQUEST_FIELDS)}}}" + r"([}])\z"
    )
    group_refs = r"\t".join(f"${index + 1}" for index in range(len(REQUEST_FIELDS) + 1))
    return rf"split(regexp_replace({payload_col}, r'(?s)^(?:{object_pattern}|.*)', '{group_refs}'), '\t')"


def _parsed_field_expr(field: Field) -> str:
    extract = string_at if field.type == "string" else partial(number_at, signed=False)
    return f"{extract('doc', f'$.{field.name}')} AS {field.column}"


def _final_field_expr(field: Field) -> str:
    regex_value = f"CAST(parts[{REQUEST.fields.index(field)}] AS {field.type})"
    json_value = (
        as_money(field.column)
        if field.type == MONEY
        else f"CAST({field.column} AS {field.type})"
    )
    return f"CASE WHEN irregular IS NULL THEN {regex_value} WHEN passes THEN {json_value} END AS {field.column}"


def extract_candidate_holders(log: DataFrame) -> DataFrame:
    """Return a superset of the ``holder`` values in well-formed records, at a fraction of the cost of decoding.

    Only payloads containing a backslash are parsed as JSON.
    """
    with_fallback = log.selectExpr(
        "payload", f"IF({_HAS_ESCAPES}, payload, NULL) AS escaped"
    )
    holder_names = f"IF(escaped IS NULL, {_RAW_HOLDER_NAMES}, array({string_at('doc', f'$.{_HOLDER_JSON_KEY}')}))"
    return with_parsed_json(with_fallback, "escaped").selectExpr(
        f"explode({holder_names}) AS holder"
    )


def holder_prefilter(condition: str) -> str:
    """Build a SQL predicate for raw records whose ``holder`` may satisfy ``condition``, without parsing JSON."""
    return f"coalesce({_HAS_ESCAPES} OR exists({_RAW_HOLDER_NAMES}, holder -> {condition}), false)"


def well_formed_requests(log: DataFrame) -> DataFrame:
    """Return the well-formed records of ``log`` as typed requests."""
    return (
        decode_requests(log)
        .filter("well_formed")
        .selectExpr("seq", "ts", *REQUEST_FIELDS)
    )


def unknown_holders(requests: DataFrame, openings: DataFrame) -> DataFrame:
    """Summarize the requests of each holder who has no account.

    Requests are aggregated to one row per holder before the anti join with ``openings``, so a
    high-volume holder doesn't skew the join.
    """
    holder_summaries = aggregate_by(
        requests,
        ["holder"],
        "count(*) AS requests",
        "count(DISTINCT symbol) AS symbols",
        f"{money_sum('transaction_value')} AS requested_value",
        "min(seq) AS first_seq",
        "max(seq) AS last_seq",
    )
    return holder_summaries.join(
        openings.select("holder").distinct(), "holder", "left_anti"
    )


def value_mismatches(requests: DataFrame) -> DataFrame:
    """Return requests whose stated value differs from price times shares, rounded half-even to cents."""
    with_expected_value = requests.selectExpr(
        "seq",
        "holder",
        "symbol",
        "shares",
        "price",
        "transaction_value",
        f"{wide('bround(price * shares, 2)')} AS expected_value",
    )
    return with_expected_value.selectExpr(
        "*", "transaction_value - expected_value AS difference"
    ).filter("difference != 0")
