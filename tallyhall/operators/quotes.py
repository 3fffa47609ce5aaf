"""Classify stored price vendor responses and build the price history from them."""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import (
    MONEY,
    prevent_filter_pushdown,
    aggregate_by,
    union_by_name,
)
from tallyhall.functions.json_fields import (
    EXACT_NUMBER,
    as_money,
    number_at,
    with_parsed_json,
)
from tallyhall.functions.times import micros_between
from tallyhall.relational.timeline import Timeline, last
from tallyhall.sources.journal import Journal, Table
from tallyhall.workspace import cached

# The vendor's HTTP status for rate limiting, and its body error code for a symbol it doesn't price.
THROTTLED_STATUS = 429
REFUSAL_ERROR_CODE = 400

# Fast path for the most common response format, which avoids the cost of JSON parsing.
_SIMPLE_PRICE_PATTERN = r'^[{]"price":("?)([1-9][0-9]{0,12}(?:[.][0-9]{1,12})?)\1[}]\z'

# Closed intervals are immutable and append-only. Each batch rewrites the open intervals, one per symbol:
# the price is null while the symbol is refused, and ``last_seq`` is the high-water mark of merged responses.
PRICE_HISTORY = Table(
    "price_history",
    f"from_seq bigint, symbol string, price {MONEY}, quotes bigint, valid_from timestamp, "
    "to_seq bigint, valid_to timestamp",
)
OPEN_INTERVALS = Table(
    "open_intervals",
    f"from_seq bigint, symbol string, price {MONEY}, quotes bigint, valid_from timestamp, last_seq bigint",
)


def classify_quotes(responses: DataFrame) -> DataFrame:
    """Add an ``action`` (keep, retry, drop or error) and the parsed ``price`` to ``responses``."""
    extracted = responses.selectExpr(
        "*", f"nullif(regexp_extract(body, r'{_SIMPLE_PRICE_PATTERN}', 2), '') AS plain"
    )
    with_fallback = extracted.selectExpr(
        "*", "IF(plain IS NULL, body, NULL) AS irregular"
    )
    parsed = with_parsed_json(with_fallback, "irregular").selectExpr(
        *responses.columns,
        f"coalesce(CAST(plain AS {EXACT_NUMBER}), {number_at('doc', '$.price')}) AS price",
        f"{number_at('doc', '$.code')} AS code",
    )
    with_price = parsed.selectExpr(
        *responses.columns, "code", f"{as_money('price')} AS price"
    )
    action = f"""CASE WHEN price IS NOT NULL THEN 'keep' WHEN http_status = {THROTTLED_STATUS} THEN 'retry'
        WHEN code = {REFUSAL_ERROR_CODE} THEN 'drop' ELSE 'error' END"""
    return prevent_filter_pushdown(
        with_price.selectExpr(*responses.columns, f"{action} AS action", "price"),
        "action",
        "price",
    )


def filter_decisive_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the classified responses that price or refuse their symbol. Refusals have a null price."""
    return quotes.filter("action IN ('keep', 'drop')")


def latest_quote_decisions(quotes: DataFrame) -> DataFrame:
    """Return the ``quote_seq`` and ``price`` of the latest response that priced or refused each symbol."""
    return aggregate_by(
        filter_decisive_quotes(quotes),
        ["symbol"],
        "max(seq) AS quote_seq",
        "max_by(price, seq) AS price",
    )


def latest_market_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest positive ``price`` for each symbol."""
    return aggregate_by(
        quotes.filter("price > 0"), ["symbol"], "max_by(price, seq) AS price"
    )


def find_throttling_periods(responses: DataFrame) -> DataFrame:
    """Find each run of consecutive throttled calls for a symbol, and the response that ended it."""
    quotes = (
        classify_quotes(responses).select("symbol", "seq", "ts", "action").distinct()
    )
    with_period_end = Timeline.of(responses, ["symbol"]).running(
        quotes,
        backward=True,
        ending=last("IF(action = 'retry', NULL, struct(seq, ts, action))"),
    )
    periods = aggregate_by(
        with_period_end.filter("action = 'retry'"),
        ["symbol", "ending"],
        "min(seq) AS first_seq",
        "min_by(ts, seq) AS first_ts",
        "count(*) AS retries",
    )
    wait_expr = f"{micros_between('first_ts', 'ending.ts')} AS wait_us"
    return periods.selectExpr(
        "first_seq", "symbol", "retries", "ending.action AS final_action", wait_expr
    )


def price_intervals(responses: DataFrame, open_intervals: DataFrame) -> DataFrame:
    """Collapse consecutive equal prices per symbol into intervals, continuing from and including all ``open_intervals``.

    Responses that an open interval already covers are ignored.
    """
    high_water_marks = open_intervals.select("symbol", "last_seq")
    decisions = filter_decisive_quotes(classify_quotes(responses)).join(
        high_water_marks, "symbol", "left"
    )
    new_quotes = (
        decisions.filter("last_seq IS NULL OR seq > last_seq")
        .select("symbol", "seq", "ts", "price")
        .distinct()
    )
    events = union_by_name(
        new_quotes.selectExpr(
            "symbol",
            "price",
            "seq",
            "seq AS from_seq",
            "ts AS valid_from",
            "1L AS quotes",
        ),
        open_intervals.withColumnRenamed("last_seq", "seq"),
    )
    timeline = Timeline.of(responses, ["symbol"])
    with_previous = timeline.running(
        events, previous=last("struct(price)", before=True)
    )
    price_change = "IF(previous IS NULL OR previous.price IS DISTINCT FROM price, struct(from_seq, valid_from), NULL)"
    return aggregate_by(
        timeline.running(
            with_previous, backward=True, successor=last(price_change, before=True)
        ),
        [
            "symbol",
            "price",
            "successor.from_seq AS to_seq",
            "successor.valid_from AS valid_to",
        ],
        "min(from_seq) AS from_seq",
        "min_by(valid_from, from_seq) AS valid_from",
        "sum(quotes) AS quotes",
        "max(seq) AS last_seq",
    )


def merge_price_history(history: Journal, responses: DataFrame) -> None:
    """Merge a batch of responses into the stored price history. The merge is idempotent."""
    with cached(
        price_intervals(responses, history.newest(OPEN_INTERVALS))
    ) as intervals:
        history.commit(
            {
                PRICE_HISTORY: intervals.filter(
                    "to_seq IS NOT NULL AND price IS NOT NULL"
                ),
                OPEN_INTERVALS: intervals.filter("to_seq IS NULL"),
            }
        )


def read_price_history(history: Journal) -> DataFrame:
    """Read all stored price intervals. Current intervals have a null ``to_seq`` and ``valid_to``."""
    current = (
        history.newest(OPEN_INTERVALS).filter("price IS NOT NULL").drop("last_seq")
    )
    return union_by_name(history.read(PRICE_HISTORY), current)
