"""Build, filter, serialize and parse the instrument catalog derived from vendor responses.

A catalog has one row per ``symbol`` with ``company_name``, ``instrument_type`` and ``price``. It is
stored as a single JSON array, whose size depends on the exchange listing rather than on log volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import prevent_filter_pushdown, aggregate_by
from tallyhall.functions.json_fields import (
    array_at,
    as_money,
    number_at,
    string_at,
    with_parsed_json,
)
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.relational.latest import latest_per_key
from tallyhall.relational.timeline import Timeline, last
from tallyhall.sources.logs import REQUEST

CATALOG_COLUMNS = ("symbol", "company_name", "instrument_type", "price")


def get_current_catalog(instruments: DataFrame) -> DataFrame:
    """Return the latest catalog entry for each symbol."""
    return latest_per_key(instruments, ["symbol"], "entry_id").selectExpr(
        *CATALOG_COLUMNS
    )


def _parse_endpoint_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse the ``data`` array from each of the endpoint's responses; null if the array is missing."""
    parsed = with_parsed_json(responses.filter(f"endpoint = '{endpoint}'"), "body")
    return prevent_filter_pushdown(
        parsed.selectExpr("seq", "symbol", f"{array_at('doc', '$.data')} AS data"),
        "data",
    )


def _explode_listings(listings: DataFrame) -> DataFrame:
    entries = listings.selectExpr(
        "seq", "posexplode(data) AS (place, entry)"
    ).selectExpr(
        "seq",
        "place + 1L AS entry_no",
        f"{string_at('entry', '$.symbol')} AS symbol",
        f"{string_at('entry', '$.name')} AS company_name",
        f"{string_at('entry', '$.type')} AS instrument_type",
    )
    return entries.filter("symbol IS NOT NULL")


def listing_entries(responses: DataFrame) -> DataFrame:
    """Return one row per instrument in every saved exchange listing."""
    return _explode_listings(_parse_endpoint_responses(responses, "listing"))


def get_latest_listing(responses: DataFrame) -> DataFrame:
    """Return the latest complete listing, without prices, keeping the last entry for each symbol."""
    latest = latest_per_key(
        _parse_endpoint_responses(responses, "listing").filter("data IS NOT NULL"),
        [],
        "seq",
    )
    return latest_per_key(_explode_listings(latest), ["symbol"], "entry_no").drop(
        "seq", "entry_no"
    )


def search_results(responses: DataFrame) -> DataFrame:
    """Return each saved symbol search with its hit count and the first hit's name and type."""
    return _parse_endpoint_responses(responses, "search").selectExpr(
        "seq",
        "symbol",
        "bigint(array_size(data)) AS hits",
        f"{string_at('get(data, 0)', '$.instrument_name')} AS company_name",
        f"{string_at('get(data, 0)', '$.instrument_type')} AS instrument_type",
    )


def enrich_from_searches(symbols: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the name and type from each symbol's latest successful search; ``listed`` flags a match."""
    latest_hits = latest_per_key(
        search_results(responses).filter("hits > 0"), ["symbol"], "seq"
    )
    enriched = symbols.distinct().join(latest_hits, "symbol", "left")
    return enriched.selectExpr(
        "symbol", "company_name", "instrument_type", "seq IS NOT NULL AS listed"
    )


def with_prices(instruments: DataFrame, price_decisions: DataFrame) -> DataFrame:
    """Add the latest vendor price and a ``status``: priced, or the reason the price is missing."""
    status = """CASE WHEN NOT listed THEN 'no_hit' WHEN price IS NOT NULL THEN 'priced'
        WHEN quote_seq IS NOT NULL THEN 'refused' ELSE 'unpriced' END"""
    return instruments.join(price_decisions, "symbol", "left").selectExpr(
        *CATALOG_COLUMNS, f"{status} AS status"
    )


def parse_screen_symbols(screen_lines: DataFrame) -> DataFrame:
    """Return the distinct values of the screen list's first field, preserving whitespace and quotes."""
    return screen_lines.selectExpr(
        "substring_index(line_text, ',', 1) AS symbol"
    ).distinct()


def filter_by_screen(catalog: DataFrame, screen_lines: DataFrame) -> DataFrame:
    """Filter the catalog to instruments on the screen list."""
    return catalog.join(parse_screen_symbols(screen_lines), "symbol", "left_semi")


def resolve_watchlists(watchlist_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join each watchlist's distinct symbols to the catalog; ``found`` flags a match."""
    symbols = watchlist_lines.selectExpr("list_id", "line_text AS symbol").distinct()
    entries = symbols.join(
        prepare_lookup_table(catalog.selectExpr("*", "true AS found")), "symbol", "left"
    )
    return entries.selectExpr(
        "list_id", "symbol", "coalesce(found, false) AS found", *CATALOG_COLUMNS[1:]
    )


def serialize_catalogs(
    entries: DataFrame, keys: Sequence[str] = (), included: str = "true"
) -> DataFrame:
    """Build one catalog file ``body`` per key: a JSON array sorted by symbol, with null fields omitted."""
    entry_expr = (
        "struct(symbol, company_name AS companyName, price, instrument_type AS type)"
    )
    array_expr = f"sort_array(collect_list({entry_expr}) FILTER (WHERE {included}))"
    return aggregate_by(
        entries, keys, f"to_json({array_expr}, map('ignoreNullFields', 'true')) AS body"
    )


def parse_catalog_files(files: DataFrame) -> DataFrame:
    """Replace ``body`` with a parsed ``instruments`` array, or null if it is not a single JSON array.

    The array keeps the last element for each symbol, with its occurrence count in ``entries``.
    Deduplication happens within each row, so loading needs no shuffle.
    """
    entry_expr = f"""struct({string_at("entry", "$.symbol")} AS symbol, place,
        {string_at("entry", "$.companyName")} AS company_name, {string_at("entry", "$.type")} AS instrument_type,
        {number_at("entry", "$.price")} AS price)"""
    entries_expr = f"transform({array_at('doc', '$')}, (entry, place) -> {entry_expr})"
    other_columns = [name for name in files.columns if name != "body"]
    sorted_entries = with_parsed_json(files, "body").selectExpr(
        *other_columns,
        f"sort_array(filter({entries_expr}, entry -> entry.symbol IS NOT NULL)) AS ordered",
    )
    run_ends_expr = """filter(transform(ordered, (entry, at) -> at),
        at -> get(ordered, at + 1).symbol IS DISTINCT FROM ordered[at].symbol)"""
    instrument_expr = f"""struct(ordered[at].symbol AS symbol, ordered[at].company_name AS company_name,
        ordered[at].instrument_type AS instrument_type, {as_money("ordered[at].price")} AS price,
        bigint(at - coalesce(get(run_ends, run - 1), -1)) AS entries)"""
    parsed = sorted_entries.selectExpr("*", f"{run_ends_expr} AS run_ends").selectExpr(
        *other_columns,
        f"transform(run_ends, (at, run) -> {instrument_expr}) AS instruments",
    )
    return prevent_filter_pushdown(parsed, "instruments")


def diff_catalog_versions(files: DataFrame) -> DataFrame:
    """Return the symbols added, removed or changed between consecutive valid versions of each catalog."""
    versions = parse_catalog_files(
        files.select("file_id", "catalog_name", "body")
    ).filter("instruments IS NOT NULL")
    version_expr = "struct(file_id, instruments)"
    with_previous = Timeline.of(files, ["catalog_name"], ["file_id"]).running(
        versions, current=last(version_expr), previous=last(version_expr, before=True)
    )
    entry_pairs_expr = """map_zip_with(
        map_from_arrays(previous.instruments.symbol, previous.instruments),
        map_from_arrays(current.instruments.symbol, current.instruments),
        (symbol, old, new) -> struct(old, new))"""
    entry_pairs = with_previous.filter("previous IS NOT NULL").selectExpr(
        "file_id",
        "catalog_name",
        "previous.file_id AS previous_file_id",
        f"explode({entry_pairs_expr}) AS (symbol, side)",
    )
    has_changed = " OR ".join(
        f"side.old.{name} IS DISTINCT FROM side.new.{name}"
        for name in CATALOG_COLUMNS[1:]
    )
    return entry_pairs.selectExpr(
        "file_id",
        "symbol",
        "catalog_name",
        "previous_file_id",
        f"""CASE WHEN side.old IS NULL THEN 'added' WHEN side.new IS NULL THEN 'removed'
            WHEN {has_changed} THEN 'changed' END AS change""",
        "side.old.price AS old_price",
        "side.new.price AS new_price",
        "side.old.company_name AS old_company_name",
        "side.new.company_name AS new_company_name",
    ).filter("change IS NOT NULL")


def price_tickets(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate order tickets and add a ``status`` and, if priced, the price and value rounded to cents."""
    catalog_lookup = prepare_lookup_table(catalog.selectExpr("*", "true AS known"))
    status = """CASE WHEN holder IS NULL OR symbol IS NULL OR side IS NULL OR shares IS NULL OR shares < 1
        THEN 'invalid' WHEN known IS NULL THEN 'unknown_symbol' WHEN price IS NULL THEN 'unpriced' ELSE 'priced' END"""
    classified = (
        tickets.distinct()
        .join(catalog_lookup, "symbol", "left")
        .selectExpr("*", f"{status} AS status")
    )
    price = "bround(price * coalesce(price_factor, 1BD), 2)"
    priced_columns = {
        "company_name": "company_name",
        "instrument_type": "instrument_type",
        "price": f"CAST({price} AS decimal(38,2))",
        "transaction_value": f"CAST({price} * shares AS decimal(38,2))",
    }
    return classified.selectExpr(
        "ticket_id",
        "ts",
        "holder",
        "symbol",
        "side",
        "bigint(shares) AS shares",
        "status",
        *(
            f"IF(status = 'priced', {expr}, NULL) AS {name}"
            for name, expr in priced_columns.items()
        ),
    )


def tickets_to_requests(tickets: DataFrame) -> DataFrame:
    """Convert priced tickets to request log records keyed by holder."""
    priced = tickets.filter("status = 'priced'")
    return priced.selectExpr(
        "ticket_id AS seq", "ts", "holder AS record_key", f"{REQUEST.json} AS payload"
    )
