"""Instrument catalog jobs: vendor response ingestion, refreshes, exports and order pricing."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import catalogs, quotes
from tallyhall.sources.journal import Journal
from tallyhall.sources.outputs import run_concurrently, replacing, save
from tallyhall.sources.ranges import seq_ranges
from tallyhall.sources.tables import read_for_parsing, read_table
from tallyhall.sources.text_files import (
    read_catalog_files,
    read_screen_list,
    read_watchlists,
)
from tallyhall.workspace import cached, resolve_output_dir

FULL_CATALOG = "catalog"
SCREENED_CATALOG = "screened_catalog"


def write_catalogs(out: str, catalogs_by_name: dict[str, DataFrame]) -> None:
    """Overwrite each ``out/NAME`` directory with a single file containing the catalog as a JSON array."""
    spark = next(iter(catalogs_by_name.values())).sparkSession

    def write_catalog(name: str) -> None:
        with replacing(spark, f"{out}/{name}") as target:
            catalogs.serialize_catalogs(catalogs_by_name[name]).write.text(target)

    run_concurrently(spark, write_catalog, catalogs_by_name)


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load the catalog stored at ``path``."""
    parsed = catalogs.parse_catalog_files(
        spark.read.text(path, wholetext=True).toDF("body")
    )
    return parsed.selectExpr("inline(instruments)").selectExpr(
        *catalogs.CATALOG_COLUMNS
    )


def _load_classified_quotes(spark: SparkSession, tables: str) -> DataFrame:
    return quotes.classify_quotes(read_for_parsing(spark, tables, "quote_responses"))


def _load_watchlists(spark: SparkSession, tables: str, files: str | None) -> DataFrame:
    return (
        read_watchlists(spark, files)
        if files
        else read_table(spark, tables, "watchlist_lines")
    )


def _load_screen_list(spark: SparkSession, tables: str, files: str | None) -> DataFrame:
    return (
        read_screen_list(spark, files)
        if files
        else read_table(spark, tables, "screen_lines")
    )


def listing_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the stored exchange listings into one row per listed instrument."""
    return catalogs.listing_entries(read_table(spark, tables, "lookup_responses"))


def symbol_search_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the queried symbol's name and type from the first result of each stored search."""
    return catalogs.search_results(read_table(spark, tables, "lookup_responses"))


def quote_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the stored quote responses as valid prices, retries, rejected symbols or errors."""
    return (
        _load_classified_quotes(spark, tables)
        .selectExpr("seq", "symbol", "ts", "action", "price")
        .distinct()
    )


def catalog_refresh_from_listing(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    screen_files: str | None = None,
    refresh: bool = True,
) -> DataFrame:
    """Rebuild the full and screened catalogs from the latest listing, then reload and return them.

    Rejected and unpriced symbols are written to the ``left_out`` table. If ``refresh`` is false,
    load the existing catalogs from ``out`` without rebuilding them.
    """
    out = resolve_output_dir(spark, "catalog_refresh_from_listing", out)
    if refresh:
        latest_listing = catalogs.get_latest_listing(
            read_table(spark, tables, "lookup_responses")
        )
        decisions = quotes.latest_quote_decisions(
            _load_classified_quotes(spark, tables)
        )
        with cached(
            catalogs.with_prices(
                latest_listing.selectExpr("*", "true AS listed"), decisions
            )
        ) as instruments:
            priced = instruments.filter("status = 'priced'")
            screened = catalogs.filter_by_screen(
                priced, _load_screen_list(spark, tables, screen_files)
            )
            write_catalogs(out, {FULL_CATALOG: priced, SCREENED_CATALOG: screened})
            save(
                out,
                left_out=instruments.filter("status != 'priced'").select(
                    "symbol", "status"
                ),
            )
    screen_flags = load_catalog(spark, f"{out}/{SCREENED_CATALOG}").selectExpr(
        "symbol", "true AS on_screen"
    )
    flagged_catalog = load_catalog(spark, f"{out}/{FULL_CATALOG}").join(
        screen_flags, "symbol", "left"
    )
    return flagged_catalog.selectExpr(
        *catalogs.CATALOG_COLUMNS, "coalesce(on_screen, false) AS on_screen"
    )


def catalog_refresh_from_search(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    list_files: str | None = None,
) -> DataFrame:
    """Build a priced catalog of all watchlist symbols from search results, then reload and return it.

    Unmatched, rejected and unpriced symbols are written to the ``left_out`` table.
    """
    out = resolve_output_dir(spark, "catalog_refresh_from_search", out)
    watchlist_symbols = _load_watchlists(spark, tables, list_files).selectExpr(
        "line_text AS symbol"
    )
    enriched = catalogs.enrich_from_searches(
        watchlist_symbols, read_table(spark, tables, "lookup_responses")
    )
    with cached(
        catalogs.with_prices(
            enriched,
            quotes.latest_quote_decisions(_load_classified_quotes(spark, tables)),
        )
    ) as instruments:
        write_catalogs(out, {FULL_CATALOG: instruments.filter("status = 'priced'")})
        save(
            out,
            left_out=instruments.filter("status != 'priced'").select(
                "symbol", "status"
            ),
        )
    return load_catalog(spark, f"{out}/{FULL_CATALOG}")


def catalog_screen(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    screen_files: str | None = None,
) -> DataFrame:
    """Filter the stored catalog to instruments on the mid-to-large-cap list and export the result."""
    catalog = catalogs.get_current_catalog(read_table(spark, tables, "instruments"))
    screened = catalogs.filter_by_screen(
        catalog, _load_screen_list(spark, tables, screen_files)
    )
    write_catalogs(
        resolve_output_dir(spark, "catalog_screen", out), {SCREENED_CATALOG: screened}
    )
    return screened


def watchlist_catalog_export(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    list_files: str | None = None,
) -> DataFrame:
    """Export a filtered catalog per watchlist, and return each list's symbols with their catalog entries.

    There are too many watchlists to write one file each, so the ``catalogs`` table stores one JSON
    array per list. Unmatched symbols are written to the ``not_found`` table.
    """
    catalog = catalogs.get_current_catalog(read_table(spark, tables, "instruments"))
    entries = catalogs.resolve_watchlists(
        _load_watchlists(spark, tables, list_files), catalog
    )
    out = resolve_output_dir(spark, "watchlist_catalog_export", out)
    entries = save(out, entries=entries)["entries"]
    save(
        out,
        catalogs=catalogs.serialize_catalogs(entries, ["list_id"], included="found"),
        not_found=entries.filter("NOT found").select("list_id", "symbol"),
    )
    return entries


def catalog_load(
    spark: SparkSession, tables: str, out: str | None = None, files: str | None = None
) -> DataFrame:
    """Load the stored catalog files, or those at ``files``, keeping the last entry per symbol in each.

    Files that do not parse as a single JSON array are recorded in the ``unreadable`` table.
    """
    raw_files = (
        read_catalog_files(spark, files)
        if files
        else read_for_parsing(spark, tables, "catalog_files")
    )
    with cached(catalogs.parse_catalog_files(raw_files)) as parsed:
        entries = parsed.selectExpr(
            "file_id", "catalog_name", "inline(instruments)"
        ).selectExpr(
            "file_id",
            "symbol",
            "catalog_name",
            "company_name",
            "instrument_type",
            "price",
            "entries",
        )
        malformed = parsed.filter("instruments IS NULL").drop("instruments")
        return save(
            resolve_output_dir(spark, "catalog_load", out),
            entries=entries,
            unreadable=malformed,
        )["entries"]


def catalog_changes(spark: SparkSession, tables: str) -> DataFrame:
    """List the instruments added, removed or changed between successive versions of each catalog."""
    return catalogs.diff_catalog_versions(
        read_for_parsing(spark, tables, "catalog_files")
    )


def order_pricing_publish(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Price the order tickets from the catalog, and return every ticket with its status.

    Priced tickets are published in the request log format, ready for settlement. All other tickets
    are written to the ``quarantine`` table.
    """
    catalog = catalogs.get_current_catalog(read_table(spark, tables, "instruments"))
    out = resolve_output_dir(spark, "order_pricing_publish", out)
    tickets = save(
        out,
        tickets=catalogs.price_tickets(
            read_table(spark, tables, "order_tickets"), catalog
        ),
    )["tickets"]
    rejected = tickets.filter("status != 'priced'").drop(
        "company_name", "instrument_type", "price", "transaction_value"
    )
    save(out, request_log=catalogs.tickets_to_requests(tickets), quarantine=rejected)
    return tickets.drop("ts")


def price_history_intervals(
    spark: SparkSession, tables: str, out: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge vendor quote responses into the stored price history (SCD Type 2), and return it."""
    history = Journal(spark, resolve_output_dir(spark, "price_history_intervals", out))
    for batch in seq_ranges(read_table(spark, tables, "quote_responses"), batches):
        quotes.merge_price_history(history, batch)
    return quotes.read_price_history(history)


def quote_retry_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the retry count, duration and outcome of each vendor throttling period per symbol."""
    return quotes.find_throttling_periods(read_table(spark, tables, "quote_responses"))
