"""What the catalog jobs write. All broken files and responses are made up for the tests."""

import json
from pathlib import Path

from tallyhall.operators.requests import well_formed_requests
from tallyhall.plans import catalog
from tests.support import at, money, quote, collect_sorted_rows

INSTRUMENTS = [
    {"entry_id": 1, "symbol": "B", "company_name": "Old", "price": money(1)},
    {
        "entry_id": 2,
        "symbol": "B",
        "company_name": "Beta, Inc.",
        "price": money("10.125"),
        "instrument_type": "Fund",
    },
    {"entry_id": 3, "symbol": "A"},
]
BETA = {"symbol": "B", "companyName": "Beta, Inc.", "price": 10.125, "type": "Fund"}
QUOTES = [
    quote(1, "B", {"price": "10.125"}),
    quote(2, "A", {"price": 2}),
    quote(3, "GONE", {"price": 3}),
    quote(4, "GONE", {"code": 400}),
    quote(5, "SLOW", {"code": 400}, status=429),
]


def lines(*texts, list_id=1):
    return [
        {"line_id": 100 * list_id + n, "list_id": list_id, "line_text": text}
        for n, text in enumerate(texts)
    ]


def read_catalog_file(catalog_dir: str):
    [file] = Path(catalog_dir).glob("part-*")
    return json.loads(file.read_text())


def test_listing_refresh_writes_both_catalogs_and_supports_reload(spark, tables, out):
    unnamed_entries = [{"symbol": symbol} for symbol in ("GONE", "SLOW", "A")]
    entries = [{"symbol": "B", "name": "Beta, Inc.", "type": "Fund"}, *unnamed_entries]
    listings = [quote(1, None, {"data": entries}), quote(2, None, '{"data": [{"sym')]
    tables_dir = tables(
        lookup_responses=[listing | {"endpoint": "listing"} for listing in listings],
        quote_responses=QUOTES,
        screen_lines=lines("Symbol,Name", "B,Beta", "GONE"),
    )
    refreshed_rows = collect_sorted_rows(
        catalog.catalog_refresh_from_listing(spark, tables_dir, out)
    )
    assert read_catalog_file(f"{out}/catalog") == [{"symbol": "A", "price": 2}, BETA]
    assert read_catalog_file(f"{out}/screened_catalog") == [BETA]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/left_out")) == [
        ("GONE", "refused"),
        ("SLOW", "unpriced"),
    ]
    assert (
        collect_sorted_rows(
            catalog.catalog_refresh_from_listing(spark, tables(), out, refresh=False)
        )
        == refreshed_rows
    )

    assert catalog.catalog_refresh_from_listing(spark, tables(), out).count() == 0
    assert read_catalog_file(f"{out}/catalog") == []


def test_search_refresh_reports_exclusion_reasons_for_watchlist_symbols(
    spark, tables, out
):
    hit = {
        "data": [
            {
                "symbol": "OTHER",
                "instrument_name": "Beta, Inc.",
                "instrument_type": "Fund",
            },
            {},
        ]
    }
    searches = [
        quote(seq, name, hit) | {"endpoint": "search"}
        for seq, name in enumerate(["B", "GONE", "SLOW"])
    ]
    tables_dir = tables(
        watchlist_lines=lines("A", "B", "GONE", "SLOW"),
        lookup_responses=searches,
        quote_responses=QUOTES,
    )
    catalog.catalog_refresh_from_search(spark, tables_dir, out)
    assert read_catalog_file(f"{out}/catalog") == [BETA]
    expected_exclusions = [("A", "no_hit"), ("GONE", "refused"), ("SLOW", "unpriced")]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{out}/left_out"))
        == expected_exclusions
    )


def test_screening_reads_list_file_and_omits_null_fields(spark, tables, tmp_path, out):
    (tmp_path / "screen.csv").write_bytes(
        b'Symbol,Name\r\nB,"Beta, Inc."\r\nB\r\nA\r\nNONE,x'
    )
    catalog.catalog_screen(
        spark, tables(instruments=INSTRUMENTS), out, str(tmp_path / "screen.csv")
    )
    assert read_catalog_file(f"{out}/screened_catalog") == [{"symbol": "A"}, BETA]


def test_exports_one_catalog_per_watchlist_and_overwrites_on_rerun(spark, tables, out):
    catalog.watchlist_catalog_export(
        spark,
        tables(instruments=INSTRUMENTS, watchlist_lines=lines("A", list_id=9)),
        out,
    )
    watchlists = lines("B", "A", "B", "b") + lines("NONE", list_id=2)
    catalog.watchlist_catalog_export(
        spark, tables(instruments=INSTRUMENTS, watchlist_lines=watchlists), out
    )
    exported = {
        list_id: json.loads(body)
        for list_id, body in collect_sorted_rows(spark.read.parquet(f"{out}/catalogs"))
    }
    assert exported == {1: [{"symbol": "A"}, BETA], 2: []}
    assert collect_sorted_rows(spark.read.parquet(f"{out}/not_found")) == [
        (1, "b"),
        (2, "NONE"),
    ]


def test_loads_catalog_directory_and_reports_unreadable_files(spark, tmp_path, out):
    catalog_dir = tmp_path / "main list"
    catalog_dir.mkdir()
    bodies = [
        json.dumps([BETA, 7, {"symbol": "B", "price": "3"}], indent=2),
        "",
        json.dumps([BETA])[:-1],
        "[]",
    ]
    for i, body in enumerate(bodies):
        (catalog_dir / f"{i}.json").write_text(body)
    catalog_df = catalog.catalog_load(spark, "", out, files=str(catalog_dir))
    assert collect_sorted_rows(catalog_df) == [(1, "B", "main list", None, None, 3, 2)]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/unreadable"), "file_id") == [
        (2,),
        (3,),
    ]


def test_priced_tickets_are_deduplicated_and_published_as_requests(spark, tables, out):
    ticket = {
        "ticket_id": 1,
        "ts": at(),
        "holder": "ann",
        "symbol": "B",
        "side": "BUY",
        "shares": 5,
    }
    bad_tickets = [
        ticket | {"ticket_id": 2, "symbol": "A"},
        ticket | {"ticket_id": 3, "shares": 0},
    ]
    catalog.order_pricing_publish(
        spark,
        tables(instruments=INSTRUMENTS, order_tickets=[ticket, ticket, *bad_tickets]),
        out,
    )
    log_df = spark.read.parquet(f"{out}/request_log")
    [(key, payload)] = collect_sorted_rows(log_df, "record_key", "payload")
    trade_fields = {
        "name": "ann",
        "transactionType": "BUY",
        "shares": 5,
        "price": 10.12,
        "transactionValue": "50.60",
    }
    assert (key, json.loads(payload)) == ("ann", BETA | trade_fields)
    assert well_formed_requests(log_df).count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine"), "ticket_id", "status"
    ) == [(2, "unpriced"), (3, "invalid")]
