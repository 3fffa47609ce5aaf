"""What counts as a well-formed request. All broken payloads are made up for the tests."""

import json

import pytest
from pyspark.errors import PySparkException

from tallyhall.operators.quotes import classify_quotes
from tallyhall.operators.requests import (
    REQUEST_FIELDS,
    decode_requests,
    extract_candidate_holders,
)
from tallyhall.plans import audits, catalog, settlement
from tallyhall.sources.logs import request_log_from_topic, verdict_logs
from tests.support import at, money, quote, record, collect_sorted_rows


def payload(**overrides) -> str:
    trade_fields = {
        "transactionType": "BUY",
        "shares": 2,
        "price": 5,
        "transactionValue": "10",
    }
    fields = {"name": "ann", "symbol": "AAA", **trade_fields}
    return json.dumps(fields | overrides)


def decode_payloads(frame, payloads, *columns):
    log_df = frame(
        "request_log", [record(seq, text) for seq, text in enumerate(payloads)]
    )
    return [
        row[1:] for row in collect_sorted_rows(decode_requests(log_df), "seq", *columns)
    ]


def test_numbers_may_be_quoted_and_are_rounded_half_even(frame):
    cases = {
        "12.50": "12.5",
        12.5: "12.5",
        ".50": "0.5",
        "7": "7",
        "1e2": "100",
        "-0": "0",
        "0.00005": "0",
    }
    cases |= {
        "0.00015": "0.0002",
        "0.000050000001": "0.0001",
        "9999999999999.9999": "9999999999999.9999",
    }
    cases |= {
        "1.00005000000000000000000000001": "1.0001",
        "1.00014999999999999999999999999": "1.0001",
        "1e-30": "0",
    }
    cases |= {
        "100005000000000000000000000000001e-32": "1.0001",
        "1.00005000000000000000000000000": "1",
    }
    actual = decode_payloads(
        frame, [payload(transactionValue=value) for value in cases], "transaction_value"
    )
    assert actual == [(money(expected),) for expected in cases.values()]


def test_unquoted_numbers_preserve_more_than_double_precision(frame):
    text = payload(price="DIGITS").replace('"DIGITS"', "1234567890123.12345")
    assert decode_payloads(frame, [text], "price") == [(money("1234567890123.1234"),)]


def make_unquoted_payload(**literals: str) -> str:
    """Build a payload with the given field values inserted as unquoted literals."""
    return (
        payload(**{name: f"<{literal}>" for name, literal in literals.items()})
        .replace('"<', "")
        .replace('>"', "")
    )


def test_unquoted_scientific_and_high_precision_numbers_are_parsed_from_raw_text(frame):
    prices = {
        "1.2345678901234567e12": "1234567890123.4567",
        "9.9999999999999999e12": "9999999999999.9999",
    }
    prices |= {
        "1E+0002": "100",
        "1e-400": "0",
        "-0e5": "0",
        f"0.00005{'0' * 40}1": "0.0001",
        "-1e-400": None,
    }
    prices |= {"1e400": None, "01e1": None, "1e1e1": None, "1.e1": None, "[1e1]": None}
    payloads = [
        make_unquoted_payload(price=literal, note="1e5").replace('"ann"', r'"a\"1e5\\"')
        for literal in prices
    ]
    assert decode_payloads(frame, payloads, "price", "holder") == [
        (money(p), p and 'a"1e5\\') for p in prices.values()
    ]
    other_payloads = [
        make_unquoted_payload(shares="1.00000000000000001e0"),
        make_unquoted_payload(name="1e5"),
        make_unquoted_payload(shares="2e1", companyName="1e5"),
    ]
    assert decode_payloads(frame, other_payloads, "shares", "company_name") == [
        (None, None),
        (None, None),
        (20, None),
    ]


def test_quotes_catalogs_dumps_and_extra_fields_preserve_precision(
    spark, frame, tables
):
    literal = "1.2345678901234567e12"
    expected = [(money("1234567890123.4567"),)]
    account = f'{{"holder":"a","cash":{literal},"accountValue":{literal},"accountGain":0,"positions":{{}}}}'
    tables_dir = tables(
        quote_responses=[quote(1, "AAA", f'{{"price":{literal}}}')],
        catalog_files=[
            {
                "file_id": 1,
                "catalog_name": "all",
                "body": f'[{{"symbol":"A","price":{literal}}}]',
            }
        ],
        dump_lines=[
            {"line_id": 1, "run_id": 1, "dump_kind": "accounts", "line_text": account}
        ],
    )
    for job in (catalog.quote_ingest, catalog.catalog_load):
        assert collect_sorted_rows(job(spark, tables_dir), "price") == expected
    assert (
        collect_sorted_rows(
            audits.audit_account_dumps(spark, tables_dir), "account_value"
        )
        == expected
    )
    large_payload = make_unquoted_payload(route=literal, note=json.dumps([1] * 50_000))
    decoded_df = decode_requests(frame("request_log", [record(1, large_payload)]))
    accepted_df, _ = verdict_logs(
        decoded_df.selectExpr("*", "true AS accepted", "'' AS message")
    )
    assert f'"route":{literal}' in accepted_df.first().value


def test_respects_explicit_allow_duplicate_keys_setting(frame, setting):
    with setting("spark.sql.variant.allowDuplicateKeys", "false"):
        assert decode_payloads(
            frame, ['{"name":"first",' + payload()[1:]], "well_formed"
        ) == [(False,)]


def test_candidate_holders_include_every_decoded_holder(frame):
    payloads = [
        *generate_mutations(payload()),
        payload(name='Zoë "Z"'),
        payload(name="b").replace("name", r"n\u0061me"),
    ]
    payloads += [
        '{"name":"first",'
        + payload(name="c", route={"name": "desk"})[1:].replace(":", "\n: "),
        payload(name=""),
    ]
    log_df = frame(
        "request_log", [record(seq, text) for seq, text in enumerate(payloads)]
    )
    holders = set(
        collect_sorted_rows(decode_requests(log_df).filter("well_formed"), "holder")
    )
    assert (
        {("b",), ("c",), ("",)}
        < holders
        <= set(collect_sorted_rows(extract_candidate_holders(log_df)))
    )


def test_malformed_payloads_decode_to_null_fields(frame):
    invalid_amounts = [
        "1,2",
        "NaN",
        "Infinity",
        "",
        " 1",
        "1e13",
        "-0.00001",
        "1e-999999999",
        "١٢",
        None,
        True,
        [1],
    ]
    payloads = [
        *(payload(price=value) for value in invalid_amounts),
        *(
            payload(price="-1e-30"),
            payload(price=-1e-30),
            payload(shares="1.0000000000000000000000000001"),
        ),
        *(payload(shares=value) for value in (0, -1, 7.9, "many", 2**31, 10**30)),
        *(
            payload(**{name: value})
            for name in ("name", "symbol", "transactionType")
            for value in (None, 7, {})
        ),
        *(payload() + suffix for suffix in ("x", "}", "]", ",1", ",1]", payload())),
        *(
            None,
            "",
            "null",
            payload()[:-1],
            f"[{payload()}]",
            payload().replace('"', "'"),
        ),
        payload().replace("name", "Name"),
        json.dumps({"order": json.loads(payload())}),
    ]
    assert set(
        decode_payloads(
            frame, payloads, "well_formed", "holder", "side", "shares", "price"
        )
    ) == {(False, *[None] * 4)}


def test_strings_are_unescaped_and_otherwise_untouched(frame):
    text = f" {payload(name=' Zoë "Z" ', symbol='', companyName=5, type='Fund', route={'name': 'desk'})}\n"
    actual = decode_payloads(
        frame, [text], "holder", "symbol", "company_name", "instrument_type"
    )
    assert actual == [(' Zoë "Z" ', "", None, "Fund")]


def test_duplicate_keys_are_allowed_and_last_value_wins(plain_session, tables):
    def serialize_with_duplicate_keys(fields: dict) -> str:
        return f'{{"{next(iter(fields))}":"first","meta":{{"k":1,"k":2}},{json.dumps(fields)[1:]}'

    def make_lookup_response(seq, endpoint, entry):
        return quote(
            seq, "AAA", f'{{"data":[{serialize_with_duplicate_keys(entry)}]}}'
        ) | {"endpoint": endpoint}

    account = {
        "holder": "ann",
        "cash": 5,
        "accountValue": 5,
        "accountGain": 0,
        "positions": {},
    }
    dumps = [
        ("accounts", account),
        ("volume", {"stock": "AAA", "purchases": 1, "sales": 2}),
    ]
    tables_dir = tables(
        request_log=[record(1, serialize_with_duplicate_keys(json.loads(payload())))],
        quote_responses=[
            quote(1, "AAA", serialize_with_duplicate_keys({"price": "5"}))
        ],
        lookup_responses=[
            make_lookup_response(1, "listing", {"symbol": "AAA"}),
            make_lookup_response(2, "search", {"instrument_name": "A Inc"}),
        ],
        catalog_files=[
            {
                "file_id": 1,
                "catalog_name": "all",
                "body": f"[{serialize_with_duplicate_keys({'symbol': 'AAA'})}]",
            }
        ],
        dump_lines=[
            {
                "line_id": line_id,
                "run_id": 1,
                "dump_kind": kind,
                "line_text": serialize_with_duplicate_keys(fields),
            }
            for line_id, (kind, fields) in enumerate(dumps)
        ],
    )
    for job, column, value in [
        (settlement.request_decode, "holder", "ann"),
        (catalog.quote_ingest, "price", 5),
        (catalog.listing_ingest, "symbol", "AAA"),
        (catalog.symbol_search_ingest, "company_name", "A Inc"),
        (catalog.catalog_load, "symbol", "AAA"),
        (audits.audit_account_dumps, "holder", "ann"),
        (audits.volume_dump_latest, "symbol", "AAA"),
    ]:
        assert collect_sorted_rows(job(plain_session, tables_dir), column) == [(value,)]


def generate_mutations(text: str) -> list[str]:
    """Return variants of ``text`` with each character in turn deleted, or preceded or replaced by a fuzz token."""
    tokens = [
        '"',
        "\\",
        "\t",
        "\n",
        ",",
        ".",
        "0",
        "9" * 10,
        "-",
        "e",
        "}",
        "$1",
        "é",
        '"shares":1,',
    ]
    edits = [(token, skip) for token in ["", *tokens] for skip in (0, 1)]
    return [
        text[:index] + token + text[index + skip :]
        for index in range(len(text) + 1)
        for token, skip in edits
    ]


def test_request_fast_path_matches_full_parser(frame):
    fields = json.loads(
        payload(companyName="A, B", type="Fund", price=0.5, transactionValue="10.0001")
    )
    field_orderings = (fields, dict(sorted(fields.items())))
    payloads = [
        text
        for ordered_fields in field_orderings
        for text in generate_mutations(
            json.dumps(ordered_fields, separators=(",", ":"))
        )
    ]
    payloads.append(payloads[0].replace('"type"', '"name"'))
    actual = decode_payloads(frame, payloads, "well_formed", *REQUEST_FIELDS)
    assert actual == decode_payloads(
        frame, [f" {text}" for text in payloads], "well_formed", *REQUEST_FIELDS
    )
    assert 0.1 < sum(well_formed for well_formed, *_ in actual) / len(actual) < 0.9


def test_quote_fast_path_matches_full_parser(frame):
    bodies = generate_mutations('{"price":"10.00005"}') + generate_mutations(
        '{"price":1234.5}'
    )

    def classify_with_prefix(prefix):
        responses_df = frame(
            "quote_responses",
            [quote(seq, "AAA", prefix + text) for seq, text in enumerate(bodies)],
        )
        return collect_sorted_rows(
            classify_quotes(responses_df), "seq", "action", "price"
        )

    assert classify_with_prefix("") == classify_with_prefix(" ")


def test_decode_job_quarantines_malformed_payloads_unchanged(spark, tables, out):
    tables_dir = tables(
        request_log=[record(1, payload()), record(2, " {oops"), record(3, None)]
    )
    settlement.request_decode(spark, tables_dir, out)
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/decoded/part=requests"), "seq", "holder"
    ) == [(1, "ann")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/decoded/part=quarantine"), "seq", "payload"
    ) == [(2, " {oops"), (3, None)]


def test_topic_messages_get_unique_seq_preserving_offset_order_in_partitioned_mode(
    spark,
):
    messages_df = spark.createDataFrame(
        [
            (b"ann", b"third", 1, 8, at()),
            (b"bob", b"first", 0, 7, at()),
            (b"ann", b"second", 1, 7, at()),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    with pytest.raises(PySparkException, match="several partitions"):
        request_log_from_topic(messages_df).collect()
    assert collect_sorted_rows(
        request_log_from_topic(messages_df.filter("partition = 0")), "payload"
    ) == [("first",)]
    log_rows = collect_sorted_rows(
        request_log_from_topic(messages_df, partitioned=True),
        "seq",
        "record_key",
        "payload",
    )
    assert [row[1:] for row in log_rows] == [
        ("bob", "first"),
        ("ann", "second"),
        ("ann", "third"),
    ]
    assert len({row[0] for row in log_rows}) == 3
