"""Ledger outputs are written directly by the settlement tasks and must match what Spark would write."""

import json
from shutil import copy

import pytest

from tallyhall.operators import account_fold, ledger
from tallyhall.settings import LEDGER_SLICE_ROWS
from tallyhall.sources import journal, logs
from tests.support import opening, record, request, collect_sorted_rows

# Synthetic names covering each class of escaped and unescaped JSON character.
NAMES = ["ann", 'a"b\\c/', "\b\t\n\f\r\x00\x1f\x7f", "é 😀"]
OPENINGS = [
    opening(i, name, 9_000_000_000_000) for i, name in enumerate([*NAMES, "idle"])
]


def plain(seq, holder, side):
    fields = {
        "name": holder,
        "symbol": "AAA",
        "companyName": "A",
        "type": "T",
        "transactionType": side,
        "shares": 2,
    }
    return record(
        seq,
        json.dumps(
            fields | {"price": 3, "transactionValue": "6"}, separators=(",", ":")
        ),
    )


LOG = [
    *(
        request(
            n,
            NAMES[n % 4],
            NAMES[n % 3],
            "BUY" if n % 5 else "SELL",
            1 + n % 2,
            n % 7 / 16,
            type=NAMES[n % 4],
        )
        for n in range(60)
    ),
    request(
        60,
        "ann",
        "BIG",
        "BUY",
        2**31 - 1,
        9_999_999_999_999,
        value=1,
        companyName=NAMES[2],
    ),
    request(61, "ann", "BIG", "SELL", 1, "0.0001"),
    request(62, "ann", "BIG", "BUY", 1, 9_999_999_999_999),
    *(
        plain(63 + n, holder, side)
        for n, (holder, side) in enumerate(
            [("ann", "SELL"), ("ann", "BUY"), ("x", "BUY")]
        )
    ),
    record(66, "{"),
    record(67, None),
]


def test_settlement_json_matches_spark_serialization(frame, monkeypatch):
    monkeypatch.setattr(account_fold, "BATCH_POSITIONS", 10)
    columns = [field.column for field in logs.VERDICT.fields]
    columns += [
        "outcome",
        "cash",
        "account_value",
        "account_gain",
        "positions",
        "verdict",
        "snapshot",
    ]
    accounts_df = ledger.create_accounts(frame("account_openings", OPENINGS))
    settled_df = ledger.settle(frame("request_log", LOG), accounts_df, columns)
    json_df = settled_df.selectExpr(
        "* EXCEPT (positions)", f"{ledger.VALUED_POSITIONS} AS positions"
    ).selectExpr(
        "verdict",
        "snapshot",
        f"IF(outcome = 'quarantined', NULL, {logs.VERDICT.json})",
        f"IF(outcome = 'accepted', {logs.ACCOUNT_JSON}, NULL)",
    )
    rows = json_df.collect()
    assert len(rows) == len(LOG) and [row[:2] for row in rows] == [
        row[2:] for row in rows
    ]


def test_only_skewed_holder_requests_are_materialized_for_slicing(
    frame, setting, monkeypatch
):
    written_dfs = []
    original_write_table = ledger.write_table
    monkeypatch.setattr(
        ledger,
        "write_table",
        lambda *args: written_dfs.append(original_write_table(*args))
        or written_dfs[-1],
    )
    requests = [
        plain(seq, "ann" if seq % 2 else f"other {seq}", "BUY") for seq in range(400)
    ]
    requests.append(
        record(400, plain(0, "ann", "BUY")["payload"].replace("ann", r"ann"))
    )
    accounts_df = ledger.create_accounts(
        frame("account_openings", [opening(1, "ann", 2000)])
    )
    with setting(LEDGER_SLICE_ROWS.key, 50):
        settled_df = ledger.settle(
            frame("request_log", requests), accounts_df, ["seq", "cash"], once=True
        )
    assert collect_sorted_rows(written_dfs[0], "holder") == [("ann",)] * 201
    assert collect_sorted_rows(settled_df)[-3:] == [(398, None), (399, 800), (400, 794)]
