"""Tests that audits pass on consistent dumps and fail otherwise. All dumps and their errors are synthetic."""

import json

import pytest

from tallyhall.cli import main
from tallyhall.plans import audits
from tests.support import position, collect_sorted_rows, snapshot


def account(cash, value, gain, *position_values) -> str:
    positions = {
        f"S{i}": {"positionValue": position_value}
        for i, position_value in enumerate(position_values)
    }
    balances = {"cash": cash, "accountValue": value, "accountGain": gain}
    return json.dumps({"holder": "ann", **balances, "positions": positions})


def volume(symbol, purchases, sales) -> str:
    return json.dumps({"stock": symbol, "purchases": purchases, "sales": sales})


@pytest.fixture
def audit(spark, tmp_path, out):
    """Provide a function that writes dump files for run 7, audits them via the CLI and returns the exit code."""

    def run_audit(job, **dumps):
        (tmp_path / "dumps" / "7").mkdir(parents=True)
        for kind, lines in dumps.items():
            (tmp_path / "dumps" / "7" / f"{kind}.txt").write_text("\n".join(lines))
        return main(
            [
                job,
                "--tables",
                "",
                "--out",
                out,
                "--dump-folder",
                str(tmp_path / "dumps"),
            ],
            spark,
        )

    return run_audit


@pytest.mark.parametrize(
    ("last_line", "verdicts"),
    [
        (account(400, 1100, 100, 300, "400"), (True, True)),
        (account(400, 1001, 1, 600), (True, True)),
        (account(400, "1001.0001", "1.0001", 600), (False, True)),
        (account(400, 1100, 50, 700), (True, False)),
        (account(-1000, -1001, -2001), (True, True)),
    ],
)
def test_account_audit(spark, audit, out, last_line, verdicts):
    exit_code = audit(
        "audit_account_dumps",
        accounts=[account(1000, 1000, 0), last_line, last_line[:-9]],
    )
    assert exit_code == (0 if all(verdicts) else 1)
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/report"), "balance_ok", "deposit_ok"
    ) == [verdicts]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/unusable")) == [
        (7, 3, "accounts", last_line[:-9])
    ]


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [
        (
            [volume("A", 9, 9), volume("A", 2, 1), volume("B", 1, 0)],
            (4, 2, 4, True, True),
        ),
        ([volume("A", 2, 1)], (4, 1, 3, False, True)),
        ([], (4, 0, 0, False, False)),
        ([volume("A", 2**63 - 1, 1)], (4, 1, None, False, True)),
    ],
)
def test_trade_count_audit(spark, audit, out, volumes, expected):
    exit_code = audit(
        "audit_trade_count_dumps", counter=["9", "4", "-- end --"], volume=volumes
    )
    assert exit_code == (0 if expected[3] else 1)
    assert collect_sorted_rows(spark.read.parquet(f"{out}/report")) == [(7, *expected)]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/unusable"), "line_text") == [
        ("-- end --",)
    ]


def test_reports_first_unbalanced_snapshot_even_if_later_ones_balance(spark, tables):
    balanced = {"cash": 90, "value": 100, "positions": [position("AAA", 1, 10), None]}
    unbalanced = snapshot(2, cash=90, value=100)
    tables_dir = tables(
        account_snapshots=[
            snapshot(3, **balanced),
            unbalanced,
            unbalanced,
            snapshot(1, **balanced),
        ]
    )
    assert collect_sorted_rows(audits.snapshot_balance_audit(spark, tables_dir)) == [
        ("ann", 100, 3, 1, 0, 2, True)
    ]
