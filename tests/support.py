"""Helpers for building small input tables and comparing results."""

import datetime
import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.sources.tables import SCHEMAS

MARKET_OPEN = datetime.datetime(2024, 3, 4, 14, 30, tzinfo=datetime.UTC)


def at(seconds: float = 0, *, days: int = 0) -> datetime.datetime:
    """Return the timestamp at the given offset from ``MARKET_OPEN``."""
    return MARKET_OPEN + datetime.timedelta(days=days, seconds=seconds)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def opening(opening_id, holder, deposit) -> dict:
    return {"opening_id": opening_id, "holder": holder, "deposit": money(deposit)}


def record(seq, payload, ts=None) -> dict:
    return {"seq": seq, "ts": ts or at(), "record_key": None, "payload": payload}


def request(
    seq, holder, symbol, side, shares, price, value=None, ts=None, **extra_fields
) -> dict:
    """Build a request log record. ``value`` defaults to ``price * shares``."""
    value = money(price) * shares if value is None else value
    fields = {
        "name": holder,
        "symbol": symbol,
        "transactionType": side,
        "shares": shares,
        "price": str(price),
    }
    return record(
        seq, json.dumps(fields | {"transactionValue": str(value)} | extra_fields), ts
    )


def outcome(
    seq,
    holder="ann",
    symbol="AAA",
    side="BUY",
    shares=1,
    price=10,
    *,
    value=None,
    ts=None,
    accepted=True,
):
    """Build a trade outcome row. ``value`` defaults to ``price * shares``."""
    return {
        "seq": seq,
        "ts": ts or at(),
        "accepted": accepted,
        "holder": holder,
        "symbol": symbol,
        "side": side,
        "shares": shares,
        "price": money(price),
        "transaction_value": (
            money(price or 0) * shares if value is None else money(value)
        ),
    }


def position(symbol, shares=1, price=10) -> dict:
    value = None if shares is None or price is None else money(price) * shares
    return {
        "symbol": symbol,
        "shares": shares,
        "price": money(price),
        "gain": money(0),
        "position_value": value,
    }


def snapshot(
    seq, holder="ann", cash=100, value=100, gain=0, positions=(), ts=None
) -> dict:
    balances = {
        "cash": money(cash),
        "account_value": money(value),
        "account_gain": money(gain),
    }
    return {
        "seq": seq,
        "ts": ts or at(),
        "holder": holder,
        **balances,
        "positions": list(positions),
    }


def quote(seq, symbol, body, status=200, ts=None) -> dict:
    body = json.dumps(body) if isinstance(body, dict) else body
    return {
        "seq": seq,
        "ts": ts or at(),
        "symbol": symbol,
        "http_status": status,
        "body": body,
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    sort_indices = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: _row_sort_key([row[i] for i in sort_indices]))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-10)
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        (df := df.select("*")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
