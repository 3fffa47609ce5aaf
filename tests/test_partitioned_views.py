"""Test streaming views over logs with no ordering guarantee across partitions."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tallyhall.streaming import partitioned, views
from tallyhall.streaming.runner import wait_for
from tests.support import at, collect_sorted_rows

LOGS = ("accepted", "rejected", "snapshots")


def message(log_name, holder, offset, seconds, **fields):
    value = json.dumps(
        {
            "name": holder,
            "holder": holder,
            "symbol": "AAA",
            "transactionType": "BUY",
            **fields,
        }
    )
    return log_name, {
        "partition": int(holder == "bob"),
        "offset": offset,
        "ts": at(seconds),
        "key": holder,
        "value": value,
    }


def trade(holder, offset, seconds, shares):
    return message(
        "accepted",
        holder,
        offset,
        seconds,
        shares=shares,
        transactionValue=str(10 * shares),
    )


EARLY_MESSAGES = [
    trade("ann", 0, 1, 1),
    trade("ann", 1, 5, 2),
    message("snapshots", "ann", 0, 9, accountValue=1, positions={}),
]
LATER_MESSAGES = [
    trade("ann", 2, 4, 4),
    trade("ann", 3, 60, 8),
    message("snapshots", "ann", 1, 2, accountValue=2, positions={}),
]
LAGGING_MESSAGES = [trade("bob", 0, 2, 16)]
REJECTED_MESSAGES = [
    message("rejected", "ann", 0, 0),
    message("rejected", "ann", 1, 5),
    message("rejected", "bob", 0, 1),
]


@pytest.mark.parametrize(
    "arrivals",
    [
        [EARLY_MESSAGES + LATER_MESSAGES, LAGGING_MESSAGES + REJECTED_MESSAGES],
        [REJECTED_MESSAGES + LAGGING_MESSAGES + EARLY_MESSAGES, LATER_MESSAGES],
    ],
)
def test_late_trades_are_determined_by_per_partition_watermark(
    spark, tmp_path, out, arrivals
):
    schema = StructType.fromDDL(partitioned.RECORD_SCHEMA)
    for batch_id, messages in enumerate(arrivals):
        for name in LOGS:
            (tmp_path / name).mkdir(exist_ok=True)
            table = pa.Table.from_pylist(
                [row for log_name, row in messages if log_name == name],
                to_arrow_schema(schema),
            )
            pq.write_table(table, tmp_path / name / f"{batch_id}.parquet")
        streams = (
            spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}")
            for name in LOGS
        )
        wait_for(partitioned.start_views(*streams, out=out))
    assert collect_sorted_rows(partitioned.read_views(spark, out)) == [
        ("accepted_total", "validCount", None, 5, None),
        ("accounts", "ann", None, 0, 2.0),
        ("ratio", "ann", None, 2, 0.6),
        ("rejected_total", "invalidCount", None, 3, None),
        ("volume", "AAA", None, 31, 10.0),
        ("window", "AAA", at(0), 17, 10.0),
        ("window", "AAA", at(5), 2, 10.0),
        ("window", "AAA", at(60), 8, 10.0),
    ]


def test_reaggregates_only_windows_updated_by_batch(spark, tmp_path, out, monkeypatch):
    input_row_counts = []
    original_window_sums = partitioned._window_sums
    monkeypatch.setattr(
        partitioned,
        "_window_sums",
        lambda df: input_row_counts.append(df.count()) or original_window_sums(df),
    )
    schema = "accepted boolean, partition int, offset bigint, ts timestamp, "
    schema += "symbol string, shares int, transaction_value int"
    for offsets in (range(3), range(3, 10)):
        trades = [
            (True, 0, offset, at(offset // 2 * 5), "AAA", 1, 10) for offset in offsets
        ]
        spark.createDataFrame(trades, schema).write.parquet(
            f"{tmp_path}/log", mode="append"
        )
        wait_for(
            partitioned.start_window_view(
                spark.readStream.schema(schema).parquet(f"{tmp_path}/log"), out=out
            )
        )
    assert input_row_counts == [3, 7, 2]
    assert collect_sorted_rows(
        views.read_window_view(spark, out), "window_start", "trades"
    ) == [(at(5 * n), 2) for n in range(5)]
