"""Test in-place reads of archived logs by seq range and of journals by batch."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.ordered_streams import (
    BatchReader,
    SeqRangeReader,
    stream_in_order,
)
from tallyhall.sources.ranges import HighWaterMark, split_log
from tallyhall.sources.tables import SCHEMAS, read_snapshots
from tallyhall.streaming import views, views_sql
from tallyhall.streaming.runner import (
    WITHOUT_PAUSE,
    drain,
    replay,
    writer_with_trigger,
    wait_for,
)
from tests.support import assert_same_rows, run_sql

SEQ = StructType().add("seq", "long")


def write_seqs(path: Path, seqs, **options) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({"seq": pa.array(seqs, pa.int64()), "unread": list(map(str, seqs))}),
        path,
        **options,
    )


def collect_micro_batches(
    stream_df, out: str, every: str | None = WITHOUT_PAUSE
) -> list[pa.Table]:
    batches = []
    writer = writer_with_trigger(stream_df, every).foreachBatch(
        lambda batch_df, _: batches.append(batch_df.toArrow())
    )
    (drain if every else wait_for)(writer.option("checkpointLocation", out).start())
    return batches


def extract_batch_seqs(batches: list[pa.Table]) -> list[list[int]]:
    return [sorted(batch["seq"].to_pylist()) for batch in batches]


def test_stream_resumes_at_batch_boundary_regardless_of_file_and_row_order(
    spark, tmp_path, out
):
    log_dir = tmp_path / "a log é"
    write_seqs(log_dir / "b.parquet", [7, -(2**63), 3])
    write_seqs(
        log_dir / "day=2" / "a.parquet", [2**63 - 1, 3, 5, None], write_statistics=False
    )
    write_seqs(log_dir / "_unfinished" / "c.parquet", [4])
    boundaries = [3, 5, 7, 2**63 - 1]
    assert extract_batch_seqs(
        collect_micro_batches(
            stream_in_order(spark, str(log_dir), SEQ, boundaries[:2]), out
        )
    ) == [[-(2**63), 3, 3], [5]]
    assert extract_batch_seqs(
        collect_micro_batches(
            stream_in_order(spark, str(log_dir), SEQ, boundaries), out
        )
    ) == [[7], [2**63 - 1]]


def test_log_can_be_rewritten_and_extended_between_runs(spark, tmp_path, out):
    for dir_name, seqs, expected in (
        ("first", [1, 2], [[1, 2]]),
        ("merged", [2, 9, 1, 8], [[8, 9]]),
    ):
        write_seqs(tmp_path / dir_name / "log.parquet", seqs)
        assert (
            extract_batch_seqs(
                collect_micro_batches(
                    stream_in_order(spark, f"{tmp_path}/{dir_name}", SEQ), out, None
                )
            )
            == expected
        )


def test_range_reader_prunes_row_groups_and_columns(tmp_path):
    write_seqs(tmp_path / "log.parquet", range(10_000), row_group_size=100)
    reader = SeqRangeReader(
        SEQ, {"location": tmp_path.as_uri(), "cores": "8", "cuts": "[]"}
    )
    partitions = reader.partitions({"through": 4149}, {"through": 4300})
    assert [split.group for partition in partitions for split in partition.value] == [
        41,
        42,
        43,
    ]
    table = pa.Table.from_batches(
        batch for partition in partitions for batch in reader.read(partition)
    )
    assert table.to_pydict() == {"seq": [*range(4150, 4301)]}
    assert reader.latestOffset() == {"through": 9999}


def test_stream_preserves_nested_rows_written_by_spark(
    plain_session, datasets, tmp_path, out
):
    snapshots_df = read_snapshots(plain_session, datasets["awkward"])
    snapshots_df.write.parquet(f"{tmp_path}/copy")
    (batch,) = collect_micro_batches(
        stream_in_order(
            plain_session, f"{tmp_path}/copy", SCHEMAS["account_snapshots"]
        ),
        out,
    )
    assert_same_rows(batch, snapshots_df)


def test_batch_reader_lists_only_new_journal_batches(spark, out, monkeypatch):
    for seq in range(3):
        Journal(spark, out).commit(
            {Table("log", "seq bigint"): spark.sql(f"SELECT {seq} AS seq")}
        )
    listed_dirs = []
    original_within = BatchReader._within
    monkeypatch.setattr(
        BatchReader,
        "_within",
        lambda reader, path: listed_dirs.append(path) or original_within(reader, path),
    )
    reader = BatchReader(
        SEQ, {"location": Path(out).as_uri(), "cores": "8", "tables": '["log"]'}
    )
    (partition,) = reader.partitions({"through": 1}, reader.latestOffset())
    assert [batch.to_pydict() for batch in reader.read(partition)] == [{"seq": [2]}]
    assert listed_dirs == [f"{out}/batches/0000000002/log"]


def test_split_log_detects_rows_inserted_or_replaced_below_high_water_mark(spark):
    def make_log(*seqs):
        return spark.sql(f"SELECT bigint(col) AS seq FROM explode(array{seqs})")

    initial_split = split_log(make_log(10, 20, 30, 40), 2)
    assert (initial_split.cuts, initial_split.mark[:2], initial_split.only_grown) == (
        [20, 40],
        (40, 4),
        True,
    )
    expected_append_only = {
        (10, 20, 30, 40, 50): True,
        (10, 15, 20, 30, 40): False,
        (10, 21, 30, 40): False,
    }
    assert {
        seqs: split_log(make_log(*seqs), 1, initial_split.mark).only_grown
        for seqs in expected_append_only
    } == expected_append_only
    assert split_log(make_log(1, 2).filter("false"), 3) == ([], HighWaterMark(), True)


def test_replay_runs_single_query_without_copying_input(spark, datasets, out):
    queries = []

    def start_query(outcomes_df, **options):
        queries.append(views.start_ratio_view(outcomes_df, **options))
        return queries[-1]

    replay(spark, datasets["small"], ["trade_outcomes"], start_query, out, deliveries=3)
    assert_same_rows(
        views.read_ratio_view(spark, out),
        run_sql(views_sql.ACCEPTANCE_RATIO_STREAM, datasets["small"]),
    )
    assert len(queries) == 1 and len(Journal(spark, out).batches) == 3
    assert not any(
        "accepted" in pq.read_schema(file).names
        for file in Path(out).rglob("*.parquet")
    )
