"""Tests for partitioning a streaming micro-batch across tasks."""

from pyspark.sql.types import StructType

from tallyhall.sources.ordered_streams import BatchReader, FileSplit


def test_large_batch_is_partitioned_evenly_into_full_task_waves(tmp_path, monkeypatch):
    splits = [FileSplit(str(i), 1024 * 1024) for i in range(240)]
    monkeypatch.setattr(BatchReader, "pieces", lambda reader, first, last: splits)
    reader = BatchReader(
        StructType(), {"location": tmp_path.as_uri(), "cores": "12", "tables": "[]"}
    )
    partitions = [
        partition.value
        for partition in reader.partitions({"through": -1}, {"through": 0})
    ]
    assert [len(partition) for partition in partitions] == [10] * 24
    assert [split for partition in partitions for split in partition] == splits
