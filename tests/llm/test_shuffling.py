from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tallyhall.llm.queries import shuffled_shards
from tallyhall.llm.shuffling import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import make_edge_case_documents, uses_python_udf
from tests.support import assert_same_rows

ROWS = make_edge_case_documents() + [
    (doc_id, f"text {doc_id % 3}") for doc_id in range(500)
]


def assert_shards_balanced_and_contiguous(rows, num_shards: int):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_fisher_yates_matches_in_memory_shuffle_and_is_uniform(spark):
    sizes = [1, 2, 5000, *[4] * 4800]
    buckets = defaultdict(list)
    for row in fisher_yates(
        spark.createDataFrame(list(enumerate(sizes)), "bucket int, n int"), seed=3
    ).collect():
        buckets[row.bucket].append(row)
    permutations = Counter()
    for bucket, steps in buckets.items():
        items = list(range(sizes[bucket]))
        for row in sorted(steps, key=lambda row: row.step):
            items[row.step], items[row.draw] = items[row.draw], items[row.step]
        assert sorted((row.place, row.step) for row in steps) == list(enumerate(items))
        permutations[tuple(items)] += len(items) == 4
    # 49.7 is the 99.9th percentile of the chi-squared distribution with 23 degrees of freedom.
    assert (
        len(+permutations) == 24
        and sum((count - 200) ** 2 / 200 for count in (+permutations).values()) < 49.7
    )


def test_assigns_one_slot_per_row_regardless_of_partitioning(table):
    documents = table(ROWS, also=["shard", "step", "copy", "fingerprint"])
    sharded = shuffle_into_shards(documents, 7, bucket_bytes=10_000)
    assert_shards_balanced_and_contiguous(sharded.collect(), 7)
    assert_same_rows(sharded.drop("shard", "slot"), documents.drop("shard"))
    assert_same_rows(
        sharded, shuffle_into_shards(documents.repartition(3), 7, bucket_bytes=10_000)
    )
    assert (
        sharded.intersect(
            shuffle_into_shards(documents, 7, seed=1, bucket_bytes=10_000)
        ).count()
        < 10
    )
    assert not uses_python_udf(sharded)


def test_duplicate_rows_are_distributed_evenly_across_buckets(table):
    sharded = shuffle_into_shards(table([(None, "again")] * 1000 + ROWS), 5)
    duplicates = sharded.withColumn("task", spark_partition_id()).filter(
        "text = 'again'"
    )
    assert all(
        150 < row["count"] < 250 for row in duplicates.groupBy("task").count().collect()
    )
    assert_shards_balanced_and_contiguous(sharded.collect(), 5)


def test_written_shards_are_sorted_by_slot(table, out):
    written = write_shards(
        shuffle_into_shards(table(ROWS), 3, bucket_bytes=20_000), out
    )
    assert written.count() == len(ROWS)
    for shard in range(3):
        files = sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_handles_fewer_rows_than_shards_and_empty_corpus(spark, corpus):
    rows = shuffled_shards(spark, corpus(documents=[(1, "é"), (2, None)])).collect()
    metadata = sorted(row[:4] + row[5:] for row in rows)
    assert metadata == [
        (1, 18, 235179326, "rows", 0, None),
        (2, 16, 0, "rows", 0, None),
    ]
    assert_shards_balanced_and_contiguous(rows, 40)
    assert shuffled_shards(spark, corpus()).collect() == []
