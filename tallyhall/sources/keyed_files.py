"""A Parquet layout for key lookups that lets Spark's native scan skip most files and row groups.

A keyed table consists of a few runs, oldest first. A sorted run is partitioned by the key's hash slot,
so the files for given keys can be located without a listing. Each file is sorted by key, in small row
groups with a Bloom filter each, so a pushed-down IN predicate reads about one row group per key.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhall.settings import KEYED_FILE_BYTES
from tallyhall.sources import folders

GROUP_ROWS = 256

# For every row group, a scan seeks to the indexes and filters at the end of the file and reads ahead through those of
# the other groups. So the bytes read grow quadratically with the number of row groups per file.
FILE_GROUPS = 128

# Each row group is a single page, so page indexes cannot skip any data.
READ_OPTIONS = {"parquet.filter.columnindex.enabled": False}

# Runs of similar size are compacted once there are this many.
MERGED_RUNS = 8

# Lookups with more keys than this still prune files, but not the row groups within them.
MOST_PUSHED_KEYS = 20_000

# Beyond a few keys, pushdown prunes almost nothing if there are more keys than the table has row groups of this size.
_FEW_KEYS = 1_000
_LEAST_GROUP_BYTES = 2 * 1024

# Each row group is tested against every lookup key, so its Bloom filter needs an unusually low false positive rate.
_FALSE_POSITIVES = 1e-6

# A run below this fraction of the target file size is cheaper to scan in full than to sort.
_UNSORTED_SHARE = 1 / 16


class RunInfo(NamedTuple):
    """Metadata for a run in a ``folder`` of one ``batch``. Sorted runs have ``slots``; ``gaps`` are the empty ones."""

    batch: int
    folder: str
    size: int
    slots: int = 0
    gaps: Sequence[int] = ()


def select_runs_to_compact(
    spark: SparkSession, runs: Sequence[RunInfo], key: str | None
) -> Sequence[RunInfo]:
    """Return the most recent runs that should be compacted into one, if any.

    A run is included only when the newer runs total at least half its size. So small batches never
    rewrite a large table, and the number of runs grows logarithmically with table size.
    """
    count = 1
    while count < len(runs) and runs[-count - 1].size <= 2 * sum(
        run.size for run in runs[-count:]
    ):
        count += 1
    if count >= MERGED_RUNS:
        return runs[-count:]
    return (
        runs[-1:]
        if key and runs[-1].size > _UNSORTED_SHARE * KEYED_FILE_BYTES.get(spark)
        else []
    )


def write_run(
    df: DataFrame, key: str | None, path: str, planned_run: RunInfo
) -> RunInfo:
    """Write ``df`` as a run, sorted for lookups if ``key`` is given. ``planned_run.size`` is an estimate."""
    spark = df.sparkSession
    if key is None:
        df.write.parquet(path)
        return planned_run._replace(size=folders.size_in_bytes(spark, path))
    slots = 1 << (planned_run.size // KEYED_FILE_BYTES.get(spark)).bit_length()
    write_options = {
        "parquet.block.row.count.limit": GROUP_ROWS,
        "maxRecordsPerFile": FILE_GROUPS * GROUP_ROWS,
        f"parquet.enable.dictionary#{key}": False,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": GROUP_ROWS,
        f"parquet.bloom.filter.fpp#{key}": _FALSE_POSITIVES,
    }
    partitioned_df = df.selectExpr(
        "*", f"{_hash_slot_expr(key, slots)} AS slot"
    ).repartition("slot")
    partitioned_df.sortWithinPartitions("slot", key).write.options(
        **write_options
    ).parquet(path, partitionBy="slot")
    written_partitions = set(folders.children(spark, path))
    empty_slots = [
        slot for slot in range(slots) if f"slot={slot}" not in written_partitions
    ]
    return planned_run._replace(
        size=folders.size_in_bytes(spark, path), slots=slots, gaps=empty_slots
    )


def narrow(
    runs: dict[str, RunInfo], key: str, keys_df: DataFrame
) -> tuple[list[str], str]:
    """Prune ``runs``, keyed by path, to the folders that may match ``keys_df``. Return them and a scan predicate."""
    max_slots = max((run.slots for run in runs.values()), default=0)
    if not max_slots:
        return list(runs), "true"
    lookup_df = keys_df.filter(f"{key} IS NOT NULL").selectExpr(
        f"{_hash_slot_expr(key, max_slots)} AS slot", f"hex({key}) AS spelled"
    )
    max_keys = min(
        MOST_PUSHED_KEYS,
        max(_FEW_KEYS, sum(run.size for run in runs.values()) // _LEAST_GROUP_BYTES),
    )
    lookups, predicate = lookup_df.distinct().limit(max_keys + 1).toArrow(), "true"
    if len(lookups) > max_keys:
        if len(lookups["slot"].unique()) < max_slots:
            lookups = lookup_df.select("slot").distinct().toArrow()
    elif len(lookups):
        predicate = "{} IN ({})".format(
            key, ", ".join(f"string(X'{hex_key}')" for hex_key in lookups["spelled"])
        )
    paths = []
    slots = lookups["slot"].unique().to_pylist()
    for path, run in runs.items():
        if run.slots:
            paths += [
                f"{path}/slot={slot}"
                for slot in {slot % run.slots for slot in slots}.difference(run.gaps)
            ]
        else:
            paths.append(path)
    return paths, predicate


def _hash_slot_expr(key: str, slots: int) -> str:
    return f"pmod(xxhash64({key}), {slots})"
