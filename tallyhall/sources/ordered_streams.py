"""Streaming sources that read Parquet logs in order and in place, using a single integer offset.

Spark's file source reads whole files by modification time, and lists and tracks every file it has
ever seen. These sources track only a high-water mark: ``seq`` for an archived table, and the
batch ID for a journal. Executors read the files through Arrow, so they must be on a file
system that Arrow supports: local or mounted, HDFS, S3, GCS or Azure.
"""

import json
import math
from abc import abstractmethod
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from threading import Lock
from typing import NamedTuple
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.sources import folders

_LEAST_SEQ, _GREATEST_SEQ = -(2**63), 2**63 - 1

# Min and max compressed bytes per task: enough to amortize overhead, yet small enough to cache, as JSON expands 20x.
_TASK_BYTES = (256 * 1024, 16 * 1024 * 1024)
_READ_BATCH_ROWS = 8192
_LISTING_THREADS = 32

# Spark rejects concurrent registration of a data source from multiple threads.
_REGISTRATION_LOCK = Lock()
_registered_sessions = WeakSet()


class FileSplit(NamedTuple):
    """A row ``group`` of a file, or the whole file, with inclusive bounds on its seq values."""

    path: str
    size: int
    group: int | None = None
    least: int = _LEAST_SEQ
    greatest: int = _GREATEST_SEQ


def stream_in_order(
    spark: SparkSession, path: str, schema: str | StructType, bounds: Sequence[int] = ()
) -> DataFrame:
    """Stream the Parquet table at ``path`` in ranges of its ``seq`` column. Only the columns in ``schema`` are read.

    Each micro-batch reads all rows above the previous one's maximum seq, pruning row groups by their
    statistics. Files may be added, compacted or moved at any time between runs; a row added at or
    below a seq that has already been read is skipped.

    With ascending ``bounds``, each micro-batch ends at the next bound and the stream ends at the
    last. Such a stream needs a trigger interval, because Spark's ``availableNow`` cannot rate-limit it.
    """
    return _load_stream(spark, path, schema, cuts=json.dumps(list(bounds)))


def stream_batches(
    spark: SparkSession, root: str, tables: Sequence[str], schema: str
) -> DataFrame:
    """Stream the rows that each batch of the journal at ``root`` adds to ``tables``, listing only new batches."""
    return _load_stream(spark, root, schema, tables=json.dumps(list(tables)))


def batch_folder(root: str, batch_id: int) -> str:
    """Return the path of a committed journal batch."""
    return f"{root}/batches/{batch_id:010d}"


class _OrderedReader(DataSourceStreamReader):
    """Base class for both stream readers. An offset's ``through`` value is the last log position read."""

    start: int

    def __init__(self, schema: StructType, options: dict):
        self._schema = to_arrow_schema(schema)
        self._files, self._path = FileSystem.from_uri(options["location"])
        self._cores = int(options["cores"])
        self._reached = self.start

    @abstractmethod
    def advance(self, offset: int) -> int:
        """Return the end offset of the next micro-batch after ``offset``."""

    @abstractmethod
    def pieces(self, first: int, last: int) -> list[FileSplit]:
        """Return the file splits covering offsets ``first`` to ``last``, inclusive."""

    def initialOffset(self) -> dict:
        return {"through": self.start}

    def latestOffset(self) -> dict:
        self._reached = max(self._reached, self.advance(self._reached))
        return {"through": self._reached}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # After a restart Spark first replans its last batch, which restores the current offset.
        self._reached = max(self._reached, end["through"])
        splits = (
            self.pieces(start["through"] + 1, end["through"]) if start != end else []
        )
        # Size tasks to fill complete waves, so that no cores sit idle during a partial final wave.
        total_bytes = sum(split.size for split in splits)
        waves = max(1, math.ceil(total_bytes / (self._cores * _TASK_BYTES[1])))
        bytes_per_task = max(total_bytes / (self._cores * waves), _TASK_BYTES[0])
        tasks, assigned_bytes = defaultdict(list), 0
        for split in splits:
            tasks[(assigned_bytes + split.size / 2) // bytes_per_task].append(split)
            assigned_bytes += split.size
        return [InputPartition(task) for task in tasks.values()]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        for split in partition.value if partition else ():
            row_groups = None if split.group is None else [split.group]
            with self._open(split.path) as file:
                for batch in file.iter_batches(
                    _READ_BATCH_ROWS, row_groups, self._schema.names, use_threads=False
                ):
                    if row_groups:
                        above, below = pc.greater(
                            batch["seq"], split.greatest
                        ), pc.less(batch["seq"], split.least)
                        batch = batch.filter(pc.invert(pc.or_(above, below)))
                    file_columns = dict(zip(batch.schema.names, batch.columns))
                    columns = [
                        file_columns.get(name, pa.nulls(len(batch)))
                        for name in self._schema.names
                    ]
                    if len(batch):
                        yield pa.record_batch(columns, self._schema.names).cast(
                            self._schema
                        )

    def _open(self, path: str) -> pq.ParquetFile:
        return pq.ParquetFile(
            path, filesystem=self._files, coerce_int96_timestamp_unit="us"
        )

    def _within(self, folder: str) -> list[FileInfo]:
        """Recursively list the non-hidden entries under ``folder``."""
        entries = self._files.get_file_info(
            FileSelector(folder, allow_not_found=True, recursive=True)
        )
        return [
            info
            for info in entries
            if not any(prefix in info.path[len(folder) :] for prefix in ("/_", "/."))
        ]

    @staticmethod
    def _gathered(func, items: Iterable) -> list:
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            return list(pool.map(func, items))


class SeqRangeReader(_OrderedReader):
    """Reads a table in ranges of ``seq``. Each file's footer is read once."""

    start = _LEAST_SEQ - 1

    def __init__(self, schema: StructType, options: dict):
        super().__init__(schema, options)
        self._cuts = json.loads(options["cuts"])
        self._groups: dict[tuple, list[FileSplit]] = {}

    def advance(self, offset: int) -> int:
        if self._cuts:
            return self._cuts[
                min(bisect_right(self._cuts, offset), len(self._cuts) - 1)
            ]
        self._look_again()
        return max(
            (split.greatest for split in chain(*self._groups.values())), default=offset
        )

    def pieces(self, first: int, last: int) -> list[FileSplit]:
        if not self._groups:
            self._look_again()
        matches = (
            split
            for split in chain(*self._groups.values())
            if split.least <= last and split.greatest >= first
        )
        return [split._replace(least=first, greatest=last) for split in matches]

    def _look_again(self) -> None:
        table_info = self._files.get_file_info(self._path)
        entries = [table_info] if table_info.is_file else self._within(self._path)
        current_files = sorted(
            (info.path, info.size, info.mtime_ns)
            for info in entries
            if info.is_file and info.size
        )
        new_files = [file for file in current_files if file not in self._groups]
        self._groups.update(
            zip(
                new_files,
                self._gathered(self._row_groups, (path for path, _, _ in new_files)),
            )
        )
        self._groups = {file: self._groups[file] for file in current_files}

    def _row_groups(self, path: str) -> list[FileSplit]:
        splits = []
        with self._open(path) as file:
            seq_index = [leaf.path for leaf in file.schema].index("seq")
            for group_index in range(file.num_row_groups):
                group = file.metadata.row_group(group_index)
                stats = group.column(seq_index).statistics
                if stats is not None and stats.has_min_max:
                    bounds = (stats.min, stats.max)
                else:
                    bounds = (
                        pc.min_max(file.read_row_group(group_index, ["seq"])["seq"])
                        .as_py()
                        .values()
                    )
                size = sum(
                    group.column(i).total_compressed_size
                    for i in range(group.num_columns)
                )
                if None not in bounds:
                    splits.append(FileSplit(path, size, group_index, *bounds))
        return splits


class BatchReader(_OrderedReader):
    """Reads selected journal tables in ranges of batch IDs."""

    start = -1

    def __init__(self, schema: StructType, options: dict):
        super().__init__(schema, options)
        self._tables = json.loads(options["tables"])

    def advance(self, offset: int) -> int:
        if offset == self.start:
            pointers = self._files.get_file_info(
                FileSelector(f"{self._path}/last", allow_not_found=True)
            )
            offset = max(
                (int(pointer.base_name) for pointer in pointers), default=offset
            )
        while (
            self._files.get_file_info(batch_folder(self._path, offset + 1)).type
            != FileType.NotFound
        ):
            offset += 1
        return offset

    def pieces(self, first: int, last: int) -> list[FileSplit]:
        batches = (
            batch_folder(self._path, batch_id) for batch_id in range(first, last + 1)
        )
        listings = self._gathered(
            self._within,
            (f"{batch}/{table}" for batch in batches for table in self._tables),
        )
        return [
            FileSplit(info.path, info.size) for info in chain(*listings) if info.is_file
        ]


class _OrderedParquetSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tallyhall_ordered_parquet"

    def streamReader(self, schema: StructType) -> _OrderedReader:
        return (BatchReader if "tables" in self.options else SeqRangeReader)(
            schema, self.options
        )


def _load_stream(
    spark: SparkSession, path: str, schema: str | StructType, **options: str
) -> DataFrame:
    # Spark resolves Python data sources in the thread's active session, which may differ from the caller's.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    with _REGISTRATION_LOCK:
        if spark not in _registered_sessions:
            spark.dataSource.register(_OrderedParquetSource)
            _registered_sessions.add(spark)
    reader = spark.readStream.format(_OrderedParquetSource.name()).schema(schema)
    return reader.load(
        location=folders.resolved_uri(spark, path),
        cores=spark.sparkContext.defaultParallelism,
        **options,
    )
