"""Write multiple tables in a single pass, directly from the tasks that produce the Arrow batches.

Spark's built-in writer handles one table per job, row by row, which costs several times as much as
settlement itself. Each task attempt writes uniquely named files, and only the files reported by the
job are committed, so failed or speculative attempts add no data.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhall.functions.arrow_steps import Batches, ArrowPipeline, arrow_schema

if TYPE_CHECKING:
    from tallyhall.sources.journal import Table

# Extracts one table's rows from a record batch. The result may include extra columns.
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]
TableChanges = Mapping["Table", DataFrame]

# Bytes a task buffers per table before flushing a row group.
_ROW_GROUP_BYTES = 16 * 1024 * 1024

# These columns rarely repeat a value, so dictionary encoding would only add overhead.
_HIGH_CARDINALITY_COLUMNS = ("seq", "value", "payload")


@dataclass(frozen=True, eq=False)
class Fanout(TableChanges):
    """Changes to multiple unbucketed tables, derived from one expensive ``source`` by the transforms in ``shares``.

    The ``then`` callback receives the written outputs and returns additional rows for any table.
    Tables whose names start with an underscore are only inputs to ``then`` and are not committed.
    """

    source: ArrowPipeline
    shares: Mapping["Table", BatchTransform]
    then: Callable[[TableChanges], TableChanges] = lambda written: {}

    def __getitem__(self, table: "Table") -> DataFrame:
        outputs = self.apart()
        dfs = [
            changes[table]
            for changes in (outputs, self.then(outputs))
            if table in changes
        ]
        return (
            dfs[0]
            if len(dfs) == 1
            else outputs[table].unionByName(dfs[1].select(outputs[table].columns))
        )

    def __iter__(self) -> Iterator["Table"]:
        return iter(dict.fromkeys([*self.kept, *self.then(self.apart())]))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    @property
    def kept(self) -> list["Table"]:
        """The tables in ``shares`` whose output is committed."""
        return [table for table in self.shares if not table.name.startswith("_")]

    def apart(self) -> dict["Table", DataFrame]:
        """Return one DataFrame per table, each of which recomputes the source independently."""
        return {
            table: self.source.through(partial(map, self._fitted(table)), table.schema)
            for table in self.shares
        }

    def write(
        self, location: str, batch: int, compression: str, file_rows: int
    ) -> dict["Table", list[str]]:
        """Write the outputs for ``batch`` to the directory ``location`` and return each table's file names."""
        transforms = {table.name: self._fitted(table) for table in self.shares}
        writer = partial(
            _write_fanout_tables, transforms, location, batch, compression, file_rows
        )
        written_files = self.source.through(
            writer, "name string, file string"
        ).collect()
        return {
            table: [file for name, file in written_files if name == table.name]
            for table in self.shares
        }

    def _fitted(self, table: "Table") -> BatchTransform:
        return partial(_fitted, self.shares[table], arrow_schema(table.schema))


def is_arrow_accessible(location: str) -> bool:
    """Return whether Arrow can access the directory ``location``. Arrow supports fewer file systems than Spark."""
    try:
        fs, path = FileSystem.from_uri(location)
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _fitted(
    share: BatchTransform, schema: pa.Schema, rows: pa.RecordBatch
) -> pa.RecordBatch:
    return share(rows).select(schema.names).cast(schema)


class _TaskParquetWriter:
    """Buffered, rolling Parquet writer for one table within a single task."""

    def __init__(
        self, fs: FileSystem, output_dir: str, compression: str, file_rows: int
    ):
        self.names: list[str] = []
        self._system = fs
        self._folder = output_dir
        self._compression = compression
        self._file_rows = file_rows
        self._writer = None
        self._rows = 0
        self._held = []
        self._bytes = 0

    def add(self, rows: pa.RecordBatch) -> None:
        if self._rows + len(rows) > self._file_rows:
            self.close()
        self._held.append(rows)
        self._rows += len(rows)
        self._bytes += rows.get_total_buffer_size()
        if self._bytes >= _ROW_GROUP_BYTES:
            self._write_group()

    def close(self) -> None:
        if self._held:
            self._write_group()
        if self._writer:
            self._writer.close()
        self._writer, self._rows = None, 0

    def _write_group(self) -> None:
        row_group, self._held, self._bytes = pa.Table.from_batches(self._held), [], 0
        if self._writer is None:
            partition_id = TaskContext.get().partitionId()
            self.names.append(
                f"part-{partition_id:05d}-{len(self.names):04d}-{uuid.uuid4()}.parquet"
            )
            self._writer = pq.ParquetWriter(
                f"{self._folder}/{self.names[-1]}",
                row_group.schema,
                self._system,
                compression=self._compression,
                use_dictionary=[
                    name
                    for name in row_group.schema.names
                    if name not in _HIGH_CARDINALITY_COLUMNS
                ],
                store_decimal_as_integer=True,
                store_schema=False,
            )
        self._writer.write_table(row_group)


def _write_fanout_tables(
    shares: Mapping[str, BatchTransform],
    location: str,
    batch: int,
    compression: str,
    file_rows: int,
    batches: Batches,
) -> Batches:
    fs, output_dir = FileSystem.from_uri(location)
    writers = {
        name: _TaskParquetWriter(fs, output_dir, compression, file_rows)
        for name in shares
    }
    for rows in batches:
        for name, transform in shares.items():
            if len(table_rows := transform(rows)):
                writers[name].add(
                    table_rows.append_column(
                        "_batch", pa.repeat(batch, len(table_rows))
                    )
                )
    for name, writer in writers.items():
        writer.close()
        if writer.names:
            yield pa.record_batch(
                {"name": [name] * len(writer.names), "file": writer.names}
            )
