"""Parquet outputs of incremental jobs, committed atomically one batch at a time.

A batch writes its outputs to ``ROOT/staging/ATTEMPT`` and then renames that to ``ROOT/batches/NUMBER``.
Readers therefore see all of a batch or none of it, and an interrupted job leaves the previous contents
usable. As with Spark's own streaming checkpoints, this requires a file system with atomic renames and
a single writer. Committed data is never deleted.

``ROOT/last`` points to the latest batch, whose manifest records where each table's current rows are.
So the cost of opening a journal, reading those rows and committing doesn't grow with its history.

A bucketed table is stored in ``ROOT/tables/NAME``, partitioned by bucket and attempt, so that readers
scan only the requested buckets. An attempt's partitions become visible once it is committed.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhall.functions.arrow_steps import ArrowPipeline
from tallyhall.relational.latest import latest_per_key
from tallyhall.sources import folders, keyed_files
from tallyhall.sources.fanout import Fanout, is_arrow_accessible
from tallyhall.sources.keyed_files import RunInfo
from tallyhall.sources.ordered_streams import batch_folder, stream_batches
from tallyhall.sources.outputs import run_concurrently
from tallyhall.workspace import stored

# Compact a bucket of a keyed table once reading it spans more than this many batches.
COMPACT_AFTER = 16

# JSON logs are repetitive across records, so zstd compresses them far better than the default codec.
COMPRESSION = "zstd"

# Cap the rows per file, because a streaming reader processes each file in a single task.
_FILE_ROWS = 250_000

_WHOLE = ".whole"


@dataclass(frozen=True)
class Table:
    """A journal table: an append-only log, or an upsert table if ``keys`` is set.

    For each key, the row with the highest ``version`` is current, by default the one from the
    latest batch. If that row matches ``removed``, the key is deleted. Disable ``compacted`` for a
    table whose key set keeps growing and is rarely updated, as compaction would copy its full history.

    Two options let readers skip most of a table: ``looked_up_by``, a string lookup key, or
    ``bucket``, an integer expression such as an hour that is the same for all rows of a key.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    version: str = "_batch"
    removed: str = "false"
    compacted: bool = True
    looked_up_by: str | None = None
    bucket: str | None = None


@dataclass(frozen=True)
class _Manifest:
    """Journal state as of batch ``last``. Batches before ``first`` are superseded; ``abandoned`` attempts failed."""

    first: int = 0
    last: int = -1
    abandoned: Sequence[str] = ()
    last_changes: Mapping[str, int] = field(default_factory=dict)
    runs: Mapping[str, Sequence[Sequence]] = field(default_factory=dict)


class Journal:
    """Reads and commits the batches stored under ``root``.

    ``label`` is an idempotency key for the next batch, so that a retry can detect an earlier commit.
    With ``afresh`` the journal starts empty, and its next batch supersedes all earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        label: str | None = None,
        afresh: bool = False,
    ):
        self.spark = spark
        self.label = label
        self._root = root
        self._pointer = max(folders.children(spark, f"{root}/last"), default=None)
        head = self._newest_manifest()
        self._head = (
            _Manifest(head.last + 1, head.last, head.abandoned) if afresh else head
        )

    @property
    def batches(self) -> range:
        """The range of active batch IDs. Its ``stop`` is the ID of the next batch."""
        return range(self._head.first, self._head.last + 1)

    @property
    def is_empty(self) -> bool:
        """Whether there is no batch to read."""
        return not self.batches

    @property
    def is_repeat(self) -> bool:
        """Whether a batch with this journal's label has already been committed."""
        attempts = (
            folders.children(self.spark, f"{self._root}/labels/{self.label}")
            if self.label
            else []
        )
        return any(
            self._is_among(attempt, range(self.batches.stop)) for attempt in attempts
        )

    def last_change(self, table: Table) -> int | None:
        """Return the ID of the last batch that wrote to the table."""
        return self._head.last_changes.get(table.name)

    def commit(self, changes: Mapping[Table, DataFrame]) -> None:
        """Atomically commit changes to several tables as one batch."""
        spark = self.spark
        head = self._head
        batch_id = self.batches.stop
        abandoned = {*head.abandoned, *folders.children(spark, f"{self._root}/staging")}
        attempt = f"{batch_id:010d}.{uuid.uuid4().hex[:12]}"
        staging = f"{self._root}/staging/{attempt}"
        folders.create(spark, staging)
        if self.label:
            folders.create(spark, f"{self._root}/labels/{self.label}/{attempt}")

        tables = (self._fan_out if isinstance(changes, Fanout) else self._write)(
            changes, staging, attempt
        )
        keyed = list(filter(_has_runs, tables))
        merged = run_concurrently(
            spark, lambda table: self._runs_after(table, staging), keyed
        )
        runs = {table.name: [] for table in tables} | {
            table.name: new_runs for table, new_runs in zip(keyed, merged)
        }
        last_changes = {**head.last_changes, **dict.fromkeys(runs, batch_id)}
        head = _Manifest(
            head.first, batch_id, sorted(abandoned), last_changes, {**head.runs, **runs}
        )
        folders.write_text(spark, f"{staging}/_manifest.json", json.dumps(asdict(head)))
        folders.rename(spark, staging, batch_folder(self._root, batch_id))
        self._head = head
        self._point_to(f"{batch_id:010d}")

    def read(
        self,
        table: Table,
        *,
        among: DataFrame | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table's current rows in ``buckets``; ``among`` filters a keyed table to the given key values.

        ``buckets`` defaults to the buckets of ``among`` if given, otherwise to all buckets.
        """
        if table.bucket and buckets is None and among is not None and not self.is_empty:
            buckets = [
                bucket
                for (bucket,) in among.selectExpr(table.bucket).distinct().collect()
            ]
        if not table.keys:
            return self.changes(table, buckets)
        predicate = "true"
        if table.bucket:
            paths = chain.from_iterable(self._bucket_paths(table, buckets).values())
        elif not _has_runs(table):
            paths = self._batch_paths(table)
        else:
            paths = self._located(self._runs(table))
            if among is not None and table.looked_up_by in among.columns:
                paths, predicate = keyed_files.narrow(paths, table.looked_up_by, among)
        df = self._scan(table, paths).filter(predicate)
        if among is not None:
            df = df.join(among.distinct(), among.columns, "left_semi")
        return (
            latest_per_key(df, table.keys, table.version)
            .filter(f"NOT ({table.removed})")
            .drop("_batch")
        )

    def changes(
        self, table: Table, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read every row committed to the table, including superseded versions."""
        if table.bucket:
            paths = chain.from_iterable(
                self._bucket_paths(table, buckets, wholes=False).values()
            )
        else:
            paths = self._batch_paths(table)
        return self._scan(table, paths).drop("_batch")

    def as_written(self, table: Table) -> DataFrame:
        """Read an unbucketed log with each row's batch ID in ``_batch`` and file name in ``_file``."""
        paths = self._batch_paths(table)
        return self._scan(table, paths).selectExpr(
            "*", f"{'_metadata.file_name' if paths else 'string(NULL)'} _file"
        )

    def newest(self, table: Table) -> DataFrame:
        """Read the rows of the last batch that wrote to the table."""
        batch_id = self.last_change(table)
        paths = (
            []
            if batch_id is None
            else [f"{batch_folder(self._root, batch_id)}/{table.name}"]
        )
        return self._scan(table, paths).drop("_batch")

    def follow(self, *tables: Table, numbered: bool = False) -> DataFrame:
        """Read tables that share a schema as one stream of complete batches. ``numbered`` adds a ``_batch`` column."""
        schema = tables[0].schema + ", _batch bigint" * numbered
        return stream_batches(
            self.spark, self._root, [table.name for table in tables], schema
        )

    def _write(
        self, changes: Mapping[Table, DataFrame], staging: str, attempt: str
    ) -> list[Table]:
        """Stage each table's rows in a separate Spark job and return the tables written."""

        def stage_table(table: Table) -> None:
            df = changes[table].to(StructType.fromDDL(table.schema))
            df = df.selectExpr("*", f"{self.batches.stop}L AS _batch")
            if table.bucket:
                self._add_to_buckets(table, df, attempt)
            else:
                writer = df.write.options(
                    compression=COMPRESSION, maxRecordsPerFile=_FILE_ROWS
                )
                writer.parquet(f"{staging}/{table.name}")

        run_concurrently(self.spark, stage_table, changes)
        return list(changes)

    def _fan_out(self, changes: Fanout, staging: str, attempt: str) -> list[Table]:
        """Like ``_write``, but compute the source once. If Arrow can't access the path, materialize it for Spark."""
        spark = self.spark
        with folders.temporary(spark, staging) as temp_dir:
            temp_uri = folders.resolved_uri(spark, temp_dir)
            if not is_arrow_accessible(temp_uri):
                source = ArrowPipeline(
                    [(stored(changes.source.rows(), COMPRESSION), iter)],
                    changes.source.schema,
                )
                return self._write(
                    dict(replace(changes, source=source)), staging, attempt
                )
            paths = {
                table: f"{temp_dir}/{index}"
                for index, table in enumerate(changes.shares)
            }
            files = changes.write(temp_uri, self.batches.stop, COMPRESSION, _FILE_ROWS)
            for table, path in paths.items():
                folders.move_files(spark, temp_dir, files[table], path)
            written_dfs = {
                table: spark.read.schema(table.schema).parquet(path)
                for table, path in paths.items()
            }
            empty_dfs = {
                table: written_dfs[table] for table in changes.kept if not files[table]
            }
            extra_tables = self._write(
                {**empty_dfs, **changes.then(written_dfs)}, staging, attempt
            )
            for table in changes.kept:
                folders.move_files(
                    spark, paths[table], files[table], f"{staging}/{table.name}"
                )
        return list(dict.fromkeys([*changes.kept, *extra_tables]))

    def _newest_manifest(self) -> _Manifest:
        """Load the latest manifest. The pointer is updated after the commit, so a crash may have left it stale."""
        last = int(
            self._pointer
            or max(folders.children(self.spark, f"{self._root}/batches"), default=-1)
        )
        while folders.exists(self.spark, batch_folder(self._root, last + 1)):
            last += 1
        if last < 0:
            return _Manifest()
        text = folders.read_text(
            self.spark, f"{batch_folder(self._root, last)}/_manifest.json"
        )
        return _Manifest(**json.loads(text))

    def _point_to(self, name: str) -> None:
        """Update the latest-batch pointer, stored as the name of an empty folder so that the update is atomic."""
        if self._pointer is None:
            folders.create(self.spark, f"{self._root}/last/{name}")
        else:
            folders.rename(
                self.spark,
                f"{self._root}/last/{self._pointer}",
                f"{self._root}/last/{name}",
            )
        self._pointer = name

    def _is_among(self, attempt: str, batches: range) -> bool:
        return (
            int(attempt.partition(".")[0]) in batches
            and attempt not in self._head.abandoned
        )

    def _batch_paths(self, table: Table) -> list[str]:
        if self.last_change(table) is None:
            return []
        paths = folders.matches(self.spark, f"{self._root}/batches/*/{table.name}")
        return [path for path in paths if int(path.split("/")[-2]) in self.batches]

    def _runs(self, table: Table) -> list[RunInfo]:
        return [RunInfo(*run) for run in self._head.runs.get(table.name, [])]

    def _located(
        self, runs: Iterable[RunInfo], staging: str | None = None
    ) -> dict[str, RunInfo]:
        """Return ``runs`` keyed by path. Runs of the uncommitted batch resolve to ``staging``."""
        dirs = (
            (
                (
                    batch_folder(self._root, run.batch)
                    if run.batch in self.batches
                    else staging
                ),
                run,
            )
            for run in runs
        )
        return {f"{batch_dir}/{run.folder}": run for batch_dir, run in dirs}

    def _runs_after(self, table: Table, staging: str) -> list[RunInfo]:
        """Add the changes in ``staging`` as a new run, compact if needed, and return the table's resulting runs."""
        batch_id = self.batches.stop
        size = folders.size_in_bytes(self.spark, f"{staging}/{table.name}")
        runs = [*self._runs(table), RunInfo(batch_id, table.name, size)]
        runs_to_compact = keyed_files.select_runs_to_compact(
            self.spark, runs, table.looked_up_by
        )
        if not runs_to_compact:
            return runs
        df = self._scan(table, self._located(runs_to_compact, staging))
        if len(runs_to_compact) > 1:
            df = latest_per_key(df, table.keys, table.version)
        # Tombstones must be kept to mask rows in older runs and, if the version comes from the data, late arrivals.
        if len(runs_to_compact) == len(runs) and table.version == "_batch":
            df = df.filter(f"NOT ({table.removed})")
        merged = RunInfo(
            batch_id, table.name + _WHOLE, sum(run.size for run in runs_to_compact)
        )
        merged = keyed_files.write_run(
            df, table.looked_up_by, f"{staging}/{merged.folder}", merged
        )
        return [*runs[: -len(runs_to_compact)], merged]

    def _add_to_buckets(
        self, table: Table, changes_df: DataFrame, attempt: str
    ) -> None:
        def write(df: DataFrame, name: str) -> None:
            out_df = df.selectExpr(
                "*", f"{table.bucket} AS bucket", f"'{name}' AS batch"
            ).hint("rebalance", "bucket")
            out_df.write.partitionBy("bucket", "batch").parquet(
                f"{self._root}/tables/{table.name}", mode="append"
            )

        write(changes_df, attempt)
        if table.keys and table.compacted and len(self.batches) >= COMPACT_AFTER:
            new_paths = folders.matches(
                self.spark, f"{self._root}/tables/{table.name}/bucket=*/batch={attempt}"
            )
            paths_per_bucket = self._bucket_paths(
                table, [_bucket_of(path) for path in new_paths], attempt
            ).values()
            if paths := [
                path
                for paths in paths_per_bucket
                if len(paths) > COMPACT_AFTER
                for path in paths
            ]:
                write(
                    latest_per_key(self._scan(table, paths), table.keys, table.version),
                    attempt + _WHOLE,
                )

    def _bucket_paths(
        self,
        table: Table,
        buckets: Collection[int] | None,
        pending: str | None = None,
        *,
        wholes: bool = True,
    ) -> dict[int, list[str]]:
        """List each bucket's committed and ``pending`` partitions, starting at its last compaction if ``wholes``."""
        paths = defaultdict(list)
        if (pending or self.last_change(table) is not None) and (
            buckets is None or buckets
        ):
            # With a slash inside the glob's braces, only the requested buckets are listed.
            patterns = ",".join(
                f"bucket={bucket}/batch=*"
                for bucket in (["*"] if buckets is None else buckets)
            )
            for path in folders.matches(
                self.spark, f"{self._root}/tables/{table.name}/{{{patterns}}}"
            ):
                attempt = path.rpartition("=")[2].removesuffix(_WHOLE)
                if attempt != pending and not self._is_among(attempt, self.batches):
                    continue
                if not path.endswith(_WHOLE):
                    paths[_bucket_of(path)].append(path)
                elif wholes:
                    paths[_bucket_of(path)] = [path]
        return paths

    def _scan(self, table: Table, paths: Iterable[str]) -> DataFrame:
        schema = f"{table.schema}, _batch bigint"
        paths = list(paths)
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>))"
            ).filter("false")
        options = keyed_files.READ_OPTIONS if table.looked_up_by else {}
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths, recursiveFileLookup=True)
        )


def _has_runs(table: Table) -> bool:
    return bool(table.keys) and table.compacted and not table.bucket


def _bucket_of(path: str) -> int:
    return int(path.split("/")[-2].removeprefix("bucket="))
