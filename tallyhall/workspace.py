"""Checkpointing, caching and scratch storage for intermediate results that must tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhall.session import passing_defaults
from tallyhall.sources import folders

# Without this setting, cached results keep every shuffle partition, so small batches write many small files.
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTINGS_LOCK = Lock()

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(
    spark: SparkSession, job_name: str, out: str | None = None
) -> str:
    """Return ``out`` if provided, otherwise a unique directory path for this run of the job."""
    return (
        out
        or f"{_scratch_dir.get() or f'{get_checkpoint_dir(spark)}/tallyhall'}/{job_name}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so that they don't accumulate in long-running jobs."""
    with folders.temporary(spark, f"{get_checkpoint_dir(spark)}/tallyhall") as temp_dir:
        token = _scratch_dir.set(temp_dir)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to shared storage, truncating their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return stored(rows) if _scratch_dir.get() else rows.checkpoint()


def stored(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, which supports compression and column pruning."""
    spark = rows.sparkSession
    path = resolve_output_dir(spark, "table")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Cached blocks are recomputed if an executor is lost.

    The cache is populated eagerly so that concurrent actions don't each compute the same data.
    """
    with _SETTINGS_LOCK, passing_defaults(
        rows.sparkSession, {_COALESCE_CACHED: "true"}
    ):
        rows.persist()
    try:
        rows.selectExpr("1").write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
