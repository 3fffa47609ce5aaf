"""SparkSession setup and tuning. These settings do not affect job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Jobs need the next three config groups to scale, so they apply them to any session that has not set them.

# Without this, a skewed partition is not split if the join feeds an aggregation on the same key.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# The views keep state for every holder and window, which is too large for the executor heaps.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Without this, a job streaming from a journal would stop after one micro-batch under the AvailableNow trigger.
AVAILABLE_NOW_CONF = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}

# The JVM does not JIT-compile methods above this byte size, so larger stages run faster without whole-stage codegen.
# Request decoding is one such stage. This setting applies during ledger posting.
CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_JOIN_CONF,
    **ROCKSDB_STATE_STORE_CONF,
    **AVAILABLE_NOW_CONF,
    # Parquet keeps min/max statistics for this encoding, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers avoid sorting rows by partition when there are only a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A micro-batch of the whole application compiles more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession; ``master`` is left to spark-submit unless given."""
    builder = SparkSession.builder.appName("tallyhall").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply any ``settings`` that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def passing_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` temporarily. Actions that need the settings must run inside the ``with`` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
