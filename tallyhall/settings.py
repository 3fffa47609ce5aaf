"""Size thresholds that control execution strategy. Set them like any other Spark config."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum estimated size at which a lookup table is broadcast.
BROADCAST_BYTES = Setting("spark.tallyhall.broadcastBytes", 64 * 1024 * 1024)

# Minimum requests per slice when settlement splits a holder's requests.
LEDGER_SLICE_ROWS = Setting("spark.tallyhall.ledgerSliceRows", 100_000)

# Number of requests one task processes for a skewed account before its state is persisted.
LEDGER_ROWS_PER_PASS = Setting("spark.tallyhall.ledgerLegRows", 20_000_000)

# Maximum Parquet bytes per core that a replay feeds to a streaming job at once.
REPLAY_BYTES_PER_CORE = Setting("spark.tallyhall.replayBytesPerCore", 128 * 1024 * 1024)

# Target file size for tables used for key lookups.
KEYED_FILE_BYTES = Setting("spark.tallyhall.keyedFileBytes", 8 * 1024 * 1024)

# Number of graph edges each task processes per iteration.
EDGES_PER_TASK = Setting("spark.tallyhall.edgesPerTask", 250_000)
