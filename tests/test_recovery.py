"""Test that jobs recover after executors lose all cached blocks and shuffle output."""

import pytest

from tallyhall.jobs import JOBS
from tallyhall.operators.ledger import create_accounts
from tallyhall.sources.tables import read_table
from tests.support import assert_same_rows


def simulate_executor_data_loss(spark) -> None:
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "job", ["fifo_lot_matches", "gain_leaderboard", "symbol_rotation_rank"]
)
def test_job_recovers_from_checkpoints(spark, datasets, job):
    expected = JOBS[job](spark, datasets["awkward"]).toArrow()
    pending_df = JOBS[job](spark, datasets["awkward"])
    simulate_executor_data_loss(spark)
    assert_same_rows(pending_df, expected)
