"""Tests that jobs started concurrently in one Spark session don't interfere with each other."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import DataSourceRegistration

from tallyhall.sources.ordered_streams import stream_in_order
from tallyhall.streaming import views
from tallyhall.streaming.runner import (
    START_ATTEMPTS,
    drain,
    retry_on_startup_timeout,
    replay,
)
from tests.support import outcome, collect_sorted_rows

WORKER_CONNECT_ERROR = (
    "terminated with exception: Python worker failed to connect back."
)


def test_concurrent_streams_register_data_source_once(spark, tmp_path):
    session, barrier = spark.newSession(), Barrier(6)

    def open_stream(_):
        barrier.wait()
        return stream_in_order(session, str(tmp_path), "seq bigint").isStreaming

    original_register = DataSourceRegistration.register
    register_patch = patch.object(
        DataSourceRegistration, "register", autospec=True, side_effect=original_register
    )
    with register_patch as register_spy, ThreadPoolExecutor(barrier.parties) as pool:
        assert all(pool.map(open_stream, range(barrier.parties)))
    assert register_spy.call_count == 1


@pytest.mark.parametrize(
    ("message", "attempts"),
    [(WORKER_CONNECT_ERROR, START_ATTEMPTS), ("made up for the test", 1)],
)
def test_retries_only_startup_timeouts_up_to_max_attempts(message, attempts):
    run = Mock(side_effect=StreamingQueryException(message))
    with pytest.raises(StreamingQueryException):
        retry_on_startup_timeout(run)
    assert run.call_count == attempts


def test_replay_does_not_double_count_after_startup_timeout(spark, tables, out):
    failures = [StreamingQueryException(WORKER_CONNECT_ERROR)]

    def start_flaky_query(outcomes, **options):
        query = views.start_totals_view(outcomes, **options)
        if failures:
            drain(query)
            raise failures.pop()
        return query

    replay(
        spark,
        tables(trade_outcomes=[outcome(seq) for seq in range(6)]),
        ["trade_outcomes"],
        start_flaky_query,
        out,
        2,
    )
    assert not failures and collect_sorted_rows(
        views.read_totals_view(spark, out), "label", "total"
    ) == [("validCount", 6)]
