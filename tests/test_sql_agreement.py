"""Tests that every job with a reference SQL statement returns exactly the same rows as that statement."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhall.jobs import JOBS
from tests.support import assert_same_rows, run_sql


def _find_sql_statement(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


STATEMENTS = {name: sql for name in JOBS if (sql := _find_sql_statement(name))}


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Yield a future for each selected job and dataset. Small jobs mostly wait, so run them concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)

    def run_job(job, dataset):
        return JOBS[job](session, datasets[dataset]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["dataset"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_job_matches_reference_sql(results, datasets, job, dataset):
    assert_same_rows(
        results[job, dataset].result(), run_sql(STATEMENTS[job], datasets[dataset])
    )


@pytest.mark.parametrize("job", [name for name in JOBS if name not in STATEMENTS])
@pytest.mark.parametrize("dataset", ["empty"])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    results, job, dataset
):
    assert results[job, dataset].result().num_rows == 0
