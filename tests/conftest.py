import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyhall.session import SETTINGS, build_session
from tests.awkward import generate_edge_case_rows
from tests.support import arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # The tables are tiny, so a small memory footprint makes the tests faster.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large, fractional-hour UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def plain_session(spark):
    """Simulate a caller-provided SparkSession by unsetting this library's modifiable settings."""
    session = spark.newSession()
    for key in SETTINGS:
        if session.conf.isModifiable(key):
            session.conf.unset(key)
    return session


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory):
    """Map each dataset name to its directory of input tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes rows as input tables and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def frame(spark):
    """Return a function that creates a DataFrame with the schema of an input table."""
    return lambda name, rows: spark.createDataFrame(arrow_table(name, rows))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark config value."""

    @contextmanager
    def override_conf(key, value):
        original_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.unset(key)
            if original_value is not None:
                spark.conf.set(key, original_value)

    return override_conf
