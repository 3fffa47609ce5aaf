import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhall.llm.tokens import Vocabulary
from tests.llm.support import CONFLICTING_COLUMN_NAMES, SCHEMAS, make_arrow_table


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def samples():
    """Return a function that maps a scale factor to its sample data directory."""
    return lambda scale_factor: str(
        Path(os.environ["TEST_DATA_DIR"], f"sf{scale_factor}")
    )


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    """Return a function that writes corpus tables and returns their directory; omitted tables are written empty."""

    def write_corpus(**rows_by_table):
        data_dir = tmp_path_factory.mktemp("corpus")
        for name in SCHEMAS:
            pq.write_table(
                make_arrow_table(name, rows_by_table.get(name, [])),
                data_dir / f"{name}.parquet",
            )
        return str(data_dir)

    return write_corpus


@pytest.fixture(scope="session")
def table(spark, corpus):
    """Return a factory for corpus DataFrames with extra columns that collide with the operators' internal names."""

    def make_df(rows, name="documents", also=()):
        df = spark.read.parquet(f"{corpus(**{name: rows})}/{name}.parquet")
        return df.withColumns(
            {column: lit("extra") for column in (*CONFLICTING_COLUMN_NAMES, *also)}
        )

    return make_df
