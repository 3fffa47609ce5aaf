"""Chain Arrow batch transforms within a single task."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.functions.expressions import union_by_name

Batches = Iterable[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]


class ArrowPipeline(NamedTuple):
    """DataFrames paired with per-partition transforms that produce rows matching ``schema``.

    Spark converts every batch to rows and back between two ``mapInArrow`` calls. ``through`` avoids that round trip.
    """

    parts: Sequence[tuple[DataFrame, BatchTransform]]
    schema: str

    def rows(self) -> DataFrame:
        """Return the pipeline output as a DataFrame."""
        return self.through(iter, self.schema)

    def through(self, transform: BatchTransform, schema: str) -> DataFrame:
        """Apply ``transform`` to the pipeline output. Equivalent to ``rows().mapInArrow(transform, schema)``."""
        return union_by_name(
            *(
                df.mapInArrow(partial(_chain_transforms, first, transform), schema)
                for df, first in self.parts
            )
        )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _chain_transforms(
    first: BatchTransform, second: BatchTransform, batches: Batches
) -> Batches:
    return second(first(batches))
