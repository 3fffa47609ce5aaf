"""Skew-tolerant running aggregates per key.

A window function sends all rows for a key to one task. ``Timeline`` instead range-partitions skewed
keys into slices by sort order. It aggregates each slice, prepends a carry-in row with the aggregate
of all preceding slices, and then evaluates the window per slice. Other keys use a regular window.
Skewed keys and slice boundaries come from a sample, which affects load balancing but never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.relational.joins import shuffle_partition_count

SLICES_PER_TASK = 4
MAX_SLICES = 8_192
SAMPLES_PER_SLICE = 32


class RunningAggregate(NamedTuple):
    """A cumulative aggregate up to the current row; ``before`` excludes the current row."""

    function: str
    value: str
    before: bool = False


def total(value: str, *, before: bool = False) -> RunningAggregate:
    """Define a running sum of ``value``."""
    return RunningAggregate("sum", value, before)


def running_max(value: str, *, before: bool = False) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate("max", value, before)


def last(value: str, *, before: bool = False) -> RunningAggregate:
    """Define a forward fill of the most recent non-null ``value``."""
    return RunningAggregate("last", value, before)


def slice_count(spark: SparkSession) -> int:
    """Return the target slice count for a dataset: several per task, capped at ``MAX_SLICES``."""
    return min(SLICES_PER_TASK * shuffle_partition_count(spark), MAX_SLICES)


def sample_for_slices(df: DataFrame, row_count: int, num_slices: int) -> DataFrame:
    """Return a bounded sample with about ``SAMPLES_PER_SLICE`` rows per slice."""
    return df.sample(
        fraction=min(1.0, SAMPLES_PER_SLICE * num_slices / max(row_count, 1)), seed=0
    )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by the columns ``keys`` and ordered by the non-null bigint expressions ``order``.

    ``slice_number`` is the SQL expression for a row's slice index, null for keys that are not split.
    ``is_cut`` is a SQL predicate that identifies split keys using only the key columns.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_number: str = "CAST(NULL AS int)"
    slices: int = 1
    is_cut: str = "false"

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
    ) -> Timeline:
        """Build a timeline that splits keys with more than one slice's worth of rows in ``df``.

        The result applies to any DataFrame with a similar distribution, so pass the cheapest one to scan.
        """
        return cls.from_sample(
            sample_for_slices(df, df.count(), slice_count(df.sparkSession)), keys, order
        )

    @classmethod
    def from_sample(
        cls,
        sample_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_fraction: float = 0,
    ) -> Timeline:
        """Build a timeline that splits keys exceeding both one slice and ``min_fraction`` of ``sample_df``."""
        key_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
        sample_rows = sample_df.selectExpr(key_hash, *order).collect()
        skew_threshold = max(SAMPLES_PER_SLICE, min_fraction * len(sample_rows))
        skewed_keys = {
            key
            for key, count in Counter(row[0] for row in sample_rows).items()
            if count > skew_threshold
        }
        sort_keys = sorted(row[1:] for row in sample_rows if row[0] in skewed_keys)
        boundaries = sorted(set(sort_keys[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]))
        if not boundaries:
            return cls(keys, order)
        is_skewed = (
            f"{key_hash} IN ({', '.join(f'{key}L' for key in sorted(skewed_keys))})"
        )
        return cls(
            keys,
            order,
            f"IF({is_skewed}, {_slice_index_expr(order, boundaries)}, NULL)",
            len(boundaries) + 1,
            is_skewed,
        )

    def running(
        self, df: DataFrame, *, backward: bool = False, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add a column to ``df`` for each running aggregate; ``backward`` reverses the sort order."""
        order_cols = [f"_place{i}" for i in range(len(self.order))]
        partition_cols = [*self.keys, "_slice"]
        # Aggregates that differ only in ``before`` share an input column, so it is shuffled only once.
        input_cols = {
            (agg.function, agg.value): f"_{name}" for name, agg in aggregates.items()
        }
        sliced_df = df.selectExpr(
            "*",
            f"{self.slice_number} AS _slice",
            *(
                f"{expression} AS {column}"
                for expression, column in zip(self.order, order_cols)
            ),
            *(f"{value} AS {column}" for (_, value), column in input_cols.items()),
        )
        if self.slices > 1:
            functions = {
                column: function for (function, _), column in input_cols.items()
            }
            sliced_df = union_by_name(
                sliced_df, self._carried(sliced_df, functions, order_cols, backward)
            )
        passthrough_cols = [name for name in df.columns if name not in aggregates]
        window_exprs = [
            f"{_window_expr(agg.function, input_cols[agg.function, agg.value], partition_cols, order_cols, backward, agg.before)} AS {name}"
            for name, agg in aggregates.items()
        ]
        return (
            sliced_df.selectExpr(*passthrough_cols, *window_exprs, "_place0")
            .filter("_place0 IS NOT NULL")
            .drop("_place0")
        )

    def _carried(
        self,
        df: DataFrame,
        functions: dict[str, str],
        order_cols: list[str],
        backward: bool,
    ) -> DataFrame:
        """Compute each slice's carry-in row. Window partitions have one row per slice, so at most ``MAX_SLICES``."""
        group_cols = [*self.keys, "_slice"]
        agg_exprs = [
            _slice_aggregate_expr(function, column, order_cols, backward)
            for column, function in functions.items()
        ]
        partition_cols = self.keys or ["_slice >= 0"]
        carry_in_exprs = [
            f"{_window_expr(function, column, partition_cols, ['_slice'], backward, before=True)} AS {column}"
            for column, function in functions.items()
        ]
        return aggregate_by(
            df.filter("_slice IS NOT NULL"), group_cols, *agg_exprs
        ).selectExpr(*group_cols, *carry_in_exprs)


def _slice_index_expr(
    order: Sequence[str], boundaries: Sequence[tuple[int, ...]]
) -> str:
    """Build a SQL binary search that counts the ``boundaries`` at or before a row's sort key."""

    def sort_key_expr(parts: Sequence[str]) -> str:
        if len(parts) == 1:
            return f"bigint({parts[0]})"
        return f"struct({', '.join(f'bigint({part}) AS p{i}' for i, part in enumerate(parts))})"

    boundaries_sql = ", ".join(
        sort_key_expr([f"{part}L" for part in boundary]) for boundary in boundaries
    )
    strides = ", ".join(
        str(1 << power) for power in reversed(range(len(boundaries).bit_length()))
    )
    boundary_reached = (
        f"get(array({boundaries_sql}), _passed + _stride - 1) <= {sort_key_expr(order)}"
    )
    return f"aggregate(array({strides}), 0, (_passed, _stride) -> IF({boundary_reached}, _passed + _stride, _passed))"


def _slice_aggregate_expr(
    function: str, column: str, order_cols: list[str], backward: bool
) -> str:
    if function != "last":
        return f"{function}({column}) AS {column}"
    agg_function = "min_by" if backward else "max_by"
    return f"{agg_function}({column}, struct({', '.join(order_cols)})) FILTER (WHERE {column} IS NOT NULL) AS {column}"


def _window_expr(
    function: str,
    column: str,
    partition_cols: Sequence[str],
    order_cols: list[str],
    backward: bool,
    before: bool,
) -> str:
    """Build the SQL window expression. A slice's carry-in row has null sort keys, so it sorts first."""
    call = f"last({column}, true)" if function == "last" else f"{function}({column})"
    ordering = ", ".join(
        f"{order_col} {'DESC' if backward else 'ASC'} NULLS FIRST"
        for order_col in order_cols
    )
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'1 PRECEDING' if before else 'CURRENT ROW'}"
    return f"{call} OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {ordering} {frame})"
