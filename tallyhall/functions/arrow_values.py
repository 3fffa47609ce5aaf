"""Convert between Arrow columns and Python lists, representing decimals as exact unscaled integers.

Arrow's built-in conversion creates a ``Decimal`` per amount and a dict per struct, which costs
several times as much as settling the request.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_values(column: pa.Array) -> list:
    """Convert a flat column to a list. Decimals must have at most 18 digits; numeric nulls yield arbitrary values."""
    dtype = column.type
    if pa.types.is_decimal(dtype):
        return np.frombuffer(
            column.buffers()[1], np.int64, 2 * len(column), 16 * column.offset
        )[::2].tolist()
    if pa.types.is_integer(dtype) or pa.types.is_timestamp(dtype):
        column = column.cast(pa.int64()).fill_null(0)
    return column.to_numpy(zero_copy_only=False).tolist()


def to_column(values: Sequence, dtype: pa.DataType) -> pa.Array:
    """Build an Arrow array from ``values``, with structs given as tuples and decimals as unscaled integers."""
    if not values:
        return pa.array([], dtype)
    if pa.types.is_decimal(dtype):
        return _to_decimal_array(values, dtype)
    if pa.types.is_struct(dtype):
        field_arrays = [
            to_column(field_values, field.type)
            for field_values, field in zip(zip(*values), dtype)
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=list(dtype))
    if pa.types.is_list(dtype):
        return _to_list_array(values, dtype)
    return pa.array(values, dtype)


def to_batch(
    schema: pa.Schema, columns: Mapping[str, pa.Array | Sequence]
) -> pa.RecordBatch:
    """Build a record batch matching ``schema`` from ``columns``, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))

    def build_column(field: pa.Field) -> pa.Array:
        if field.name not in columns:
            return pa.nulls(num_rows, field.type)
        values = columns[field.name]
        return values if isinstance(values, pa.Array) else to_column(values, field.type)

    return pa.RecordBatch.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )


def mask_column(column: pa.Array, is_valid: pa.Array) -> pa.Array:
    """Return ``column`` with nulls where ``is_valid`` is false, without copying values."""
    return pa.StructArray.from_arrays(
        [column], ["value"], mask=pc.invert(is_valid)
    ).flatten()[0]


def deduplicate_list_items(
    values: Sequence[Sequence], dtype: pa.DataType
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deduplicate list items by identity, returning the distinct items, each item's index and the list offsets.

    Consecutive snapshots share all but one item, so each distinct object is converted only once.
    """
    items = list(chain.from_iterable(values))
    object_ids = np.fromiter(map(id, items), np.uint64, len(items))
    _, first_indices, inverse_indices = np.unique(
        object_ids, return_index=True, return_inverse=True
    )
    distinct_items = to_column([items[i] for i in first_indices.tolist()], dtype)
    return (
        distinct_items,
        inverse_indices,
        np.cumsum([0, *map(len, values)], dtype=np.int32),
    )


def _to_decimal_array(values: Sequence[int], dtype: pa.DataType) -> pa.Array:
    try:
        low_bits = np.array(values, np.int64)
        data = np.column_stack([low_bits, low_bits >> 63]).tobytes()
    except OverflowError:
        data = b"".join(value.to_bytes(16, "little", signed=True) for value in values)
    return pa.Array.from_buffers(dtype, len(values), [None, pa.py_buffer(data)])


def _to_list_array(values: Sequence[Sequence], dtype: pa.ListType) -> pa.Array:
    distinct_items, indices, offsets = deduplicate_list_items(values, dtype.value_type)
    return pa.ListArray.from_arrays(offsets, distinct_items.take(indices), dtype)
