"""Vectorized JSON serialization of Arrow columns, with output identical to Spark's ``to_json``."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc

_ESCAPES = {code: f"\\u{code:04X}" for code in range(32)}
_ESCAPES |= {
    ord(char): f"\\{escape}" for char, escape in zip('"\\\b\t\n\f\r', '"\\btnfr')
}


def concat_strings(*parts: pa.Array | str) -> pa.Array:
    """Concatenate ``parts`` element-wise. The result is null where any part is null."""
    return pc.binary_join_element_wise(*parts, "")


def to_json_values(column: pa.Array, quoted: bool = False) -> pa.Array:
    """Serialize strings, integers or decimals as JSON values, quoting numbers if ``quoted``. Nulls are preserved."""
    strings = column.cast(pa.string())
    if not pa.types.is_string(column.type):
        return concat_strings('"', strings, '"') if quoted else strings
    needs_escape = pc.match_substring_regex(strings, r'["\\\x00-\x1f]').fill_null(False)
    if needs_escape.true_count:
        escaped = [
            text.translate(_ESCAPES)
            for text in strings.filter(needs_escape).to_pylist()
        ]
        strings = pc.replace_with_mask(
            strings, needs_escape, pa.array(escaped, pa.string())
        )
    return concat_strings('"', strings, '"')


def to_json_objects(fields: Mapping[str, pa.Array]) -> pa.Array:
    """Build a JSON object per row from serialized values. Null fields are omitted; a null first field nulls the row."""
    (name, values), *remaining_fields = fields.items()
    parts = [f'{{"{name}":', values]
    for name, values in remaining_fields:
        field_parts = (f',"{name}":', values)
        parts += (
            [concat_strings(*field_parts).fill_null("")]
            if values.null_count
            else field_parts
        )
    return concat_strings(*parts, "}")
