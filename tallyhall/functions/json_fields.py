"""Strict, typed field extraction from external JSON. Malformed input never raises.

``from_json`` would coerce a number into a string field and read ``"1,2"`` as 12. These expressions
parse to a variant instead and then check each field's type. Paths are JSONPath (``$.price``).
"""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import MONEY, WIDE_MONEY
from tallyhall.session import set_defaults

# A decimal number, quoted or unquoted. Exponent length is capped because a huge exponent overflows the cast.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?0*[0-9]{1,3})?\z"

# Exclusive upper bound for prices and transaction values.
AMOUNT_LIMIT = 10**13

# Fits any amount below the limit, with enough scale to validate and round it.
EXACT_NUMBER = "decimal(38,24)"

# Matches the 20th significant digit if it or any later digit is nonzero. Replacing it with 5 prevents
# precision loss in the cast from moving an amount onto or across a limit, a rounding tie or an integer.
_STICKY_DIGIT = r"^([^1-9eE]*+(?:[0-9][.]?+){19})(?=[0.]*+[1-9])[0-9]"
_NOT_NEGATIVE = r"(?!-[0.]*+[1-9])"

# Spark parses an unquoted number as a double if it has an exponent or exceeds decimal precision. To preserve
# its digits, such a number is first wrapped as a string in an object with this single key.
_SOURCE_KEY = "source_text_7f3c9a1e"
_MAY_LOSE_DIGITS = r"[0-9](?:[eE]|[0-9.]{36})"
_SAFE_TOKENS = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|[-0-9.]{1,37}+(?![0-9.eE]))*+'
_BARE_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?"


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``doc``, which is null unless the input is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is
    parsed as the first element of an array and accepted only if the second element is its hash.

    For duplicate keys, the last value is used. Spark only supports this through a session config,
    which is enabled unless the caller has already set it.
    """
    set_defaults(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"})
    wrapped_json = rf"""regexp_replace({json_col}, r'\G({_SAFE_TOKENS})({_BARE_NUMBER})', '$1{{"{_SOURCE_KEY}":"$2"}}')"""
    lossless_json = (
        f"IF({json_col} RLIKE r'{_MAY_LOSE_DIGITS}', {wrapped_json}, {json_col})"
    )
    parsed_df = df.selectExpr(
        "*",
        f"try_parse_json(concat('[', {lossless_json}, ',', xxhash64({json_col}), ']')) AS _sealed",
    )
    is_complete = f"try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({json_col})"
    return parsed_df.selectExpr(
        "*", f"IF({is_complete}, variant_get(_sealed, '$[0]'), NULL) AS doc"
    ).drop("_sealed")


def restore_number_literals(json_expr: str) -> str:
    """Replace wrapped numbers in the JSON fragment ``json_expr`` with their original literals."""
    return f"""regexp_replace({json_expr}, r'[{{]"{_SOURCE_KEY}":"([-+.0-9eE]++)"[}}]', '$1')"""


def string_at(doc: str, path: str) -> str:
    """Extract the string at ``path``. Other types yield null because only strings can be cast to binary."""
    return f"string(try_variant_get({doc}, '{path}', 'binary'))"


def array_at(doc: str, path: str) -> str:
    """Extract the elements of the array at ``path`` as variants, or null if it is not an array."""
    return f"try_variant_get({doc}, '{path}', 'array<variant>')"


def members_at(doc: str, path: str) -> str:
    """Extract the values of the object at ``path`` as variants, or null if it is not an object."""
    values = f"map_values(try_variant_get({doc}, '{path}', 'map<string,variant>'))"
    return f"IF({string_at(doc, f'{path}.{_SOURCE_KEY}')} IS NULL, {values}, NULL)"


def number_at(
    doc: str, path: str, as_type: str = EXACT_NUMBER, *, signed: bool = True
) -> str:
    """Extract the number or numeric string at ``path``, or null if it is neither or doesn't fit ``as_type``.

    If ``signed`` is false, any negative value also yields null, however close to zero.
    """
    pattern = NUMBER_PATTERN if signed else _NOT_NEGATIVE + NUMBER_PATTERN
    text = restore_number_literals(f"try_variant_get({doc}, '{path}', 'string')")
    numeric_text = f"regexp_extract({text}, r'{pattern}', 0)"
    if as_type == EXACT_NUMBER:
        numeric_text = rf"regexp_replace({numeric_text}, r'{_STICKY_DIGIT}', r'$1\5')"
    return f"try_cast({numeric_text} AS {as_type})"


def bigint_at(doc: str, path: str) -> str:
    """Extract the integer at ``path`` as a bigint. ``7``, ``7.0`` and ``"7"`` are all accepted."""
    number = number_at(doc, path, "decimal(38,18)")
    return f"IF({number} = floor({number}), try_cast({number} AS bigint), NULL)"


def as_money(number: str) -> str:
    """Round the decimal ``number`` half-even to four places; null if its magnitude is at least ``AMOUNT_LIMIT``."""
    return f"IF(abs({number}) < {AMOUNT_LIMIT}BD, CAST(bround({number}, 4) AS {MONEY}), NULL)"


def balance_at(doc: str, path: str) -> str:
    """Extract the amount at ``path``, rounded half-even to four places. It may exceed ``AMOUNT_LIMIT``."""
    candidates = (number_at(doc, path), number_at(doc, path, "decimal(38,8)"))
    return f"coalesce({', '.join(f'CAST(bround({number}, 4) AS {WIDE_MONEY})' for number in candidates)})"
