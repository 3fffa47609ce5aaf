"""The wire format of requests, accounts and view updates: a string key and a JSON value.

A log record also carries the ``seq`` and ``ts`` of its source event, which a message broker would supply
as offset and timestamp. ``key`` and ``value`` are the columns that Spark's Kafka sink expects.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhall.functions.arrow_json import (
    concat_strings,
    to_json_objects,
    to_json_values,
)
from tallyhall.functions.expressions import MONEY, WIDE_MONEY
from tallyhall.functions.json_fields import restore_number_literals, with_parsed_json

LOG_SCHEMA = "seq bigint, ts timestamp, log_name string, key string, value string"

# Sequence numbers derived from a topic's offsets reserve room for this many partitions.
MAX_TOPIC_PARTITIONS = 65_536
PLACE_FROM_SEQ = (
    f"int(seq % {MAX_TOPIC_PARTITIONS}) AS partition",
    f"seq DIV {MAX_TOPIC_PARTITIONS} AS offset",
)

_OFFSETS_PER_MILLISECOND = 2**21

# Kafka messages have no seq column, so it is sent as a header.
SEQ_HEADERS = "array(named_struct('key', 'seq', 'value', binary(string(seq))))"
SEQ_FROM_HEADERS = "try_cast(string(get(filter(headers, header -> header.key = 'seq'), 0).value) AS bigint)"


class Field(NamedTuple):
    """Maps a JSON field to a column; ``quoted`` numbers are serialized as strings."""

    name: str
    column: str
    type: str
    quoted: bool = False


@dataclass(frozen=True)
class MessageSchema:
    """The schema of a flat JSON message. Null fields are omitted on write."""

    fields: Sequence[Field]

    @property
    def json(self) -> str:
        """The SQL expression that serializes a row as this message."""
        struct_args = (
            f"'{f.name}', {f'string({f.column})' if f.quoted else f.column}"
            for f in self.fields
        )
        return f"to_json(named_struct({', '.join(struct_args)}), map('ignoreNullFields', 'true'))"

    def texts(self, columns: Mapping[str, pa.Array]) -> pa.Array:
        """Serialize Arrow ``columns`` to the same JSON strings as the ``json`` expression."""
        return to_json_objects(
            {f.name: to_json_values(columns[f.column], f.quoted) for f in self.fields}
        )

    def decode(self, records: DataFrame) -> DataFrame:
        """Parse the JSON ``value`` column and replace it with this message's columns."""
        schema = ", ".join(
            f"`{f.name}` {'string' if f.quoted else f.type}" for f in self.fields
        )
        parsed = records.selectExpr(
            "* EXCEPT (value)", f"from_json(value, '{schema}') AS _value"
        )
        columns = (
            f"try_cast(_value.`{f.name}` AS {f.type}) AS {f.column}"
            for f in self.fields
        )
        return parsed.selectExpr("* EXCEPT (_value)", *columns)


# The field names that producers and consumers of the logs use.
REQUEST = MessageSchema(
    [
        Field("name", "holder", "string"),
        Field("symbol", "symbol", "string"),
        Field("companyName", "company_name", "string"),
        Field("type", "instrument_type", "string"),
        Field("transactionType", "side", "string"),
        Field("shares", "shares", "bigint"),
        Field("price", "price", MONEY),
        Field("transactionValue", "transaction_value", MONEY, quoted=True),
    ]
)
VERDICT = MessageSchema([*REQUEST.fields, Field("message", "message", "string")])
VOLUME = MessageSchema(
    [
        Field("stock", "symbol", "string"),
        Field("shareVolume", "share_volume", "bigint"),
        Field("value", "traded_value", WIDE_MONEY),
        Field("avgPrice", "avg_price", "double"),
        Field("purchases", "purchases", "bigint"),
        Field("sales", "sales", "bigint"),
    ]
)
WINDOW = MessageSchema(
    [
        Field("stock", "symbol", "string"),
        Field("trades", "trades", "bigint"),
        Field("shareVolume", "share_volume", "bigint"),
        Field("avgPrice", "avg_price", "double"),
    ]
)
RATIO = MessageSchema(
    [
        Field("valid", "valid", "bigint"),
        Field("invalid", "invalid", "bigint"),
        Field("ratio", "ratio", "double"),
    ]
)

# An account nests its positions in an object keyed by symbol, and each position nests its instrument.
_STOCK = [
    Field("symbol", "symbol", "string"),
    Field("companyName", "company_name", "string"),
    Field("price", "price", MONEY),
    Field("type", "instrument_type", "string"),
]
_HOLDING = [
    Field("shares", "shares", "bigint"),
    Field("costBasis", "cost_basis", MONEY),
    Field("gain", "gain", WIDE_MONEY),
    Field("positionValue", "position_value", WIDE_MONEY),
]


def _account_schema(members: Collection[str]) -> str:
    stock, holding = (
        [f"{f.name} {f.type}" for f in fields if f.column in members]
        for fields in (_STOCK, _HOLDING)
    )
    position = ", ".join([f"stock struct<{', '.join(stock)}>", *holding])
    balances = f"cash {WIDE_MONEY}, accountValue {WIDE_MONEY}, accountGain {WIDE_MONEY}"
    return f"holder string, {balances}, positions map<string, struct<{position}>>"


ACCOUNT_JSON_SCHEMA = _account_schema([field.column for field in (*_STOCK, *_HOLDING)])
ACCOUNT_JSON = """to_json(struct(
    holder, cash, account_value AS accountValue, account_gain AS accountGain,
    map_from_arrays(positions.symbol, transform(positions, p -> struct(
        struct(p.symbol AS symbol, p.company_name AS companyName, p.price AS price, p.instrument_type AS type)
            AS stock,
        p.shares AS shares, p.cost_basis AS costBasis, p.gain AS gain, p.position_value AS positionValue)))
        AS positions), map('ignoreNullFields', 'true'))"""


def serialize_positions(positions: Mapping[str, pa.Array]) -> pa.Array:
    """Serialize each position as a ``"symbol":{...}`` entry, matching ``ACCOUNT_JSON``."""
    json_values = {name: to_json_values(column) for name, column in positions.items()}
    stock, holding = (
        {f.name: json_values[f.column] for f in fields} for fields in (_STOCK, _HOLDING)
    )
    return concat_strings(
        json_values["symbol"],
        ":",
        to_json_objects({"stock": to_json_objects(stock), **holding}),
    )


def serialize_accounts(
    accounts: Mapping[str, pa.Array], positions: pa.ListArray
) -> pa.Array:
    """Serialize Arrow columns and each account's ``serialize_positions`` entries, matching ``ACCOUNT_JSON``."""
    names = {
        "holder": "holder",
        "cash": "cash",
        "accountValue": "account_value",
        "accountGain": "account_gain",
    }
    json_values = {
        name: to_json_values(accounts[column]) for name, column in names.items()
    }
    return to_json_objects(
        json_values
        | {"positions": concat_strings("{", pc.binary_join(positions, ","), "}")}
    )


def to_log_records(
    df: DataFrame, log_name: str, key: str, value: str, *kept: str
) -> DataFrame:
    """Convert each row to a record of the log ``log_name``, using the SQL expressions ``key`` and ``value``."""
    return df.selectExpr(
        "seq",
        "ts",
        f"'{log_name}' AS log_name",
        f"{key} AS key",
        f"{value} AS value",
        *kept,
    )


def verdict_logs(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted log and the rejected log, keyed by holder.

    If a row has the request's ``payload``, any extra fields in that payload are published too.
    The standard fields are serialized here, unless settlement already supplied a ``verdict`` column.
    """
    value = "verdict" if "verdict" in outcomes.columns else VERDICT.json
    if "payload" in outcomes.columns:
        known = ", ".join(f"'{field.name}'" for field in VERDICT.fields)
        extras = f"map_filter(try_variant_get(doc, '$', 'map<string,variant>'), (name, item) -> name NOT IN ({known}))"
        extras = f"{restore_number_literals(f'to_json({extras})')} AS others"
        outcomes = with_parsed_json(outcomes, "payload").selectExpr(
            "*", f"{value} AS own", extras
        )
        value = "IF(others != '{}', concat(left(own, length(own) - 1), ',', substr(others, 2)), own)"
    return (
        to_log_records(outcomes.filter("accepted"), "accepted", "holder", value),
        to_log_records(outcomes.filter("NOT accepted"), "rejected", "holder", value),
    )


def raw_payload_verdict_log(outcomes: DataFrame) -> DataFrame:
    """Return accepted and rejected log records that preserve the client's raw ``payload``.

    Any ``message`` is appended to the JSON text. A payload is re-serialized only if it has a message to overwrite.
    """
    message_json = "to_json(struct(message))"
    stripped = "to_json(map_filter(variant_get(doc, '$', 'map<string,variant>'), (name, item) -> name != 'message'))"
    conflicting = "IF(message IS NOT NULL AND array_contains(json_object_keys(payload), 'message'), payload, NULL)"
    parsed = with_parsed_json(
        outcomes.selectExpr("*", f"{conflicting} AS clashing"), "clashing"
    )
    json_prefix = rf"regexp_replace(coalesce({restore_number_literals(stripped)}, payload), r'[}}]\s*+\z', '')"
    return parsed.selectExpr(
        "seq",
        "ts",
        "IF(accepted, 'accepted', 'rejected') AS log_name",
        "holder AS key",
        f"IF(message IS NULL, payload, concat({json_prefix}, ',', substr({message_json}, 2))) AS value",
    )


def decode_verdicts(records: DataFrame) -> DataFrame:
    """Decode accepted and rejected log records into outcome rows."""
    return VERDICT.decode(records).selectExpr("*", "log_name = 'accepted' AS accepted")


def snapshot_log(snapshots: DataFrame) -> DataFrame:
    """Serialize full accounts as log records keyed by holder, reusing settlement's ``snapshot`` column if present."""
    value = "snapshot" if "snapshot" in snapshots.columns else ACCOUNT_JSON
    return to_log_records(snapshots, "snapshots", "holder", value)


def decode_snapshots(
    records: DataFrame, *kept: str, members: Sequence[str] | None = None
) -> DataFrame:
    """Decode snapshot log records into account rows with an array of positions.

    Spark cannot prune unused position fields from the parser, so callers can list the ones they need in ``members``.
    """
    paths = {f.column: f"p.stock.{f.name}" for f in _STOCK} | {
        f.column: f"p.{f.name}" for f in _HOLDING
    }
    position = ", ".join(f"{paths[name]} AS {name}" for name in members or paths)
    parsed = records.selectExpr(
        "*", f"inline(array(from_json(value, '{_account_schema(members or paths)}')))"
    )
    return parsed.selectExpr(
        "seq",
        "ts",
        "holder",
        "cash",
        "accountValue AS account_value",
        "accountGain AS account_gain",
        f"transform(map_values(positions), p -> struct({position})) AS positions",
        *kept,
    )


def counter_bytes(count: str) -> str:
    """Return a SQL expression that encodes a count in its wire format: 8 bytes, big-endian."""
    return f"unhex(lpad(hex({count}), 16, '0'))"


def decode_counter(encoded: str) -> str:
    """Return a SQL expression that decodes a count encoded by ``counter_bytes``."""
    return f"bigint(conv(hex({encoded}), 16, -10))"


def with_seq_from_offsets(records: DataFrame) -> DataFrame:
    """Add a ``seq`` column to a request log, derived from its ``partition`` and ``offset``.

    This preserves order within each partition, and so for each holder, which is all that settlement
    needs. It gives no ordering across partitions. ``PLACE_FROM_SEQ`` recovers the partition and offset.
    """
    in_range = f"partition BETWEEN 0 AND {MAX_TOPIC_PARTITIONS - 1} AND offset >= 0"
    error_expr = f"raise_error('Offsets count from 0, and partitions from 0 to {MAX_TOPIC_PARTITIONS - 1}')"
    seq = f"IF({in_range}, bigint(offset) * {MAX_TOPIC_PARTITIONS} + partition, {error_expr}) AS seq"
    return records.selectExpr(seq, "ts", "record_key", "payload", "partition", "offset")


def request_log_from_topic(
    messages: DataFrame, *, partitioned: bool = False
) -> DataFrame:
    """Convert rows from Spark's Kafka source to a request log using ``with_seq_from_offsets``.

    With one watermark shared across partitions, the windowed view would treat on-time trades as late.
    So a message from any partition other than 0 raises an error, unless the caller sets
    ``partitioned`` and tracks event time separately for each partition.
    """
    error_expr = "raise_error('The topic has several partitions, which give the 5-second view no common order')"
    partition = (
        "partition"
        if partitioned
        else f"IF(partition = 0, 0, {error_expr}) AS partition"
    )
    fields = (
        "timestamp AS ts",
        "string(key) AS record_key",
        "string(value) AS payload",
    )
    return with_seq_from_offsets(messages.selectExpr(partition, "offset", *fields))


def records_from_topics(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows, read with headers, to ``topic``, ``seq``, ``ts``, ``key`` and ``value``.

    Records without a ``seq`` header are ordered by their timestamps, and within a millisecond by offset.
    """
    fallback_seq = f"unix_millis(timestamp) * {_OFFSETS_PER_MILLISECOND} + offset % {_OFFSETS_PER_MILLISECOND}"
    seq = f"coalesce({SEQ_FROM_HEADERS}, {fallback_seq}) AS seq"
    return messages.selectExpr("topic", seq, "timestamp AS ts", "key", "value")
