"""Open accounts and settle the request log against them.

A buy is accepted if the holder's cash exceeds its value, a sell if the holder has the shares.
Positions are carried at weighted-average cost and valued at their holder's last trade price.

Requests and accounts are co-partitioned by holder in a single shuffle, with no join. Cash is shared
across a holder's symbols, so each verdict depends on earlier ones and the key cannot be salted.
Instead, the requests of a heavily skewed holder are split into consecutive slices:

1. The decoded requests are materialized, and the slices are sorted and packed in parallel.
2. Cash and share counts are propagated through the packed slices to find buys with insufficient
   funds. This is the only sequential step.
3. Once those buys are known, symbols are independent. Positions are computed in parallel per symbol
   shard (``lane``), and the shards are merged into each slice's opening account state.
4. All slices are settled in parallel, each from its own opening state.

Steps 2 and 3 run in passes (``leg``) of bounded size, each written to storage on completion.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.arrow_steps import ArrowPipeline, arrow_schema
from tallyhall.functions.expressions import (
    IS_BUY,
    MONEY,
    WIDE_MONEY,
    aggregate_by,
    union_by_name,
    wide,
)
from tallyhall.operators import account_fold
from tallyhall.operators.account_fold import REQUEST, UNCUT
from tallyhall.operators.requests import (
    REQUEST_FIELDS,
    decode_requests,
    holder_prefilter,
)
from tallyhall.relational.joins import shuffle_partition_count
from tallyhall.relational.latest import latest_per_key
from tallyhall.relational.timeline import Timeline, sample_for_slices, slice_count
from tallyhall.settings import LEDGER_ROWS_PER_PASS, LEDGER_SLICE_ROWS
from tallyhall.sources.outputs import write_table
from tallyhall.workspace import resolve_output_dir

# Slicing adds passes over the decoded log, so it only pays off for holders with this multiple of the average task load.
_BUSY_TASK_SHARES = 2

# More shards would gain little, since the most active symbol cannot be split across them.
_MOST_LANES = 16

_FEWEST_RECORDS_PER_TASK = 2_000
_RECORDS_PER_SPLIT = 100_000
_MOST_FOLD_TASKS = 20_000

POSITIONS = (
    "array<struct<symbol string, company_name string, instrument_type string, opened_seq bigint, "
    f"shares bigint, price {MONEY}, cost_basis {MONEY}>>"
)

# ``seq`` identifies the last accepted request; ``last_seq`` the last accepted or rejected one.
_STATE = {
    "opening_id": "bigint",
    "replaced": "bigint",
    "seq": "bigint",
    "last_seq": "bigint",
    "booked_at": "timestamp",
    "accepted": "bigint",
    "rejected": "bigint",
    "cash": WIDE_MONEY,
    "account_value": WIDE_MONEY,
    "account_gain": WIDE_MONEY,
    "positions": POSITIONS,
}
_ADDITIVE = ("accepted", "rejected", "cash", "account_value", "account_gain")
ACCOUNT_SCHEMA = ", ".join(
    ["holder string", *(f"{name} {dtype}" for name, dtype in _STATE.items())]
)

_ACCOUNT = f"struct<{', '.join(f'{name} {dtype}' for name, dtype in _STATE.items())}>"

# Pass ``account`` to the fold as JSON: a nested column, even when null, makes every row
# several times more expensive to transfer to Python.
_ACCOUNT_JSON = "to_json(struct({}), map('ignoreNullFields', 'false'))".format(
    ", ".join(
        "unix_micros(account.booked_at)" if name == "booked_at" else f"account.{name}"
        for name in _STATE
    )
)

# Columns that settlement can add to a request.
_ENTRY_COLUMNS = {
    "outcome": "string",
    "reason": "string",
    "message": "string",
    "booked_at": "timestamp",
    "cash": WIDE_MONEY,
    "account_value": WIDE_MONEY,
    "account_gain": WIDE_MONEY,
    "realized_gain": WIDE_MONEY,
    "position_shares": "bigint",
    "cost_basis": MONEY,
    "last_price": MONEY,
    "opened_seq": "bigint",
    "positions": POSITIONS,
    "verdict": "string",
    "snapshot": "string",
    "account": _ACCOUNT,
}

# Adds the unrealized gain and value to each element of ``positions``.
VALUED_POSITIONS = f"""transform(positions, p -> struct(
    p.symbol AS symbol, p.company_name AS company_name, p.instrument_type AS instrument_type,
    p.shares AS shares, p.price AS price, p.cost_basis AS cost_basis,
    {wide("(p.price - p.cost_basis) * p.shares")} AS gain, {wide("p.price * p.shares")} AS position_value))"""

# Projects each element of ``positions`` to its symbol, shares, price and cost basis.
BRIEF_POSITIONS = """transform(positions, p -> struct(
    p.symbol AS symbol, p.shares AS shares, p.price AS price, p.cost_basis AS cost_basis))"""


def get_latest_openings(openings: DataFrame) -> DataFrame:
    """Return each holder's latest opening; ``replaced`` counts the earlier ones. Deposits are not summed."""
    return latest_per_key(
        openings, ["holder"], "opening_id", "count(*) - 1 AS replaced"
    )


def create_accounts(openings: DataFrame) -> DataFrame:
    """Create one account per holder, with the deposit as cash and no positions."""
    initial_state = {
        "seq": "-1",
        "last_seq": "NULL",
        "booked_at": "NULL",
        "accepted": "0",
        "rejected": "0",
        "cash": "deposit",
        "account_value": "deposit",
        "account_gain": "0",
        "positions": "array()",
    }
    columns = (
        f"CAST({initial_state.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in _STATE.items()
    )
    return get_latest_openings(openings).selectExpr("holder", *columns)


def settle(
    log: DataFrame, accounts: DataFrame, columns: Sequence[str], *, once: bool = False
) -> DataFrame:
    """Settle the raw request ``log`` against ``accounts`` and return one ledger row per record.

    Spark cannot prune columns through Python, so the caller specifies the ``columns`` it needs:

    - any column of the log or of ``decode_requests``;
    - ``outcome`` (accepted, rejected or quarantined), its ``reason``, and the ``message`` for
      a rejected buy;
    - the account state after the request: ``cash``, ``account_value``, ``account_gain``, ``booked_at``
      (the running maximum of ts) and, on accepted rows, all ``positions`` sorted by symbol;
    - the symbol's position after the request: ``position_shares``, ``cost_basis``, ``last_price``, the
      sale's ``realized_gain``, and ``opened_seq`` of the buy that opened the position;
    - JSON log payloads: the ``verdict`` and, on accepted rows, the full account ``snapshot``;
    - ``account``, which adds rows with the closing state for ``split_accounts``.

    A record is quarantined if it is malformed, if its holder has no account, or if the account
    has already processed that seq or a later one.

    If any holders are sliced, all decoded requests are materialized to avoid decoding on every read.
    With ``once=True`` (the result is read only once), this is limited to requests that may be from those holders.
    """
    return settlement(log, accounts, columns, once=once).rows()


def settlement(
    log: DataFrame, accounts: DataFrame, columns: Sequence[str], *, once: bool = True
) -> ArrowPipeline:
    """Build the ``settle`` pipeline so callers can process its Arrow batches within the same tasks."""
    records = log.count()
    timeline, rows_per_slice = _slice_skewed_holders(log, records)
    num_partitions = _fold_partition_count(log.sparkSession, records)

    def prepare_requests(df: DataFrame) -> DataFrame:
        # Malformed records have a null holder; distribute them by seq to avoid null-key skew.
        return _prepare_fold_input(
            decode_requests(_repartition_small_log(df, records)), columns
        ).selectExpr(
            "*",
            f"IF(holder IS NULL, seq, coalesce({timeline.slice_number}, {UNCUT}L)) AS slice",
        )

    states = accounts.selectExpr(
        "holder", f"{UNCUT}L AS slice", f"struct({', '.join(_STATE)}) AS account"
    )
    if timeline.slices == 1:
        return _fold_requests(prepare_requests(log), states, columns, num_partitions)
    staging_dir = resolve_output_dir(log.sparkSession, "ledger-slices")
    skew_filter = holder_prefilter(timeline.is_cut)
    staged = prepare_requests(log.filter(skew_filter) if once else log).selectExpr(
        "*", "monotonically_increasing_id() AS row"
    )
    staged = write_table(staged, f"{staging_dir}/requests")
    slices_per_pass = max(
        1, LEDGER_ROWS_PER_PASS.get(log.sparkSession) // rows_per_slice
    )
    opening_states, closing_states = _propagate_slice_states(
        staged, states, timeline.slices, slices_per_pass, staging_dir
    )
    unstaged = [prepare_requests(log.filter(f"NOT {skew_filter}"))] if once else []
    pipeline = _fold_requests(
        union_by_name(*unstaged, staged),
        union_by_name(states, opening_states),
        columns,
        num_partitions,
    )
    if "account" not in columns:
        return pipeline
    closing_states = union_by_name(
        log.sparkSession.createDataFrame([], pipeline.schema).limit(0), closing_states
    ).select(*columns)
    return ArrowPipeline([*pipeline.parts, (closing_states, iter)], pipeline.schema)


def split_accounts(settled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``settle`` output into the ledger and updated accounts; requires ``holder`` and ``account``."""
    ledger = settled.filter("account IS NULL").drop("account")
    return ledger, settled.filter("account IS NOT NULL").selectExpr(
        "holder", "account.*"
    )


def _prepare_fold_input(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the fold's input and passthrough columns, nulling optional ones the output doesn't need."""
    required = set(columns)
    if "verdict" in required:
        required.update(REQUEST_FIELDS)
    if required & {"positions", "snapshot", "account"}:
        required |= {"company_name", "instrument_type"}
    if required & {"booked_at", "account"}:
        required.add("ts")
    optional = {
        "ts": "timestamp",
        "company_name": "string",
        "instrument_type": "string",
    }
    null_columns = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in optional.items()
        if name not in required
    ]
    required |= {"holder", *REQUEST} - optional.keys()
    return requests.selectExpr(
        *(name for name in requests.columns if name in required),
        *null_columns,
        f"{IS_BUY} AS is_buy",
    )


def _repartition_small_log(log: DataFrame, records: int) -> DataFrame:
    """Repartition a small log across cores, since it has few input splits and decoding is expensive."""
    cores = log.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, records // _FEWEST_RECORDS_PER_TASK)
    return (
        log.repartition(num_partitions, "seq")
        if num_partitions > 1 and records < cores * _RECORDS_PER_SPLIT
        else log
    )


def _fold_partition_count(spark: SparkSession, records: int) -> int | None:
    """Return a partition count giving full waves of short tasks, or None to let Spark decide for a small log.

    Requests are small in the shuffle but expensive to settle, so Spark's size-based partitioning would leave
    most cores idle while a few long tasks finish.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(records / (cores * _RECORDS_PER_SPLIT))
    return (
        min(waves * cores, max(_MOST_FOLD_TASKS, shuffle_partition_count(spark)))
        if records > 2 * _RECORDS_PER_SPLIT
        else None
    )


def _slice_skewed_holders(log: DataFrame, records: int) -> tuple[Timeline, int]:
    """Return a timeline with slice boundaries for skewed holders, and the number of requests per slice."""
    num_slices = min(
        slice_count(log.sparkSession),
        records // LEDGER_SLICE_ROWS.get(log.sparkSession),
    )
    if num_slices < 2:
        return Timeline(["holder"], ["seq"]), records
    sample = decode_requests(sample_for_slices(log, records, num_slices)).filter(
        "well_formed"
    )
    min_share = _BUSY_TASK_SHARES / shuffle_partition_count(log.sparkSession)
    return (
        Timeline.from_sample(sample, ["holder"], ["seq"], min_share),
        records // num_slices,
    )


def _union_with_states(df: DataFrame, states: DataFrame) -> DataFrame:
    return union_by_name(
        df, states.selectExpr("* EXCEPT (account)", f"{_ACCOUNT_JSON} AS account")
    )


def _map_batches(df: DataFrame, batch_fn: Callable, schema: str) -> DataFrame:
    return df.mapInArrow(partial(batch_fn, schema=arrow_schema(schema)), schema)


def _repartition_and_sort(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` and sort within partitions.

    Data processed more than once has a ``row`` ID, which is a deterministic tiebreaker for equal seqs.
    """
    sort_columns = [
        *keys,
        *(
            name
            for name in ("slice", "seq", "row")
            if name in df.columns and name not in keys
        ),
    ]
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    ).sortWithinPartitions(*sort_columns)


def _map_sorted_partitions(
    df: DataFrame, keys: Sequence[str], batch_fn: Callable, schema: str
) -> DataFrame:
    return _map_batches(_repartition_and_sort(df, keys), batch_fn, schema)


def _fold_requests(
    requests: DataFrame,
    states: DataFrame,
    columns: Sequence[str],
    num_partitions: int | None,
) -> ArrowPipeline:
    dtypes = dict(requests.dtypes) | _ENTRY_COLUMNS
    schema = ", ".join(f"{name} {dtypes[name]}" for name in columns)
    sorted_rows = _repartition_and_sort(
        _union_with_states(requests, states), ["holder", "slice"], num_partitions
    )
    return ArrowPipeline(
        [
            (
                sorted_rows,
                partial(account_fold.settle_slices, schema=arrow_schema(schema)),
            )
        ],
        schema,
    )


def _propagate_slice_states(
    requests: DataFrame,
    states: DataFrame,
    num_slices: int,
    slices_per_pass: int,
    staging_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the opening state of each slice and the closing state of each sliced account."""
    lanes = min(shuffle_partition_count(requests.sparkSession), _MOST_LANES)
    key_schema = "holder string, slice bigint, seq bigint"
    schema = f"holder string, slice bigint, account {_ACCOUNT}"
    sliced = requests.filter(f"holder IS NOT NULL AND slice != {UNCUT}")
    sliced = sliced.selectExpr(
        "holder", "slice", *REQUEST, "row", f"{_symbol_bucket('symbol', lanes)} AS lane"
    )
    packed = _map_sorted_partitions(
        sliced,
        ["holder", "slice"],
        account_fold.pack_slices,
        f"{key_schema}, terms binary, packed binary",
    )
    packed = packed.selectExpr(
        "*",
        "monotonically_increasing_id() AS row",
        f"slice div {slices_per_pass} AS leg",
    )
    packed = write_table(packed, f"{staging_dir}/packs", "leg")

    split_by_shard = partial(account_fold.split_packs, lanes=lanes)
    current_states = states.join(
        packed.select("holder").distinct(), "holder", "left_semi"
    )
    for pass_index in range(math.ceil(num_slices / slices_per_pass)):
        pass_slices = packed.filter(f"leg = {pass_index}")
        cash_inputs = _union_with_states(pass_slices.drop("packed"), current_states)
        verdicts = _map_sorted_partitions(
            cash_inputs,
            ["holder"],
            account_fold.relay_cash,
            "row bigint, verdicts binary",
        )
        with_verdicts = pass_slices.drop("terms").join(verdicts.hint("merge"), "row")
        sharded = _map_batches(
            with_verdicts,
            split_by_shard,
            f"{key_schema}, row bigint, lane bigint, packed binary",
        )
        sharded = _union_with_states(sharded, _split_into_shards(current_states, lanes))
        pass_states = _merge_shards(
            _map_sorted_partitions(
                sharded, ["holder", "lane"], account_fold.relay_lanes, schema
            )
        )
        current_states = write_table(
            pass_states, f"{staging_dir}/states/{pass_index}"
        ).filter("slice IS NULL")
    opening_states = (
        requests.sparkSession.read.schema(schema)
        .parquet(f"{staging_dir}/states/*")
        .filter("slice IS NOT NULL")
    )
    return opening_states, current_states


def _symbol_bucket(symbol: str, lanes: int) -> str:
    return f"pmod(xxhash64({symbol}), {lanes})"


def _split_into_shards(states: DataFrame, lanes: int) -> DataFrame:
    """Split accounts into additive shards: positions are hashed by symbol; balances and counts go to shard 0."""
    shard_fields = {name: f"account.{name}" for name in _STATE}
    shard_fields |= {name: f"IF(lane = 0, account.{name}, 0)" for name in _ADDITIVE}
    shard_fields["positions"] = (
        f"filter(account.positions, p -> {_symbol_bucket('p.symbol', lanes)} = lane)"
    )
    replicated = states.selectExpr("*", f"explode(sequence(0L, {lanes - 1})) AS lane")
    return replicated.selectExpr(
        "holder", "slice", "lane", _account_struct_expr(shard_fields)
    )


def _merge_shards(shards: DataFrame) -> DataFrame:
    merged_fields = {
        name: f"{'sum' if name in _ADDITIVE else 'max'}(account.{name})"
        for name in _STATE
    }
    merged_fields["seq"] = (
        "max_by(account.seq, struct(account.accepted > 0, account.seq))"
    )
    merged_fields["positions"] = "sort_array(flatten(collect_list(account.positions)))"
    return aggregate_by(
        shards, ["holder", "slice"], _account_struct_expr(merged_fields)
    )


def _account_struct_expr(members: dict[str, str]) -> str:
    typed_fields = (
        f"CAST({members[name]} AS {dtype}) AS {name}" for name, dtype in _STATE.items()
    )
    return f"struct({', '.join(typed_fields)}) AS account"
