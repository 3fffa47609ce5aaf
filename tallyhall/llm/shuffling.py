"""A uniformly random order for more records than fit in memory, with built-in functions only.

The first pass scatters the records into buckets by a seeded hash. The second shuffles each bucket
by Fisher-Yates. The buckets end to end are then a uniform permutation (Rao, 1961; Sandelius, 1962),
which is cut into shards of equal counts. The records cross the network once.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.llm.corpus import TEXT
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.relational.timeline import Timeline, total
from tallyhall.workspace import materialize, stored

# What a record is taken to weigh: its text and a fixed overhead.
ROW_BYTES = f"bigint(octet_length({TEXT})) + 16"

# In a bucket of n a record is swapped onward about ln(n) times at most; needing more is an error.
_MAX_MOVES = 64


def shuffle_into_shards(
    documents: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """``documents`` with a ``shard`` and their ``slot`` in it, counted from 0; shard sizes differ by at most 1.

    The order depends on ids, texts and the parameters only, not on how the input is partitioned,
    and is the same when a task runs again. There are enough buckets for each to expect at most
    ``bucket_bytes``, and no fewer than shards. Each partition of the result is a bucket, in order.

    Null ids and texts are values like any other. Rows that repeat an id and text are numbered, and
    so scatter as widely as all others. Columns named ``shard`` or ``slot`` are replaced. With fewer
    rows than shards some shards stay empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    records = documents.drop("shard", "slot").selectExpr(
        "struct(*) AS record",
        f"xxhash64({seed}L, doc_id, text) AS fingerprint",
        f"{ROW_BYTES} AS size",
    )
    census = stored(
        aggregate_by(
            records, ["fingerprint"], "count(*) AS copies", "sum(size) AS size"
        )
    )
    count, size, most = census.selectExpr(
        "sum(copies)", "sum(size)", "max(copies)"
    ).first()
    buckets = max(shards, math.ceil((size or 0) / bucket_bytes))
    numbered, tickets = (
        rows.withColumn("copy", expr("1L"))
        for rows in (records, census.filter("copies = 1"))
    )
    if count and most > 1:
        repeated = prepare_lookup_table(
            census.filter("copies > 1").select("fingerprint")
        )
        copies = _number_duplicates(records.join(repeated, "fingerprint", "left_semi"))
        numbered = union_by_name(
            numbered.join(repeated, "fingerprint", "left_anti"), copies
        )
        tickets = union_by_name(tickets, copies)

    bucket = f"int(pmod(xxhash64(fingerprint, copy), {buckets})) AS bucket"
    sizes = materialize(aggregate_by(tickets, [bucket], "int(count(*)) AS n"))
    sizes = Timeline.of(sizes, [], ["bucket"]).running(
        sizes, through=total("bigint(n)")
    )
    moves = fisher_yates(sizes, seed).selectExpr(
        "bucket", "step", "through - n + place AS position"
    )

    # A record meets the move of its step as its neighbour in sorted order; a join would shuffle it again.
    scattered = union_by_name(
        numbered.selectExpr(bucket, "fingerprint", "copy", "record"), moves
    )
    scattered = scattered.repartitionById(buckets, "bucket")
    step = "coalesce(step, row_number() OVER (PARTITION BY bucket ORDER BY fingerprint NULLS LAST, copy) - 1) AS step"
    position = (
        "lag(position) OVER (PARTITION BY bucket ORDER BY step, is_record) AS position"
    )
    stepped = scattered.selectExpr(
        "bucket", "record", "position", "step IS NULL AS is_record", step
    )
    placed = (
        stepped.selectExpr("record", "is_record", position)
        .filter("is_record")
        .sortWithinPartitions("position")
    )
    shard = f"(position * {shards} DIV {count or 1})"
    slot = f"position - ({shard} * {count or 1} + {shards - 1}) DIV {shards}"
    return placed.selectExpr("record.*", f"int({shard}) AS shard", f"{slot} AS slot")


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to the new Parquet table ``folder``, and read it back.

    Each ``shard=N`` has a file per bucket; in the order of their names, the files hold its slots in order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """For each ``bucket`` of ``n`` items, a row per ``step`` with its ``draw`` and the item's final ``place``.

    Step i swaps item i with the place drawn from 0 to i. Replaying that on an immutable array would
    copy it n times, so each item is traced instead (Shun et al., 2015). It rests at its draw until
    the next step with the same draw, which moves it to that step's own place. From any such place
    it is moved on by the first later step that draws it.
    """
    steps = buckets.selectExpr(
        "bucket", "struct(*) AS details", "explode(sequence(0, n - 1)) AS step"
    )
    drawn = steps.selectExpr(
        "*", f"int(pmod(xxhash64({seed}L, bucket, step), step + 1)) AS draw"
    ).repartition("bucket")
    # Each step also stands in the queue at its own place, where the one behind it is the first to draw that place.
    queues = drawn.selectExpr(
        "*", "stack(2, draw, false, step, true) AS (queue, is_own)"
    )
    later = "PARTITION BY bucket, queue ORDER BY step DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    followed = aggregate_by(
        queues.selectExpr("*", f"min(step) OVER ({later}) AS follower"),
        ["bucket", "details", "step", "draw"],
        "max(follower) FILTER (WHERE NOT is_own) AS evicted_to",
        "max(follower) FILTER (WHERE is_own) AS onward",
    )
    plans = aggregate_by(
        followed,
        ["bucket", "details"],
        "sort_array(collect_list(struct(step, draw, evicted_to, onward))) AS steps",
    )
    traced = (
        f"aggregate(sequence(1, {_MAX_MOVES}), item.evicted_to, (at, move) -> coalesce(steps[at].onward, at), "
        "at -> IF(steps[at].onward IS NULL, at, raise_error('A swap chain is too long; choose another seed')))"
    )
    place = f"IF(item.evicted_to IS NULL, item.draw, {traced})"
    items = f"transform(steps, item -> struct(item.step AS step, item.draw AS draw, {place} AS place))"
    return plans.selectExpr("details.*", f"inline({items})")


def _number_duplicates(records: DataFrame) -> DataFrame:
    copies = stored(records.withColumn("row", monotonically_increasing_id()))
    return (
        Timeline.of(copies, ["fingerprint"], ["row"])
        .running(copies, copy=total("1L"))
        .drop("row")
    )
