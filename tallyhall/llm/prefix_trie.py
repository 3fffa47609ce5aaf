"""Build a trie of conversation prefixes to measure the savings from prefix sharing.

Conversations are range-partitioned by path. The trie of the shard boundary paths (the skeleton) is
broadcast. Each sorted shard computes its non-skeleton nodes in one pass and emits partial aggregates
for the skeleton nodes, which are then reduced. Turns are shuffled as 20-byte digests instead of text.

Long conversations are split into segments (the ``stretch`` column), each a separate path rooted at the
node where the previous one ended. Row, task and splitter sizes thus don't grow with conversation length.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.llm.corpus import TEXT
from tallyhall.llm.task_side import broadcast_model
from tallyhall.llm.trie_shards import (
    NAME_BYTES,
    STEP_BYTES,
    TrieRow,
    Skeleton,
    hash_id_runs,
)
from tallyhall.relational.joins import prepare_lookup_table, shuffle_partition_count
from tallyhall.relational.timeline import Timeline, total
from tallyhall.workspace import stored

STRETCH_TURNS = 64

# Since each path spans one segment, these bound the size of the sample and the skeleton.
_MOST_SHARDS = 8192
_SAMPLES_PER_SHARD = 12

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256")
_LINES = pa.schema(
    {
        name: pa.string() if name in ("ends_sha256", "ids") else pa.int64()
        for name in TrieRow._fields
    }
)
_DIGESTS = pa.schema({"number": pa.int64(), "digest": pa.string()})
_LINES_PER_BATCH = 1024


def build_prefix_trie(
    conversations: DataFrame, *, stretch_turns: int = STRETCH_TURNS
) -> DataFrame:
    """Return one row per distinct prefix of the ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node at ``depth`` d is a sequence of d turns, and its members are the conversations with that
    prefix. ``conv_id`` is its smallest member id and ``parent_conv_id`` is its parent's. ``n_convs``
    and ``n_children`` count its members and children. Over its subtree, including the node itself,
    ``n_leaves`` counts the leaves and ``saved_tokens`` the code points saved by storing each turn once.
    ``ends_sha256`` hashes the ascending, comma-separated ids of the conversations that end at the node.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is treated
    as empty, and texts are compared in full. A duplicate row counts as another turn. Rows with a null
    ``conv_id`` are ignored, as are all other columns. Empty input returns no nodes, not even the root.
    ``stretch_turns`` sets the number of turns per segment and does not affect the result.
    """
    return build_trie_from_steps(
        encode_turns(conversations), conversations, stretch_turns=stretch_turns
    )


def encode_turns(conversations: DataFrame) -> DataFrame:
    """Encode each turn as ``conv_id``, a zero-based position (``place``) and a role and text digest (``step``)."""
    turns = conversations.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn IS NOT NULL) AS has_turn",
        "coalesce(bigint(turn), 0) AS turn",
        "coalesce(string(role), '') AS role",
        f"{TEXT} AS text",
    )
    key_cols = ["conv_id", "has_turn", "turn"]
    hash_expr = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * NAME_BYTES})"
    step_expr = f"{_encode_step(hash_expr, 'length(text)')} AS step"
    # Shuffle the text only for turns with duplicate turn numbers, where it is needed to break ties.
    ties = prepare_lookup_table(
        aggregate_by(turns, key_cols, "count(*) > 1 AS tied").where("tied")
    )
    tiebreaker = f"bigint(row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY role, text)) AS tie"
    steps = union_by_name(
        turns.join(ties, key_cols, "left_anti").selectExpr(
            *key_cols, "0L AS tie", step_expr
        ),
        turns.join(ties, key_cols, "left_semi").selectExpr(
            *key_cols, tiebreaker, step_expr
        ),
    )
    timeline = Timeline.of(
        turns.selectExpr(*key_cols, "0L AS tie"),
        ["conv_id"],
        ["has_turn", "turn", "tie"],
    )
    return timeline.running(steps, count=total("1L")).selectExpr(
        "conv_id", "count - 1 AS place", "step"
    )


def build_trie_from_steps(
    steps: DataFrame, members: DataFrame, *, stretch_turns: int = STRETCH_TURNS
) -> DataFrame:
    """Build the prefix trie from ``encode_turns`` output. Each ``conv_id`` in ``members`` counts, even with no steps."""
    if stretch_turns < 1:
        raise ValueError("A stretch must have at least one turn")
    segments = stored(_build_segments(steps, members, stretch_turns))
    root = _encode_step(f"repeat('00', {NAME_BYTES})", "0")
    initial_paths = segments.where("stretch = 0").selectExpr(
        "conv_id", "stretch", f"concat({root}, steps) AS path"
    )
    continuations = stored(_build_continuation_paths(segments, stretch_turns))
    zero_totals = ("*", "0L AS leaves_below", "0L AS saved_below")
    if continuations.isEmpty():
        return _build_forest(initial_paths.selectExpr(*zero_totals), stretch_turns)

    # A subtree's ancestors are exactly the nodes above it on its smallest member's path, so that member propagates its totals.
    roots = _build_forest(continuations.selectExpr(*zero_totals), stretch_turns).where(
        "parent_conv_id IS NULL"
    )
    roots = roots.selectExpr(
        "conv_id", f"depth DIV {stretch_turns} AS stretch", "n_leaves", "saved_tokens"
    )
    subtrees = continuations.select("conv_id", "stretch").join(
        roots, ["conv_id", "stretch"], "left"
    )
    sums = {"leaves_below": total("n_leaves"), "saved_below": total("saved_tokens")}
    subtree_totals = Timeline.of(continuations, ["conv_id"], ["stretch"]).running(
        subtrees, backward=True, **sums
    )
    subtree_totals = subtree_totals.selectExpr(
        "conv_id", "stretch - 1 AS stretch", *sums
    )
    paths = (
        union_by_name(initial_paths, continuations)
        .join(prepare_lookup_table(subtree_totals), ["conv_id", "stretch"], "left")
        .fillna(0, list(sums))
    )
    nodes = _build_forest(paths, stretch_turns)

    # A segment boundary node appears twice: as a leaf with its parent and totals, and as a root with its children and terminal ids.
    is_boundary = f"depth > 0 AND depth % {stretch_turns} = 0"
    merged = aggregate_by(
        nodes.where(is_boundary),
        _COLUMNS[:2],
        *(f"max({name}) AS {name}" for name in _COLUMNS[2:]),
    )
    return union_by_name(nodes.where(f"NOT ({is_boundary})"), merged)


def _encode_step(name: str, amount: str) -> str:
    return f"unhex(concat({name}, lpad(hex({amount}), {2 * (STEP_BYTES - NAME_BYTES)}, '0')))"


def _build_segments(
    steps: DataFrame, members: DataFrame, stretch_turns: int
) -> DataFrame:
    starts = members.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id", "0L AS place"
    )
    concat_expr = "coalesce(listagg(step) WITHIN GROUP (ORDER BY place), X'') AS steps"
    return aggregate_by(
        union_by_name(steps, starts.distinct()),
        ["conv_id", f"place DIV {stretch_turns} AS stretch"],
        concat_expr,
    )


def _build_continuation_paths(segments: DataFrame, stretch_turns: int) -> DataFrame:
    """Build a path, possibly with no turns, after each full segment. Its first step hashes all preceding segments."""
    full_segments = segments.where(
        f"length(steps) = {stretch_turns * STEP_BYTES}"
    ).selectExpr(
        "conv_id",
        "stretch + 1 AS stretch",
        "sha2(concat(binary(string(stretch)), steps), 256) AS digest",
    )
    digest_sums = {
        f"sum{pos}": total(
            f"CAST(conv(substr(digest, {pos}, 16), 16, 10) AS decimal(20))"
        )
        for pos in (1, 17, 33)
    }
    prefix_sums = Timeline.of(full_segments, ["conv_id"], ["stretch"]).running(
        full_segments, **digest_sums
    )
    hash_expr = (
        f"left(sha2(concat_ws(',', {', '.join(digest_sums)}), 256), {2 * NAME_BYTES})"
    )
    roots = prefix_sums.selectExpr(
        "conv_id", "stretch", f"{_encode_step(hash_expr, 'stretch')} AS root"
    )
    with_steps = roots.join(
        segments.where("stretch > 0"), ["conv_id", "stretch"], "left"
    )
    return with_steps.selectExpr(
        "conv_id", "stretch", "concat(root, coalesce(steps, X'')) AS path"
    )


def _skeleton(paths: DataFrame, stretch_turns: int) -> Skeleton:
    """Build the skeleton from a bounded sample of paths. Sampling affects shard balance but never the result."""
    sample_size = _SAMPLES_PER_SHARD * min(
        shuffle_partition_count(paths.sparkSession), _MOST_SHARDS
    )
    sample = paths.select("path", "conv_id").sample(
        fraction=min(1.0, sample_size / max(paths.count(), 1)), seed=0
    )
    sorted_sample = sorted(_batches_to_tuples(sample.toArrow().to_batches()))
    return Skeleton(
        sorted_sample[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD], stretch_turns
    )


def _build_forest(paths: DataFrame, stretch_turns: int) -> DataFrame:
    """Build one trie per distinct first step in ``paths`` and return all their nodes."""
    spark = paths.sparkSession
    skeleton = _skeleton(paths, stretch_turns)
    get_skeleton = broadcast_model(spark, skeleton)

    @arrow_udf("int")
    def assign_shard(path_array: pa.Array, conv_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(get_skeleton().shard_of, path_array.to_pylist(), conv_ids.to_pylist()),
            pa.int32(),
        )

    def traverse_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tuples_to_batches(
            get_skeleton().walk(_batches_to_tuples(batches)), _LINES
        )

    partitioned = paths.withColumn(
        "shard", assign_shard("path", "conv_id")
    ).repartitionById(skeleton.shards, "shard")
    shards = partitioned.sortWithinPartitions("path", "conv_id").select(
        "path", "conv_id", "leaves_below", "saved_below"
    )
    trie_rows = stored(shards.mapInArrow(traverse_shard, from_arrow_schema(_LINES)))

    totals = aggregate_by(
        trie_rows.where("number IS NOT NULL"),
        ["number"],
        "min(conv_id)",
        *(f"sum({n})" for n in _SUMS),
    )
    skeleton_rows = skeleton.finish(
        {node_id: stats for node_id, *stats in totals.collect()}
    )
    skeleton_nodes = spark.createDataFrame(
        pa.Table.from_batches(_tuples_to_batches(skeleton_rows, _LINES), _LINES)
    )
    parents = broadcast(
        skeleton_nodes.selectExpr("number AS parent_number", "conv_id AS skeleton_id")
    )
    local_nodes = trie_rows.where("number IS NULL").join(
        parents, "parent_number", "left"
    )
    with_digests = skeleton_nodes.join(_hash_terminal_ids(trie_rows), "number", "left")
    return union_by_name(
        local_nodes.withColumn(
            "parent_conv_id", coalesce("parent_conv_id", "skeleton_id")
        ).select(*_COLUMNS),
        with_digests.withColumn(
            "ends_sha256", coalesce("digest", "ends_sha256")
        ).select(*_COLUMNS),
    )


def _hash_terminal_ids(trie_rows: DataFrame) -> DataFrame:
    """Hash the ids of the conversations that end at each skeleton node.

    Partial SHA-256 hashes can't be merged, so each shard's sorted, joined run of ids is streamed in order.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = groupby(_batches_to_tuples(batches), itemgetter(0))
        return _tuples_to_batches(
            (
                (node_id, hash_id_runs(ids for _, ids in runs))
                for node_id, runs in nodes
            ),
            _DIGESTS,
        )

    runs = (
        trie_rows.where("ids IS NOT NULL")
        .repartition("number")
        .sortWithinPartitions("number", "conv_id")
    )
    return runs.select("number", "ids").mapInArrow(
        compute_digests, from_arrow_schema(_DIGESTS)
    )


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
        for chunk in batched(rows, _LINES_PER_BATCH)
    )
