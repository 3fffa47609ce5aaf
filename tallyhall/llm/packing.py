"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Packing is planned on the histogram of piece lengths, which has at most ``capacity`` entries regardless
of corpus size. Spark ranks the pieces of each length, and a piece's rank determines its position.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    monotonically_increasing_id,
    transform,
)

from tallyhall.functions.expressions import aggregate_by
from tallyhall.llm.corpus import TEXT
from tallyhall.llm.tokens import Vocabulary
from tallyhall.relational.timeline import Timeline, total
from tallyhall.workspace import stored

_RUNS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, copies bigint, origin bigint, stride bigint"


class PackingPattern(NamedTuple):
    """A layout shared by ``windows`` bins, each holding ``pieces[length]`` pieces of each length."""

    pieces: Counter
    windows: int

    @property
    def fill(self) -> int:
        """The number of tokens in one bin with this pattern."""
        return sum(length * count for length, count in self.pieces.items())


def pack_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    max_slack: float = 0.02,
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence of at most ``capacity`` tokens.

    Output columns are ``doc_id``, ``start`` (the token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and the binary ``ids``. Sequence ids and offsets are contiguous.

    Each document is split into full-capacity pieces and one remainder, which normally stays intact.
    Only bins that no combination of remainders fills to within ``max_slack`` (a fraction of capacity)
    are concatenated and split again. This keeps padding low even when all documents have the same
    hard-to-pack length. Set ``max_slack`` to 1 to disable it.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no rows. Ties are broken by
    id and content, so the result doesn't depend on the order or partitioning of the input.
    """
    id_bytes = vocabulary.id_bytes
    ids = vocabulary.ids(expr(TEXT), end_id)
    pieces = stored(
        _split_into_pieces(
            documents.select(col("doc_id").cast("bigint"), ids.alias("ids")),
            capacity,
            id_bytes,
        )
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = _runs(list(minimum_slack_patterns(histogram, capacity)), capacity, max_slack)

    timeline = Timeline.of(
        pieces, ["length"], ["coalesce(doc_id, 0)", "content", "start", "row"]
    )
    ranked = timeline.running(pieces, number=total("1L")).withColumn(
        "rank", expr("number - 1")
    )
    position_expr = "origin + (rank - first_rank) DIV copies * stride + (rank - first_rank) % copies * length"
    assigned = (
        ranked.join(
            broadcast(documents.sparkSession.createDataFrame(runs, _RUNS_SCHEMA)),
            "length",
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("position", expr(position_expr))
        .withColumn("head", expr(f"least(length, {capacity} - position % {capacity})"))
    )
    splits = assigned.selectExpr(
        "*", "stack(2, 0L, head, head, length - head) AS (skipped, taken)"
    ).filter("taken > 0")
    return splits.selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        "doc_tokens",
        f"(position + skipped) DIV {capacity} AS sequence_id",
        f"(position + skipped) % {capacity} AS offset",
        f"substring(ids, int(skipped) * {id_bytes} + 1, int(taken) * {id_bytes}) AS ids",
    )


def assemble_sequences(
    pieces: DataFrame, vocabulary: Vocabulary, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``n_tokens``, padded ``input_ids`` and document ``boundaries``."""
    sorted_pieces = (
        "sort_array(collect_list(struct(offset, length, doc_id, start, ids))) AS pieces"
    )
    sequences = aggregate_by(
        pieces, ["sequence_id"], sorted_pieces, "sum(length) AS n_tokens"
    )
    ids = vocabulary.to_array(
        expr("aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(ids, expr(f"array_repeat({pad_id}, int({capacity} - n_tokens))")).alias(
            "input_ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that start a bin with the longest remaining piece and fill it with minimum slack.

    Each pattern is repeated until one of its lengths has too few pieces left. That more than halves
    the length's count, so the number of patterns is bounded by the capacity, regardless of the counts.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pieces = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        ) + Counter([longest])
        num_bins = min(remaining[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(pieces, num_bins)


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum up to ``capacity``, preferring earlier entries.

    Bit ``n`` of ``reachable`` is set if some subset sums to ``n``. Each length's count is split into
    groups of 1, 2, 4 and so on (binary decomposition), which can be combined to form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    target = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _split_into_pieces(encoded: DataFrame, capacity: int, id_bytes: int) -> DataFrame:
    piece_expr = (
        f"struct(bigint(start) AS start, least({capacity}, doc_tokens - start) AS length, "
        f"substring(ids, start * {id_bytes} + 1, {capacity * id_bytes}) AS ids)"
    )
    with_counts = encoded.selectExpr(
        "*",
        f"length(ids) DIV {id_bytes} AS doc_tokens",
        "xxhash64(doc_id, ids) AS content",
    )
    split_expr = f"inline(transform(sequence(0, int(doc_tokens) - 1, {capacity}), start -> {piece_expr}))"
    pieces = with_counts.selectExpr("doc_id", "doc_tokens", "content", split_expr)
    return pieces.withColumn("row", monotonically_increasing_id())


def _runs(
    patterns: list[PackingPattern], capacity: int, max_slack: float
) -> list[tuple[int, ...]]:
    """Return the rank range and its placement in the concatenated bins for each pattern and piece length."""

    def exceeds_max_slack(pattern: PackingPattern) -> bool:
        return capacity - pattern.fill > max_slack * capacity

    runs, ranks, position = [], Counter(), 0
    for pattern in sorted(patterns, key=exceeds_max_slack):
        stride = pattern.fill if exceeds_max_slack(pattern) else capacity
        origin = position
        for length, count in sorted(pattern.pieces.items(), reverse=True):
            runs.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + count * pattern.windows,
                    count,
                    origin,
                    stride,
                )
            )
            ranks[length] += count * pattern.windows
            origin += length * count
        position += stride * pattern.windows
    return runs
