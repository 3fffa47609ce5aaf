"""Near-duplicate text clustering with Order MinHash, verified by banded alignment.

Texts with the same signature share a bucket. The clusters match those from aligning all pairs in
every bucket, but require far fewer alignments:

1. Collapse exact duplicates into one node.
2. Align every bucket member with the bucket's leader. This connects large groups of near duplicates.
3. In buckets that still span several clusters, prune texts whose shingles shared with other
   clusters cover too few of their words. This eliminates groups that only have a passage in common.
4. Compare the remaining texts outside a bucket's largest cluster with the rest of the bucket in
   tiles, filtering on word overlap before running any alignment.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    posexplode,
)

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.llm.corpus import KEY, TEXT, select_keyed_texts, join_results
from tallyhall.llm.sequences import (
    max_edit_distance,
    labelled,
    order_sketch,
    hash_shingles,
    is_within_edit_distance,
)
from tallyhall.llm.task_side import (
    unflatten_bytes,
    iter_text_chunks,
    configure_small_batches,
    word_hashes,
)
from tallyhall.llm.tiles import replicate_into_tiles, per_tile
from tallyhall.relational.graphs import connected_components
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.workspace import stored

# Number of shingles on each side of a tile.
TILE_SHINGLES = 500_000

_DIGEST = f"unhex(md5({TEXT}))"
_FIRST_KEY = "min_by(key, struct(key.doc_id IS NULL, key))"


class _TextFeatures:
    """A text's word hashes (``words``) and the comparison features computed lazily from them."""

    def __init__(self, packed: pa.BinaryScalar, shingle_words: int):
        self.words = np.frombuffer(packed.as_buffer(), np.uint32)
        self._width = shingle_words

    @cached_property
    def bag(self) -> np.ndarray:
        """The word hashes labelled with their occurrence index, in no particular order."""
        sorted_words = np.sort(self.words).astype(np.int64)
        return (
            np.arange(len(sorted_words)) - np.searchsorted(sorted_words, sorted_words)
        ) << 32 | sorted_words

    @cached_property
    def elements(self) -> np.ndarray:
        """The shingle hashes labelled with their occurrence index, in text order."""
        return labelled(hash_shingles(self.words, self._width))


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity thresholds and sketch parameters for near-duplicate detection.

    Texts are compared as word sequences, ignoring case and punctuation. ``similarity`` is the
    threshold on 1 minus the word-level edit distance divided by the longer length. ``anchored`` is
    the minimum fraction of each text's words covered by shared shingles, where the n-th occurrence of
    a shingle matches only the n-th. This coverage requirement allows exact pruning of large buckets
    without alignment, and holds for randomly scattered edits of up to about an eighth of the words.

    Each of the ``sketches`` signatures samples ``minima`` shingles. With the defaults, recall is 0.99
    for a copy with 10% of its words edited at random, and close to 1 for a copy with 5% edited.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    anchored: float = 0.7
    minima: int = 2
    sketches: int = 26
    seed: int = 0

    def buckets(self, text: Column) -> Column:
        """Return the signatures of ``text``, or an empty array if it has no words."""
        sketch = self._sketch

        @arrow_udf("array<bigint>")
        def order_minhash(texts: pa.Array) -> pa.Array:
            sketches = []
            for words, offsets in (
                word_hashes(texts[chunk]) for chunk in iter_text_chunks(texts)
            ):
                sketches += [
                    sketch(words[start:end]) if end > start else []
                    for start, end in pairwise(offsets)
                ]
            return pa.array(sketches, pa.list_(pa.int64()))

        return order_minhash(text)

    def elements(self, words: Column) -> Column:
        """Return the occurrence-labelled shingles of the packed word hashes in ``words``."""

        @arrow_udf("array<bigint>")
        def labelled_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._read(text).elements.view(np.int64) for text in texts],
                pa.list_(pa.int64()),
            )

        return labelled_shingles(words)

    def aligns(self, words: Column, other_words: Column) -> Column:
        """Return whether two texts, given as packed word hashes, are near duplicates."""

        @arrow_udf("boolean")
        def banded_alignment(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                map(self._similar, map(self._read, left), map(self._read, right)),
                pa.bool_(),
            )

        return banded_alignment(words, other_words)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return enough edges to connect all components that have a matching left-right pair in the tile.

        Two texts that share several buckets are compared only in the first.
        """
        texts = [self._read(words) for words in tile["words"]]
        lengths = np.array([len(text.words) for text in texts])
        starts = lengths.cumsum() - lengths
        codes, uniques = pd.factorize(np.concatenate([text.bag for text in texts]))
        is_left = tile["is_left"].to_numpy()
        components = tile["component"].to_numpy().copy()
        sketches = np.array([self._sketch(text.words) for text in texts])
        prior_buckets = sketches[
            :, : (sketches[0] == tile["bucket"][0].as_py()).argmax()
        ]
        edges = []
        for left in np.flatnonzero(is_left):
            word_mask = np.zeros(len(uniques), bool)
            word_mask[codes[starts[left] : starts[left] + lengths[left]]] = True
            max_lengths = np.maximum(lengths, lengths[left])
            max_edits = max_edit_distance(max_lengths, self.similarity)
            slack = max_edits - (
                max_lengths - np.add.reduceat(word_mask[codes], starts, dtype=int)
            )
            candidates = np.flatnonzero(
                ~is_left
                & (slack >= 0)
                & (prior_buckets != prior_buckets[left]).all(axis=1)
            )
            # Try the most likely matches first, since one edge lets us skip the rest of that component.
            for right in candidates[np.argsort(-slack[candidates])]:
                if components[left] != components[right] and self._aligned(
                    texts[left], texts[right], max_edits[right]
                ):
                    edges.append(sorted(components[[left, right]]))
                    components[components == components[right]] = components[left]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["low", "high"]
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.sketches, dtype=np.uint64
            )
            | 1
        )

    def _sketch(self, words: np.ndarray) -> np.ndarray:
        return order_sketch(
            hash_shingles(words, self.shingle_words), self._multipliers, self.minima
        ).view(np.int64)

    def _read(self, packed: pa.BinaryScalar) -> _TextFeatures:
        return _TextFeatures(packed, self.shingle_words)

    def _similar(self, one: _TextFeatures, other: _TextFeatures) -> bool:
        shorter, longer = sorted((len(one.words), len(other.words)))
        max_edits = max_edit_distance(longer, self.similarity)
        if (
            shorter < longer - max_edits
            or len(np.intersect1d(one.bag, other.bag, assume_unique=True))
            < longer - max_edits
        ):
            return False
        return self._aligned(one, other, max_edits)

    def _aligned(
        self, one: _TextFeatures, other: _TextFeatures, max_edits: int
    ) -> bool:
        """Return whether the texts are within ``max_edits`` edits and both meet the shingle coverage threshold."""
        if not is_within_edit_distance(one.words, other.words, max_edits):
            return False
        lengths = np.array([len(one.words), len(other.words)])
        _, *shared = np.intersect1d(
            one.elements, other.elements, assume_unique=True, return_indices=True
        )
        width = self.shingle_words
        covered = np.array(
            [
                np.diff(np.sort(positions), prepend=-width).clip(max=width).sum()
                for positions in shared
            ]
        )
        return bool(
            (lengths - covered <= max_edit_distance(lengths, self.anchored)).all()
        )


def cluster_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id`` (the cluster's smallest ``doc_id``) and ``kept`` (true for the cluster's representative).

    Texts are compared in full. Identical texts always share a cluster, with null treated as empty; a
    text without words matches no different text. Null ids sort last, and ties on id are broken by a
    hash of the text. All rows are preserved, and rows with the same id and text get the same result.
    Existing columns with either name are overwritten. Empty input returns no rows.
    """
    clustered = join_results(
        documents,
        _select_representatives(documents, method).toDF("key", "kept"),
        {"kept": expr(KEY)},
        _DIGEST,
    )
    return clustered.withColumns(
        {"class_id": expr("kept.doc_id"), "kept": expr(f"kept = {KEY}")}
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row per cluster from ``cluster_near_duplicates``, even if that row is duplicated."""
    representatives = prepare_lookup_table(_select_representatives(documents, method))
    rows = documents.selectExpr(
        f"{_DIGEST} AS digest", f"{KEY} AS key", "struct(*) AS record"
    )
    deduplicated = rows.join(representatives, "key", "left_semi").dropDuplicates(
        ["key"]
    )
    return union_by_name(
        rows.join(representatives, "digest", "left_anti"), deduplicated
    ).select("record.*")


def _select_representatives(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    """Map the ``digest`` of each text in a multi-row cluster to the ``key`` of that cluster's representative."""
    configure_small_batches(documents.sparkSession)
    texts = select_keyed_texts(documents)
    sketched = texts.select(
        "key",
        expr(f"{_DIGEST} AS digest"),
        method.buckets(col("text")).alias("buckets"),
    )
    agg_exprs = (
        f"{_FIRST_KEY} AS key",
        "any_value(buckets) AS buckets",
        "count(*) AS copies",
    )
    nodes = stored(
        aggregate_by(sketched, ["digest"], *agg_exprs).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    members = nodes.selectExpr("node", "key", "explode(buckets) AS bucket")
    shared_buckets = aggregate_by(
        members, ["bucket"], "min(node) AS leader", "count(*) AS size"
    ).where("size > 1")
    members = stored(members.join(prepare_lookup_table(shared_buckets), "bucket"))
    leaders = prepare_lookup_table(
        aggregate_by(
            members,
            ["key", "node"],
            "array_remove(collect_set(leader), node) AS leaders",
        )
    )
    candidates = texts.join(leaders, "key").select(
        "node", "leaders", _pack_word_hashes(col("text")).alias("words")
    )
    components = _merge_components(
        members, stored(candidates.dropDuplicates(["node"])), method
    )

    clustered = nodes.join(components, "node", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    clustered = stored(
        clustered.selectExpr("digest", "key", "coalesce(component, node) AS component")
    )
    representatives = prepare_lookup_table(
        aggregate_by(clustered, ["component"], f"{_FIRST_KEY} AS key")
    )
    return (
        clustered.drop("key").join(representatives, "component").select("digest", "key")
    )


def _merge_components(
    members: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    words = candidates.select("node", "words")
    with_leaders = candidates.selectExpr("node", "words", "explode(leaders) AS leader")
    # Use a plain sort-merge join so that Spark can split partitions skewed by a frequent leader.
    pairs = with_leaders.join(
        words.toDF("leader", "leader_words").hint("merge"), "leader"
    )
    edges = pairs.where(method.aligns(col("words"), col("leader_words")))
    components = connected_components(edges.selectExpr("leader AS low", "node AS high"))

    unresolved = members.where("size > 2").join(components, "node", "left")
    unresolved = stored(
        unresolved.selectExpr(
            "bucket", "node", "coalesce(component, node) AS component"
        )
    )
    unresolved = stored(
        unresolved.join(
            _find_cross_component_candidates(unresolved, words, method), "node"
        )
    )
    if unresolved.isEmpty():
        return components
    sizes = aggregate_by(unresolved, ["bucket", "component"], "count(*) AS share")
    unresolved = unresolved.join(
        prepare_lookup_table(
            aggregate_by(sizes, ["bucket"], "max_by(component, share) AS main")
        ),
        "bucket",
    )
    # Keep each bucket's largest component off the left side, so its members are never compared with each other.
    sides = unresolved.withColumn(
        "is_left",
        expr("explode(IF(component = main, array(false), array(false, true)))"),
    )
    tiled = replicate_into_tiles(sides, "length", TILE_SHINGLES, TILE_SHINGLES).join(
        words, "node"
    )
    tile_edges = per_tile(
        tiled, lambda tile: method.link_tile(tile), "low bigint, high bigint"
    )
    return connected_components(
        union_by_name(
            tile_edges, components.selectExpr("component AS low", "node AS high")
        )
    )


def _find_cross_component_candidates(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``node`` and ``length`` for texts in multi-component buckets that meet the coverage threshold.

    Coverage is measured against the shingles of all other components combined.
    """

    def filter_multi_component(df: DataFrame, key: str) -> DataFrame:
        key_flags = aggregate_by(
            df, [key], "min(component) < max(component) AS is_mixed"
        )
        return df.join(
            prepare_lookup_table(key_flags.where("is_mixed").select(key)),
            key,
            "left_semi",
        )

    texts = stored(
        filter_multi_component(members, "bucket")
        .select("node", "component")
        .dropDuplicates(["node"])
        .join(words, "node")
    )
    exploded = posexplode(method.elements(col("words"))).alias("place", "element")
    shingles = texts.select(
        "node", "component", expr("length(words) DIV 4 AS length"), exploded
    )
    width = method.shingle_words
    coverage_expr = f"""aggregate(sort_array(collect_list(place)), named_struct('words', 0, 'place', -{width}),
        (past, place) -> named_struct('words', past.words + least(place - past.place, {width}), 'place', place),
        past -> past.words)"""
    meets_threshold = (
        f"{coverage_expr} >= round({method.anchored}D * length, 6) AS enough"
    )
    return (
        aggregate_by(
            filter_multi_component(shingles, "element"),
            ["node", "length"],
            meets_threshold,
        )
        .where("enough")
        .drop("enough")
    )


def _pack_word_hashes(text: Column) -> Column:
    """Pack the 32-bit word hashes of ``text`` into one binary value."""

    @arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        hashed = (word_hashes(texts[chunk]) for chunk in iter_text_chunks(texts))
        return pa.concat_arrays(
            [
                unflatten_bytes(words, offsets * words.itemsize)
                for words, offsets in hashed
            ]
        ).cast("binary")

    return hash_words(text)
