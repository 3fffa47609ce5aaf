"""Detect license notices in documents with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams, and a block matches if it contains a given percentage of a template's
distinct tokens. Both sets are sorted by corpus-wide token frequency, rarest first. Two sets with
k tokens in common must then share a token before the last k - 1 of each, so only these prefixes
are joined. Length and positional filters prune the candidates before the exact overlap is
computed (Xiao et al., 2008). None of the filters introduces false negatives.

A template's ``stride`` is its word count rounded up to a power of two. It is compared with blocks two
strides long that start at every stride, so any span of the template's length fits entirely in one block.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.functions.expressions import aggregate_by
from tallyhall.llm.corpus import TEXT, select_keyed_texts, join_results
from tallyhall.llm.license_texts import NAMES, TEMPLATES
from tallyhall.llm.task_side import iter_text_chunks, broadcast_model, split_words
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.workspace import stored

LabelledTexts = Sequence[tuple[str, str]]

_BLOCK_KEYS = ["key", "stride", "start"]
_SCAN_SCHEMA = (
    "key struct<doc_id bigint, text_hash bigint>, stride bigint, start bigint, tokens array<bigint>, "
    "token bigint, uses bigint"
)


class _EncodedTexts:
    """Labelled texts with their words dictionary-encoded as integer ids."""

    def __init__(self, labelled_texts: LabelledTexts, min_words: int):
        words, offsets = split_words(
            pa.array([text for _, text in labelled_texts], pa.string())
        )
        if (np.diff(offsets) < min_words).any():
            raise ValueError(f"Each text to look for needs at least {min_words} words")
        self.labels = [label for label, _ in labelled_texts]
        self.texts = [
            words.indices.to_numpy()[begin:end].astype(np.int64)
            for begin, end in pairwise(offsets)
        ]
        self._vocabulary = words.dictionary

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids of ``texts`` (-1 if out of vocabulary) and the offsets that delimit each text."""
        words, offsets = split_words(texts)
        word_ids = (
            pc.index_in(words.dictionary, self._vocabulary).fill_null(-1).to_numpy()
        )
        return word_ids[words.indices.to_numpy()].astype(np.int64), offsets


class _Templates(_EncodedTexts):
    """Encoded license templates. ``sets`` holds each template's label, stride, minimum overlap and tokens."""

    def __init__(self, templates: LabelledTexts, percent: int):
        super().__init__(templates, 2)
        bigram_sets = [
            np.unique(word_ids[:-1] << 32 | word_ids[1:]) for word_ids in self.texts
        ]
        self._pairs = pd.Index(sorted(set().union(*bigram_sets)), np.int64)
        self.sets, self.least_needed = [], {}
        for label, word_ids, bigrams in zip(self.labels, self.texts, bigram_sets):
            stride = 1 << (len(word_ids) - 1).bit_length()
            min_overlap = -(-len(bigrams) * percent // 100)
            self.sets.append(
                (label, stride, min_overlap, self._pairs.get_indexer(bigrams).tolist())
            )
            self.least_needed[stride] = min(
                min_overlap, self.least_needed.get(stride, min_overlap)
            )

    def scan(self, keys: pa.Array, texts: pa.Array) -> Iterator[dict]:
        """Yield column dicts of token counts, then of blocks with enough tokens to match at least one template.

        Blocks include only tokens that occur in a template, since other tokens cannot add to an overlap.
        """
        word_ids, offsets = self.read(texts)
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        tokens = self._pairs.get_indexer(
            word_ids[positions] << 32 | word_ids[positions + 1]
        )
        rows = np.searchsorted(offsets, positions, side="right") - 1
        is_valid = (tokens >= 0) & (positions + 1 < offsets[rows + 1])
        tokens, rows, positions = (
            tokens[is_valid],
            rows[is_valid],
            (positions - offsets[rows])[is_valid],
        )
        yield dict(zip(("token", "uses"), np.unique(tokens, return_counts=True)))

        for stride, min_overlap in self.least_needed.items():
            block_offsets = offsets[rows] + positions - positions % stride
            in_previous_block = (positions >= stride) & (
                positions % stride < stride - 1
            )
            entries = np.unique(
                np.append(
                    block_offsets << 32 | tokens,
                    (block_offsets - stride << 32 | tokens)[in_previous_block],
                )
            )
            starts, list_offsets, sizes = np.unique(
                entries >> 32, return_index=True, return_counts=True
            )
            token_sets = pa.ListArray.from_arrays(
                np.append(list_offsets, len(entries)), entries & 0xFFFFFFFF
            )
            starts = starts[sizes >= min_overlap]
            token_sets = token_sets.filter(sizes >= min_overlap)
            doc_idx = np.searchsorted(offsets, starts, side="right") - 1
            strides = np.full(len(starts), stride)
            yield {
                "key": keys.take(doc_idx),
                "stride": strides,
                "start": starts - offsets[doc_idx],
                "tokens": token_sets,
            }


def scan_licenses(
    documents: DataFrame,
    *,
    names: LabelledTexts = NAMES,
    templates: LabelledTexts = TEMPLATES,
    percent: int = 80,
) -> DataFrame:
    """Add ``n_words``, ``mentions`` of license ``names``, detected ``labels`` and a ``score`` to ``documents``.

    A word is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Each
    mention has a zero-based word offset ``start`` and a ``label``. ``labels`` is the sorted union of the
    labels of the mentions and of all ``templates`` with at least ``percent`` percent containment in a
    block. ``score`` is the maximum such containment, counting a mention as 1, or 0 if nothing matches.

    Texts are scanned without truncation; null or empty texts have no words. All rows are preserved,
    including duplicates and rows with a null id, and empty input gives empty output. Existing columns
    with the four output names are overwritten.
    """
    matches = find_matching_blocks(documents, templates, percent)
    results = aggregate_by(
        matches, ["key"], "collect_set(label) AS labels", "max(containment) AS score"
    )
    with_matches = join_results(
        documents, results, {"labels": array().cast("array<string>"), "score": lit(0.0)}
    )
    mentions_struct = _extract_mentions(documents.sparkSession, names, expr(TEXT))
    with_mentions = with_matches.withColumns(
        {name: mentions_struct[name] for name in ("n_words", "mentions")}
    )
    labels = expr("sort_array(array_union(labels, mentions.label))")
    return with_mentions.withColumns(
        {"labels": labels, "score": expr("IF(size(mentions) > 0, 1D, score)")}
    )


def find_matching_blocks(
    documents: DataFrame, templates: LabelledTexts = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Find all blocks containing at least ``percent`` percent of a template's tokens, in one pass over the texts.

    Each row has the document ``key``, the block's ``start`` and ``stride`` in words, the ``template``
    index, its ``label``, and the ``containment``. The template list is broadcast to all tasks.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    spark = documents.sparkSession
    encoded_templates = _Templates(templates, percent)
    get_templates = broadcast_model(spark, encoded_templates)
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                for result in map(
                    pa.record_batch,
                    get_templates().scan(batch["key"][chunk], batch["text"][chunk]),
                ):
                    nulls = pa.nulls(len(result))
                    columns = [
                        result[name] if name in result.schema.names else nulls
                        for name in schema.names
                    ]
                    yield pa.record_batch(columns, schema.names).cast(schema)

    scanned = stored(
        select_keyed_texts(documents).mapInArrow(scan_batches, _SCAN_SCHEMA)
    )
    frequencies = prepare_lookup_table(
        aggregate_by(scanned.where("token IS NOT NULL"), ["token"], "sum(uses) AS uses")
    )
    templates_df = spark.createDataFrame(
        [
            (template_id, *fields)
            for template_id, fields in enumerate(encoded_templates.sets)
        ],
        "template int, label string, stride bigint, needed int, tokens array<bigint>",
    )
    template_sets = stored(
        _sort_tokens_by_frequency(templates_df.coalesce(1), frequencies)
    )
    blocks = stored(
        _sort_tokens_by_frequency(
            scanned.where("tokens IS NOT NULL").select(*_BLOCK_KEYS, "tokens"),
            frequencies,
        )
    )

    template_lookup = prepare_lookup_table(
        template_sets.selectExpr("template", "label", "needed", "tokens AS wanted")
    )
    candidates = (
        _find_candidate_pairs(blocks, template_sets)
        .join(blocks, _BLOCK_KEYS)
        .join(template_lookup, "template")
    )
    verified = candidates.selectExpr(
        "*", "size(array_intersect(tokens, wanted)) AS overlap"
    ).where("overlap >= needed")
    return verified.selectExpr(
        *_BLOCK_KEYS, "template", "label", "overlap / size(wanted) AS containment"
    )


def _sort_tokens_by_frequency(
    token_sets: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Deduplicate ``token_sets`` and sort each set's ``tokens`` by global frequency, rarest first."""
    group_cols = [name for name in token_sets.columns if name != "tokens"]
    with_frequencies = token_sets.selectExpr(
        *group_cols, "explode(tokens) AS token"
    ).join(frequencies, "token", "left")
    return aggregate_by(
        with_frequencies,
        group_cols,
        "sort_array(collect_set(struct(coalesce(uses, 0), token))).token AS tokens",
    )


def _find_candidate_pairs(blocks: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Return block-template pairs with overlapping prefixes and enough tokens left after the last prefix match."""
    prefix_expr = (
        "posexplode(slice(tokens, 1, size(tokens) - needed + 1)) AS (place, token)"
    )
    prefix_index = template_sets.selectExpr("*", prefix_expr).selectExpr(
        "stride", "token", "template", "needed", "size(tokens) - place AS template_rest"
    )
    probes = blocks.selectExpr(
        *_BLOCK_KEYS, "size(tokens) AS length", "posexplode(tokens) AS (place, token)"
    )
    matches = probes.join(
        prepare_lookup_table(prefix_index), ["stride", "token"]
    ).where("place <= length - needed")
    max_overlap_expr = (
        "count(*) + least(min(length - place), min(template_rest)) - 1 AS reachable"
    )
    overlap_bounds = aggregate_by(
        matches, [*_BLOCK_KEYS, "template", "needed"], max_overlap_expr
    )
    return overlap_bounds.where("reachable >= needed").select(*_BLOCK_KEYS, "template")


def _extract_mentions(
    spark: SparkSession, names: LabelledTexts, text: Column
) -> Column:
    """Return a struct column with the ``n_words`` of ``text`` and its ``mentions`` of ``names``, sorted by position."""
    get_names = broadcast_model(spark, _EncodedTexts(names, 1))
    mention_type = pa.struct({"start": pa.int64(), "label": pa.string()})

    @arrow_udf("n_words bigint, mentions array<struct<start bigint, label string>>")
    def find_mentions(texts: pa.Array) -> pa.Array:
        word_counts = np.zeros(len(texts), np.int64)
        mentions = [[] for _ in range(len(texts))]
        for chunk in iter_text_chunks(texts):
            word_ids, offsets = get_names().read(texts[chunk])
            word_counts[chunk] = np.diff(offsets)
            for label, phrase in zip(get_names().labels, get_names().texts):
                positions = np.flatnonzero(word_ids == phrase[0])
                rows = np.searchsorted(offsets, positions, side="right") - 1
                candidates = word_ids.take(
                    positions[:, None] + np.arange(len(phrase)), mode="clip"
                )
                is_match = (candidates == phrase).all(axis=1) & (
                    positions + len(phrase) <= offsets[rows + 1]
                )
                for row, start in zip(
                    rows[is_match], (positions - offsets[rows])[is_match]
                ):
                    mentions[chunk.start + row].append((start, label))
        sorted_mentions = pa.array(map(sorted, mentions), pa.list_(mention_type))
        return pa.StructArray.from_arrays(
            [pa.array(word_counts), sorted_mentions], ["n_words", "mentions"]
        )

    return find_mentions(text)
