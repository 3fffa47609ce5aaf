"""Detect benchmark contamination with a prefix-filtered set-similarity join, using only built-in functions.

Each window of a benchmark item is treated as a set of word shingles. A passage missing at most k of
them must contain at least one of any k + 1, so only a window's k + 1 rarest shingles (its prefix) are
joined with the documents (Chaudhuri et al., 2006). For exact matches, k is 0. Shingle frequencies come
from the benchmark, so prefixes are selected before any document is read, and template boilerplate is
never used as a join key unless a window has nothing rarer.

Windows are deduplicated, so each is joined and verified once regardless of how many items contain it.
Windows that belong to the same items share an ``owners`` key, which is looked up once per document.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from tallyhall.functions.expressions import prevent_filter_pushdown, aggregate_by
from tallyhall.llm.corpus import TEXT, select_keyed_texts, join_results
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.workspace import materialize

_WORD = r"r'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = f"regexp_extract_all({_LOWER_CASE}, {_WORD}, 0) AS words"

# Number of words covered by a document's match spans, counting overlaps once.
_COVERED = """aggregate(
    sort_array(flatten(collect_list(spans))),
    named_struct('words', 0L, 'reached', 0),
    (past, hit) -> named_struct(
        'words', past.words + greatest(hit.end - greatest(hit.start, past.reached), 0),
        'reached', greatest(past.reached, hit.end)),
    past -> past.words)"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    hit_percent: int = 5,
    shingle_words: int = 5,
    changed_words: int = 0,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``contaminated`` to ``documents``.

    A word is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. A
    window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the
    whole item if it is shorter. Every word within a window match counts as a hit, and a document is
    contaminated if at least ``hit_percent`` percent of its words are hits. A match may have up to
    ``changed_words`` substitutions, capped so that at least one shingle is guaranteed to stay intact.

    Texts are searched without truncation. Null or empty texts in either input have no words, and an
    empty benchmark produces no hits. Item ids are deduplicated; an item with a null id contributes
    hits but is not listed. All document rows are preserved, including duplicates and rows with a
    null id. Existing columns with the four output names are overwritten.
    """
    windows, owners = _build_benchmark_windows(benchmark, window_words)
    matches = _occurrences(
        select_keyed_texts(documents), windows, shingle_words, changed_words
    )
    spans = aggregate_by(
        matches,
        ["key", "owners"],
        "collect_set(struct(start, start + length AS end)) AS spans",
    )
    item_ids_expr = (
        "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
    )
    results = aggregate_by(
        spans.join(prepare_lookup_table(owners), "owners"),
        ["key"],
        f"{_COVERED} AS n_hit",
        item_ids_expr,
    )
    defaults = {
        "n_hit": expr("0L"),
        "item_ids": array().cast(results.schema["item_ids"].dataType),
    }
    with_word_counts = documents.withColumn(
        "n_words", expr(f"bigint(regexp_count({TEXT}, {_WORD}))")
    )
    is_contaminated = expr(f"n_hit > 0 AND 100 * n_hit >= {hit_percent} * n_words")
    return join_results(with_word_counts, results, defaults).withColumn(
        "contaminated", is_contaminated
    )


def _occurrences(
    texts: DataFrame, windows: DataFrame, shingle_words: int, changed_words: int
) -> DataFrame:
    """Return one row per window match: document ``key``, ``start`` and ``length`` in words, and ``owners``."""
    prefixes = prepare_lookup_table(
        _select_prefix_shingles(windows, shingle_words, changed_words)
    )
    widths = sorted(
        row.width for row in prefixes.select("width").distinct().collect()
    ) or [shingle_words]
    candidates = (
        _document_shingles(texts, widths)
        .join(prefixes, "shingle")
        .withColumn("start", expr("position - offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
    )

    spans = aggregate_by(
        candidates,
        ["key"],
        "collect_set(struct(window, start, length, allowed)) AS places",
    )
    candidate_docs = prevent_filter_pushdown(
        texts.join(prepare_lookup_table(spans), "key").selectExpr(
            "key", "places", _WORDS
        ),
        "words",
    )
    slice_expr = "transform(places, place -> struct(place AS place, slice(words, place.start + 1, place.length) AS passage))"
    passages = candidate_docs.selectExpr("key", f"inline({slice_expr})").select(
        "key", "place.*", "passage"
    )
    mismatch_count_expr = "size(array_remove(zip_with(passage, words, (one, other) -> one = other), true))"
    verified = passages.join(prepare_lookup_table(windows), "window").filter(
        f"{mismatch_count_expr} <= allowed"
    )
    return verified.select("key", "start", "length", "owners")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct windows with their ``items`` count and ``owners`` key, and a lookup from that key to item ids."""
    items = prevent_filter_pushdown(
        benchmark.selectExpr("item_id", f"{TEXT} AS text").selectExpr(
            "item_id", _WORDS
        ),
        "words",
    )
    starts_expr = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    windows_expr = f"explode(transform({starts_expr}, start -> slice(words, start, {window_words}))) AS words"
    item_windows = items.filter("size(words) > 0").selectExpr("item_id", windows_expr)
    windows = aggregate_by(
        item_windows,
        ["words"],
        "sort_array(collect_set(item_id)) AS item_ids",
        "count(*) AS items",
    )
    key_exprs = (
        "unhex(md5(array_join(words, ' '))) AS window",
        "unhex(md5(to_json(item_ids))) AS owners",
    )
    windows = materialize(windows.selectExpr("*", *key_exprs))
    return windows.drop("item_ids"), windows.select(
        "owners", "item_ids"
    ).dropDuplicates(["owners"])


def _shingle_hashes(width: str | int) -> str:
    """Return a SQL expression that hashes every shingle of ``width`` words."""
    hashes_expr = f"transform(sequence(1, size(words) - {width} + 1), start -> xxhash64(slice(words, start, {width})))"
    return f"IF(size(words) >= {width}, {hashes_expr}, array())"


def _document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Shingle the documents at each width, since an item shorter than a shingle uses its own length as the width."""
    tokenized = prevent_filter_pushdown(texts.selectExpr("key", _WORDS), "words")
    structs = ", ".join(
        f"struct(size(words) AS n_words, {_shingle_hashes(width)} AS shingles)"
        for width in widths
    )
    hashed = tokenized.selectExpr("key", f"inline(array({structs}))")
    return hashed.selectExpr(
        "key", "n_words", "posexplode(shingles) AS (position, shingle)"
    )


def _select_prefix_shingles(
    windows: DataFrame, shingle_words: int, changed_words: int
) -> DataFrame:
    """Select each window's rarest shingles, preferring longer ones on ties because common words are short.

    One substituted word invalidates at most ``width`` shingles.
    """
    with_widths = windows.selectExpr(
        "*", "size(words) AS length", f"least(size(words), {shingle_words}) AS width"
    )
    shingles = with_widths.selectExpr(
        "*", f"posexplode({_shingle_hashes('width')}) AS (offset, shingle)"
    ).selectExpr(
        "* EXCEPT (words, owners)",
        "length(array_join(slice(words, offset + 1, width), '')) AS letters",
    )
    frequencies = prepare_lookup_table(
        aggregate_by(shingles, ["shingle"], "sum(items) AS uses")
    )
    ranked = shingles.join(frequencies, "shingle").selectExpr(
        "*",
        f"least({changed_words}, (length - width) DIV width) AS allowed",
        "row_number() OVER (PARTITION BY window ORDER BY uses, letters DESC, shingle, offset) AS rarity",
    )
    prefixes = ranked.filter("rarity <= allowed * width + 1")
    return prefixes.select("shingle", "window", "offset", "length", "width", "allowed")
