"""Mine the top collocations per language using best-first branch and bound.

Splitting a phrase with count ``a`` into subphrases with counts ``l`` and ``r`` scores ``a * a / (l * r)``,
and the phrase takes the minimum over all splits. A subphrase is at least as frequent as its phrase, so
the score of any extension of a prefix is bounded by the prefix's count divided by its first word's count.

Unigrams have the highest possible bound, so they are all expanded to bigrams up front. The frequent
bigrams form the frontier. Each pass over the corpus covers all languages and expands the bigrams whose
bound meets a threshold, which finds every phrase scoring at or above that threshold. A language is
complete once enough of those phrases pass filtering; otherwise its threshold is lowered for another pass.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.llm.corpus import TEXT
from tallyhall.llm.language import UNDETERMINED
from tallyhall.llm.phrase_counts import PhraseCounter, PhraseBloomFilter, WordBatch
from tallyhall.llm.task_side import broadcast_model
from tallyhall.relational.joins import prepare_lookup_table, shuffle_partition_count
from tallyhall.session import SKEW_JOIN_CONF, set_defaults
from tallyhall.workspace import stored

# Maximum score, reached by words that only occur together. Scores are integers from 0 to this value.
FULL_SCORE = 1_000_000

# Factor by which the bigram rank cutoff grows on each pass.
_WIDENING = 4


def mine_collocations(
    documents: DataFrame,
    *,
    top: int = 2000,
    min_count: int = 10,
    nested_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` bigrams and trigrams per ``lang``, ranked by ``score``, then count, then byte order.

    Output columns are ``lang``, ``rank``, ``phrase``, its count ``a``, the subphrase counts ``l`` and ``r``
    at its lowest-scoring split (the first on ties), the language's total word count ``n``, and ``score``.
    A phrase must occur at least ``min_count`` times. A bigram is dropped if a qualifying trigram contains
    it and has at least ``nested_percent`` percent of its count. All arithmetic is exact.

    Texts are not truncated and rows are not deduplicated. Null text is treated as empty and a null
    language as ``und``. Languages without phrases are omitted, and empty input produces empty output.
    Only the ``lang`` and ``text`` columns are read.
    """
    if min(top, min_count) < 1:
        raise ValueError("top and min_count must be at least 1")
    spark = documents.sparkSession
    set_defaults(spark, SKEW_JOIN_CONF)
    texts = documents.selectExpr(
        f"coalesce(string(lang), '{UNDETERMINED}') AS lang", f"{TEXT} AS text"
    )
    counter = PhraseCounter(texts)

    ngram_counts = stored(counter.count({1: 1, 2: min_count}))
    all_unigrams, bigrams = (
        ngram_counts.filter(f"length = {length}").drop("length") for length in (1, 2)
    )
    unigrams = all_unigrams.filter(f"count >= {min_count}")
    bigrams = stored(_score_bigrams(bigrams, unigrams))
    frequent_filter = broadcast_model(spark, PhraseBloomFilter(bigrams, 2))

    # After each pass, every bigram whose bound is at or above its language's threshold has been expanded.
    rank_cutoff = _WIDENING * top
    thresholds = stored(
        _score_at_rank(bigrams, rank_cutoff).selectExpr(
            "lang", "score AS level", f"{FULL_SCORE + 1}L AS previous"
        )
    )
    trigram_dfs = []
    while True:
        joined_df = bigrams.join(prepare_lookup_table(thresholds), "lang")
        frontier = joined_df.filter("bound >= level AND bound < previous")
        trigram_counts = _grown_pairs(counter, frontier, frequent_filter, min_count)
        trigram_dfs.append(stored(_score_trigrams(trigram_counts, bigrams, unigrams)))
        trigrams = union_by_name(*trigram_dfs).dropDuplicates(["lang", "phrase"])
        candidates = stored(
            union_by_name(
                trigrams,
                _drop_nested_bigrams(
                    joined_df.filter("score >= level"), trigrams, nested_percent
                ),
            )
        )
        rank_cutoff *= _WIDENING
        thresholds = stored(
            _lower_thresholds(
                thresholds,
                _score_at_rank(candidates, top),
                _score_at_rank(bigrams, rank_cutoff),
            )
        )
        if thresholds.filter("level < previous").isEmpty():
            break

    word_totals = aggregate_by(all_unigrams, ["lang"], "sum(count) AS n")
    enriched_df = candidates.join(
        prepare_lookup_table(
            thresholds.select("lang", "assured").join(word_totals, "lang")
        ),
        "lang",
    )
    ranked_df = _top_n_per_language(enriched_df.filter("score >= assured"), top)
    return ranked_df.selectExpr(
        "lang", "rank", "phrase", "count AS a", "l", "r", "n", "score"
    )


def scaled_quotient(numerators: tuple[str, ...], denominators: tuple[str, ...]) -> str:
    """Compute ``floor(FULL_SCORE * prod(numerators) / prod(denominators))``; exact for counts below 10 ** 15."""
    dividend, divisor = (
        " * ".join(f"CAST({n} AS decimal(15,0))" for n in counts)
        for counts in (numerators, denominators)
    )
    return f"(({FULL_SCORE}BD * {dividend}) DIV ({divisor}))"


def _grown_pairs(
    counter: PhraseCounter,
    frontier: DataFrame,
    frequent: Callable[[], PhraseBloomFilter],
    least: int,
) -> DataFrame:
    """Count the trigrams that contain a ``frontier`` bigram and no infrequent bigram.

    The bounds only require trigrams starting with that bigram. Those ending with it are needed to detect nesting.
    """
    frontier_filter = broadcast_model(
        frontier.sparkSession, PhraseBloomFilter(frontier, 2)
    )

    def select_positions(batch: WordBatch, positions: np.ndarray) -> np.ndarray:
        hashes = batch.hashes(batch.places(1)[:-1], 2)
        in_frontier = frontier_filter().passes(hashes)
        positions = positions[in_frontier[positions] | in_frontier[positions + 1]]
        return positions[
            frequent().passes(hashes[positions])
            & frequent().passes(hashes[positions + 1])
        ]

    return counter.count(
        {3: least},
        select_positions,
        prepare_lookup_table(frontier.select("lang").distinct()),
    )


def _with_subphrase_count(
    phrases: DataFrame, subphrases: DataFrame, num_words: int, name: str
) -> DataFrame:
    """Add column ``name`` with the count of each phrase's prefix of ``num_words`` words, or its suffix if negative."""
    counts = subphrases.selectExpr("lang", "phrase AS part", f"count AS {name}")
    keyed_df = phrases.selectExpr(
        "*", f"substring_index(phrase, ' ', {num_words}) AS part"
    )
    return keyed_df.join(counts.hint("merge"), ["lang", "part"]).drop("part")


def _score(left: str, right: str) -> str:
    return scaled_quotient(("count", "count"), (left, right))


def _score_bigrams(pairs: DataFrame, unigrams: DataFrame) -> DataFrame:
    counts = _with_subphrase_count(
        _with_subphrase_count(pairs, unigrams, 1, "l"), unigrams, -1, "r"
    )
    return counts.selectExpr(
        "*",
        f"{_score('l', 'r')} AS score",
        f"{scaled_quotient(('count',), ('l',))} AS bound",
    )


def _score_trigrams(
    trigrams: DataFrame, pairs: DataFrame, unigrams: DataFrame
) -> DataFrame:
    for subphrases, length, name in (
        (unigrams, 1, "l1"),
        (pairs, -2, "r1"),
        (pairs, 2, "l2"),
        (unigrams, -1, "r2"),
    ):
        trigrams = _with_subphrase_count(trigrams, subphrases, length, name)
    splits = (
        f"struct({_score(f'l{k}', f'r{k}')} AS score, {k} AS k, l{k} AS l, r{k} AS r)"
        for k in (1, 2)
    )
    scored_df = trigrams.selectExpr("*", f"least({', '.join(splits)}) AS cut")
    return scored_df.select("lang", "phrase", "count", "cut.l", "cut.r", "cut.score")


def _drop_nested_bigrams(
    pairs: DataFrame, trigrams: DataFrame, percent: int
) -> DataFrame:
    bigram_expr = "explode(array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))) AS phrase"
    max_trigram_counts = aggregate_by(
        trigrams.selectExpr("lang", "count", bigram_expr),
        ["lang", "phrase"],
        "max(count) AS longer",
    )
    joined_df = pairs.join(max_trigram_counts, ["lang", "phrase"], "left")
    return joined_df.filter(
        f"longer IS NULL OR 100 * longer < {percent} * count"
    ).select(trigrams.columns)


def _score_at_rank(phrases: DataFrame, rank: int) -> DataFrame:
    """Return each language's ``score`` at ``rank``, or 0 if it has fewer phrases.

    Like all thresholds, it is rounded down to two significant digits, keeping each window partition under 500 rows.
    """
    rounded_score = "bigint(rpad(left(score, 2), length(score), '0')) AS score"
    histogram = aggregate_by(phrases, ["lang", rounded_score], "count(*) AS phrases")
    cumulative_df = histogram.selectExpr(
        "*", "sum(phrases) OVER (PARTITION BY lang ORDER BY score DESC) AS reached"
    )
    return aggregate_by(
        cumulative_df, ["lang"], f"max(IF(reached >= {rank}, score, 0)) AS score"
    )


def _lower_thresholds(
    thresholds: DataFrame, lower_bounds: DataFrame, next_scores: DataFrame
) -> DataFrame:
    """Lower thresholds to ``next_scores``, but not below the ``lower_bounds`` that enough candidates already meet."""
    joined_df = thresholds.select("lang", "level").join(
        next_scores.toDF("lang", "further"), "lang"
    )
    joined_df = joined_df.join(
        lower_bounds.toDF("lang", "assured"), "lang", "left"
    ).fillna(0, ["assured"])
    return joined_df.selectExpr(
        "lang",
        "assured",
        "level AS previous",
        "least(level, greatest(assured, further)) AS level",
    )


def _top_n_per_language(phrases: DataFrame, top: int) -> DataFrame:
    """Return each language's ``top`` rows with their ``rank``. Ties are unbounded, so rank within hash buckets first."""
    order_by = "ORDER BY score DESC, count DESC, phrase"
    bucket = f"pmod(xxhash64(phrase), {shuffle_partition_count(phrases.sparkSession)})"
    flagged_df = phrases.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY lang, {bucket} {order_by}) <= {top} AS stays",
    )
    ranked_df = flagged_df.filter("stays").selectExpr(
        "*", f"bigint(row_number() OVER (PARTITION BY lang {order_by})) AS rank"
    )
    return ranked_df.filter(f"rank <= {top}")
