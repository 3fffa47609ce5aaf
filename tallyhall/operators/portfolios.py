"""Portfolio overlap analysis. A portfolio is the set of symbols in a holder's latest account snapshot."""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import safe_divide, aggregate_by, union_by_name
from tallyhall.operators.accounts import get_latest_snapshots
from tallyhall.relational.joins import (
    prepare_lookup_table,
    shuffle_partition_count,
    tiled_join,
)
from tallyhall.workspace import materialize

MIN_CO_HOLDERS = 2
SYMBOLS_PER_CHUNK = 64

# Portfolios of at least four symbols are similar if their Jaccard similarity is at least 0.8.
MIN_SYMBOLS = 4
_IS_SIMILAR = "5 * common_symbols >= 4 * all_symbols"


def portfolios(snapshots: DataFrame) -> DataFrame:
    """Return each ``holder`` and their sorted ``symbols`` with positive shares, omitting empty portfolios."""
    accounts = get_latest_snapshots(
        snapshots, "positions.symbol AS symbol", "positions.shares AS shares"
    )
    held_symbols = (
        "filter(symbol, (name, place) -> name IS NOT NULL AND shares[place] > 0)"
    )
    return accounts.selectExpr(
        "holder", f"sort_array(array_distinct({held_symbols})) AS symbols"
    ).filter("size(symbols) > 0")


def co_holding_pairs(
    holder_portfolios: DataFrame, piece_symbols: int = SYMBOLS_PER_CHUNK
) -> DataFrame:
    """Count the portfolios that hold each pair of symbols and compute the pair's lift.

    Identical portfolios are collapsed into a single weighted basket.
    """
    baskets = materialize(
        aggregate_by(holder_portfolios, ["symbols"], "count(*) AS weight")
    )
    portfolio_count = baskets.selectExpr("coalesce(sum(weight), 0)").collect()[0][0]
    basket_items = baskets.selectExpr("explode(symbols) AS symbol", "weight")
    support = aggregate_by(basket_items, ["symbol"], "sum(weight) AS holders")
    support = prepare_lookup_table(support.filter(f"holders >= {MIN_CO_HOLDERS}"))

    pair_counts = sum_pair_weights(baskets, support, piece_symbols).withColumnRenamed(
        "weight", "holders_both"
    )
    return (
        pair_counts.filter(f"holders_both >= {MIN_CO_HOLDERS}")
        .join(support.toDF("symbol_a", "holders_a"), "symbol_a")
        .join(support.toDF("symbol_b", "holders_b"), "symbol_b")
        .selectExpr(
            "symbol_a",
            "symbol_b",
            "holders_both",
            "holders_a",
            "holders_b",
            f"holders_both * {portfolio_count}D / (double(holders_a) * holders_b) AS lift",
        )
    )


def sum_pair_weights(
    baskets: DataFrame,
    symbol_filter: DataFrame | None = None,
    piece_symbols: int = SYMBOLS_PER_CHUNK,
) -> DataFrame:
    """For each pair ``symbol_a < symbol_b``, sum the ``weight`` of the distinct baskets whose ``symbols`` contain both.

    Map-side aggregation means the shuffle carries rows per symbol pair rather than per basket.
    Large baskets are first split into chunk pairs of bounded size and repartitioned across all tasks.
    If ``symbol_filter`` is given, sums for pairs with a symbol outside it may be incomplete.
    """
    small_baskets = baskets.filter(f"size(symbols) <= {piece_symbols}")
    chunk_pairs = union_by_name(
        small_baskets.selectExpr("weight", "symbols AS firsts", "symbols AS seconds"),
        _split_into_chunk_pairs(
            baskets.filter(f"size(symbols) > {piece_symbols}"),
            symbol_filter,
            piece_symbols,
        ),
    )
    symbol_pairs = chunk_pairs.selectExpr(
        "weight", "explode(firsts) AS symbol_a", "explode(seconds) AS symbol_b"
    )
    return aggregate_by(
        symbol_pairs.filter("symbol_a < symbol_b"),
        ["symbol_a", "symbol_b"],
        "sum(weight) AS weight",
    )


def _split_into_chunk_pairs(
    baskets: DataFrame, symbol_filter: DataFrame | None, piece_symbols: int
) -> DataFrame:
    """Split large baskets into chunks and return the chunk pairs within each basket."""
    basket_items = baskets.selectExpr(
        "weight", "symbols", "sha2(to_json(symbols), 256) AS basket"
    ).selectExpr("weight", "basket", "posexplode(symbols) AS (place, symbol)")
    chunks = aggregate_by(
        (
            basket_items
            if symbol_filter is None
            else basket_items.join(symbol_filter, "symbol", "left_semi")
        ),
        ["basket", "weight", f"place div {piece_symbols} AS piece"],
        "collect_list(symbol) AS symbols",
    )
    left_chunks = chunks.selectExpr(
        "basket", "weight", "piece AS first_piece", "symbols AS firsts"
    )
    right_chunks = chunks.selectExpr(
        "basket", "piece AS second_piece", "symbols AS seconds"
    )
    chunk_pairs = left_chunks.join(right_chunks, "basket").filter(
        "first_piece <= second_piece"
    )
    repartitioned = chunk_pairs.repartition(
        shuffle_partition_count(baskets.sparkSession),
        "basket",
        "first_piece",
        "second_piece",
    )
    return repartitioned.select("weight", "firsts", "seconds")


def find_similar_holders(holder_portfolios: DataFrame) -> DataFrame:
    """Return pairs of holders with identical or similar portfolios, and their exact Jaccard similarity.

    The search runs on deduplicated portfolios, and holders are paired only for portfolios that
    match, so duplicate portfolios cost no more than the rows they add to the result.
    """
    eligible = materialize(holder_portfolios.filter(f"size(symbols) >= {MIN_SYMBOLS}"))
    similar = _find_similar_portfolios(eligible.select("symbols").distinct())
    matches = union_by_name(
        eligible.selectExpr("*", "symbols AS others"),
        eligible.join(prepare_lookup_table(similar), "symbols"),
    )
    holder_pairs = tiled_join(
        _with_overlap(matches).selectExpr(
            "holder", "common_symbols", "all_symbols", "others"
        ),
        eligible.selectExpr("holder AS other", "symbols AS others"),
        ["others"],
    )
    return holder_pairs.filter(
        "common_symbols < all_symbols OR holder < other"
    ).selectExpr(
        "least(holder, other) AS holder_a",
        "greatest(holder, other) AS holder_b",
        "common_symbols",
        f"{safe_divide('common_symbols', 'all_symbols')} AS similarity",
    )


def _with_overlap(pairs: DataFrame) -> DataFrame:
    with_intersection = pairs.selectExpr(
        "*", "bigint(size(array_intersect(symbols, others))) AS common_symbols"
    )
    return with_intersection.selectExpr(
        "*", "size(symbols) + size(others) - common_symbols AS all_symbols"
    )


def _find_similar_portfolios(distinct_portfolios: DataFrame) -> DataFrame:
    """Find all pairs of similar portfolios using prefix filtering.

    At most a fifth of a portfolio's symbols are missing from a similar one. With symbols sorted rarest first, the first
    two shared symbols therefore fall in a prefix of length ``size // 5 + 2``, so only prefix pairs are used as join keys.
    """
    baskets = materialize(
        distinct_portfolios.selectExpr(
            "unhex(md5(to_json(symbols))) AS basket", "symbols"
        )
    )
    basket_items = baskets.selectExpr("basket", "explode(symbols) AS symbol")
    frequencies = prepare_lookup_table(
        aggregate_by(basket_items, ["symbol"], "count(*) AS baskets")
    )
    prefix_expr = "slice(sort_array(collect_list(struct(baskets, symbol))).symbol, 1, int(count(*) DIV 5) + 2) AS rarest"
    prefixes = aggregate_by(
        basket_items.join(frequencies, "symbol"),
        ["basket"],
        "count(*) AS width",
        prefix_expr,
    )
    prefix_pairs = prefixes.selectExpr(
        "basket", "width", "explode(rarest) AS first", "explode(rarest) AS second"
    )
    join_keys = materialize(prefix_pairs.filter("first < second"))
    candidates = tiled_join(
        join_keys,
        join_keys.toDF("other", "other_width", "first", "second"),
        ["first", "second"],
    ).filter(
        "basket < other AND 5 * least(width, other_width) >= 4 * greatest(width, other_width)"
    )
    basket_lookup = prepare_lookup_table(baskets)
    candidates = materialize(candidates.select("basket", "other").distinct()).join(
        basket_lookup, "basket"
    )
    return _with_overlap(
        candidates.join(basket_lookup.toDF("other", "others"), "other")
    ).filter(_IS_SIMILAR)["symbols", "others"]
