"""Symbol recommendations using item-based collaborative filtering on co-purchases.

No co-purchases or related symbols are pruned. Scoring is partitioned into tiles, each pairing a
bucket of holders with a block of candidate symbols. A tile sums weights for one holder at a time and
keeps the top candidates, so individual contributions never become rows that need a sort or shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyhall.functions.expressions import aggregate_by, union_by_name
from tallyhall.operators.portfolios import sum_pair_weights
from tallyhall.relational.joins import prepare_lookup_table, shuffle_partition_count
from tallyhall.relational.timeline import Timeline, total
from tallyhall.workspace import stored

SUGGESTIONS = 10

# Weights are fixed-point integers (millionths), so sums don't depend on the order of addition.
_WHOLE = 1_000_000

# Approximate number of purchases and of related-symbol weights per tile.
TILE_PURCHASES = 100_000
TILE_WEIGHTS = 4_000_000


def recommend(buys: DataFrame, full_say: int = 16) -> DataFrame:
    """Return each buyer's top-scoring symbols among those that only other holders have bought.

    Each purchased symbol distributes a total weight of 1 across its co-purchased symbols; see
    ``related_symbols``. Lists with too few candidates are padded with the most popular symbols, at score 0.
    """
    purchases = stored(buys.select("holder", "symbol").distinct())
    top_candidates = _top_candidates(
        purchases, stored(related_symbols(purchases, full_say))
    )
    candidates = aggregate_by(
        union_by_name(
            top_candidates,
            _popular_candidates(purchases),
            purchases.selectExpr("*", "true AS is_owned"),
        ),
        ["holder", "symbol"],
        f"coalesce(sum(weight), 0) / {_WHOLE} AS score",
        "min(rank) AS rank",
        "count(is_owned) = 0 AS is_new",
    )
    rank_expr = "bigint(row_number() OVER (PARTITION BY holder ORDER BY score DESC, rank NULLS LAST, symbol)) AS place"
    return (
        candidates.filter("is_new")
        .selectExpr("holder", rank_expr, "symbol", "score")
        .filter(f"place <= {SUGGESTIONS}")
    )


def co_purchases(purchases: DataFrame, full_say: int) -> DataFrame:
    """Return the ``weight`` of every co-purchased symbol pair: its weighted holder count, in millionths.

    A holder has full weight if each of their symbols pairs with at most ``full_say`` others. Beyond
    that, their total weight per symbol is capped at ``full_say``, so a very large portfolio has no
    more influence on a symbol than a moderate one.
    """
    baskets = aggregate_by(
        purchases, ["holder"], "sort_array(collect_list(symbol)) AS symbols"
    ).filter("size(symbols) > 1")
    holder_weight = (
        f"least({_WHOLE}, ceil({_WHOLE}L * {full_say} / (size(symbols) - 1)))"
    )
    return sum_pair_weights(
        stored(aggregate_by(baskets, ["symbols"], f"sum({holder_weight}) AS weight"))
    )


def related_symbols(purchases: DataFrame, full_say: int) -> DataFrame:
    """Pair each symbol with every ``other`` bought with it, normalizing ``co_purchases`` weights per symbol."""
    stack_expr = "stack(2, symbol_a, symbol_b, symbol_b, symbol_a) AS (symbol, other)"
    directed_pairs = co_purchases(purchases, full_say).selectExpr(
        stack_expr, "CAST(weight AS decimal(19,0)) AS together"
    )
    normalized = directed_pairs.selectExpr(
        "*",
        f"together * {_WHOLE} DIV sum(together) OVER (PARTITION BY symbol) AS weight",
    )
    return normalized.selectExpr("symbol", "other", "int(weight) AS weight")


def _top_candidates(purchases: DataFrame, related: DataFrame) -> DataFrame:
    """Return the unpurchased symbols with the highest total ``weight`` per holder and block, including ties."""
    num_buckets = max(1, math.ceil(purchases.count() / TILE_PURCHASES))
    num_blocks = max(1, math.ceil(related.count() / TILE_WEIGHTS))
    # Set the partition count explicitly: tiles are small in bytes and would be coalesced into one task.
    num_partitions = shuffle_partition_count(purchases.sparkSession)
    bucketed = purchases.selectExpr(
        "*", f"pmod(xxhash64(holder), {num_buckets}) AS lot"
    )
    baskets = aggregate_by(
        bucketed, ["lot", "holder"], "collect_list(symbol) AS symbols"
    )
    baskets = baskets.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )
    related_lists = aggregate_by(
        related.repartition(num_partitions, "symbol"),
        ["symbol", f"pmod(xxhash64(other), {num_blocks}) AS block"],
        "collect_list(struct(other, weight)) AS votes",
    )
    related_by_bucket = related_lists.join(
        bucketed.select("lot", "symbol").distinct().hint("merge"), "symbol"
    )

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        return (
            df.selectExpr(f"lot * {num_blocks} + block AS tile", *columns)
            .repartition(num_partitions, "tile")
            .groupBy("tile")
        )

    cogrouped = group_by_tile(baskets, "holder", "symbols").cogroup(
        group_by_tile(related_by_bucket, "symbol", "votes.other", "votes.weight")
    )
    return cogrouped.applyInArrow(
        _score_tile, "holder string, symbol string, weight bigint"
    )


def _score_tile(baskets: pa.Table, ballots: pa.Table) -> pa.Table:
    """Return each holder's top candidates in one tile.

    ``ballots`` lists each symbol's related symbols and weights. The cost per holder is proportional
    to the number of weights summed, regardless of the total number of symbols.
    """
    related_lists = ballots["other"].combine_chunks()
    encoded = related_lists.flatten().dictionary_encode()
    end_offsets = np.cumsum(related_lists.value_lengths())
    edges = np.array(
        [encoded.indices, ballots["weight"].combine_chunks().flatten()], np.int64
    )
    edges_by_symbol = dict(
        zip(ballots["symbol"].to_pylist(), np.split(edges, end_offsets, axis=1))
    )
    names = encoded.dictionary.to_pylist()
    code_by_symbol = {name: code for code, name in enumerate(names)}
    scores, last_positions = np.zeros((2, len(names)), np.int64)

    holders, symbols, totals = [], [], []
    for holder, owned in zip(
        baskets["holder"].to_pylist(), baskets["symbols"].to_pylist()
    ):
        codes, weights = np.hstack(
            [
                edges[:, :0],
                *(edges_by_symbol[name] for name in owned if name in edges_by_symbol),
            ]
        )
        np.add.at(scores, codes, weights)
        scores[[code_by_symbol[name] for name in owned if name in code_by_symbol]] = 0
        # Deduplicate without sorting: exactly one occurrence of each code matches its stored position.
        last_positions[codes] = positions = np.arange(len(codes))
        candidates = codes[last_positions[codes] == positions]
        min_score = (
            np.partition(scores[candidates], -SUGGESTIONS)[-SUGGESTIONS]
            if len(candidates) > SUGGESTIONS
            else 0
        )
        top_codes = candidates[scores[candidates] >= max(min_score, 1)]
        holders += [holder] * len(top_codes)
        symbols += (names[code] for code in top_codes.tolist())
        totals += scores[top_codes].tolist()
        scores[candidates] = 0
    columns = [
        pa.array(holders, pa.string()),
        pa.array(symbols, pa.string()),
        pa.array(totals, pa.int64()),
    ]
    return pa.table(columns, ["holder", "symbol", "weight"])


def _popular_candidates(purchases: DataFrame) -> DataFrame:
    """Return fallback symbols ranked by buyer count, enough to fill each holder's list after excluding their own."""
    buyer_counts = stored(aggregate_by(purchases, ["symbol"], "count(*) AS buyers"))
    ranked = Timeline.of(buyer_counts, [], ["-buyers", "xxhash64(symbol)"]).running(
        buyer_counts, rank=total("1L")
    )
    holders = aggregate_by(purchases, ["holder"], f"count(*) + {SUGGESTIONS} AS needed")
    holder_ranks = holders.selectExpr("holder", "explode(sequence(1L, needed)) AS rank")
    return holder_ranks.join(prepare_lookup_table(ranked.drop("buyers")), "rank")
