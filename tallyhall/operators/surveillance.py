"""Detect trading patterns for compliance surveillance."""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import IS_BUY, aggregate_by, union_by_name
from tallyhall.functions.times import MICROS, period_index, utc_date
from tallyhall.relational.graphs import connected_components, page_rank
from tallyhall.relational.joins import prepare_lookup_table, tiled_join
from tallyhall.relational.timeline import Timeline, last
from tallyhall.workspace import materialize

# A pattern day trader makes at least DAY_TRADE_LIMIT day trades within DAY_TRADE_SPAN trading days.
DAY_TRADE_LIMIT = 4
DAY_TRADE_SPAN = 5

# A matching buy and sell within CROSS_SECONDS form a cross. Holders with at least MIN_CROSSES_PER_LINK crosses are linked.
CROSS_SECONDS = 2
MIN_CROSSES_PER_LINK = 3

JUMP_PERCENT = 5


def day_trades(trades: DataFrame) -> DataFrame:
    """Count the symbols bought and then sold on the same day per holder and date, with a rolling total.

    The collected calendar and each holder's window partition have at most one entry per trading day.
    """
    with_date = trades.selectExpr(
        "holder", "symbol", "side", "seq", f"{utc_date('ts')} AS trade_date"
    )
    calendar = sorted(
        day
        for (day,) in with_date.selectExpr("unix_date(trade_date)").distinct().collect()
    )
    symbol_days = aggregate_by(
        with_date,
        ["holder", "trade_date", "symbol"],
        f"min(seq) FILTER (WHERE {IS_BUY}) < max(seq) FILTER (WHERE NOT {IS_BUY}) AS turned",
    )
    daily_counts = aggregate_by(
        symbol_days.filter("turned"), ["holder", "trade_date"], "count(*) AS day_trades"
    )
    day_index = f"array_position(CAST(array({', '.join(map(str, calendar))}) AS array<int>), unix_date(trade_date))"
    rolling_sum = f"sum(day_trades) OVER (PARTITION BY holder ORDER BY {day_index} RANGE {DAY_TRADE_SPAN - 1} PRECEDING)"
    rolling_counts = daily_counts.selectExpr("*", f"{rolling_sum} AS five_day_trades")
    return rolling_counts.selectExpr(
        "*", f"five_day_trades >= {DAY_TRADE_LIMIT} AS flagged"
    )


def crossing_links(trades: DataFrame) -> DataFrame:
    """Return the pairs of holders (``low``, ``high``) who repeatedly took opposite sides of matching trades.

    Trades are grouped into time buckets of ``CROSS_SECONDS``, so a buy is only joined to sells in its
    own and the two adjacent buckets. A semi join on the key columns first filters to the few trades
    that have such a counterpart.
    """
    match_keys = ["symbol", "shares", "price"]
    fills = trades.filter("shares > 0 AND price IS NOT NULL").selectExpr(
        *match_keys,
        f"{period_index('ts', CROSS_SECONDS)} AS cell",
        f"{IS_BUY} AS is_buy",
        "holder",
        "unix_micros(ts) AS micros",
    )
    bucket_keys = [*match_keys, "cell", "is_buy"]
    buckets = fills.selectExpr(*bucket_keys).distinct()
    adjacent_buckets = "explode(array(cell - 1, cell, cell + 1)) AS cell"
    matched_buckets = buckets.join(
        buckets.selectExpr(*match_keys, adjacent_buckets, "NOT is_buy AS is_buy"),
        bucket_keys,
        "left_semi",
    )
    fill_counts = aggregate_by(
        fills.join(prepare_lookup_table(matched_buckets), bucket_keys, "left_semi"),
        [*bucket_keys, "holder", "micros"],
        "count(*) AS fills",
    )
    fill_counts = materialize(
        _bucket_boundary_times(fill_counts, [*bucket_keys, "holder"])
    )

    buys = fill_counts.filter("is_buy").selectExpr(
        *match_keys, "cell", "holder AS buyer", "micros AS bought_at", "fills AS buys"
    )
    sells = fill_counts.filter("NOT is_buy").selectExpr(
        *match_keys,
        adjacent_buckets,
        "holder AS seller",
        "micros AS sold_at",
        "fills AS sells",
    )
    crosses = tiled_join(buys, sells, [*match_keys, "cell"]).filter(
        f"buyer != seller AND abs(bought_at - sold_at) <= {CROSS_SECONDS * MICROS}"
    )
    holder_pairs = aggregate_by(
        crosses,
        ["least(buyer, seller) AS low", "greatest(buyer, seller) AS high"],
        "sum(double(buys) * sells) AS crosses",
    )
    return holder_pairs.filter(f"crosses >= {MIN_CROSSES_PER_LINK}").drop("crosses")


def _bucket_boundary_times(
    fill_counts: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Keep each holder's first and last ``MIN_CROSSES_PER_LINK`` timestamps per bucket, which determine every link.

    All matching trades within a bucket cross, and across buckets those nearest the boundary cross first.
    So a trade that crosses a dropped timestamp also crosses enough retained ones to form a link.
    """
    window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY micros)"
    is_boundary = " OR ".join(
        f"{func}(micros, {MIN_CROSSES_PER_LINK}) {window} IS NULL"
        for func in ("lag", "lead")
    )
    return (
        fill_counts.selectExpr("*", f"{is_boundary} AS is_edge")
        .filter("is_edge")
        .drop("is_edge")
    )


def find_rings(links: DataFrame) -> DataFrame:
    """Assign each linked holder to a ring, which is a connected component of the link graph."""
    links = materialize(links)
    members = materialize(connected_components(links)).toDF("holder", "ring")
    ring_sizes = prepare_lookup_table(
        aggregate_by(members, ["ring"], "count(*) AS ring_size")
    )
    degrees = aggregate_by(
        links.selectExpr("explode(array(low, high)) AS holder"),
        ["holder"],
        "count(*) AS partners",
    )
    return (
        members.join(degrees, "holder")
        .join(ring_sizes, "ring")
        .selectExpr("holder", "ring", "ring_size", "partners")
    )


def rotation_ranks(trades: DataFrame) -> DataFrame:
    """Compute PageRank over symbols, where an edge is a holder's sell of one symbol followed by a buy of another."""
    events = trades.selectExpr("holder", "seq", "symbol", f"{IS_BUY} AS is_buy")
    with_previous = Timeline.of(events, ["holder"]).running(
        events, previous=last("struct(symbol, is_buy)", before=True)
    )
    source_expr = "IF(is_buy AND NOT previous.is_buy AND previous.symbol != symbol, previous.symbol, NULL) AS source"
    edges = materialize(
        aggregate_by(
            with_previous, [source_expr, "symbol AS node"], "count(*) AS weight"
        )
    )
    endpoints = edges.filter("source IS NOT NULL").selectExpr(
        "stack(2, node, weight, 0L, source, 0L, weight) AS (node, incoming, outgoing)"
    )
    return aggregate_by(
        union_by_name(endpoints, page_rank(edges)),
        ["node AS symbol"],
        "coalesce(sum(incoming), 0) AS rotations_in",
        "coalesce(sum(outgoing), 0) AS rotations_out",
        "max(score) AS score",
    )


def price_jumps(trades: DataFrame, last_prices: DataFrame | None = None) -> DataFrame:
    """Return trades priced more than ``JUMP_PERCENT`` percent away from their symbol's previous trade.

    ``last_prices`` seeds the comparison with earlier trades, as ``symbol``, ``seq`` and ``price``.
    """
    prices = trades.filter("price > 0").selectExpr(
        "seq", "ts", "symbol", "holder", "price"
    )
    events = prices if last_prices is None else union_by_name(prices, last_prices)
    with_previous = Timeline.of(prices, ["symbol"]).running(
        events, previous=last("struct(seq, price)", before=True)
    )
    return with_previous.filter(
        f"abs(price - previous.price) * 100 > previous.price * {JUMP_PERCENT}"
    ).selectExpr(
        *prices.columns,
        "previous.seq AS previous_seq",
        "previous.price AS previous_price",
        "double(price) / double(previous.price) - 1 AS move",
    )
