"""One-hour value at risk (VaR) by historical simulation, using each past hour's returns as a scenario."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import (
    money_sum,
    safe_divide,
    aggregate_by,
    union_by_name,
)
from tallyhall.functions.times import HOUR, period_index
from tallyhall.operators.accounts import get_latest_snapshots
from tallyhall.relational.joins import prepare_lookup_table
from tallyhall.workspace import stored

CONFIDENCE_PERCENT = 95


def hourly_closes(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's last positive price per clock ``hour`` and its return (``move``) since the previous available close."""
    hour = f"{period_index('ts', HOUR)} AS hour"
    closes = aggregate_by(
        quotes.filter("price > 0"),
        ["symbol", hour],
        "max_by(price, struct(ts, seq)) AS close",
    )
    previous_close = "lag(close) OVER (PARTITION BY symbol ORDER BY hour)"
    return closes.selectExpr("*", f"{safe_divide('close', previous_close)} - 1 AS move")


def value_at_risk(
    snapshots: DataFrame,
    quotes: DataFrame,
    confidence_percent: int = CONFIDENCE_PERCENT,
) -> DataFrame:
    """Compute risk metrics for each holder's latest positions, plus an overall row with a null holder.

    Every hour with a quote, except the first, is a scenario. The tail is the worst ``100 - confidence_percent``
    percent of scenarios, rounded up: ``value_at_risk`` is its minimum loss and ``expected_shortfall``
    its mean. Both are null if there are no scenarios. Positions are valued as shares times the latest
    close; a position missing either only counts toward ``unquoted_positions``.

    As long as the price history is small enough to broadcast, a holder's losses are computed in the
    task that selected their latest snapshot, so per-scenario rows are never shuffled.
    """
    if not 0 <= confidence_percent < 100:
        raise ValueError("The confidence must be from 0 to 99 percent")
    closes = stored(hourly_closes(quotes))
    scenario_count = max(closes.select("hour").distinct().count() - 1, 0)
    tail_size = -(-scenario_count * (100 - confidence_percent) // 100)
    returns_expr = "collect_list(struct(hour, move)) FILTER (WHERE move != 0) AS moves"
    price_history = prepare_lookup_table(
        aggregate_by(closes, ["symbol"], "max_by(close, hour) AS close", returns_expr)
    )

    accounts = get_latest_snapshots(
        snapshots, "positions.symbol AS symbol", "positions.shares AS shares"
    )
    positions = accounts.selectExpr(
        "holder",
        "size(symbol) > 0 AS is_listed",
        "inline_outer(arrays_zip(symbol, shares))",
    )
    losses = union_by_name(
        _scenario_losses(positions, price_history, ["holder"]),
        _scenario_losses(positions, price_history, []),
    )

    # Pad with zero losses for the scenarios in which no held symbol changed price.
    zero_losses = (
        f"array_repeat(0D, least({scenario_count} - size(losses), {tail_size}))"
    )
    tail_losses = losses.selectExpr(
        "*",
        f"slice(sort_array(concat(losses, {zero_losses}), false), 1, {tail_size}) AS worst",
    )
    return tail_losses.selectExpr(
        "holder",
        "exposure",
        "unquoted_positions",
        "array_min(worst) AS value_at_risk",
        f"{safe_divide('aggregate(worst, 0D, (sum, loss) -> sum + loss)', 'size(worst)')} AS expected_shortfall",
    )


def _scenario_losses(
    positions: DataFrame, price_history: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate exposure, unquoted positions and the ``losses`` of hours with a price change by ``group_keys``."""
    holdings = aggregate_by(
        positions,
        [*group_keys, "symbol"],
        "CAST(sum(shares) AS decimal(19,0)) AS shares",
        "count_if(is_listed) AS listed",
        "count(shares) AS counted",
    )
    valuations = holdings.join(price_history, "symbol", "left").selectExpr(
        *group_keys,
        "moves",
        "shares * close AS worth",
        "double(shares * close) AS stake",
        "listed - IF(close IS NULL, 0, counted) AS unquoted",
    )
    # An extra row with a null hour carries the scenario-independent values.
    hourly_losses = aggregate_by(
        valuations.selectExpr(
            "* EXCEPT (moves)", "inline_outer(array_append(moves, NULL))"
        ),
        [*group_keys, "hour"],
        "sum(-stake * move) AS loss",
        "sum(worth) FILTER (WHERE hour IS NULL) AS worth",
        "sum(unquoted) FILTER (WHERE hour IS NULL) AS unquoted",
    )
    return aggregate_by(
        hourly_losses,
        group_keys,
        f"{money_sum('worth')} AS exposure",
        "coalesce(sum(unquoted), 0) AS unquoted_positions",
        "collect_list(loss) AS losses",
    )
