"""Counts and ratios of accepted and rejected requests.

``valid`` counts accepted requests and ``invalid`` rejected ones, as in the published ratio log.
"""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import (
    IS_BUY,
    safe_divide,
    aggregate_by,
    union_by_name,
)
from tallyhall.functions.times import micros_between
from tallyhall.relational.timeline import Timeline, last, total

# The keys under which the two overall counters are published.
ACCEPTED_LABEL = "validCount"
REJECTED_LABEL = "invalidCount"

_LABEL = f"IF(accepted, '{ACCEPTED_LABEL}', '{REJECTED_LABEL}') AS label"
_RATIO = f"{safe_divide('valid', 'valid + invalid')} AS ratio"


def holder_counts(outcomes: DataFrame) -> DataFrame:
    """Return each holder's outcome counts and overall acceptance ratio."""
    counts = aggregate_by(
        outcomes,
        ["holder"],
        "count_if(accepted) AS valid",
        "count_if(NOT accepted) AS invalid",
        f"count_if(NOT accepted AND {IS_BUY}) AS rejected_buys",
        f"count_if(NOT accepted AND NOT {IS_BUY}) AS rejected_sells",
    )
    return counts.selectExpr("*", _RATIO)


def busiest_holder(outcomes: DataFrame) -> str | None:
    """Return the holder with the most requests (first by name on ties), or None if there are no requests."""
    counts = aggregate_by(outcomes, ["holder"], "count(*) AS requests")
    return counts.selectExpr("min_by(holder, struct(-requests, holder))").collect()[0][
        0
    ]


def with_count_increments(outcomes: DataFrame) -> DataFrame:
    """Add each outcome's increment (0 or 1) for the ``valid`` and ``invalid`` counts."""
    return outcomes.selectExpr(
        "*", "bigint(accepted) AS valid", "bigint(NOT accepted) AS invalid"
    )


def running_holder_counts(outcomes: DataFrame) -> DataFrame:
    """Return the holder's running ``valid`` and ``invalid`` counts after each request."""
    timeline = Timeline.of(outcomes, ["holder"])
    return timeline.running(
        with_count_increments(outcomes), valid=total("valid"), invalid=total("invalid")
    )


def running_counts_from_closing(
    outcomes: DataFrame, closing_counts: DataFrame
) -> DataFrame:
    """Compute ``running_holder_counts`` for the tail of a log by subtracting backward from ``closing_counts``.

    ``closing_counts`` has the ``holder``, the ``seq`` of their last request, ``valid`` and ``invalid``.
    """
    decrements = outcomes.selectExpr(
        "*", "-bigint(accepted) AS valid", "-bigint(NOT accepted) AS invalid"
    )
    timeline = Timeline.of(outcomes, ["holder"], ["seq", "bigint(accepted IS NULL)"])
    suffix_sums = {
        column: total(column, before=True) for column in ("valid", "invalid")
    }
    return timeline.running(
        union_by_name(decrements, closing_counts), backward=True, **suffix_sums
    ).filter("accepted IS NOT NULL")


def ratio_updates(running_counts: DataFrame) -> DataFrame:
    """Return the acceptance ratio at each rejection after the holder's first accepted request."""
    return running_counts.filter("NOT accepted AND valid > 0").selectExpr(
        "* EXCEPT (accepted)", _RATIO
    )


def totals(outcomes: DataFrame, *aggregates: str) -> DataFrame:
    """Return the overall count per label. Labels with no requests are omitted."""
    return aggregate_by(outcomes, [_LABEL], "count(*) AS total", *aggregates)


def running_totals(outcomes: DataFrame) -> DataFrame:
    """Return the running count of each request's label, up to and including that request."""
    events = outcomes.selectExpr("seq", "accepted")
    return (
        Timeline.of(events, ["accepted"])
        .running(events, total=total("1"))
        .selectExpr("seq", _LABEL, "total")
    )


def find_recoveries(outcomes: DataFrame) -> DataFrame:
    """Match each rejection to the holder's next accepted trade with the same symbol and side, if any."""
    requests = outcomes.selectExpr(
        "seq", "ts", "accepted", "holder", "symbol", "shares", f"{IS_BUY} AS is_buy"
    )
    with_recovery = Timeline.of(requests, ["holder", "symbol", "is_buy"]).running(
        requests,
        backward=True,
        recovery=last("IF(accepted, struct(seq, ts, shares), NULL)"),
    )
    return with_recovery.filter("NOT accepted").selectExpr(
        "seq",
        "holder",
        "symbol",
        "is_buy",
        "bigint(shares) AS shares",
        "recovery.seq AS recovered_seq",
        "bigint(recovery.shares) AS recovered_shares",
        f"{micros_between('ts', 'recovery.ts')} AS wait_us",
    )


def rejection_streaks(
    outcomes: DataFrame, open_streaks: DataFrame | None = None
) -> DataFrame:
    """Find each holder's runs of consecutive rejections, continuing from ``open_streaks``."""
    events = outcomes.selectExpr(
        "holder",
        "accepted",
        "seq",
        "seq AS first_seq",
        "1L AS rejections",
        f"bigint({IS_BUY}) AS rejected_buys",
    )
    if open_streaks is not None:
        state_cols = ("first_seq", "rejections", "rejected_buys")
        events = union_by_name(
            events,
            open_streaks.selectExpr(
                "holder", "false AS accepted", "last_seq AS seq", *state_cols
            ),
        )
    timeline = Timeline.of(outcomes, ["holder"])
    with_streak_end = timeline.running(
        events, backward=True, ended_by=last("IF(accepted, seq, NULL)")
    )
    streaks = aggregate_by(
        with_streak_end.filter("NOT accepted"),
        ["holder", "ended_by"],
        "min(first_seq) AS first_seq",
        "max(seq) AS last_seq",
        "sum(rejections) AS rejections",
        "sum(rejected_buys) AS rejected_buys",
    )
    return streaks.selectExpr(
        "first_seq",
        "holder",
        "last_seq",
        "rejections",
        "rejected_buys",
        "ended_by IS NOT NULL AS ended",
    )
