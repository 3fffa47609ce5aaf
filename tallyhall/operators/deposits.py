"""Compute the deposit each holder would have needed to cover every buy."""

from pyspark.sql import DataFrame

from tallyhall.functions.expressions import IS_BUY, aggregate_by, wide
from tallyhall.operators.account_fold import cover_sales
from tallyhall.relational.timeline import Timeline, total
from tallyhall.workspace import stored


def compute_required_deposits(requests: DataFrame, deposits: DataFrame) -> DataFrame:
    """Compare each buyer's deposit with their peak net outlay, assuming every buy is accepted.

    Without a cash limit, a holder's symbols are independent. Sells can therefore be validated per
    holder and symbol, and the outlay is a running sum.
    """
    share_delta = f"IF({IS_BUY}, shares, -shares) AS change"
    changes = requests.selectExpr(
        "holder", "symbol", "seq", share_delta, "transaction_value"
    )
    sorted_changes = changes.repartition("holder", "symbol").sortWithinPartitions(
        "holder", "symbol", "seq"
    )
    validated = sorted_changes.mapInArrow(
        cover_sales, f"{changes.schema.toDDL()}, accepted boolean"
    )
    paid_expr = "CASE WHEN change > 0 THEN transaction_value WHEN accepted THEN -transaction_value END AS paid"
    cash_flows = stored(
        validated.selectExpr(
            "holder", "seq", "change > 0 AS is_buy", "accepted", paid_expr
        )
    )
    peak_outlays = aggregate_by(
        Timeline.of(cash_flows, ["holder"]).running(cash_flows, outlay=total("paid")),
        ["holder"],
        "count_if(is_buy) AS buys",
        "count_if(NOT accepted) AS rejected_sells",
        f"{wide('max(outlay) FILTER (WHERE is_buy)')} AS peak_outlay",
    )
    with_deposits = peak_outlays.filter("buys > 0").join(deposits, "holder")
    return with_deposits.selectExpr(
        *peak_outlays.columns, "deposit", "deposit > peak_outlay AS sufficient"
    )
