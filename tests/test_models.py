"""Test that the models beat simple baselines on held-out dates without data leakage."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyhall.functions.expressions import aggregate_by
from tallyhall.models import recommendations
from tallyhall.models.recommendations import co_purchases, recommend
from tallyhall.models.segments import HABITS
from tallyhall.plans import learning
from tallyhall.sources.tables import read_trades
from tests.awkward import generate_edge_case_rows
from tests.support import assert_same_rows, at, outcome, quote, collect_sorted_rows


def read_outcomes(data_dir: str) -> pd.DataFrame:
    outcomes = pd.read_parquet(f"{data_dir}/trade_outcomes.parquet")
    return outcomes.assign(date=outcomes.ts.dt.date, hour=outcomes.ts.dt.hour)


def with_last_dates_changed(tables, num_dates: int, get_overrides) -> tuple[str, str]:
    """Write the edge-case outcomes and a modified copy, and return both directories.

    The copy applies ``get_overrides`` to each row in the last ``num_dates`` dates.
    """
    rows = generate_edge_case_rows(seed=1)["trade_outcomes"]
    cutoff_date = sorted({row["ts"].date() for row in rows})[-num_dates]
    modified_rows = [
        row | get_overrides(row) if row["ts"].date() >= cutoff_date else row
        for row in rows
    ]
    return tables(trade_outcomes=rows), tables(trade_outcomes=modified_rows)


def test_rejection_risk_ranks_rejections_higher_and_is_calibrated(spark, datasets):
    outcomes = read_outcomes(datasets["medium"])
    scored = (
        learning.rejection_risk_model(spark, datasets["medium"]).toArrow().to_pandas()
    )
    assert sorted(scored.seq) == sorted(
        outcomes.seq[outcomes.date >= sorted(set(outcomes.date))[-2]]
    )
    num_rejected = scored.rejected.sum()
    num_accepted = (~scored.rejected).sum()
    assert (
        scored.risk.rank()[scored.rejected].sum()
        - num_rejected * (num_rejected + 1) / 2
    ) / num_rejected / num_accepted > 0.8
    assert abs(scored.risk.mean() - scored.rejected.mean()) < 0.03


def test_rejection_risk_has_no_label_leakage(spark, tables):
    data_dirs = with_last_dates_changed(
        tables, 2, lambda row: {"accepted": not row["accepted"], "message": None}
    )
    before, after = (
        dict(
            collect_sorted_rows(
                learning.rejection_risk_model(spark, data_dir), "seq", "risk"
            )
        )
        for data_dir in data_dirs
    )
    assert before and all(0 <= risk <= 1 for risk in before.values())
    assert after == pytest.approx(before, abs=1e-9)


def test_rejection_risk_without_history(spark, tables):
    data_dir = tables(trade_outcomes=[outcome(1), outcome(2, accepted=False)])
    assert (
        collect_sorted_rows(learning.rejection_risk_model(spark, data_dir), "risk")
        == [(pytest.approx(0.5),)] * 2
    )


def test_segments_are_compact_and_match_saved_summary(spark, datasets, out):
    holders = (
        learning.holder_segments(spark, datasets["medium"], out)
        .toArrow()
        .to_pandas()
        .sort_values("holder")
    )
    outcomes = read_outcomes(datasets["medium"])
    features_by_holder = pd.DataFrame(
        {
            "buys": outcomes.side == "BUY",
            "rejected": ~outcomes.accepted,
            "value": outcomes.transaction_value.map(float).abs(),
        }
    ).groupby(outcomes.holder)
    means = features_by_holder.mean()
    expected = np.column_stack(
        [
            np.log(features_by_holder.size()),
            means.buys,
            means.rejected,
            np.log1p(means.value),
        ]
    )
    assert holders[list(HABITS)].to_numpy() == pytest.approx(expected)

    scaled_features = (expected - expected.mean(axis=0)) / expected.std(axis=0)
    labels = holders.segment.to_numpy()
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(scaled_features)), labels].sum()
        <= 0.45 * (scaled_features**2).sum()
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/segments"), "segment", "holders"
    ) == list(enumerate(np.bincount(labels)))


@pytest.mark.parametrize("sides", [["BUY", "BUY", "BUY"], ["BUY", "BUY", "SELL"]])
def test_holders_with_identical_features_share_segment(spark, tables, sides):
    data_dir = tables(
        trade_outcomes=[
            outcome(seq, f"h{seq}", side=side) for seq, side in enumerate(sides)
        ]
    )
    segments = [
        segment
        for _, segment in collect_sorted_rows(
            learning.holder_segments(spark, data_dir), "holder", "segment"
        )
    ]
    assert segments[0] == segments[1] and len(set(segments)) == len(set(sides))


def assert_valid_lists(recs: pd.DataFrame, buys: pd.DataFrame) -> None:
    purchases_by_holder = buys.groupby("holder").symbol.agg(set)
    symbols = set(buys.symbol)
    recs_by_holder = dict(list(recs.sort_values("place").groupby("holder")))
    assert set(recs_by_holder) == {
        holder
        for holder, purchased in purchases_by_holder.items()
        if purchased != symbols
    }
    for holder, holder_recs in recs_by_holder.items():
        candidates = symbols - purchases_by_holder[holder]
        assert list(holder_recs.place) == list(range(1, min(10, len(candidates)) + 1))
        assert (
            holder_recs.symbol.is_unique
            and set(holder_recs.symbol) <= candidates
            and holder_recs.score.is_monotonic_decreasing
        )


def test_recommendations_beat_popularity_baseline(spark, datasets):
    outcomes = read_outcomes(datasets["large"])
    buys = outcomes[outcomes.accepted & (outcomes.side == "BUY")]
    is_training = buys.date < sorted(set(outcomes.date))[-3]
    recs = (
        learning.symbol_recommendations(spark, datasets["large"]).toArrow().to_pandas()
    )
    assert_valid_lists(recs, buys[is_training])

    train_symbols, test_symbols = (
        split.groupby("holder").symbol.agg(set)
        for split in (buys[is_training], buys[~is_training])
    )
    buyer_counts = buys[is_training].groupby("symbol").holder.nunique()
    popular_symbols = buyer_counts.sort_values(
        ascending=False, kind="stable"
    ).index.tolist()
    recommended_symbols = recs.groupby("holder").symbol.agg(set)
    holders = train_symbols.index.intersection(test_symbols.index)
    hits = sum(
        bool(test_symbols[holder] & recommended_symbols[holder]) for holder in holders
    )
    baseline_hits = sum(
        bool(
            held_out.intersection(
                [symbol for symbol in popular_symbols if symbol not in purchased][:10]
            )
        )
        for purchased, held_out in zip(train_symbols[holders], test_symbols[holders])
    )
    assert hits >= 1.5 * baseline_hits > 0


def test_holders_with_32_bit_hash_collision_get_separate_recommendations(spark):
    names_df = spark.range(300_000).selectExpr("md5(string(id)) AS name")
    colliding_holders = (
        aggregate_by(names_df, ["hash(name)"], "collect_list(name) AS names")
        .where("size(names) = 2")
        .first()
        .names
    )
    buys = [
        (f"{group}{holder_id}", f"{group}{symbol_id}")
        for group in "AB"
        for holder_id in range(20)
        for symbol_id in range(6)
    ]
    buys += [
        (holder, f"{group}{symbol_id}")
        for holder, group in zip(colliding_holders, "AB")
        for symbol_id in range(1, 6)
    ]
    top_recs_df = recommend(spark.createDataFrame(buys, ["holder", "symbol"])).where(
        "place = 1"
    )
    assert set(zip(colliding_holders, ["A0", "B0"])) <= set(
        collect_sorted_rows(top_recs_df, "holder", "symbol")
    )


def test_recommendations_do_not_depend_on_partitioning(spark, datasets, setting):
    trades_df = read_trades(spark, datasets["small"])
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        repartitioned_recs = recommend(trades_df.repartition(7)).toArrow()
    assert_same_rows(repartitioned_recs, recommend(trades_df))


def test_recommendations_do_not_depend_on_tile_size(spark, datasets, monkeypatch):
    trades_df = read_trades(spark, datasets["medium"])
    expected = recommend(trades_df).toArrow()
    monkeypatch.setattr(recommendations, "TILE_PURCHASES", 400)
    monkeypatch.setattr(recommendations, "TILE_WEIGHTS", 3_000)
    assert_same_rows(recommend(trades_df), expected)


def test_score_contributions_are_summed_without_row_explosion(spark, setting):
    buys_df = spark.range(2_000).selectExpr(
        "string(id DIV 20) AS holder", "string(pmod(xxhash64(id), 200)) AS symbol"
    )
    with setting("spark.sql.adaptive.enabled", "false"):
        assert len((recs_df := recommend(buys_df)).collect()) == 100 * 10

    def get_max_output_rows(plan_node) -> int:
        row_metric = plan_node.metrics().get("numOutputRows")
        children = plan_node.children()
        child_max_rows = (
            get_max_output_rows(children.apply(i)) for i in range(children.size())
        )
        return max(
            [row_metric.get().value() if row_metric.isDefined() else 0, *child_max_rows]
        )

    # The model has one row per symbol pair; exploding the score contributions would produce several times as many.
    assert (
        get_max_output_rows(recs_df._jdf.queryExecution().executedPlan()) <= 200 * 199
    )


def test_recommendations_sum_scores_and_fall_back_to_popular_symbols(spark):
    portfolios = {
        "ann": "AB",
        "bob": "ABC",
        "cy": "AD",
        "di": "F",
        "ed": "F",
        "flo": "E",
    }
    buys = [
        (holder, symbol) for holder, symbols in portfolios.items() for symbol in symbols
    ]
    recs_df = recommend(spark.createDataFrame(buys, ["holder", "symbol"])).where(
        "holder = 'ann'"
    )
    assert collect_sorted_rows(recs_df, "place", "symbol", "score") == [
        (1, "C", 0.583333),
        (2, "D", 0.25),
        (3, "F", 0),
        (4, "E", 0),
    ]


def test_co_purchases_downweights_large_portfolios_without_dropping_pairs(spark):
    portfolios = {
        "wide": range(201),
        "twin": range(201),
        "narrow": range(5),
        "single": [7],
    }
    purchases = [
        (holder, f"S{symbol_id:03d}")
        for holder, symbol_ids in portfolios.items()
        for symbol_id in symbol_ids
    ]
    weights = collect_sorted_rows(
        co_purchases(
            spark.createDataFrame(purchases, ["holder", "symbol"]), full_say=16
        )
    )
    pairs = combinations(range(201), 2)
    assert weights == [
        (f"S{left:03d}", f"S{right:03d}", 2 * 80_000 + 1_000_000 * (right < 5))
        for left, right in pairs
    ]


def test_recommendations_with_few_candidates_ignore_held_out_dates(spark, tables):
    data_dirs = with_last_dates_changed(
        tables, 3, lambda row: {"symbol": "NEW", "side": "BUY"}
    )
    before, after = (
        learning.symbol_recommendations(spark, data_dir).toArrow()
        for data_dir in data_dirs
    )
    assert_same_rows(before, after)
    outcomes = read_outcomes(data_dirs[0])
    is_training = outcomes.date < sorted(set(outcomes.date))[-3]
    assert_valid_lists(
        before.to_pandas(),
        outcomes[outcomes.accepted & (outcomes.side == "BUY") & is_training],
    )


def test_forecast_beats_previous_day_baseline(spark, datasets):
    trades = read_outcomes(datasets["large"]).query("accepted and shares > 0")
    *_, previous_date, target_date = sorted(set(trades.date))
    train_trades = trades[trades.date < target_date]
    forecasts = (
        learning.symbol_volume_forecast(spark, datasets["large"]).toArrow().to_pandas()
    )
    forecasts = forecasts.set_index(["symbol", "hour_of_day"]).sort_index()
    assert list(forecasts.index) == sorted(
        pd.MultiIndex.from_product(
            [train_trades.symbol.unique(), train_trades.hour.unique()]
        )
    )

    def get_hourly_volumes(date):
        return (
            trades[trades.date == date]
            .groupby(["symbol", "hour"])
            .shares.sum()
            .reindex(forecasts.index, fill_value=0)
        )

    assert list(forecasts.actual) == list(get_hourly_volumes(target_date))
    assert ((forecasts.forecast - forecasts.actual) ** 2).sum() <= 0.7 * (
        (get_hourly_volumes(previous_date) - forecasts.actual) ** 2
    ).sum()


def test_forecast_has_no_leakage_from_target_date(spark, tables):
    data_dirs = with_last_dates_changed(
        tables, 1, lambda row: {"shares": 999 if row["shares"] > 0 else 0}
    )
    before, after = (
        learning.symbol_volume_forecast(spark, data_dir).drop("actual").toArrow()
        for data_dir in data_dirs
    )
    assert_same_rows(before, after)
    assert min(before["forecast"].to_pylist()) >= 0


def test_injected_anomalies_are_flagged_with_main_cause(spark, tables):
    rng = random.Random(6)

    def make_normal_trade(seq):
        ts = at(rng.uniform(0, 1500), days=seq % 3)
        return outcome(
            seq,
            f"h{seq % 2}",
            shares=rng.randint(8, 12),
            price=round(rng.gauss(50, 0.2), 2),
            ts=ts,
        )

    anomalies = [
        outcome(-1, "h0", shares=10, price=55),
        outcome(-2, "h0", shares=900, price=50),
        outcome(-3, "h0", shares=10, price=50, ts=at(-11 * 3600)),
        outcome(-4, "h1", "RARE", shares=10, price=50),
    ]
    trades = [*map(make_normal_trade, range(600)), *anomalies]
    data_dir = tables(
        trade_outcomes=trades, quote_responses=[quote(1, "RARE", {"price": 44})]
    )
    scores_df = learning.trade_anomaly_scores(spark, data_dir)
    flagged = collect_sorted_rows(scores_df.where("needs_review"), "seq", "main_cause")
    assert flagged == [(-4, "price"), (-3, "timing"), (-2, "size"), (-1, "price")]


def test_price_spikes_are_flagged(spark, datasets):
    scores_df = learning.trade_anomaly_scores(spark, datasets["large"]).where(
        "price > 0"
    )
    trades = (
        scores_df.selectExpr(
            "seq", "ts", "symbol", "ln(price) AS level", "needs_review"
        )
        .toArrow()
        .to_pandas()
    )
    log_prices = trades.sort_values(["ts", "seq"]).groupby("symbol")["level"]
    prev_diff = log_prices.diff()
    next_diff = log_prices.diff(-1)
    is_spike = (
        (prev_diff.abs() > 0.06)
        & (next_diff.abs() > 0.06)
        & (prev_diff * next_diff > 0)
    )
    assert (
        trades.needs_review[is_spike].mean() >= 0.8
        and trades.needs_review.mean() < 0.005
    )


def test_every_edge_case_trade_gets_finite_score(spark, datasets):
    outcomes = read_outcomes(datasets["awkward"])
    scores = dict(
        collect_sorted_rows(
            learning.trade_anomaly_scores(spark, datasets["awkward"]), "seq", "score"
        )
    )
    assert sorted(scores) == sorted(outcomes.seq[outcomes.accepted])
    assert all(0 <= score < np.inf for score in scores.values())
