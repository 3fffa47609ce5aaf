"""Test the query plan properties that determine whether a job scales."""

import re

import pytest

from tallyhall.jobs import JOBS


@pytest.fixture
def plan(spark, datasets, capsys):
    def explain_job(job: str) -> str:
        JOBS[job](spark, datasets["small"]).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        "value_mismatch_requests",
        "unknown_holder_requests",
        "rejected_requests",
        "volume_dump_latest",
    ],
)
def test_json_is_parsed_once_regardless_of_filters(plan, job):
    assert sum("parseJson" in line for line in plan(job).splitlines()) == 1


def test_settlement_avoids_joins_and_shuffles_requests_once_without_payload(plan):
    plan_text = plan("rejected_requests")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert "Join" not in plan_text
    assert sum("symbol" in columns for columns in shuffle_inputs) == 1
    assert not any("payload" in columns for columns in shuffle_inputs)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("symbol_volatility")
    assert (
        "EqualTo(accepted,true)" in plan_text
        and "GreaterThan(price,0.0000)" in plan_text
    )
    assert "holder" not in plan_text and "company_name" not in plan_text


@pytest.mark.parametrize(
    "job", ["symbol_exposure", "reconcile_positions_to_trades", "mark_to_market"]
)
def test_unused_nested_position_fields_are_pruned(plan, job):
    assert not any(
        "company_name" in line
        for line in plan(job).splitlines()
        if line.startswith("ReadSchema")
    )


@pytest.mark.parametrize(
    "job", ["trade_quote_slippage", "trailing_average_price", "fifo_lot_matches"]
)
def test_range_lookups_avoid_joins_and_python_udfs(plan, job):
    assert not re.search("Join|Cartesian|Python|Arrow", plan(job))


def test_snapshot_log_parses_only_selected_fields(plan):
    plan_text = plan("account_snapshot_log")
    assert (
        "costBasis" in plan_text
        and "positionValue" not in plan_text
        and "companyName" not in plan_text
    )
