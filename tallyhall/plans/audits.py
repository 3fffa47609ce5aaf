"""Audit jobs for archived dumps, snapshots and trades."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import audits
from tallyhall.operators.ledger import get_latest_openings
from tallyhall.sources.outputs import save
from tallyhall.sources.tables import (
    read_for_parsing,
    read_outcomes,
    read_snapshots,
    read_table,
    read_trades,
)
from tallyhall.sources.text_files import read_dumps
from tallyhall.workspace import cached, materialize, resolve_output_dir


def failed_checks(report: DataFrame) -> int:
    """Count rows where ``ok`` or any ``*_ok`` column is false, or ``finding`` is not ``'ok'``."""
    pass_conditions = [
        name for name in report.columns if name == "ok" or name.endswith("_ok")
    ]
    if "finding" in report.columns:
        pass_conditions.append("finding = 'ok'")
    return (
        report.filter(f"NOT ({' AND '.join(pass_conditions)})").count()
        if pass_conditions
        else 0
    )


def _load_dump_lines(spark: SparkSession, tables: str, folder: str | None) -> DataFrame:
    return (
        materialize(read_dumps(spark, folder))
        if folder
        else read_for_parsing(spark, tables, "dump_lines")
    )


def audit_account_dumps(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    dump_folder: str | None = None,
) -> DataFrame:
    """Validate each run's accounts: value must equal cash plus holdings, and value minus gain the deposit."""
    with cached(
        audits.parse_account_lines(_load_dump_lines(spark, tables, dump_folder))
    ) as lines:
        out = resolve_output_dir(spark, "audit_account_dumps", out)
        return save(
            out,
            report=audits.account_checks(lines),
            unusable=audits.filter_unusable_lines(lines),
        )["report"]


def audit_trade_count_dumps(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    dump_folder: str | None = None,
) -> DataFrame:
    """Check that each run's accepted trade count equals the volume view's purchases plus sales."""
    dumps = _load_dump_lines(spark, tables, dump_folder)
    runs = dumps.select("run_id")
    with cached(audits.parse_count_lines(dumps)) as lines:
        out = resolve_output_dir(spark, "audit_trade_count_dumps", out)
        return save(
            out,
            report=audits.trade_count_checks(lines, runs),
            unusable=audits.filter_unusable_lines(lines),
        )["report"]


def volume_dump_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Compact each run's volume changelog to the latest record per symbol."""
    return audits.get_latest_volume_lines(
        audits.parse_count_lines(read_for_parsing(spark, tables, "dump_lines"))
    )


def snapshot_balance_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the full snapshot history to find each account's first failing snapshot."""
    return audits.snapshot_checks(read_snapshots(spark, tables))


def reconcile_positions_to_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each holder's latest positions against their net traded shares."""
    return audits.position_checks(
        read_trades(spark, tables), read_snapshots(spark, tables)
    )


def reconcile_cash_to_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each account's reported cash against its actual deposit and the value of its trades."""
    deposits = get_latest_openings(read_table(spark, tables, "account_openings"))
    return audits.cash_checks(
        deposits, read_trades(spark, tables), read_snapshots(spark, tables)
    )


def verdict_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit every logged trade outcome for overdrafts, oversold positions and incorrect rejections."""
    deposits = get_latest_openings(read_table(spark, tables, "account_openings"))
    return audits.verdict_checks(deposits, read_outcomes(spark, tables))
