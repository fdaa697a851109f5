"""Consistency checks and reporting queries on the stored call table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ringledger.operators import duplicates, ledger_audits, reports
from ringledger.sources.tables import read_table


def committed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls from fully loaded files, excluding rows left by interrupted loads."""
    ledger = read_table(spark, data_dir, "imported_files")
    return ledger_audits.committed_calls(_read_calls(spark, data_dir), ledger)


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile calls with the ledger to find interrupted loads and entries without rows."""
    ledger = read_table(spark, data_dir, "imported_files")
    files = read_table(spark, data_dir, "landing_files")
    return ledger_audits.reconcile_ledger(_read_calls(spark, data_dir), ledger, files)


def duplicate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate calls, within a file or across files."""
    return duplicates.find_duplicate_calls(_read_calls(spark, data_dir))


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of files that share calls and must be checked or reloaded together."""
    return duplicates.find_overlapping_file_groups(_read_calls(spark, data_dir))


def repeat_callers(
    spark: SparkSession, data_dir: str, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find callers who called again within ``window``."""
    return reports.repeat_callers(_read_calls(spark, data_dir), window)


def approx_weekly_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct callers per ISO week."""
    return reports.approx_weekly_callers(_read_calls(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of call duration per short number."""
    return reports.approx_duration_percentiles(_read_calls(spark, data_dir))


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_logs")
