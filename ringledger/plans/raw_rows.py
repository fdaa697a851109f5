"""Plans that clean the staged raw rows and audit the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ringledger.operators import cell_audits, reports
from ringledger.operators.cleaning import to_calls
from ringledger.sources.tables import read_table


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast every raw row, preserving its ``row_id``."""
    return to_calls(_read_raw_calls(spark, data_dir), "row_id")


def null_markers_by_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that the local and remote dialects parse as null, per column and marker."""
    return cell_audits.count_null_markers_by_dialect(_read_raw_calls(spark, data_dir))


def integer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid integer values that would fail a file's load."""
    return cell_audits.find_integer_errors(read_table(spark, data_dir, "raw_calls"))


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values that cleaning silently converts to null, per file and column."""
    return cell_audits.count_cleaning_losses(_read_raw_calls(spark, data_dir))


def parse_dates_by_format_list(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = cell_audits.DAY_FIRST_FORMATS,
) -> DataFrame:
    """Parse each row's date with the first matching format and add its ISO year and week."""
    return cell_audits.parse_dates(_read_raw_calls(spark, data_dir), formats)


def infer_date_format_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date with the format inferred from its file's first parseable date."""
    return cell_audits.infer_date_formats(_read_raw_calls(spark, data_dir))


def late_calls_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each daily file's calls that belong to another day and report how late they are."""
    return cell_audits.count_late_calls_by_file(
        read_table(spark, data_dir, "raw_calls")
    )


def phone_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group callers by digits-only phone number and profile each number's raw formats."""
    return cell_audits.profile_phone_formats(_read_raw_calls(spark, data_dir))


def daily_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw rows and aggregate calls, callers and mean durations per day and short number."""
    return reports.daily_summary(to_calls(_read_raw_calls(spark, data_dir)))


def _read_raw_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_calls")
