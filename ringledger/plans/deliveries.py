"""Plans that audit delivered files without loading them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ringledger.functions.paths import is_csv
from ringledger.operators import feeds, file_audits, ledger_audits, records
from ringledger.operators.charset_model import CharsetDetector
from ringledger.plans.defaults import FIRST_OPEN_DAY, LAST_OPEN_DAY
from ringledger.schema import COMMENT_COLUMN
from ringledger.sources.dialects import LOCAL, REMOTE
from ringledger.sources.tables import read_table


def list_landing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total bytes for each landing zone folder."""
    return file_audits.list_folders(_files(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered file names not yet in the ledger, with one path per name."""
    return ledger_audits.pending_files(
        _files(spark, data_dir), _read_ledger(spark, data_dir)
    )


def file_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple files. The ledger allows only one file per name to load."""
    return ledger_audits.file_name_clashes(
        _files(spark, data_dir), _read_ledger(spark, data_dir)
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate another file's content under a new name."""
    return ledger_audits.find_resent_files(_files(spark, data_dir))


def missing_daily_files(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_OPEN_DAY,
    last_day: date = LAST_OPEN_DAY,
) -> DataFrame:
    """Find the date ranges for which a feed delivered no files."""
    feeds_df = read_table(spark, data_dir, "feeds")
    files = _files(spark, data_dir)
    ledger = _read_ledger(spark, data_dir)
    return feeds.find_missing_date_ranges(feeds_df, files, ledger, first_day, last_day)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a feed's header columns changed."""
    return feeds.detect_header_drift(
        read_table(spark, data_dir, "feeds"), _files(spark, data_dir)
    )


def detect_file_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's charset from its full content and two samples to show sampling errors."""
    return file_audits.detect_charsets(_files(spark, data_dir))


def decode_with_fallback(
    spark: SparkSession, data_dir: str, declared_charset: str = "us-ascii"
) -> DataFrame:
    """Decode each file with the declared charset, or with a fallback charset if that fails."""
    return file_audits.decode_with_fallback(_files(spark, data_dir), declared_charset)


def decode_error_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each file as UTF-8 under the strict, replace and ignore error policies."""
    return file_audits.decode_error_policies(_files(spark, data_dir))


def learn_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a charset detector on the training samples and predict the remaining samples."""
    samples = read_table(spark, data_dir, "charset_samples")
    is_training = ~col("held_out") & isnotnull("charset")
    detector = CharsetDetector.fit(samples.filter(is_training))
    unseen_samples = samples.filter(~is_training).select("sample_id", "content")
    return detector.predict(unseen_samples).drop("content")


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's header cells with their sanitized column names."""
    return file_audits.sanitize_headers(_read_csv_files(spark, data_dir))


def scan_local_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse local and uploaded CSV files into one table of strings, without the comment column."""
    files = _read_csv_files(spark, data_dir).filter(col("channel") != "remote")
    return file_audits.scan_files(files, LOCAL).drop(COMMENT_COLUMN)


def scan_remote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse remote CSV files into one table of strings, truncating lines at the comment column."""
    files = _read_csv_files(spark, data_dir).filter(col("channel") == "remote")
    return file_audits.scan_files(files, REMOTE)


def count_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV file's short and over-long rows, and how many rows each policy would keep."""
    return file_audits.count_malformed_records(_read_csv_files(spark, data_dir))


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each CSV file would load, and report the reason if not."""
    return file_audits.validate_files(_read_csv_files(spark, data_dir))


def compare_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the local and remote dialects parse each CSV file."""
    return file_audits.compare_dialects(_read_csv_files(spark, data_dir))


def cut_lines_at_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate bulk file lines, removing the comment column and everything after it."""
    return records.truncate_lines_at_comment(read_table(spark, data_dir, "bulk_lines"))


def assemble_bulk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble bulk file lines into records, handling quoted multiline comments."""
    return records.assemble_records(read_table(spark, data_dir, "bulk_lines"))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).filter(is_csv("path"))


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "imported_files")
