"""Plans that load deliveries into a warehouse."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from ringledger.functions.charsets import SOURCE_CHARSETS
from ringledger.jobs import export, ingest
from ringledger.jobs.loading import (
    PendingLoad,
    resume_pending_loads,
    write_pending_files,
    filter_successful,
)
from ringledger.operators.charset_model import CharsetDetector
from ringledger.operators.skew import lookup_join
from ringledger.plans.defaults import (
    FIRST_OPEN_DAY,
    LAST_OPEN_DAY,
    RUN_DATE,
    RUN_TIME,
    export_folder,
    create_warehouse,
)
from ringledger.schema import CALL_COLUMNS, CALL_SALT_COLUMNS
from ringledger.sinks.warehouse import Warehouse
from ringledger.sources.archive import ArchiveZone
from ringledger.sources.dialects import (
    BY_CHANNEL,
    LOCAL_WITH_COMMENTS,
    QUARANTINING,
    StatedCharset,
)
from ringledger.sources.landing import TableZone
from ringledger.sources.tables import read_table


def ingest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process ingest requests for a file or folder and return each file's outcome."""
    outcomes = ingest.ingest_paths(
        create_warehouse(spark, data_dir),
        _read_requests(spark, data_dir, "path"),
        _landing_zone(spark, data_dir),
    )
    return outcomes.select(
        "request_id", "path", "file_name", "status", "row_count", "message"
    )


def ingest_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process ingest requests for monthly folders, also reporting folders without CSV files."""
    requests = _read_requests(spark, data_dir, "monthly")
    outcomes = ingest.ingest_month_folders(
        create_warehouse(spark, data_dir), requests, _landing_zone(spark, data_dir)
    )
    return outcomes.select("request_id", "path", "status", "row_count")


def ingest_remote_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process ingest requests for remote files and return each file's outcome and charset."""
    outcomes = ingest.ingest_remote_paths(
        create_warehouse(spark, data_dir),
        _read_requests(spark, data_dir, "remote"),
        _landing_zone(spark, data_dir),
    )
    return outcomes.select(
        "request_id", "file_name", "status", "row_count", "encoding", "message"
    )


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files in order of arrival."""
    uploads = _read_landing_files(spark, data_dir).filter(col("channel") == "upload")
    outcomes = ingest.ingest_uploads(
        create_warehouse(spark, data_dir), uploads, TableZone(uploads)
    )
    return outcomes.select("path", "file_name", "status", "row_count", "message")


def ingest_local_yesterday(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the previous day's files from local feeds and report any that are missing."""
    feeds = read_table(spark, data_dir, "feeds")
    outcomes = ingest.ingest_local_yesterday(
        create_warehouse(spark, data_dir),
        feeds,
        run_date,
        _daily_landing_zone(spark, data_dir, run_date),
    )
    return outcomes.select("feed_id", "path", "status", "row_count")


def ingest_remote_yesterday(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the previous day's files from remote feeds and report the reason for any failure."""
    feeds = read_table(spark, data_dir, "feeds")
    outcomes = ingest.ingest_remote_yesterday(
        create_warehouse(spark, data_dir),
        feeds,
        run_date,
        _daily_landing_zone(spark, data_dir, run_date),
    )
    return outcomes.select(
        "feed_id", "file_name", "status", "row_count", "encoding", "message"
    )


def retry_locked_files(
    spark: SparkSession, data_dir: str, start: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily load of remote feeds, retrying every 20 minutes while a file is locked."""
    attempts = ingest.plan_previous_day_attempts(
        read_table(spark, data_dir, "feeds"), "remote", start.date()
    )
    outcomes = ingest.replay_retries_from_lock_log(
        create_warehouse(spark, data_dir),
        attempts,
        read_table(spark, data_dir, "file_locks"),
        start,
        _daily_landing_zone(spark, data_dir, start.date()),
    )
    return outcomes.select("feed_id", "status", "tries", "last_try", "row_count")


def backfill_missed_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_OPEN_DAY,
    last_day: date = LAST_OPEN_DAY,
) -> DataFrame:
    """Backfill every feed's files for a date range after an outage."""
    feeds = read_table(spark, data_dir, "feeds")
    outcomes = ingest.backfill_days(
        create_warehouse(spark, data_dir),
        feeds,
        first_day,
        last_day,
        _landing_zone(spark, data_dir),
    )
    return outcomes.select("feed_id", "file_day", "status", "row_count")


def ingest_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the local files with their comments, less over-long rows; returns the new calls."""
    warehouse = create_warehouse(spark, data_dir)
    files = _read_landing_files(spark, data_dir).filter(col("channel") == "local")
    ingest.ingest_pending(warehouse, files, TableZone(files), LOCAL_WITH_COMMENTS)
    return warehouse.loaded_calls()


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending files and return the full quarantined copies of rows with extra fields."""
    warehouse = create_warehouse(spark, data_dir)
    files = _read_landing_files(spark, data_dir)
    ingest.ingest_pending(warehouse, files, TableZone(files), QUARANTINING)
    return warehouse.quarantine().select("ingest_file", "row_no", "line")


def ingest_staged_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows that are already split into fields and return each file's outcome."""
    raw_calls = read_table(spark, data_dir, "raw_calls")
    outcomes = ingest.ingest_staged_calls(create_warehouse(spark, data_dir), raw_calls)
    return outcomes.select("file_name", "status", "row_count", "fault_count")


def ingest_bulk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load very large files from the ``bulk_lines`` table and return the new calls."""
    warehouse = create_warehouse(spark, data_dir)
    ingest.ingest_bulk_files(warehouse, read_table(spark, data_dir, "bulk_lines"))
    return warehouse.loaded_calls()


def ingest_oversized_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived files from their blocks using declared charsets and return the new calls."""
    warehouse = create_warehouse(spark, data_dir)
    archive = _archive_zone(spark, data_dir)
    ingest.ingest_archive(warehouse, archive, BY_CHANNEL.with_charsets(StatedCharset()))
    return warehouse.loaded_calls()


def ingest_detected_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a charset detector and load the archived files using the detected charsets.

    Returns the new calls, each with its file's ``encoding``.
    """
    samples = read_table(spark, data_dir, "charset_samples")
    is_training = ~col("held_out") & col("charset").isin(*SOURCE_CHARSETS)
    dialect = BY_CHANNEL.with_charsets(CharsetDetector.fit(samples.filter(is_training)))
    warehouse = create_warehouse(spark, data_dir)
    loaded = filter_successful(
        ingest.ingest_archive(warehouse, _archive_zone(spark, data_dir), dialect)
    )
    files = loaded.select(
        col("file_name").alias("ingest_file"), "encoding", "row_count"
    )
    calls = warehouse.loaded_calls()
    calls = lookup_join(
        calls, files, "ingest_file", spread_by=CALL_SALT_COLUMNS, sizes=files
    )
    return calls.select(*CALL_COLUMNS, "encoding")


def ingest_concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two concurrent loads that both write all pending files, then race to commit.

    The loads share only the warehouse folder. Returns each entry of the final ledger, with its row
    count and the number of loads that reported success for its file name.
    """
    root = create_warehouse(spark, data_dir).root
    files = _read_landing_files(spark, data_dir)

    def stage_load(_: int) -> PendingLoad:
        attempts = ingest.plan_csv_attempts_by_path(files)
        return write_pending_files(
            Warehouse(spark, root), attempts, TableZone(files), BY_CHANNEL
        )

    with ThreadPoolExecutor(2) as pool:
        pending_loads = list(pool.map(stage_load, range(2)))
        first_outcomes, second_outcomes = pool.map(PendingLoad.commit, pending_loads)

    warehouse = Warehouse(spark, root)
    success_counts = (
        filter_successful(first_outcomes.unionByName(second_outcomes))
        .groupBy("file_name")
        .count()
    )
    row_counts = warehouse.calls().groupBy("ingest_file").count()
    return (
        warehouse.ledger()
        .join(success_counts.toDF("file_name", "success_count"), "file_name", "left")
        .join(row_counts.toDF("file_name", "row_count"), "file_name", "left")
        .select("file_name", "import_id", "success_count", "row_count")
        .fillna(0)
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from a load interrupted before its ledger commit.

    The second run recovers from the warehouse folder alone. It completes the interrupted load and
    ingests any files still pending. Returns the committed rows of the call table.
    """
    warehouse = create_warehouse(spark, data_dir)
    files = _read_landing_files(spark, data_dir)
    write_pending_files(
        warehouse, ingest.plan_csv_attempts_by_path(files), TableZone(files), BY_CHANNEL
    )

    reopened_warehouse = Warehouse(spark, warehouse.root)
    resume_pending_loads(reopened_warehouse)
    ingest.ingest_pending(reopened_warehouse, files, TableZone(files))
    return reopened_warehouse.committed_calls()


def ingest_then_export_week(
    spark: SparkSession, data_dir: str, week: str = "53", output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: load all pending files and export one week's calls."""
    warehouse = create_warehouse(spark, data_dir)
    files = _read_landing_files(spark, data_dir)
    ingest.ingest_pending(warehouse, files, TableZone(files))
    return export.export_week(
        warehouse.calls, week, export_folder(spark, output_dir)
    ).rows


def reload_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rows of files redelivered after loading and report old and new row counts."""
    files = _read_landing_files(spark, data_dir)
    outcomes = ingest.reload_redelivered(
        create_warehouse(spark, data_dir), files, TableZone(files)
    )
    return outcomes.select("file_name", "path", "status", "rows_before", "rows_after")


def compact_call_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the redelivered files, compact the table and return every row still stored."""
    warehouse = create_warehouse(spark, data_dir)
    files = _read_landing_files(spark, data_dir)
    ingest.reload_redelivered(warehouse, files, TableZone(files))
    warehouse.compact()
    return warehouse.stored_calls()


def ledger_insert_if_absent(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert staged file names into the ledger if absent and return it with new entries flagged."""
    warehouse = create_warehouse(spark, data_dir)
    existing_names = warehouse.loaded_names().withColumn("was_there", lit(True))
    warehouse.enter(read_table(spark, data_dir, "raw_calls"), run_time)
    return (
        warehouse.ledger()
        .join(existing_names, "file_name", "left")
        .select(
            "file_name", "import_id", "imported_at", isnull("was_there").alias("is_new")
        )
    )


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _landing_zone(spark: SparkSession, data_dir: str) -> TableZone:
    return TableZone(_read_landing_files(spark, data_dir))


def _daily_landing_zone(
    spark: SparkSession, data_dir: str, run_date: date
) -> TableZone:
    """Filter to paths containing the previous day's date so the Parquet scan can skip the rest."""
    is_previous_day = col("path").contains(f"/{run_date - timedelta(days=1)}")
    return TableZone(_read_landing_files(spark, data_dir).filter(is_previous_day))


def _archive_zone(spark: SparkSession, data_dir: str) -> ArchiveZone:
    return ArchiveZone(read_table(spark, data_dir, "file_blocks"))


def _read_requests(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_requests").filter(col("route") == route)
