"""Idempotent ingestion jobs that load delivered files into a warehouse, once per file name.

The jobs use the load logic in ``jobs.loading`` and return its outcomes, one row per attempt. They
read from the file system unless given another ``zone``. An invalid file loads no rows and does not
block other files, and rerunning a job loads only the files that have not been loaded yet.
"""

import logging
import time
from collections.abc import Callable
from datetime import date, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from ringledger.functions.dates import interval_since_year_one, timestamp_ntz_literal
from ringledger.functions.paths import file_name, is_csv
from ringledger.jobs.loading import (
    make_file_reader,
    load_files,
    with_file_name,
    stage_rows,
    write_pending_load,
    append_rows,
)
from ringledger.operators.feeds import list_expected_files
from ringledger.operators.locks import count_lock_retries
from ringledger.operators.skew import lookup_join, salted_left_join
from ringledger.operators.validation import (
    validate_rows,
    compute_file_verdicts,
    verdict_message,
)
from ringledger.schema import COMMENT_COLUMN, EXPECTED_COLUMNS
from ringledger.sinks.warehouse import Warehouse, new_load_id
from ringledger.sources.archive import ArchiveZone
from ringledger.sources.bulk_files import read_lines
from ringledger.sources.dialects import BY_CHANNEL, LOCAL, REMOTE, AnyDialect
from ringledger.sources.folders import FolderZone, list_tree
from ringledger.sources.landing import FileSource, LandingZone
from ringledger.storage import (
    materialize,
    new_work_folder,
    read_parquet,
    scratch_folder,
)

logger = logging.getLogger(__name__)

DEFAULT_ZONE = FolderZone()

# Delay between retries, giving the source system time to release a file lock.
RETRY_INTERVAL = timedelta(minutes=20)

# A single path, or a DataFrame with ``request_id`` (processing order) and ``target`` columns.
Requests = str | DataFrame


def ingest_paths(
    warehouse: Warehouse,
    requests: Requests,
    zone: LandingZone = DEFAULT_ZONE,
    dialect: AnyDialect = LOCAL,
) -> DataFrame:
    """Load each target: a folder's CSV files (non-recursive), or one file with any extension."""
    attempts_df = plan_path_attempts(warehouse.spark, requests, zone)
    return mark_not_found_as_error(load_files(warehouse, attempts_df, zone, dialect))


def ingest_month_folders(
    warehouse: Warehouse,
    requests: Requests,
    zone: LandingZone = DEFAULT_ZONE,
    dialect: AnyDialect = LOCAL,
) -> DataFrame:
    """Load files matching ``*.csv`` in each target folder; report folders with none as ``empty``.

    As with a shell glob, matching is case-sensitive and skips dotfiles.
    """
    requests = _requests_to_df(warehouse.spark, requests)
    name = file_name("path")
    listing_df = _list_targets(requests, zone)
    is_match = name.endswith(".csv") & ~name.startswith(".")
    attempts_df = _join_listing_to_requests(
        listing_df.filter(is_match | col("is_unlistable")), requests
    )
    outcomes_df = mark_not_found_as_error(
        load_files(warehouse, _with_request_order(attempts_df), zone, dialect)
    )
    unmatched_df = requests.join(
        outcomes_df.select("request_id").distinct(), "request_id", "left_anti"
    )
    empty_folders_df = unmatched_df.select(
        "request_id", col("target").alias("path"), lit("empty").alias("status")
    )
    return outcomes_df.unionByName(empty_folders_df, allowMissingColumns=True)


def ingest_remote_paths(
    warehouse: Warehouse,
    requests: Requests,
    zone: LandingZone = DEFAULT_ZONE,
    dialect: AnyDialect = REMOTE,
) -> DataFrame:
    """Load each target as one file. The remote dialect truncates lines at the comment column."""
    attempts_df = plan_target_attempts(warehouse.spark, requests)
    return mark_not_found_as_error(load_files(warehouse, attempts_df, zone, dialect))


def ingest_uploads(
    warehouse: Warehouse,
    uploads: str | DataFrame,
    zone: LandingZone = DEFAULT_ZONE,
    dialect: AnyDialect = LOCAL,
) -> DataFrame:
    """Load uploaded files in arrival order, regardless of extension.

    ``uploads`` is either a drop folder, which is listed recursively, or a DataFrame with ``path``
    and ``modified_at`` columns.
    """
    if isinstance(uploads, str):
        uploads = list_tree(warehouse.spark, uploads)
    return mark_not_found_as_error(
        load_files(warehouse, plan_attempts_by_arrival(uploads), zone, dialect)
    )


def ingest_pending(
    warehouse: Warehouse,
    files_df: DataFrame,
    zone: FileSource = DEFAULT_ZONE,
    dialect: AnyDialect = BY_CHANNEL,
) -> DataFrame:
    """Load the first valid CSV file, in path order, for each new file name in a listing."""
    return load_files(warehouse, plan_csv_attempts_by_path(files_df), zone, dialect)


def ingest_archive(
    warehouse: Warehouse, archive: ArchiveZone, dialect: AnyDialect = BY_CHANNEL
) -> DataFrame:
    """Load the first valid archived file, in path order, for each new name with any extension."""
    with scratch_folder(warehouse.spark) as scratch_dir:
        # Materialize the listing: the load reads it twice, and computing it scans the full archive.
        files_df = materialize(archive.files(), f"{scratch_dir}/files")
        return load_files(
            warehouse, files_df.withColumn("turn", col("path")), archive, dialect
        )


def ingest_local_yesterday(
    warehouse: Warehouse,
    feeds_df: DataFrame,
    run_date: date,
    zone: LandingZone = DEFAULT_ZONE,
    dialect: AnyDialect = LOCAL,
) -> DataFrame:
    """Load each local feed's file for the day before ``run_date``.

    A missing file is reported as ``not_found``, even if its name was already loaded.
    """
    outcomes_df = load_files(
        warehouse,
        plan_previous_day_attempts(feeds_df, "local", run_date),
        zone,
        dialect,
    )
    is_skipped = col("status") == "skipped"
    present_df = zone.locate(outcomes_df.filter(is_skipped)).withColumn(
        "is_present", lit(True)
    )
    status = when(is_skipped & isnull("is_present"), "not_found").otherwise(
        col("status")
    )
    joined_df = salted_left_join(outcomes_df, present_df, "path", "feed_id")
    return joined_df.withColumn("status", status).drop("is_present")


def ingest_remote_yesterday(
    warehouse: Warehouse,
    feeds_df: DataFrame,
    run_date: date,
    zone: LandingZone = DEFAULT_ZONE,
    dialect: AnyDialect = REMOTE,
) -> DataFrame:
    """Load each remote feed's file for the previous day. A later run can retry failed files."""
    attempts_df = plan_previous_day_attempts(feeds_df, "remote", run_date)
    return mark_not_found_as_error(load_files(warehouse, attempts_df, zone, dialect))


def backfill_days(
    warehouse: Warehouse,
    feeds_df: DataFrame,
    start_date: date,
    end_date: date,
    zone: LandingZone = DEFAULT_ZONE,
    dialect: AnyDialect = BY_CHANNEL,
) -> DataFrame:
    """Backfill every feed's files for an inclusive date range in a single pass."""
    return load_files(
        warehouse, plan_daily_attempts(feeds_df, start_date, end_date), zone, dialect
    )


def retry_locked_files(
    warehouse: Warehouse,
    attempts_df: DataFrame,
    zone: LandingZone = DEFAULT_ZONE,
    dialect: AnyDialect = REMOTE,
    interval: timedelta = RETRY_INTERVAL,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Load remote files, retrying locked ones at a fixed interval until none remain.

    A file is considered locked while read permission is denied. Other failures are not transient
    and are not retried. The ``tries`` column holds the number of attempts for each file.
    """
    spark = warehouse.spark
    report_dir = new_work_folder(spark, "retries")
    pending_df = attempts_df.withColumn("first_turn", col("turn"))
    for tries in count(1):
        outcomes_df = mark_not_found_as_error(
            load_files(warehouse, pending_df, zone, dialect)
        )
        is_locked = equal_null("verdict", lit("locked"))
        done_df = (
            outcomes_df.filter(~is_locked)
            .drop("first_turn")
            .withColumn("tries", lit(tries))
        )
        done_df.write.parquet(report_dir, mode="append")

        locked_df = outcomes_df.filter(is_locked).withColumn("turn", col("first_turn"))
        pending_df = locked_df.select(*pending_df.columns)
        locked_count = pending_df.count()
        if not locked_count:
            return read_parquet(spark, report_dir, done_df.schema)
        logger.warning(
            "%d files are locked; trying again in %s", locked_count, interval
        )
        sleep(interval.total_seconds())


def replay_retries_from_lock_log(
    warehouse: Warehouse,
    attempts_df: DataFrame,
    locks_df: DataFrame,
    start_time: datetime,
    zone: FileSource,
    interval: timedelta = RETRY_INTERVAL,
) -> DataFrame:
    """Replay ``retry_locked_files`` from ``start_time`` as a single load, using a known lock log.

    Adds the attempt count (``tries``) and the last attempt time (``last_try``). File names already
    in the ledger get zero attempts. A file that would be locked on every attempt gets the status
    ``waiting`` and is not added to the ledger.
    """
    loaded_df = warehouse.loaded_names().withColumn("was_loaded", lit(True))
    schedule_df = salted_left_join(
        with_file_name(attempts_df),
        count_lock_retries(locks_df, start_time, interval),
        "path",
        "turn",
    )
    schedule_df = salted_left_join(schedule_df, loaded_df, "file_name", "turn")
    schedule_df = materialize(
        schedule_df.fillna({"retries": 0, "is_never_free": False, "was_loaded": False})
    )

    is_waiting = col("is_never_free") & ~col("was_loaded")
    retries = col("retries")
    ready_df = schedule_df.filter(~is_waiting).withColumn(
        "turn", struct(retries, "turn")
    )
    attempted_df = mark_not_found_as_error(
        load_files(warehouse, ready_df, zone, REMOTE)
    ).withColumns(
        {
            "tries": when(col("was_loaded"), 0).otherwise(retries + 1),
            "last_try": when(
                ~col("was_loaded"),
                timestamp_ntz_literal(start_time) + retries * lit(interval),
            ),
        }
    )
    waiting_df = schedule_df.filter(is_waiting).withColumn("status", lit("waiting"))
    outcomes_df = attempted_df.unionByName(waiting_df, allowMissingColumns=True)
    return outcomes_df.drop("turn", "retries", "is_never_free", "was_loaded")


def ingest_staged_calls(warehouse: Warehouse, raw_calls_df: DataFrame) -> DataFrame:
    """Load rows that are already split into columns, atomically per ``file_name``."""
    null_string = lit(None).cast("string")
    rows_df = raw_calls_df.select(
        col("file_name").alias("path"), col("row_id").alias("row_no"), *EXPECTED_COLUMNS
    ).withColumns(
        {
            COMMENT_COLUMN: null_string,
            "encoding": null_string,
            "header_fault": null_string,
            "dropped_rows": lit(0),
            "is_broken": lit(False),
        }
    )

    def read_rows(pending_df: DataFrame, _scratch_dir: str) -> DataFrame:
        return validate_rows(
            lookup_join(
                rows_df, pending_df.select("path"), "path", "left_semi", ["row_no"]
            )
        )

    return write_pending_load(
        warehouse, _plan_attempts_by_file_name(raw_calls_df), read_rows
    ).commit()


def ingest_bulk_files(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Load very large files from a DataFrame of their lines, atomically per file."""

    def read_rows(pending_df: DataFrame, scratch_dir: str) -> DataFrame:
        pending_lines_df = lookup_join(
            lines_df,
            pending_df.select("file_name"),
            "file_name",
            "left_semi",
            ["line_id"],
        )
        return stage_rows(read_lines(pending_lines_df, scratch_dir), LOCAL, scratch_dir)

    return write_pending_load(
        warehouse, _plan_attempts_by_file_name(lines_df), read_rows
    ).commit()


def reload_redelivered(
    warehouse: Warehouse,
    files_df: DataFrame,
    zone: FileSource = DEFAULT_ZONE,
    dialect: AnyDialect = BY_CHANNEL,
) -> DataFrame:
    """Replace the rows of each file that has been redelivered since it was loaded.

    Only the latest redelivery per file name is used, and an invalid one leaves existing rows
    unchanged. The ledger records the redelivery's modification time, so reruns are idempotent.
    """
    load_id = new_load_id()
    is_valid = equal_null("verdict", lit("sound"))
    rows_before = coalesce("count", lit(0))
    with scratch_folder(warehouse.spark) as scratch_dir:
        latest_df = materialize(
            _get_latest_redeliveries(files_df, warehouse.ledger()),
            f"{scratch_dir}/latest",
        )
        rows_df = make_file_reader(zone, dialect)(latest_df, scratch_dir)
        row_counts_df = (
            warehouse.calls().groupBy(col("ingest_file").alias("file_name")).count()
        )
        outcomes_df = (
            latest_df.join(compute_file_verdicts(rows_df, "encoding"), "path", "left")
            .join(row_counts_df, "file_name", "left")
            .select(
                *latest_df.columns,
                "verdict",
                when(is_valid, "replaced").otherwise("error").alias("status"),
                verdict_message(coalesce("verdict", lit("absent"))).alias("message"),
                *(
                    when(is_valid, col(name)).alias(name)
                    for name in ("row_count", "encoding")
                ),
                rows_before.alias("rows_before"),
                when(is_valid, col("row_count"))
                .otherwise(rows_before)
                .alias("rows_after"),
            )
        )
        outcomes_df = warehouse.append_outcomes(outcomes_df, load_id)
        replaced_df = outcomes_df.filter(is_valid)
        append_rows(warehouse, rows_df, replaced_df, load_id)
    warehouse.supersede(
        replaced_df.withColumnRenamed("modified_at", "imported_at"), load_id
    )
    return outcomes_df


def validate_tree(
    spark: SparkSession,
    folder: str,
    channel: str = "local",
    dialect: AnyDialect = BY_CHANNEL,
) -> DataFrame:
    """Return the ``verdict`` for each CSV file of any size in a directory tree, without loading."""
    with scratch_folder(spark) as scratch_dir:
        fetched = DEFAULT_ZONE.fetch(
            filter_csv_files(list_tree(spark, folder, channel)), scratch_dir
        )
        return materialize(
            compute_file_verdicts(validate_rows(fetched.rows(dialect, scratch_dir)))
        )


def filter_csv_files(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to CSV files, keeping unlistable folders so that they are reported."""
    is_unlistable = (
        col("is_unlistable") if "is_unlistable" in listing_df.columns else lit(False)
    )
    return listing_df.filter(is_csv("path") | is_unlistable).drop("is_unlistable")


def plan_path_attempts(
    spark: SparkSession, requests: Requests, zone: LandingZone
) -> DataFrame:
    """Plan a load attempt per target, expanding folders to their CSV files (non-recursive)."""
    requests = _requests_to_df(spark, requests)
    listing_df = _list_targets(requests, zone)
    folders_df = listing_df.select("target", lit(True).alias("is_folder")).distinct()
    file_requests_df = salted_left_join(
        requests, folders_df, "target", "request_id"
    ).filter(isnull("is_folder"))
    expanded_df = _join_listing_to_requests(filter_csv_files(listing_df), requests)
    return _with_request_order(
        expanded_df.union(file_requests_df.select("request_id", "target"))
    )


def plan_target_attempts(spark: SparkSession, requests: Requests) -> DataFrame:
    """Plan load attempts in request order, treating each target as a single file."""
    return _with_request_order(
        _requests_to_df(spark, requests).withColumnRenamed("target", "path")
    )


def plan_attempts_by_arrival(files_df: DataFrame) -> DataFrame:
    """Plan load attempts for the listed files in arrival order."""
    return files_df.drop("content").withColumn("turn", struct("modified_at", "path"))


def plan_csv_attempts_by_path(files_df: DataFrame) -> DataFrame:
    """Plan load attempts for the listed CSV files in path order."""
    return filter_csv_files(files_df).drop("content").withColumn("turn", col("path"))


def plan_daily_attempts(
    feeds_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Plan load attempts for the feeds' daily files, ordered by date and then by feed."""
    return list_expected_files(feeds_df, start_date, end_date).select(
        "feed_id",
        "file_day",
        "channel",
        "path",
        struct("file_day", "feed_id").alias("turn"),
    )


def plan_previous_day_attempts(
    feeds_df: DataFrame, channel: str, run_date: date
) -> DataFrame:
    """Plan load attempts for a channel's expected files for the day before ``run_date``."""
    file_date = run_date - timedelta(days=1)
    return plan_daily_attempts(
        feeds_df.filter(col("channel") == channel), file_date, file_date
    )


def mark_not_found_as_error(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.replace("not_found", "error", subset=["status"])


def _with_request_order(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.withColumn("turn", struct("request_id", "path"))


def _plan_attempts_by_file_name(df: DataFrame) -> DataFrame:
    name = col("file_name")
    return df.select(name).distinct().withColumns({"path": name, "turn": name})


def _requests_to_df(spark: SparkSession, requests: Requests) -> DataFrame:
    if isinstance(requests, str):
        target = lit(requests.rstrip("/")).alias("target")
        return spark.range(1, 2).select(col("id").alias("request_id"), target)
    return requests.select("request_id", "target")


def _list_targets(requests_df: DataFrame, zone: LandingZone) -> DataFrame:
    """List the contents of each folder ``target``, one row per ``path``."""
    listing_df = zone.list_folders(requests_df.select(col("target").alias("folder")))
    return listing_df.withColumnRenamed("folder", "target")


def _join_listing_to_requests(
    listing_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    return lookup_join(listing_df, requests_df, "target", spread_by=["path"]).select(
        "request_id", "path"
    )


def _get_latest_redeliveries(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    listing_df = files_df.drop("content")
    modified_at = col("modified_at")
    latest_first_key = struct(-interval_since_year_one(modified_at), "path")
    return (
        listing_df.groupBy(file_name("path").alias("file_name"))
        .agg(min_by(struct(*listing_df.columns), latest_first_key).alias("file"))
        .select("file_name", "file.*")
        .join(ledger_df, "file_name")
        .filter(modified_at > col("imported_at"))
        .drop("imported_at")
    )
