"""Plans that replay a table through a streaming job, restarting the job for each wave of input."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringledger.functions.dates import interval_since_year_one
from ringledger.plans.defaults import create_warehouse
from ringledger.sinks.warehouse import Warehouse
from ringledger.sources.tables import read_table
from ringledger.storage import new_work_folder, scratch_folder
from ringledger.streaming.calls import CallCleaningJob, DailyExportJob
from ringledger.streaming.files import FileIngest
from ringledger.streaming.replay import Replay
from ringledger.streaming.runner import StreamingJob

_DEFAULT_WAVES = 3


def stream_ingest_files(
    spark: SparkSession, data_dir: str, waves: int = _DEFAULT_WAVES
) -> DataFrame:
    """Load the landing zone's files in arrival order and return each file's outcome."""
    job = FileIngest(
        create_warehouse(spark, data_dir), new_work_folder(spark, "stream")
    )
    with scratch_folder(spark) as input_dir:
        _run_waves(job, _replay_arrivals(spark, data_dir, input_dir, waves), waves)
    return job.outcomes().select("path", "file_name", "status", "row_count")


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the second micro-batch, then restart after more files arrive.

    The job recovers from its work folder and the warehouse folder alone. Returns the loaded calls.
    """
    root = create_warehouse(spark, data_dir).root
    work_dir = new_work_folder(spark, "stream")
    with scratch_folder(spark) as input_dir:
        replay = _replay_arrivals(spark, data_dir, input_dir, waves=3)
        _run_waves(FileIngest(Warehouse(spark, root), work_dir), replay)
        # With too few distinct arrival times a wave is empty, so there is no batch to fail.
        if replay.deliver_next():
            _run_until_failure(
                _StoppingFileIngest(Warehouse(spark, root), work_dir), replay
            )
        _run_waves(FileIngest(Warehouse(spark, root), work_dir), replay)
    return Warehouse(spark, root).loaded_calls()


def stream_clean_calls(
    spark: SparkSession, data_dir: str, waves: int = _DEFAULT_WAVES
) -> DataFrame:
    """Clean the raw rows as a stream and return the output table, which excludes invalid rows."""
    job = CallCleaningJob(spark, new_work_folder(spark, "stream"))
    with scratch_folder(spark) as input_dir:
        _run_waves(job, _replay_raw_calls(spark, data_dir, input_dir, waves), waves)
    return job.calls()


def stream_daily_exports(
    spark: SparkSession, data_dir: str, waves: int = _DEFAULT_WAVES
) -> DataFrame:
    """Update the daily exports as raw rows stream in and return one summary row per day."""
    job = DailyExportJob(spark, new_work_folder(spark, "stream"))
    with scratch_folder(spark) as input_dir:
        _run_waves(job, _replay_raw_calls(spark, data_dir, input_dir, waves), waves)
    return job.summary()


class _PlannedStop(Exception):
    pass


class _StoppingFileIngest(FileIngest):
    """Fails after writing a batch's rows, before committing to the ledger or the checkpoint."""

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_batch(batch_df, batch_id)
        raise _PlannedStop(f"batch {batch_id} was stopped for the drill")


def _run_waves(job: StreamingJob, replay: Replay, waves: int = 1) -> None:
    for _ in range(waves):
        replay.deliver_next()
        job.catch_up(replay.stream())


def _run_until_failure(job: _StoppingFileIngest, replay: Replay) -> None:
    try:
        job.catch_up(replay.stream())
    except StreamingQueryException as exc:
        if _PlannedStop.__name__ not in str(exc):
            raise
    else:
        raise RuntimeError("the drill's planned stop did not happen")


def _replay_arrivals(
    spark: SparkSession, data_dir: str, input_dir: str, waves: int
) -> Replay:
    arrival_second = interval_since_year_one(col("modified_at")).cast("bigint")
    return Replay(
        read_table(spark, data_dir, "landing_files"), arrival_second, input_dir, waves
    )


def _replay_raw_calls(
    spark: SparkSession, data_dir: str, input_dir: str, waves: int
) -> Replay:
    raw_calls = read_table(spark, data_dir, "raw_calls")
    return Replay(raw_calls, col("row_id"), input_dir, waves)
