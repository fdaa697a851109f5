"""Ingest files as they arrive, deduplicated by file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ringledger.jobs.ingest import (
    DEFAULT_ZONE,
    plan_attempts_by_arrival,
    filter_csv_files,
)
from ringledger.jobs.loading import PendingLoad, write_pending_files
from ringledger.sinks.warehouse import OUTCOME_SCHEMA, Warehouse
from ringledger.sources.dialects import BY_CHANNEL, AnyDialect
from ringledger.sources.landing import TableZone
from ringledger.storage import materialize, scratch_folder
from ringledger.streaming.runner import StreamingJob

_OUTCOME_SCHEMA = StructType(
    [
        *OUTCOME_SCHEMA,
        StructField("verdict", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("load_id", StringType()),
    ]
)

# Uniquely identifies an arrival. A file corrected in place counts as a new arrival.
_ARRIVAL_KEY = ["path", "modified_at"]
# These errors may resolve without the file changing.
_TRANSIENT_FAULTS = ("locked", "unreadable")


def watch_folder(spark: SparkSession, folder: str, channel: str = "local") -> DataFrame:
    """Return a stream that makes ``FileIngest`` poll a folder tree once per trigger.

    Spark's built-in file source would miss empty, hidden, modified and newly unlocked files.
    Senders must finish writing a file under a different suffix and then rename it.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return ticks.select(
        lit(folder.rstrip("/")).alias("folder"), lit(channel).alias("channel")
    )


class FileIngest(StreamingJob):
    """Runs the batch load on each micro-batch of arrivals: ``path``, ``channel``, ``modified_at``.

    Files are read from the ``content`` column if present, and otherwise from their path. A row with
    a ``folder`` instead expands to the files under it that have no final outcome yet. The ledger is
    the source of truth for what is loaded, so late files are never dropped and other jobs can load
    into the warehouse concurrently.

    A batch writes its rows, records its outcomes, then commits its file names to the ledger. On
    replay, it starts over if no outcomes were recorded, and otherwise only retries the commit.
    """

    def __init__(
        self, warehouse: Warehouse, folder: str, dialect: AnyDialect = BY_CHANNEL
    ):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.dialect = dialect

    def outcomes(self) -> DataFrame:
        """Return the latest outcome for each CSV file arrival."""
        finished = self.warehouse.of_finished_loads(
            self._read("outcomes", _OUTCOME_SCHEMA)
        )
        latest = max_by(struct(*_OUTCOME_SCHEMA.names), "load_id").alias("latest")
        return (
            self.warehouse.confirmed(finished)
            .groupBy(*_ARRIVAL_KEY)
            .agg(latest)
            .select("latest.*")
        )

    def load_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        if load := self.store_batch(arrivals, batch_id):
            load.commit()

    def store_batch(self, arrivals: DataFrame, batch_id: int) -> PendingLoad | None:
        recorded_outcomes = self._read(f"outcomes/batch={batch_id}", _OUTCOME_SCHEMA)
        previous_attempt = recorded_outcomes.select("load_id").first()
        if previous_attempt:
            return PendingLoad(
                self.warehouse, previous_attempt.load_id, recorded_outcomes
            )

        zone = TableZone(arrivals) if "content" in arrivals.columns else DEFAULT_ZONE
        with scratch_folder(self.spark) as scratch:
            if "folder" not in arrivals.columns:
                arrivals = filter_csv_files(arrivals)
            elif (arrivals := self._new_under(arrivals, scratch)).isEmpty():
                return None
            load = write_pending_files(
                self.warehouse, plan_attempts_by_arrival(arrivals), zone, self.dialect
            )
        outcomes = load.outcomes.withColumn("load_id", lit(load.load_id))
        self._once(
            "outcomes", batch_id, outcomes.select(*_OUTCOME_SCHEMA.names).write.parquet
        )
        return load

    def _new_under(self, folders: DataFrame, scratch: str) -> DataFrame:
        is_transient = coalesce(col("verdict").isin(*_TRANSIENT_FAULTS), lit(False))
        final_outcomes = self._read("outcomes", _OUTCOME_SCHEMA).filter(~is_transient)
        listing = filter_csv_files(DEFAULT_ZONE.list_trees(folders, scratch))
        return materialize(
            listing.join(final_outcomes, _ARRIVAL_KEY, "left_anti"), f"{scratch}/new"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.load_batch)
