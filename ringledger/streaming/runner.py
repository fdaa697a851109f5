"""Base class for streaming jobs, providing checkpointing and two trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ringledger.storage import Location, empty_table, read_parquet, scratch_folder


class StreamingJob(ABC):
    """A job that stores all its state under ``folder``, so a new instance resumes from there."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._checkpointed(stream).trigger(availableNow=True).start().awaitTermination()

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch every ``interval``."""
        return self._checkpointed(stream).trigger(processingTime=interval).start()

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        return self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{table}"
        if Location(self.spark, path).exists():
            return read_parquet(self.spark, path, schema).select(*schema.names)
        return empty_table(self.spark, schema)

    def _once(self, table: str, batch_id: int, write: Callable[[str], None]) -> str:
        """Idempotently write a batch's partition, skipping it if it exists, and return its path."""
        path = f"{self.folder}/{table}/batch={batch_id}"
        if not Location(self.spark, path).exists():
            with scratch_folder(self.spark, inside=self.folder) as scratch:
                write(f"{scratch}/part")
                Location(self.spark, f"{scratch}/part").move_to(
                    Location(self.spark, path)
                )
        return path
