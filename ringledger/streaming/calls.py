"""Streaming jobs on raw call rows. They keep no per-key state, so late rows are never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ringledger.jobs.export import by_daily_export, daily_export_name
from ringledger.operators.cleaning import clean_and_count_errors, to_calls
from ringledger.operators.slices import reporting_view
from ringledger.schema import CALL_COLUMNS, CALL_SCHEMA, COMMENT_COLUMN, RAW_CALL_SCHEMA
from ringledger.sinks.csv_exports import (
    append_to_exports,
    compact_exports,
    stage_exports,
)
from ringledger.storage import materialize, read_parquet, scratch_folder
from ringledger.streaming.runner import StreamingJob

_CLASSIFIED_ROW_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        *CALL_SCHEMA,
        StructField("raw", RAW_CALL_SCHEMA),
        StructField("part", StringType()),
    ]
)

_DAY_SCHEMA = StructType(
    [
        StructField("call_day", DateType()),
        StructField("row_count", LongType()),
        StructField("last_call", TimestampNTZType()),
        StructField("last_received", TimestampNTZType()),
    ]
)


class CallCleaningJob(StreamingJob):
    """Cleans raw rows into a table and quarantines rows with invalid integers unchanged.

    The table and the quarantine are partitions of one file sink, so a batch commits to both
    atomically.
    """

    def calls(self) -> DataFrame:
        return self._part("calls").select("row_id", *CALL_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._part("quarantine").select("raw.*")

    def _part(self, partition: str) -> DataFrame:
        return self._read("rows", _CLASSIFIED_ROW_SCHEMA).filter(
            col("part") == partition
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        raw_calls = stream.withColumns(
            {
                "raw": struct(*RAW_CALL_SCHEMA.names),
                COMMENT_COLUMN: lit(None).cast("string"),
            }
        ).withColumnRenamed("file_name", "ingest_file")
        has_errors = col("fault_count") > 0
        classified_rows = clean_and_count_errors(
            raw_calls, keep=["ingest_file"]
        ).select(
            "row_id",
            *CALL_COLUMNS,
            when(has_errors, col("raw")).alias("raw"),
            when(has_errors, "quarantine").otherwise("calls").alias("part"),
        )
        writer = classified_rows.writeStream.format("parquet").partitionBy("part")
        return writer.option("path", f"{self.folder}/rows")


class DailyExportJob(StreamingJob):
    """Maintains one CSV export per call day under ``<folder>/exports``.

    Each batch appends files to the affected days' exports, so a late call adds one small file
    instead of rewriting its day. Files are staged first, and a replay moves only those remaining.
    A day with more than ``spare_files`` small files is compacted into larger ones.
    """

    def __init__(self, spark: SparkSession, folder: str, spare_files: int = 64):
        super().__init__(spark, folder)
        self.spare_files = spare_files

    def summary(self) -> DataFrame:
        """Return each day's exported row count, latest call time and latest arrival time."""
        return (
            self._read("days", _DAY_SCHEMA)
            .groupBy("call_day")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.max("last_call").alias("last_call"),
                F.max("last_received").alias("last_received"),
            )
        )

    def export_batch(self, raw_calls: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as scratch:
            calls = materialize(to_calls(raw_calls, "received_at"), f"{scratch}/calls")
            daily_stats = (
                reporting_view(calls)
                .filter(isnotnull("call_day"))
                .groupBy("call_day")
                .agg(
                    count("*").alias("row_count"),
                    F.max("datetime_appel").alias("last_call"),
                    F.max("received_at").alias("last_received"),
                )
            )
            stats_path = self._once("days", batch_id, daily_stats.write.parquet)
            daily_stats = read_parquet(calls.sparkSession, stats_path, _DAY_SCHEMA)
            export_rows = by_daily_export(calls.drop("received_at"), daily_stats)
            staging_path = self._once(
                "staged", batch_id, partial(stage_exports, export_rows)
            )
        names = daily_stats.select(daily_export_name())
        export_root = f"{self.folder}/exports"
        append_to_exports(staging_path, names, export_root)
        compact_exports(
            f"{staging_path}/merged", names, export_root, CALL_SCHEMA, self.spare_files
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.export_batch)
