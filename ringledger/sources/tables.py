"""Parquet source tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.schema import (
    CALL_SCHEMA,
    LANDING_SCHEMA,
    LEDGER_SCHEMA,
    RAW_CALL_SCHEMA,
)
from ringledger.storage import escape_glob

SCHEMAS = {
    "feeds": "feed_id bigint, channel string, folder string, file_suffix string",
    "landing_files": LANDING_SCHEMA,
    "ingest_requests": "request_id bigint, route string, target string, requested_at timestamp_ntz",
    "raw_calls": RAW_CALL_SCHEMA,
    "bulk_lines": "line_id bigint, file_name string, line string",
    "call_logs": CALL_SCHEMA,
    "imported_files": LEDGER_SCHEMA,
    "export_requests": (
        "export_id bigint, kind string, lower_bound string, upper_bound string, "
        "requested_at timestamp_ntz"
    ),
    "charset_samples": "sample_id bigint, content binary, charset string, held_out boolean",
    "file_blocks": (
        "block_id bigint, path string, channel string, stated_charset string, "
        "byte_offset bigint, content binary"
    ),
    "file_locks": (
        "lock_id bigint, path string, locked_from timestamp_ntz, locked_until timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )
