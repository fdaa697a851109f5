"""Audit the ledger against the call table and the landing zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
)

from ringledger.functions.paths import file_name, is_csv
from ringledger.operators.skew import lookup_join, with_group_min
from ringledger.schema import CALL_SALT_COLUMNS
from ringledger.storage import materialize


def committed_calls(calls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return calls from fully loaded files, with each file's ``imported_at`` timestamp."""
    entries = ledger.select(col("file_name").alias("ingest_file"), "imported_at")
    committed = lookup_join(calls, entries, "ingest_file", spread_by=CALL_SALT_COLUMNS)
    return committed.select(*calls.columns, "imported_at")


def reconcile_ledger(
    calls: DataFrame, ledger: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each file's ``state``: ``loaded``, ``no_rows`` or ``unlogged`` (interrupted load)."""
    row_counts = calls.groupBy(col("ingest_file").alias("file_name")).count()
    landed = files.select(
        file_name("path").alias("file_name"), lit(True).alias("in_landing")
    )
    state = (
        when(isnull("count"), "no_rows")
        .when(isnull("imported_at"), "unlogged")
        .otherwise("loaded")
    )
    return (
        row_counts.join(ledger, "file_name", "full")
        .join(landed.distinct(), "file_name", "left")
        .select(
            "file_name",
            coalesce("count", lit(0)).alias("row_count"),
            "imported_at",
            state.alias("state"),
            isnotnull("in_landing").alias("in_landing"),
        )
    )


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return CSV file names missing from the ledger, each with its first path in sort order."""
    metadata = struct("path", "modified_at", _size().alias("size_bytes"))
    return (
        files.filter(is_csv("path"))
        .select(file_name("path").alias("file_name"), metadata.alias("file"))
        .groupBy("file_name")
        .agg(F.min("file").alias("file"), count("*").alias("path_count"))
        .join(ledger, "file_name", "left")
        .filter(isnull("imported_at"))
        .select("file_name", "file.*", "path_count")
    )


def file_name_clashes(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find names shared by multiple files. If contents differ, skipping by name loses data."""
    collisions = (
        files.select(
            file_name("path").alias("file_name"),
            "path",
            _content_hash().alias("digest"),
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("path_count"),
            count_distinct("digest").alias("content_count"),
            F.min("path").alias("first_path"),
        )
        .filter(col("path_count") > 1)
    )
    return collisions.join(ledger, "file_name", "left").select(
        *collisions.columns, isnotnull("imported_at").alias("in_ledger")
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Find CSV files that duplicate an earlier file under another name and would load twice."""
    digests = materialize(
        files.filter(is_csv("path") & (_size() > 0)).select(
            "path",
            "modified_at",
            _size().alias("size_bytes"),
            _content_hash().alias("digest"),
        )
    )
    return (
        with_group_min(
            digests, "digest", struct("modified_at", "path"), "original", "path"
        )
        .filter(file_name("path") != file_name("original.path"))
        .select("path", col("original.path").alias("original_path"), "size_bytes")
    )


def _size() -> Column:
    return length("content").cast("bigint")


def _content_hash() -> Column:
    """Hash file contents with SHA-256 so they can be compared without shuffling the bytes."""
    return sha2("content", 256)
