"""Detect duplicate calls and the files that share them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from ringledger.operators.components import connected_components
from ringledger.operators.skew import lookup_join, with_group_min
from ringledger.schema import CALL_KEY_COLUMNS
from ringledger.storage import materialize, new_work_folder, scratch_folder


def find_duplicate_calls(calls: DataFrame) -> DataFrame:
    """Return each duplicated call key with its ``copies``, ``file_count`` and ``first_file``."""
    candidates = _find_candidate_duplicates(
        calls, new_work_folder(calls.sparkSession, "copies")
    )
    counts_by_file = candidates.groupBy(*CALL_KEY_COLUMNS, "ingest_file").count()
    return (
        counts_by_file.groupBy(*CALL_KEY_COLUMNS)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("file_count"),
            F.min("ingest_file").alias("first_file"),
        )
        .filter(col("copies") > 1)
    )


def find_overlapping_file_groups(calls: DataFrame) -> DataFrame:
    """Group files that share calls, returning each with its group's minimum file name and size.

    Only calls with a timestamp and a phone number link files, as others could match by chance.
    Files sharing a call are linked to the first by name, giving one edge per file, not per pair.
    """
    identifiable_calls = calls.dropna(
        subset=["datetime_appel", "numero_telephone_clean"]
    )
    with scratch_folder(calls.sparkSession) as scratch_dir:
        candidates = _find_candidate_duplicates(identifiable_calls, scratch_dir).select(
            struct(*CALL_KEY_COLUMNS).alias("call"), "ingest_file"
        )
        candidates = materialize(candidates.distinct(), f"{scratch_dir}/candidates")
        edges = with_group_min(
            candidates, "call", col("ingest_file"), "first", "ingest_file"
        )
        components = connected_components(edges.select("ingest_file", "first"))

    group_sizes = components.groupBy("root").agg((count("*") + 1).alias("group_size"))
    roots = group_sizes.withColumn("node", col("root"))
    file_groups = lookup_join(components, group_sizes, "root").unionByName(roots)
    return (
        calls.select("ingest_file")
        .distinct()
        .join(file_groups, col("ingest_file") == col("node"), "left")
        .select(
            "ingest_file",
            coalesce("root", "ingest_file").alias("group_file"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _find_candidate_duplicates(calls: DataFrame, work_dir: str) -> DataFrame:
    """Return rows whose call key hash is not unique: all duplicates plus any hash collisions.

    Duplicates are rare, so prefiltering by hash count avoids shuffling most full-width rows.
    """
    hashed_calls = calls.withColumn("hash", xxhash64(*CALL_KEY_COLUMNS))
    duplicate_hashes = (
        hashed_calls.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    duplicate_hashes = materialize(duplicate_hashes, f"{work_dir}/hashes")
    return lookup_join(hashed_calls, duplicate_hashes, "hash", "left_semi").drop("hash")
