"""Audit the contents of source files without ingesting them. The input is a DataFrame of files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    equal_null,
    exists,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from ringledger.functions import charsets
from ringledger.functions.paths import parent_folder, is_csv
from ringledger.functions.text import column_name, is_comment_header
from ringledger.operators.validation import (
    validate_rows,
    compute_file_verdicts,
    verdict,
)
from ringledger.schema import COMMENT_COLUMN, RAW_COLUMNS
from ringledger.sources.csv_files import read_headers, read_intact_rows, read_rows
from ringledger.sources.dialects import (
    BY_CHANNEL,
    LOCAL,
    QUARANTINING,
    REMOTE,
    AnyDialect,
)

_CHANNELS = ("local", "remote")
# Cleaning derives the other call columns from these, so comparing these is sufficient.
_COMPARED_COLUMNS = tuple(name for name in RAW_COLUMNS if name != COMMENT_COLUMN)
# A file up to this size (about 10,000 calls) is a small fraction of one task's workload.
_LARGE_FILE_BYTES = 1024 * 1024


def list_folders(files: DataFrame) -> DataFrame:
    """Summarize file counts and total bytes per folder, excluding subfolders."""
    return files.groupBy(parent_folder("path").alias("folder")).agg(
        count("*").alias("file_count"),
        count_if(is_csv("path")).alias("csv_count"),
        count_if(isnull("content")).alias("unreadable_count"),
        F.sum(coalesce(length("content"), lit(0))).alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def detect_charsets(files: DataFrame) -> DataFrame:
    """Detect each file's charset from its full content and at the dialects' sample sizes."""
    content = col("content")
    return files.select(
        "path",
        charsets.detect_charset(content).alias("charset_full"),
        *(
            charsets.detect_charset(content, sample_bytes).alias(
                f"charset_{sample_bytes}"
            )
            for sample_bytes in (REMOTE.sample_bytes, QUARANTINING.sample_bytes)
        ),
        charsets.has_bom(content).alias("has_bom"),
    )


def decode_with_fallback(files: DataFrame, declared_charset: str) -> DataFrame:
    """Decode each file using the declared charset, falling back to UTF-8 and then Latin-1."""
    content = col("content")
    fallbacks = charsets.get_fallback_charsets(declared_charset)
    text = charsets.decode_file(content, col("charset_used"), fallbacks)
    return files.withColumn(
        "charset_used", charsets.first_valid_charset(content, fallbacks)
    ).select("path", "charset_used", text.alias("text"))


def decode_error_policies(files: DataFrame) -> DataFrame:
    """Compare each file's UTF-8 decoding under the strict, replace and ignore error policies."""
    content = col("content")
    text_replace = charsets.decode_utf8(content, "replace")
    text_ignore = charsets.decode_utf8(content, "ignore")
    return files.select(
        "path",
        charsets.is_utf8(content).alias("strict_ok"),
        (length(text_replace) - length(text_ignore))
        .cast("bigint")
        .alias("bad_sequences"),
        text_replace.alias("text_replace"),
        text_ignore.alias("text_ignore"),
    )


def sanitize_headers(files: DataFrame) -> DataFrame:
    """Map header cells to sanitized column names, after numbering empty and duplicate cells."""
    raw_name = col("raw_name")
    position = col("position")
    repeat_count = col("repeats")
    label = (
        when(raw_name == "", concat(lit("Unnamed: "), position.cast("string")))
        .when(repeat_count > 0, concat_ws(".", raw_name, repeat_count.cast("string")))
        .otherwise(raw_name)
    )
    return (
        _with_repeat_counts(read_headers(files))
        .withColumn("label", label)
        .select(
            "path", position, raw_name, column_name(col("label")).alias("column_name")
        )
        .withColumn("is_comment", is_comment_header(raw_name))
        .withColumn("is_known", col("column_name").isin(*RAW_COLUMNS))
    )


def _with_repeat_counts(headers: DataFrame) -> DataFrame:
    """Return each header cell's ``raw_name``, ``position`` and ``repeats`` (prior occurrences).

    A non-CSV file may parse as one very large header, so duplicates are found by sorting.
    """

    def with_position(cell: Column, index: Column) -> Column:
        return struct(cell.alias("raw_name"), index.alias("position"))

    def mark_run_end(cell: Column, index: Column) -> Column:
        return when(
            ~equal_null(cell["raw_name"], get("cells", index + 1)["raw_name"]), index
        )

    def enumerate_run(end: Column, index: Column) -> Column:
        return sequence(lit(0), end - zeroifnull(get("run_ends", index - 1) + 1))

    repeat_counts = flatten(transform("run_ends", enumerate_run)).alias("repeats")
    return (
        headers.withColumn(
            "cells", sort_array(transform("header_cells", with_position))
        )
        .withColumn("run_ends", array_compact(transform("cells", mark_run_end)))
        .select("path", inline(arrays_zip("cells", repeat_counts)))
        .select("path", "cells.*", "repeats")
    )


def scan_files(files: DataFrame, dialect: AnyDialect) -> DataFrame:
    """Read all files into one DataFrame of untrimmed strings, skipping any with broken quoting."""
    rows = read_intact_rows(files, dialect)
    return rows.filter(isnotnull("row_no")).select("path", "row_no", *RAW_COLUMNS)


def count_malformed_records(files: DataFrame) -> DataFrame:
    """Count short, overlong and multiline rows in each parseable file, using the local dialect."""
    field_count = array_size("fields")
    header_width = col("header_width")
    is_multiline = exists(
        "fields", lambda field: field.contains("\n") | field.contains("\r")
    )
    return (
        read_intact_rows(files, LOCAL)
        .groupBy("path", "header_width")
        .agg(
            count("row_no").alias("row_count"),
            count_if(field_count < header_width).alias("short_rows"),
            count_if(field_count > header_width).alias("overlong_rows"),
            count_if(field_count <= header_width).alias("rows_if_skipped"),
            count_if(is_multiline).alias("multiline_rows"),
        )
    )


def validate_files(files: DataFrame, dialect: AnyDialect = BY_CHANNEL) -> DataFrame:
    """Dry-run load validation and return each file's verdict, missing columns and row count."""
    file_verdict = col("verdict")
    return compute_file_verdicts(
        validate_rows(read_rows(files, dialect)), "missing_columns"
    ).select(
        "path",
        "verdict",
        when(file_verdict != "broken_quoting", col("missing_columns")).alias(
            "missing_columns"
        ),
        when(file_verdict == "sound", col("row_count")).alias("row_count"),
    )


def compare_dialects(files: DataFrame) -> DataFrame:
    """Count each file's cleaned rows under the local and remote dialects, and those in common.

    Small files are shuffled as bytes and each compared within one task, so only mismatched rows
    are shuffled again. Rows from large files are distributed across many tasks.
    """
    files = files.withColumn("size", coalesce(length("content"), lit(0)))
    is_large = col("size") > _LARGE_FILE_BYTES
    # Each task holds three aggregation hash tables instead of one, so triple the partition count.
    num_partitions = 3 * int(
        files.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Include size in the partition key to spread out files with duplicate or null paths.
    small_file_counts = _count_rows_by_dialect(
        files.filter(~is_large).repartition(num_partitions, "path", "size"),
        balanced=True,
    )
    large_file_counts = _count_rows_by_dialect(files.filter(is_large), balanced=False)

    # Rows with equal counts in both dialects are all common, so collapse them into one key.
    mismatch_key = when(col("local") != col("remote"), col("call")).otherwise("")
    call_aggs, file_aggs = [], []
    for channel in _CHANNELS:
        row_count = F.sum(channel)
        has_errors = bool_or(f"{channel}_fails")
        call_aggs += [row_count.alias(channel), has_errors.alias(f"{channel}_fails")]
        file_aggs.append(when(~has_errors, row_count).alias(f"{channel}_rows"))
    counts_by_file = (
        small_file_counts.groupBy("path", "size", "call")
        .agg(*call_aggs)
        .withColumn("call", mismatch_key)
        .unionByName(large_file_counts)
        .groupBy("path", "call")
        .agg(*call_aggs)
        .groupBy("path")
        .agg(*file_aggs, F.sum(least(*_CHANNELS)).alias("common_rows"))
    )

    local_rows = col("local_rows")
    remote_rows = col("remote_rows")
    common_rows = col("common_rows")
    both_valid = local_rows.isNotNull() & remote_rows.isNotNull()
    return counts_by_file.withColumns(
        {
            "common_rows": when(both_valid, common_rows),
            "same_result": both_valid
            & (local_rows == common_rows)
            & (remote_rows == common_rows),
        }
    )


def _count_rows_by_dialect(files: DataFrame, balanced: bool) -> DataFrame:
    """Return each cleaned ``call`` from both dialects with per-channel counts and error flags."""
    files_by_channel = files.withColumn("channel", explode(lit(list(_CHANNELS))))
    rows = validate_rows(read_rows(files_by_channel, BY_CHANNEL, balanced))
    metrics = []
    for channel in _CHANNELS:
        in_channel = col("channel") == channel
        metrics.append((in_channel & isnotnull("row_no")).cast("bigint").alias(channel))
        metrics.append((in_channel & (verdict() != "sound")).alias(f"{channel}_fails"))
    call_json = to_json(
        array(*(col(name).cast("string") for name in _COMPARED_COLUMNS))
    )
    return rows.select("path", "size", call_json.alias("call"), *metrics)
