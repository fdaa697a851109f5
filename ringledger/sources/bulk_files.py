"""Read CSV files of any size in blocks of lines, so that each file is processed in parallel.

Both readers return the same columns as ``csv_files.read_rows`` and materialize intermediate tables
in a work folder. ``row_no`` is the actual row number only if the dialect quarantines rows, since
those are reported by number. Otherwise it is only guaranteed to be non-null, which saves a pass.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    left,
    length,
    lit,
    min_by,
    posexplode_outer,
    substr,
    substring,
    when,
)

from ringledger.functions.charsets import UTF_8, count_leading_continuation_bytes
from ringledger.functions.csv_syntax import (
    truncate_lines,
    first_line,
    line_end_pattern,
    count_fields_before_comment,
)
from ringledger.operators.records import (
    align_to_lines,
    merge_lines_into_blocks,
    split_blocks,
    with_record_offsets,
)
from ringledger.operators.skew import lookup_join
from ringledger.sources.csv_files import LAYOUT_COLUMNS, with_cells, with_layout
from ringledger.sources.dialects import LOCAL, AnyDialect, Dialect, uses_variant
from ringledger.storage import materialize


def read_lines(lines: DataFrame, work_folder: str) -> DataFrame:
    """Parse lines (``file_name``, ``line_id``, ``line``) into rows using the local dialect."""
    blocks = materialize(merge_lines_into_blocks(lines), f"{work_folder}/blocks")
    files = blocks.select("file_name").distinct().withColumn("encoding", lit(UTF_8))
    return _rows(blocks, files, LOCAL, work_folder)


def read_ranges(ranges: DataFrame, dialect: AnyDialect, work_folder: str) -> DataFrame:
    """Parse byte ranges fetched from a landing zone into rows.

    The ranges are aligned to character boundaries, then to line boundaries and then to record
    boundaries. Each step handles all channels in a single pass.
    """

    def decode_range(variant: Dialect) -> Column:
        return variant.decode(
            col("encoding"), _align_to_characters, starts_file=col("offset") == 0
        )

    ranges = ranges.withColumnRenamed("path", "file_name")
    files = materialize(_with_encodings(ranges, dialect), f"{work_folder}/files")
    encodings = files.select("file_name", "encoding")
    text = coalesce(dialect.column(decode_range), lit(""))
    decoded_ranges = lookup_join(
        ranges, encodings, "file_name", spread_by=["position"]
    ).select("file_name", "channel", "position", text.alias("text"))
    line_end = dialect.column(
        lambda variant: lit(line_end_pattern(variant.comments == "cut"))
    )
    blocks = align_to_lines(decoded_ranges, line_end, work_folder)
    if conditions := [
        uses_variant(dialect, variant)
        for variant in dialect.variants
        if variant.comments == "cut"
    ]:
        blocks = _truncate_at_comment(blocks, reduce(or_, conditions), work_folder)
    return _rows(blocks, files, dialect, work_folder)


@dataclass(frozen=True)
class _PerFileSyntax:
    """A ``RecordSyntax`` that dispatches to the dialect variant of each block's file."""

    dialect: AnyDialect

    def records(self, text: Column) -> Column:
        return self.dialect.column(lambda variant: variant.syntax.records(text))

    def first_record(self, text: Column) -> Column:
        return self.dialect.column(lambda variant: variant.syntax.first_record(text))

    def left_open(self, text: Column) -> Column:
        return self.dialect.column(lambda variant: variant.syntax.left_open(text))


def _with_encodings(ranges: DataFrame, dialect: AnyDialect) -> DataFrame:
    """Return each file's ``encoding`` (null if any bytes are missing) and ``is_locked`` flag."""
    content = col("content")
    offset = col("offset")
    source = dialect.charset_source
    charsets = dict.fromkeys(
        name for variant in dialect.variants for name in variant.encodings
    )
    flags = {name: f"suits_{index}" for index, name in enumerate(charsets)}

    def matches_encoding(name: str) -> Column:
        aligned_bytes = _align_to_characters(name)
        start = offset + _leading_bytes_to_skip(name)
        return dialect.column(lambda variant: variant.suits(name, aligned_bytes, start))

    def first_matching_encoding(variant: Dialect) -> Column:
        return coalesce(
            *(when(bool_and(flags[name]), name) for name in variant.encodings)
        )

    range_stats = {flag: matches_encoding(name) for name, flag in flags.items()}
    range_stats |= {"size": length(content), "end": offset + length(content)}
    is_complete = bool_and(isnotnull("size")) & (F.sum("size") == F.max("end"))
    aggregations = [
        when(is_complete, dialect.column(first_matching_encoding)).alias("encoding"),
        bool_or("is_locked").alias("is_locked"),
    ]
    if source is None:
        return (
            ranges.withColumns(range_stats)
            .groupBy("file_name", "channel")
            .agg(*aggregations)
        )

    sample = dialect.column(
        lambda variant: variant.judged(concat(content, "ahead"), offset)
    )
    files = (
        ranges.withColumns(range_stats | {"evidence": source.evidence(sample)})
        .select("*", posexplode_outer("evidence").alias("index", "finding"))
        # Count each range's size only once after exploding its findings.
        .withColumn("size", when(col("index") > 0, 0).otherwise(col("size")))
        .groupBy("file_name", "channel")
        .agg(*aggregations, collect_set("finding").alias("evidence"))
    )
    encoding = when(isnotnull("encoding"), coalesce("charset", "encoding"))
    return source.decide(files).withColumn("encoding", encoding).drop("charset")


def _align_to_characters(charset: str) -> Column:
    """Return the bytes of all characters that start within a range."""
    lookahead = col("ahead")
    content = substr("content", _leading_bytes_to_skip(charset) + 1)
    return concat(
        content,
        substring(lookahead, 1, count_leading_continuation_bytes(lookahead, charset)),
    )


def _leading_bytes_to_skip(charset: str) -> Column:
    return when(
        col("offset") > 0, count_leading_continuation_bytes(col("content"), charset)
    ).otherwise(0)


def _truncate_at_comment(
    blocks: DataFrame, condition: Column, work_folder: str
) -> DataFrame:
    field_count = count_fields_before_comment(first_line(col("text"))).alias("pieces")
    limits = blocks.filter(condition & (col("position") == 0)).select(
        "file_name", field_count
    )
    limits = materialize(limits, f"{work_folder}/cuts")
    # Include the line ending when truncating so that CRLF counts as a single line break.
    truncated = truncate_lines(concat("text", "line_end"), col("pieces"))
    text = left("cut", length("cut") - length("line_end"))
    return (
        lookup_join(blocks, limits, "file_name", "left", spread_by=["position"])
        .withColumn("cut", when(condition, truncated))
        .withColumn("text", when(condition, text).otherwise(col("text")))
        .withColumn("line_end", when(condition, "\n").otherwise(col("line_end")))
        .drop("pieces", "cut")
    )


def _rows(
    blocks: DataFrame, files: DataFrame, dialect: AnyDialect, work_folder: str
) -> DataFrame:
    batches = split_blocks(blocks, _PerFileSyntax(dialect), work_folder).drop("channel")
    layouts = materialize(
        _read_layouts(batches, files, dialect), f"{work_folder}/layouts"
    )
    if any(variant.overlong == "quarantine" for variant in dialect.variants):
        batches = with_record_offsets(batches, work_folder)
    else:
        batches = batches.withColumn("records_before", col("position"))
    records = lookup_join(batches, layouts, "file_name", spread_by=["position"]).select(
        "*", posexplode_outer("records").alias("index", "record")
    )

    record, index = col("record"), col("index")
    is_data_row = (col("position") > col("header_position")) | (index > 0)
    is_dropped = col("is_dropped")
    rows = records.withColumn(
        "is_dropped", is_data_row & dialect.column(_should_drop_record)
    ).select(
        col("file_name").alias("path"),
        *files.drop("file_name").columns,
        *LAYOUT_COLUMNS,
        when(is_data_row & ~is_dropped, col("records_before") + index).alias("row_no"),
        when(is_data_row & ~is_dropped, record).alias("record"),
        when(is_dropped, 1).otherwise(0).alias("dropped_rows"),
    )
    return with_cells(rows, dialect)


def _should_drop_record(dialect: Dialect) -> Column:
    if dialect.overlong != "drop":
        return lit(False)
    return dialect.syntax.is_overlong(col("record"), col("header_width"))


def _read_layouts(
    batches: DataFrame, files: DataFrame, dialect: AnyDialect
) -> DataFrame:
    headers = (
        batches.select("file_name", "position", "first_record")
        .dropna()
        .groupBy("file_name")
        .agg(
            F.min("position").alias("header_position"),
            min_by("first_record", "position").alias("header"),
        )
    )
    layouts = with_layout(files.join(headers, "file_name", "left"), dialect)
    return layouts.select(*files.columns, "header_position", *LAYOUT_COLUMNS)
