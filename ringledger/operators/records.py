"""Parse CSV files that are too large for one task, as lines or as blocks of lines.

*Lines* have a ``file_name``, a ``line_id`` that increases within the file (gaps are allowed), and a
``line``. Joining them with LF reconstructs the file. *Blocks* have a ``file_name``, an increasing
``position``, ``text`` and the ``line_end`` that separates them from the next block. Any other block
columns must be constant within a file and are passed through.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    format_string,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    min_by,
    octet_length,
    posexplode,
    replace,
    right,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
)

from ringledger.functions.csv_syntax import truncate_line, count_fields_before_comment
from ringledger.operators import prefix_scan as scan
from ringledger.operators.prefix_scan import (
    AFTER_BACKSLASH,
    BETWEEN_RECORDS,
    IN_QUOTES,
    CURSOR_STRIDE,
)
from ringledger.operators.skew import lookup_join
from ringledger.storage import materialize

# Lines are grouped together if their IDs differ only in this many low bits.
_LINE_BITS = 8

# For each state, a prefix that restores it, resuming any open record as a non-blank one.
_STATE_PREFIXES = ("", '"x', "x")


class RecordSyntax(Protocol):
    """The subset of ``CsvSyntax`` that detects record boundaries."""

    def records(self, text: Column) -> Column:
        """Split the text into an array of records."""

    def first_record(self, text: Column) -> Column:
        """Return the first element of ``records``, or null if there is none."""

    def left_open(self, text: Column) -> Column:
        """Return the unclosed quote or trailing backslash: empty if none, null if malformed."""


def truncate_lines_at_comment(lines: DataFrame) -> DataFrame:
    """Truncate each line at the comment column given by its file's header, ignoring quotes."""
    line, field_count = col("line"), col("pieces")
    header_field_count = min_by(count_fields_before_comment(line), "line_id").alias(
        "pieces"
    )
    field_counts = materialize(lines.groupBy("file_name").agg(header_field_count))
    truncated = truncate_line(line, field_count)
    was_truncated = coalesce(field_count == 0, lit(False)) | (truncated != line)
    return lookup_join(lines, field_counts, "file_name", spread_by=["line_id"]).select(
        "line_id",
        "file_name",
        truncated.alias("cut_line"),
        was_truncated.alias("was_cut"),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records, ending each where the running count of double quotes is even.

    Any remaining lines form an unclosed final record. Single-line records are not shuffled again.
    """
    numbered = _number_records_by_quote_count(lines)
    is_single_line = col("starts_record") & col("ends_record")
    single_line_records = numbered.filter(is_single_line).select(
        "file_name",
        "record_no",
        col("position").alias("first_line_id"),
        lit(1).cast("bigint").alias("line_count"),
        col("text").alias("record"),
        lit(True).alias("is_closed"),
    )
    multiline_records = (
        numbered.filter(~is_single_line)
        .groupBy("file_name", "record_no")
        .agg(
            F.min("position").alias("first_line_id"),
            count("*").alias("line_count"),
            _joined_text("\n").alias("record"),
            bool_or("ends_record").alias("is_closed"),
        )
    )
    return single_line_records.unionByName(multiline_records)


def merge_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Merge adjacent lines into blocks to amortize per-row overhead downstream."""
    return (
        scan.group_items(_to_scan_items(lines), _LINE_BITS)
        .select("file_name", "position", array_join("members.text", "\n").alias("text"))
        .withColumn("line_end", lit("\n"))
    )


def align_to_lines(chunks: DataFrame, line_end: Column, work_folder: str) -> DataFrame:
    """Build line-aligned blocks from arbitrary chunks (``file_name``, ``position``, ``text``).

    A chunk's complete lines stay in place. Only the text before the first and after the last match
    of the ``line_end`` pattern is shuffled, to reassemble lines that span chunks.
    """
    text, head, tail, position = map(col, ("text", "head", "tail", "position"))
    file_columns = chunks.drop("position", "text").columns

    def extract(template: str, group: int) -> Column:
        pattern = format_string(template, line_end)
        return call_function("regexp_extract", text, pattern, lit(group))

    has_line_end = head != ""
    body = substr(text, length(head) + 1, length(text) - length(head) - length(tail))
    split_chunks = chunks.withColumns(
        {"head": extract(r"(?s)\A.*?%s", 0), "tail": extract(r"(?s)\A.*%s(.*)", 1)}
    ).select(
        *file_columns,
        # Store the body's position so Parquet can skip all bodies when filtering for first lines.
        (position * 3 + 1).alias("position"),
        when(has_line_end, _terminated_text(head))
        .otherwise(_unterminated_text(text))
        .alias("head"),
        when(has_line_end, body).alias("body"),
        when(has_line_end, _unterminated_text(tail)).alias("tail"),
    )
    split_chunks = materialize(split_chunks, f"{work_folder}/cut")

    line_end_flag = tail.isNotNull().cast("int")
    fragments = _with_prefix_sum(
        split_chunks.drop("body"), line_end_flag, "line", f"{work_folder}/ends"
    ).select(
        *file_columns, "position", "line", posexplode(array_compact(array(head, tail)))
    )
    boundary_lines = (
        fragments.withColumns(
            {"position": position - 1 + 2 * col("pos"), "text": col("col.text")}
        )
        .groupBy(*file_columns, (col("line") + col("pos")).alias("line"))
        .agg(
            F.min("position").alias("position"),
            _joined_text("").alias("text"),
            F.max("col.line_end").alias("line_end"),
        )
    )
    bodies = split_chunks.filter(col("body") != "").withColumn(
        "block", _terminated_text(col("body"))
    )
    boundary_lines = materialize(boundary_lines.drop("line"), f"{work_folder}/seams")
    return bodies.select(*file_columns, "position", "block.*").unionByName(
        boundary_lines
    )


def split_blocks(
    blocks: DataFrame, syntax: RecordSyntax, work_folder: str
) -> DataFrame:
    """Split blocks into arrays of complete ``records``, with an increasing ``position`` per file.

    Most records stay in their block. Only fragments of records that span block boundaries are
    shuffled, to be reassembled by record number. A file with malformed quoting has no valid
    records, so each of its blocks is replaced with a single unclosed quote.

    ``first_record`` is stored as its own column so headers can be found without reading the arrays.
    """
    file_columns = blocks.drop("position", "text", "line_end").columns
    steps = materialize(_block_steps(blocks, syntax), f"{work_folder}/steps")
    is_valid = scan.cursor_state(col("at_end")) == BETWEEN_RECORDS
    before = col("before")
    after = col("after")
    segments = col("pieces")
    state_prefix = get(lit(list(_STATE_PREFIXES)), scan.cursor_state(before))
    text = when(is_valid, concat(state_prefix, "text")).otherwise('"')
    segmented = blocks.join(scan.with_cursors(steps), ["file_name", "position"]).select(
        *file_columns,
        (col("position") * 2).alias("position"),
        when(is_valid, before).otherwise(0).alias("before"),
        when(is_valid, scan.advance(before, col("step"))).otherwise(0).alias("after"),
        syntax.records(text).alias("pieces"),
        "line_end",
    )

    head_count, tail_count = (
        (scan.cursor_state(cursor) != BETWEEN_RECORDS).cast("int")
        for cursor in (before, after)
    )
    complete_count = size(segments) - head_count - tail_count
    # A record that continues into the next block includes the line terminator between the blocks.
    head_suffix = when(complete_count < 0, col("line_end")).otherwise("")
    head = _record_fragment(
        before, substr(segments[0], length(state_prefix) + 1), head_suffix
    )
    tail = _record_fragment(after, element_at(segments, -1), col("line_end"))
    fragments = array(
        when(head_count > 0, head), when((tail_count > 0) & (complete_count >= 0), tail)
    )
    first_record = get("records", 0).alias("first_record")
    parsed_blocks = segmented.select(
        *file_columns,
        "position",
        F.slice(segments, head_count + 1, greatest(complete_count, lit(0))).alias(
            "records"
        ),
        array_compact(fragments).alias("edges"),
    )
    parsed_blocks = materialize(
        parsed_blocks.select("*", first_record), f"{work_folder}/records"
    )

    boundary_records = (
        parsed_blocks.select(*file_columns, "position", inline("edges"))
        .groupBy(*file_columns, "record_no")
        .agg((F.min("position") + 1).alias("position"), _joined_text("").alias("text"))
        .select(*file_columns, "position", syntax.records(col("text")).alias("records"))
    )
    boundary_records = materialize(
        boundary_records.select("*", first_record), f"{work_folder}/crossing"
    )
    return parsed_blocks.drop("edges").unionByName(boundary_records)


def with_record_offsets(batches: DataFrame, work_folder: str) -> DataFrame:
    """Add ``records_before``, the record offset of each ``records`` array within its file."""
    return _with_prefix_sum(
        batches, size("records"), "records_before", f"{work_folder}/counts"
    )


def _with_prefix_sum(
    items: DataFrame, value: Column, output_col: str, work_path: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each file as ``output_col``."""
    step = array(value.cast("bigint") * CURSOR_STRIDE).alias("step")
    steps = materialize(items.select("file_name", "position", step), work_path)
    prefix_sums = scan.with_cursors(steps).select(
        "file_name",
        "position",
        scan.cursor_record_count(col("before")).alias(output_col),
    )
    return items.join(prefix_sums, ["file_name", "position"])


def _number_records_by_quote_count(lines: DataFrame) -> DataFrame:
    quote_count = octet_length("text") - octet_length(replace("text", lit('"')))
    step = when(quote_count % 2 == 0, lit([CURSOR_STRIDE, IN_QUOTES])).otherwise(
        lit([IN_QUOTES, CURSOR_STRIDE])
    )
    items = _to_scan_items(lines).withColumn("step", step)
    group_steps = materialize(
        scan.reduce_groups(scan.group_items(items.drop("text"), _LINE_BITS))
    )

    before = col("before")
    return scan.propagate_cursors(
        scan.with_cursors(group_steps), scan.group_items(items, _LINE_BITS)
    ).withColumns(
        {
            "record_no": scan.cursor_record_count(before) + 1,
            "starts_record": scan.cursor_state(before) == BETWEEN_RECORDS,
            "ends_record": scan.cursor_state(scan.advance(before, col("step")))
            == BETWEEN_RECORDS,
        }
    )


def _block_steps(blocks: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Compute block steps. Counts grow by at least one if any record ends, to key spanning records."""
    cursor_by_open_token = map_from_arrays(
        lit(["", '"', "\\"]), lit([CURSOR_STRIDE, IN_QUOTES, AFTER_BACKSLASH])
    )

    def cursor_after_block(state: int) -> Column:
        text = concat(lit(_STATE_PREFIXES[state]), "text")
        record_increment = when(syntax.first_record(text) == text, 0).otherwise(
            CURSOR_STRIDE
        )
        return (
            try_element_at(cursor_by_open_token, syntax.left_open(text))
            + record_increment
        )

    # An escaped line terminator only matters before a quote, which then doesn't open a quoted field.
    escaped = when(col("text").startswith('"'), cursor_after_block(AFTER_BACKSLASH))
    step = array(
        "usual", cursor_after_block(IN_QUOTES), escaped.otherwise(col("usual"))
    )
    return blocks.withColumn("usual", cursor_after_block(BETWEEN_RECORDS)).select(
        "file_name", "position", step.alias("step")
    )


def _to_scan_items(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_id", "line").toDF(
        "file_name", "position", "text"
    )


def _record_fragment(cursor: Column, *text: Column) -> Column:
    return struct(
        scan.cursor_record_count(cursor).alias("record_no"), concat(*text).alias("text")
    )


def _terminated_text(lines: Column) -> Column:
    text = left(lines, length(lines) - 1)
    line_end = right(lines, lit(1))
    return struct(text.alias("text"), line_end.alias("line_end"))


def _unterminated_text(text: Column) -> Column:
    return struct(text.alias("text"), lit("").alias("line_end"))


def _joined_text(separator: str) -> Column:
    fragments = sort_array(collect_list(struct("position", "text")))
    return array_join(fragments["text"], separator)
