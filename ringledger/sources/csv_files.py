"""Read many CSV files in a single scan, each with its own encoding and header.

The input has one row per file, with ``path`` and ``content``. Each file is decoded and split into
records by the task that read it, and its header determines the positions of the call columns.
Unless the files are known to be balanced across tasks, the records are then repartitioned so that
parsing, cleaning and writing a very large file is not bottlenecked on one task.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
    zip_with,
)

from ringledger.functions.csv_syntax import (
    truncate_lines,
    first_line,
    count_fields_before_comment,
)
from ringledger.functions.text import column_name, is_comment_header, null_if_marker
from ringledger.schema import COMMENT_COLUMN, EXPECTED_COLUMNS, RAW_COLUMNS
from ringledger.sources.dialects import LOCAL, AnyDialect, Dialect

LAYOUT_COLUMNS = ("header_width", "header_fault", "missing_columns", "positions")

# Shuffle consecutive rows in batches so that the output files still compress well.
_ROWS_PER_RUN = 1024


def read_rows(
    files: DataFrame, dialect: AnyDialect = LOCAL, balanced: bool = False
) -> DataFrame:
    """Parse files into rows. A file without data rows yields one row with a null ``row_no``.

    The result has all input columns except ``content``, plus:
    - file-level columns: ``encoding`` and those added by ``with_layout``;
    - row-level columns: ``row_no`` (1-based) and those added by ``with_cells``;
    - ``dropped_rows``, which sums per file to the number of overlong rows dropped.
    """
    records = _split_into_records(_decode_files(files, dialect), dialect)
    return with_cells(records if balanced else _rebalance_records(records), dialect)


def read_intact_rows(files: DataFrame, dialect: AnyDialect = LOCAL) -> DataFrame:
    """Like ``read_rows``, but skip files with a missing header or malformed quoting."""
    decoded = _decode_files(files, dialect)
    # Use explode: a filter would be pushed down and repeat the decoding for each use of the text.
    intact_text = when(dialect.column(_is_intact), array("text"))
    records = _split_into_records(
        decoded.withColumn("text", explode(intact_text)), dialect
    )
    return with_cells(_rebalance_records(records), dialect)


def read_headers(files: DataFrame, dialect: Dialect = LOCAL) -> DataFrame:
    """Replace ``content`` with a ``header_cells`` array, null for a missing or malformed header."""
    passthrough_columns = [name for name in files.columns if name != "content"]
    header = col("header")
    cells = when(~dialect.syntax.is_broken(header), dialect.syntax.fields(header))
    return (
        _decode_files(files, dialect)
        .withColumn("header", dialect.syntax.first_record(col("text")))
        .select(*passthrough_columns, cells.alias("header_cells"))
    )


def with_layout(files: DataFrame, dialect: AnyDialect) -> DataFrame:
    """Add the ``LAYOUT_COLUMNS`` derived from each file's ``header`` record.

    ``header_fault`` is the first error, if any, that rejects the file regardless of its rows.
    ``positions`` holds each raw column's 0-based field index, or -1 if it is missing or excluded.
    """
    return (
        files.withColumn("header_cells", dialect.column(_header_cells))
        .withColumn("names", transform("header_cells", column_name))
        .withColumns(_layout_columns(dialect))
    )


def with_cells(records: DataFrame, dialect: AnyDialect) -> DataFrame:
    """Parse each ``record`` into columns using its file's ``positions``.

    Adds ``fields``, ``is_broken`` and the raw columns, untrimmed but with null markers set to null.
    """
    parsed = records.withColumns(
        {"fields": dialect.column(_fields), "is_broken": dialect.column(_is_broken)}
    )
    cells = {name: get("cells", index) for index, name in enumerate(RAW_COLUMNS)}
    return (
        parsed.withColumn("cells", dialect.column(_cells))
        .withColumns(cells)
        .drop("record", "positions", "cells")
    )


def _decode_files(files: DataFrame, dialect: AnyDialect) -> DataFrame:
    """Replace ``content`` with its detected ``encoding`` and the decoded ``text`` to parse."""
    encoding = dialect.column(_detect_encoding)
    if source := dialect.charset_source:
        sample = dialect.column(lambda variant: variant.judged(col("content"), lit(0)))
        files = source.decide(files.withColumn("evidence", source.evidence(sample)))
        encoding = when(isnotnull("content"), coalesce("charset", encoding))
    decoded = files.withColumn("encoding", encoding).drop("charset")
    decoded = decoded.withColumn("text", dialect.column(_decoded_text))
    if any(variant.comments == "cut" for variant in dialect.variants):
        decoded = decoded.withColumn("pieces", dialect.column(_pieces))
        decoded = decoded.withColumn("text", dialect.column(_truncated_text))
    return decoded.drop("content", "pieces")


def _split_into_records(decoded: DataFrame, dialect: AnyDialect) -> DataFrame:
    passthrough_columns = [
        *(name for name in decoded.columns if name != "text"),
        *LAYOUT_COLUMNS,
    ]
    records_df = decoded.withColumn("records", dialect.column(_records))
    layout_df = with_layout(records_df.withColumn("header", get("records", 0)), dialect)
    index = col("index")
    return (
        layout_df.withColumn("kept", dialect.column(_retained_records))
        .withColumn("dropped", array_size("records") - 1 - array_size("kept"))
        .select(
            *passthrough_columns,
            "dropped",
            posexplode_outer("kept").alias("index", "record"),
        )
        .withColumns(
            {
                "row_no": index.cast("bigint") + 1,
                "dropped_rows": when(index > 0, 0).otherwise(
                    greatest("dropped", lit(0))
                ),
            }
        )
        .drop("index", "dropped")
    )


def _rebalance_records(records: DataFrame) -> DataFrame:
    batched = records.withColumn("run", floor(col("row_no") / _ROWS_PER_RUN))
    return batched.hint("rebalance", "path", "run").drop("run")


# The expressions below are cached per dialect because building them takes many JVM calls.


@cache
def _detect_encoding(dialect: Dialect) -> Column:
    content, offset = col("content"), lit(0)
    return coalesce(
        *(
            when(dialect.suits(name, content, offset), name)
            for name in dialect.encodings
        )
    )


@cache
def _decoded_text(dialect: Dialect) -> Column:
    return dialect.decode(col("encoding"), lambda _: col("content"), starts_file=True)


@cache
def _pieces(dialect: Dialect) -> Column:
    field_count = count_fields_before_comment(first_line(col("text")))
    return when(lit(dialect.comments == "cut"), field_count)


@cache
def _truncated_text(dialect: Dialect) -> Column:
    text = col("text")
    return truncate_lines(text, col("pieces")) if dialect.comments == "cut" else text


@cache
def _is_intact(dialect: Dialect) -> Column:
    text = col("text")
    return dialect.syntax.first_record(text).isNotNull() & ~dialect.syntax.is_broken(
        text
    )


@cache
def _records(dialect: Dialect) -> Column:
    return dialect.syntax.records(col("text"))


@cache
def _header_cells(dialect: Dialect) -> Column:
    return dialect.syntax.fields(col("header"))


@cache
def _layout_columns(dialect: AnyDialect) -> dict[str, Column]:
    header, names = col("header"), col("names")
    header_fault = (
        when(col("encoding").isNull(), "unreadable")
        .when(header.isNull(), "no_header")
        .when(
            dialect.column(lambda variant: variant.syntax.is_broken(header)),
            "broken_quoting",
        )
        .when(size(array_distinct(names)) < size(names), "repeated_column")
        .when(size(array_except(names, lit(list(RAW_COLUMNS)))) > 0, "unknown_column")
    )
    missing_columns = array_except(lit(sorted(EXPECTED_COLUMNS)), names)
    return {
        "header_width": array_size(names),
        "header_fault": header_fault,
        "missing_columns": array_join(missing_columns, ","),
        "positions": dialect.column(_column_positions),
    }


def _column_positions(dialect: Dialect) -> Column:
    def find_position(name: Column) -> Column:
        position = array_position("names", name)
        if dialect.comments == "drop":
            # A header such as "Commentaire*" normalizes to the comment column but is not dropped.
            retained_names = zip_with(
                "header_cells",
                "names",
                lambda cell, cell_name: when(~is_comment_header(cell), cell_name),
            )
            position = when(
                name == COMMENT_COLUMN, array_position(retained_names, name)
            ).otherwise(position)
        return position.cast("int") - 1

    return transform(lit(list(RAW_COLUMNS)), find_position)


@cache
def _retained_records(dialect: Dialect) -> Column:
    data_records = F.slice("records", 2, array_size("records"))
    if dialect.overlong != "drop":
        return data_records
    width = col("header_width")
    return F.filter(
        data_records, lambda record: ~dialect.syntax.is_overlong(record, width)
    )


@cache
def _fields(dialect: Dialect) -> Column:
    return dialect.syntax.fields(col("record"))


@cache
def _is_broken(dialect: Dialect) -> Column:
    return coalesce(dialect.syntax.is_broken(col("record")), lit(False))


@cache
def _cells(dialect: Dialect) -> Column:
    markers = dialect.null_markers
    return transform(
        "positions", lambda index: null_if_marker(get("fields", index), markers)
    )
