"""Clean raw strings and cast them to typed call records. Every step is a row-level projection."""

import re
from collections import Counter
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, weekofyear
from pyspark.sql.types import StringType, StructType

from ringledger.functions.dates import combine_date_and_time, parse_date
from ringledger.functions.integers import exact_integer, is_integer_error
from ringledger.functions.text import LOCAL_NULL_MARKERS, clean_text, phone_digits
from ringledger.schema import CALL_COLUMNS, INTEGER_COLUMNS

_ERRORS_COLUMN = "_faults"


class ColumnMismatchError(ValueError):
    """Raised when a DataFrame has ambiguous column names or columns not in the target schema."""


def sanitize_columns(raw_df: DataFrame) -> DataFrame:
    """Sanitize column names using the same rule as ``functions.text.column_name``."""
    names = [
        re.sub("[^0-9a-z_]", "", re.sub("[ -]", "_", name.strip().lower()))
        for name in raw_df.columns
    ]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ColumnMismatchError(f"several columns would be named {duplicate_names}")
    return raw_df.toDF(*names)


def clean_and_cast(
    raw_df: DataFrame,
    keep: Sequence[str] = (),
    markers: tuple[str, ...] = LOCAL_NULL_MARKERS,
) -> DataFrame:
    """Clean and cast the string columns of a DataFrame with sanitized column names.

    String columns not listed in ``keep`` are trimmed, and their null markers and blanks become
    null. The date and integer columns are cast, with unparseable values set to null.
    ``semaine``, ``datetime_appel`` and ``numero_telephone_clean`` are derived when their source
    columns are present.
    """
    return _clean_and_cast(raw_df, keep, markers).drop(_ERRORS_COLUMN)


def clean_and_count_errors(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``clean_and_cast`` and add each row's integer error count as ``fault_count``."""
    return _clean_and_cast(raw_df, keep, LOCAL_NULL_MARKERS).withColumnRenamed(
        _ERRORS_COLUMN, "fault_count"
    )


def to_calls(raw_calls: DataFrame, *passthrough: str) -> DataFrame:
    """Convert staged raw rows to the calls schema, preceded by the ``passthrough`` columns."""
    renamed_df = raw_calls.withColumnRenamed("file_name", "ingest_file")
    return clean_and_cast(renamed_df, keep=["ingest_file", *passthrough]).select(
        *passthrough, *CALL_COLUMNS
    )


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with null."""
    source_columns = df.columns
    unknown_columns = [name for name in source_columns if name not in schema.names]
    if unknown_columns:
        raise ColumnMismatchError(f"the table has no column named {unknown_columns}")
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in source_columns
    }
    return df.withColumns(missing_columns).to(schema)


def _clean_and_cast(
    raw_df: DataFrame, keep: Sequence[str], markers: tuple[str, ...]
) -> DataFrame:
    string_columns = tuple(
        field.name
        for field in raw_df.schema
        if isinstance(field.dataType, StringType) and field.name not in keep
    )
    typed_df = raw_df.withColumns(_parse_cells(string_columns, markers)).withColumns(
        _typed_columns(string_columns)
    )
    if "date_appel" in string_columns:
        call_date = col("date_appel")
        derived_columns = {
            "date_appel": call_date.cast("timestamp_ntz"),
            "semaine": weekofyear(call_date),
        }
        if "heure_appel" in string_columns:
            derived_columns["datetime_appel"] = combine_date_and_time(
                call_date, col("heure_appel")
            )
        typed_df = typed_df.withColumns(derived_columns)
    return typed_df.drop(*map(_value_column_name, INTEGER_COLUMNS))


@cache
def _parse_cells(cells: tuple[str, ...], markers: tuple[str, ...]) -> dict[str, Column]:
    """Build expressions that clean text columns and parse integers into temporary columns."""
    integer_columns = [name for name in cells if name in INTEGER_COLUMNS]
    text_exprs = {
        name: clean_text(col(name), markers)
        for name in cells
        if name not in integer_columns
    }
    return text_exprs | {
        _value_column_name(name): exact_integer(col(name)) for name in integer_columns
    }


@cache
def _typed_columns(cells: tuple[str, ...]) -> dict[str, Column]:
    integer_columns = [name for name in cells if name in INTEGER_COLUMNS]
    exprs = {name: col(_value_column_name(name)) for name in integer_columns}
    error_flags = (
        is_integer_error(col(name), exprs[name]).cast("int") for name in integer_columns
    )
    exprs[_ERRORS_COLUMN] = sum(error_flags, lit(0))
    if "date_appel" in cells:
        exprs["date_appel"] = parse_date(col("date_appel"))
    if "numero_telephone" in cells:
        exprs["numero_telephone_clean"] = phone_digits(col("numero_telephone"))
    return exprs


def _value_column_name(integer_column: str) -> str:
    return f"_{integer_column}_value"
