"""Cell-level audits of staged raw rows: the effects of cleaning and of alternative parsers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    substring,
    transform,
    weekofyear,
    when,
)

from ringledger.functions.dates import (
    iso_year,
    parse_date,
    parse_date_with_formats,
    parse_strict_iso_date,
)
from ringledger.functions.integers import (
    exact_integer,
    classify_integer_error,
    is_integer_error,
    is_plain_integer,
)
from ringledger.functions.text import (
    LOCAL_NULL_MARKERS,
    REMOTE_NULL_MARKERS,
    clean_text,
    phone_digits,
    trimmed,
)
from ringledger.operators.cleaning import clean_and_cast
from ringledger.operators.skew import lookup_join
from ringledger.schema import INTEGER_COLUMNS, RAW_COLUMNS
from ringledger.storage import materialize

DAY_FIRST_FORMATS = ("y-m-d", "d/m/y", "m/d/y", "y/m/d")
MONTH_FIRST_FORMATS = ("y-m-d", "m/d/y", "d/m/y", "y/m/d")

# Maps each raw column parsed during cleaning to the column that holds its typed value.
_RAW_TO_TYPED_COLUMN = {
    "date_appel": "date_appel",
    "heure_appel": "datetime_appel",
    **{name: name for name in INTEGER_COLUMNS},
    "numero_telephone": "numero_telephone_clean",
}


def find_integer_errors(raw_calls: DataFrame) -> DataFrame:
    """Find fractional, infinite or out-of-range values that would fail their file's load."""
    raw_value = col("raw_value")
    id_columns = ["row_id", "file_name"]
    return (
        raw_calls.unpivot(id_columns, list(INTEGER_COLUMNS), "column_name", "raw_value")
        .filter(
            ~is_plain_integer(raw_value)
            & is_integer_error(raw_value, exact_integer(raw_value))
        )
        .select(
            "row_id",
            "column_name",
            "file_name",
            raw_value,
            classify_integer_error(raw_value).alias("fault"),
        )
    )


def count_null_markers_by_dialect(raw_calls: DataFrame) -> DataFrame:
    """Count matching cells per column and null marker, and how many each dialect sets to null."""
    cell = col("cell")
    return (
        raw_calls.unpivot([], list(RAW_COLUMNS), "column_name", "cell")
        .filter(trimmed(cell).isin(*REMOTE_NULL_MARKERS))
        .groupBy("column_name", trimmed(cell).alias("marker"))
        .agg(
            count("*").alias("cell_count"),
            count_if(clean_text(cell, LOCAL_NULL_MARKERS).isNull()).alias("null_local"),
            count_if(clean_text(cell, REMOTE_NULL_MARKERS).isNull()).alias(
                "null_remote"
            ),
        )
    )


def count_cleaning_losses(raw_calls: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable (set to null) values per file and typed column."""
    raw_df = raw_calls.select(
        "file_name",
        *_RAW_TO_TYPED_COLUMN,
        struct(*_RAW_TO_TYPED_COLUMN).alias("delivered"),
    )
    raw_values = col("delivered")
    unparsed_values = (
        when(isnull(typed_name), raw_values[name])
        for name, typed_name in _RAW_TO_TYPED_COLUMN.items()
    )
    lost_values = transform(array(*unparsed_values), lambda cell: clean_text(cell))
    # Pre-aggregate by the lost values so the full scan uses a hash aggregate. Taking the min of
    # a string column directly would force a sort aggregate over all rows.
    partial_counts = (
        clean_and_cast(raw_df, keep=["file_name"])
        .withColumn("lost", lost_values)
        .groupBy("file_name", "lost")
        .agg(
            count("*").alias("rows"),
            *(
                count(typed_name).alias(f"kept_{name}")
                for name, typed_name in _RAW_TO_TYPED_COLUMN.items()
            ),
        )
    )
    file_stats = partial_counts.groupBy("file_name").agg(
        array(*map(_column_loss_stats, _RAW_TO_TYPED_COLUMN)).alias("columns")
    )
    return file_stats.select("file_name", inline_outer("columns"))


def _column_loss_stats(name: str) -> Column:
    lost_value = col("lost")[list(_RAW_TO_TYPED_COLUMN).index(name)]
    kept_count = F.sum(f"kept_{name}")
    lost_count = F.sum(when(lost_value.isNull(), 0).otherwise(col("rows")))
    return struct(
        lit(name).alias("column_name"),
        (F.sum("rows") - kept_count - lost_count).alias("missing_count"),
        kept_count.alias("kept_count"),
        lost_count.alias("lost_count"),
        F.min(lost_value).alias("lost_example"),
    )


def parse_dates(
    raw_calls: DataFrame, formats: Sequence[str] = DAY_FIRST_FORMATS
) -> DataFrame:
    """Parse each row's date using the first matching format."""
    parse_result = parse_date_with_formats(col("text"), formats)
    return (
        _select_date_strings(raw_calls)
        .select("row_id", parse_result.alias("reading"))
        .select("row_id", "reading.*")
        .withColumns(
            {"iso_year": iso_year(col("call_date")), "semaine": weekofyear("call_date")}
        )
    )


def infer_date_formats(
    raw_calls: DataFrame, formats: Sequence[str] = MONTH_FIRST_FORMATS
) -> DataFrame:
    """Parse all dates in each file using the first format that matches its first parseable date."""
    date_strings = _select_date_strings(raw_calls)
    parsed_dates = [parse_date(col("text"), date_format) for date_format in formats]
    first_match_index = coalesce(
        *(when(date.isNotNull(), index) for index, date in enumerate(parsed_dates))
    )
    format_index = col("format_index")
    format_by_file = (
        date_strings.withColumn("format_index", first_match_index)
        .groupBy("file_name")
        .agg(
            min_by(format_index, when(format_index.isNotNull(), col("row_id"))).alias(
                "format_index"
            )
        )
    )
    date_cases = (
        when(format_index == index, date) for index, date in enumerate(parsed_dates)
    )
    return lookup_join(
        date_strings, materialize(format_by_file), "file_name", spread_by=["row_id"]
    ).select(
        "row_id",
        "file_name",
        get(lit(list(formats)), format_index).alias("date_format"),
        coalesce(*date_cases).alias("call_date"),
    )


def count_late_calls_by_file(raw_calls: DataFrame) -> DataFrame:
    """Count same-day, late, early and undated calls for each file whose name starts with a date.

    Files contain few distinct date strings, so rows are aggregated first to parse each one once.
    """
    file_day = parse_strict_iso_date(substring("file_name", 1, len("yyyy-MM-dd")))
    days_late = col("days_late")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        raw_calls.groupBy("file_name", "date_appel")
        .count()
        .withColumn(
            "days_late", datediff(file_day, parse_date(trimmed(col("date_appel"))))
        )
        .groupBy("file_name")
        .agg(
            F.max(file_day).alias("file_day"),
            count_rows_where(days_late == 0).alias("on_day_rows"),
            count_rows_where(days_late > 0).alias("late_rows"),
            count_rows_where(days_late < 0).alias("early_rows"),
            count_rows_where(days_late.isNull()).alias("undated_rows"),
            F.max(when(days_late > 0, days_late)).alias("max_days_late"),
        )
        .filter(isnotnull("file_day"))
    )


def profile_phone_formats(raw_calls: DataFrame) -> DataFrame:
    """Return each phone number's call, file and format counts, and its most common format.

    Grouping sets count rows by format and by file in one pass, so a heavily skewed number reaches
    the final shuffle as only a few partial counts.
    """
    phone_column = "numero_telephone_clean"
    grouping_sets = [[phone_column, "spelling"], [phone_column, "file_name"]]
    partial_counts = (
        raw_calls.select(
            "file_name", trimmed(col("numero_telephone")).alias("spelling")
        )
        .withColumn(phone_column, phone_digits(col("spelling")))
        .groupingSets(grouping_sets, phone_column, "spelling", "file_name")
        .count()
    )
    call_count = when(isnotnull("spelling"), col("count"))
    frequency_order = when(isnotnull("spelling"), struct(-call_count, "spelling"))
    return (
        partial_counts.filter(isnotnull(phone_column))
        .groupBy(phone_column)
        .agg(
            F.sum(call_count).alias("call_count"),
            count("spelling").alias("spelling_count"),
            min_by("spelling", frequency_order).alias("usual_spelling"),
            count("file_name").alias("file_count"),
        )
    )


def _select_date_strings(raw_calls: DataFrame) -> DataFrame:
    return raw_calls.select(
        "row_id", "file_name", trimmed(col("date_appel")).alias("text")
    )
