"""The reporting view and the date and week filters that exports apply to it."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    sequence,
    struct,
    substring,
    when,
    year,
)

from ringledger.functions.dates import iso_year, parse_strict_iso_date
from ringledger.operators.skew import lookup_join
from ringledger.storage import materialize

FULL_EXPORT_NAME = "all_data.csv"

ISO_WEEKS = range(1, 54)


def reporting_view(calls: DataFrame) -> DataFrame:
    """Add the columns that exports filter on: ``call_day``, ``iso_year`` and ``week_text``.

    This is a plain projection, so filters are pushed down to the call table scan.
    """
    day = _call_day()
    filter_columns = {
        "call_day": day,
        "iso_year": iso_year(day),
        "week_text": _week_text(),
    }
    return calls.withColumns(filter_columns)


@dataclass(frozen=True)
class Days:
    """A date range filter on calls, inclusive of the entire first and last days."""

    first: date
    last: date

    @classmethod
    def of_iso_weeks(cls, first: tuple[int, int], last: tuple[int, int]) -> "Days":
        """Build the date range from one (ISO year, week) through another, in calendar order."""
        return cls(date.fromisocalendar(*first, 1), date.fromisocalendar(*last, 7))

    def condition(self) -> Column:
        return _call_day().between(self.first, self.last)


@dataclass(frozen=True)
class WeekRange:
    """A week number range filter on calls, compared lexicographically and ignoring the year.

    For example, ``'1'`` to ``'2'`` also includes weeks 10 to 19.
    """

    first: str
    last: str

    def numbers(self) -> list[int]:
        """Return the matching ISO week numbers, for Parquet data skipping or index lookups."""
        return [
            number for number in ISO_WEEKS if self.first <= str(number) <= self.last
        ]

    def condition(self) -> Column:
        week = col("semaine")
        pushdown_filter = (
            week.isin(self.numbers()) | (week < ISO_WEEKS[0]) | (week > ISO_WEEKS[-1])
        )
        return pushdown_filter & _week_text().between(self.first, self.last)


Slice = Days | WeekRange


def slot_key() -> Column:
    """Build a key from the columns that requests filter on. The calendar bounds its cardinality."""
    return struct("call_day", "week_text").alias("slot")


def parse_export_requests(requests: DataFrame) -> DataFrame:
    """Parse export requests, adding ``axis``, ``first``, ``last`` and ``export_name``.

    The axis is ``day``, ``week`` or ``all``. Axis and name are null if the request is invalid.
    """
    kind, first = col("kind"), col("lower_bound")
    is_range = kind.isin("date_range", "week_range")
    last = when(is_range, col("upper_bound")).otherwise(first)
    has_valid_dates = (
        parse_strict_iso_date(first).isNotNull()
        & parse_strict_iso_date(last).isNotNull()
    )
    axis = (
        when(kind.isin("day", "date_range") & has_valid_dates, "day")
        .when(
            kind.isin("week", "week_range") & first.isNotNull() & last.isNotNull(),
            "week",
        )
        .when(kind == "all", "all")
    )
    stem = concat_ws("_", lit("export"), first, when(is_range, last))
    export_name = when(col("axis") == "all", FULL_EXPORT_NAME).when(
        isnotnull("axis"), concat(stem, lit(".csv"))
    )
    return requests.withColumns(
        {"axis": axis, "first": first, "last": last}
    ).withColumn("export_name", export_name)


def match_slots(parsed_requests: DataFrame, slots: DataFrame) -> DataFrame:
    """Join each request to the rows of ``slots`` within its range.

    A pure range join would compare every pair of rows. Both sides are therefore bucketed, by year
    for days and by first character for weeks, and the bucket is used as an equi-join key.
    """
    axis = col("axis")
    first = col("first")
    last = col("last")
    first_day = parse_strict_iso_date(first)
    last_day = parse_strict_iso_date(last)
    week_prefixes = F.filter(
        lit(list("-0123456789")),
        lambda char: char.between(_first_char(first), _first_char(last)),
    )
    request_buckets = (
        when(
            axis == "day",
            sequence(year(first_day), year(last_day)).cast("array<string>"),
        )
        .when(axis == "week", week_prefixes)
        .when(axis == "all", lit([""]))
    )
    day = col("slot.call_day")
    week = col("slot.week_text")
    slot_buckets = map_from_arrays(
        lit(["day", "week", "all"]),
        array(year(day).cast("string"), _first_char(week), lit("")),
    )
    in_range = (
        when(axis == "day", day.between(first_day, last_day))
        .when(axis == "week", week.between(first, last))
        .otherwise(True)
    )
    return (
        slots.select("*", explode(slot_buckets).alias("axis", "bucket"))
        .join(
            parsed_requests.withColumn("bucket", explode(request_buckets)),
            ["axis", "bucket"],
        )
        .filter(in_range)
        .drop("bucket")
    )


def find_stale_exports(
    requests: DataFrame, calls: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find past export requests that match rows from files loaded after the request."""
    by_file_and_slot = reporting_view(calls).groupBy(
        col("ingest_file").alias("file_name"), slot_key()
    )
    loaded_counts = materialize(
        by_file_and_slot.count().join(ledger.drop("import_id"), "file_name")
    )
    matches = match_slots(
        parse_export_requests(requests), loaded_counts.select("slot").distinct()
    )
    matches = materialize(matches.select("slot", "export_id", "requested_at"))

    is_late = col("imported_at") > col("requested_at")
    row_count = col("count")
    return (
        lookup_join(loaded_counts, matches, "slot", spread_by=["file_name"])
        .groupBy("export_id")
        .agg(
            F.sum(when(is_late, 0).otherwise(row_count)).alias("rows_then"),
            F.sum(when(is_late, row_count)).alias("rows_since"),
            count_distinct(when(is_late, col("file_name"))).alias("files_since"),
            F.max("imported_at").alias("last_import"),
        )
        .filter(col("rows_since") > 0)
    )


def _call_day() -> Column:
    return col("date_appel").cast("date")


def _week_text() -> Column:
    return col("semaine").cast("string")


def _first_char(text: Column) -> Column:
    return substring(text, 1, 1)
