"""Column functions for call dates and times, all independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    extract,
    lit,
    regexp_replace,
    struct,
    when,
)

ISO_FORMAT = "y-m-d"

# Years are limited to 1678-2261, the range of the nanosecond timestamps used by export consumers.
_DATE_PART_PATTERNS = {
    "y": r"(?<y>167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])",
    "m": r"(?<m>1[0-2]|0?[1-9])",
    "d": r"(?<d>[12][0-9]|3[01]|0?[1-9])",
}
_TIME_OF_DAY = r"\A(?:2[0-3]|[01]?[0-9]):[0-5]?[0-9](?::[0-5]?[0-9])?\z"
_STRICT_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column, date_format: str = ISO_FORMAT) -> Column:
    """Parse the entire string in a date format such as ``y-m-d`` or ``d/m/y``; null if invalid.

    ``y`` matches four digits, ``m`` and ``d`` match one or two, and other characters are literal.
    """
    if any(date_format.count(part) != 1 for part in _DATE_PART_PATTERNS):
        raise ValueError(f"a date format needs y, m and d once each: {date_format!r}")
    pattern = (
        r"\A"
        + "".join(
            _DATE_PART_PATTERNS.get(char, re.escape(char)) for char in date_format
        )
        + r"\z"
    )
    iso_text = text
    if date_format != ISO_FORMAT:
        iso_text = regexp_replace(text, pattern, "${y}-${m}-${d}")
    return when(text.rlike(pattern), iso_text.try_cast("date"))


def parse_date_with_formats(text: Column, date_formats: Sequence[str]) -> Column:
    """Return a ``(call_date, date_format)`` struct for the first matching format, else null."""
    candidates = []
    for date_format in date_formats:
        call_date = parse_date(text, date_format)
        candidate = struct(
            call_date.alias("call_date"), lit(date_format).alias("date_format")
        )
        candidates.append(when(call_date.isNotNull(), candidate))
    return coalesce(*candidates)


def parse_strict_iso_date(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd``, as used in file names and export requests; null if invalid."""
    return when(text.rlike(_STRICT_ISO_DATE), text.try_cast("date"))


def combine_date_and_time(date_col: Column, time_text: Column) -> Column:
    """Combine a date with an ``h:m`` or ``h:m:s`` time; null if either is missing or invalid."""
    timestamp_text = concat(date_col.cast("string"), lit(" "), time_text)
    return when(time_text.rlike(_TIME_OF_DAY), timestamp_text.try_cast("timestamp_ntz"))


def iso_year(date_col: Column) -> Column:
    """Return the ISO week-numbering year, e.g. 2026 for 2025-12-29."""
    return extract(lit("YEAROFWEEK"), date_col)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a ``timestamp_ntz`` literal, with no time zone conversion."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def interval_since_year_one(timestamp: Column) -> Column:
    """Return the interval since 0001-01-01, which can be divided, negated or cast to seconds."""
    return timestamp - timestamp_ntz_literal(datetime.min)
