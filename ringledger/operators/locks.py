"""Compute when a job retrying at a fixed interval can first read a file locked by its sender."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when, zeroifnull

from ringledger.functions.dates import timestamp_ntz_literal

_NEVER = 2**63 - 1


def count_lock_retries(
    locks: DataFrame, start: datetime, interval: timedelta
) -> DataFrame:
    """Return ``retries`` and ``is_never_free`` for each ``path`` locked during any attempt.

    A lock is held from ``locked_from`` until ``locked_until``, or indefinitely if that is null.
    Locks are converted to ranges of attempt numbers, so a gap that falls between two attempts is
    ignored. Ranges are aggregated by path and starting attempt, so the time span bounds the size
    of each window partition.
    """

    def first_attempt_at_or_after(timestamp_col: str) -> Column:
        ceil_offset = lit(interval - timedelta.resolution)
        elapsed = col(timestamp_col) - timestamp_ntz_literal(start)
        attempt_no = call_function("div", elapsed + ceil_offset, lit(interval))
        return when(attempt_no < 0, 0).otherwise(attempt_no)

    first, end = col("first"), col("end")
    ranges = (
        locks.groupBy("path", first_attempt_at_or_after("locked_from").alias("first"))
        .agg(
            F.max(
                coalesce(first_attempt_at_or_after("locked_until"), lit(_NEVER))
            ).alias("end")
        )
        .filter(first < end)
    )
    preceding = (
        Window.partitionBy("path")
        .orderBy(first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = col("reached")
    first_free = coalesce(F.min(when(first > prev_max_end, prev_max_end)), F.max(end))
    return (
        ranges.withColumn("reached", zeroifnull(F.max(end).over(preceding)))
        .groupBy("path")
        .agg(
            when(first_free < _NEVER, first_free).alias("retries"),
            (first_free == _NEVER).alias("is_never_free"),
        )
    )
