"""Reporting metrics computed from cleaned calls."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    count,
    count_distinct,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    nullifzero,
    pmod,
    weekofyear,
    when,
)

from ringledger.functions.dates import interval_since_year_one
from ringledger.operators.slices import reporting_view
from ringledger.schema import DURATION_COLUMNS

_CALLER_COLUMN = "numero_telephone_clean"

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.1% and uses about 100 kB.
_QUANTILE_SKETCH_SIZE = 4096

# Callers are hashed into this many HyperLogLog++ sketches. Each has 5% error; their sum has 0.6%.
_CALLER_SHARDS = 64


def daily_summary(calls: DataFrame) -> DataFrame:
    """Return call counts, distinct callers and mean durations per day and short number."""
    # Sum as decimals to avoid overflow and precision loss when adding small values to large ones.
    means = [
        (
            F.sum(col(name).cast("decimal(28,0)")).cast("double")
            / nullifzero(count(name))
        )
        for name in DURATION_COLUMNS
    ]
    return (
        reporting_view(calls)
        .groupBy("call_day", "numero_court")
        .agg(
            count("date_appel").alias("call_count"),
            count_distinct(_CALLER_COLUMN).alias("caller_count"),
            *(
                mean.alias(f"mean_{name}")
                for name, mean in zip(DURATION_COLUMNS, means)
            ),
        )
        .filter(col("call_count") > 0)
    )


def repeat_callers(
    calls: DataFrame, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find callers who called again within ``window``, deduplicating by number and timestamp.

    Calls are bucketed into periods of length ``window``. Every call after the first in a period is
    a repeat, as is the first if the caller's previous call falls within the window. Individual
    calls are therefore only aggregated, and just the periods are sorted, even for frequent callers.
    """
    if window <= timedelta(0):
        raise ValueError("the window must be longer than zero")
    call_time = col("datetime_appel")
    period = call_function("div", interval_since_year_one(call_time), lit(window))
    periods = (
        calls.filter(isnotnull(_CALLER_COLUMN) & call_time.isNotNull())
        .groupBy(_CALLER_COLUMN, period.alias("period"))
        .agg(
            count_distinct(call_time).alias("calls"),
            F.min(call_time).alias("first_call"),
            F.max(call_time).alias("last_call"),
        )
    )
    previous_call = lag("last_call").over(
        Window.partitionBy(_CALLER_COLUMN).orderBy("period")
    )
    non_repeat_count = when(
        col("first_call") - previous_call <= lit(window), 0
    ).otherwise(1)
    return (
        periods.withColumn("repeats", col("calls") - non_repeat_count)
        .groupBy(_CALLER_COLUMN)
        .agg(
            F.sum("calls").alias("call_count"),
            F.sum("repeats").alias("repeat_count"),
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
        )
        .filter(col("repeat_count") > 0)
    )


def approx_weekly_callers(calls: DataFrame) -> DataFrame:
    """Return call counts and approximate distinct caller counts per ISO year and week.

    Many small sketches over disjoint sets of callers are as accurate as one large sketch, which
    Spark would store in thousands of columns. The estimate depends only on the set of callers.
    """
    shard = pmod(F.hash(_CALLER_COLUMN), lit(_CALLER_SHARDS))
    return (
        reporting_view(calls)
        .filter(isnotnull("date_appel"))
        .groupBy("iso_year", weekofyear("call_day").alias("iso_week"), shard)
        .agg(
            count("*").alias("calls"),
            approx_count_distinct(_CALLER_COLUMN).alias("callers"),
        )
        .groupBy("iso_year", "iso_week")
        .agg(
            F.sum("calls").alias("call_count"),
            F.sum("callers").alias("caller_estimate"),
        )
    )


def approx_duration_percentiles(calls: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of call duration per short number.

    The sketch stores 64-bit integers, so each estimate is a duration present in the data.
    """
    sketches = (
        calls.filter(isnotnull("duree_appel"))
        .groupBy("numero_court")
        .agg(
            count("*").alias("call_count"),
            kll_sketch_agg_bigint("duree_appel", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(quantile))
        for name, quantile in _PERCENTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")
