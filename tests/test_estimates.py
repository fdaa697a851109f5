"""Test approximate aggregates against exact results, and charset detection on held-out labels."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    when,
)

from ringledger.operators import reports
from ringledger.plans import call_table, deliveries
from tests.support import assert_same_rows, run_sql, read_table_rows, collect_tuples


@pytest.fixture(params=["small", "large"])
def tables(request, data_dir, test_data):
    return data_dir if request.param == "small" else str(test_data / "sf0.1")


def is_close(estimate, count):
    return abs(estimate - count) <= max(0.05 * count, 2 if count else 0)


def test_approx_weekly_callers(spark, tables):
    exact = run_sql(
        tables,
        """SELECT isoyear(date_appel), week(date_appel), count(*),
                  count(DISTINCT numero_telephone_clean)
           FROM call_logs WHERE date_appel IS NOT NULL GROUP BY ALL""",
    )
    estimates = sorted(collect_tuples(call_table.approx_weekly_callers(spark, tables)))
    for actual, expected in zip(estimates, sorted(collect_tuples(exact)), strict=True):
        assert actual[:3] == expected[:3]
        assert is_close(actual[3], expected[3])


def test_approx_weekly_callers_across_cardinalities(spark):
    cardinality = when(col("id") % 250 == 0, 100_000).otherwise(col("id") % 250)
    day = date_from_unix_date(col("id").cast("int") * 7)
    calls_df = spark.range(2000).select(
        day.cast("timestamp_ntz").alias("date_appel"),
        col("id").alias("semaine"),
        explode(sequence(lit(1), cardinality)).alias("caller"),
    )
    calls_df = calls_df.withColumn(
        "numero_telephone_clean", concat_ws("0", "semaine", "caller")
    )
    for _, _, count, estimate in collect_tuples(
        reports.approx_weekly_callers(calls_df)
    ):
        assert is_close(estimate, count)


def test_approx_duration_percentiles(spark, tables):
    exact = run_sql(
        tables,
        """SELECT numero_court, list(duree_appel ORDER BY duree_appel)
           FROM call_logs WHERE duree_appel IS NOT NULL GROUP BY ALL""",
    )
    groups = dict(collect_tuples(exact))
    for short_number, count, *estimates in collect_tuples(
        call_table.approx_duration_percentiles(spark, tables)
    ):
        durations = groups.pop(short_number)
        tolerance = 0.005 * count + 1
        assert count == len(durations)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
    assert not groups


@pytest.mark.parametrize(("scale", "overall"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_predicted_charsets_match_held_out_labels(spark, test_data, scale, overall):
    samples = read_table_rows(str(test_data / scale), "charset_samples")
    predicted = dict(
        collect_tuples(deliveries.learn_charsets(spark, str(test_data / scale)))
    )

    unseen = [sample for sample in samples if sample.held_out or not sample.charset]
    assert predicted.keys() == {sample.sample_id for sample in unseen}
    train_counts = Counter(
        sample.charset for sample in samples if sample.sample_id not in predicted
    )
    assert set(predicted.values()) <= train_counts.keys()

    test_counts = Counter(sample.charset for sample in unseen if sample.charset)
    correct_counts = Counter(
        sample.charset
        for sample in unseen
        if predicted[sample.sample_id] == sample.charset
    )
    assert correct_counts.total() >= overall * test_counts.total()
    assert all(
        correct_counts[label] >= 0.7 * test_counts[label]
        for label in train_counts
        if train_counts[label] >= 100
    )
