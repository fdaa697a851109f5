"""Tests for scalability and skew handling, run on small datasets."""

import re
import time
from datetime import date
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
    when,
)
from ringledger.operators.components import connected_components
from ringledger.operators.file_audits import sanitize_headers, validate_files
from ringledger.operators.records import assemble_records
from ringledger.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    repartition_by_key_size,
    lookup_join,
    prefilter_by_keys,
    salted_left_join,
)
from ringledger.plans import call_table, deliveries, loads, raw_rows
from ringledger.plans.sql import get_plan_sql
from ringledger.sources.dialects import BY_CHANNEL
from ringledger.sources.folders import FolderZone
from ringledger.sources.landing import TableZone
from ringledger.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    setting,
    collect_tuples,
)


def get_explain_output(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and some keys are null."""
    row_id = col("id")
    return spark.range(20_000).withColumn(
        "key", when(row_id % 2 == 0, 0).when(row_id > 99, row_id % 997)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_table_is_not_broadcast(spark, skewed, capsys, how):
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("fact")
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, 1000):
        joined_df = lookup_join(skewed, lookup_df, "key", how)

    assert "Broadcast" not in get_explain_output(joined_df, capsys)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(997).toDF("key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        partition_sizes = dict(
            collect_tuples(
                lookup_join(skewed, lookup_df, "key")
                .groupBy(spark_partition_id())
                .count()
            )
        )
    assert max(partition_sizes.values()) < 0.35 * sum(partition_sizes.values())


def test_lookup_join_replicates_only_hot_keys(spark, skewed, capsys):
    with setting(spark, BROADCAST_LIMIT_SETTING, 0):
        unskewed_df = lookup_join(
            skewed.filter("key > 0"), spark.range(997).toDF("key"), "key"
        )
    assert "Generate" not in get_explain_output(unskewed_df, capsys)


def test_salted_left_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(900).select(
        (col("id") % 450).alias("key"), lit(True).alias("known")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = salted_left_join(skewed, lookup_df, "key", "id")
        partition_sizes = dict(
            collect_tuples(joined_df.groupBy(spark_partition_id()).agg(count("known")))
        )
    assert max(partition_sizes.values()) < 0.35 * sum(partition_sizes.values())
    assert_same_rows(joined_df, skewed.join(lookup_df.distinct(), "key", "left"))


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = prefilter_by_keys(
        spark.range(300_000), spark.range(0, 300_000, 3), "id"
    )
    is_match = col("id") % 3 == 0
    true_positives, false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert true_positives == 100_000 and false_positives < 1000


def test_table_zone_shuffles_file_data_once(spark, data_dir, tmp_path, capsys):
    files_df = read_table(spark, data_dir, "landing_files")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        fetched = TableZone(files_df).fetch(files_df.select("path"), str(tmp_path))
        plan = get_explain_output(fetched.rows(BY_CHANNEL, str(tmp_path)), capsys)

    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput .*", plan)
    assert not any("content" in columns for columns in exchange_inputs)
    assert sum("record" in columns for columns in exchange_inputs) == 1


def test_repartition_colocates_small_keys_and_splits_hot_key(spark):
    row_id = col("id")
    df = spark.range(400_000).withColumn(
        "key", when(row_id % 2 == 0, 0).otherwise(row_id % 100)
    )
    key_counts_df = df.groupBy("key").agg(count("*").alias("row_count"))

    repartitioned_df = repartition_by_key_size(df, key_counts_df, "key").withColumn(
        "task", spark_partition_id()
    )

    key_stats_df = repartitioned_df.groupBy("key").agg(
        count("*"), count_distinct("task")
    )
    assert_same_rows(
        key_stats_df, [(0, 200_000, 4), *((key, 4000, 1) for key in range(1, 100, 2))]
    )


def test_repartition_bounds_partition_size_for_large_input(spark):
    df = spark.range(6_000_000).withColumn("key", col("id") % 1000)
    key_counts_df = spark.range(1000).select(
        col("id").alias("key"), lit(6000).alias("row_count")
    )

    partition_sizes = dict(
        collect_tuples(
            repartition_by_key_size(df, key_counts_df, "key")
            .groupBy(spark_partition_id())
            .count()
        )
    )

    assert sum(partition_sizes.values()) == 6_000_000
    assert max(partition_sizes.values()) < 750_000


@pytest.mark.parametrize(
    "plan",
    [
        loads.ingest_staged_calls,
        call_table.committed_calls,
        call_table.duplicate_calls,
        raw_rows.infer_date_format_per_file,
        deliveries.cut_lines_at_comment,
    ],
)
def test_results_do_not_depend_on_broadcasts(spark, data_dir, plan):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert_same_rows(
            plan(spark, data_dir), run_sql(data_dir, get_plan_sql(plan.__name__))
        )


def test_cleaning_avoids_shuffle_and_prunes_unused_columns(spark, data_dir, capsys):
    cleaning_plan = get_explain_output(raw_rows.clean_calls(spark, data_dir), capsys)
    assert not re.search("Exchange|Python", cleaning_plan)
    summary_plan = get_explain_output(
        raw_rows.daily_call_summary(spark, data_dir), capsys
    )
    assert not re.search("commentaire|indice|raccrochage", summary_plan)


def test_header_drift_decodes_only_daily_files(spark, data_dir, capsys):
    plan = get_explain_output(
        deliveries.header_drift(spark, data_dir), capsys, "simple"
    )
    downstream_plan, upstream_plan = plan.split("[_word#", 1)
    assert "ISO-8859-1" in downstream_plan and "ISO-8859-1" not in upstream_plan


@pytest.mark.parametrize(
    "plan",
    [raw_rows.clean_calls, raw_rows.cleaning_loss_report, deliveries.compare_readers],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, capsys, plan):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        code = get_explain_output(plan(spark, data_dir), capsys, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_rows_from_small_files_on_disk_are_not_shuffled(spark, tmp_path, capsys):
    paths_df = make_df(spark, "path string", [(f"{tmp_path}/a.csv",)])
    rows_df = (
        FolderZone().fetch(paths_df, str(tmp_path)).rows(BY_CHANNEL, str(tmp_path))
    )

    downstream_plan, _ = get_explain_output(rows_df, capsys, "simple").split(
        "MapInArrow"
    )
    assert "Exchange" not in downstream_plan


def test_long_file_is_validated_in_linear_time(spark):
    content = (
        b"agent,indice,COMMENTAIRE\n" + b'A,1,"a comment, with a comma"\n' * 100_000
    )
    files = [(channel, channel, content) for channel in ("local", "remote")]
    verdicts_df = validate_files(
        make_df(spark, "path string, channel string, content binary", files)
    )

    start = time.monotonic()
    assert_same_rows(
        verdicts_df.select("verdict", "row_count"), [("sound", 100_000)] * 2
    )
    assert time.monotonic() - start < 60


def test_wide_header_is_sanitized_in_near_linear_time(spark):
    files_df = make_df(
        spark, "path string, content binary", [("a.csv", b"a,b," * 50_000 + b"a")]
    )

    start = time.monotonic()
    names = dict(
        collect_tuples(sanitize_headers(files_df).select("position", "column_name"))
    )
    assert [names[position] for position in (0, 1, 2, 100_000)] == [
        "a",
        "b",
        "a1",
        "a50000",
    ]
    assert time.monotonic() - start < 60


def test_assembles_multiline_records_with_arbitrary_line_ids(spark):
    rng = Random(3)
    ids = {rng.getrandbits(bits) * sign for bits in range(64) for sign in (1, -1)}
    ids = sorted(ids | set(range(1000, 2000)) | {2**63 - 1, -(2**63)})
    lines = [
        (line_id, "f", ['"a', "b", 'c"'][index % 3])
        for index, line_id in enumerate(ids)
    ]

    records_df = assemble_records(
        make_df(spark, "line_id bigint, file_name string, line string", lines)
    )

    assert_same_rows(
        records_df.select("record_no", "first_line_id"), enumerate(ids[::3], 1)
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = Random(4).sample(range(300), 300)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(400, 900)), (350, 350)]

    components_df = connected_components(make_df(spark, "one int, other int", edges))

    expected_star = [(node, 400) for node in [*range(401, 900), 999]]
    assert_same_rows(
        components_df, [(node, 0) for node in range(1, 300)] + expected_star
    )
