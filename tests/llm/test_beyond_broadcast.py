"""Tests for the query plans used when intermediate results are too large to broadcast."""

from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from ringledger.llm import language_model
from ringledger.llm.decontamination import drop_contaminated, find_contamination
from ringledger.llm.near_duplicates import drop_near_duplicates
from ringledger.llm.substring_dedup import remove_repeated_passages
from ringledger.storage import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_prose
from tests.support import assert_same_rows, make_df, setting, collect_tuples

ORIGINALS = [(n, generate_prose(n, 30)) for n in range(10)]
COPY, COPIES = (None, generate_prose(0, 30)), 600

# Names that collide with internal columns, a name that needs quoting, and an unhashable type.
EXTRA_COLUMNS = {
    **dict.fromkeys(["row", "key", "origin", "found", "_salt", "a.b"], "'mine'"),
    "headers": "map('kind', 'page')",
}


@pytest.fixture(autouse=True)
def large_corpus_settings(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.files.minPartitionNum", 16),
    ):
        yield


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed table of ten documents plus many duplicates of the first."""
    df = make_df(spark, DOCUMENT_SCHEMA, ORIGINALS + [COPY] * COPIES)
    extra_columns = (expr(value).alias(name) for name, value in EXTRA_COLUMNS.items())
    return materialize(df.repartition(16).select("*", *extra_columns))


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, "item_id bigint, text string", ORIGINALS[:2])


def assert_not_skewed(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.7 * partition_sizes.total()


def test_drops_contaminated_duplicates_when_benchmark_needs_multiple_scans(
    docs, benchmark
):
    clean_df = drop_contaminated(docs, benchmark, automaton_bytes=1500)
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), ORIGINALS[2:])


def test_contamination_scan_avoids_skew_on_duplicate_rows(docs, benchmark):
    contamination_df = find_contamination(docs, benchmark, automaton_bytes=1500)
    assert contamination_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert Counter(collect_tuples(contamination_df.select("n_hit"))) == {
        (30,): COPIES + 2,
        (0,): 8,
    }
    assert_not_skewed(contamination_df)


def test_substring_dedup_avoids_skew_on_duplicate_rows(docs):
    deduped_df = remove_repeated_passages(docs)
    assert deduped_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "kept_text"), ORIGINALS + [(None, "")] * COPIES
    )
    assert_not_skewed(deduped_df)


def test_near_dedup_drops_duplicate_rows_and_keeps_originals(docs):
    deduped_df = drop_near_duplicates(docs.union(docs.filter("doc_id = 1")))
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), ORIGINALS)


def test_scoring_avoids_skew_when_rare_training_word_is_hot_key(spark, monkeypatch):
    training_df = documents(spark, ["a a a b b rare"])
    model = language_model.fit_language_model(
        training_df, shortlist=1, frequent_words=2
    )
    joined_dfs = []
    spread_join = language_model.spread_join

    def spy(*args, **kwargs):
        joined_dfs.append(spread_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(language_model, "spread_join", spy)
    scores_df = language_model.score_texts(documents(spark, ["rare " * 9] * 500), model)

    assert_same_rows(
        scores_df.select("n_known", "base_score"), [(10, 10 * log10(2 / 12))] * 500
    )
    assert_not_skewed(*joined_dfs)
