"""Tests for URL filtering. All URLs are synthetic."""

from collections import Counter
from math import log2
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ringledger.llm.boosting import Boosting, fit_boosted_trees
from ringledger.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tests.llm.corpus import generate_words
from tests.support import assert_same_rows, make_df

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    rng = Random(seed)
    for word in generate_words(seed, count):
        host = f"{word}.{rng.choice(['example', 'test'])}"
        path = f"/{word}" * rng.randint(1, 3)
        blocked_urls = [
            f"http://{rng.getrandbits(64):x}.example{path}",
            f"http://{word}.invalid{path}",
            f"http://{host}{path}.exe",
            f"http://{host}{path}?" + "&".join(f"{key}=1" for key in word[:4] + "xy"),
        ]
        allowed_url = f"http://{host}{path}" + rng.choice(["", ".htm", "?page=2"])
        is_blocked = rng.random() < 0.4
        yield rng.choice(blocked_urls) if is_blocked else allowed_url, is_blocked


def test_model_generalizes_to_unseen_urls(spark):
    training_df = make_df(
        spark,
        LABELLED_URL_SCHEMA,
        [*generate_labelled_urls(0, 3000), (None, True), ("x", None)],
    )
    model = fit_url_model(training_df, sample_rows=2000, boosting=Boosting(trees=5))

    classified_df = classify_urls(
        make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1, 1000)), model
    )
    assert (
        classified_df.filter((col("verdict") == "block") == col("blocked")).count()
        >= 980
    )


def test_boosted_trees_learn_feature_interactions(spark):
    rows = [
        (float(x), float(y), x > 2 and y < 5) for x in range(8) for y in range(8)
    ] * 5
    rows = make_df(spark, "x double, y double, label boolean", rows)
    model = fit_boosted_trees(rows, ["x", "y"], "label", Boosting(trees=2, depth=2))
    assert rows.filter((model.probability() > 0.5) != col("label")).isEmpty()


def test_lexical_features(spark):
    url = "http://a-1.b.test/x/yy/?p=1&q#r=2"
    features = spark.range(1).withColumns(lexical_features(lit(url))).first()
    entropy = -sum(n / len(url) * log2(n / len(url)) for n in Counter(url).values())

    assert (
        features.url_length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (33, 3, 2, 2)
    assert (features.digit_ratio, features.url_entropy) == pytest.approx(
        (3 / 33, entropy), abs=1e-3
    )


def test_only_rules_block_urls_without_training_data(spark):
    model = fit_url_model(make_df(spark, LABELLED_URL_SCHEMA, []))
    rules = [UrlRule("block", "test"), UrlRule("allow", "a.test", "/")]
    rules.append(UrlRule("block", "test", "/ab"))
    urls = [
        None,
        "",
        "http://b.test",
        "http://b.test",
        "http://a.test/ab",
        "http://" + "a" * 10**5,
    ]
    pages = make_df(
        spark,
        "url string, verdict int, host_length string",
        [(u, 1, "x") for u in urls],
    )

    classified_df = classify_urls(pages, model, rules).select(
        "rule", "verdict", "host_length"
    )
    rule_matches = [("test", "block", "x")] * 2 + [("a.test/", "allow", "x")]
    assert_same_rows(classified_df, rule_matches + [(None, "allow", "x")] * 3)
    assert classify_urls(pages.limit(0), model).count() == 0
