from random import Random

import pytest
from pyspark.sql.functions import array_contains, col, count_if

from ringledger.llm.columns import sanitize_text
from ringledger.llm.label_model import fit_label_model
from ringledger.llm.quality import drop_low_quality, score_quality, text_signals
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_words, generate_prose
from tests.support import assert_same_rows, make_df


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = Random(0)
    rules = [(0.99, 0.8), (0.97, 0.7), (0.98, 0.5), (0.99, 0.6), (0.7, 0.3)]

    def simulate_vote(is_good, sensitivity, specificity):
        votes_keep = rng.random() < (sensitivity if is_good else 1 - specificity)
        return 0 if rng.random() < 0.2 else 1 if votes_keep else -1

    true_labels = [rng.random() < 0.7 for _ in range(100_000)]
    rows = [
        (is_good, [simulate_vote(is_good, *rule) for rule in rules])
        for is_good in true_labels
    ]
    rows = make_df(spark, "is_good boolean, votes array<int>", rows)
    model = fit_label_model(rows, col("votes"), len(rules))

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    accuracies = list(zip(model.keeps_good, model.rejects_bad))
    assert accuracies == [pytest.approx(rule, abs=0.03) for rule in rules]
    predictions = model.posterior(col("votes")) > 0.5, ~array_contains("votes", -1)
    model_errors, baseline_errors = rows.agg(
        *(count_if(col("is_good") != p) for p in predictions)
    ).first()
    assert model_errors < baseline_errors / 3


def test_repetition_counts_match_brute_force(spark):
    rng = Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "\r"], k=n % 60))
        for n in range(600)
    ]
    signals_df = documents(spark, texts).select(
        "doc_id", text_signals(sanitize_text()).alias("signals")
    )
    signals_df = signals_df.select("doc_id", "signals.*")
    expected = [
        (n, *brute_force.quality_counts(text)[:5]) for n, text in enumerate(texts)
    ]
    assert_same_rows(signals_df.select(signals_df.columns[:6]), expected)


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [generate_prose(seed, 10 + 3 * seed) for seed in range(80)]
    assert score_quality(documents(spark, texts)).rows.filter("NOT kept").isEmpty()


def test_drops_low_quality_documents_but_tolerates_single_rule_failure(spark):
    words = generate_words(0, 80)
    # Several kinds of synthetic low-quality text.
    low_quality = [
        None,
        "",
        "too short",
        " | ".join(words),
        "### ".join(words),
        "buy now " * 50,
    ]
    low_quality += [
        " ".join(f"{word} {word}" for word in words),
        "$$$ ".join(words).upper(),
    ]
    clean = [generate_prose(seed) for seed in range(60)] + [
        generate_prose(99).replace(".\n", "\n")[:-1]
    ]
    clean = [
        (None, clean[0], False),
        *((n, text, None) for n, text in enumerate(clean + clean[:1])),
    ]
    docs = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, kept boolean",
        clean + [(-1, text, True) for text in low_quality],
    )

    assert_same_rows(drop_low_quality(docs), clean)
    scored_row = score_quality(docs).rows.filter("doc_id = 60").first()
    assert (scored_row.kept, scored_row.rejected_by) == (True, ["unfinished_lines"])
