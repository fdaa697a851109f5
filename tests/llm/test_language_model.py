from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32

from ringledger.llm import log_bilinear
from ringledger.llm.language_model import fit_language_model, score_texts
from ringledger.llm.log_bilinear import END_SYMBOL, LogBilinear, NetworkConfig
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, documents
from tests.support import assert_same_rows, make_df, collect_tuples

WORDS = [f"w{number}{'xy'[number % 2]}" for number in range(30)]


def generate_patterned_text(seed):
    """Generate text where each word is followed by one of the next two in WORDS, wrapping around."""
    rng = Random(seed)
    steps = [rng.randrange(30), *rng.choices([1, 2], k=rng.randrange(300))]
    return " ".join(WORDS[index % 30] for index in np.cumsum(steps))


@pytest.mark.parametrize("width", [1, 2, 3])
def test_probabilities_sum_to_one_for_any_context(width):
    rng = np.random.default_rng(0)
    model = LogBilinear(NetworkConfig(context=width), rng.dirichlet(np.ones(9)))
    model.parameters[:] = rng.normal(0, 0.5, len(model.parameters))

    for context in ([], [4], [4, END_SYMBOL], [1, 2, 3, 4]):
        log_probs = [
            model.log_probabilities(np.uint16([*context, symbol]))[-1]
            for symbol in range(9)
        ]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
    standalone, concatenated = (
        model.log_probabilities(np.uint16(s))
        for s in ([5, 6], [1, 2, END_SYMBOL, 5, 6])
    )
    assert standalone == pytest.approx(
        concatenated[3:], abs=1e-5
    ), "no context may reach across an end"


def test_pairwise_and_per_context_totals_match_during_training(monkeypatch):
    rng = np.random.default_rng(1)
    model = LogBilinear(NetworkConfig(batch_tokens=64), np.full(40, 1 / 40))
    symbols = (rng.integers(1, 3, 5000).cumsum() % 40).astype(np.uint16)

    for _ in range(2):
        model.train(symbols, rng)
        pairwise_log_probs = model.log_probabilities(symbols)
        with monkeypatch.context() as patch:
            patch.setattr(log_bilinear, "_MOST_PAIRED_SYMBOLS", 0)
            assert pairwise_log_probs == pytest.approx(
                model.log_probabilities(symbols), abs=1e-4
            )


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark):
    texts = [generate_patterned_text(seed) for seed in range(1500)]
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    docs = documents(spark, texts)
    # With these limits, some words fall back to a word class and some counts require the join.
    model = fit_language_model(
        docs, held_out, NetworkConfig(batch_tokens=256), 22, frequent_words=26
    )
    assert 0 < model.rare_counts.count() < 8

    actual = sorted(collect_tuples(score_texts(docs, model, carry=("doc_id",))))
    expected = brute_force.unigram_scores(list(enumerate(texts)))
    assert [row[1:4] for row in actual] == [
        pytest.approx((*row[2:4], row[5])) for row in expected
    ]
    held_out_rows = [
        row for row, expected_row in zip(actual, expected) if expected_row[1]
    ]
    assert sum(row[4] for row in held_out_rows) > 0.6 * sum(
        row[3] for row in held_out_rows
    )


def test_scores_edge_case_rows_without_training_data(spark):
    rows = [(None, None, 1), (1, "", 1), *[(2, "A " + "b" * 100, None)] * 2]
    docs = make_df(spark, f"{DOCUMENT_SCHEMA}, score int", rows)
    untrained_model = fit_language_model(docs.limit(0), mixing_steps=1)

    scores_df = score_texts(docs, untrained_model).select(
        "doc_id", "n_known", "base_score", "score"
    )
    one_token_score, three_token_score = (
        round(n_tokens * log10(1 / 257), 3) for n_tokens in (1, 3)
    )
    assert [
        row[3] for row in sorted(collect_tuples(scores_df), key=lambda row: row[3])
    ] == pytest.approx(
        [three_token_score, three_token_score, one_token_score, one_token_score],
        abs=0.05,
    )
    assert_same_rows(scores_df.select("n_known", "base_score").distinct(), [(0, 0.0)])
    assert score_texts(docs.limit(0), untrained_model).count() == 0
