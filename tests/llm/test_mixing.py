from collections import Counter
from math import log2

import pytest

from ringledger.llm.mixing import sample_mix, entropy, find_exponent, plan_mix
from tests.support import assert_same_rows, make_df

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, n_tokens bigint"
SIZES = {1_000_000: 1, 50_000: 2, 1_000: 1}
TOTAL_TOKENS = 1_101_000


def test_bisection_reaches_target_entropy_or_stops_at_max_epochs():
    assert entropy(
        SIZES, find_exponent(SIZES, TOTAL_TOKENS, 1.5, max_epochs=1000)
    ) == pytest.approx(1.5)
    assert find_exponent(SIZES, TOTAL_TOKENS, 0.1, max_epochs=1000) == 1
    assert find_exponent(
        SIZES, TOTAL_TOKENS, log2(4), max_epochs=1000
    ) == pytest.approx(0, abs=1e-6)

    exponent = find_exponent(SIZES, TOTAL_TOKENS, 1.5, max_epochs=4)
    weight = 1_000**exponent / sum(
        count * size**exponent for size, count in SIZES.items()
    )
    assert weight * TOTAL_TOKENS / 1_000 == pytest.approx(4)
    with pytest.raises(ValueError, match="epochs"):
        find_exponent(SIZES, 5 * TOTAL_TOKENS, None, max_epochs=4)


def test_fills_each_source_quota_with_full_epochs_then_full_blocks(spark):
    sources = ["hot"] * 5000 + ["small"] * 300 + [None] * 100
    rows = [(doc_id, source, 1 + doc_id % 40) for doc_id, source in enumerate(sources)]
    token_counts_df = make_df(spark, TOKEN_COUNT_SCHEMA, rows)
    mix = plan_mix(token_counts_df, budget=50_000, target_entropy=1.3, block_tokens=500)
    samples = sample_mix(token_counts_df, mix).collect()

    assert mix.entropy == pytest.approx(1.3)
    for plan in mix.sources.collect():
        source_samples = [sample for sample in samples if sample.source == plan.source]
        assert (
            0
            <= plan.weight * 50_000 - sum(sample.n_tokens for sample in source_samples)
            < 41
        )
        doc_counts = Counter(sample.doc_id for sample in source_samples)
        assert {
            doc_counts[row[0]] - int(plan.epochs)
            for row in rows
            if row[1] == plan.source
        } == {0, 1}
        first_half_tokens = sum(
            sample.n_tokens for sample in source_samples if sample.progress < 0.5
        )
        assert first_half_tokens == pytest.approx(plan.quota / 2, rel=0.2)

    small_samples = sorted(
        (s for s in samples if s.source == "small"), key=lambda s: s.progress
    )
    first_epoch, last_epoch = (
        Counter(s.block for s in small_samples if s.epoch == epoch) for epoch in (0, 1)
    )
    assert all(
        last_epoch[block] == first_epoch[block] for block in list(last_epoch)[:-1]
    )
    assert list(last_epoch) != list(first_epoch)[: len(last_epoch)]
    assert_same_rows(sample_mix(token_counts_df.repartition(7), mix), samples)


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a", 10, "x")] * 2,
        (None, "a", None, "x"),
        (2, None, 20, "x"),
        (3, "b", -5, "x"),
    ]
    token_counts_df = make_df(spark, f"{TOKEN_COUNT_SCHEMA}, epoch string", rows)
    sampled_df = sample_mix(
        token_counts_df, plan_mix(token_counts_df, budget=80)
    ).filter("n_tokens IS NOT NULL")
    expected = [(doc_id, epoch) for doc_id in (1, 1, 2) for epoch in (0, 1)]
    assert_same_rows(sampled_df.select("doc_id", "epoch"), expected)
