import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ringledger.llm import prefix_counts
from ringledger.llm.tokenizing import load_tokenizer, tokenizer_path
from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TRICKY_TEXT,
    generate_words,
)
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return load_tokenizer(path)


@pytest.fixture(scope="module")
def counter(tokenizer):
    return prefix_counts.PrefixCounter(tokenizer)


def count_prefix_tokens(tokenizer, text):
    return [len(token_ids(tokenizer, text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
@example(EDGE_CASE_TEXTS[1:])
@example(["a'", "s ", " b", "'l", "l"])
def test_counts_match_encoding_each_prefix_separately(tokenizer, counter, texts):
    expected = [count_prefix_tokens(tokenizer, text) for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == expected


def test_handles_very_long_word(tokenizer, counter):
    word = "".join(generate_words(0, 30_000))
    (counts,) = counter.count(pa.array([word])).to_pylist()
    for end in (1000, 99_999, len(word)):
        assert counts[end] == len(token_ids(tokenizer, word[:end]))


def test_token_budget_queries_use_precomputed_counts(spark, path, tokenizer):
    text = "The international organization"
    counts = count_prefix_tokens(tokenizer, text)
    assert counts != sorted(counts), "a longer prefix must sometimes have fewer tokens"
    rows = [(1, text, "old"), (1, text, "old"), (None, None, None), (3, "🙂🙂", None)]
    docs = make_df(spark, f"{DOCUMENT_SCHEMA}, prefix_tokens string", rows)

    counts_col = col("prefix_tokens")
    result_df = prefix_counts.with_prefix_counts(docs, path).select(
        prefix_counts.total_tokens(counts_col),
        prefix_counts.tokens_in_prefix(counts_col, 15),
        prefix_counts.longest_prefix_within(counts_col, 1),
        prefix_counts.truncate_to_token_budget(col("text"), counts_col, 2),
    )

    expected_row = (3, counts[15], 3, "The international")
    assert_same_rows(
        result_df, [expected_row, expected_row, (0, 0, 0, None), (4, 4, 0, "🙂")]
    )
    assert prefix_counts.with_prefix_counts(docs.limit(0), path).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        prefix_counts.with_prefix_counts(
            spark.range(1), tokenizer_path("word_bpe_49k.json")
        )
