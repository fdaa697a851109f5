from collections import Counter

import pytest

import corpus_pipeline
from ringledger.llm import plans
from ringledger.llm.tokenizing import load_tokenizer, tokenizer_path
from ringledger.storage import materialize
from tests.llm import brute_force
from tests.llm.corpus import generate_words, generate_prose
from tests.support import assert_same_rows, make_df, collect_tuples

# The last four column names collide with columns that the stages use internally.
SCHEMA = "doc_id bigint, text string, source string, row int, kept int, key int, n_tokens int"
QUESTION = generate_prose(1000, 14)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [(1, QUESTION), (None, None)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_rows(spark, folder):
    clean = [(n, generate_prose(n), "large" if n < 50 else "small") for n in range(55)]
    clean += [(55, generate_prose(55), None), (56, generate_prose(56, 5000), "large")]
    contaminated = [(60, f"{generate_prose(60)} {QUESTION}", "large")]
    duplicates = [
        clean[0],
        (70, generate_prose(1), "small"),
        (None, generate_prose(2) + " One more.", "large"),
    ]
    low_quality = [
        (80, None, None),
        (81, "", "large"),
        (82, " | ".join(generate_words(0, 90)), "large"),
    ]
    docs = make_df(
        spark,
        SCHEMA,
        [
            (*row, 1, None, 3, 4)
            for row in clean + contaminated + duplicates + low_quality
        ],
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, folder))
        )

    *filtered_dfs, mixed_df, output_df = results
    expected_by_stage = [clean + contaminated + duplicates, clean + contaminated, clean]
    for result, rows in zip(filtered_dfs, expected_by_stage, strict=True):
        assert_same_rows(result, [(*row, 1, None, 3, 4) for row in rows])
    assert all(result.dtypes == docs.dtypes for result in (*filtered_dfs, mixed_df))
    source_counts = Counter(
        source for (source,) in collect_tuples(mixed_df.select("source"))
    )
    assert (
        source_counts["large"] < 51
        and source_counts["small"] > 5
        and source_counts[None] > 1
    )
    tokenizer = load_tokenizer(tokenizer_path(plans.TRAINING_TOKENIZER))
    texts = collect_tuples(mixed_df.select("doc_id", "text"))
    assert_same_rows(output_df, brute_force.token_stream(texts, tokenizer))


def test_empty_table_passes_through_all_stages(spark, folder):
    make_df(spark, SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    output_df = corpus_pipeline.run_pipeline(spark, folder)
    assert (output_df.columns, output_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
