import pytest

from ringledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import DOCUMENT_SCHEMA, documents
from tests.support import assert_same_rows, make_df

# Synthetic evaluation set.
BENCHMARK_ITEMS = [
    (10, "What colour is the sky over Zürich?", "Mostly grey"),
    (9, "The sky over Zürich is wide", None),
    (9, "The sky over Zürich is wide", "?"),
    (None, "nameless", None),
]


@pytest.fixture
def benchmark(spark):
    return make_df(
        spark, "item_id int, question string, answer string", BENCHMARK_ITEMS
    )


@pytest.mark.parametrize("automaton_bytes", [70, 10_000])
def test_locates_question_and_answer_spans_in_original_text(
    spark, benchmark, automaton_bytes
):
    text = "Été 🙂: THE sky,\n over--Zürich is blue; mostly  GREY, almostly grey. ZÜRICH nameless"
    result = find_contamination(
        documents(spark, [text]), benchmark, ("question", "answer"), 4, automaton_bytes
    ).first()

    passages = [text[span.first_char : span.end_char] for span in result.spans]
    assert passages == ["THE sky,\n over--Zürich is", "mostly  GREY", "nameless"]
    assert (result.n_words, result.n_hit, result.item_ids) == (14, 8, ["10", "9"])


def test_preserves_clean_and_edge_case_rows_with_input_columns(spark, benchmark):
    clean_rows = [(1, None, 5), (None, "", None), *[(2, "the sky over", 7)] * 2]
    docs = make_df(
        spark,
        f"{DOCUMENT_SCHEMA}, n_hit int",
        [*clean_rows, (3, "x " * 50_000 + "nameless", 0)],
    )

    assert_same_rows(
        drop_contaminated(docs, benchmark, text_columns=["question"]), clean_rows
    )
    assert (
        drop_contaminated(docs, benchmark.limit(0), text_columns=["question"]).count()
        == 5
    )
