from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import asc, desc

from ringledger.llm.batches import HASH_BASES, rolling_hashes
from ringledger.llm.packed_shuffle import PackedShuffle
from ringledger.llm.substring_dedup import remove_repeated_passages
from ringledger.storage import materialize
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, words
from tests.support import assert_same_rows, make_df, setting, collect_tuples


def test_rolling_hash_matches_polynomial_hash_of_window():
    values = np.random.default_rng(0).integers(0, 2**64, 50, np.uint64)
    base = HASH_BASES[0]
    starts = np.arange(30)
    expected = [
        sum(
            int(value) * base**power
            for power, value in enumerate(values[start : start + 20])
        )
        % 2**64
        for start in starts
    ]
    assert rolling_hashes(values, starts, starts + 20, base).tolist() == expected


@pytest.mark.parametrize(
    ("window", "broadcasts", "fan_out"), [(1, "10m", 100), (6, -1, 2)]
)
def test_removes_overlapping_duplicate_spans(spark, window, broadcasts, fan_out):
    rng = Random(window)
    texts = [" ".join(rng.choices("abcA", k=rng.randrange(60))) for _ in range(80)]

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcasts):
        deduped_df = remove_repeated_passages(
            documents(spark, texts), window, 100, fan_out
        )
        rows = collect_tuples(deduped_df.select("doc_id", "kept_text", "removed"))

    expected = brute_force.remove_repeated_spans(list(enumerate(texts)), window)
    assert {doc_id: words(kept_text) for doc_id, kept_text, _ in rows} == expected
    for _, _, removed in rows:
        bounds = [bound for interval in removed for bound in interval.values()]
        assert bounds == sorted(set(bounds)), "intervals must neither overlap nor touch"


def test_shuffle_output_is_independent_of_input_row_order(spark, monkeypatch):
    """Output must be deterministic: after executor loss, buckets can come from different task attempts."""
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [(n, f"{n % 3} a b c d") for n in range(9)]
    ).coalesce(1)
    map_outputs, deliver = [], PackedShuffle.deliver

    def spy(shuffle, packed):
        map_outputs.append(packed)
        return deliver(shuffle, packed)

    monkeypatch.setattr(PackedShuffle, "deliver", spy)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        for order in (asc("doc_id"), desc("doc_id")):
            remove_repeated_passages(
                materialize(docs.sortWithinPartitions(order)), window=3
            )
        assert_same_rows(map_outputs[0], map_outputs[2])


def test_handles_edge_case_rows(spark):
    rows = [
        (-7, " a b\tc ", "clash"),
        (-7, " a b\tc ", "clash"),
        (1, "x\na b c\ny  z", None),
        (2, None, None),
        (3, "p q r one", None),
        (3, "p q r two", None),
        (None, "y z x a b c", None),
    ]
    docs = make_df(spark, f"{DOCUMENT_SCHEMA}, Removed string", rows).repartition(3)
    deduped_df = remove_repeated_passages(docs, window=3)

    assert deduped_df.columns == ["doc_id", "text", "removed", "n_removed", "kept_text"]
    assert_same_rows(deduped_df.filter("doc_id = 3").select("n_removed"), [(0,), (3,)])
    assert_same_rows(
        deduped_df.filter("NOT doc_id <=> 3").select(
            "doc_id", "n_removed", "kept_text"
        ),
        [*[(-7, 0, " a b\tc ")] * 2, (1, 3, "x\ny  z"), (2, 0, ""), (None, 4, "y z ")],
    )
    assert remove_repeated_passages(docs.limit(0)).count() == 0
