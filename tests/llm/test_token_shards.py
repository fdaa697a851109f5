from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm.token_shards import TokenShards, write_token_shards
from ringledger.llm.tokenizing import Encoder, load_tokenizer, tokenizer_path
from ringledger.llm.wavelet import DOCUMENT_DTYPE, WaveletMatrix, encode_shard
from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    TRICKY_TEXT,
    generate_prose,
)
from tests.support import assert_same_rows, make_df, collect_tuples

NO_DOCUMENTS = np.empty(0, DOCUMENT_DTYPE)


@pytest.fixture(scope="module")
def word_tokenizer():
    return tokenizer_path("word_bpe_49k.json")


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 5, 255, 256, 49_407, 2**32 - 1]), max_size=70),
    st.data(),
)
def test_wavelet_matrix_queries_match_list_operations(ids, data):
    shard_bytes = encode_shard(np.array(ids, np.uint32), NO_DOCUMENTS, block_bits=16)
    matrix = WaveletMatrix(pa.BufferReader(shard_bytes))
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))

    assert matrix.decode().tolist() == ids
    assert matrix.access(range(len(ids))[::-1]).tolist() == ids[::-1]
    for token in {*ids, 3, 2**33}:
        positions = [
            pos
            for pos, value in enumerate(ids)
            if value == token and start <= pos < stop
        ]
        assert matrix.count(token) == ids.count(token)
        assert matrix.count(token, start, stop) == len(positions)
        assert matrix.occurrences(token, start, stop).tolist() == positions


def test_compresses_skewed_ids_and_detects_corruption():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 300_000), 2**16 - 1)
    shard_bytes = bytearray(encode_shard(ids, NO_DOCUMENTS))
    assert len(shard_bytes) < 0.7 * 2 * len(ids)

    shard_bytes[-100] ^= 1  # Flip a bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        WaveletMatrix(pa.BufferReader(bytes(shard_bytes))).decode()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_library(name, by_word):
    tokenizer = load_tokenizer(tokenizer_path(name))
    encoder = Encoder(tokenizer)
    assert encoder.by_word == by_word

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            TRICKY_TEXT | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1, max_size=4
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert actual == [token_ids(tokenizer, text) for text in texts]

    assert_ids_match()


def test_shards_are_read_and_searched_as_one_stream(spark, tmp_path, word_tokenizer):
    rows = [
        (None, "no id"),
        (-5, None),
        (3, generate_prose(3, 900)),
        *[(4, "the same")] * 3,
    ]
    rows += [(doc_id, generate_prose(doc_id, 40)) for doc_id in range(5, 30)]
    tokenizer = load_tokenizer(word_tokenizer)
    stream = [
        (doc_id, token)
        for doc_id, text in rows
        for token in [*token_ids(tokenizer, text), 1]
    ]
    docs = make_df(
        spark, f"{DOCUMENT_SCHEMA}, origin string, start int", rows[::-1]
    ).repartition(3)

    write_token_shards(docs, str(tmp_path), word_tokenizer, end_id=1, shard_tokens=300)
    # Simulate an orphan file left by a failed task.
    Path(tmp_path, "shards", "000000-000000000000-lost.wavelet").write_bytes(
        b"WAVELET1"
    )
    shards = TokenShards(spark, str(tmp_path))

    stored_rows = sorted(collect_tuples(shards.documents()), key=lambda row: row[1])
    assert [
        (doc_id, token)
        for doc_id, _, ids in stored_rows
        for token in np.frombuffer(ids, "<u4")
    ] == stream
    sizes = collect_tuples(shards.manifest().select("n_tokens", "n_documents"))
    assert len(sizes) > 5 and all(
        n_tokens <= 300 or n_documents == 1 for n_tokens, n_documents in sizes
    )

    (query_token,), counts = token_ids(tokenizer, "the"), Counter(
        token for _, token in stream
    )
    assert_same_rows(
        shards.count([query_token, 1, 7]),
        [(query_token, counts[query_token]), (1, len(rows)), (7, 0)],
    )
    occurrences = [
        (doc_id, pos)
        for pos, (doc_id, token) in enumerate(stream)
        if token == query_token
    ]
    assert_same_rows(shards.occurrences(query_token), occurrences)
    assert_same_rows(
        shards.tokens_between(2, 3000),
        [(pos, stream[pos][1]) for pos in range(2, 3000)],
    )


def test_handles_empty_input_and_rejects_existing_output(
    spark, tmp_path, word_tokenizer
):
    empty_df = make_df(spark, DOCUMENT_SCHEMA, [])
    assert (
        write_token_shards(empty_df, str(tmp_path), word_tokenizer, 1)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_shards(empty_df, str(tmp_path), word_tokenizer, 1)
