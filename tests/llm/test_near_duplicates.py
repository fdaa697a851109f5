from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ringledger.llm import near_duplicates
from ringledger.llm.linking import find_connected_components
from ringledger.llm.minhash import CirculantMinHash
from ringledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_words, generate_prose
from tests.support import assert_same_rows, make_df


def apply_random_edits(words: list[str], rng: Random, n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            rng.choice(["the", str(rng.random())])
        ]
    return words[: len(words) - rng.choice([0, 0, 0, 8])]


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash(percent=70)
    words = generate_words(0, 1204)
    left, right = minhash.shingle_sets(
        pa.array([" ".join(words[:904]), " ".join(words[300:])])
    )
    assert len(np.intersect1d(left, right)) / len(np.union1d(left, right)) == 0.5
    agreement = np.mean(minhash.signature(left) == minhash.signature(right))
    assert agreement == pytest.approx(0.5, abs=0.06)


def test_clusters_near_duplicates_exactly_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng, original = Random(1), generate_words(1, 150)
    copies = [apply_random_edits(original, rng, rng.randrange(9)) for _ in range(600)]
    # Variants of heavily edited copies match each other, but not the main cluster.
    copies += [apply_random_edits(rng.choice(copies), rng, 1) for _ in range(150)]
    texts = [" ".join(words) for words in rng.sample(copies, len(copies))]
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def spy(pairs, sets, percent):
        pair_counts.append(pairs.count())
        return verify_pairs(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy)
    # With a few narrow LSH bands, nearly all texts share buckets, so most need the exact search.
    clusters_df = find_near_duplicates(
        documents(spark, texts), CirculantMinHash(85, band_rows=1)
    )

    assert_same_rows(
        clusters_df.drop("text_hash"),
        brute_force.duplicate_groups([*enumerate(texts)], 85),
    )
    assert all(pair_counts) and sum(pair_counts) < 8 * len(texts)


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    words = generate_words(2, 104)
    rows = [
        *[(5, generate_prose(1), "twin")] * 3,
        (6, generate_prose(1).upper(), "same but for case"),
        (None, generate_prose(1), "copy without an id"),
        (None, generate_prose(2), "alone without an id"),
        (5, generate_prose(3), "another text under one id"),
        *[(7, None, "null"), (7, None, "null"), (8, " ", "blank")],
        *[
            (9, "too short", "short"),
            (10, "Too\nshort", "short copy"),
            (11, "short too", "other"),
        ],
        (12, " ".join(words), "100 shingles"),
        (13, " ".join(words[:84]), "80 of them"),
        (14, " ".join(words[21:]), "79 of them"),
    ]
    docs = make_df(spark, f"{DOCUMENT_SCHEMA}, key string", rows).repartition(4)
    duplicate_keys = {
        "twin",
        "same but for case",
        "copy without an id",
        "short copy",
        "80 of them",
    }

    assert_same_rows(
        drop_near_duplicates(docs),
        [rows[0], *(r for r in rows if r[2] not in duplicate_keys)],
    )


@pytest.mark.parametrize("links_per_task", [150, 1000])
def test_finds_connected_components_within_and_across_tasks(spark, links_per_task):
    chain = Random(4).sample(range(12), 12)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(400, 600))]
    edges = make_df(spark, "node bigint, other bigint", edges)
    components_df = find_connected_components(edges, links_per_task=links_per_task)
    star = [(node, 400) for node in [*range(401, 600), 999]]
    assert_same_rows(components_df, [(node, 0) for node in range(1, 12)] + star)
