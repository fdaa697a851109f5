from random import Random

import pytest

from ringledger.llm import plans
from ringledger.llm.licences import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    Template,
    index_licences,
    scan_licences,
    extract_template_words,
)
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_prose
from tests.support import assert_same_rows, make_df, collect_spark_events, setting


def collect_licences(spark, texts):
    docs = documents(spark, texts)
    scanned_df = scan_licences(docs, index_licences(docs)).sort("doc_id")
    return [row.licences for row in scanned_df.collect()]


def test_finds_every_occurrence_of_licence_name(spark):
    rng = Random(0)
    vocabulary = "GNU general public license License apache cc by mit é".split()
    texts = [rng.choice(" -\n").join(rng.choices(vocabulary, k=n)) for n in range(300)]
    for text, matches in zip(texts, collect_licences(spark, texts)):
        starts = [match.first_word for match in matches if match.is_name]
        expected = brute_force.find_licence_names(text)[1:4]
        assert (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        ) == expected


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    # Synthetic variants of well-known licence notices.
    cases = {
        "Permission is hereby granted, free of charge, to anyone at all obtaining one copy of that "
        "software and associated documentation files": {"mit"},
        "Permission is hereby granted, for a fee, to any person obtaining a copy of this software "
        "and associated documentation files": set(),
        "documentation files associated, free of charge; obtaining is hereby granted": set(),
        "rights all reserved": set(),
        "Licensed under CC BY-NC 4.0": {"cc-by", "cc-by-nc"},
        "under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
    }
    embedded = [
        f"{generate_prose(n)} {notice.text} {generate_prose(n + 50)}"
        for n, notice in enumerate(NOTICE_TEMPLATES)
    ]
    results = collect_licences(spark, [*cases, *embedded])

    assert [
        {match.label for match in matches} for matches in results[: len(cases)]
    ] == list(cases.values())
    for notice, matches in zip(NOTICE_TEMPLATES, results[len(cases) :]):
        assert (120, notice.label, False, 1.0) in matches


def test_index_uses_words_that_are_rare_in_corpus(spark):
    for common, rare in [("cc", "by"), ("by", "cc")]:
        index = index_licences(documents(spark, [common, common, rare]))
        assert [posting["word"] for posting in index.postings(NAME_TEMPLATES[2])] == [
            rare
        ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "x"),
        *[(1, "MIT license", "x")] * 2,
        (2, "cc by " * 20_000, None),
    ]
    docs = make_df(spark, f"{DOCUMENT_SCHEMA}, licences string", rows)
    index = index_licences(docs.limit(0))

    scanned_df = scan_licences(docs, index).selectExpr(
        "doc_id", "n_words", "size(licences)"
    )
    assert_same_rows(
        scanned_df, [(None, 0, 0), (1, 2, 1), (1, 2, 1), (2, 40_000, 20_000)]
    )
    assert scan_licences(docs.limit(0), index).count() == 0


# Synthetic templates: numbers, accents, a key phrase absent from its notice and one with no words.
EDGE_CASE_TEMPLATES = (
    Template("numbers", "0 1 2"),
    Template("accents", "Tous droits réservés", ("Éditions",)),
    Template("wordless", "free software", ("...",)),
)


@pytest.mark.parametrize(
    "templates", [(*NAME_TEMPLATES, *NOTICE_TEMPLATES), EDGE_CASE_TEMPLATES]
)
def test_extracting_template_words_preserves_index_and_matches(spark, templates):
    rng = Random(1)
    fragments = [
        text
        for template in templates
        for text in (template.text, *template.key_phrases)
    ]
    fragments += [*rng.sample(" ".join(fragments).split(), 9), *["other", "Éclair"] * 5]
    texts = [" ".join(rng.choices(fragments, k=n % 12)) for n in range(400)]
    docs = documents(spark, [None, "", "?!", *texts])
    index = index_licences(docs, templates)
    extracted_df = extract_template_words(docs, templates)

    assert (
        index_licences(extracted_df.selectExpr("template_words AS text"), templates)
        == index
    )
    assert_same_rows(
        scan_licences(extracted_df, index)
        .select("doc_id", "n_terms", "licences")
        .collect(),
        scan_licences(docs, index).select("doc_id", "n_words", "licences").collect(),
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_labelling_reads_the_documents_once(spark, tmp_path, copies):
    rows = [
        (None, None, "x"),
        (1, "The MIT license", "x"),
        (1, "no such name", None),
        (2, "", "x"),
    ]
    make_df(spark, DOCUMENT_SCHEMA, rows * copies).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (None, 0, None, ""),
        (1, 3, 1, "mit"),
        (1, 3, None, ""),
        (2, 0, None, ""),
    ] * copies

    def check_labels():
        labelled_df = plans.licence_labels(spark, str(tmp_path))
        assert_same_rows(
            labelled_df.select("doc_id", "n_words", "first_word", "labels"), expected
        )

    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        events = collect_spark_events(spark, tmp_path / "log", check_labels)
    start_events = [
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    ]
    assert (
        sum(
            event["physicalPlanDescription"].count("documents.parquet")
            for event in start_events
        )
        == 1
    )
