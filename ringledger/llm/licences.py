"""Detect licence notices with a positional index of their rarest words, using Spark expressions.

For each template, the words with the highest inverse document frequency (IDF) get a posting: the
template ID and the word's offset in the template. Each occurrence of an indexed word in a file
yields a candidate template and start position. Postings that agree on both are intersected, and
their weights sum to the candidate's score. A high-scoring candidate only matches if the template's
key phrases also appear there verbatim.

This tolerates edits to the other words of a notice while rejecting texts that merely share its
vocabulary. The scan does not require a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    concat,
    contains,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)

from ringledger.llm.columns import (
    TERM,
    nested_literal,
    let,
    long_size,
    extract_terms,
    sanitize_text,
    with_struct_fields,
)

_MAX_POSTINGS = 8
# Number of extra words to search for key phrases on each side of a candidate's span.
_SLACK_WORDS = 6

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, is_name: boolean, length: int, slack: int, phrases: array<string>,
    postings: array<struct<word: string, offset: int, weight: double>>
>>"""


@dataclass(frozen=True)
class Template:
    """A licence notice and its required key phrases, or a name to match in full if it has none."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Standard wording used to grant or reference well-known public licences.
NOTICE_TEMPLATES = (
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    Template("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution",),
    ),
    Template("cc-by-nc", "CC BY-NC", ("CC BY-NC",)),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("Attribution-NonCommercial",),
    ),
    Template("cc-by-nd", "CC BY-ND", ("CC BY-ND",)),
    Template("cc-by-sa", "CC BY-SA", ("CC BY-SA",)),
    Template(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("Attribution-ShareAlike",),
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0",)),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU GPL as published by the Free Software Foundation",
        ("free software", "GNU GPL"),
    ),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)


@dataclass(frozen=True)
class LicenceIndex:
    """Templates and the inverse document frequency of their words in a corpus."""

    templates: tuple[Template, ...]
    idf: dict[str, float]

    def postings(self, template: Template) -> list[dict]:
        """Return up to eight postings for the rarer half of the words. Weights sum to 1."""
        words = _split_terms(template.text)
        ranked_offsets = sorted(
            range(len(words)), key=lambda i: (-self.idf[words[i]], -len(words[i]))
        )
        top_offsets = ranked_offsets[: min((len(words) + 1) // 2, _MAX_POSTINGS)]
        total_idf = sum(self.idf[words[i]] for i in top_offsets)
        return [
            {"word": words[i], "offset": i, "weight": self.idf[words[i]] / total_idf}
            for i in top_offsets
        ]


def extract_template_words(
    docs: DataFrame,
    templates: Sequence[Template] = (*NAME_TEMPLATES, *NOTICE_TEMPLATES),
) -> DataFrame:
    """Reduce each text to the words needed for both indexing and scanning, in a single pass.

    Adds ``n_terms`` (the word count) and ``template_words`` (the distinct words that occur in any
    template, joined into a string for indexing). In ``text``, template words keep their positions
    and all other words are replaced by a placeholder. ``text`` is set to null if it is missing a
    key-phrase word for every template, since a scan could not match anything.
    """
    required_terms = [
        _split_terms(" ".join(_template_to_dict(template)["phrases"]))
        for template in templates
    ]
    vocabulary = sorted(
        set().union(
            *required_terms, *(_split_terms(template.text) for template in templates)
        )
    )
    placeholder = next(
        word for word in map(str, range(len(vocabulary) + 1)) if word not in vocabulary
    )

    def extract_fields(words: Column) -> Column:
        def build_struct(present_terms: Column) -> Column:
            def contains_all(terms: Column) -> Column:
                return forall(terms, lambda word: array_contains(present_terms, word))

            may_match = exists(
                nested_literal(required_terms, "array<array<string>>"), contains_all
            )
            masked_words = transform(
                words, lambda word: when(word.isin(vocabulary), word)
            )
            return struct(
                long_size(words).alias("n_terms"),
                array_join(present_terms, " ").alias("template_words"),
                when(may_match, array_join(masked_words, " ", placeholder)).alias(
                    "text"
                ),
            )

        return let(
            array_distinct(F.filter(words, lambda word: word.isin(vocabulary))),
            build_struct,
        )

    return with_struct_fields(docs, let(extract_terms(sanitize_text()), extract_fields))


def index_licences(
    docs: DataFrame,
    templates: Sequence[Template] = (*NAME_TEMPLATES, *NOTICE_TEMPLATES),
) -> LicenceIndex:
    """Build an index with the inverse document frequency of each template word in ``docs``."""
    if not all(_split_terms(template.text) for template in templates):
        raise ValueError("a template needs at least one word")
    vocabulary = sorted(
        {word for template in templates for word in _split_terms(template.text)}
    )
    present_terms = array_distinct(
        F.filter(extract_terms(sanitize_text()), lambda word: word.isin(vocabulary))
    )
    # Append an empty-string sentinel to every document to get the total document count.
    doc_terms = docs.select(explode(array_append(present_terms, "")).alias("word"))
    counts = doc_terms.groupBy("word").count()
    doc_freq = defaultdict(int, counts.collect())
    idf = {
        word: 1 + log((1 + doc_freq[""]) / (1 + doc_freq[word])) for word in vocabulary
    }
    return LicenceIndex(tuple(templates), idf)


def scan_licences(
    docs: DataFrame, index: LicenceIndex, min_score: float = 0.45
) -> DataFrame:
    """Add ``n_words`` and the ``licences`` matched in each full text, ordered by position.

    Each match has a zero-based ``first_word``, a ``label``, an ``is_name`` flag (false for notices)
    and a ``score``: the weighted fraction of the template's rare words at their expected offsets.
    Every occurrence of a name is reported, and matches at the same position are ordered by label.
    A null text has no words, duplicate rows give duplicate results, and empty input returns no
    rows. Added columns overwrite existing columns of the same name.
    """
    templates, postings = [], defaultdict(list)
    for template_id, template in enumerate(index.templates):
        templates.append(
            _template_to_dict(template) | {"postings": index.postings(template)}
        )
        for posting in templates[-1]["postings"]:
            postings[posting["word"]].append(
                {"template": template_id, "offset": posting["offset"]}
            )
    postings_by_word = nested_literal(postings, _POSTINGS_SCHEMA)
    templates_by_id = nested_literal(templates, _TEMPLATES_SCHEMA)
    n_templates = lit(len(templates)).cast("bigint")

    def scan(words: Column) -> Column:
        # Encode each (start, template) pair as one integer so candidates are cheap to deduplicate.
        def get_candidates(pos: Column) -> Column:
            return transform(
                postings_by_word[words[pos]],
                lambda p: (pos - p.offset) * n_templates + p.template,
            )

        def verify_candidate(candidate: Column) -> Column:
            template_id = pmod(candidate, n_templates)
            start = ((candidate - template_id) / n_templates).cast("int")
            return _verify_match(
                words, start, templates_by_id[template_id.cast("int")], min_score
            )

        hit_positions = transform(
            words, lambda word, pos: when(word.isin(list(postings)), pos)
        )
        candidates = array_distinct(
            flatten(transform(array_compact(hit_positions), get_candidates))
        )
        matches = sort_array(array_compact(transform(candidates, verify_candidate)))
        return struct(long_size(words).alias("n_words"), matches.alias("licences"))

    return with_struct_fields(docs, let(extract_terms(sanitize_text()), scan))


def _verify_match(
    words: Column, start: Column, template: Column, min_score: float
) -> Column:
    """Return the match at ``start``, or null if it scores too low or lacks a key phrase."""

    def add_weight(acc: Column, posting: Column) -> Column:
        is_match = get(words, start + posting.offset) == posting.word
        return acc + when(is_match, posting.weight).otherwise(0.0)

    def contains_key_phrases(passage: Column) -> Column:
        return forall(template.phrases, lambda phrase: contains(passage, phrase))

    window_start = greatest(start - template.slack, lit(0))
    window_words = F.slice(
        words,
        window_start + 1,
        start + template["length"] + template.slack - window_start,
    )
    passage = concat(lit(" "), array_join(window_words, " "), lit(" "))
    score = F.round(aggregate(template.postings, lit(0.0), add_weight), 6)
    match_struct = struct(
        greatest(start, lit(0)).cast("bigint").alias("first_word"),
        template.label.alias("label"),
        template.is_name.alias("is_name"),
        score.alias("score"),
    )
    return when((score >= min_score) & let(passage, contains_key_phrases), match_struct)


def _template_to_dict(template: Template) -> dict:
    phrases = template.key_phrases or [template.text]
    return {
        "label": template.label,
        "is_name": not template.key_phrases,
        "length": len(_split_terms(template.text)),
        "slack": _SLACK_WORDS if template.key_phrases else 0,
        "phrases": [f" {' '.join(_split_terms(phrase))} " for phrase in phrases],
    }


def _split_terms(text: str) -> list[str]:
    return re.findall(TERM, text.encode().lower().decode())
