"""Brute-force reference implementations that compute expected results for the corpus queries."""

import hashlib
import struct
import zlib
from collections import Counter
from itertools import combinations
from math import log10

from tokenizers import Tokenizer

from tests.llm.corpus import ascii_lower, split_terms, sliding_windows, words

Documents = list[tuple[int, str | None]]

LICENCE_NAMES = {
    ("gnu", "general", "public", "license"): "gpl",
    ("apache", "license"): "apache",
    ("cc", "by"): "cc-by",
    ("mit", "license"): "mit",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def token_stream(docs: Documents, tokenizer: Tokenizer) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        ids = [*token_ids(tokenizer, text), 1]
        rows.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return rows


def unigram_scores(docs: Documents) -> list[tuple]:
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    tokenized = [(doc_id, [*words(ascii_lower(text)), None]) for doc_id, text in docs]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not held_out[doc_id]
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized
    ]


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 5))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 5))
        if counts[ngram] > 1
    ]
    num_repeated = len({start + offset for start in starts for offset in range(5)})
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def shingles(text: str | None) -> frozenset:
    tokens = words(ascii_lower(text))
    return frozenset(sliding_windows(tokens, min(len(tokens), 5)) if tokens else ())


def duplicate_groups(docs: Documents, min_jaccard_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if not a.isdisjoint(b) and 100 * len(a & b) >= min_jaccard_percent * len(a | b):
            low, high = sorted([roots[id_a], roots[id_b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def find_licence_names(text: str | None) -> tuple:
    terms = split_terms(text)
    matches = [
        (start, label)
        for name, label in LICENCE_NAMES.items()
        for start, ngram in enumerate(sliding_windows(terms, len(name)))
        if ngram == name
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(terms), len(matches), first, last, ",".join(labels)


def benchmark_hits(docs: Documents, benchmark_items: Documents) -> list[tuple]:
    ngram_index: dict[tuple, set[str]] = {}
    for item_id, text in benchmark_items:
        for ngram in (
            sliding_windows(split_terms(text), min(len(split_terms(text)), 10))
            if split_terms(text)
            else ()
        ):
            ngram_index.setdefault(ngram, set()).add(str(item_id))
    widths = {len(ngram) for ngram in ngram_index}
    rows = []
    for doc_id, text in docs:
        terms = split_terms(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(sliding_windows(terms, width)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + width))
                    item_ids |= ngram_index[ngram]
        digest = sha256(",".join(sorted(item_ids)))
        rows.append(
            (
                doc_id,
                len(terms),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    return rows


def remove_repeated_spans(docs: Documents, width: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        tokens, removed_positions = words(text), set()
        for start, ngram in enumerate(sliding_windows(tokens, width)):
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated[doc_id] = [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]
    return deduplicated
