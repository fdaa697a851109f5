"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Questions, answers and documents are normalised the same way: ASCII letters are lowercased, and each
run of ASCII punctuation and whitespace becomes one space. Every word n-gram of a benchmark item
becomes a space-padded pattern, so it matches whole words only. A single pass over a document finds
all patterns.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ringledger.llm.columns import (
    TERM,
    evaluate_once,
    let,
    extract_terms,
    unpack_row,
    sanitize_text,
)
from ringledger.llm.joining import skew_aware_join
from ringledger.shipping import ship_package
from ringledger.storage import materialize

_WINDOW_WORDS = 10
_AUTOMATON_BYTES = 8 * 1024 * 1024

_MATCHES_SCHEMA = """
    n_words bigint, n_hit bigint, item_ids array<string>,
    spans array<struct<first_word: bigint, end_word: bigint, first_char: bigint, end_char: bigint>>
"""
_NORMALISATION_TABLE = bytes(
    byte if re.match(TERM, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)

# The most recently built automaton on this Python worker, keyed by scan id.
_automaton_cache: dict[str, ahocorasick.Automaton] = {}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    ngram_size: int = _WINDOW_WORDS,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and the matched ``spans``.

    ``benchmark`` has an ``item_id`` and ``text_columns``, such as a question and an answer. An
    n-gram is ``ngram_size`` consecutive words of one such text, or the whole text if it is shorter.
    Spans are the maximal runs of matched words. Their word and character offsets refer to the
    original text, and are zero-based and end-exclusive.

    Null texts have no words. An item with a null id still matches but is not listed, and duplicate
    items count once. Each document is scanned in full and independently, so duplicate rows give
    duplicate results. An empty benchmark matches nothing, and an empty corpus returns no rows.
    Added columns replace existing columns with the same names.

    The total size of the n-grams is checked before they are broadcast. If it exceeds
    ``automaton_bytes``, they are hash-partitioned across several automata that scan sequentially,
    with the same result.
    """
    scanned = _scan_documents(
        docs, benchmark, text_columns, ngram_size, automaton_bytes
    )
    return unpack_row(scanned, col("found"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    ngram_size: int = _WINDOW_WORDS,
    automaton_bytes: int = _AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, keeping only the input columns."""
    scanned = _scan_documents(
        docs, benchmark, text_columns, ngram_size, automaton_bytes
    )
    return scanned.where(col("found.n_hit") == 0).select("row.*")


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str],
    ngram_size: int,
    automaton_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its matches from all scans in ``found``."""
    ship_package(docs.sparkSession)
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
    )
    ngrams = texts.select(
        "item_id", explode(_word_ngrams(sanitize_text(), ngram_size)).alias("window")
    )
    ngrams = materialize(ngrams.distinct())
    total_bytes = ngrams.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "window")))
    ).first()[0]
    num_scans = ceil((total_bytes or 1) / automaton_bytes)

    keyed = docs.select(
        sha2(sanitize_text(), 256).alias("key"), struct("*").alias("row")
    )
    scanned = keyed.withColumn(
        "found", lit(None).cast(StructType.fromDDL(_MATCHES_SCHEMA))
    )
    for scan_index in range(num_scans):
        if scan_index:
            prior_matches = (
                scanned.where(col("found.n_hit") > 0).select("key", "found").distinct()
            )
            scanned = skew_aware_join(keyed, materialize(prior_matches), "left")
        shard = ngrams.where(
            pmod(xxhash64("item_id", "window"), lit(num_scans)) == scan_index
        )
        matches = _scan_for_ngrams(shard, sanitize_text("row.text"), col("found"))
        scanned = scanned.withColumn("found", evaluate_once(matches))
    return scanned


def _word_ngrams(text: Column, width: int) -> Column:
    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        ngrams = transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )
        return array_remove(ngrams, "")

    return let(extract_terms(text), build_ngrams)


def _scan_for_ngrams(ngrams: DataFrame, text: Column, prior_matches: Column) -> Column:
    """Merge ``prior_matches`` with matches of ``ngrams``, which must be small enough to broadcast."""
    patterns = ngrams.sparkSession.sparkContext.broadcast(ngrams.toArrow())
    scan_id = uuid.uuid4().hex
    result_type = to_arrow_type(StructType.fromDDL(_MATCHES_SCHEMA))

    def scan(texts: pa.Array, prior_batch: pa.Array) -> pa.Array:
        if scan_id not in _automaton_cache:
            _automaton_cache.clear()
            _automaton_cache[scan_id] = _build_automaton(patterns.value)
        rows = zip(texts.cast(pa.large_binary()), prior_batch.to_pylist())
        return pa.array(
            [
                _search_text(_automaton_cache[scan_id], text.as_py(), prior)
                for text, prior in rows
            ],
            result_type,
        )

    return arrow_udf(scan, _MATCHES_SCHEMA)(text, prior_matches)


def _build_automaton(ngrams: pa.Table) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and item ids.

    Patterns are stored with one UTF-8 byte per character.
    """
    ids_by_ngram = defaultdict(list)
    for item_id, ngram in zip(
        ngrams["item_id"].to_pylist(), ngrams["window"].to_pylist()
    ):
        ids_by_ngram[ngram].append(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in ids_by_ngram.items():
        pattern = f" {ngram} ".encode().decode("latin-1")
        automaton.add_word(
            pattern, (ngram.count(" ") + 1, frozenset(item_ids) - {None})
        )
    automaton.make_automaton()
    return automaton


def _search_text(
    automaton: ahocorasick.Automaton, text: bytes, prior_matches: dict | None
) -> dict:
    normalised = text.translate(_NORMALISATION_TABLE)
    words = normalised.split()
    search_text = b" ".join([b"", *words, b""]).decode("latin-1")
    prior_spans = prior_matches["spans"] if prior_matches else []
    ranges = [(span["first_word"], span["end_word"]) for span in prior_spans]
    item_id_sets = {frozenset(prior_matches["item_ids"] if prior_matches else ())}

    scan_offset = word_offset = 0
    for end, (width, item_ids) in automaton.iter(search_text) if len(automaton) else ():
        word_offset += search_text.count(" ", scan_offset, end)
        scan_offset = end
        ranges.append((word_offset - width, word_offset))
        item_id_sets.add(item_ids)

    spans = (
        list(_to_character_spans(_merge_ranges(ranges), normalised)) if ranges else []
    )
    return {
        "n_words": len(words),
        "n_hit": sum(span["end_word"] - span["first_word"] for span in spans),
        "item_ids": sorted(frozenset().union(*item_id_sets)),
        "spans": spans,
    }


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _to_character_spans(ranges: list[list[int]], normalised: bytes) -> Iterator[dict]:
    """Map word ranges to the original text's character offsets, which ``normalised`` preserves."""
    data = np.frombuffer(normalised, np.uint8)
    in_word = data[(data & 0xC0) != 0x80] != ord(" ")
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    for start, end in ranges:
        char_offsets = {"first_char": starts[start], "end_char": ends[end - 1]}
        yield {"first_word": start, "end_word": end, **char_offsets}
