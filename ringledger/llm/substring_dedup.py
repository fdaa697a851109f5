"""Deduplicate passages across a corpus using Rabin-Karp hashes of sliding word windows.

1. Tasks hash every window. Duplicates within a chunk of text are resolved map-side, so a very
   frequent passage is sent to its hash bucket once per chunk rather than once per occurrence.
2. Spark shuffles the remaining windows to buckets, packed at about ten bytes each. Each bucket
   finds its duplicate hashes and emits all occurrences except the first.
3. A second packed shuffle groups the duplicates by document, where they are merged into maximal
   intervals and removed from the text.

A second, independent hash selects the bucket, and bucket size stays constant as the corpus grows,
so the false positive probability per window stays near 1e-13 regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    lit,
    nvl2,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ringledger.llm.batches import (
    HASH_BASES,
    chunk_batches,
    run_indices_and_positions,
    rolling_hashes,
    split_words,
    to_struct_array,
    hash_words,
)
from ringledger.llm.columns import SPACE, WORD, let, unpack_row, sanitize_text
from ringledger.llm.joining import skew_aware_join
from ringledger.llm.packed_shuffle import PACKED_SCHEMA, PackedShuffle
from ringledger.shipping import ship_package
from ringledger.storage import materialize

# ``settled`` marks a known duplicate that only needs to be routed to its document.
_WINDOW_DTYPE = np.dtype(
    {
        "names": ["hash", "id", "variant", "start", "bucket", "settled"],
        "formats": ["<u8", "<i8", "<i8", "<i4", "<i4", "?"],
    }
)
_INTERVALS_SCHEMA = "array<struct<first_word: int, end_word: int>>"
_REMOVED_SCHEMA = f"id bigint, variant bigint, removed {_INTERVALS_SCHEMA}"
_MAX_ID = 2**63 - 1
# Modulo 2**64, polynomial hashes of longer windows have collisions that hold for every base.
_MAX_WINDOW_WORDS = 255


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    windows_per_bucket: int = 1_000_000,
    fan_out: int = 16_384,
) -> DataFrame:
    """Add the ``removed`` intervals, their word count ``n_removed``, and the remaining ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier: under a
    smaller ``doc_id``, or at an earlier position in the same document. Windows are matched against
    the original input, not the deduplicated text. Intervals are zero-based, end-exclusive word
    ranges. Retained words keep their trailing whitespace, and text without duplicates is unchanged.
    ``windows_per_bucket`` controls task size and ``fan_out`` is the maximum number of buckets per
    shuffle; neither affects the result.

    Null text is treated as empty, and null ids sort last. Identical rows are treated as one
    document, not as duplicates of each other; different texts with the same id are ordered by hash.
    Texts are never truncated, empty input returns no rows, and added columns overwrite existing
    columns of the same name.
    """
    if not 1 <= window <= _MAX_WINDOW_WORDS:
        raise ValueError(f"a window has 1 to {_MAX_WINDOW_WORDS} words")
    spark = docs.sparkSession
    ship_package(spark)
    keyed_df = _with_keys(docs)
    text = sanitize_text("row.text")
    # A window's routing depends on its chunk, so sort to keep chunks identical across task retries.
    texts_df = keyed_df.select(
        "id", "variant", text.alias("text")
    ).sortWithinPartitions("id", "variant")
    # A word and its trailing space average about six bytes.
    estimated_windows = (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) / 6
    num_buckets = max(
        ceil(estimated_windows / windows_per_bucket),
        spark.sparkContext.defaultParallelism,
    )

    by_hash, by_document = (
        PackedShuffle(_WINDOW_DTYPE, count, fan_out, limit=2 * windows_per_bucket)
        for count in (num_buckets, ceil(num_buckets / 2))
    )
    hashed_df = texts_df.mapInArrow(
        partial(_hash_windows, width=window, by_hash=by_hash), PACKED_SCHEMA
    )
    find_repeats = partial(_find_repeats, by_hash=by_hash, by_document=by_document)
    repeats_df = by_hash.deliver(hashed_df).mapInArrow(find_repeats, PACKED_SCHEMA)
    merge_repeats = partial(_merge_repeats, width=window, by_document=by_document)
    intervals_df = by_document.deliver(repeats_df).mapInArrow(
        merge_repeats, _REMOVED_SCHEMA
    )

    join_key = struct("id", "variant").alias("key")
    intervals_df = materialize(intervals_df.select(join_key, "removed"))
    joined_df = skew_aware_join(
        keyed_df.select(join_key, "row"), intervals_df, "left"
    ).withColumn("text", text)
    removed = coalesce("removed", array().cast(_INTERVALS_SCHEMA))
    lengths = transform(
        removed, lambda interval: interval.end_word - interval.first_word
    )
    added_columns = struct(
        removed.alias("removed"),
        aggregate(lengths, lit(0).cast("bigint"), lambda acc, n: acc + n).alias(
            "n_removed"
        ),
        nvl2("removed", _remove_intervals(col("text"), col("removed")), "text").alias(
            "kept_text"
        ),
    )
    return unpack_row(joined_df, added_columns)


def _with_keys(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add the composite document key (``id``, ``variant``).

    The variant is a text hash if several rows share the id. Otherwise it is 0, which adds no
    shuffle overhead.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("id")
    keyed_df = docs.select(doc_id, struct("*").alias("row"))
    counts_df = keyed_df.groupBy("id").agg(F.count("*").alias("row_count"))
    duplicate_ids_df = materialize(counts_df.filter(col("row_count") > 1))
    if duplicate_ids_df.isEmpty():
        return keyed_df.withColumn("variant", lit(0).cast("bigint"))
    keyed_df = skew_aware_join(
        keyed_df, duplicate_ids_df, "left", sizes=duplicate_ids_df, key="id"
    )
    text_hash = xxhash64(sanitize_text("row.text"))
    return keyed_df.withColumn("variant", nvl2("row_count", text_hash, lit(0)))


def _hash_windows(
    batches: Iterator[pa.RecordBatch], width: int, by_hash: PackedShuffle
) -> Iterator[pa.RecordBatch]:
    for route_id, batch in enumerate(
        chunk_batches(batches), TaskContext.get().partitionId()
    ):
        words = split_words(batch["text"])
        row_indices, positions = run_indices_and_positions(
            np.maximum(np.diff(words.bounds) - width + 1, 0)
        )
        starts = words.bounds[row_indices] + positions
        window_hash, bucket_hash = (
            rolling_hashes(word_hashes[words.codes], starts, starts + width, base)
            for word_hashes, base in zip(hash_words(words.vocabulary), HASH_BASES)
        )
        windows = np.zeros(len(row_indices), _WINDOW_DTYPE)
        windows["hash"], windows["start"] = window_hash, positions
        windows["bucket"] = by_hash.bucket_of(bucket_hash)
        for name in ("id", "variant"):
            windows[name] = batch[name].to_numpy()[row_indices]

        is_first, is_repeat = _classify_occurrences(windows)
        yield by_hash.pack(windows.compress(is_first), route_id)
        yield by_hash.pack(
            _rekey_by_document(windows.compress(is_repeat), by_hash), route_id
        )


def _find_repeats(
    batches: Iterator[pa.RecordBatch],
    by_hash: PackedShuffle,
    by_document: PackedShuffle,
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeats, keeping only first occurrences and the current batch in memory."""
    first_seen = np.empty(0, _WINDOW_DTYPE)
    for batch in by_hash.unpack(batches):
        windows = np.concatenate([first_seen, batch.compress(~batch["settled"])])
        is_first, is_repeat = _classify_occurrences(windows)
        first_seen = windows.compress(is_first)
        repeats = np.append(
            batch.compress(batch["settled"]), windows.compress(is_repeat)
        )
        yield by_document.pack(
            _rekey_by_document(repeats, by_document), TaskContext.get().partitionId()
        )


def _merge_repeats(
    batches: Iterator[pa.RecordBatch], width: int, by_document: PackedShuffle
) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent repeated windows into maximal intervals."""
    repeats = np.empty(0, _WINDOW_DTYPE)
    for batch in by_document.unpack(batches):
        repeats = _sort_and_deduplicate(np.concatenate([repeats, batch]))
    starts = repeats["start"]
    is_new_doc = _is_run_start(repeats[["id", "variant"]])
    is_start = is_new_doc | (np.diff(starts, prepend=0) > width)
    intervals = to_struct_array(
        first_word=starts[is_start], end_word=starts[np.roll(is_start, -1)] + width
    )
    offsets = np.append(np.flatnonzero(is_new_doc[is_start]), len(intervals)).astype(
        np.int32
    )
    keys = {name: repeats[name][is_new_doc] for name in ("id", "variant")}
    yield pa.record_batch(
        {**keys, "removed": pa.ListArray.from_arrays(offsets, intervals)}
    )


def _classify_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first and for later occurrences of each hash.

    An exact copy of a first occurrence (same document and position) is in neither mask.
    """
    hashes = windows["hash"].copy()
    hash_order = np.argsort(hashes)
    is_start = _is_run_start(hashes[hash_order])
    candidate_indices = hash_order[~(is_start & np.roll(is_start, -1))]

    candidates = windows.take(candidate_indices)
    order = np.lexsort(
        [candidates[name] for name in ("start", "variant", "id", "hash")]
    )
    candidate_indices, candidates = candidate_indices[order], candidates.take(order)
    is_start = _is_run_start(candidates["hash"])
    first_seen = candidates.compress(is_start).take(np.cumsum(is_start) - 1)

    is_first = np.ones(len(windows), bool)
    is_repeat = np.zeros(len(windows), bool)
    is_first[candidate_indices], is_repeat[candidate_indices] = (
        is_start,
        candidates != first_seen,
    )
    return is_first, is_repeat


def _rekey_by_document(repeats: np.ndarray, shuffle: PackedShuffle) -> np.ndarray:
    """Bucket repeats by document to avoid skew from hot passages, clearing the now unused hash."""
    doc_hashes = (repeats["id"] ^ repeats["variant"]).view(np.uint64) * HASH_BASES[0]
    repeats["hash"], repeats["bucket"], repeats["settled"] = (
        0,
        shuffle.bucket_of(doc_hashes),
        True,
    )
    return _sort_and_deduplicate(repeats)


def _sort_and_deduplicate(repeats: np.ndarray) -> np.ndarray:
    repeats = repeats.take(
        np.lexsort([repeats[name] for name in ("start", "variant", "id")])
    )
    return repeats.compress(_is_run_start(repeats))


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _remove_intervals(text: Column, intervals: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(intervals.end_word, 0)
        ends = array_append(intervals.first_word, size(words))
        runs = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(runs), "")

    return let(
        regexp_extract_all(text, lit(f"{WORD}{SPACE}*"), 0), join_remaining_words
    )
