"""Cluster near-duplicate documents using MinHash LSH and exact Jaccard verification.

A bucket may hold a third of the corpus, so all-pairs comparison within buckets is avoided.

1. Documents with the same shingle set collapse into one node, which is assigned a bucket per band.
2. Every bucket member is compared with the bucket's centre, the member with the most collisions.
   This connects nearly all duplicates, at a cost that is linear in the cluster size.
3. A bucket that still spans several components may contain more edges. Its nodes are resolved
   exactly by prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
   duplicate detection", 2008), which considers only pairs from different components.

Bucket sizes are not capped, and every edge is verified against both full shingle sets.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from ringledger.llm.batches import make_chunked_text_udf
from ringledger.llm.columns import long_size, sanitize_text
from ringledger.llm.joining import skew_aware_join
from ringledger.llm.linking import find_connected_components
from ringledger.llm.minhash import SKETCH_SCHEMA, CirculantMinHash
from ringledger.operators.skew import spread_join, with_group_min
from ringledger.storage import materialize, scratch_folder

_Materializer = Callable[[DataFrame], DataFrame]

# Number of 64-bit words in a parity bitmap. The top three bits of a shingle select its word.
_PARITY_WORDS = 8


def find_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Documents are connected if their Jaccard similarity meets the ``minhash`` threshold.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for one row
    per component, which has that id. Texts that are null or have no words match nothing. Repeated
    rows are ordinary duplicates. Rows with a null id are matched too, but kept only if no row in
    the component has an id. Ties on id are broken by the smaller ``text_hash``. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(_document_key().alias("key"), sanitize_text().alias("text"))
    sketch = make_chunked_text_udf(spark, SKETCH_SCHEMA, minhash.sketches)(
        "text"
    ).alias("sketch")
    with scratch_folder(spark) as scratch_dir:
        checkpoint_ids = count()

        def checkpoint(df: DataFrame) -> DataFrame:
            return materialize(df, f"{scratch_dir}/{next(checkpoint_ids)}")

        # Materialize the rows so that their generated ids stay stable across recomputation.
        row_id = monotonically_increasing_id().alias("row")
        rows = checkpoint(texts.select("key", sketch).select("key", "sketch.*", row_id))
        rows = checkpoint(_assign_nodes(rows))
        members = checkpoint(_find_shared_buckets(rows, checkpoint))
        sets = checkpoint(
            _compute_shingle_sets(texts, rows, members, minhash, checkpoint)
        )

        star_pairs = checkpoint(_star_candidate_pairs(members, minhash.percent))
        star_edges = checkpoint(_confirmed(star_pairs, sets, minhash.percent))
        roots = find_connected_components(star_edges, checkpoint)
        postings = checkpoint(
            _build_prefix_postings(
                _find_unresolved_nodes(members, roots, checkpoint),
                sets,
                minhash.percent,
                checkpoint,
            )
        )
        prefix_pairs = checkpoint(
            _prefix_candidate_pairs(postings, minhash.percent, checkpoint)
        )
        prefix_edges = _confirmed(prefix_pairs, sets, minhash.percent)
        roots = find_connected_components(
            checkpoint(prefix_edges.union(roots)), checkpoint
        )
        return materialize(_mark_kept_documents(rows, roots))


def drop_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return the row ``find_near_duplicates`` keeps per component, with its original columns."""
    key = struct("doc_id", "text_hash").alias("key")
    keep_flags = find_near_duplicates(docs, minhash).select(key, "kept")
    keep_aggs = bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    duplicate_keys = materialize(
        _count_by_key(keep_flags, "key", *keep_aggs).filter(~col("all_stay"))
    )
    rows = docs.select(_document_key().alias("key"), struct("*").alias("row"))
    deduplicated = skew_aware_join(
        rows, duplicate_keys.select("key"), "left_anti", sizes=duplicate_keys
    )

    # Rows with the same id and text share a key, so keep an arbitrary one of them.
    exact_duplicate_keys = duplicate_keys.filter("one_stays").select("key")
    if not exact_duplicate_keys.isEmpty():
        exact_duplicates = skew_aware_join(
            rows, exact_duplicate_keys, "left_semi", sizes=duplicate_keys
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _document_key() -> Column:
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(sanitize_text()).alias("text_hash")
    )


def _assign_nodes(rows: DataFrame) -> DataFrame:
    """Add ``node``, the smallest row id with the same shingle set. Only that row keeps its bands."""
    # Empty sets must not match each other, so give each a unique digest.
    is_empty = col("n_shingles") == 0
    unique_digest = col("row").cast("string").cast("binary")
    rows = rows.withColumn(
        "digest", when(is_empty, unique_digest).otherwise(col("digest"))
    )
    rows = with_group_min(rows, "digest", col("row"), "node", spread_by="row")
    bands = when((col("node") == col("row")) & ~is_empty, col("bands"))
    size = col("n_shingles").alias("size")
    return rows.select("key", "row", "node", size, bands.alias("bands"))


def _find_shared_buckets(rows: DataFrame, checkpoint: _Materializer) -> DataFrame:
    """Return the members of multi-node buckets. ``typicality`` sums their sizes for each node."""
    members = rows.select("node", "size", explode("bands").alias("bucket"))
    shared_buckets = checkpoint(
        _count_by_key(members, "bucket").filter(col("row_count") > 1)
    )
    members = spread_join(
        members, shared_buckets, "bucket", spread_by=["node"], sizes=shared_buckets
    )
    return members.withColumn(
        "typicality", F.sum("row_count").over(Window.partitionBy("node"))
    )


def _compute_shingle_sets(
    texts: DataFrame,
    rows: DataFrame,
    members: DataFrame,
    minhash: CirculantMinHash,
    checkpoint: _Materializer,
) -> DataFrame:
    """Compute ``shingles`` for the nodes that share a bucket, in a second pass over the texts."""
    node_keys = rows.filter(col("node") == col("row")).select("key", "node")
    candidate_keys = checkpoint(
        node_keys.join(members.select("node"), "node", "left_semi")
    )
    sizes = rows.select("key", lit(1).alias("row_count"))
    candidate_texts = skew_aware_join(texts, candidate_keys, sizes=sizes).select(
        "node", "text"
    )
    shingles_udf = make_chunked_text_udf(
        texts.sparkSession, "array<bigint>", minhash.packed_sets
    )
    return candidate_texts.dropDuplicates(["node"]).select(
        "node", shingles_udf("text").alias("shingles")
    )


def _star_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pair each member with its bucket's centre, keeping the pairs that pass the size filter."""
    rank = struct((-col("typicality")).alias("rarity"), "node", "size")
    with_centre = with_group_min(members, "bucket", rank, "centre", spread_by="node")
    pairs = with_centre.filter(
        _passes_size_filter(col("size"), col("centre.size"), percent)
    )
    pairs = pairs.select("node", col("centre.node").alias("other"))
    return pairs.filter(col("node") != col("other")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    other_sets = sets.toDF("other", "other_shingles")
    joined = spread_join(pairs, sets, "node", spread_by=["other"])
    joined = spread_join(
        joined,
        other_sets,
        "other",
        spread_by=["node"],
        sizes=_count_by_key(pairs, "other"),
    )
    intersection_size = F.size(array_intersect("shingles", "other_shingles")).cast(
        "bigint"
    )
    total_size = F.size("shingles").cast("bigint") + F.size("other_shingles")
    return joined.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("node", "other")


def _find_unresolved_nodes(
    members: DataFrame, roots: DataFrame, checkpoint: _Materializer
) -> DataFrame:
    """Return nodes and their ``root`` for buckets that have an uncompared, unconnected pair."""
    candidates = members.filter(col("row_count") > 2).join(roots, "node", "left")
    root = coalesce("root", "node").alias("root")
    candidates = candidates.select("bucket", "node", "typicality", root)
    unresolved_buckets = checkpoint(
        _count_by_key(candidates, "bucket", _has_multiple_roots()).filter("is_mixed")
    )
    nodes = spread_join(
        candidates,
        unresolved_buckets,
        "bucket",
        "left_semi",
        ["node"],
        sizes=unresolved_buckets,
    )
    return nodes.drop("bucket").distinct()


def _build_prefix_postings(
    nodes: DataFrame, sets: DataFrame, percent: int, checkpoint: _Materializer
) -> DataFrame:
    """Build an inverted index of each node's prefix, made up of its rarest shared shingles.

    Any matching pair has its first common shingle in both prefixes. The shingles remaining from
    that position bound the overlap, and ``reach`` is the largest set size that can still match.
    """
    summary_columns = {
        "size": long_size("shingles"),
        "parities": _parity_bitmap(col("shingles")),
    }
    node_sets = checkpoint(sets.join(nodes, "node").withColumns(summary_columns))
    postings = node_sets.select("node", explode("shingles").alias("shingle"))
    shared_shingles = checkpoint(
        _count_by_key(postings, "shingle").filter(col("row_count") > 1)
    )
    postings = spread_join(
        postings, shared_shingles, "shingle", spread_by=["node"], sizes=shared_shingles
    )

    frequency_window = Window.partitionBy("node").orderBy(
        desc("row_count"), desc("shingle")
    )
    num_remaining = col("left").cast("bigint")
    max_match_size = floor(num_remaining * (100 + percent) / percent) - col("size")
    return (
        postings.withColumn("left", row_number().over(frequency_window))
        .join(node_sets.drop("shingles"), "node")
        .filter(100 * num_remaining >= percent * col("size"))
        .select(
            "shingle",
            "node",
            "root",
            "typicality",
            "size",
            "parities",
            max_match_size.alias("reach"),
        )
    )


def _prefix_candidate_pairs(
    postings: DataFrame, percent: int, checkpoint: _Materializer
) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and meet each other's size bounds.

    For each shingle, the component of the node with the highest ``typicality`` is indexed but never
    probes, and the others probe only for compatible set sizes. This avoids joining a large cluster
    with itself, or with the many similar documents that fall below the threshold.
    """
    dominant_root = max_by("root", struct("typicality", "node")).alias("leader")
    sizes = collect_set("size").alias("sizes")
    shingle_stats = _count_by_key(
        postings, "shingle", _has_multiple_roots(), dominant_root, sizes
    )
    shingle_stats = checkpoint(shingle_stats.filter("is_mixed"))

    def is_compatible_size(size: Column) -> Column:
        return (size <= col("reach")) & _passes_size_filter(size, col("size"), percent)

    probes = (
        spread_join(
            postings, shingle_stats, "shingle", spread_by=["node"], sizes=shingle_stats
        )
        .filter(col("root") != col("leader"))
        .withColumn("sought", explode(F.filter("sizes", is_compatible_size)))
        .select(
            array("shingle", "sought").alias("slot"), "node", "root", "size", "parities"
        )
        .toDF("slot", "other", "other_root", "other_size", "other_parities")
    )
    keyed_postings = postings.withColumn("slot", array("shingle", "size"))
    return (
        spread_join(keyed_postings, probes, "slot", spread_by=["node"])
        .filter(
            (col("root") != col("other_root")) & (col("other_size") <= col("reach"))
        )
        .filter(_passes_parity_filter(percent))
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct()
    )


def _parity_bitmap(shingles: Column) -> Column:
    """Build a bitmap over 512 hash bins, setting the bit of each bin with an odd shingle count."""

    def build_word(word_index: Column) -> Column:
        def toggle_bit(acc: Column, shingle: Column) -> Column:
            in_word = (shiftrightunsigned(shingle, 61) == word_index).cast("bigint")
            bit_index = shiftrightunsigned(shingle, 55).bitwiseAND(63).cast("int")
            return acc.bitwiseXOR(call_function("shiftleft", in_word, bit_index))

        return aggregate(shingles, lit(0).cast("bigint"), toggle_bit)

    return transform(lit(list(range(_PARITY_WORDS))), build_word)


def _passes_parity_filter(percent: int) -> Column:
    """Prune most near misses: the bitmaps' Hamming distance lower-bounds the symmetric difference."""
    parities = col("parities")
    other_parities = col("other_parities")
    hamming_distance = sum(
        bit_count(parities[i].bitwiseXOR(other_parities[i]))
        for i in range(_PARITY_WORDS)
    )
    return (100 + percent) * hamming_distance <= (100 - percent) * (
        col("size") + col("other_size")
    )


def _mark_kept_documents(rows: DataFrame, roots: DataFrame) -> DataFrame:
    rows = spread_join(rows.drop("bands"), roots, "node", "left", spread_by=["row"])
    rows = rows.select("key.*", "row", "size", coalesce("root", "node").alias("root"))
    precedence = struct(isnull("doc_id"), "doc_id", "text_hash", "row")
    return with_group_min(rows, "root", precedence, "first", spread_by="row").select(
        "doc_id",
        "text_hash",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("kept"),
    )


def _count_by_key(rows: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    return rows.groupBy(key).agg(F.count("*").alias("row_count"), *extra_aggs)


def _has_multiple_roots() -> Column:
    return (F.min("root") != F.max("root")).alias("is_mixed")


def _passes_size_filter(size: Column, other_size: Column, percent: int) -> Column:
    return 100 * least(size, other_size) >= percent * greatest(size, other_size)
