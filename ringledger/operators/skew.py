"""Joins and group lookups that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

BROADCAST_LIMIT_SETTING = "spark.ringledger.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Hash table overhead per value, in addition to its text.
_BYTES_PER_VALUE = 32

# Target this many splits of a hot key per task so the load evens out across tasks.
_SPLITS_PER_TASK = 4
# At most this many keys are split. Each remaining key holds under 0.2% of the rows.
_MAX_HOT_KEYS = 500
_MIN_SALT_BUCKETS = 256
_SALT_COLUMN = "_salt"

_MIN_ROWS_PER_SPLIT = 10_000
# Repartitioning exceeds the shuffle partition count if tasks would average more rows than this.
_ROWS_PER_TASK = 500_000

# Maximum number of 64-bit words in the prefilter bitmap: 32 MB as rows, including word indexes.
_BITMAP_WORDS = 1 << 21


def lookup_join(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key (``inner``, ``left``, semi or anti).

    The lookup table ``facts`` is measured first, so pass a materialized DataFrame. If it is small
    and the session allows broadcast joins, it is broadcast to avoid shuffling ``rows``. Otherwise
    this falls back to ``spread_join``.
    """
    if fits_broadcast(facts):
        return rows.join(broadcast(facts), key, how)
    return spread_join(rows, facts.hint("merge"), key, how, spread_by, sizes)


def spread_join(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``facts``, salting hot keys and replicating only their lookup rows.

    Each key is split in proportion to its share of the rows. Shares come from ``sizes``, a table
    of ``row_count`` per key, or from a scan of the keys in ``rows`` if it is omitted.

    The salt is a hash of ``spread_by``, or by default of all columns and the source partition ID.
    The default can separate even exact duplicates, but blocks pushdown of downstream filters.
    """
    sizes = rows.select(key, lit(1).alias("row_count")) if sizes is None else sizes
    split_counts = _hot_key_split_counts(sizes, key)
    if not split_counts:
        return rows.join(facts, key, how)

    key_hash = xxhash64(key)
    splits_by_hash = expr(
        f"map({', '.join(f'{hashed}L, {count}L' for hashed, count in split_counts.items())})"
    )
    num_salts = when(
        key_hash.isin(list(split_counts)), splits_by_hash[key_hash]
    ).otherwise(1)
    salted = rows.withColumn(_SALT_COLUMN, pmod(_salt_hash(rows, spread_by), num_salts))
    replicated = facts.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def prefilter_by_keys(rows: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``target_keys``, plus false positives, without shuffling ``rows``.

    The keys are hashed into a bounded bitmap (a single-hash Bloom filter) that can always be
    broadcast. The false positive rate is 1% for a million keys and 7% for ten million.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = target_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def salted_left_join(
    rows: DataFrame, facts: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join narrow ``rows`` to deduplicated ``facts`` without measuring either side.

    ``facts`` is joined to the distinct (key, salt) pairs, then back to ``rows`` on key and salt.
    The salt is derived from ``spread_by``, which must differ between rows with the same key.
    """
    salted = _with_salt(rows, spread_by)
    salted_lookup = (
        salted.select(key, _SALT_COLUMN).distinct().join(facts, key).distinct()
    )
    return salted.join(salted_lookup, [key, _SALT_COLUMN], "left").drop(_SALT_COLUMN)


def with_group_min(
    rows: DataFrame, key: str, value: Column, output_col: str, spread_by: str
) -> DataFrame:
    """Add the minimum ``value`` for each non-null key as ``output_col``.

    A window partitioned by key would put all rows of a hot key in one task. Instead, the window
    runs over one partial minimum per salt, and the result is joined back on key and salt. The salt
    is derived from ``spread_by``, which must differ between rows with the same key.
    """
    salted = _with_salt(rows, spread_by)
    group_mins = (
        salted.groupBy(key, _SALT_COLUMN)
        .agg(F.min(value).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(key)))
    )
    return salted.join(group_mins, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def repartition_by_key_size(
    rows: DataFrame,
    sizes: DataFrame,
    key: str,
    split_threshold: int = _MIN_ROWS_PER_SPLIT,
) -> DataFrame:
    """Repartition so that each small key is in one partition and large keys span several.

    ``sizes`` is a materialized table of ``row_count`` per key. Rows whose key is missing from it
    are dropped. A key with at most ``split_threshold`` rows is never split.
    """
    total_rows = sizes.agg(F.sum("row_count")).first()[0] or 0
    num_partitions = max(
        _num_shuffle_partitions(rows), ceil(total_rows / _ROWS_PER_TASK)
    )
    rows_per_split = max(
        total_rows // (num_partitions * _SPLITS_PER_TASK), split_threshold
    )
    split_counts = sizes.select(
        key, F.ceil(col("row_count") / rows_per_split).alias("_parts")
    )
    # Assign a key's splits to consecutive partitions; hashing them would cause collisions.
    partition_id = pmod(
        F.hash(key) + pmod(_salt_hash(rows), "_parts"), lit(num_partitions)
    ).cast("int")
    assigned = lookup_join(rows, split_counts, key).select(
        *rows.columns, partition_id.alias("_task")
    )
    return assigned.repartitionById(num_partitions, "_task").drop("_task")


def _hot_key_split_counts(sizes: DataFrame, key: str) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of splits."""
    # The rollup's grand total has a null hash and sorts first, so it needs no separate pass.
    top_counts = (
        sizes.rollup(xxhash64(key).alias("hash"))
        .agg(F.sum("row_count").alias("rows"))
        .filter(col("rows") > 1)
        .orderBy(desc("rows"), "hash")
        .take(_MAX_HOT_KEYS + 1)
    )
    total_splits = max(
        _num_shuffle_partitions(sizes) * _SPLITS_PER_TASK, _MIN_SALT_BUCKETS
    )
    split_counts = {
        hashed: min(rows * total_splits // top_counts[0].rows, rows)
        for hashed, rows in top_counts[1:]
    }
    return {hashed: count for hashed, count in split_counts.items() if count > 1}


def _salt_hash(rows: DataFrame, spread_by: Sequence[str] = ()) -> Column:
    return xxhash64(*(spread_by or [spark_partition_id(), *rows.columns]))


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt column with enough buckets to spread one key across all shuffle partitions."""
    num_salts = max(_num_shuffle_partitions(rows), _MIN_SALT_BUCKETS)
    return rows.withColumn(_SALT_COLUMN, pmod(xxhash64(spread_by), lit(num_salts)))


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(facts: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the table's estimated size is within the limit."""
    conf = facts.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    text_bytes = octet_length(struct(*facts.columns).cast("string"))
    size_bytes = facts.agg(
        F.sum(text_bytes + _BYTES_PER_VALUE * len(facts.columns))
    ).first()[0]
    return (size_bytes or 0) <= int(
        conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
