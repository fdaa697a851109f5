"""Train a log-bilinear language model on a whole corpus, and score texts with it.

Tokens are the ASCII-lowercased words of a text, followed by an end token. The network predicts
*symbols*: the end token, one of the most frequent words, or a class of all other words with the
same last byte. A class's probability is distributed over its words with add-one smoothing, with one
extra count reserved for unknown words, so probabilities sum to one over the unbounded vocabulary.

Spark counts every word. Counts for a bounded number of frequent words are broadcast, and the rest
are joined, with hot keys split to handle skew. Training uses iterative parameter mixing (McDonald,
Hall and Mann, 2010): each task trains a replica on its partition, and Spark averages the replicas.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from ringledger.llm.batches import (
    TokenizedTexts,
    as_list,
    lengths_to_offsets,
    chunk_batches,
    get_bytes_and_offsets,
    split_words,
    to_struct_array,
    make_chunked_text_udf,
)
from ringledger.llm.columns import unpack_row, sanitize_text
from ringledger.llm.log_bilinear import END_SYMBOL, LogBilinear, NetworkConfig
from ringledger.operators.skew import spread_join
from ringledger.shipping import ship_package
from ringledger.storage import materialize

_FIRST_CLASS, _FIRST_WORD = 1, 257
_MAX_WORD_BYTES = 64
# Larger chunks reduce the total number of distinct words and contexts to process.
_CHUNK_BYTES = 8 * 1024 * 1024
# Fraction of rare words sampled to detect skewed join keys. Does not affect scores.
_PROBE_FRACTION = 0.01

_WORD_COUNTS_SCHEMA = "word binary, in_training bigint, in_all bigint"
_MODEL_REPLICA_SCHEMA = "place int, value float, tokens bigint"
_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_rest double, rare array<binary>"


@dataclass(frozen=True)
class FrequentWords:
    """Frequent words, their training ``counts`` and ``symbols``, and smoothed counts per symbol."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    def shortlisted(self) -> "FrequentWords":
        """Return the words with dedicated symbols, which come first and suffice for training."""
        head = slice(len(self.masses) - _FIRST_WORD)
        return FrequentWords(
            self.words[head], self.counts[head], self.symbols[head], self.masses
        )

    def read(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokens, each distinct word's index in ``words`` (or -1), and all symbols."""
        tokenized = _tokenize(texts)
        indices = pc.index_in(tokenized.vocabulary, self.words).fill_null(-1).to_numpy()
        symbols = _word_classes(tokenized.vocabulary)
        symbols[indices >= 0] = self.symbols[indices[indices >= 0]]
        return (
            tokenized,
            indices,
            np.insert(symbols[tokenized.codes], tokenized.bounds[1:], END_SYMBOL),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``rare_counts`` holds the counts of training words not in ``frequent``."""

    network: NetworkConfig
    parameters: np.ndarray | None
    frequent: Broadcast[FrequentWords]
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    held_out: Column | None = None,
    config: NetworkConfig = NetworkConfig(),
    shortlist: int = 2048,
    frequent_words: int = 1 << 18,
    mixing_steps: int = 3,
) -> LanguageModel:
    """Fit a model on every token of the texts for which ``held_out`` is not true.

    The top ``shortlist`` words get dedicated symbols, and at most ``frequent_words`` counts are
    broadcast. Held-out texts only affect which counts are broadcast, not their values. The texts
    are split into ``mixing_steps`` shards, and the task replicas are averaged after each shard. The
    network therefore depends slightly on how the corpus is partitioned; the counts do not.

    A null text is treated as empty and yields only the end token. Duplicate rows are all counted.
    If there are no training texts, the network is left untrained.
    """
    spark = docs.sparkSession
    ship_package(spark)
    is_training = lit(True) if held_out is None else ~coalesce(held_out, lit(False))
    texts = docs.select(sanitize_text().alias("text"), is_training.alias("trains"))
    sum_exprs = (F.sum(name).alias(name) for name in ("in_training", "in_all"))
    counts = materialize(
        texts.mapInArrow(_count_words, _WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .agg(*sum_exprs)
    )

    is_frequent = _is_top_k(counts, "in_all", frequent_words)
    is_frequent |= _is_top_k(counts, "in_training", shortlist)
    n_docs = texts.filter("trains").count()
    frequent, n_words, n_distinct = _collect_frequent_words(
        counts, is_frequent, shortlist, n_docs
    )
    rare_counts = counts.filter(~is_frequent & (col("in_training") > 0)).select(
        "word", "in_training"
    )
    frequent_bc = spark.sparkContext.broadcast(frequent)
    model = LanguageModel(
        config,
        None,
        frequent_bc,
        rare_counts,
        n_words + n_docs,
        n_distinct + bool(n_docs),
    )

    for step in range(mixing_steps):
        in_shard = pmod(xxhash64("text"), lit(mixing_steps)) == step
        model = _train_and_average(model, texts.filter(col("trains") & in_shard), step)
    return model


def score_texts(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the ``carry`` columns plus ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of an
    add-one unigram baseline. Known tokens are those seen in training. A null text yields only the
    end token, and duplicate rows get the same scores. The ``carry`` columns are materialized and
    shuffled. Added columns overwrite existing columns of the same name. Texts are never truncated,
    and empty input returns no rows.
    """
    frequent_bc = model.frequent
    sc = docs.sparkSession.sparkContext
    # Workers reuse a broadcast across tasks, which also preserves the network's cached normalizers.
    network_bc = sc.broadcast(
        _network(model.network, frequent_bc.value, model.parameters)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        return _compute_partial_scores(texts, frequent_bc.value, network_bc.value)

    partial_scores = make_chunked_text_udf(
        docs.sparkSession, _PARTIAL_SCORES_SCHEMA, score_batch, _CHUNK_BYTES
    )(sanitize_text())
    scored = docs.select(struct(*carry).alias("row"), partial_scores.alias("sums"))
    # Materialize so that the row IDs stay stable if later stages are recomputed.
    row_id = monotonically_increasing_id().alias("number")
    scored = materialize(scored.select("row", "sums.*", row_id))

    rare_words = scored.select("number", explode("rare").alias("word"))
    # A word that was rare in the training corpus can still be a hot key in these texts.
    key_sample = rare_words.sample(_PROBE_FRACTION, seed=0).select(
        "word", lit(1).alias("row_count")
    )
    joined = spread_join(
        rare_words, model.rare_counts, "word", spread_by=["number"], sizes=key_sample
    )
    rare_sums = joined.groupBy("number").agg(
        count("*").alias("rare_known"),
        F.sum(F.log10(col("in_training") + 1)).alias("rare_log_counts"),
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    log_total = log10(model.train_tokens + model.distinct_tokens + 1)
    score_fields = struct(
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_rest")).alias("score"),
    )
    return unpack_row(scored.join(rare_sums, "number", "left"), score_fields)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into binary tokens, replacing long words with a digest to bound their size."""
    tokenized = split_words(pc.ascii_lower(texts))
    vocabulary = tokenized.vocabulary.cast(pa.binary())
    is_long = pc.greater(pc.binary_length(vocabulary), _MAX_WORD_BYTES)
    # Words never contain spaces, so a space-prefixed digest cannot collide with a real word.
    digests = [
        b" " + hashlib.sha256(word).digest()
        for word in as_list(vocabulary.filter(is_long))
    ]
    vocabulary = pc.replace_with_mask(
        vocabulary, is_long, pa.array(digests, pa.binary())
    )
    return tokenized._replace(vocabulary=vocabulary)


def _word_classes(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    return data[offsets[1:] - 1].astype(np.uint16) + _FIRST_CLASS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, _CHUNK_BYTES):
        tokenized = _tokenize(batch["text"])
        is_training = np.repeat(
            batch["trains"].to_numpy(zero_copy_only=False), np.diff(tokenized.bounds)
        )
        total_counts = np.bincount(tokenized.codes)
        train_counts = np.bincount(
            tokenized.codes[is_training], minlength=len(total_counts)
        )
        counts = {"in_training": train_counts, "in_all": total_counts}
        yield pa.record_batch({"word": tokenized.vocabulary, **counts})


def _is_top_k(counts: DataFrame, column: str, k: int) -> Column:
    """Return a predicate for the top ``k`` words by count, excluding ties that exceed ``k``."""
    threshold, running_total = None, 0
    for frequency, n_words in (
        counts.groupBy(column).count().orderBy(desc(column)).take(k)
    ):
        running_total += n_words
        if running_total <= k:
            threshold = frequency
    return lit(False) if threshold is None else col(column) >= threshold


def _collect_frequent_words(
    counts: DataFrame, is_frequent: Column, shortlist: int, n_docs: int
) -> tuple[FrequentWords, int, int]:
    """Collect the frequent words, along with the total and distinct training word counts."""
    if _FIRST_WORD + shortlist > 2**16:
        raise ValueError("symbols are 16-bit numbers, so the shortlist must be shorter")
    by_last_byte = counts.filter(col("in_training") > 0).groupBy(
        substring("word", -1, 1)
    )
    class_stats = by_last_byte.agg(F.sum("in_training"), count("*")).collect()
    table = counts.filter(is_frequent).toArrow()
    table = table.sort_by([("in_training", "descending"), ("word", "ascending")])
    words = table["word"].combine_chunks()
    train_counts = table["in_training"].to_numpy()

    n_shortlisted = min(shortlist, np.count_nonzero(train_counts))
    masses = np.ones(_FIRST_WORD + n_shortlisted, np.int64)
    masses[END_SYMBOL] += n_docs
    for last_byte, n_tokens, n_distinct in class_stats:
        masses[_FIRST_CLASS + last_byte[0]] += n_tokens + n_distinct
    symbols = _word_classes(words)
    np.subtract.at(masses, symbols[:n_shortlisted], train_counts[:n_shortlisted] + 1)
    symbols[:n_shortlisted] = _FIRST_WORD + np.arange(n_shortlisted)
    masses[_FIRST_WORD:] += train_counts[:n_shortlisted]
    frequent = FrequentWords(words, train_counts, symbols, masses)
    return (
        frequent,
        sum(row[1] for row in class_stats),
        sum(row[2] for row in class_stats),
    )


def _network(
    config: NetworkConfig, frequent: FrequentWords, parameters: np.ndarray | None
) -> LogBilinear:
    return LogBilinear(config, frequent.masses / frequent.masses.sum(), parameters)


def _train_and_average(
    model: LanguageModel, texts: DataFrame, step: int
) -> LanguageModel:
    """Train one replica per partition and average their parameters, weighted by token count."""
    config = model.network
    parameters = model.parameters
    frequent_bc = model.frequent

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = _network(config, frequent_bc.value, parameters)
        n_tokens = 0
        rng = np.random.default_rng(
            [config.seed, step, TaskContext.get().partitionId()]
        )
        for batch in chunk_batches(batches):
            _, _, symbols = frequent_bc.value.shortlisted().read(batch["text"])
            replica.train(symbols, rng)
            n_tokens += len(symbols)
        indices = np.arange(len(replica.parameters) if n_tokens else 0, dtype=np.int32)
        values = replica.parameters[indices]
        weights = np.full(len(indices), n_tokens)
        yield pa.record_batch({"place": indices, "value": values, "tokens": weights})

    replicas = texts.select("text").mapInArrow(train_partition, _MODEL_REPLICA_SCHEMA)
    weighted_mean = (F.sum(col("value") * col("tokens")) / F.sum("tokens")).cast(
        "float"
    )
    averaged = (
        replicas.groupBy("place")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return (
        replace(model, parameters=averaged["value"].to_numpy())
        if len(averaged)
        else model
    )


def _compute_partial_scores(
    texts: pa.Array, frequent: FrequentWords, network: LogBilinear
) -> pa.StructArray:
    """Sum the token score terms for each text, excluding the counts of its ``rare`` words.

    A token's probability is ``P(symbol) * (count + 1) / symbol_mass``. In log10 space,
    ``log_counts`` sums the ``count + 1`` factor and ``log_rest`` sums the other two.
    """
    tokenized, indices, symbols = frequent.read(texts)
    starts = tokenized.bounds[:-1] + np.arange(len(texts))
    counts = np.append(frequent.counts, 0)[indices]
    counts = np.insert(
        counts[tokenized.codes], tokenized.bounds[1:], frequent.masses[END_SYMBOL] - 1
    )
    log_rest = (
        network.log_probabilities(symbols) / np.log(10)
        - np.log10(frequent.masses)[symbols]
    )

    is_rare = (indices < 0)[tokenized.codes]
    rare_offsets = lengths_to_offsets(is_rare)[tokenized.bounds].astype(np.int32)
    return to_struct_array(
        n_tokens=np.diff(tokenized.bounds) + 1,
        n_known=np.add.reduceat(np.minimum(counts, 1), starts),
        log_counts=np.add.reduceat(np.log10(counts + 1), starts),
        log_rest=np.add.reduceat(log_rest, starts),
        rare=pa.ListArray.from_arrays(
            rare_offsets, tokenized.vocabulary.take(tokenized.codes[is_rare])
        ),
    )
