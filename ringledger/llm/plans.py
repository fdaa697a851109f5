"""Predefined queries that apply each corpus operator to a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source and more), ``pages`` (page_id, url) and
``benchmark`` (item_id, text). Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from ringledger.llm import licences, mixing, prefix_counts, url_filter
from ringledger.llm.columns import (
    long_size,
    sanitize_text,
    with_struct_fields,
    extract_words,
)
from ringledger.llm.decontamination import find_contamination
from ringledger.llm.language_model import fit_language_model, score_texts
from ringledger.llm.minhash import CirculantMinHash
from ringledger.llm.near_duplicates import find_near_duplicates
from ringledger.llm.quality import score_quality
from ringledger.llm.substring_dedup import remove_repeated_passages
from ringledger.llm.token_shards import TokenShards, write_token_shards
from ringledger.llm.tokenizing import ID_TYPE, token_count, tokenizer_path
from ringledger.llm.url_filter import ALLOW, BLOCK, UrlRule
from ringledger.sources.tables import table_path
from ringledger.storage import Location, escape_glob, materialize, new_work_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Parquet files up to this size often have a single row group, which only one task can read.
_ROW_GROUP_MEGABYTES = 128


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(data_dir, table_name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning when a few small files would leave cores idle."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= parallelism:
        return docs
    size_mb = Location(spark, table_path(data_dir, "documents")).size() >> 20
    return (
        docs.repartition(parallelism) if 2 <= size_mb < _ROW_GROUP_MEGABYTES else docs
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document draw, using the corpus token count as the sampling budget."""
    doc_token_counts = count_tokens(read_documents(spark, data_dir))
    plan = mixing.plan_mix(doc_token_counts)
    return mixing.sample_mix(doc_token_counts, plan).withColumn(
        "exponent", lit(plan.exponent)
    )


def wavelet_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then read them back and summarise each document."""
    return describe_shards(write_training_tokens(read_documents(spark, data_dir)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model with one seventh of the documents held out, then score all of them."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 7 == 2, lit(False))
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs, col("held_out"))
    return score_texts(docs, model, carry=("doc_id", "held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. The tree model is trained on the pages' seed labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.label_by_host_words(pages))
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit within the token limit."""
    docs = read_documents(spark, data_dir)
    counts = col("prefix_tokens")
    return prefix_counts.with_prefix_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        prefix_counts.total_tokens(counts).alias("n_tokens"),
        (prefix_counts.total_tokens(counts) > TOKEN_LIMIT).alias("over_limit"),
        prefix_counts.longest_prefix_within(counts, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's keep flag, quality probability and failed rules."""
    return score_quality(read_documents(spark, data_dir), carry=["doc_id"]).rows.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        "quality",
        array_join("rejected_by", ",").alias("rejected_by"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at a Jaccard similarity threshold of 85%."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), CirculantMinHash(percent=85)
    )
    # Identical rows are indistinguishable here, so mark every row with its group's id as kept.
    is_kept = coalesce(col("doc_id") == col("component_id"), "kept")
    return groups.withColumn("kept", is_kept).drop("text_hash")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence name positions, with labels for names and for all matches."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    docs = read_documents(spark, data_dir)
    with_template_words = materialize(
        licences.extract_template_words(docs.select("doc_id", "text"))
    )
    index = licences.index_licences(
        with_template_words.select(col("template_words").alias("text"))
    )
    matches = col("licences")
    name_matches = F.filter(matches, lambda licence: licence.is_name)
    return licences.scan_licences(with_template_words, index).select(
        "doc_id",
        col("n_terms").alias("n_words"),
        long_size(name_matches).alias("n_base"),
        array_min(name_matches.first_word).alias("first_word"),
        array_max(name_matches.first_word).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        long_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        array_min("spans.first_char").alias("first_char"),
        array_max("spans.end_char").alias("end_char"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return with_struct_fields(
        deduplicated, struct(extract_words(col("kept_text")).alias("kept"))
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        long_size("removed").alias("n_intervals"),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Materialize each document's source and training token count, including the end token."""
    num_tokens = token_count(docs.sparkSession, tokenizer_path(TRAINING_TOKENIZER)) + 1
    return materialize(docs.select("doc_id", "source", num_tokens.alias("n_tokens")))


def write_training_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> TokenShards:
    """Write training token shards to ``output_dir``, defaulting to a new work folder."""
    output_dir = output_dir or new_work_folder(docs.sparkSession, "tokens")
    return write_token_shards(
        docs, output_dir, tokenizer_path(TRAINING_TOKENIZER), END_ID
    )


def describe_shards(shards: TokenShards) -> DataFrame:
    """Return each stored document's start offset, token count and checksum."""
    return shards.documents().select(
        "doc_id",
        "start",
        (octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
