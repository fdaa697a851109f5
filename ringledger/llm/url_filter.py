"""Classify URLs as allowed or blocked using explicit rules, with a boosted-tree model as fallback.

Feature extraction, training and scoring all use the DataFrame API. Scoring is a single pass with
no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ringledger.llm.boosting import BoostedTrees, Boosting, fit_boosted_trees
from ringledger.llm.columns import (
    nested_literal,
    let,
    lower_ascii,
    unpack_row,
    sanitize_text,
)
from ringledger.storage import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, pharmacy spam, pornography, advertising and link farms.
BLOCKED_HOST_WORDS = (
    "ads adserver adult bet bets betting casino escort gambling pills poker porn spam viagra xxx"
).split()

_MAX_SUFFIXES = 128
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_SMOOTHING = 20
_SUFFIX_STATISTICS_SCHEMA = "map<string, struct<share: double, block_rate: double>>"


@dataclass(frozen=True)
class UrlRule:
    """Rule matching URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted-tree model with statistics for the most frequent host and path suffixes."""

    trees: BoostedTrees
    suffixes: dict[str, dict[str, dict[str, float]]]
    block_rate: float


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, from the first ``://`` to ``/``, ``?``, ``#`` or the end.

    Returns an empty string if the URL has no ``://``.
    """
    return lower_ascii(regexp_extract(sanitize_text(url), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if there is no ``://``."""
    return regexp_extract(sanitize_text(url), "://[^/?#]*([^?#]*)", 1)


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Label each ``url`` as ``blocked`` if its host contains one of ``words`` as a whole word.

    These are seed labels for use until manual labels are available.
    """
    host_words = split(extract_host(col("url")), "[^a-z]+")
    return pages.select(
        "url", arrays_overlap(host_words, lit(list(words))).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame, sample_rows: int = 1_000_000, boosting: Boosting = Boosting()
) -> UrlModel:
    """Train a model on ``url`` and the ``blocked`` label, ignoring rows where either is null.

    Training uses a deterministic sample of at most ``sample_rows`` distinct rows. If the sample is
    empty, the model allows every URL.
    """
    examples = labelled.select("url", "blocked").dropna()
    bucket = pmod(xxhash64("url"), lit(max(examples.count(), 1)))
    sample = (
        examples.filter(bucket < sample_rows)
        .distinct()
        .orderBy(bucket, "url")
        .limit(sample_rows)
    )
    with scratch_folder(labelled.sparkSession) as scratch_dir:
        sample = materialize(sample, f"{scratch_dir}/sample")
        total, blocked_count = sample.agg(count("*"), count_if("blocked")).first()
        block_rate = blocked_count / max(total, 1)
        suffix_stats = {
            name: _suffix_statistics(sample, suffix, total, block_rate)
            for name, suffix in _extract_suffixes(col("url")).items()
        }
        features = _build_features(col("url"), suffix_stats, block_rate)
        num_partitions = labelled.sparkSession.sparkContext.defaultParallelism
        train_df = sample.repartition(num_partitions).withColumns(features).drop("url")
        train_df = materialize(train_df, f"{scratch_dir}/features")
        trees = fit_boosted_trees(train_df, list(features), "blocked", boosting)
    return UrlModel(trees, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    the URL is blocked only when the model's probability is strictly greater than ``threshold``.

    Null URLs are scored as empty strings, and long URLs are never truncated. Duplicate rows are
    preserved, empty input returns no rows, and existing columns with these names are overwritten.
    """
    url = col("url")
    df = pages.select(struct("*").alias("row"), sanitize_text(url).alias("url"))
    df = df.withColumns({"host": extract_host(url), "path": extract_path(url)})
    df = df.withColumns(_build_features(url, model.suffixes, model.block_rate))

    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matched_rule = coalesce(*map(_match_rule, sorted_rules), null_rule)
    df = df.withColumns(
        {"rule": matched_rule, "probability": model.trees.probability()}
    )
    prediction = when(col("probability") > threshold, BLOCK).otherwise(ALLOW)
    output_columns = struct(
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", prediction).alias("verdict"),
        col("probability").alias("block_probability"),
    )
    return unpack_row(df, output_columns)


def lexical_features(url: Column) -> dict[str, Column]:
    """Build the lexical feature columns for a non-null URL."""
    host, path = extract_host(url), extract_path(url)
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(F.length(text), lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_hyphens": count_matches(host, "-"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "query_length": F.length(query),
    }


def _build_features(
    url: Column, suffix_stats: dict[str, dict], block_rate: float
) -> dict[str, Column]:
    features = lexical_features(url)
    for name, suffix in _extract_suffixes(url).items():
        stats = nested_literal(suffix_stats[name], _SUFFIX_STATISTICS_SCHEMA)[suffix]
        features[f"{name}_share"] = coalesce(stats.share, lit(0.0))
        features[f"{name}_block_rate"] = coalesce(stats.block_rate, lit(block_rate))
    return {name: value.cast("double") for name, value in features.items()}


def _extract_suffixes(url: Column) -> dict[str, Column]:
    """Extract the top-level domain and file extension; each is an empty string if absent."""
    return {
        "host_suffix": regexp_extract(
            extract_host(url), r"\.([^.:]{1,24})(:[0-9]*)?$", 1
        ),
        "path_suffix": regexp_extract(extract_path(url), r"\.([^./]{1,8})$", 1),
    }


def _suffix_statistics(
    sample: DataFrame, suffix: Column, total: int, block_rate: float
) -> dict:
    counts = sample.groupBy(suffix.alias("suffix")).agg(
        count("*").alias("urls"), count_if("blocked")
    )
    return {
        name: {
            "share": url_count / total,
            "block_rate": (blocked_count + _SMOOTHING * block_rate)
            / (url_count + _SMOOTHING),
        }
        for name, url_count, blocked_count in counts.orderBy(
            desc("urls"), "suffix"
        ).take(_MAX_SUFFIXES)
    }


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""

    def entropy_from_sorted(characters: Column) -> Column:
        def mark_run_end(character: Column, index: Column) -> Column:
            return when(~character.eqNullSafe(get(characters, index + 1)), index + 1)

        def entropy_from_runs(ends: Column) -> Column:
            lengths = transform(ends, lambda end, i: end - zeroifnull(get(ends, i - 1)))
            probabilities = transform(lengths, lambda length: length / size(characters))
            return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

        return let(
            array_compact(transform(characters, mark_run_end)), entropy_from_runs
        )

    return F.round(let(sort_array(split(text, "")), entropy_from_sorted), 3)


def _match_rule(rule: UrlRule) -> Column:
    host = col("host")
    host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
    rule_struct = struct(
        lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
    )
    return when(host_matches & col("path").startswith(rule.path), rule_struct)
