"""Score text quality by combining rule votes instead of requiring every rule to pass.

Each rule checks one ratio. It votes to keep a text if the ratio is typical of prose, votes to
reject it if the ratio is far from typical, and abstains in between or on insufficient evidence.
``label_model`` learns the vote weights from the corpus. Everything runs as Spark expressions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ringledger.llm.columns import (
    SPACE,
    WORD,
    let,
    unpack_row,
    sanitize_text,
    extract_words,
)
from ringledger.llm.label_model import (
    ABSTAIN,
    KEEP,
    REJECT,
    LabelModel,
    fit_label_model,
)
from ringledger.storage import materialize

_REPEAT_WINDOW = 5
_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class QualityRule:
    """A rule that votes on the ratio of two signals, ``count`` / ``out_of``.

    It votes to reject at or beyond ``reject_at``, and to keep at or beyond ``keep_at`` in the
    opposite direction. It abstains between the thresholds, or if ``out_of`` is less than ``needs``.
    """

    name: str
    count: str
    out_of: str
    keep_at: float
    reject_at: float
    needs: int = 1

    def vote(self) -> Column:
        ratio = try_divide(self.count, self.out_of)
        direction = 1 if self.reject_at > self.keep_at else -1
        return (
            when(col(self.out_of) < self.needs, ABSTAIN)
            .when((ratio - self.reject_at) * direction >= 0, REJECT)
            .when((ratio - self.keep_at) * direction <= 0, KEEP)
            .otherwise(ABSTAIN)
        )


# Intended for prose in languages with space-delimited words.
PROSE_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", keep_at=0.02, reject_at=0.1),
    QualityRule(
        "few_letters",
        "n_non_letters",
        "word_chars",
        keep_at=0.08,
        reject_at=0.25,
        needs=200,
    ),
    QualityRule(
        "odd_words", "n_odd_words", "n_words", keep_at=0.1, reject_at=0.3, needs=30
    ),
    QualityRule("capitals", "n_capitals", "word_chars", keep_at=0.1, reject_at=0.4),
    QualityRule("long_words", "word_chars", "n_words", keep_at=7, reject_at=12),
    QualityRule(
        "few_short_words",
        "n_short_words",
        "n_words",
        keep_at=0.12,
        reject_at=0.06,
        needs=30,
    ),
    QualityRule("stutter", "n_doubled_words", "n_words", keep_at=0.05, reject_at=0.25),
    QualityRule(
        "few_distinct_words", "n_fresh_words", "n_words", keep_at=0.75, reject_at=0.6
    ),
    QualityRule(
        "repeated_passages", "n_repeat_words", "n_words", keep_at=0.05, reject_at=0.2
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines",
        "n_lines",
        keep_at=0.05,
        reject_at=0.35,
        needs=4,
    ),
    QualityRule(
        "unfinished_lines",
        "n_open_lines",
        "n_lines",
        keep_at=0.1,
        reject_at=0.7,
        needs=3,
    ),
)


class QualityResult(NamedTuple):
    rows: DataFrame
    model: LabelModel


def score_quality(
    docs: DataFrame,
    carry: Sequence[str | Column] = ("*",),
    rules: Sequence[QualityRule] = PROSE_RULES,
    min_quality: float = 0.5,
) -> QualityResult:
    """Return each row's ``carry`` columns, ``text_signals`` and scores, plus the fitted model.

    ``quality`` is the probability that the text is good, and ``rejected_by`` lists the rules that
    voted to reject it. ``base_failed`` flags texts that fail a hard filter regardless of the votes:
    fewer than ten words, or more than 20% of words in repeated windows. ``kept`` is true for the
    remaining texts whose quality is at least ``min_quality``.

    Signals are computed once and materialized with the ``carry`` columns, so pass only the columns
    you need. Null or empty text has no words and fails. Duplicate rows all contribute to the model
    and get the same result. Texts are never truncated, empty input returns no rows, and added
    columns overwrite existing columns of the same name.
    """
    signals = text_signals(sanitize_text()).alias("signals")
    signals_df = docs.select(struct(*carry).alias("row"), signals)
    materialized_df = materialize(signals_df)
    votes = array(*(rule.vote() for rule in rules))
    model = fit_label_model(materialized_df.select("signals.*"), votes, len(rules))

    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > _MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < _MIN_WORDS) | too_repetitive
    rejected_by = (
        when(col("votes")[i] == REJECT, rule.name) for i, rule in enumerate(rules)
    )
    quality = model.posterior(col("votes"))
    added_columns = struct(
        "signals.*",
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= min_quality)).alias("kept"),
        quality.alias("quality"),
        array_compact(array(*rejected_by)).alias("rejected_by"),
    )
    votes_df = materialized_df.select("*", "signals.*").withColumn("votes", votes)
    return QualityResult(unpack_row(votes_df, added_columns), model)


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their original columns."""
    result = score_quality(docs, [struct("*").alias("document")], **options)
    return result.rows.filter("kept").select("document.*")


def text_signals(text: Column) -> Column:
    """Return a struct of counts over the full text. Words are delimited by ASCII whitespace.

    - ``n_words``, ``word_chars``: words and the characters in them.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_non_letters``: word characters that are not letters.
    - ``n_capitals``: uppercase letters.
    - ``n_odd_words``: words that contain a symbol or have no letters.
    - ``n_short_words``: words of up to three letters.
    - ``n_doubled_words``: words equal to the previous word.
    - ``n_fresh_words``: words that differ from both of the previous two.
    - ``n_repeat_words``: words in five-word windows that occur more than once.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_open_lines``: non-blank lines without terminal punctuation.
    """

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def count_matches(strings: Column, pattern: str) -> Column:
        return size(F.filter(strings, lambda string: string.rlike(pattern)))

    def compute_signals(parts: Column) -> Column:
        words, lines = parts.words, parts.lines

        def equals_word_at(word: Column, index: Column) -> Column:
            return word.eqNullSafe(get(words, index))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars(r"#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_non_letters": length(
                regexp_replace(text, r"[a-z\x20\p{L}\p{M}\x09-\x0D]+", "")
            ),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_odd_words": count_matches(words, r"^(?:\P{L}*+$|[^#*$%&|<>]*+.)"),
            "n_short_words": count_matches(words, r"^\p{L}{1,3}+$"),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: equals_word_at(word, i - 1))
            ),
            "n_fresh_words": size(
                F.filter(
                    words,
                    lambda word, i: ~equals_word_at(word, i - 1)
                    & ~equals_word_at(word, i - 2),
                )
            ),
            "n_lines": size(lines),
            "n_open_lines": size(lines)
            - count_matches(lines, rf"(?s)^.*[.!?:\"”»)。]{SPACE}*+$"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        struct(extract_words(text).alias("words"), lines.alias("lines")),
        compute_signals,
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows, comparing text only for windows with matching hashes."""

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_duplicates(starts: Column, key_fn: Callable[[Column], Column]) -> Column:
        def get_duplicate_starts(entries: Column) -> Column:
            def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
                return entry.key.isin(get(entries, i - 1).key, get(entries, i + 1).key)

            return F.filter(entries, has_adjacent_duplicate).start

        keyed = transform(
            starts, lambda pos: struct(key_fn(pos).alias("key"), pos.alias("start"))
        )
        return let(sort_array(keyed), get_duplicate_starts)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(_REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    window_starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)

    def count_repeated_words(hashes: Column) -> Column:
        candidates = find_duplicates(window_starts, lambda start: hashes[start])
        duplicates = find_duplicates(
            candidates, lambda start: concat_ws(" ", *get_window(start))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(duplicates), count_covered_words)
        )

    hashes = transform(window_starts, lambda start: xxhash64(*get_window(start)))
    return when(size(words) <= _REPEAT_WINDOW, 0).otherwise(
        let(hashes, count_repeated_words)
    )
