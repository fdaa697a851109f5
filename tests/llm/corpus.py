"""Small synthetic corpora and reference implementations of text splitting."""

import re
from random import Random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünïcode İ K ΟΔΟΣ ß J\u030c e\u0301 日本語 🙂 no\u00a0break\u2003wide\x1cgroup\x85next\x00nul",
    "we're  it's 'll\n\n'VE ''s x'r  \n 12,345.6",
    "6 <|endoftext|> a <|endoftext|><|endoftext|>\t\tend  ",
    "<|ENDOFTEXT|> <|startoftext|>A. <|endoftext|>, a",
    "word " * 300,
    "x" * 700,
]

# Hypothesis strategy that mixes tokenizer edge cases with arbitrary characters.
_FRAGMENTS = (
    "' s re l ve The . , ? 12 é É \u0301 Σ <|endoftext|> <|EndOfText|> <|".split()
)
_SPACES = [" ", "  ", "\n", "\t", "\u00a0", "\x1c", "\x85"]
TRICKY_TEXT = st.lists(
    st.sampled_from(_FRAGMENTS)
    | st.sampled_from(_SPACES)
    | st.characters(codec="utf-8"),
    max_size=14,
).map("".join)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(3)


def generate_words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed: int, count: int = 120) -> str:
    """Generate sentences of synthetic words interleaved with stop words."""
    rng = Random(seed)
    words = generate_words(seed, count)
    words[::3] = rng.choices("the of and to in is a it".split(), k=len(words[::3]))
    sentences = (" ".join(words[start : start + 12]) for start in range(0, count, 12))
    return "".join(
        sentence.capitalize() + rng.choice([". ", ".\n"]) for sentence in sentences
    ).strip()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
