"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ringledger.llm.batches import (
    WordCache,
    as_list,
    to_binary_array,
    get_bytes_and_offsets,
    split_words,
    make_chunked_text_udf,
)
from ringledger.llm.columns import sanitize_text

ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = dict(enumerate(_UNPRINTABLE, 0x100))
_BYTE_TO_CHAR = {byte: character for character, byte in _CHAR_TO_BYTE.items()}

# Lowercase Latin-1 letters can skip normalisation and pre-tokenization, which dominate the cost.
_PLAIN_LETTERS = "a-zß-öø-ÿ"
_CLOSING = ".,;:!?"
_PLAIN_WORD = re.compile(f"[{_PLAIN_LETTERS}]+")
# Used to check whether a tokenizer ignores whitespace and ASCII case, splits off trailing
# punctuation, and passes plain words to its model unchanged.
_PROBE_TEXT = " The cat's HAT, it is: 12.50 €!\n\nÉté\tdéjà;  we'll\r\nsee...\x0b(why?) Größe? Yes.\x0cno! "


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Every executor must have the file."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_byte_level(text: str) -> str:
    """Convert text to its byte-level vocabulary form, with one character per UTF-8 byte."""
    return text.encode().decode("latin-1").translate(_BYTE_TO_CHAR)


def decode_byte_level(encoded: str) -> bytes:
    return encoded.translate(_CHAR_TO_BYTE).encode("latin-1")


def token_count(spark: SparkSession, path: str, text_col: str = "text") -> Column:
    """Count the tokens in the full text without adding special tokens. Null text counts as 0."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder(path).encode(texts)[1]))

    return make_chunked_text_udf(spark, "bigint", count_tokens)(sanitize_text(text_col))


@lru_cache(maxsize=1)
def encoder(path: str) -> "Encoder":
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    return Encoder(load_tokenizer(path))


class Encoder:
    """Encodes full texts to the same ids as the library, word by word if the tokenizer allows it."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._ids_of = WordCache(self._encode_words)
        probe = pa.array([_PROBE_TEXT])
        self.by_word = self._word_by_word(probe).equals(self._text_by_text(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encode = self._word_by_word if self.by_word else self._text_by_text
        data, offsets = get_bytes_and_offsets(encode(texts))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _text_by_text(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in as_list(texts)
        )
        return pa.array(
            [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings],
            pa.large_binary(),
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        parts = split_words(_normalise_words(words.vocabulary.cast(pa.string())))
        ids = self._ids_of(parts.vocabulary)
        for level in (parts, words):
            data, offsets = get_bytes_and_offsets(ids.take(level.codes))
            ids = to_binary_array(data, offsets[level.bounds])
        return ids

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        for word in words:
            if _PLAIN_WORD.fullmatch(word):
                ids = [
                    token.id
                    for token in tokenize(
                        word if word.isascii() else encode_byte_level(word)
                    )
                ]
            else:
                ids = encode(word, add_special_tokens=False).ids
            yield array("I", ids).tobytes()


def _normalise_words(words: pa.Array) -> pa.Array:
    """Normalise words such as ``Word,`` to ``word ,``, which halves the number of distinct words."""
    # Only normalise plain words: case matters before a combining mark and in special tokens.
    is_plain = pc.match_substring_regex(words, f"^[A-Z{_PLAIN_LETTERS}]+[{_CLOSING}]?$")
    stems = pc.if_else(is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _CLOSING)), words)
    is_trimmed = pc.less(pc.binary_length(stems), pc.binary_length(words))
    return pc.binary_join_element_wise(
        stems,
        pc.if_else(is_trimmed, pc.utf8_slice_codeunits(words, -1), None),
        " ",
        null_handling="skip",
    )
