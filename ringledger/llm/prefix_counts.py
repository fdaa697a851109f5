"""Exact token counts for every prefix of a text, for byte-level BPE tokenizers.

Truncating a text changes how its last word is encoded, so prefix counts cannot be derived from the
full text's tokens and are not monotonic. However, dropping the last token of a BPE encoding yields
the encoding of the remaining text. This allows dynamic programming: of the tokens that end at a
position, exactly one is compatible with the preceding token (the pair re-encodes to itself), and
the count is one more than the count at that token's start. Once the counts are stored, truncation
and token budget queries are array lookups.
"""

import json
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    greatest,
    least,
    lit,
    reverse,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from ringledger.llm.batches import (
    WordCache,
    as_list,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    make_chunked_text_udf,
)
from ringledger.llm.columns import sanitize_text
from ringledger.llm.tokenizing import decode_byte_level, load_tokenizer

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that the byte-level pre-tokenizer groups with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
# Searching for a longer common prefix of two pieces would cost more than it saves.
_MAX_SHARED_LENGTH = 24


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``i`` is the token count of the first ``i`` characters.

    Counts match the ``tokenizers`` library for the file at ``tokenizer_path``, without adding
    special tokens; a special token already in the text counts as one. Null or empty text yields
    ``[0]``. Rows are processed independently regardless of length or id, so duplicate rows get
    identical results. Empty input returns no rows, and an existing ``prefix_tokens`` column is
    overwritten.
    """
    _require_byte_level(load_tokenizer(tokenizer_path))

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        return _get_prefix_counter(tokenizer_path).count(texts)

    count_udf = make_chunked_text_udf(
        docs.sparkSession, "array<int>", count_prefix_tokens
    )
    return docs.withColumn("prefix_tokens", count_udf(sanitize_text()))


def tokens_in_prefix(counts: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, clamped to the text length."""
    return get(counts, least(greatest(lit(num_chars), lit(0)), size(counts) - 1))


def total_tokens(counts: Column) -> Column:
    return element_at(counts, -1).cast("bigint")


def longest_prefix_within(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within a non-negative token ``budget``."""
    reverse_position = array_position(
        transform(reverse(counts), lambda n: n <= budget), True
    )
    return size(counts) - when(total_tokens(counts) <= budget, 1).otherwise(
        reverse_position
    )


def truncate_to_token_budget(
    text: Column, counts: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of ``text`` that has at most ``budget`` tokens."""
    return F.left(text, longest_prefix_within(counts, budget).cast("int"))


@lru_cache(maxsize=1)
def _get_prefix_counter(path: str) -> "PrefixCounter":
    return PrefixCounter(load_tokenizer(path))


class PrefixCounter:
    """Pre-tokenizes texts into independently encoded pieces and accumulates their prefix counts."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._kind_of = cache(self._probe_kind)
        self._counts_of = WordCache(_PieceDynamicProgram(tokenizer).counts)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, texts: pa.Array) -> pa.Array:
        counts = self._count_ordinary(texts)
        for row, text in enumerate(as_list(texts)):
            if self._special.search(text):
                counts[row] = self._count_around_specials(text)
        return pa.array(counts, pa.list_(pa.int32()))

    def _count_around_specials(self, text: str) -> np.ndarray:
        """Count a complete special token as one token and a partial one as ordinary text."""
        matches = list(self._special.finditer(text))
        starts = [0, *(match.end() for match in matches)]
        stops = [*(match.end() - 1 for match in matches), len(text)]
        segment_counts = self._count_ordinary(
            pa.array([text[a:b] for a, b in zip(starts, stops)])
        )
        for index, match in enumerate(matches):
            segment_counts[index + 1] += (
                segment_counts[index][match.start() - starts[index]] + 1
            )
        return np.concatenate(segment_counts)

    def _count_ordinary(self, texts: pa.Array) -> list[np.ndarray]:
        data, text_byte_offsets = get_bytes_and_offsets(texts)
        char_to_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        offsets = np.searchsorted(char_to_byte, text_byte_offsets)
        codepoints = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_classes = self._kinds(codepoints)
        starts, run_ends, contraction_starts = _piece_starts(
            codepoints, char_classes, offsets
        )

        deltas, _ = self._steps(to_binary_array(data, char_to_byte[starts]))
        totals = np.zeros(len(data) + 1, np.int32)
        np.cumsum(deltas, out=totals[1:])
        totals = totals[char_to_byte]

        # Correct the prefixes that pre-tokenize differently from the full text: those ending in a
        # whitespace run (no following word splits off its last character) or mid-contraction.
        run_starts = starts[np.searchsorted(starts, run_ends) - 1]
        edges = char_to_byte[
            np.append(np.column_stack([run_starts, run_ends + 1]), len(codepoints))
        ]
        deltas, run_offsets = self._steps(to_binary_array(data, edges)[::2])
        run_counts = np.diff(lengths_to_offsets(deltas)[run_offsets])
        totals[run_ends + 1] = totals[run_starts] + run_counts
        totals[contraction_starts + 2] = totals[contraction_starts + 1] + 1
        return [totals[a : b + 1] - totals[a] for a, b in zip(offsets, offsets[1:])]

    def _steps(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta for each byte of the pieces, and the piece offsets."""
        encoded = pieces.dictionary_encode()
        counts, offsets = get_bytes_and_offsets(self._counts_of(encoded.dictionary))
        deltas = np.diff(counts, prepend=np.uint8(0))
        deltas[offsets[:-1]] = 1
        deltas, offsets = get_bytes_and_offsets(
            to_binary_array(deltas, offsets).take(encoded.indices)
        )
        return deltas.view(np.int8), offsets

    def _kinds(self, codepoints: np.ndarray) -> np.ndarray:
        alphabet = np.append(np.arange(128), np.unique(codepoints[codepoints >= 128]))
        lookup = np.zeros(alphabet[-1] + 1, np.uint8)
        lookup[alphabet] = [
            self._kind_of(chr(codepoint)) for codepoint in alphabet.tolist()
        ]
        return lookup[codepoints]

    def _probe_kind(self, character: str) -> int:
        """Classify a character with the pre-tokenizer, whose Unicode tables may not match Python's."""
        for char_class, sample in ((_LETTER, "a"), (_NUMBER, "0"), (_OTHER, "!")):
            if len(self._split(sample + character)) == 1:
                return char_class
        return _SPACE


def _piece_starts(
    codepoints: np.ndarray, char_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offsets of pre-tokenizer pieces in concatenated texts, plus the end offset.

    Also returns the starts that split a whitespace run and the starts of two-letter contractions.
    """
    is_boundary = np.zeros(len(codepoints) + 3, bool)
    is_boundary[offsets] = True
    is_start = is_boundary[: len(codepoints) + 1].copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before a word is its own piece, but a plain space joins the word.
    before_word = np.flatnonzero(
        (char_classes == _SPACE) & is_start[1:] & ~is_boundary[1:-2]
    )
    run_ends = before_word[~is_start[before_word]]
    is_start[before_word] = True
    is_start[before_word[codepoints[before_word] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
    two_letter_starts = []
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        if len(suffix) == 2:
            two_letter_starts.append(matches)
    return np.flatnonzero(is_start), run_ends, np.concatenate(two_letter_starts)


class _PieceDynamicProgram:
    """Computes a piece's prefix token counts by dynamic programming over its bytes."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        self._spelling = {decode_byte_level(token): token for token in vocab}
        self._stay_apart = lru_cache(maxsize=1 << 18)(self._encodes_as)

    def counts(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Return the token count of every byte prefix of each piece, modulo 256."""
        vocab = self._spelling
        is_compatible = self._stay_apart
        counts_by_piece, previous_piece = {}, b""
        last_tokens, counts = [b""], bytearray(1)
        # Sort so each piece can reuse the results for its common prefix with the previous piece.
        for piece in sorted(pieces):
            prefix_len = min(len(previous_piece), len(piece), _MAX_SHARED_LENGTH)
            while previous_piece[:prefix_len] != piece[:prefix_len]:
                prefix_len -= 1
            del last_tokens[prefix_len + 1 :], counts[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(piece) + 1):
                for start in range(end - 1, -1, -1):
                    suffix = piece[start:end]
                    if suffix in vocab and is_compatible(last_tokens[start], suffix):
                        break
                else:
                    raise ValueError(f"the tokenizer cannot encode {piece[:end]!r}")
                last_tokens.append(suffix)
                counts.append((counts[start] + 1) % 256)
            counts_by_piece[piece], previous_piece = bytes(counts[1:]), piece
        return map(counts_by_piece.get, pieces)

    def _encodes_as(self, left: bytes, right: bytes) -> bool:
        expected = [self._spelling[token] for token in (left, right) if token]
        return [
            token.value for token in self._model.tokenize("".join(expected))
        ] == expected


def _require_byte_level(tokenizer: Tokenizer) -> None:
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip")
        ),
        *(token["single_word"] for token in config["added_tokens"]),
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
