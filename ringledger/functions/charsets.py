"""Column functions for charset detection, validation and decoding.

Spark's built-in ``decode`` supports few charsets and fails the job on a single invalid byte. Here,
single-byte charsets are decoded as Latin-1, which accepts any byte, and then translated. This needs
no session configuration, and an invalid byte affects only the file that contains it.
"""

import codecs
from functools import cache
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    encode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring,
    translate,
    unhex,
    when,
)

UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"
LATIN_1 = "iso-8859-1"

# Charsets used by source systems, spelled the way those systems declare them.
SOURCE_CHARSETS = (UTF_8, WINDOWS_1252, "ibm850", "macintosh", "utf-16le")

# Maximum number of bytes that can follow a character's first byte in any charset.
MAX_CONTINUATION_BYTES = 3

DecodeErrorMode = Literal["replace", "ignore"]

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
_BOM = "\N{BYTE ORDER MARK}"

# Matches a truncated UTF-8 sequence of one to three bytes at the end of a hex string.
_INCOMPLETE_UTF8_SEQUENCE = (
    r"(?:C[2-9A-F]|[DE].|F[0-4]"
    r"|E0[AB].|E[1-9A-CEF][89AB].|ED[89]."
    r"|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].)?)\z"
)


class _Utf16(NamedTuple):
    """Spark's charset name and the code unit regexes (over Latin-1) for a UTF-16 byte order."""

    name: str
    plain: str
    high_surrogate: str
    low_surrogate: str

    @property
    def valid(self) -> str:
        return f"(?:{self.plain}|{self.high_surrogate}{self.low_surrogate})*+"


_UTF_16 = {
    "utf-16-le": _Utf16("UTF-16LE", r".[^\xd8-\xdf]", r".[\xd8-\xdb]", r".[\xdc-\xdf]"),
    "utf-16-be": _Utf16("UTF-16BE", r"[^\xd8-\xdf].", r"[\xd8-\xdb].", r"[\xdc-\xdf]."),
}


def bytes_as_latin1(content: Column) -> Column:
    """Decode as Latin-1, mapping each byte to the code point with the same value."""
    return F.decode(content, "ISO-8859-1")


def has_bom(content: Column, charset: str = UTF_8) -> Column:
    """Return whether the content starts with the charset's byte-order mark (BOM)."""
    bom = _BOM.encode(charset)
    return substring(content, 1, len(bom)) == lit(bom)


def count_leading_continuation_bytes(content: Column, charset: str) -> Column:
    """Count the leading bytes of a chunk that belong to a character started before it.

    The chunk must start at an even byte offset in its file.
    """
    codec = codecs.lookup(charset).name
    if codec != UTF_8 and codec not in _UTF_16:
        return lit(0)
    continuation_pattern = (
        _UTF_16[codec].low_surrogate if codec in _UTF_16 else r"[\x80-\xbf]+"
    )
    first_bytes = bytes_as_latin1(substring(content, 1, MAX_CONTINUATION_BYTES))
    return length(regexp_extract(first_bytes, rf"(?s)\A{continuation_pattern}", 0))


def is_utf8(content: Column, sample_bytes: Column | int | None = None) -> Column:
    """Return whether the content, or its first ``sample_bytes`` bytes, is valid UTF-8.

    A multi-byte character truncated at the sample boundary is not treated as invalid.
    """
    if sample_bytes is not None:
        tail_hex = F.hex(substring(substring(content, 1, sample_bytes), -3, 3))
        partial_len = length(
            unhex(regexp_extract(tail_hex, _INCOMPLETE_UTF8_SEQUENCE, 0))
        )
        sample = substring(content, 1, sample_bytes - partial_len)
        content = when(length(content) > sample_bytes, sample).otherwise(content)
    return is_valid_utf8(content.cast("string"))


def detect_charset(content: Column, sample_bytes: int | None = None) -> Column:
    """``utf-8`` if the judged bytes are valid in it, else ``windows-1252``; null for null."""
    return when(is_utf8(content, sample_bytes), UTF_8).when(
        content.isNotNull(), WINDOWS_1252
    )


def get_fallback_charsets(declared_charset: str) -> tuple[str, ...]:
    """Return the charsets to try for a file, in order. The Latin-1 fallback accepts any bytes."""
    return tuple(dict.fromkeys((declared_charset, UTF_8, LATIN_1)))


def is_valid_in_charset(content: Column, charset: str) -> Column:
    """Return whether the entire content is valid in the charset."""
    codec = codecs.lookup(charset).name
    if codec == UTF_8:
        return is_utf8(content)
    if codec in _UTF_16:
        return bytes_as_latin1(content).rlike(rf"(?s)\A{_UTF_16[codec].valid}\z")
    unmapped_bytes = "".join(
        rf"\x{byte:02x}"
        for byte, char in enumerate(_code_page(charset))
        if char == _REPLACEMENT
    )
    if not unmapped_bytes:
        return content.isNotNull()
    return ~bytes_as_latin1(content).rlike(f"[{unmapped_bytes}]")


def first_valid_charset(content: Column, charsets: tuple[str, ...]) -> Column:
    """Return the first charset in which the entire content is valid."""
    return coalesce(
        *(when(is_valid_in_charset(content, charset), charset) for charset in charsets)
    )


def decode_utf8(content: Column, errors: DecodeErrorMode) -> Column:
    """Decode UTF-8, replacing each maximal invalid subsequence with U+FFFD or dropping it."""
    text = content.cast("string")
    if errors == "replace":
        return make_valid_utf8(text)
    # Escape any U+FFFD in the source data so that only the inserted replacements are removed.
    escapes = (("\x01", "\x01a"), (_REPLACEMENT, "\x01b"))
    repaired = text
    for char, escaped in escapes:
        repaired = replace(repaired, lit(char), lit(escaped))
    repaired = replace(make_valid_utf8(repaired), lit(_REPLACEMENT))
    for char, escaped in reversed(escapes):
        repaired = replace(repaired, lit(escaped), lit(char))
    return when(is_valid_utf8(text), text).otherwise(repaired)


def decode_utf16(content: Column, charset: str, errors: DecodeErrorMode) -> Column:
    """Decode UTF-16. An unpaired surrogate or trailing odd byte becomes U+FFFD or is dropped."""
    utf16 = _UTF_16[codecs.lookup(charset).name]
    next_error_pattern = rf"(?s)\G({utf16.valid})(?:{utf16.high_surrogate}.\z|..?)"
    replacement = (
        _REPLACEMENT.encode(charset).decode(LATIN_1) if errors == "replace" else ""
    )
    repaired = regexp_replace(
        bytes_as_latin1(content), next_error_pattern, f"$1{replacement}"
    )
    return F.decode(encode(repaired, "ISO-8859-1"), utf16.name)


def decode_single_byte(
    content: Column, charset: str, errors: DecodeErrorMode
) -> Column:
    """Decode a single-byte charset, replacing unmapped bytes with U+FFFD or dropping them."""
    char_map = {
        chr(byte): char
        for byte, char in enumerate(_code_page(charset))
        if char != chr(byte)
    }
    # Sort unmapped bytes last: translate() deletes source characters that have no target.
    source_chars = sorted(char_map, key=lambda char: char_map[char] == _REPLACEMENT)
    target_chars = "".join(char_map[char] for char in source_chars)
    if errors == "ignore":
        target_chars = target_chars.rstrip(_REPLACEMENT)
    return translate(bytes_as_latin1(content), "".join(source_chars), target_chars)


def decode_file(
    content: Column,
    charset: Column,
    candidates: tuple[str, ...] = (UTF_8, WINDOWS_1252),
    errors: DecodeErrorMode = "replace",
    is_file_start: Column | bool = True,
) -> Column:
    """Decode each file's content using its ``charset``, which must be one of ``candidates``.

    A leading BOM is stripped only if the content comes from the start of the file.
    """

    def decode(name: str) -> Column:
        codec = codecs.lookup(name).name
        if codec != UTF_8 and codec not in _UTF_16:
            return decode_single_byte(content, name, errors)
        offset = when(
            has_bom(content, name) & is_file_start, len(_BOM.encode(name))
        ).otherwise(0)
        body = substr(content, offset + 1)
        return (
            decode_utf8(body, errors)
            if codec == UTF_8
            else decode_utf16(body, name, errors)
        )

    return coalesce(*(when(charset == name, decode(name)) for name in candidates))


@cache
def _code_page(charset: str) -> tuple[str, ...]:
    """Return the charset's 256-entry decoding table, with U+FFFD for unmapped bytes."""
    decoder_cls = codecs.getincrementaldecoder(charset)
    code_page = tuple(
        decoder_cls("replace").decode(bytes([byte])) for byte in range(256)
    )
    if any(len(char) != 1 for char in code_page):
        raise ValueError(
            f"{charset} is not UTF-8, UTF-16LE, UTF-16BE or a single-byte charset"
        )
    return code_page
