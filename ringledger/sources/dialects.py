"""CSV dialects: parsing and charset options for input files."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    substring,
    when,
)

from ringledger.functions import charsets
from ringledger.functions.csv_syntax import BACKSLASH_SYNTAX, LENIENT_SYNTAX, CsvSyntax
from ringledger.functions.text import LOCAL_NULL_MARKERS, REMOTE_NULL_MARKERS


class CharsetSource(Protocol):
    """Determines each file's charset from evidence that can be collected per byte range."""

    @property
    def names(self) -> tuple[str, ...]:
        """The charsets this source can return."""

    def evidence(self, sample: Column) -> Column:
        """Return an array of distinct evidence values for the bytes sampled by the dialect."""

    def decide(self, files: DataFrame) -> DataFrame:
        """Replace ``evidence`` with ``charset``, which is null if it cannot be determined."""


@dataclass(frozen=True)
class StatedCharset:
    """Uses the sender's charset: a fixed ``charset``, or each file's ``stated_charset``."""

    charset: str | None = None

    @property
    def names(self) -> tuple[str, ...]:
        return (self.charset,) if self.charset else charsets.SOURCE_CHARSETS

    def evidence(self, sample: Column) -> Column:
        return array(lit(self.charset) if self.charset else col("stated_charset"))

    def decide(self, files: DataFrame) -> DataFrame:
        stated_charset = get("evidence", 0)
        charset = when(stated_charset.isin(*self.names), stated_charset)
        return files.withColumn("charset", charset).drop("evidence")


@dataclass(frozen=True)
class Dialect:
    """Options for decoding and parsing a file. Derive variants with ``dataclasses.replace``.

    ``comments``: ``drop`` omits the comment column and ``keep`` reads it. ``cut`` truncates every
    raw line at the start of that column, ignoring quotes. This loses any later columns and turns
    the continuation lines of a multiline comment into short rows.

    ``overlong``: rows with more fields than the header are truncated to its width (``truncate``),
    truncated and also quarantined in full (``quarantine``), or dropped (``drop``).

    ``sample_bytes``: number of bytes used to choose between UTF-8 and Windows-1252; all if
    ``None``. If set, ``declared_charset`` is tried instead, falling back to UTF-8 and then Latin-1.
    A charset from ``charset_source``, e.g. ``StatedCharset`` or a fitted detector, overrides both.
    """

    syntax: CsvSyntax = BACKSLASH_SYNTAX
    null_markers: tuple[str, ...] = LOCAL_NULL_MARKERS
    comments: Literal["drop", "keep", "cut"] = "drop"
    overlong: Literal["truncate", "quarantine", "drop"] = "truncate"
    sample_bytes: int | None = None
    declared_charset: str | None = None
    invalid_bytes: charsets.DecodeErrorMode = "replace"
    charset_source: CharsetSource | None = None

    @property
    def variants(self) -> tuple["Dialect", ...]:
        return (self,)

    def column(self, build_expr: Callable[["Dialect"], Column]) -> Column:
        """Build a column expression for this dialect."""
        return build_expr(self)

    def with_charsets(self, source: CharsetSource | None) -> "Dialect":
        return replace(self, charset_source=source)

    @property
    def encodings(self) -> tuple[str, ...]:
        """Candidate charsets in the order they are tried. The last one accepts any file."""
        if self.declared_charset:
            return charsets.get_fallback_charsets(self.declared_charset)
        return charsets.UTF_8, charsets.WINDOWS_1252

    def suits(self, encoding: str, content: Column, offset: Column) -> Column:
        """Check whether the bytes at ``offset`` in a file are compatible with ``encoding``."""
        if self.declared_charset:
            return charsets.is_valid_in_charset(content, encoding)
        if encoding != charsets.UTF_8:
            return content.isNotNull()
        if self.sample_bytes is None:
            return charsets.is_utf8(content)
        return charsets.is_utf8(content, self._rest_of_sample(offset))

    def judged(self, content: Column, offset: Column) -> Column:
        """Return the part of ``content`` at ``offset`` that is in the charset detection sample."""
        if self.sample_bytes is None:
            return content
        return substring(content, 1, self._rest_of_sample(offset))

    def decode(
        self,
        encoding: Column,
        get_content: Callable[[str], Column],
        starts_file: Column | bool,
    ) -> Column:
        """Decode with the file's encoding; ``get_content`` returns the bytes for each charset."""
        source_charsets = self.charset_source.names if self.charset_source else ()
        decode_exprs = (
            charsets.decode_file(
                get_content(charset),
                encoding,
                (charset,),
                self.invalid_bytes,
                starts_file,
            )
            for charset in dict.fromkeys((*self.encodings, *source_charsets))
        )
        return coalesce(*decode_exprs)

    def _rest_of_sample(self, offset: Column) -> Column:
        return greatest(self.sample_bytes - offset, lit(0)).cast("int")


@dataclass(frozen=True)
class DialectByChannel:
    """Selects each file's dialect by its ``channel`` column, so one scan covers all channels."""

    remote: Dialect
    otherwise: Dialect

    def __post_init__(self):
        if self.remote.charset_source != self.otherwise.charset_source:
            raise ValueError(
                "both dialects must take their charsets from the same source"
            )

    @property
    def charset_source(self) -> CharsetSource | None:
        return self.otherwise.charset_source

    def with_charsets(self, source: CharsetSource | None) -> "DialectByChannel":
        dialects = self.remote, self.otherwise
        return DialectByChannel(
            *(dialect.with_charsets(source) for dialect in dialects)
        )

    @property
    def variants(self) -> tuple[Dialect, ...]:
        return tuple(dict.fromkeys((self.remote, self.otherwise)))

    def column(self, build_expr: Callable[[Dialect], Column]) -> Column:
        """Build a column expression for both dialects and select one per row by channel."""
        is_remote = col("channel") == "remote"
        return when(is_remote, build_expr(self.remote)).otherwise(
            build_expr(self.otherwise)
        )


AnyDialect = Dialect | DialectByChannel


def uses_variant(dialect: AnyDialect, variant: Dialect) -> Column:
    """Check whether a row's file is read with the given variant of the dialect."""
    return dialect.column(lambda candidate: lit(candidate == variant))


LOCAL = Dialect()
LOCAL_WITH_COMMENTS = replace(LOCAL, comments="keep", overlong="drop")
QUARANTINING = replace(
    LOCAL, comments="keep", overlong="quarantine", sample_bytes=10_000
)
REMOTE = Dialect(
    syntax=LENIENT_SYNTAX,
    null_markers=REMOTE_NULL_MARKERS,
    comments="cut",
    overlong="drop",
    sample_bytes=20_000,
    invalid_bytes="ignore",
)
BY_CHANNEL = DialectByChannel(remote=REMOTE, otherwise=LOCAL)
