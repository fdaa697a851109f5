"""Column functions that parse CSV text into records and fields, and serialize rows as CSV.

Spark's CSV reader is unsuitable for delivered files: it supports one escape character while source
systems mix doubled quotes with backslashes, it applies one header and charset to all files in a
scan, and it silently repairs malformed quoting. This module parses with regular expressions
instead. All repetition is possessive, so they take linear time and constant stack space on fields
of any length.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ringledger.functions.text import COMMENT_HEADER, WHITE_SPACE_CLASS

# A quote is an opening quote only at the start of a field; elsewhere it is a literal character.
_OPENING_QUOTE = r'(?<![^,\r\n])"'
_UNQUOTED_FIELD_QUOTE = r'(?<=[^,\r\n])"'
_AT_FIELD_END = r"(?![^,\r\n])"
_AT_RECORD_END = r"(?![^\r\n])"

# All characters that Unicode text processing may treat as line terminators.
_LINE_BREAKS = r"\n\x0b\x0c\r\x1c\x1d\x1e\x85\x{2028}-\x{2029}"


@dataclass(frozen=True)
class CsvSyntax:
    """CSV quoting and escaping rules, defined as regex fragments."""

    # Quote and escape characters, written as the contents of a regex character class.
    special: str
    # An escape sequence outside quotes, plus any following quotes, which must not open a field.
    escape: str
    # The content allowed between an opening and a closing quote.
    quoted_text: str
    # An assertion that must match after a closing quote.
    after_closing_quote: str
    # A blank record, which the parser skips.
    blank_record: str
    # Quoting and escaping to strip from quoted and unquoted fields; group 1 is the text to keep.
    quoted_markup: str
    unquoted_markup: str | None

    def records(self, text: Column) -> Column:
        """Split text into an array of records, dropping line terminators and blank records."""
        pattern = f"(?s){self.blank_record}{_AT_RECORD_END}|({self._record})"
        return array_remove(regexp_extract_all(text, lit(pattern), 1), "")

    def first_record(self, text: Column) -> Column:
        """Return the first non-blank record without parsing the rest, or null if there is none."""
        pattern = (
            rf"(?s)\A(?:{self.blank_record}{_AT_RECORD_END}|[\r\n])*+({self._record})"
        )
        return nullif(regexp_extract(text, pattern, 1), lit(""))

    def fields(self, record: Column) -> Column:
        """Split a record into an array of fields, unquoted and unescaped but not trimmed."""
        pattern = (
            rf'(?:"{self.quoted_text}"?)?+(?:[^,{self.special}]++|{self.escape}|")*+'
        )
        tokens = regexp_extract_all(
            concat(lit(","), record), lit(f"(?s),({pattern})"), 1
        )
        return when(
            self.has_markup(record), transform(tokens, self._unquote)
        ).otherwise(split(record, ","))

    def is_broken(self, text: Column) -> Column:
        """Return whether any record has malformed quoting, such as an unterminated quote."""
        return self.has_markup(text) & ~text.rlike(rf"(?s)\A{self._sound_text}\z")

    def is_overlong(self, record: Column, width: Column) -> Column:
        """Return whether a record has more than ``width`` fields; false if it is malformed."""
        has_enough_commas = truncate_line(record, width) != record
        return (
            has_enough_commas
            & (size(self.fields(record)) > width)
            & ~self.is_broken(record)
        )

    def has_markup(self, text: Column) -> Column:
        """Check cheaply for quote or escape characters, so plain text can skip regex parsing."""
        has_quote = text.contains('"')
        return has_quote | text.contains("\\") if self.unquoted_markup else has_quote

    def left_open(self, text: Column) -> Column:
        """Return a chunk's unterminated quote or dangling backslash, or an empty string if none.

        Return null if the quoting is malformed regardless of what follows the chunk.
        """
        pattern = rf'(?s)\A{self._sound_text}(?=(?:"{self.quoted_text})?+\\?\z)(.?)'
        return get(regexp_extract_all(text, lit(pattern), 1), 0)

    @property
    def _record(self) -> str:
        quoted = f'{_OPENING_QUOTE}{self.quoted_text}"?'
        return rf"(?:[^\r\n{self.special}]++|{self.escape}|{quoted}|[{self.special}])++"

    @property
    def _sound_text(self) -> str:
        quoted = f'{_OPENING_QUOTE}{self.quoted_text}"{self.after_closing_quote}'
        return (
            f"(?:[^{self.special}]++|{self.escape}|{quoted}|{_UNQUOTED_FIELD_QUOTE})*+"
        )

    def _unquote(self, field: Column) -> Column:
        text = when(
            field.startswith('"'), regexp_replace(field, self.quoted_markup, "$1")
        )
        if self.unquoted_markup:
            unescaped = regexp_replace(field, self.unquoted_markup, "$1")
            text = text.when(field.contains("\\"), unescaped)
        return text.otherwise(field)


# A doubled quote is a literal quote, a backslash escapes the next character, and a closing quote
# must end its field. Records consisting of one blank field, quoted or not, are skipped.
BACKSLASH_SYNTAX = CsvSyntax(
    special=r'"\\',
    escape=r'\\."*+',
    quoted_text=r'(?:[^"\\]++|\\.|"")*+',
    after_closing_quote=_AT_FIELD_END,
    blank_record=rf'(?:"(?:\\?{WHITE_SPACE_CLASS})*+"|(?:(?:\\|(?![\r\n])){WHITE_SPACE_CLASS})++)',
    quoted_markup=r'(?s)\A"|["\\](.?)',
    unquoted_markup=r"(?s)\\(.)",
)

# A doubled quote is a literal quote, backslashes are literal, and text after a closing quote is
# appended to the field verbatim. Lines containing only spaces and tabs are skipped.
LENIENT_SYNTAX = CsvSyntax(
    special='"',
    escape="(?!)",
    quoted_text=r'(?:[^"]++|"")*+',
    after_closing_quote="",
    blank_record=r"[ \t]++",
    quoted_markup=r'(?s)\A"|"("|.*)',
    unquoted_markup=None,
)


def count_fields_before_comment(header_line: Column) -> Column:
    """Count the comma-separated fields before the exact comment header; null if it is absent."""
    position = array_position(split(header_line, ","), COMMENT_HEADER)
    return when(
        header_line.contains(COMMENT_HEADER), nullifzero(position).cast("int") - 1
    )


def truncate_line(line: Column, max_fields: Column) -> Column:
    """Keep the first ``max_fields`` fields, ignoring quoting. A null limit keeps the whole line."""
    return coalesce(call_function("substring_index", line, lit(","), max_fields), line)


def truncate_lines(text: Column, max_fields: Column) -> Column:
    """Apply ``truncate_line`` to each line, normalizing all Unicode line breaks to LF."""
    lines = split(text, rf"[{_LINE_BREAKS}](?:(?<=\r)\n)?")
    truncated = transform(lines, lambda line: truncate_line(line, max_fields))
    # If only the lambda referenced ``max_fields``, Spark would inline it and evaluate it per line.
    return array_join(when(max_fields.isNull(), lines).otherwise(truncated), "\n")


def line_end_pattern(include_unicode_breaks: bool) -> str:
    """Build a line terminator regex for a chunk. Skip a trailing CR, which may be half a CRLF."""
    line_breaks = _LINE_BREAKS if include_unicode_breaks else r"\r\n"
    return rf"[{line_breaks}](?:(?<!\r)|(?=[^\n]))"


def first_line(text: Column) -> Column:
    """Return the text before the first Unicode line break."""
    return regexp_extract(substring_index(text, "\n", 1), rf"\A[^{_LINE_BREAKS}]*+", 0)


def format_csv_record(schema: StructType) -> Column:
    """Serialize the schema's columns as a CSV export record, without a line terminator."""
    return concat_ws(
        ",", *(coalesce(_format_csv_field(field), lit("")) for field in schema)
    )


def _format_csv_field(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return substring_index(value.cast("string"), ".", 1)
    if isinstance(field.dataType, StringType):
        quote = lit('"')
        quoted = concat(quote, replace(value, quote, lit('""')), quote)
        needs_quotes = reduce(or_, map(value.contains, ',"\r\n'))
        return when(needs_quotes, quoted).otherwise(value)
    return value.cast("string")
