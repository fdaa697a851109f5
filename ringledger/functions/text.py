"""Column functions for raw text cells: trimming, null markers, header names, phone digits."""

from collections.abc import Sequence
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    when,
)

# Unicode whitespace and the separators U+001C to U+001F, as a string and a regex character class.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Cell values treated as null in files read from a local folder.
LOCAL_NULL_MARKERS = ("", "NA", "NULL")

# Cell values treated as null in remote files; matches the pandas.read_csv defaults.
REMOTE_NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Header of the free-text comment column in source files.
COMMENT_HEADER = "COMMENTAIRE"

# The three ranges (Kawi, Tangsa, Nag Mundari) are digits newer than Java 17's Unicode tables.
_NOT_DIGITS = r"[^\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}]+"

# All uppercase letters whose lowercase form starts with a character in a-z.
_UPPERCASE_LETTERS = (
    ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)


def trimmed(cell: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only spaces by default.

    Searching the whitespace list is slow, so cells with visible ASCII at both ends skip it.
    """
    last_byte = substring(cell.cast("binary"), -1, 1)
    is_trimmed = cell.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, cell).otherwise(btrim(cell, lit(WHITE_SPACE)))


def null_if_marker(cell: Column, null_markers: Sequence[str]) -> Column:
    """Replace the cell with null if its untrimmed value exactly matches a null marker."""
    return when(~cell.isin(*null_markers), cell)


def clean_text(
    cell: Column, null_markers: Sequence[str] = LOCAL_NULL_MARKERS
) -> Column:
    """Trim the cell, converting null markers and blank values to null.

    Markers are matched before trimming, so ``' NA'`` is not treated as null.
    """
    return nullif(when(~cell.isin(*null_markers), trimmed(cell)), lit(""))


def phone_digits(cell: Column) -> Column:
    """Strip everything but Unicode decimal digits from a phone number; null if none remain."""
    return nullif(regexp_replace(cell, _NOT_DIGITS, ""), lit(""))


def column_name(header_cell: Column) -> Column:
    """Normalize a header cell to a lowercase column name containing only a-z, 0-9 and ``_``.

    Spaces and hyphens become underscores. Accented letters are removed, not transliterated.
    """
    lowercase = "".join(letter.lower()[0] for letter in _UPPERCASE_LETTERS)
    normalized = translate(
        trimmed(header_cell), _UPPERCASE_LETTERS + " -", lowercase + "__"
    )
    return regexp_replace(normalized, "[^0-9a-z_]", "")


def is_comment_header(header_cell: Column) -> Column:
    """Return whether the cell is the comment header, ignoring case and surrounding whitespace."""
    return trimmed(header_cell).rlike(rf"(?i)\A{COMMENT_HEADER}\z")
