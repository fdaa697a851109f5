"""Lossless parsing of 64-bit integers from strings.

Source systems format integers in many ways (``007``, ``+8``, ``3.0``, ``1e3``). No single cast
handles them all: bigint rejects most, double loses precision beyond 2^53 and decimal rounds
fractional values.

Non-numeric text loads as null. A number that cannot be stored because it is fractional, infinite
or out of range is an *integer error* and causes its file to be rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    transform,
    when,
)

from ringledger.functions.text import WHITE_SPACE, WHITE_SPACE_CLASS


def _signed_padded_pattern(pattern: str) -> str:
    return rf"\A{WHITE_SPACE_CLASS}*+[+-]?(?:{pattern}){WHITE_SPACE_CLASS}*+\z"


# Capture groups: integer part, fractional part, exponent.
_MAGNITUDE = r"(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?"
_UNSIGNED_INFINITY = r"(?i:inf|infinity)"

_NUMBER = _signed_padded_pattern(_MAGNITUDE)
_INFINITY = _signed_padded_pattern(_UNSIGNED_INFINITY)
_NUMBER_OR_INFINITY = _signed_padded_pattern(f"{_MAGNITUDE}|{_UNSIGNED_INFINITY}")


def is_plain_integer(cell: Column) -> Column:
    """Return whether the cell is just 1-18 digits, the common case, which always fits a bigint."""
    return cell.rlike(r"\A[0-9]{1,18}\z")


def exact_integer(cell: Column) -> Column:
    """Parse the cell as an exact 64-bit integer, ignoring padding; null if it is not one.

    The rarely used slow path runs in a lambda, which Spark excludes from code generation. This
    keeps the generated method for a row with many integer columns small enough for the JVM to
    compile.
    """
    fallback = transform(array(cell), _parse_nonstandard_integer)[0]
    return when(is_plain_integer(cell), cell.cast("bigint")).when(
        cell.isNotNull(), fallback
    )


def _parse_nonstandard_integer(cell: Column) -> Column:
    """Round to the nearest integer and accept it only if the significant digits are unchanged."""
    number = btrim(cell, lit(WHITE_SPACE))
    trim_chars = lit("+-0")
    digits = btrim(regexp_replace(number, r"\.|[eE].*", ""), trim_chars)
    rounded = number.try_cast("decimal(38,0)").try_cast("bigint")
    # Rounding 1e-999999999 as a decimal would take minutes, so the magnitude is checked first.
    may_fit = F.abs(number.cast("double")).between(1, 1e19)
    is_exact = may_fit & (digits == btrim(rounded.cast("string"), trim_chars))
    return when(cell.rlike(_NUMBER), when(digits == "", 0).when(is_exact, rounded))


def is_integer_error(cell: Column, parsed_value: Column) -> Column:
    """Return whether the cell is numeric or infinite but its ``exact_integer`` result is null."""
    return parsed_value.isNull() & cell.isNotNull() & cell.rlike(_NUMBER_OR_INFINITY)


def classify_integer_error(invalid_cell: Column) -> Column:
    """Classify an integer error as ``infinite``, ``fraction`` or ``out_of_range``."""
    int_part, frac_part, exponent = (
        regexp_extract(invalid_cell, _NUMBER, n) for n in (1, 2, 3)
    )
    decimal_pos = length(int_part) + when(
        exponent != "", exponent.cast("double")
    ).otherwise(0)
    last_nonzero_pos = length(rtrim(concat(int_part, frac_part), lit("0")))
    return (
        when(invalid_cell.rlike(_INFINITY), "infinite")
        .when(last_nonzero_pos > decimal_pos, "fraction")
        .otherwise("out_of_range")
    )
