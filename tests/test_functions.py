"""Test column functions against Python equivalents on edge cases and exhaustive short strings."""

import sys
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, exists, lit, rtrim, transform, when

from ringledger.functions import charsets, csv_syntax, dates, integers, text
from ringledger.functions.csv_syntax import BACKSLASH_SYNTAX, LENIENT_SYNTAX
from tests import model, odd_tables
from tests.support import assert_same_rows, make_df


def generate_all_strings(alphabet, max_length):
    empty = alphabet[0][:0]
    lengths = range(max_length + 1)
    return [
        empty.join(tokens)
        for length in lengths
        for tokens in product(alphabet, repeat=length)
    ]


def assert_column_function(spark, values, column_fn, reference_fn, value_type="string"):
    input_df = make_df(spark, f"value {value_type}", [(value,) for value in values])
    actual_df = input_df.select("value", column_fn(col("value")))
    assert_same_rows(actual_df, [(value, reference_fn(value)) for value in values])


def test_trimmed_matches_python_strip(spark):
    cells = [
        f"{chr(code)}x{chr(code)}" for code in range(0x3100)
    ] + generate_all_strings(" \x85é~a", 3)
    assert_column_function(spark, cells, text.trimmed, str.strip)


def test_phone_digits_keeps_unicode_decimal_digits(spark):
    numerals = "".join(filter(str.isnumeric, map(chr, range(sys.maxunicode))))
    assert_column_function(
        spark,
        [numerals, "", *odd_tables.PHONES],
        text.phone_digits,
        lambda cell: "".join(filter(str.isdecimal, cell)) or None,
    )


def test_column_name_normalization(spark):
    cells = [
        "  Date Appel ",
        "Durée-Appel",
        "N° Tél",
        "a  b",
        "".join(map(chr, range(0x2200))),
    ]
    assert_column_function(spark, cells, text.column_name, model.column_name)


def test_integer_parsing_and_error_classification(spark):
    cells = (
        generate_all_strings("015.e-+ ", 5)
        + odd_tables.NUMBERS
        + odd_tables.INVALID_INTEGERS
    )
    cells += [f"{2**63 - 1}.4", f"{2**63 - 1}0e-1", str(-(2**63) - 1)]
    cells += ["0" * 50 + "7", "1" + "0" * 50]
    cells += [
        "1" + "0" * 50 + "e-50",
        "0." + "0" * 50 + "1e51",
        "0.99999999999999999999",
    ]

    def classify_error(cell):
        is_error = integers.is_integer_error(cell, integers.exact_integer(cell))
        return when(is_error, integers.classify_integer_error(cell))

    assert_column_function(
        spark, cells, integers.exact_integer, lambda cell: model.parse_integer(cell)[0]
    )
    assert_column_function(
        spark, cells, classify_error, lambda cell: model.parse_integer(cell)[1]
    )


def test_parse_date(spark):
    years = ["1677", "1678", "1900", "2000", "2024", "2261", "2262", "24", "+2024"]
    cells = list(
        map("-".join, product(years, ["0", "02", "4", "12", "13"], map(str, range(33))))
    )
    assert_column_function(
        spark,
        cells + ["2026-01-01T00", "2026-01", "2026-001-01"],
        lambda cell: dates.parse_date(cell).cast("timestamp_ntz"),
        lambda cell: model.parse_timestamp(cell, "0:0"),
    )


def test_combine_date_and_time_on_dst_start_date(spark):
    assert_column_function(
        spark,
        generate_all_strings("0246:", 6),
        lambda cell: dates.combine_date_and_time(lit(date(2026, 3, 29)), cell),
        lambda cell: model.parse_timestamp("2026-03-29", cell),
    )


def test_date_format_requires_each_component_once(spark):
    with pytest.raises(ValueError, match="y, m and d"):
        dates.parse_date(col("value"), "yyyy-MM-dd")


@pytest.mark.parametrize(
    ("syntax", "remote"), [(BACKSLASH_SYNTAX, False), (LENIENT_SYNTAX, True)]
)
def test_csv_syntax(spark, syntax, remote):
    def parse_with_model(value):
        records, is_malformed = model.parse(value, remote)
        return None if is_malformed else records

    def parse_with_spark(value):
        records = syntax.records(value)
        is_malformed = exists(records, lambda record: syntax.is_broken(record))
        return when(
            ~is_malformed, transform(records, lambda record: syntax.fields(record))
        )

    texts = generate_all_strings('a ,"\\\n\r', 6)
    assert_column_function(spark, texts, parse_with_spark, parse_with_model)
    assert_column_function(
        spark, texts, syntax.is_broken, lambda value: parse_with_model(value) is None
    )


@pytest.mark.parametrize("syntax", [BACKSLASH_SYNTAX, LENIENT_SYNTAX])
def test_long_quoted_field_does_not_overflow_stack(spark, syntax):
    assert_column_function(
        spark,
        ['"' + 'a""\n' * 200_000 + '",b'],
        lambda value: syntax.fields(syntax.first_record(value)),
        lambda value: ['a"\n' * 200_000, "b"],
    )


def test_truncates_lines_at_comment_column(spark):
    def truncate(value):
        field_count = csv_syntax.count_fields_before_comment(
            csv_syntax.first_line(value)
        )
        return rtrim(csv_syntax.truncate_lines(value, field_count), lit("\n"))

    texts = generate_all_strings(["COMMENTAIRE", "a", ",", "\r", "\n", "\u2028"], 5)
    assert_column_function(
        spark,
        texts,
        truncate,
        lambda value: model.truncate_at_comment(value).rstrip("\n"),
    )


# Synthetic corrupt text, built from bytes in each range that UTF-8 treats differently.
BYTES = b"a\x01\x80\x90\xbd\xbf\xc2\xe0\xed\xef\xf0\xf4"
UTF8_EDGE_CASES = generate_all_strings([bytes([byte]) for byte in BYTES], 4)


@pytest.mark.parametrize("invalid", ["replace", "ignore"])
def test_decoding_invalid_bytes_matches_python(spark, invalid):
    assert_column_function(
        spark,
        UTF8_EDGE_CASES,
        lambda content: charsets.decode_utf8(content, invalid),
        lambda content: content.decode("utf-8", invalid),
        "binary",
    )
    assert_column_function(
        spark,
        [bytes(range(256))],
        lambda content: charsets.decode_single_byte(content, "windows-1252", invalid),
        lambda content: content.decode("windows-1252", invalid),
        "binary",
    )


def test_detect_charset_allows_utf8_character_split_at_sample_boundary(spark):
    assert_column_function(
        spark,
        UTF8_EDGE_CASES,
        lambda content: charsets.detect_charset(content, 3),
        lambda content: model.detect_charset(content, 3),
        "binary",
    )
