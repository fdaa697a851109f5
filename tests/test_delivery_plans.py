"""Test the plans that inspect delivered files against the brute-force reference model."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest

from ringledger.plans import deliveries
from ringledger.schema import EXPECTED_COLUMNS, RAW_COLUMNS
from tests import model
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def files(data_dir):
    return read_table_rows(data_dir, "landing_files")


@pytest.fixture(scope="module")
def csv_files(files):
    return [file for file in files if model.is_csv(file.path)]


def build_expected_file_rows(files, compute_expected, width):
    return [
        (
            file.path,
            *(
                [None] * width
                if file.content is None
                else compute_expected(file.content)
            ),
        )
        for file in files
    ]


def test_detect_file_charsets(spark, data_dir, files):
    def compute_expected(content):
        charsets = (
            model.detect_charset(content, sample_size)
            for sample_size in (None, 20_000, 10_000)
        )
        return *charsets, content.startswith(b"\xef\xbb\xbf")

    result_df = deliveries.detect_file_charsets(spark, data_dir)
    assert_same_rows(result_df, build_expected_file_rows(files, compute_expected, 4))


@pytest.mark.parametrize("declared", ["us-ascii", "windows-1252", "ibm850", "utf-16le"])
def test_decode_with_fallback(spark, data_dir, files, declared):
    def compute_expected(content):
        charset = next(
            candidate
            for candidate in (declared, "utf-8", "iso-8859-1")
            if model.can_decode(content, candidate)
        )
        return charset, model.decode(content, charset)

    result_df = deliveries.decode_with_fallback(spark, data_dir, declared)
    assert_same_rows(result_df, build_expected_file_rows(files, compute_expected, 2))


def test_decode_error_policies(spark, data_dir, files):
    def compute_expected(content):
        replaced = content.decode(errors="replace")
        ignored = content.decode(errors="ignore")
        return (
            model.can_decode(content, "utf-8"),
            len(replaced) - len(ignored),
            replaced,
            ignored,
        )

    result_df = deliveries.decode_error_policies(spark, data_dir)
    assert_same_rows(result_df, build_expected_file_rows(files, compute_expected, 4))


def test_sanitize_headers(spark, data_dir, csv_files):
    expected = []
    for file in csv_files:
        header = model.read(file.content, model.LOCAL).header or []
        for position, cell in enumerate(header):
            duplicate_count = header[:position].count(cell)
            label = f"{cell}.{duplicate_count}" if duplicate_count else cell
            name = model.column_name(label if cell else f"Unnamed: {position}")
            is_comment = cell.strip().upper() == "COMMENTAIRE"
            expected.append(
                (file.path, position, cell, name, is_comment, name in RAW_COLUMNS)
            )
    assert_same_rows(deliveries.sanitize_headers(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("plan", "form", "columns"),
    [
        (deliveries.scan_local_files, model.LOCAL, EXPECTED_COLUMNS),
        (deliveries.scan_remote_files, model.REMOTE, RAW_COLUMNS),
    ],
)
def test_scan_files(spark, data_dir, csv_files, plan, form, columns):
    expected = [
        (file.path, row_no, *(row[name] for name in columns))
        for file in csv_files
        if model.dialect_for_file(file) == form
        for row_no, row in enumerate(model.read(file.content, form).rows, 1)
    ]
    assert_same_rows(plan(spark, data_dir), expected)


def test_count_malformed_records(spark, data_dir, csv_files):
    expected = []
    for file in csv_files:
        parsed = model.read(file.content, model.LOCAL)
        if parsed.is_intact:
            width, rows = len(parsed.header), parsed.records
            short_count = sum(len(row) < width for row in rows)
            long_count = sum(len(row) > width for row in rows)
            multiline_count = sum(
                bool({"\r", "\n"} & set("".join(row))) for row in rows
            )
            expected.append(
                (
                    file.path,
                    width,
                    len(rows),
                    short_count,
                    long_count,
                    len(rows) - long_count,
                    multiline_count,
                )
            )
    assert_same_rows(deliveries.count_malformed_records(spark, data_dir), expected)


def test_validate_files(spark, data_dir, csv_files):
    expected = []
    for file in csv_files:
        parsed = model.read(file.content, model.dialect_for_file(file))
        missing_columns = set(EXPECTED_COLUMNS) - set(
            map(model.column_name, parsed.header or [])
        )
        missing_summary = (
            ",".join(sorted(missing_columns)) if parsed.is_intact else None
        )
        row_count = len(parsed.rows) if parsed.verdict == "sound" else None
        expected.append((file.path, parsed.verdict, missing_summary, row_count))
    assert_same_rows(deliveries.validate_files(spark, data_dir), expected)


def test_compare_readers(spark, data_dir, csv_files):
    def count_calls(file, dialect):
        parsed = model.read(file.content, dialect)
        return (
            Counter(call[:-1] for call in parsed.calls)
            if parsed.verdict == "sound"
            else None
        )

    expected = []
    for file in csv_files:
        local, remote = count_calls(file, model.LOCAL), count_calls(file, model.REMOTE)
        common = None if None in (local, remote) else local & remote
        counts = [
            None if rows is None else rows.total() for rows in (local, remote, common)
        ]
        expected.append((file.path, *counts, common is not None and local == remote))
    assert_same_rows(deliveries.compare_readers(spark, data_dir), expected)


def test_header_drift(spark, data_dir, files):
    headers = {
        file.path: model.read(file.content, model.LOCAL).header for file in files
    }
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(3 * 365)]
    expected = []
    for feed in read_table_rows(data_dir, "feeds"):
        daily_columns = [
            (day, list(map(model.column_name, header)))
            for day in days
            if (header := headers.get(f"{feed.folder}/{day}{feed.file_suffix}"))
        ]
        for (previous_day, old), (day, new) in pairwise(daily_columns):
            if old != new:
                added = sorted(set(new) - set(old))
                removed = sorted(set(old) - set(new))
                changes = ",".join(added), ",".join(removed)
                expected.append((feed.feed_id, day, previous_day, *changes))
    assert_same_rows(deliveries.header_drift(spark, data_dir), expected)
