"""Boundary tests for audits and reports, with handwritten expected rows. All data is synthetic."""

from datetime import date, datetime, timedelta

from ringledger.operators import cell_audits, feeds, ledger_audits, reports, slices
from ringledger.operators.locks import count_lock_retries
from ringledger.schema import (
    CALL_SCHEMA,
    LANDING_SCHEMA,
    LEDGER_SCHEMA,
    RAW_CALL_SCHEMA,
)
from ringledger.sources.tables import SCHEMAS
from tests.support import assert_same_rows, make_df

NOON = datetime(2026, 3, 28, 12)
DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
INSTANT = timedelta.resolution


def test_call_exactly_one_day_later_counts_as_repeat(spark):
    calls = {
        "on the dot": [NOON, NOON + DAY],
        "just late": [NOON, NOON + DAY + INSTANT],
        "same call": [NOON, NOON],
        "chain": [NOON, NOON + DAY, NOON + 2 * DAY, NOON + 4 * DAY],
    }
    rows = [
        {"numero_telephone_clean": phone_number, "datetime_appel": timestamp}
        for phone_number, timestamps in calls.items()
        for timestamp in timestamps
    ]
    assert_same_rows(
        reports.repeat_callers(make_df(spark, CALL_SCHEMA, rows)),
        [("on the dot", 2, 1, NOON, NOON + DAY), ("chain", 4, 2, NOON, NOON + 4 * DAY)],
    )


def test_file_loaded_at_export_time_is_not_late(spark):
    calls = [{"ingest_file": name} for name in ("then", "later", "later", "unlogged")]
    ledger = [(1, "then", NOON), (2, "later", NOON + INSTANT)]
    requests = [(n, "all", None, None, NOON + n * INSTANT) for n in (-1, 0, 1)]
    stale_df = slices.find_stale_exports(
        make_df(spark, SCHEMAS["export_requests"], requests),
        make_df(spark, CALL_SCHEMA, calls),
        make_df(spark, LEDGER_SCHEMA, ledger),
    )
    assert_same_rows(
        stale_df, [(-1, 0, 3, 2, NOON + INSTANT), (0, 1, 2, 1, NOON + INSTANT)]
    )


def test_most_common_phone_format_breaks_ties_lexicographically(spark):
    cells = [
        ("a", "1 2"),
        ("a", " 1 2 "),
        ("b", "+12"),
        ("b", "+12"),
        ("b", "12"),
        ("a", "012"),
    ]
    rows = [
        {"file_name": name, "numero_telephone": cell}
        for name, cell in [*cells, ("a", "²")]
    ]
    assert_same_rows(
        cell_audits.profile_phone_formats(make_df(spark, RAW_CALL_SCHEMA, rows)),
        [("12", 5, 3, "+12", 2), ("012", 1, 1, "012", 1)],
    )


def test_simultaneous_duplicate_files_use_smallest_path_as_original(spark):
    files = [
        ("/b/one.csv", NOON, b"x"),
        ("/a/two.csv", NOON, b"x"),
        ("/0/two.csv", NOON + INSTANT, b"x"),
        ("/0/first.txt", NOON - DAY, b"x"),
        *(
            (f"/a/{n}.csv", NOON, content)
            for n, content in enumerate([b"", b"", None, None])
        ),
    ]
    rows = [
        (path, "local", modified_at, content) for path, modified_at, content in files
    ]
    assert_same_rows(
        ledger_audits.find_resent_files(make_df(spark, LANDING_SCHEMA, rows)),
        [("/b/one.csv", "/a/two.csv", 1)],
    )


def test_valid_time_with_invalid_date_counts_as_cleaning_loss(spark):
    cells = [
        ("2026-02-30", "9:00", " NA"),
        ("2026-2-3", "24:00", "3.5"),
        ("2026-2-3", "0:0", "NA"),
    ]
    rows = [
        {"file_name": "a", "date_appel": day, "heure_appel": time, "indice": number}
        for day, time, number in cells
    ]
    losses_df = cell_audits.count_cleaning_losses(make_df(spark, RAW_CALL_SCHEMA, rows))
    assert losses_df.count() == 9
    assert_same_rows(
        losses_df.filter("missing_count < 3").drop("file_name"),
        [
            ("date_appel", 0, 2, 1, "2026-02-30"),
            ("heure_appel", 0, 1, 2, "24:00"),
            ("indice", 1, 0, 2, "3.5"),
        ],
    )


def test_date_is_missing_unless_file_is_in_feed_folder_or_ledger(spark):
    feed_rows = [(1, "local", "/a", "_a.csv"), (2, "remote", "/b", "_b.csv")]
    paths = [
        "/a/2027-01-02_a.csv",
        "/elsewhere/2027-01-03_a.csv",
        "/b/2027-01-07_b.csv",
    ]
    first, *_, last = days = [date(2027, 1, day) for day in range(1, 7)]
    gaps_df = feeds.find_missing_date_ranges(
        make_df(spark, SCHEMAS["feeds"], feed_rows),
        make_df(spark, LANDING_SCHEMA, [(path, "local", NOON, None) for path in paths]),
        make_df(spark, LEDGER_SCHEMA, [(1, "2027-01-05_a.csv", NOON)]),
        first,
        last,
    )
    first_feed_gaps = [
        (1, first, first, 1),
        (1, days[2], days[3], 2),
        (1, last, last, 1),
    ]
    assert_same_rows(gaps_df, [*first_feed_gaps, (2, first, last, 6)])


def test_lock_interval_includes_start_and_excludes_end(spark):
    intervals = [
        ("ends at a try", NOON, NOON + 20 * MINUTE),
        ("ends after it", NOON, NOON + 20 * MINUTE + INSTANT),
        ("starts late", NOON + INSTANT, None),
        ("gap between tries", NOON - DAY, NOON + 5 * MINUTE),
        ("gap between tries", NOON + 15 * MINUTE, None),
        ("reversed", NOON + DAY, NOON - DAY),
    ]
    locks_df = make_df(
        spark,
        SCHEMAS["file_locks"],
        [(n, *interval) for n, interval in enumerate(intervals)],
    )
    assert_same_rows(
        count_lock_retries(locks_df, NOON, 20 * MINUTE),
        [
            ("ends at a try", 1, False),
            ("ends after it", 2, False),
            ("starts late", 0, False),
            ("gap between tries", None, True),
        ],
    )
