"""Tests that multi-file load plans match a reference model that loads files sequentially."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, isnotnull

from ringledger.jobs.ingest import RETRY_INTERVAL
from ringledger.plans import loads, streams
from ringledger.plans.defaults import FIRST_OPEN_DAY, LAST_OPEN_DAY, RUN_TIME
from ringledger.schema import CALL_COLUMNS
from tests import model
from tests.model import LOCAL, REMOTE, base_name
from tests.support import assert_same_rows, read_table_rows, collect_tuples


@pytest.fixture(scope="module")
def files(data_dir):
    return read_table_rows(data_dir, "landing_files")


@pytest.fixture(scope="module")
def arrivals(files):
    return sorted(files, key=lambda file: file.modified_at)


@pytest.fixture(scope="module")
def stored_calls(data_dir):
    return [
        tuple(vars(call).values()) for call in read_table_rows(data_dir, "call_logs")
    ]


@pytest.fixture
def loader(data_dir, files):
    return model.Loader(files, read_table_rows(data_dir, "imported_files"))


def get_route_requests(data_dir, route):
    rows = read_table_rows(data_dir, "ingest_requests")
    return [(row.request_id, row.target) for row in rows if row.route == route]


def get_daily_paths(data_dir, day, *channels):
    feeds = [
        feed for feed in read_table_rows(data_dir, "feeds") if feed.channel in channels
    ]
    return [(feed.feed_id, f"{feed.folder}/{day}{feed.file_suffix}") for feed in feeds]


def get_paths_in_folder(files, folder):
    return [file.path for file in files if model.parent_folder(file.path) == folder]


def drop_message_column(outcomes_df):
    assert outcomes_df.filter(
        isnotnull("message") != (col("status") == "error")
    ).isEmpty()
    return outcomes_df.drop("message")


def test_ingest_path(spark, data_dir, files, loader):
    expected = []
    for request_id, target in get_route_requests(data_dir, "path"):
        child_paths = get_paths_in_folder(files, target)
        for path in filter(model.is_csv, child_paths) if child_paths else [target]:
            outcome = loader.attempt(path, LOCAL)
            expected.append(
                (request_id, path, base_name(path), outcome.status, outcome.row_count)
            )
    assert_same_rows(drop_message_column(loads.ingest_path(spark, data_dir)), expected)


def test_ingest_monthly_folders(spark, data_dir, files, loader):
    expected = []
    for request_id, target in get_route_requests(data_dir, "monthly"):
        paths = [
            path for path in get_paths_in_folder(files, target) if path.endswith(".csv")
        ]
        paths = [path for path in paths if not base_name(path).startswith(".")]
        for path in paths:
            outcome = loader.attempt(path, LOCAL)
            expected.append((request_id, path, outcome.status, outcome.row_count))
        if not paths:
            expected.append((request_id, target, "empty", None))
    assert_same_rows(loads.ingest_monthly_folders(spark, data_dir), expected)


def test_ingest_remote_paths(spark, data_dir, loader):
    expected = [
        (request_id, base_name(path), *vars(loader.attempt(path, REMOTE)).values())
        for request_id, path in get_route_requests(data_dir, "remote")
    ]
    assert_same_rows(
        drop_message_column(loads.ingest_remote_paths(spark, data_dir)), expected
    )


def test_ingest_uploads(spark, data_dir, arrivals, loader):
    expected = []
    for file in arrivals:
        if file.channel == "upload":
            outcome = loader.attempt(file.path, LOCAL)
            expected.append(
                (file.path, base_name(file.path), outcome.status, outcome.row_count)
            )
    assert_same_rows(
        drop_message_column(loads.ingest_uploads(spark, data_dir)), expected
    )


def test_ingest_local_yesterday(spark, data_dir, loader):
    expected = []
    for feed_id, path in get_daily_paths(data_dir, LAST_OPEN_DAY, "local"):
        file_exists = path in loader.files
        outcome = (
            loader.attempt(path, LOCAL) if file_exists else model.Outcome("not_found")
        )
        expected.append((feed_id, path, outcome.status, outcome.row_count))
    assert_same_rows(loads.ingest_local_yesterday(spark, data_dir), expected)


def test_ingest_remote_yesterday(spark, data_dir, loader):
    expected = [
        (feed_id, base_name(path), *vars(loader.attempt(path, REMOTE)).values())
        for feed_id, path in get_daily_paths(data_dir, LAST_OPEN_DAY, "remote")
    ]
    assert_same_rows(
        drop_message_column(loads.ingest_remote_yesterday(spark, data_dir)), expected
    )


def test_retry_locked_files(spark, data_dir, loader):
    locks = read_table_rows(data_dir, "file_locks")
    last_release = max(lock.locked_until or RUN_TIME for lock in locks)
    feeds = get_daily_paths(data_dir, LAST_OPEN_DAY, "remote")
    pending = {
        feed: path for feed, path in feeds if base_name(path) not in loader.known_names
    }
    expected = [
        (feed, "skipped", 0, None, None) for feed, _ in feeds if feed not in pending
    ]
    for retries in range((last_release - RUN_TIME) // RETRY_INTERVAL + 2):
        now = RUN_TIME + retries * RETRY_INTERVAL
        active_locks = (
            lock
            for lock in locks
            if lock.locked_from <= now < (lock.locked_until or now.max)
        )
        locked_paths = {lock.path for lock in active_locks}
        for feed in [
            feed for feed, path in pending.items() if path not in locked_paths
        ]:
            outcome = loader.attempt(pending.pop(feed), REMOTE)
            expected.append((feed, outcome.status, retries + 1, now, outcome.row_count))
    expected += [(feed, "waiting", None, None, None) for feed in pending]
    assert_same_rows(loads.retry_locked_files(spark, data_dir), expected)


def test_backfill_missed_days(spark, data_dir, loader):
    expected = []
    for offset in range((LAST_OPEN_DAY - FIRST_OPEN_DAY).days + 1):
        day = FIRST_OPEN_DAY + timedelta(offset)
        for feed_id, path in get_daily_paths(data_dir, day, "local", "remote"):
            outcome = loader.attempt(path, if_absent="not_found")
            expected.append((feed_id, day, outcome.status, outcome.row_count))
    assert_same_rows(loads.backfill_missed_days(spark, data_dir), expected)


def test_ingest_with_comments(spark, data_dir, files, loader, caplog):
    loader.sweep(
        (file for file in files if file.channel == "local"), model.WITH_COMMENTS
    )
    assert_same_rows(loads.ingest_with_comments(spark, data_dir), loader.calls())
    assert "over-long rows" in caplog.text


def test_ingest_with_quarantine(spark, data_dir, files, loader):
    loader.sweep(files, model.QUARANTINING)
    expected = [
        (name, row_no, ",".join(record))
        for name, parsed in loader.loaded.items()
        for row_no, record in enumerate(parsed.records, 1)
        if len(record) > len(parsed.header)
    ]
    assert_same_rows(loads.ingest_with_quarantine(spark, data_dir), expected)


def test_ingest_bulk_files(spark, data_dir, loader):
    lines_by_file = {}
    for row in read_table_rows(data_dir, "bulk_lines"):
        lines_by_file.setdefault(row.file_name, []).append(row.line)
    expected = []
    for name in lines_by_file.keys() - loader.known_names:
        parsed = model.read("\n".join(lines_by_file[name]).encode(), LOCAL)
        if parsed.verdict == "sound":
            expected += [(name, *call) for call in parsed.calls]
    assert_same_rows(loads.ingest_bulk_files(spark, data_dir), expected)


def make_archive_loader(data_dir):
    archived_files = model.assemble_archived_files(
        read_table_rows(data_dir, "file_blocks")
    )
    loader = model.Loader(archived_files, read_table_rows(data_dir, "imported_files"))
    for file in archived_files:
        loader.attempt(file.path)
    return loader


def test_ingest_oversized_files(spark, data_dir):
    expected = make_archive_loader(data_dir).calls()
    assert_same_rows(loads.ingest_oversized_files(spark, data_dir), expected)


def test_ingest_detected_charsets(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    loader, actual = make_archive_loader(data_dir), {}
    for name, *call, encoding in collect_tuples(
        loads.ingest_detected_charsets(spark, data_dir)
    ):
        actual.setdefault((name, encoding), Counter())[tuple(call)] += 1

    for (name, encoding), calls in actual.items():
        matching_files = (
            file for file in loader.files.values() if base_name(file.path) == name
        )
        parsed_files = (
            model.read(file.content, model.dialect_for_file(file), encoding)
            for file in matching_files
        )
        assert calls == Counter(
            next(parsed for parsed in parsed_files if parsed.verdict == "sound").calls
        )
    names_with_charset = {
        base_name(file.path) for file in loader.files.values() if file.charset
    }
    names_with_charset &= loader.loaded.keys()
    calls_by_file = {name: calls for (name, _), calls in actual.items()}
    matches = [
        calls_by_file.get(name, {}) == Counter(loader.loaded[name].calls)
        for name in names_with_charset
    ]
    assert sum(matches) >= 0.8 * len(matches) > 0


def test_ingest_concurrent_loads(spark, data_dir, files, loader, stored_calls):
    loader.sweep(files)
    row_counts = Counter(call[0] for call in stored_calls)
    ledger = collect_tuples(loads.ingest_concurrent_loads(spark, data_dir))

    import_ids = {name: import_id for name, import_id, _, _ in ledger}
    assert len(set(import_ids.values())) == len(ledger)
    existing = read_table_rows(data_dir, "imported_files")
    expected = [
        (entry.file_name, entry.import_id, 0, row_counts[entry.file_name])
        for entry in existing
    ]
    expected += [
        (name, import_ids[name], 1, len(parsed.rows))
        for name, parsed in loader.loaded.items()
    ]
    assert_same_rows(ledger, expected)


def test_compact_call_table(spark, data_dir, files, stored_calls):
    expected = []
    for entry in read_table_rows(data_dir, "imported_files"):
        matching_files = [
            file for file in files if base_name(file.path) == entry.file_name
        ]
        latest = max(matching_files, key=lambda file: file.modified_at, default=None)
        is_redelivered = latest and latest.modified_at > entry.imported_at
        parsed = is_redelivered and model.read(
            latest.content, model.dialect_for_file(latest)
        )
        if parsed and parsed.verdict == "sound":
            expected += [(entry.file_name, *call) for call in parsed.calls]
        else:
            expected += [call for call in stored_calls if call[0] == entry.file_name]
    assert_same_rows(loads.compact_call_table(spark, data_dir), expected)


def test_ingest_restart(spark, data_dir, files, loader, stored_calls):
    loader.sweep(files)
    committed = [call for call in stored_calls if call[0] in loader.known_names]
    assert_same_rows(loads.ingest_restart(spark, data_dir), committed + loader.calls())


def test_ingest_then_export_week(spark, data_dir, files, loader, stored_calls):
    loader.sweep(files)
    calls = [
        call for call in stored_calls if call[0] not in loader.loaded
    ] + loader.calls()
    expected = [call for call in calls if call[CALL_COLUMNS.index("semaine")] == 53]
    assert_same_rows(loads.ingest_then_export_week(spark, data_dir), expected)


def test_reload_redelivered_files(spark, data_dir, files, stored_calls):
    row_counts = Counter(call[0] for call in stored_calls)
    expected = []
    for entry in read_table_rows(data_dir, "imported_files"):
        name, previous_count = entry.file_name, row_counts[entry.file_name]
        matching_files = [file for file in files if base_name(file.path) == name]
        latest = max(matching_files, key=lambda file: file.modified_at, default=None)
        if latest and latest.modified_at > entry.imported_at:
            parsed = model.read(latest.content, model.dialect_for_file(latest))
            if parsed.verdict == "sound":
                expected.append(
                    (name, latest.path, "replaced", previous_count, len(parsed.rows))
                )
            else:
                expected.append(
                    (name, latest.path, "error", previous_count, previous_count)
                )
    assert_same_rows(loads.reload_redelivered_files(spark, data_dir), expected)


def test_ledger_insert_if_absent(spark, data_dir):
    existing = {
        row.file_name: row for row in read_table_rows(data_dir, "imported_files")
    }
    new_names = {
        row.file_name for row in read_table_rows(data_dir, "raw_calls")
    } - existing.keys()

    ledger = collect_tuples(loads.ledger_insert_if_absent(spark, data_dir))

    import_ids = {name: import_id for name, import_id, _, _ in ledger}
    assert len(set(import_ids.values()) - {None}) == len(ledger)
    unchanged = [
        (name, row.import_id, row.imported_at, False) for name, row in existing.items()
    ]
    assert_same_rows(
        ledger,
        unchanged + [(name, import_ids[name], RUN_TIME, True) for name in new_names],
    )


def test_stream_ingest_files(spark, data_dir, arrivals, loader):
    expected = []
    for file in arrivals:
        if model.is_csv(file.path):
            outcome = loader.attempt(file.path)
            expected.append(
                (file.path, base_name(file.path), outcome.status, outcome.row_count)
            )
    assert_same_rows(streams.stream_ingest_files(spark, data_dir), expected)


def test_stream_ingest_restart(spark, data_dir, arrivals, loader):
    loader.sweep(arrivals)
    assert_same_rows(streams.stream_ingest_restart(spark, data_dir), loader.calls())
