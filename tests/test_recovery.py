"""Tests for interrupted, concurrent and retried loads."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from threading import Event

import pytest

from ringledger.functions.dates import timestamp_ntz_literal
from ringledger.jobs import ingest
from ringledger.jobs.loading import resume_pending_loads, write_pending_files
from ringledger.schema import (
    CALL_SCHEMA,
    LANDING_SCHEMA,
    LEDGER_SCHEMA,
    RAW_CALL_SCHEMA,
)
from ringledger.sinks.warehouse import Warehouse
from ringledger.sources.dialects import LOCAL
from ringledger.sources.landing import TableZone
from tests.support import (
    assert_same_rows,
    make_df,
    make_unreadable_file,
    collect_tuples,
    write_files,
)

MORNING = datetime(2027, 1, 5, 7)


def make_landing_df(spark, contents):
    rows = [(path, "remote", MORNING, content) for path, content in contents.items()]
    return make_df(spark, LANDING_SCHEMA, rows)


def collect_agents(calls_df):
    return sorted(agent for (agent,) in collect_tuples(calls_df.select("agent")))


@pytest.fixture
def adopted(spark, tmp_path):
    """Return a warehouse with one committed file and orphaned rows from two interrupted loads."""
    calls = [
        {"ingest_file": f"{name}.csv", "agent": f"old {name}"}
        for name in ("done", "half", "gone")
    ]
    make_df(spark, CALL_SCHEMA, calls).write.parquet(f"{tmp_path}/calls")
    make_df(spark, LEDGER_SCHEMA, [(7, "done.csv", MORNING)]).write.parquet(
        f"{tmp_path}/ledger"
    )
    return Warehouse.adopt(
        spark, f"{tmp_path}/root", f"{tmp_path}/calls", f"{tmp_path}/ledger"
    )


@pytest.fixture
def files(spark):
    return make_landing_df(
        spark, {"/done.csv": b"agent\nnew done", "/half.csv": b"agent\nnew half"}
    )


def test_interrupted_load_is_not_visible_until_resumed(spark, adopted, files):
    pending_load = write_pending_files(
        adopted, ingest.plan_csv_attempts_by_path(files), TableZone(files), LOCAL
    )
    reopened = Warehouse(spark, adopted.root)
    assert collect_agents(reopened.committed_calls()) == ["old done"]
    assert reopened.outcomes().isEmpty()

    assert resume_pending_loads(reopened) == [pending_load.load_id]
    assert resume_pending_loads(reopened) == []
    assert_same_rows(reopened.outcomes().select("status"), [("skipped",), ("success",)])
    assert collect_agents(reopened.committed_calls()) == ["new half", "old done"]
    assert collect_agents(reopened.calls()) == ["new half", "old done", "old gone"]


def test_rerun_resume_and_compaction_are_idempotent(spark, adopted, files, tmp_path):
    write_pending_files(
        adopted, ingest.plan_csv_attempts_by_path(files), TableZone(files), LOCAL
    )
    ingest.ingest_pending(adopted, files, TableZone(files), LOCAL)
    resume_pending_loads(adopted)
    assert collect_agents(adopted.committed_calls()) == ["new half", "old done"]

    ledger = collect_tuples(adopted.ledger())
    compacted = Warehouse(spark, adopted.root)
    for _ in range(2):
        compacted.compact()
        assert collect_agents(compacted.stored_calls()) == ["new half", "old done"]
    assert_same_rows(compacted.ledger(), ledger)
    assert len(list(Path(adopted.root, "retired").iterdir())) == 2
    assert spark.read.parquet(f"{tmp_path}/calls").count() == 3


def test_compaction_loses_no_data_on_failure_or_concurrent_reload(
    spark, adopted, files, monkeypatch
):
    other_writer = Warehouse(spark, adopted.root)
    redelivered_df = files.withColumn(
        "modified_at", timestamp_ntz_literal(datetime(2100, 1, 1))
    )

    def compact_with_hook(after_write):
        def write_then_run_hook(calls_df, load_id):
            Warehouse.append_calls(adopted, calls_df, load_id)
            after_write()

        monkeypatch.setattr(adopted, "append_calls", write_then_run_hook)
        adopted.compact()

    with pytest.raises(ZeroDivisionError):
        compact_with_hook(lambda: 1 / 0)
    assert collect_agents(other_writer.committed_calls()) == ["old done"]

    compact_with_hook(
        lambda: ingest.reload_redelivered(
            other_writer, redelivered_df, TableZone(redelivered_df)
        )
    )
    ingest.ingest_pending(other_writer, files, TableZone(files))
    assert collect_agents(other_writer.calls()) == ["new done", "new half"]


def test_concurrent_compactions_preserve_interleaved_load(spark, adopted, files):
    class BlockingWarehouse(Warehouse):
        def __init__(self):
            super().__init__(spark, adopted.root)
            self.has_written = Event()
            self.may_commit = Event()

        def append_calls(self, calls_df, load_id):
            super().append_calls(calls_df, load_id)
            self.has_written.set()
            assert self.may_commit.wait(120)

    first_writer = BlockingWarehouse()
    second_writer = BlockingWarehouse()
    with ThreadPoolExecutor(2) as pool:
        first_future = pool.submit(first_writer.compact)
        assert first_writer.has_written.wait(120)
        ingest.ingest_pending(adopted, files, TableZone(files))
        second_future = pool.submit(second_writer.compact)
        assert second_writer.has_written.wait(120)
        for writer, future in (
            (first_writer, first_future),
            (second_writer, second_future),
        ):
            writer.may_commit.set()
            future.result()
    assert collect_agents(adopted.committed_calls()) == ["new half", "old done"]


def test_concurrent_loads_commit_each_file_name_once(spark, adopted, files):
    other_files_df = make_landing_df(
        spark, {"/b/half.csv": b"agent\nother half", "/b/own.csv": b"agent\nown"}
    )
    first_load, second_load = (
        write_pending_files(
            Warehouse(spark, adopted.root),
            ingest.plan_csv_attempts_by_path(df),
            TableZone(df),
            LOCAL,
        )
        for df in (files, other_files_df)
    )
    first_load.commit()

    outcomes_df = second_load.commit().select("file_name", "status", "row_count")
    assert_same_rows(
        outcomes_df, [("half.csv", "skipped", None), ("own.csv", "success", 1)]
    )
    assert collect_agents(adopted.committed_calls()) == ["new half", "old done", "own"]
    assert adopted.outcomes().filter("status = 'success'").count() == 2


def test_concurrent_writers_get_distinct_ids(spark, warehouse):
    def register_files(writer_id):
        names_df = make_df(spark, "file_name string", [("shared",), (str(writer_id),)])
        return Warehouse(spark, warehouse.root).enter(names_df, MORNING)

    with ThreadPoolExecutor(4) as pool:
        assert sorted(pool.map(register_files, range(4))) == [1, 2, 3, 4]
    assert warehouse.loaded_names().count() == 5
    assert warehouse.ledger().select("import_id").distinct().count() == 5


def test_ledger_insert_is_idempotent(spark, warehouse):
    names_df = make_df(spark, "file_name string", [("a",), ("a",), ("A",), ("a ",)])
    warehouse.enter(names_df, MORNING)
    entries = collect_tuples(warehouse.ledger())
    warehouse.enter(names_df, datetime(2028, 1, 1))

    assert len(entries) == warehouse.loaded_names().count() == 3
    assert_same_rows(warehouse.ledger(), entries)


def test_staged_files_load_atomically_without_comments(spark, adopted):
    rows = [
        {
            "row_id": 1,
            "file_name": "half.csv",
            "agent": " new ",
            "commentaire": "dropped",
        },
        {"row_id": 2, "file_name": "gone.csv", "agent": "sound row of a faulty file"},
        {"row_id": 3, "file_name": "gone.csv", "indice": "inf"},
    ]
    ingest.ingest_staged_calls(adopted, make_df(spark, RAW_CALL_SCHEMA, rows))
    assert_same_rows(
        adopted.calls().select("agent", "commentaire"),
        [("new", None), ("old done", None), ("old gone", None)],
    )


def test_retries_only_locked_files_until_unlocked(spark, warehouse, tmp_path):
    folder = tmp_path / "in"
    write_files(
        folder, {"free.csv": "agent\nA", "faulty.csv": "team\nB", "folder.csv/x": ""}
    )
    locked_path = folder / "locked.csv"
    sleep_calls = []
    make_unreadable_file(locked_path)

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        assert collect_agents(warehouse.committed_calls()) == ["A"]
        if len(sleep_calls) == 4:
            locked_path.unlink()
            write_files(folder, {"locked.csv": "agent\nL", "faulty.csv": "agent\nB"})

    paths_df = make_df(
        spark, "path string", [(str(path),) for path in folder.iterdir()]
    )
    attempts_df = ingest.plan_csv_attempts_by_path(paths_df)
    outcomes_df = ingest.retry_locked_files(warehouse, attempts_df, sleep=fake_sleep)

    assert sleep_calls == [20 * 60] * 4
    assert_same_rows(
        outcomes_df.select("file_name", "status", "tries"),
        [("free.csv", "success", 1), ("locked.csv", "success", 5)]
        + [("faulty.csv", "error", 1), ("folder.csv", "error", 1)],
    )
    assert collect_agents(warehouse.committed_calls()) == ["A", "L"]
