"""Tests for streaming job behavior across restarts."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ringledger.schema import RAW_CALL_SCHEMA
from ringledger.storage import Location
from ringledger.streaming.calls import CallCleaningJob, DailyExportJob
from ringledger.streaming.files import FileIngest, watch_folder
from tests.support import (
    assert_same_rows,
    read_exported_agents,
    make_df,
    make_unreadable_file,
    write_files,
)

ARRIVAL_TIME = datetime(2027, 1, 5)


def simulate_crash_before_commit(state_dir: Path, batch_id: int) -> None:
    """Delete the batch's checkpoint commit files to simulate a crash just before the commit."""
    for commit_file in (state_dir / "progress" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def deliver(spark, input_dir: Path, *rows: dict):
    raw_rows = [
        {"file_name": "a.csv", "received_at": ARRIVAL_TIME, **row} for row in rows
    ]
    make_df(spark, RAW_CALL_SCHEMA, raw_rows).write.parquet(
        str(input_dir), mode="append"
    )
    return spark.readStream.schema(RAW_CALL_SCHEMA).parquet(str(input_dir))


def test_file_stream_loads_each_file_name_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing zone"
    state_dir = tmp_path / "state"

    def run_job():
        job = FileIngest(warehouse, str(state_dir))
        job.catch_up(watch_folder(spark, str(landing_dir)))
        return job.outcomes().select("file_name", "status")

    write_files(landing_dir, {"x/a 1%.csv": "agent\nA\n", "x/b.csv": "team\nT\n"})
    write_files(landing_dir, {"x/c.part": "agent\nC"})
    run_job()
    simulate_crash_before_commit(state_dir, 0)
    write_files(landing_dir, {"y/a 1%.csv": "agent\nagain\n", "y/b.csv": "agent\nB\n"})
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(landing_dir / "y/b.csv", (old_mtime, old_mtime))

    first_outcomes = [("a 1%.csv", "success"), ("b.csv", "error")]
    assert_same_rows(
        run_job(), [*first_outcomes, ("a 1%.csv", "skipped"), ("b.csv", "success")]
    )
    assert_same_rows(warehouse.committed_calls().select("agent"), [("A",), ("B",)])


def test_file_stream_retries_corrected_and_unlocked_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    job = FileIngest(warehouse, str(tmp_path / "state"))
    write_files(landing_dir, {"mended.csv": "team\nT\n"})
    locked_path = landing_dir / "locked.csv"
    make_unreadable_file(locked_path)
    original_mtime_ns = locked_path.stat().st_mtime_ns
    job.catch_up(watch_folder(spark, str(landing_dir)))
    assert_same_rows(
        job.outcomes().select("verdict"), [("unknown_column",), ("locked",)]
    )

    locked_path.unlink()
    write_files(landing_dir, {"mended.csv": "agent\nM\n", "locked.csv": "agent\nL\n"})
    os.utime(locked_path, ns=(original_mtime_ns, original_mtime_ns))
    for _ in range(2):
        job.catch_up(watch_folder(spark, str(landing_dir)))

    expected = [
        ("mended.csv", "error"),
        ("mended.csv", "success"),
        ("locked.csv", "success"),
    ]
    assert_same_rows(job.outcomes().select("file_name", "status"), expected)
    assert warehouse.version() == 2, "a look that finds nothing new must not load"


def test_crash_before_recording_outcomes_does_not_duplicate_rows(
    spark, warehouse, tmp_path
):
    class FailingIngestJob(FileIngest):
        def _once(self, table, batch_id, write):
            raise RuntimeError("stopped for the test")

    landing_dir = write_files(tmp_path / "in", {"a.csv": "agent\nA\nA\n"})
    state_dir = f"{tmp_path}/state"
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        FailingIngestJob(warehouse, state_dir).catch_up(
            watch_folder(spark, landing_dir)
        )
    assert (warehouse.stored_calls().count(), warehouse.committed_calls().count()) == (
        2,
        0,
    )

    job = FileIngest(warehouse, state_dir)
    job.catch_up(watch_folder(spark, landing_dir))
    assert_same_rows(job.outcomes().select("status", "row_count"), [("success", 2)])
    assert_same_rows(warehouse.committed_calls().select("agent"), [("A",), ("A",)])


def test_each_raw_row_is_cleaned_or_quarantined_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = tmp_path / "state"
    invalid_row = {"row_id": 2, "indice": " 1.5", "commentaire": "NA"}
    CallCleaningJob(spark, str(state_dir)).catch_up(
        deliver(spark, input_dir, {"row_id": 1}, invalid_row)
    )
    simulate_crash_before_commit(state_dir, 0)
    job = CallCleaningJob(spark, str(state_dir))
    job.catch_up(deliver(spark, input_dir, {"row_id": 3, "indice": "1e1"}))

    assert_same_rows(job.calls().select("row_id", "indice"), [(1, None), (3, 10)])
    assert_same_rows(
        job.quarantine(), spark.read.parquet(str(input_dir)).filter("row_id = 2")
    )


def test_late_arriving_call_is_added_to_its_daily_export(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = tmp_path / "state"
    first_batch = [
        {"date_appel": "2026-01-01", "agent": "A"},
        {"date_appel": "2027-01-04", "agent": "B"},
    ]
    DailyExportJob(spark, str(state_dir)).catch_up(
        deliver(spark, input_dir, *first_batch)
    )
    simulate_crash_before_commit(state_dir, 0)
    job = DailyExportJob(spark, str(state_dir))
    job.catch_up(deliver(spark, input_dir, {"date_appel": "2026-1-1", "agent": "late"}))

    assert read_exported_agents(state_dir / "exports/export_2026-01-01.csv") == [
        "A",
        "late",
    ]
    assert read_exported_agents(state_dir / "exports/export_2027-01-04.csv") == ["B"]
    assert_same_rows(job.summary().select("row_count"), [(2,), (1,)])


def test_small_file_compaction_recovers_from_crash_between_renames(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    state_dir = tmp_path / "state"
    original_move_to = Location.move_to
    export_path = state_dir / "exports/export_2026-01-01.csv"
    agents = ["A", 'B,"\r\nb', "C"]

    def run_job(*new_agents):
        rows = [{"date_appel": "2026-01-01", "agent": agent} for agent in new_agents]
        DailyExportJob(spark, str(state_dir), spare_files=1).catch_up(
            deliver(spark, input_dir, *rows)
        )

    def failing_move_to(source, target):
        if target.absolute() == str(export_path) and not export_path.exists():
            raise OSError("stopped for the test")
        return original_move_to(source, target)

    for agent in agents[:2]:
        run_job(agent)
    assert len(list(export_path.glob("part-*"))) == 2
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(Location, "move_to", failing_move_to)
        run_job(agents[2])
    assert not export_path.exists()

    run_job()
    assert (
        read_exported_agents(export_path),
        len(list(export_path.glob("part-*"))),
    ) == (agents, 1)
