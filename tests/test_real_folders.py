"""Tests for loading files from disk, using synthetic valid and malformed data."""

import os
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from ringledger.jobs import ingest
from ringledger.operators.validation import validate_rows, compute_file_verdicts
from ringledger.schema import RAW_COLUMNS
from ringledger.sinks.warehouse import Warehouse
from ringledger.sources import dialects, folders
from ringledger.sources.archive import ArchiveZone
from ringledger.sources.folders import FolderZone, list_tree, read_landing_folder
from ringledger.sources.tables import SCHEMAS
from ringledger.storage import materialize
from ringledger.streaming.files import FileIngest, watch_folder
from tests import model, odd_tables
from tests.support import assert_same_rows, make_df, collect_tuples, write_files


def get_statuses_by_file(outcomes_df):
    return dict(collect_tuples(outcomes_df.select("file_name", "status")))


def get_committed_agents(warehouse):
    return sorted(
        collect_tuples(warehouse.committed_calls().select("ingest_file", "agent"))
    )


def test_rerun_skips_loaded_files_and_loads_corrected_file(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "in [1]",
        {
            "_a b%20.csv": "Agent,Indice\nNoël,1\nNoël,1\n".encode("cp1252"),
            "B.CSV": "\ufeffindice,AGENT\r\n2,Zoé\r\n",
            "faulty.csv": "agent,indice\nA,1\nB,1.5\n",
            "notes.txt": "agent\nN\n",
            "deeper.csv/c.csv": "agent\nC\n",
        },
    )
    expected = [("B.CSV", "Zoé"), ("_a b%20.csv", "Noël"), ("_a b%20.csv", "Noël")]

    first_run = get_statuses_by_file(ingest.ingest_paths(warehouse, folder))
    assert first_run == {
        "_a b%20.csv": "success",
        "B.CSV": "success",
        "faulty.csv": "error",
    }
    assert get_committed_agents(warehouse) == expected
    assert warehouse.spark.read.parquet(f"{warehouse.root}/calls").count() == len(
        expected
    )

    write_files(
        tmp_path / "in [1]", {"faulty.csv": "agent\nA\n", "B.CSV": "agent\nchanged\n"}
    )
    second_run = get_statuses_by_file(
        ingest.ingest_paths(warehouse, f"file://{folder}/")
    )
    assert second_run == {
        "_a b%20.csv": "skipped",
        "B.CSV": "skipped",
        "faulty.csv": "success",
    }
    assert get_committed_agents(warehouse) == [*expected, ("faulty.csv", "A")]
    assert warehouse.outcomes().count() == 6


def test_redelivered_file_replaces_its_rows_once(spark, warehouse, tmp_path):
    folder = tmp_path / "in"
    write_files(
        folder, {name: "agent\nold\n" for name in ("a.csv", "b.csv", "c.csv", "d.csv")}
    )
    ingest.ingest_uploads(warehouse, str(folder))

    changes = {"a.csv": "agent\nnew\n", "b.csv": "agent\n", "c.csv": 'agent\n"open\n'}
    write_files(folder, changes)
    future_mtime = (datetime.now(UTC) + timedelta(minutes=1)).timestamp()
    for name in changes:
        os.utime(folder / name, (future_mtime, future_mtime))

    def reload_files():
        return get_statuses_by_file(
            ingest.reload_redelivered(warehouse, list_tree(spark, str(folder)))
        )

    assert reload_files() == {
        "a.csv": "replaced",
        "b.csv": "replaced",
        "c.csv": "error",
    }
    assert reload_files() == {"c.csv": "error"}
    assert get_committed_agents(warehouse) == [
        ("a.csv", "new"),
        ("c.csv", "old"),
        ("d.csv", "old"),
    ]
    assert warehouse.ledger().count() == 4
    status_counts_df = warehouse.outcomes().groupBy("status").count()
    assert_same_rows(status_counts_df, [("success", 4), ("replaced", 2), ("error", 2)])


def test_invalid_target_yields_one_error_without_blocking_others(
    spark, warehouse, tmp_path
):
    folder = write_files(tmp_path / "in", {"fine.csv": "agent\nA\n"})
    targets = [
        f"{folder}/{'x' * 300}",
        "nowhere://host/a.csv",
        f"{folder}/nul\0",
        folder,
    ]
    requests_df = make_df(spark, "request_id bigint, target string", enumerate(targets))

    outcomes_df = ingest.ingest_paths(warehouse, requests_df).select(
        "request_id", "status"
    )

    assert_same_rows(outcomes_df, enumerate(["error", "error", "error", "success"]))


def test_folder_listing_failure_is_reported_as_unreadable(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_permission_error(folder):
        raise PermissionError(folder)

    with monkeypatch.context() as patched:
        patched.setattr(os, "scandir", raise_permission_error)
        [error_row] = folders._list_folder({"folder": str(tmp_path)})

    class UnreadableFolderZone(FolderZone):
        def list_folders(self, folders_df):
            return folders_df.withColumns(
                {name: lit(value) for name, value in error_row.items()}
            )

    outcomes_df = ingest.ingest_month_folders(
        warehouse, str(tmp_path), UnreadableFolderZone()
    )
    assert_same_rows(
        outcomes_df.select("path", "verdict"), [(str(tmp_path), "unreadable")]
    )


def test_loads_and_audits_discover_same_files(spark, warehouse, tmp_path):
    valid_names = ["_a.csv", ".a.csv", "_in/.deep/er/c.csv", "a:b.csv"]
    folder = write_files(
        tmp_path / "in", dict.fromkeys(valid_names, "agent\nA\n") | {"e.csv": ""}
    )
    os.symlink(folder, f"{folder}/loop")
    expected = [(f"{folder}/{name}", "sound") for name in valid_names]
    expected.append((f"{folder}/e.csv", "no_header"))
    stream_job = FileIngest(
        Warehouse(spark, f"{tmp_path}/watched"), f"{tmp_path}/state"
    )
    stream_job.catch_up(watch_folder(spark, folder))

    validated_df = ingest.validate_tree(spark, folder)
    uploaded_df = ingest.ingest_uploads(warehouse, folder)
    for actual_df in (stream_job.outcomes(), validated_df, uploaded_df):
        assert_same_rows(actual_df.select("path", "verdict"), expected)
    assert read_landing_folder(spark, folder).filter(
        isnotnull("content")
    ).count() == len(expected)


def test_unreadable_file_does_not_block_others(spark, tmp_path):
    write_files(tmp_path, {"fine.csv": "agent\nA\n", "withdrawn.csv": "agent\nW\n"})
    paths = [f"{tmp_path}/{name}.csv" for name in ("fine", "withdrawn", "absent")]

    fetched = FolderZone().fetch(
        make_df(spark, "path string", zip(paths)), str(tmp_path)
    )
    (tmp_path / "withdrawn.csv").unlink()
    verdicts_df = compute_file_verdicts(
        validate_rows(fetched.rows(dialects.REMOTE, str(tmp_path)))
    )

    assert_same_rows(
        verdicts_df.select("path", "verdict"), zip(paths, ["sound", "unreadable"])
    )


@pytest.mark.parametrize("size", [4, 6])
def test_byte_ranges_cover_each_byte_once_and_include_lookahead(spark, tmp_path, size):
    contents = {
        f"{tmp_path}/in/{length}": bytes(range(length)) for length in (7, 12, 64, 200)
    }
    write_files(tmp_path, contents)
    paths_df = make_df(spark, "path string", zip([*contents, f"{tmp_path}/absent"]))
    chunks = [
        (path, offset, data[offset : offset + 5])
        for path, data in contents.items()
        for offset in data[::5]
    ]
    blocks = [
        (i, path, "local", None, offset, data)
        for i, (path, offset, data) in enumerate(chunks)
    ]
    zones = [
        FolderZone(size),
        ArchiveZone(make_df(spark, SCHEMAS["file_blocks"], blocks), size),
    ]

    expected = [
        (
            path,
            offset // size,
            offset,
            data[offset : offset + size],
            data[offset + size : offset + size + 3],
        )
        for path, data in contents.items()
        for offset in range(0, len(data), size)
    ]
    for index, zone in enumerate(zones):
        ranges_df = zone.fetch(paths_df, f"{tmp_path}/work{index}").ranges
        assert_same_rows(
            ranges_df.select("path", "position", "offset", "content", "ahead"), expected
        )


@pytest.mark.parametrize(
    ("dialect", "form"),
    [(dialects.LOCAL, model.LOCAL), (dialects.REMOTE, model.REMOTE)],
)
def test_utf16_parses_correctly_for_any_line_ending_and_split_size(
    spark, tmp_path, dialect, form
):
    rows = ["\ufeffagent,campagne", "Zoé,🙂🙂", '"a\rb\r\nc",\u0a0d\u0d0a', "", "x,y"]
    contents = [
        eol.join(rows + rows[1:] * 20).encode("utf-16le")
        for eol in ("\r", "\r\n", "\n")
    ]
    contents += [
        contents[0] + suffix
        for suffix in (b"\x00", b"\x00\xd8", b"\x00\xdcA\x00\x00\xd8A")
    ]
    files = {
        f"{tmp_path}/in/{index}": content for index, content in enumerate(contents)
    }
    write_files(tmp_path, files)
    expected = [
        (path, row["agent"], row["campagne"])
        for path, content in files.items()
        for row in model.read(content, form, "utf-16le").rows
    ]

    for split_bytes in (10, 10_000):
        work_dir = f"{tmp_path}/work{split_bytes}"
        fetched = FolderZone(split_bytes).fetch(
            make_df(spark, "path string", zip(files)), work_dir
        )
        actual_df = fetched.rows(
            dialect.with_charsets(dialects.StatedCharset("utf-16le")), work_dir
        )
        actual_df = actual_df.dropna(subset="row_no")
        assert_same_rows(actual_df.select("path", "agent", "campagne"), expected)
    record_batches_df = spark.read.parquet(f"{tmp_path}/work10/large-0/records")
    assert record_batches_df.agg(F.max(F.size("records"))).first()[0] <= 2


@pytest.mark.parametrize(
    ("dialect", "form"),
    [
        (dialects.BY_CHANNEL, None),
        (dialects.LOCAL_WITH_COMMENTS, model.WITH_COMMENTS),
        (dialects.QUARANTINING, model.QUARANTINING),
    ],
)
def test_split_read_matches_whole_file_read(spark, tmp_path, dialect, form):
    rng = Random(2)
    contents = odd_tables.CONTENTS[1:] + [
        odd_tables.random_file(rng, 20) for _ in range(20)
    ]
    contents += [b"agent\n\xef\xbb\xbfA\\\n", b'agent\r\n"A\r\n\r\nB"\r\n\r\nC\rD\n']
    contents += [
        b"agent\rABCDEF\\\r",
        b"agent\nA\x80\x80\x80\x80\x80\xf0\x9f\x98\x80" * 3,
    ]
    files = {
        (f"{tmp_path}/in/{channel}{index}.csv", channel): content
        for index, content in enumerate(contents)
        for channel in ("local", "remote")
    }
    write_files(tmp_path, {path: content for (path, _), content in files.items()})
    parsed_files = {
        path: model.read(
            content, form or (model.REMOTE if channel == "remote" else model.LOCAL)
        )
        for (path, channel), content in files.items()
    }

    work_dir = str(tmp_path / "work")
    paths_df = make_df(spark, "path string, channel string", files)
    fetched = FolderZone(split_bytes=8).fetch(paths_df, work_dir)
    rows_df = materialize(fetched.rows(dialect, work_dir))

    verdicts_df = compute_file_verdicts(validate_rows(rows_df)).select(
        "path", "verdict"
    )
    assert dict(collect_tuples(verdicts_df)) == {
        path: parsed.verdict for path, parsed in parsed_files.items()
    }

    actual = collect_tuples(
        rows_df.filter(isnotnull("row_no")).select("path", "row_no", *RAW_COLUMNS)
    )
    expected = [
        (path, row_no, *row.values())
        for path, parsed in parsed_files.items()
        for row_no, row in enumerate(parsed.rows, 1)
    ]
    actual = [row for row in actual if parsed_files[row[0]].is_intact]
    if dialect != dialects.QUARANTINING:
        actual, expected = (
            [(path, *fields) for path, _, *fields in rows]
            for rows in (actual, expected)
        )
    assert_same_rows(actual, expected)
