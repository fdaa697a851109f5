"""Tests for renames, exports and the ledger on a Hadoop-only file system (ViewFs)."""

import uuid
from datetime import datetime

import pytest

from ringledger.sinks.csv_exports import write_export
from ringledger.sinks.warehouse import Warehouse
from ringledger.storage import Location
from tests.support import assert_same_rows, read_exported_agents, make_df


@pytest.fixture
def store(spark, tmp_path) -> str:
    """Return a ViewFs URI for tmp_path. Hadoop caches mount tables, so each gets a unique name."""
    mount_table = f"t{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./store"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/store"


def test_folder_rename_does_not_overwrite_existing_target(spark, store):
    first, second, target = (
        Location(spark, f"{store}/{name}") for name in ("a", "b", "new/c")
    )
    for name in ("a/one", "b/two"):
        Location(spark, f"{store}/{name}").create()

    assert (first.move_to(target), second.move_to(target)) == (True, False)
    assert (first.exists(), second.names(), target.names()) == (False, ["two"], ["one"])


def test_export_overwrites_previous_export(spark, store, tmp_path):
    for agent in "AB":
        path = write_export(
            make_df(spark, "agent string", [(agent,)]), f"{store}/day.csv"
        )
    assert path == f"{store}/day.csv"
    assert read_exported_agents(tmp_path / "day.csv", ("agent",)) == ["B"]


def test_only_first_load_of_file_name_is_committed(spark, store):
    warehouse = Warehouse(spark, f"{store}/calls")
    for load_id in ("first", "second"):
        calls_df = make_df(
            spark, "ingest_file string, agent string", [("a.csv", load_id)]
        )
        warehouse.append_calls(calls_df, load_id)
        warehouse.enter(
            calls_df.toDF("file_name", "agent"), datetime(2027, 1, 5), load_id
        )
    assert_same_rows(warehouse.committed_calls().select("agent"), [("first",)])
