"""Helpers that build inputs and compare results."""

import csv
import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringledger.schema import CALL_COLUMNS


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing keys with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_table_rows(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Read a Parquet table's rows, sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return [
        SimpleNamespace(**row)
        for row in table.sort_by(table.column_names[0]).to_pylist()
    ]


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(query))


def collect_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return list(rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, comparing floats to 12 significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, collect_tuples(rows)))
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:5]}\nmissing: {missing[:5]}"


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def make_unreadable_file(path: Path) -> None:
    """Symlink ``path`` to a write-only Linux sysctl file that even root cannot read."""
    write_only_path = "/proc/sys/vm/drop_caches"
    if not os.path.isfile(write_only_path) or os.access(write_only_path, os.R_OK):
        pytest.skip("this system has no file that nobody may read")
    path.symlink_to(write_only_path)


def read_exported_agents(
    folder: str | Path, header: tuple[str, ...] = CALL_COLUMNS
) -> list[str]:
    """Return an export's sorted ``agent`` values, asserting that every part file has ``header``."""
    part_files = list(Path(folder).rglob("part-*.csv"))
    assert part_files, f"{folder} holds no CSV file"
    agents = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            reader = csv.DictReader(csv_file, strict=True)
            assert tuple(reader.fieldnames) == header
            agents += [row["agent"] for row in reader]
    return sorted(agents)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    """Run ``job`` and return per-task metrics from its event log. ``log_dir`` must not exist."""
    events = collect_spark_events(spark, log_dir, job)
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def collect_spark_events(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    """Run ``job`` and return all events from its Spark event log. ``log_dir`` must not exist."""
    log_dir.mkdir(parents=True)
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))


def _normalize_value(value):
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    return f"{value:.12g}" if isinstance(value, float) else value
