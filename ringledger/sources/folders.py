"""Filesystem-backed landing zone whose folders are listed and read on the executors.

Spark's ``binaryFile`` source reads every file before a join can filter it out, skips empty files
and names that start with a dot or an underscore, fails the scan on one locked file and cannot split
large files. Paths are therefore distributed as rows and opened with Arrow inside tasks, which
supports mounted paths and any URI that Arrow can resolve.
"""

import os
import re
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringledger.functions.charsets import MAX_CONTINUATION_BYTES
from ringledger.shipping import ship_package
from ringledger.sources.landing import RANGE_BYTES, FetchResult
from ringledger.storage import materialize, new_work_folder

_MEGABYTE = 1024 * 1024

# Target number of bytes per task.
_TASK_BYTES = 64 * _MEGABYTE
# Number of byte ranges read each time a large file is opened.
_RANGES_PER_READ = 16

# Flush a record batch to Spark when either threshold is reached.
_BATCH_BYTES = 32 * _MEGABYTE
_BATCH_ROWS = 50_000

_ENTRY_SCHEMA = (
    "path string, modified_at timestamp_ntz, is_folder boolean, is_unlistable boolean"
)
_CONTENT_SCHEMA = "content binary, is_locked boolean"
# Arrow raises ValueError for a malformed path or URI.
_READ_ERRORS = (OSError, ValueError)


class FolderZone:
    """Landing zone that reads files up to ``split_bytes`` whole and splits larger ones across tasks.

    Both read modes produce the same rows. A file's channel comes from the request's ``channel``
    column if present and defaults to ``local``. Modification times are in UTC, matching the ledger.
    """

    def __init__(self, split_bytes: int = _TASK_BYTES):
        self._split_bytes = split_bytes
        self._range_bytes = min(max(split_bytes - split_bytes % 2, 4), RANGE_BYTES)

    def list_folders(self, folders: DataFrame) -> DataFrame:
        entries = _entries(folders.select("folder").distinct())
        return entries.where("NOT is_folder").drop("is_folder")

    def list_trees(self, folders: DataFrame, work_folder: str) -> DataFrame:
        """Recursively list files and unlistable folders under each ``folder``, keeping other columns.

        Traversal is breadth-first, with each level's folders distributed across the cluster.
        """
        levels = []
        while not levels or not folders.isEmpty():
            levels.append(_entries(folders, f"{work_folder}/level-{len(levels)}"))
            subfolders = levels[-1].where("is_folder").withColumn("folder", col("path"))
            folders = subfolders.select(*folders.columns)
        entries = reduce(DataFrame.union, levels).where(
            "path IS NOT NULL AND NOT is_folder"
        )
        return entries.drop("folder", "is_folder")

    def locate(self, paths: DataFrame) -> DataFrame:
        existing = _flat_map_rows(
            paths.select("path").distinct(), _stat_file, "size bigint"
        )
        return materialize(existing.select("path"))

    def fetch(self, paths: DataFrame, work_folder: str) -> FetchResult:
        channel = col("channel") if "channel" in paths.columns else lit("local")
        requested = paths.groupBy("path").agg(F.max(channel).alias("channel"))
        existing = materialize(
            _flat_map_rows(requested, _stat_file, "size bigint"), f"{work_folder}/found"
        )

        size = col("size")
        is_large = size > self._split_bytes
        total_bytes, num_large_files = existing.agg(
            F.sum(size), count_if(is_large)
        ).first()
        num_tasks = (total_bytes or 0) // _TASK_BYTES
        files = _flat_map_rows(
            existing.where(~is_large).drop("size"),
            _read_file,
            _CONTENT_SCHEMA,
            num_tasks,
        )
        if not num_large_files:
            return FetchResult(files, balanced=True)

        stride = self._range_bytes * _RANGES_PER_READ
        start_offsets = explode(sequence(lit(0), size - 1, lit(stride))).alias("start")
        ranges = _flat_map_rows(
            existing.where(is_large).select("*", start_offsets),
            partial(_read_ranges, length=self._range_bytes),
            f"position bigint, offset bigint, ahead binary, {_CONTENT_SCHEMA}",
            num_tasks,
        )
        ranges = materialize(ranges.drop("size", "start"), f"{work_folder}/ranges")
        return FetchResult(files, ranges, balanced=True)


def list_tree(spark: SparkSession, folder: str, channel: str = "local") -> DataFrame:
    """Recursively list a folder as ``channel``, ``path``, ``modified_at`` and ``is_unlistable``."""
    root_columns = {"folder": lit(folder.rstrip("/")), "channel": lit(channel)}
    roots = spark.range(1).withColumns(root_columns).drop("id")
    return FolderZone().list_trees(roots, new_work_folder(spark, "listing"))


def read_landing_folder(
    spark: SparkSession, folder: str, channel: str = "local"
) -> DataFrame:
    """Read a folder tree as one row per file, for audits that need each file's full content."""
    files = list_tree(spark, folder, channel).select("path", "channel", "modified_at")
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _flat_map_rows(files, _read_file, _CONTENT_SCHEMA, num_tasks).drop(
        "is_locked"
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a path or URI and the path within it, without URI decoding."""
    remote_match = re.fullmatch(r"(?s)((?!file:)[a-z][a-z0-9+]*://[^/]*)(.*)", path)
    if not remote_match:
        return fs.LocalFileSystem(), re.sub(r"\Afile:(//)?", "", path)
    file_system, root = _connect_file_system(remote_match[1])
    return file_system, root.rstrip("/") + remote_match[2]


def _entries(folders: DataFrame, table: str | None = None) -> DataFrame:
    """List folder entries and materialize them so that every step of a job sees the same snapshot."""
    return materialize(_flat_map_rows(folders, _list_folder, _ENTRY_SCHEMA), table)


def _flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterator[dict]],
    added_schema: str,
    num_tasks: int = 0,
) -> DataFrame:
    """Apply ``func`` to each row and emit one row per yielded dict, merged with the input columns."""
    ship_package(df.sparkSession)
    schema = StructType([*df.schema, *StructType.fromDDL(added_schema)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(row):
                rows.append(row | result)
                buffered_bytes += len(result.get("content") or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # The rows are small but I/O-heavy to process, so Spark must not coalesce them into a few tasks.
    num_tasks = max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(num_tasks, *df.columns).mapInArrow(map_batches, schema)


def _list_folder(place: dict) -> Iterator[dict]:
    defaults = {"is_folder": False, "is_unlistable": False}
    is_folder = has_files = False
    try:
        file_system, fs_path = resolve_file_system(place["folder"])
        is_folder = file_system.get_file_info(fs_path).type == fs.FileType.Directory
        for entry in _list_children(file_system, fs_path) if is_folder else ():
            entry_row = defaults | {"path": f"{place['folder']}/{entry.base_name}"}
            if entry.type == fs.FileType.Directory:
                yield entry_row | {"is_folder": True}
            else:
                has_files = True
                yield entry_row | {"modified_at": (entry.mtime_ns or 0) // 1000}
    except _READ_ERRORS:
        if is_folder:
            yield defaults | {
                "path": place["folder"],
                "modified_at": 0,
                "is_unlistable": True,
            }
    else:
        if is_folder and not has_files:
            yield defaults


def _list_children(file_system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's direct children.

    Mounted folders are scanned entry by entry, skipping directory symlinks to avoid cycles.
    """
    if not isinstance(file_system, fs.LocalFileSystem):
        yield from file_system.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            name = entry.name.encode(errors="replace").decode()
            try:
                if entry.is_dir(follow_symlinks=False):
                    yield fs.FileInfo(name, fs.FileType.Directory)
                elif entry.is_file():
                    yield fs.FileInfo(
                        name, fs.FileType.File, mtime_ns=entry.stat().st_mtime_ns
                    )
            except OSError:
                yield fs.FileInfo(name, fs.FileType.Unknown)


def _stat_file(place: dict) -> Iterator[dict]:
    """Yield the file's size, or nothing if the path does not exist.

    An existing path that is not a regular file is treated as one and later reported as unreadable.
    """
    try:
        file_system, fs_path = resolve_file_system(place["path"])
        info = file_system.get_file_info(fs_path)
    except _READ_ERRORS:
        yield {"size": 0}
    else:
        if info.type != fs.FileType.NotFound:
            yield {"size": info.size or 0}


def _read_file(place: dict) -> Iterator[dict]:
    try:
        with _open(place["path"]) as stream:
            content = stream.read()
    except _READ_ERRORS as error:
        yield _failed_read_result(error)
    else:
        yield {"content": content, "is_locked": False}


def _read_ranges(place: dict, length: int) -> Iterator[dict]:
    start = place["start"]
    stop = min(start + length * _RANGES_PER_READ, place["size"])
    try:
        with _open(place["path"]) as stream:
            if stream.size() != place["size"]:
                raise OSError("the file is changing")
            content = stream.read_at(
                min(stop + MAX_CONTINUATION_BYTES, place["size"]) - start, start
            )
    except _READ_ERRORS as error:
        yield {"position": start // length, "offset": start} | _failed_read_result(
            error
        )
        return
    for offset in range(0, stop - start, length):
        yield {
            "position": (start + offset) // length,
            "offset": start + offset,
            "content": content[offset : offset + length],
            "ahead": content[
                offset + length : offset + length + MAX_CONTINUATION_BYTES
            ],
            "is_locked": False,
        }


def _failed_read_result(error: Exception) -> dict:
    return {"content": None, "is_locked": isinstance(error, PermissionError)}


def _open(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_file_system(path)
    # Opening a named pipe would block indefinitely.
    if (
        isinstance(file_system, fs.LocalFileSystem)
        and not file_system.get_file_info(fs_path).is_file
    ):
        raise OSError(f"{path} is not a file")
    return file_system.open_input_file(fs_path)


@cache
def _connect_file_system(authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", authority))
