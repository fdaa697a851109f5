"""CSV exports in UTF-8, with a header, quotes escaped by doubling and nulls as empty fields.

An export is a folder of part files, each with a header, written in parallel by the executors. It is
staged next to its destination and then renamed, so a failed export leaves the previous one intact.
The previous export is never deleted, but moved to ``_replaced`` in the same folder. If the
destination contains anything other than an export, it is left untouched and the write fails.
"""

import csv
import hashlib
import io
import logging
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import islice
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, lit, octet_length, sha2, when
from pyspark.sql.types import StructType

from ringledger.storage import Location, escape_glob, scratch_folder

logger = logging.getLogger(__name__)

# Marks a folder as an export, which a later export with the same name may replace.
_MARKER_FILE = "_EXPORT"
_REPLACED = "_replaced"

# Maximum exports a task writes concurrently. Above this, it must buffer and sort its rows.
MAX_OPEN_EXPORTS = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_MAX_NAME_LENGTH = 255
_MOVES_AT_ONCE, _NAMES_AT_ONCE = 8, 10_000
_SMALL_FILE_BYTES = 8 * 1024 * 1024
_MERGED_FILE_BYTES = 128 * 1024 * 1024

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Spark quotes a first field starting with the comment character; a comma needs quoting anyway.
    "comment": ",",
}
_READ_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    # The default is NUL, which would drop any NUL that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write rows as CSV to a new folder."""
    _writer(rows).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read this module's CSV output. Empty strings become null; timestamps are in whole seconds."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_READ_OPTIONS)
        .csv(escape_glob(folder))
    )


def is_export(spark: SparkSession, path: str) -> bool:
    return Location(spark, f"{path}/{_MARKER_FILE}").exists()


def write_export(rows: DataFrame, path: str) -> str:
    """Write one export, with a header even if there are no rows, and return its absolute path."""
    spark = rows.sparkSession
    path = Location(spark, path).absolute()
    folder, _, name = path.rpartition("/")
    _require_replaceable(spark, path)
    with scratch_folder(spark, inside=folder) as temp_dir:
        write_csv(rows, f"{temp_dir}/export")
        _publish_export(spark, f"{temp_dir}/export", folder, name, _new_write_id())
    logger.info("exported to %s", path)
    return path


def write_exports(rows: DataFrame, export_names: DataFrame, folder: str) -> None:
    """Write one export per name in ``export_names`` from the matching rows, in a single job.

    Each task writes one part file per ``export_name`` in its partition.
    """
    spark = rows.sparkSession
    write_id = _new_write_id()
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(rows.drop("export_name").columns)
    with scratch_folder(spark, inside=folder) as temp_dir:

        def publish(name: str) -> None:
            staged_path = _staging_path(f"{temp_dir}/exports", name)
            if not Location(spark, staged_path).exists():
                Location(spark, f"{staged_path}/part-00000.csv").create(
                    header.getvalue()
                )
            _publish_export(spark, staged_path, folder, name, write_id)

        stage_exports(rows, f"{temp_dir}/exports")
        _for_each_name(export_names, publish)


def stage_exports(rows: DataFrame, staging: str) -> None:
    """Write rows to a new staging folder, partitioned by the hash of ``export_name``.

    A task with rows for at most ``MAX_OPEN_EXPORTS`` exports writes them without sorting.
    """
    hashed_rows = rows.withColumn("export_name", sha2("export_name", 256))
    with _override_max_open_files(rows.sparkSession, MAX_OPEN_EXPORTS):
        _writer(hashed_rows).partitionBy("export_name").csv(staging)


def append_to_exports(staging: str, export_names: DataFrame, folder: str) -> None:
    """Move staged files into their exports. A rerun after a failure moves the remaining files."""
    spark = export_names.sparkSession

    def append_parts(name: str) -> None:
        staged_path = _staging_path(staging, name)
        export_path = f"{folder}/{name}"
        if not is_export(spark, export_path):
            _require_replaceable(spark, export_path)
            Location(spark, f"{export_path}/{_MARKER_FILE}").create()
        for part in Location(spark, staged_path).names():
            Location(spark, f"{staged_path}/{part}").move_to(
                Location(spark, f"{export_path}/{part}")
            )

    _for_each_name(export_names, append_parts)


def compact_exports(
    staging: str,
    export_names: DataFrame,
    folder: str,
    schema: StructType,
    max_extra_files: int,
) -> None:
    """Compact each named export that has over ``max_extra_files`` more files than its size needs.

    The file count threshold grows with size, so larger exports are compacted less often. The full
    compacted copy is saved to ``staging`` first, so a rerun after a failure can publish it.
    """
    spark = export_names.sparkSession
    write_id = _new_write_id()

    def compact(name: str) -> None:
        staged_path = _staging_path(staging, name)
        export = Location(spark, f"{folder}/{name}")
        if not Location(spark, staged_path).exists():
            size_bytes = export.size()
            file_count = sum(entry.startswith("part-") for entry in export.names())
            if file_count <= max_extra_files + ceil(size_bytes / _SMALL_FILE_BYTES):
                return
            rows = read_csv(spark, f"{folder}/{name}", schema)
            with scratch_folder(spark, inside=folder) as temp_dir:
                write_csv(
                    rows.coalesce(ceil(size_bytes / _MERGED_FILE_BYTES)),
                    f"{temp_dir}/export",
                )
                Location(spark, f"{temp_dir}/export").move_to(
                    Location(spark, staged_path)
                )
        _publish_export(spark, staged_path, folder, name, write_id)

    _for_each_name(export_names, compact)


def filesystem_safe_name(spark: SparkSession, name: Column, folder: str) -> Column:
    """Return the name if it is valid on the folder's file system, otherwise a hash-based name."""
    is_local_fs = Location(spark, folder).qualified().startswith("file:")
    has_invalid_chars = name.rlike(r"[/\x00]" if is_local_fs else r"[/:\x00]")
    hashed = concat(lit("export_"), sha2(name, 256), lit(".csv"))
    return when(
        has_invalid_chars | (octet_length(name) > _MAX_NAME_LENGTH), hashed
    ).otherwise(name)


def _publish_export(
    spark: SparkSession, staged_path: str, folder: str, name: str, write_id: str
) -> None:
    if not is_export(spark, staged_path):
        Location(spark, f"{staged_path}/{_MARKER_FILE}").create()
    source = Location(spark, staged_path)
    target = Location(spark, f"{folder}/{name}")
    if source.move_to(target):
        return
    _require_replaceable(spark, f"{folder}/{name}")
    backup = Location(spark, f"{folder}/{_REPLACED}/{write_id}/{name}")
    target.move_to(backup)
    try:
        if not source.move_to(target):
            raise FileExistsError(f"another job is writing {folder}/{name}")
    except BaseException:
        backup.move_to(target)
        raise


def _require_replaceable(spark: SparkSession, path: str) -> None:
    if not is_export(spark, path) and Location(spark, path).names():
        raise FileExistsError(f"{path} exists and is not an earlier export")


def _for_each_name(export_names: DataFrame, func: Callable[[str], None]) -> None:
    name_iter = (
        name for (name,) in export_names.select("export_name").toLocalIterator()
    )
    with ThreadPoolExecutor(_MOVES_AT_ONCE) as pool:
        while batch := list(islice(name_iter, _NAMES_AT_ONCE)):
            list(pool.map(func, batch))


def _staging_path(staging: str, name: str) -> str:
    return f"{staging}/export_name={hashlib.sha256(name.encode()).hexdigest()}"


def _new_write_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@contextmanager
def _override_max_open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Temporarily allow ``files`` open output files per task; there is no equivalent write option."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING, None)
    if int(previous_limit or 0) > files:
        yield
        return
    # Add one because Spark falls back to sorting when the limit is reached, not exceeded.
    spark.conf.set(_OPEN_FILES_SETTING, files + 1)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_OPEN_FILES_SETTING)
        else:
            spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS)
