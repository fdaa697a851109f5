"""File system helpers and materialized tables that truncate a job's lineage.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor
loss, and reading them back enables column pruning and gives the planner accurate size statistics.
"""

import errno
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


class Location:
    """A path on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a small folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way in any session."""
        return self._files.makeQualified(self._path).toString()

    def absolute(self) -> str:
        """Return the qualified path without any ``file:`` prefix."""
        return self.qualified().removeprefix("file:")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes = "") -> None:
        """Write a new small file; fail if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> bool:
        """Rename atomically, returning False if the target exists.

        If several folders are renamed to the same target concurrently, only one succeeds.
        """
        if self.qualified().startswith("file:"):
            # Hadoop's local file system falls back to copying, which is not atomic.
            return _rename_locally(self.absolute(), target.absolute())
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        self._files.mkdirs(target._path.getParent())
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        no_overwrite = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 0
        )
        try:
            context.rename(self._path, target._path, no_overwrite)
        except Py4JJavaError:
            if target.exists() and self.exists():
                return False
            raise
        return True


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on storage shared by all executors."""
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class ManagedFolder:
    """A new folder with a name generated by this run. The library deletes only these folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._location = Location(spark, path)
        if self._location.exists():
            raise FileExistsError(path)
        self._location.make_folder()

    def delete(self) -> None:
        self._location._files.delete(self._location._path, True)


@contextmanager
def scratch_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Create a temporary folder and delete it when the context exits.

    If its contents will be renamed, set ``inside`` to a folder on the target's file system.
    """
    hidden_path = f"{inside}/_scratch-{uuid.uuid4().hex}"
    folder = ManagedFolder(
        spark, new_work_folder(spark, "scratch") if inside is None else hidden_path
    )
    try:
        yield folder.path
    finally:
        folder.delete()


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to ``path`` or a new work folder, and read it back."""
    spark = frame.sparkSession
    path = path or new_work_folder(spark, "table")
    frame.write.parquet(path)
    return read_parquet(spark, path, frame.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser eliminates from unions and joins."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def _rename_locally(source: str, target: str) -> bool:
    if os.path.lexists(target):
        return False
    os.makedirs(os.path.dirname(target), exist_ok=True)
    try:
        os.rename(source, target)
    except OSError as error:
        if error.errno in (errno.EEXIST, errno.ENOTEMPTY):
            return False
        raise
    return True


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder().name


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ringledger-", ignore_cleanup_errors=True)
