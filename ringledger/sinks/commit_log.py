"""An append-only Parquet table with versioned commits and optimistic concurrency control.

A writer reads the latest version, computes its rows, writes them to a staging folder and renames it
to the next version. If another writer commits that version first, it retries from the new state.
There are no locks, so a crashed writer never blocks others. Requires atomic folder renames, as
provided by HDFS, mounted file systems and object stores with hierarchical namespaces.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ringledger.storage import Location, empty_table, escape_glob, scratch_folder


class CommitLog:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, allowing exponential search."""
        low, high = 0, 1
        while self._at(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._at(mid).exists() else (low, mid)
        return low

    def read(self, start_version: int, end_version: int) -> DataFrame:
        """Read an inclusive range of commits, with each row's version in the ``commit`` column."""
        schema = StructType([*self._schema, StructField("commit", LongType())])
        paths = [
            escape_glob(self._path(version))
            for version in range(max(start_version, 1), end_version + 1)
        ]
        if not paths:
            return empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._folder)
            .parquet(*paths)
        )

    def commit(self, build_rows: Callable[[int], DataFrame]) -> int:
        """Append ``build_rows(latest_version)``, retry on conflict and return the new version."""
        while True:
            version = self.version()
            with scratch_folder(self._spark, inside=self._folder) as temp_dir:
                build_rows(version).to(self._schema).write.parquet(f"{temp_dir}/rows")
                if Location(self._spark, f"{temp_dir}/rows").move_to(
                    self._at(version + 1)
                ):
                    return version + 1

    def _at(self, version: int) -> Location:
        return Location(self._spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/commit={version}"
