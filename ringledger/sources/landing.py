"""Landing zones, which hold incoming files until they are loaded.

Jobs select files by name and against the ledger before fetching any content.
``TableZone`` is backed by a table of files, ``archive.ArchiveZone`` by a table of byte ranges and
``folders.FolderZone`` by file system folders.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ringledger.functions.paths import parent_folder
from ringledger.operators.skew import prefilter_by_keys
from ringledger.sources.bulk_files import read_ranges
from ringledger.sources.csv_files import read_rows
from ringledger.sources.dialects import AnyDialect

# Files too large for one task are split into byte ranges of this size, which must be even.
RANGE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class FetchResult:
    """The content of fetched files, with their ``path`` and ``channel``.

    ``content`` is null if the read failed, and ``is_locked`` is true if permission was denied.
    ``files`` holds whole files. ``ranges`` holds byte ranges of files too large for one task, each
    with its index (``position``), its byte ``offset`` and a few lookahead bytes (``ahead``).

    ``balanced`` files are not shuffled. A single task reads, parses and stages each one, so a task
    retry cannot mix two versions of a file that changed between attempts.
    """

    files: DataFrame | None = None
    ranges: DataFrame | None = None
    balanced: bool = False

    def rows(self, dialect: AnyDialect, work_folder: str) -> DataFrame:
        """Return the same rows as ``csv_files.read_rows``, regardless of how files were split."""
        parts = (
            []
            if self.files is None
            else [read_rows(self.files, dialect, self.balanced)]
        )
        if self.ranges is not None:
            parts.append(read_ranges(self.ranges, dialect, f"{work_folder}/large-0"))
        header_error = when(col("is_locked"), "locked").otherwise(col("header_fault"))
        return reduce(DataFrame.unionByName, parts).withColumn(
            "header_fault", header_error
        )


class FileSource(Protocol):
    def fetch(self, paths: DataFrame, work_folder: str) -> FetchResult:
        """Fetch each ``path`` once. May return extra files and write intermediate tables."""


class LandingZone(FileSource, Protocol):
    def list_folders(self, folders: DataFrame) -> DataFrame:
        """List ``folder``, ``path`` and ``modified_at`` for at least the files in each ``folder``.

        An existing folder with no files directly in it produces one row with a null path. A folder
        that cannot be listed produces one row with its own path and ``is_unlistable`` set to true.
        """

    def locate(self, paths: DataFrame) -> DataFrame:
        """Return the distinct input ``path`` values at which a file exists."""


class TableZone:
    """A zone backed by a table with one row per ``path``, with ``channel`` and ``content``."""

    def __init__(self, files: DataFrame):
        self._files = files

    def list_folders(self, folders: DataFrame) -> DataFrame:
        listing = self._files.select(
            parent_folder("path").alias("folder"), "path", "modified_at"
        )
        return listing.withColumn("is_unlistable", lit(False))

    def locate(self, paths: DataFrame) -> DataFrame:
        return self._files.select("path").join(
            paths.select("path").distinct(), "path", "left_semi"
        )

    def fetch(self, paths: DataFrame, work_folder: str) -> FetchResult:
        """Prefilter by path, as a join would shuffle all content. False positives aren't loaded."""
        files = prefilter_by_keys(
            self._files.select("path", "channel", "content"), paths, "path"
        )
        return FetchResult(files.withColumn("is_locked", lit(False)))
