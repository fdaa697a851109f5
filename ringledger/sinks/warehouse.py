"""Parquet-backed warehouse for the call table, the ledger of loaded files and the quarantine.

    <root>/calls/load_id=<id>/call_month=<day>/   rows of one load, from any number of files
    <root>/quarantine/load_id=<id>/               the load's overlong lines
    <root>/outcomes/load_id=<id>/                 outcome of each file the load attempted
    <root>/stored/<id>                            marker: all of the load's rows are written
    <root>/ledger/commit=<n>/                     file name, import id, time, load id and row count
    <root>/compacted/<n>                          marker: the commit is a full ledger snapshot
    <root>/retired/                               compacted loads that are no longer read

A load writes its rows first and commits its file names last. A row is visible only if the latest
ledger entry for its file references the row's load. As a result, partial loads are invisible,
reloading a file replaces its rows atomically, and loads never rewrite existing data, so their cost
scales with the input rather than the table size. The ledger is a ``CommitLog``, so any number of
jobs can write concurrently and only one of them commits each file name.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ringledger.functions.dates import timestamp_ntz_literal
from ringledger.operators.cleaning import align_by_name
from ringledger.operators.skew import lookup_join
from ringledger.operators.slices import Days, Slice
from ringledger.schema import (
    CALL_COLUMNS,
    CALL_SCHEMA,
    CALL_SALT_COLUMNS,
    LEDGER_SCHEMA,
)
from ringledger.sinks.commit_log import CommitLog
from ringledger.sinks.csv_exports import read_csv, write_csv
from ringledger.storage import (
    Location,
    ManagedFolder,
    empty_table,
    materialize,
    read_parquet,
)


def _schema(*fields: StructField, **extra: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in extra.items())]
    )


_TEXT, _NUMBER = StringType(), LongType()
_ADOPTED_FILE = "adopted.json"
# Load id suffix for compaction loads, which only contain rows from earlier loads.
_COMPACTION_SUFFIX = "-compaction"

OUTCOME_SCHEMA = _schema(
    path=_TEXT,
    file_name=_TEXT,
    status=_TEXT,
    row_count=_NUMBER,
    encoding=_TEXT,
    message=_TEXT,
)
_QUARANTINE_SCHEMA = _schema(
    ingest_file=_TEXT, row_no=_NUMBER, line=_TEXT, run_at=TimestampNTZType()
)
# Each commit also has a marker row with a null file name, which records that its load finished.
_ENTRY_SCHEMA = _schema(*LEDGER_SCHEMA, load_id=_TEXT, row_count=_NUMBER)


def new_load_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """A warehouse stored under a root folder. Its tables are created by the first load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        manifest = Location(spark, f"{self.root}/{_ADOPTED_FILE}")
        self._adopted = json.loads(manifest.read_text()) if manifest.exists() else {}
        self._log = CommitLog(spark, f"{self.root}/ledger", _ENTRY_SCHEMA)
        self._written: dict[str, ManagedFolder] = {}

    @classmethod
    def adopt(
        cls, spark: SparkSession, root: str, calls: str, ledger: str
    ) -> "Warehouse":
        """Initialize a warehouse from an existing Parquet call table and ledger.

        Both are read in place, without being copied or modified, until the first compaction.
        """
        tables = {"calls": calls, "ledger": ledger}
        paths = {
            name: Location(spark, path).qualified() for name, path in tables.items()
        }
        Location(spark, f"{root}/{_ADOPTED_FILE}").create(json.dumps(paths))
        return cls(spark, root)

    def version(self) -> int:
        """Return the ledger version, which increases by one with each commit."""
        return self._log.version()

    def loaded_names(self) -> DataFrame:
        """Return every ledger ``file_name`` for semi and anti joins; reloads cause duplicates."""
        return self._entries().select("file_name")

    def ledger(self) -> DataFrame:
        """Return one row per loaded file: ``import_id``, ``file_name`` and ``imported_at``."""
        return _get_latest_entries(self._entries()).select(*LEDGER_SCHEMA.names)

    def committed_calls(self, within: Slice | None = None) -> DataFrame:
        """Return the calls visible to readers: only those from files committed to the ledger.

        The slice filter is applied before the ledger join. A date slice prunes month partitions.
        """
        return self._visible("inner", within)

    def calls(self, within: Slice | None = None) -> DataFrame:
        """Return ``committed_calls`` plus adopted rows of interrupted loads, unless superseded."""
        return self._visible("left", within)

    def loaded_calls(self) -> DataFrame:
        """Return the committed calls written to this warehouse, excluding the adopted table."""
        entries = _get_latest_entries(self._entries(adopted=False))
        df = self._own("calls", _schema(*CALL_SCHEMA, call_month=DateType()))
        return _get_current_rows(
            df, entries, "inner", sizes=_file_row_counts(entries)
        ).select(*CALL_COLUMNS)

    def stored_calls(self) -> DataFrame:
        """Return all stored call rows, including uncommitted and superseded ones."""
        return self._rows().select(*CALL_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The over-long rows of loaded files: ``ingest_file``, ``row_no``, ``line``, ``run_at``."""
        folder = f"{self.root}/quarantine"
        if not Location(self.spark, folder).exists():
            return empty_table(self.spark, _QUARANTINE_SCHEMA)
        lines = read_csv(
            self.spark, folder, _schema(*_QUARANTINE_SCHEMA, load_id=_TEXT)
        )
        entries = _get_latest_entries(
            self._history().filter(isnotnull("file_name") & ~_is_compaction())
        )
        return _get_current_rows(lines, entries, "inner", ["row_no"]).select(
            *_QUARANTINE_SCHEMA.names
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome and ``load_id`` of every file attempt in all finished loads."""
        return self.confirmed(
            self.of_finished_loads(self._own("outcomes", OUTCOME_SCHEMA))
        )

    def of_finished_loads(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``load_id`` has been committed to the ledger."""
        finished_loads = self._finished(self._history())
        return lookup_join(df, finished_loads, "load_id", "left_semi").select(
            *df.columns
        )

    def confirmed(self, outcomes: DataFrame, after_version: int = 0) -> DataFrame:
        """Mark successful outcomes as ``skipped`` if another load committed the file first.

        ``outcomes`` needs a ``load_id`` column. Its loads must have been committed after
        ``after_version``, which avoids reading older commits.
        """
        is_success = col("status") == "success"
        join_keys = ["file_name", "load_id"]
        commits = self._log.read(after_version + 1, self.version())
        committed = commits.select(*join_keys, lit(True).alias("_entered"))
        detail_columns = {
            "row_count",
            "encoding",
            "verdict",
            "fault_count",
            "dropped_rows",
        }
        reconciled = (
            outcomes.filter(is_success)
            .join(committed, join_keys, "left")
            .withColumns(
                {
                    name: when(col("_entered"), col(name))
                    for name in detail_columns & {*outcomes.columns}
                }
                | {"status": when(col("_entered"), "success").otherwise("skipped")}
            )
        )
        return outcomes.filter(~is_success).unionByName(reconciled.drop("_entered"))

    def outcomes_of(self, load_id: str) -> DataFrame:
        return read_parquet(self.spark, self._part("outcomes", load_id), OUTCOME_SCHEMA)

    def stopped_loads(self) -> list[str]:
        """Return the ids of loads that wrote all their rows but never committed, oldest first."""
        started = self._own("outcomes", OUTCOME_SCHEMA).select("load_id").distinct()
        unfinished = started.join(
            self._finished(self._history()), "load_id", "left_anti"
        ).collect()
        return sorted(
            load_id for (load_id,) in unfinished if self._stored_mark(load_id).exists()
        )

    def mark_stored(self, load_id: str) -> None:
        self._stored_mark(load_id).create()

    def append_outcomes(self, outcomes: DataFrame, load_id: str) -> DataFrame:
        """Write a load's outcomes and return the materialized DataFrame with all its columns."""
        return materialize(outcomes, self._part("outcomes", load_id))

    def append_calls(self, calls: DataFrame, load_id: str) -> None:
        """Write a load's rows, matching columns by name. They become visible once committed.

        Each part file is sorted by date so that daily and weekly exports can skip most pages.
        """
        month = trunc("date_appel", "month")
        df = align_by_name(calls, CALL_SCHEMA).withColumn("call_month", month)
        folder = self._written[load_id] = ManagedFolder(
            self.spark, self._part("calls", load_id)
        )
        sorted_df = df.sortWithinPartitions("call_month", "date_appel")
        sorted_df.write.partitionBy("call_month").parquet(folder.path, mode="append")

    def append_quarantine(self, lines: DataFrame, load_id: str) -> None:
        """Write a load's overlong lines as UTF-8 CSV so they can be shared with their senders."""
        write_csv(
            align_by_name(lines, _QUARANTINE_SCHEMA), self._part("quarantine", load_id)
        )

    def enter(
        self, files: DataFrame, imported_at: datetime, load_id: str | None = None
    ) -> int:
        """Commit each distinct ``file_name`` not yet in the ledger and return the new version.

        ``row_count`` is recorded if present. Import ids increase across loads but may have gaps.
        Without a load id, the entries commit the adopted rows of those files.
        """
        row_count = col("row_count") if "row_count" in files.columns else lit(None)
        files = files.groupBy("file_name").agg(
            F.max(row_count.cast(_NUMBER)).alias("row_count")
        )

        def build_new_entries(entries: DataFrame) -> DataFrame:
            last_id = entries.agg(coalesce(F.max("import_id"), lit(0))).scalar()
            return files.join(entries, "file_name", "left_anti").withColumns(
                {
                    "import_id": last_id + 1 + monotonically_increasing_id(),
                    "imported_at": timestamp_ntz_literal(imported_at),
                    "load_id": lit(load_id).cast(_TEXT),
                }
            )

        return self._commit(build_new_entries, load_id)

    def supersede(self, files: DataFrame, load_id: str) -> None:
        """Update each file's ledger timestamp, row count and load if ``imported_at`` is newer."""

        def build_updated_entries(entries: DataFrame) -> DataFrame:
            existing = _get_latest_entries(entries).selectExpr(
                "file_name", "import_id", "imported_at AS was"
            )
            updates = files.select("file_name", "imported_at", "row_count").join(
                existing, "file_name"
            )
            updates = updates.filter(col("imported_at") > col("was")).drop("was")
            return updates.withColumn("load_id", lit(load_id))

        self._commit(build_updated_entries, load_id)

    def compact(self) -> None:
        """Compact all loads into one date-sorted load, dropping rows that are no longer visible.

        A single commit switches readers over once the new rows are fully written, so a failure at
        any point does not affect them. Files loaded or reloaded concurrently keep their newer
        rows. The compacted loads are then removed: those written by this instance are deleted,
        and all others are moved to ``retired``.
        """
        load_id = new_load_id() + _COMPACTION_SUFFIX
        version = self.version()
        calls = self._visible("inner", version=version)
        self.append_calls(
            calls.repartitionByRange("date_appel", F.hash(*CALL_COLUMNS)), load_id
        )
        stored = read_parquet(
            self.spark, self._part("calls", load_id), "ingest_file string"
        )
        row_counts = stored.groupBy(col("ingest_file").alias("file_name")).count()

        def build_snapshot(entries: DataFrame) -> DataFrame:
            is_compacted = col("commit") <= version
            return (
                _get_latest_entries(entries)
                .join(row_counts, "file_name", "left")
                .select(
                    *LEDGER_SCHEMA.names,
                    when(is_compacted, load_id)
                    .otherwise(col("load_id"))
                    .alias("load_id"),
                    when(is_compacted, col("count"))
                    .otherwise(col("row_count"))
                    .alias("row_count"),
                )
            )

        Location(
            self.spark, f"{self.root}/compacted/{self._commit(build_snapshot, load_id)}"
        ).create()
        stored_loads = self._rows().select("load_id").distinct()
        compacted = stored_loads.join(
            self._finished(self._log.read(1, version)), "load_id", "left_semi"
        )
        # A concurrent compaction may have rewritten entries, which then still reference its load.
        in_use = self._entries().select("load_id").distinct()
        for (compacted_id,) in compacted.join(
            in_use, "load_id", "left_anti"
        ).toLocalIterator():
            self._retire(compacted_id)

    def _retire(self, load_id: str) -> None:
        if load_id in self._written:
            self._written.pop(load_id).delete()
        else:
            source, target = (
                self._part(table, load_id) for table in ("calls", "retired")
            )
            Location(self.spark, source).move_to(Location(self.spark, target))

    def _commit(
        self, build_entries: Callable[[DataFrame], DataFrame], load_id: str | None
    ) -> int:
        marker = self.spark.range(0, 1, 1, 1).select(
            lit(load_id).cast(_TEXT).alias("load_id")
        )
        return self._log.commit(
            lambda version: build_entries(self._entries(version)).unionByName(
                marker, True
            )
        )

    def _visible(
        self, how: str, within: Slice | None = None, version: int | None = None
    ) -> DataFrame:
        # Read the ledger first so that the file listing includes every load it references.
        compaction_version = self._last_compaction()
        entries = _get_latest_entries(self._entries(version, adopted=how == "inner"))
        df, sizes = self._rows(within), None
        if self._last_compaction() != compaction_version:
            return self._visible(how, within, version)
        if within is None:
            adopted = df.filter(isnull("load_id")).select("ingest_file", lit(1))
            sizes = _file_row_counts(entries).union(adopted)
        return _get_current_rows(df, entries, how, sizes=sizes).select(*CALL_COLUMNS)

    def _rows(self, within: Slice | None = None) -> DataFrame:
        df = self._own("calls", _schema(*CALL_SCHEMA, call_month=DateType()))
        if isinstance(within, Days):
            df = df.filter(
                col("call_month").between(within.first.replace(day=1), within.last)
            )
        if self._adopted and not self._last_compaction():
            adopted = read_parquet(self.spark, self._adopted["calls"], CALL_SCHEMA)
            df = df.unionByName(adopted, allowMissingColumns=True)
        return df.filter(within.condition()) if within else df

    def _entries(self, version: int | None = None, adopted: bool = True) -> DataFrame:
        """Return the ledger entries from the last compaction onward, with their ``commit``."""
        version = self.version() if version is None else version
        compaction_version = self._last_compaction(version)
        entries = self._log.read(compaction_version, version).filter(
            isnotnull("file_name")
        )
        if not (adopted and self._adopted) or compaction_version:
            return entries
        adopted_entries = read_parquet(
            self.spark, self._adopted["ledger"], LEDGER_SCHEMA
        )
        return entries.unionByName(
            adopted_entries.withColumn("commit", lit(0)), allowMissingColumns=True
        )

    def _history(self) -> DataFrame:
        return self._log.read(1, self.version())

    def _last_compaction(self, up_to: int | None = None) -> int:
        commits = map(int, Location(self.spark, f"{self.root}/compacted").names())
        return max(
            (commit for commit in commits if up_to is None or commit <= up_to),
            default=0,
        )

    @staticmethod
    def _finished(commits: DataFrame) -> DataFrame:
        return commits.filter(isnull("file_name")).select("load_id")

    def _stored_mark(self, load_id: str) -> Location:
        return Location(self.spark, f"{self.root}/stored/{load_id}")

    def _part(self, table: str, load_id: str) -> str:
        return f"{self.root}/{table}/load_id={load_id}"

    def _own(self, table: str, schema: StructType) -> DataFrame:
        folder = f"{self.root}/{table}"
        schema = _schema(*schema, load_id=_TEXT)
        if Location(self.spark, folder).exists():
            return read_parquet(self.spark, folder, schema)
        return empty_table(self.spark, schema)


def _is_compaction() -> Column:
    return coalesce(col("load_id").endswith(_COMPACTION_SUFFIX), lit(False))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest = F.max(struct("commit", "imported_at", "load_id", "import_id", "row_count"))
    return (
        entries.groupBy("file_name")
        .agg(latest.alias("latest"))
        .select("file_name", "latest.*")
    )


def _file_row_counts(entries: DataFrame) -> DataFrame:
    return entries.select(col("file_name").alias("ingest_file"), "row_count")


def _get_current_rows(
    df: DataFrame,
    entries: DataFrame,
    how: str,
    salt_columns: Sequence[str] = CALL_SALT_COLUMNS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose ``load_id`` matches their file's ledger entry (null for adopted rows)."""
    loads = entries.select(
        col("file_name").alias("ingest_file"), col("load_id").alias("due")
    )
    joined = lookup_join(df, loads, "ingest_file", how, salt_columns, sizes)
    return joined.filter(equal_null("load_id", "due"))
