"""Shared load pipeline for all ingest jobs: skip loaded files, read, validate, write, commit.

A job only specifies which files to load, and in what order, as a DataFrame of *attempts*: a
``path`` and a unique ordering key, ``turn``. Any other columns are passed through to the outcomes.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    isnotnull,
    lit,
    when,
)

from ringledger.functions.dates import timestamp_ntz_literal
from ringledger.functions.paths import file_name
from ringledger.operators.skew import lookup_join, salted_left_join
from ringledger.operators.validation import (
    validate_rows,
    compute_file_verdicts,
    resolve_attempt_outcomes,
)
from ringledger.schema import CALL_COLUMNS, CALL_KEY_COLUMNS
from ringledger.sinks.warehouse import Warehouse, new_load_id
from ringledger.sources.dialects import AnyDialect
from ringledger.sources.landing import FileSource
from ringledger.storage import materialize, scratch_folder

logger = logging.getLogger(__name__)

# Takes the attempts for file names not in the ledger and a scratch folder; returns validated rows.
RowReader = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class PendingLoad:
    """A load whose rows are written but not visible to readers until it is committed.

    ``seen_version`` is the ledger version that the load read, if still known.
    """

    warehouse: Warehouse
    load_id: str
    outcomes: DataFrame
    seen_version: int | None = None

    def commit(self) -> DataFrame:
        """Commit the loaded file names to the ledger and return the outcomes. Safe to retry.

        A name that a concurrent load committed first belongs to that load and is ``skipped``.
        """
        version = self.warehouse.enter(
            filter_successful(self.outcomes), datetime.now(UTC), self.load_id
        )
        if version - 1 == self.seen_version:
            return self.outcomes
        load_outcomes = self.outcomes.withColumn("load_id", lit(self.load_id))
        return self.warehouse.confirmed(load_outcomes, self.seen_version or 0).select(
            *self.outcomes.columns
        )


def load_files(
    warehouse: Warehouse, attempts: DataFrame, source: FileSource, dialect: AnyDialect
) -> DataFrame:
    """Load the first valid file per new name; return outcomes (see ``resolve_attempt_outcomes``)."""
    return write_pending_files(warehouse, attempts, source, dialect).commit()


def write_pending_files(
    warehouse: Warehouse, attempts: DataFrame, source: FileSource, dialect: AnyDialect
) -> PendingLoad:
    """Write files as ``load_files`` does, but without committing."""
    load = write_pending_load(
        warehouse, with_file_name(attempts), make_file_reader(source, dialect)
    )
    warn_of_dropped_rows(load.outcomes, dialect)
    return load


def write_pending_load(
    warehouse: Warehouse, attempts: DataFrame, read_rows: RowReader
) -> PendingLoad:
    """Resolve attempts, which must have a ``file_name``, and write the successful ones' rows."""
    load_id = new_load_id()
    version = warehouse.version()
    with scratch_folder(warehouse.spark) as scratch_dir:
        outcomes, rows = resolve_load_outcomes(
            attempts, warehouse.loaded_names(), read_rows, scratch_dir
        )
        outcomes = warehouse.append_outcomes(outcomes, load_id)
        append_rows(warehouse, rows, filter_successful(outcomes), load_id)
    warehouse.mark_stored(load_id)
    logger.info("stored load %s in %s", load_id, warehouse.root)
    return PendingLoad(warehouse, load_id, outcomes, version)


def resolve_load_outcomes(
    attempts: DataFrame, loaded_names: DataFrame, read_rows: RowReader, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Resolve attempts against the loaded file names; return the outcomes and validated rows."""
    ledger_names = loaded_names.select("file_name", lit(True).alias("in_ledger"))
    flagged = salted_left_join(attempts, ledger_names, "file_name", "turn").fillna(
        {"in_ledger": False}
    )
    attempts = materialize(flagged, f"{scratch_dir}/attempts")
    rows = read_rows(attempts.filter(~col("in_ledger")), scratch_dir)
    verdicts = materialize(
        compute_file_verdicts(rows, "encoding"), f"{scratch_dir}/verdicts"
    )
    return resolve_attempt_outcomes(attempts, verdicts), rows


def with_file_name(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn("file_name", file_name("path"))


def filter_successful(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("status") == "success")


def make_file_reader(source: FileSource, dialect: AnyDialect) -> RowReader:
    def read_rows(pending: DataFrame, scratch_dir: str) -> DataFrame:
        return stage_rows(
            source.fetch(pending, scratch_dir).rows(dialect, scratch_dir),
            dialect,
            scratch_dir,
        )

    return read_rows


def resume_pending_loads(warehouse: Warehouse) -> list[str]:
    """Commit the loads that were interrupted between write and commit, and return their ids.

    Rerunning their jobs is equally safe, but would read all their files again.
    """
    load_ids = warehouse.stopped_loads()
    for load_id in load_ids:
        PendingLoad(warehouse, load_id, warehouse.outcomes_of(load_id)).commit()
    return load_ids


def stage_rows(rows: DataFrame, dialect: AnyDialect, scratch_dir: str) -> DataFrame:
    """Clean and validate file rows, and write them to a staging table.

    A file can fail validation on its last row, so no row can be loaded until all are checked.
    Staging parses each file once, and ensures that the stored rows are the validated ones even if
    the file changes in between.
    """
    columns = [
        "path",
        "encoding",
        "dropped_rows",
        "header_fault",
        "row_no",
        "is_broken",
    ]
    if any(variant.overlong == "quarantine" for variant in dialect.variants):
        quarantine_enabled = dialect.column(
            lambda variant: lit(variant.overlong == "quarantine")
        )
        is_overlong = array_size("fields") > col("header_width")
        columns.append(
            when(quarantine_enabled & is_overlong, array_join("fields", ",")).alias(
                "line"
            )
        )
    validated = validate_rows(rows).select(*columns, "fault_count", *CALL_KEY_COLUMNS)
    return materialize(validated, f"{scratch_dir}/rows")


def select_rows_for_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the validated rows of the given files, with the file name as ``ingest_file``."""
    file_names = files.select("path", col("file_name").alias("ingest_file"))
    rows = rows.filter(isnotnull("row_no"))
    return lookup_join(rows, file_names, "path", spread_by=["row_no"], sizes=files)


def append_rows(
    warehouse: Warehouse, rows: DataFrame, files: DataFrame, load_id: str
) -> None:
    """Append the given files' rows (see ``select_rows_for_files``) to the warehouse."""
    file_rows = select_rows_for_files(files, rows)
    warehouse.append_calls(file_rows.select(*CALL_COLUMNS), load_id)
    if "line" in rows.columns:
        run_at = timestamp_ntz_literal(datetime.now(UTC)).alias("run_at")
        quarantined = file_rows.filter(isnotnull("line")).select(
            "ingest_file", "row_no", "line", run_at
        )
        warehouse.append_quarantine(quarantined, load_id)


def warn_of_dropped_rows(outcomes: DataFrame, dialect: AnyDialect) -> None:
    if all(variant.overlong != "drop" for variant in dialect.variants):
        return
    affected = outcomes.filter(col("dropped_rows") > 0)
    row_count, file_count, example_path = affected.agg(
        F.sum("dropped_rows"), count("*"), F.min("path")
    ).first()
    if file_count:
        logger.warning(
            "skipped %d over-long rows in %d files, such as %s",
            row_count,
            file_count,
            example_path,
        )
