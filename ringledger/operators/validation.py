"""Validate files and determine the outcome of each load attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from ringledger.operators.cleaning import clean_and_count_errors
from ringledger.operators.skew import salted_left_join, with_group_min
from ringledger.schema import RAW_COLUMNS

_VERDICT_MESSAGES = {
    "absent": "there is no such file",
    "locked": "permission to read the file is denied",
    "unreadable": "the file cannot be read",
    "broken_quoting": "the file's quoting is broken",
    "no_header": "the file has no header",
    "repeated_column": "the header names a column twice",
    "unknown_column": "the header names a column that the call table lacks",
    "integer_fault": "an integer column holds a fractional, infinite or too large number",
}


def validate_rows(rows: DataFrame) -> DataFrame:
    """Clean the raw columns and add ``fault_count``; other columns pass through."""
    return clean_and_count_errors(
        rows, [name for name in rows.columns if name not in RAW_COLUMNS]
    )


def compute_file_verdicts(validated_rows: DataFrame, *file_columns: str) -> DataFrame:
    """Return ``verdict``, ``row_count``, ``fault_count`` and ``dropped_rows`` for each ``path``.

    ``file_columns`` must be constant within a file and are passed through.
    """
    totals = validated_rows.groupBy("path", "header_fault", *file_columns).agg(
        count("row_no").alias("row_count"),
        bool_or("is_broken").alias("is_broken"),
        F.sum("fault_count").alias("fault_count"),
        F.sum("dropped_rows").alias("dropped_rows"),
    )
    return totals.withColumn("verdict", verdict()).drop("header_fault", "is_broken")


def verdict() -> Column:
    """Return the most severe error for a validated row or a file's totals, or ``sound`` if none."""
    return coalesce(
        when(col("is_broken"), "broken_quoting"),
        col("header_fault"),
        when(col("fault_count") > 0, "integer_fault").otherwise("sound"),
    )


def verdict_message(verdict_code: Column) -> Column:
    """Return the error message for a verdict, or null for a valid file."""
    messages = map_from_arrays(
        lit(list(_VERDICT_MESSAGES)), lit(list(_VERDICT_MESSAGES.values()))
    )
    return try_element_at(messages, verdict_code)


def resolve_attempt_outcomes(attempts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Assign each load attempt the outcome it would have under sequential processing.

    An attempt has a unique sequence number ``turn``, a ``path``, a ``file_name`` and ``in_ledger``.
    Only the first valid attempt for a file name can succeed, and it causes exactly the later ones
    to be skipped, so a minimum per file name replaces the sequential loop.

    Adds ``status`` (success, skipped, error or not_found), ``verdict`` and ``message`` for
    failures, ``fault_count``, and ``row_count``, ``encoding`` and ``dropped_rows`` for successes.
    """
    attempt_order = col("turn")
    verdict_code = col("verdict")
    status = col("status")
    with_verdicts = salted_left_join(attempts, verdicts, "path", "turn").fillna(
        {"verdict": "absent"}
    )
    with_first_valid = with_group_min(
        with_verdicts,
        "file_name",
        when(verdict_code == "sound", attempt_order),
        "winner",
        "turn",
    )
    first_valid = col("winner")
    with_status = with_first_valid.withColumn(
        "status",
        when(col("in_ledger") | (attempt_order > first_valid), "skipped")
        .when(attempt_order == first_valid, "success")
        .when(verdict_code == "absent", "not_found")
        .otherwise("error"),
    )

    was_attempted = status != "skipped"
    succeeded = status == "success"
    return with_status.withColumns(
        {
            "verdict": when(was_attempted, verdict_code),
            "message": when(was_attempted, verdict_message(verdict_code)),
            "fault_count": when(was_attempted, col("fault_count")),
            "row_count": when(succeeded, col("row_count")),
            "encoding": when(succeeded, col("encoding")),
            "dropped_rows": when(succeeded, col("dropped_rows")),
        }
    ).drop("turn", "winner", "in_ledger")
