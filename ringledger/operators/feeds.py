"""Monitor daily feeds: list expected files, find missing ones and detect header drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    call_function,
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    lag,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    substr,
    substring,
    transform,
)

from ringledger.functions.dates import parse_strict_iso_date
from ringledger.functions.paths import daily_path, file_name
from ringledger.functions.text import column_name
from ringledger.operators.skew import prefilter_by_keys
from ringledger.sources.csv_files import read_headers

_ISO_DATE_LENGTH = len("yyyy-MM-dd")


def list_expected_files(
    feeds: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the expected ``path`` for each feed and ``file_day`` in the inclusive date range."""
    day_count = max((end_date - start_date).days + 1, 0)
    dates = F.slice(sequence(lit(start_date), lit(end_date)), 1, day_count)
    return feeds.withColumn("file_day", explode(dates)).withColumn(
        "path", daily_path("folder", col("file_day"), "file_suffix")
    )


def find_missing_date_ranges(
    feeds: DataFrame,
    files: DataFrame,
    ledger: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Find each feed's ranges of consecutive days with no file in the landing zone or ledger."""
    missing_files = (
        list_expected_files(feeds, start_date, end_date)
        .withColumn("file_name", file_name("path"))
        .join(files, "path", "left_anti")
        .join(ledger, "file_name", "left_anti")
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("feed_id").orderBy("file_day"))
    return (
        missing_files.withColumn("run", date_sub("file_day", row_number))
        .groupBy("feed_id", "run")
        .agg(
            F.min("file_day").alias("first_day"),
            F.max("file_day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
        )
        .drop("run")
    )


def detect_header_drift(feeds: DataFrame, files: DataFrame) -> DataFrame:
    """Find daily files whose list of column names differs from that of the feed's previous file.

    Files without a readable header are skipped. A feed has at most one file per day, so each
    window partition is bounded by the number of days.
    """
    parsed_paths = _parse_daily_paths(files.select("path"))
    feed_paths = parsed_paths.join(feeds, ["folder", "file_suffix"], "left_semi")
    headers = read_headers(
        prefilter_by_keys(files.select("path", "content"), feed_paths, "path")
    )
    # Drop unreadable headers with explode; a filter would read each file's bytes twice.
    valid_header = explode(array_compact(array(transform("header_cells", column_name))))
    layouts = _parse_daily_paths(headers.select("path", valid_header.alias("layout")))

    window = Window.partitionBy("folder", "file_suffix").orderBy("file_day")
    changes = layouts.withColumns(
        {
            "previous": lag("layout").over(window),
            "previous_day": lag("file_day").over(window),
        }
    ).filter(col("layout") != col("previous"))
    return feeds.join(changes, ["folder", "file_suffix"]).select(
        "feed_id",
        "file_day",
        "previous_day",
        _column_name_difference("layout", "previous").alias("added"),
        _column_name_difference("previous", "layout").alias("removed"),
    )


def _parse_daily_paths(files: DataFrame) -> DataFrame:
    """Parse each path as ``<folder>/<file_day><file_suffix>``, with one row per possible match."""
    folder = call_function("substring_index", col("path"), lit("/"), col("depth"))
    return (
        files.select("*", posexplode(split("path", "/")).alias("depth", "segment"))
        .withColumn(
            "file_day", parse_strict_iso_date(substring("segment", 1, _ISO_DATE_LENGTH))
        )
        .filter((col("depth") > 0) & isnotnull("file_day"))
        .withColumn("folder", folder)
        .withColumn(
            "file_suffix", substr("path", length("folder") + _ISO_DATE_LENGTH + 2)
        )
        .drop("depth", "segment")
    )


def _column_name_difference(left: str, right: str) -> Column:
    return array_join(sort_array(array_except(left, right)), ",")
