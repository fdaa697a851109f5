"""Column functions for the paths of delivered files."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, rlike, substring_index


def file_name(path: Column | str) -> Column:
    """Return the path's basename, which is the file's key in the ledger."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def is_csv(path: Column | str) -> Column:
    """Return whether the path has a ``.csv`` extension (case-insensitive)."""
    return rlike(path, lit(r"(?i)\.csv\z"))


def daily_path(
    folder: Column | str, file_date: Column, file_suffix: Column | str
) -> Column:
    """Build the expected path of a feed's file for the given date."""
    return concat(folder, lit("/"), file_date.cast("string"), file_suffix)
