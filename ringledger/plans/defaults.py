"""Default parameters and output locations for the plans."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from ringledger.sinks.warehouse import Warehouse
from ringledger.sources.tables import table_path
from ringledger.storage import new_work_folder

# The morning run time, and the preceding date range whose files are still in the landing zone.
RUN_TIME = datetime(2027, 1, 5, 7, 42)
RUN_DATE = RUN_TIME.date()
FIRST_OPEN_DAY = date(2026, 12, 26)
LAST_OPEN_DAY = date(2027, 1, 4)


def create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create an isolated warehouse initialized from the call table and ledger in ``data_dir``."""
    return Warehouse.adopt(
        spark,
        new_work_folder(spark, "warehouse"),
        calls=table_path(data_dir, "call_logs"),
        ledger=table_path(data_dir, "imported_files"),
    )


def export_folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_work_folder(spark, "exports")
