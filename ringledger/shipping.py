"""Make this package importable in Python tasks, wherever the executors were started."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from ringledger.storage import Location, new_work_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` has already shipped it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    target = Location(spark, f"{new_work_folder(spark, 'code')}/{uuid.uuid4().hex}.zip")
    target.create(zip_buffer.getvalue())
    sc.addPyFile(target.qualified())
    _shipped_contexts.add(sc)
