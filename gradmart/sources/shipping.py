"""Distribute the library to executors that do not have it installed."""

from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from gradmart.sources.files import SharedPath
from gradmart.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors, once per application. Call this before creating a UDF."""
    # If the package is not a directory, it was already shipped as an archive via --py-files.
    if spark.sparkContext not in _SHIPPED_CONTEXTS and _PACKAGE_DIR.is_dir():
        with BytesIO() as buffer:
            with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
                for module in _PACKAGE_DIR.rglob("*.py"):
                    archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
            archive_path = SharedPath(spark, f"{scratch_folder(spark, 'library')}.zip")
            archive_path.create(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri())
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
