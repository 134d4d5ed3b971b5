"""Distribute the library to Python workers that do not have it installed."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

import marketlake
from marketlake.sources.files import full_path, write_bytes
from marketlake.sources.scratch import new_scratch_path

_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Send the library's source files to all executors, once per application."""
    package_dir = Path(marketlake.__file__).parent
    # If the package is not a directory, it is in an archive that spark-submit already distributed.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = full_path(spark, new_scratch_path(spark, "library") + ".zip")
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)
