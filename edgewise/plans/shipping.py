"""Distribute this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from edgewise.plans.scratch import new_scratch_path
from edgewise.sources.folders import Folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "edgewise-sources.zip"

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application. Call before tasks that import it.

    A package loaded from an archive is skipped, as ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, new_scratch_path(spark, "sources"))
    folder.write(_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile((folder / _ARCHIVE_NAME).uri)
    _shipped_app_ids.add(sc.applicationId)
