"""Distribute the library to executors so that Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import SparkSession

from sillon.sources.folders import Location, create_app_temp_dir

_PACKAGE_DIR = Path(__file__).parent

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and ship them to the executors, once per application.

    Operators call this before running Python code in tasks. It is a no-op if the library was loaded from an
    archive (e.g. via ``--py-files``), since the executors already have it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        temp_dir = Location(spark, create_app_temp_dir(spark, "code"))
        temp_dir.write_note("sillon-tasks.zip", buffer.getvalue())
        sc.addPyFile(quote((temp_dir / "sillon-tasks.zip").uri(), safe=":/@"))
        _shipped_app_ids.add(sc.applicationId)
