"""Make this library importable in the executors' Python workers."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from pricetide.sources import filesystem
from pricetide.sources.scratch import get_shared_folder

_shipped_applications: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_applications:
            return
        path = f"{filesystem.TemporaryFolder(spark, get_shared_folder(spark)).path}/pricetide-code.zip"
        filesystem.write_bytes(spark, path, _zip_modules())
        sc.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_applications.add(sc.applicationId)


def _zip_modules() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
