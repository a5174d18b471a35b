"""Make this package importable in the Python workers of a session."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wordcast.runtime import files
from wordcast.runtime.scratch import get_scratch_root

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        folder = files.create_temp_folder(
            spark, get_scratch_root(spark), "wordcast-code"
        )
        path = files.join_path(folder, "wordcast-modules.zip")
        files.write_text_atomic(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
