"""Make the package importable on Spark's Python workers."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from churnhouse.operators.execution import is_local_mode, get_shared_dir
from churnhouse.sources.filesystem import FileSystem

_PACKAGE_DIR = Path(__file__).absolute().parents[1]
_ARCHIVE_NAME = "churnhouse-modules.zip"
_distribution_lock = threading.Lock()


def distribute_modules(spark: SparkSession) -> None:
    """Add the package to the workers' ``PYTHONPATH`` in local mode. On a cluster, ship a zip once per application."""
    sc = spark.sparkContext
    with _distribution_lock:
        if is_local_mode(spark):
            python_paths = [
                *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
                str(_PACKAGE_DIR.parent),
            ]
            sc.environment["PYTHONPATH"] = os.pathsep.join(
                dict.fromkeys(filter(None, python_paths))
            )
        elif not any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            path = f"{get_shared_dir(spark)}/{_ARCHIVE_NAME}"
            FileSystem(spark, path).create_bytes(path, _build_archive())
            sc.addPyFile(path)


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
