"""Session helpers: making the package importable on Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Steps that run Python on executors (grouped pandas functions) need the
    package there. Cluster deployments ship it with the application
    (``spark-submit --py-files shelfcast.zip`` or an installed wheel); a
    local session gets it zipped once and added with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    fd, archive = tempfile.mkstemp(prefix="shelfcast-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
