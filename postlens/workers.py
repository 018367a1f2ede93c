"""Making the package importable in Python workers.

Pandas UDFs defined here refer to package code, which executors must be
able to import.  A deployment normally installs the package on executors or
passes it with ``--py-files``; when neither was done, the package is zipped
once per application into Spark's own folder for distributed files and sent
with ``addPyFile``, which serves it from the driver process to every executor.
"""

from __future__ import annotations

import os
import zipfile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

import postlens

_SHIPPED: set[str] = set()


def _package_files(root: str):
    for folder, _, files in os.walk(root):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                yield os.path.join(folder, name)


def ensure_importable(spark: SparkSession | None = None) -> None:
    """Ship the package to Python workers unless it is installed there."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    _SHIPPED.add(sc.applicationId)
    pkg_dir = os.path.dirname(os.path.abspath(postlens.__file__))
    if "site-packages" in pkg_dir or "dist-packages" in pkg_dir:
        return
    folder = os.path.join(SparkFiles.getRootDirectory(), "package")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "postlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for f in _package_files(pkg_dir):
            z.write(f, os.path.relpath(f, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
