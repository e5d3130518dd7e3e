"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import strata

_ARCHIVE = "strata-package.zip"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Tasks that run Python import it from there, so it need not be installed on the
    executors' machines.
    """
    sc = spark.sparkContext
    if any(str(f).endswith(_ARCHIVE) for f in sc.listFiles):
        return
    root = os.path.dirname(os.path.abspath(strata.__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(root):
            for name in sorted(n for n in names if n.endswith(".py")):
                path = os.path.join(folder, name)
                archive.write(path, os.path.join("strata", os.path.relpath(path, root)))
    target = os.path.join(tempfile.mkdtemp(prefix="strata-package-"), _ARCHIVE)
    with open(target, "wb") as f:
        f.write(packed.getvalue())
    sc.addPyFile(target)
