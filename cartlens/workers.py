"""Making this package importable in Spark's Python workers.

Row and group functions defined here are pickled by reference, so executors
must be able to import ``cartlens``.  When the package is not installed on
the executors, :func:`ship_package` zips it once per SparkContext and
distributes it with ``SparkContext.addPyFile``, Spark's own mechanism for
shipping Python code.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if getattr(sc, "_cartlens_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cartlens-code-"), "cartlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._cartlens_shipped = True
