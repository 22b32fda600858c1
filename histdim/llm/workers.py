"""Making the library importable for the Python workers of a session."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import histdim


def ship_library(spark: SparkSession) -> None:
    """Send the library to the executors, once per session, so that they need no installation of it."""
    context = spark.sparkContext
    if getattr(context, "_histdim_shipped", False):
        return
    package = Path(histdim.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='histdim-library-')}/histdim", "zip", package.parent, package.name)
    context.addPyFile(archive)
    context._histdim_shipped = True


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder that the calling job made itself, wherever the cluster keeps it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
