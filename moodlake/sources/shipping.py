"""Distribute this package's source code and model files to the Python workers on the executors."""

from __future__ import annotations

import io
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from moodlake.sources.files import Location
from moodlake.sources.scratch import new_folder

_PACKAGE = "moodlake"


def ship_library(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application."""
    archive_name = f"{_PACKAGE}.zip"
    if any(path.endswith(archive_name) for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
    path = f"{new_folder(spark, 'library')}/{archive_name}"
    Location(spark, path).create(buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def ship_file(spark: SparkSession, path: str) -> str:
    """Distribute a file once to each executor and return the name to look it up by in `SparkFiles`.

    Spark stores all added files in one directory, so the file is staged under a unique name to avoid collisions.
    """
    staged_path = new_folder(spark, "file")
    Location(spark, path).copy_to(staged_path)
    spark.sparkContext.addFile(staged_path)
    return staged_path.rsplit("/", 1)[-1]


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
