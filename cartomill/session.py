"""Spark session setup for the library."""

from __future__ import annotations

import hashlib
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from cartomill.execution import get_checkpoint_dir
from cartomill.files import FileSystemClient
from cartomill.functions import jvm

_REGISTERED_JAR = "spark.cartomill.registeredJar"

# Processing 1 MB of geometries takes seconds, so spread even small shuffles across all cores.
_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


def prepare(spark: SparkSession) -> SparkSession:
    """Register the ``geo_*`` SQL functions if they are not already registered.

    The library's readers and stores call this automatically. Existing session settings are
    not overridden.
    """
    jar_path = spark.conf.get(_REGISTERED_JAR, None)
    if jar_path is None or not FileSystemClient(spark).exists(jar_path):
        for key, value in _DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        spark.conf.set(_REGISTERED_JAR, jvm.register(spark, _get_code_folder(spark)))
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers, for the few jobs that run code there."""
    package_dir = Path(__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            name = module_path.relative_to(package_dir.parent).as_posix()
            zip_file.writestr(zipfile.ZipInfo(name), module_path.read_bytes())
    name = f"cartomill-{hashlib.sha256(archive.getvalue()).hexdigest()[:16]}.zip"
    fs = FileSystemClient(spark)
    archive_path = f"{_get_code_folder(spark)}/{name}"
    if not fs.exists(archive_path):
        fs.publish(archive_path, archive.getvalue())
    if not any(
        added_file.endswith(name) for added_file in spark.sparkContext.listFiles
    ):
        spark.sparkContext.addPyFile(archive_path)


def _get_code_folder(spark: SparkSession) -> str:
    return FileSystemClient(spark).qualified(
        f"{get_checkpoint_dir(spark)}/cartomill/code"
    )
