"""Spark session defaults and the shared work folder of writing jobs."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

from shelfcast.plans.storage import FileSystem

# Settings every job in this library is written against.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfcast",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (roughly total shuffle bytes / 128 MB); AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def suggested_shuffle_partitions(shuffle_bytes: int, cores: int,
                                 target_bytes: int = 256 * 1024 * 1024) -> int:
    """Shuffle partitions so each holds about ``target_bytes`` and every core has work.

    AQE coalesces small partitions at run time, so erring high is cheap; too
    few partitions spill. Pass the result as ``shuffle_partitions``.
    """
    return max(cores * 2, -(-shuffle_bytes // target_bytes))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Writing jobs keep their tables, staging folders and progress markers
    under it, so every executor and a restarted driver see the same files.
    When the setting is missing and Spark runs in local mode, a fresh private
    folder is created and registered; on a cluster a missing setting is an
    error, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="shelfcast-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/shelfcast/{job}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (``mapInPandas``, UDFs).

    The package is zipped into the shared work folder and added with
    ``addPyFile`` once per SparkContext; when the package is installed on
    every node this is harmless.
    """
    sc = spark.sparkContext
    if getattr(sc, "_shelfcast_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".json", ".sql")):
                    full = os.path.join(folder, name)
                    arc = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, arc)
    target = f"{checkpoint_root(spark)}/shelfcast/lib/shelfcast-{uuid.uuid4().hex[:12]}.zip"
    FileSystem(spark).write_bytes(target, buffer.getvalue())
    sc.addPyFile(target)
    sc._shelfcast_shipped = True
