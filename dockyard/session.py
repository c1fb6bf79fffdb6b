"""Spark session settings the jobs rely on, and work folders.

The jobs need the session time zone pinned to UTC only for display: every
timestamp they parse carries an explicit UTC offset.  Adaptive execution
(runtime broadcast, partition coalescing, skew-join splitting) is enabled.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "dockyard") -> SparkSession:
    """A local session with the settings above, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("DOCKYARD_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session names none, a local run or a test gets a fresh local
    folder; a cluster, whose machines would not see it, gets an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current and not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = current or tempfile.mkdtemp(prefix="dockyard-checkpoints-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a new work folder and read from there: several uses compute them once and read only their columns."""
    path = new_work_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


_SHIPPED_FLAG = "spark.dockyard.packageShipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``'s executors.

    Jobs that run Python on executors (file moves, the streaming first-delivery
    state) call this; it zips the package once per session and adds it with
    ``addPyFile``, so executors need no separate installation.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="dockyard-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "dockyard"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="dockyard")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
