"""Session helpers: the shared work folder, run folders and table paths."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs write tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``. When the session has none,
    falls back to a folder under the SQL warehouse (the cluster's table
    storage) and registers it as the checkpoint directory.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/chartlytics-work"
        spark.sparkContext.setCheckpointDir(folder)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or reuse one."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
