"""Session settings and shared storage locations.

All trip rules are defined on UTC calendar days and hours, so jobs pin the
session time zone to UTC before building expressions such as ``to_date`` or
``hour``.

Jobs that persist tables (landing, daily trips, history, staging, models) write
below a shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir`` (visible to every executor). Only a local-mode
session without that setting gets a fresh private folder, as tests do.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "triplens.warehouse.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (trip dates and hours are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="triplens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables this library writes.

    ``triplens.warehouse.dir`` wins when set; otherwise a ``triplens``
    folder next to the session's checkpoint data.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/triplens"


def dataset_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stable folder for table ``name`` derived from the input folder ``tables_dir``.

    Different input folders never share an output table; reruns on the same
    input reuse (and overwrite partitions of) the same table.
    """
    import hashlib

    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{warehouse_dir(spark)}/{tag}/{name}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the warehouse."""
    return f"{warehouse_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def version_name() -> str:
    """A name for a new version of a table; names sort by time."""
    return f"{dt.datetime.now(dt.timezone.utc):v%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any storage scheme works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders directly below ``root`` whose write was committed."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [f.getPath().getParent().toString() for f in found or []]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging copies), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(conf).delete(hpath, True)
