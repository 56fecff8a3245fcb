"""Spark session and shared-folder helpers.

Jobs that cut lineage (checkpoints) or stage intermediate tables write below the
session's checkpoint folder, which on a cluster is a shared file system.  The folder is
read from the session; it is only set here when the session has none (local runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "postlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and shuffle sizes at run time and splits skewed
    join partitions; the session time zone is pinned to UTC so day buckets never depend
    on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="postlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder; unique when no name parts are given."""
    root = ensure_checkpoint_dir(spark)
    if not parts:
        parts = (f"postlens-{uuid.uuid4().hex}",)
    return "/".join([root, *parts])


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the shared folder and read again, which cuts their lineage."""
    path = shared_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))


_SHIPPED_ATTR = "_postlens_shipped"


def ensure_importable(spark: SparkSession) -> None:
    """Make this package importable in Python tasks (as ``--py-files`` would).

    Jobs that run NumPy or Arrow code inside tasks pickle functions of this package by
    reference, so executors need the package.  Once per application, a zip of it is handed
    to Spark, which serves it from the driver to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="postlens-package-"), "postlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    setattr(sc, _SHIPPED_ATTR, True)
