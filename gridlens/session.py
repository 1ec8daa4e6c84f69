"""Spark session helpers: a configured builder and a shared working folder.

Jobs that must cut lineage or stage files write below the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a fresh private folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "gridlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a private temporary folder, which is
    also registered as the checkpoint folder so ``DataFrame.checkpoint()`` works.
    A cluster session without the setting is an error: a machine-local folder is
    not visible to every executor.
    """
    conf = spark.sparkContext.getConf()
    configured = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id in _LOCAL_DIRS:
        return _LOCAL_DIRS[app_id]
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    base = tempfile.mkdtemp(prefix="gridlens-")
    spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    _LOCAL_DIRS[app_id] = base
    return base


def fresh_name(name: str) -> str:
    """``name`` with a random ending that no other file or folder has."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{fresh_name(name)}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder if Spark has none yet."""
    root = checkpoint_root(spark)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
