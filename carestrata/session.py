"""Spark session and shared workspace.

Jobs write their outputs (stage tables, models, reports, stream checkpoints) under one shared
folder.  On a cluster that folder is the one the cluster names in ``spark.checkpoint.dir`` (or
``carestrata.workspace`` when set), so every executor and a restarted driver see the same
files.  Only a local session without either setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "carestrata.workspace"


def build_session(app: str = "carestrata", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    if not v:
        v = spark.sparkContext.getConf().get(key, None)
    return v or None


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for outputs: ``carestrata.workspace``, else ``spark.checkpoint.dir``.

    A local session with neither gets a temporary folder, which is also set as its checkpoint
    folder; a cluster session with neither is an error, as a machine-local folder would not be
    shared.
    """
    root = _conf(spark, WORKSPACE_CONF) or _conf(spark, "spark.checkpoint.dir")
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or carestrata.workspace) to a shared folder")
        root = tempfile.mkdtemp(prefix="carestrata-")
        spark.conf.set(WORKSPACE_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace_root(spark), "carestrata", *parts])
