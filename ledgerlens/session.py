"""Spark session defaults and the shared working folder.

Jobs that must persist intermediate state (stream checkpoints, snapshots,
versioned tables, lineage cuts) write below the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be on shared storage,
and a missing setting is an error; only a session in local mode, which has one
machine, gets a temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files a job wrote once nothing references them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "ledgerlens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume.

    ``conf`` entries override the defaults; pass ``spark.checkpoint.dir`` to
    name the shared working folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A session in local mode runs on one machine, so when no folder is named
    a fresh scratch folder is created and set; on a cluster a missing
    setting is an error, never a silent machine-local fallback.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: the job needs a shared folder for "
                "its state; set it on the session or call setCheckpointDir"
            )
        root = tempfile.mkdtemp(prefix="ledgerlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerlens/{name}/{uuid.uuid4().hex}"
