"""Session settings and the shared work folder.

Jobs that write tables (the warehouse stages, streaming checkpoints) place
them under the folder the cluster names in ``spark.checkpoint.dir``, which must
be shared storage visible to every executor. A session without that setting
only gets a private folder when it runs in local mode, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every marketlake session wants: UTC clocks, ANSI arithmetic (so an
# overflow fails loudly instead of wrapping), adaptive execution with skew
# handling and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Validation projects many aliased expressions per row; inferring constraints
    # over them costs seconds per plan and buys nothing for these plans.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.constraintPropagation.enabled",
                "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.parquet.outputTimestampType"):
        spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh private folder,
    which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        return root
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="marketlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    if context is not None:
        context.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/marketlake/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
