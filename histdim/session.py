"""Session helpers: where jobs may write scratch data, and a recommended session setup.

Jobs that cut lineage or write intermediate tables put them under the shared folder the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the session; only when it is unset (a
local session, as in tests) does the library create a folder of its own.  Every run takes a fresh
sub-folder, so nothing is ever cleared or overwritten between runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def choose_checkpoint_root(current: str | None, configured: str | None, master: str) -> str | None:
    """The folder to use: the context's, else the configured one; ``None`` asks for a local folder.

    On a cluster a missing setting is an error, because executors must all reach the folder and it
    must outlive any one machine.
    """
    if current:
        return current
    if configured:
        return configured
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (for example on HDFS or S3)")
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (a temporary folder only for a local session)."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    root = choose_checkpoint_root(sc.getCheckpointDir(), configured, sc.master)
    if root is None:
        root = tempfile.mkdtemp(prefix="histdim-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's written tables."""
    return f"{checkpoint_root(spark)}/histdim-{label}-{uuid.uuid4().hex[:12]}"


def recommended_builder(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession.Builder:
    """A session builder with the settings the jobs assume: UTC clock, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
