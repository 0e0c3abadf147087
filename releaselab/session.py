"""Session settings and shared storage locations.

The library never picks a machine-local folder on its own: checkpoints and
written intermediate tables go under the folder the cluster names in
``spark.checkpoint.dir`` (or ``releaselab.storage.dir`` when set).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are written for: adaptive execution (runtime broadcast
#: choice, partition coalescing, skew-join splitting), UTC session time and
#: ANSI SQL semantics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "releaselab",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder already registered with the SparkContext, else the
    ``spark.checkpoint.dir`` setting. On a cluster it raises when neither is
    set, because a machine-local folder would lose data when executors are
    lost; only a single-machine ``local`` session gets a fresh folder of its
    own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="releaselab-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def storage_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (stored tables, quarantine, exports)."""
    configured = spark.conf.get("releaselab.storage.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/releaselab-store"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so a run never touches another's output."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
