"""Session settings and the shared work folder.

Jobs that must store intermediate or final tables (snapshots, merges,
iterative searches) write below the cluster's checkpoint folder, which is
read from the running session.  Callers set ``spark.checkpoint.dir`` once
for the cluster; only a session that runs on one machine may leave it out.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs rely on: adaptive execution re-plans joins and coalesces
#: shuffle partitions at runtime, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``RECOMMENDED_CONF`` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A session in local mode without one gets a temporary folder.  On a cluster
    that raises ``RuntimeError``, because executors share no local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="sightline-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "shared folder before running jobs that store tables"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the checkpoint root."""
    return f"{checkpoint_root(spark)}/sightline/{job}/{uuid.uuid4().hex}"
