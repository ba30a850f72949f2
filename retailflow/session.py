"""Session settings and the shared folder that jobs write to.

Jobs never write to a machine-local folder of their own choosing. They write
under the shared folder the cluster names in ``spark.checkpoint.dir`` (the same
folder that ``DataFrame.checkpoint()`` uses), so that every executor, and a
restarted job, sees the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC day boundaries for arrival dates, adaptive
# execution for runtime re-planning (partition coalescing, skew splitting,
# broadcast conversion from real sizes), and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    Raises when the session names none: a cluster must provide one, and tests
    set their own before calling.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        # getCheckpointDir adds a per-application sub-folder; jobs use it too.
        return configured.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options above that are runtime-modifiable."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
