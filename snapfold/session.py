"""Session construction and shared work locations.

Jobs that materialise intermediate tables or cut lineage write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so that a lost executor never loses data that
a later stage needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  AQE coalesces small shuffle outputs and
# splits skewed join partitions at runtime; the session zone is UTC because all
# exchange times are stored as zoneless wall-clock timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "snapfold", master: str | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session has none: work tables must live on storage every
    executor can reach.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext (Spark Connect)
        sc = None
    found = sc.getCheckpointDir() if sc is not None else None
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None) if sc is not None else None
        if not found:
            found = spark.conf.get("spark.checkpoint.dir", None)
        if found and sc is not None:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for work tables"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run of one job."""
    return f"{shared_dir(spark)}/snapfold-work/{label}-{uuid.uuid4().hex[:12]}"
