"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for. ANSI mode stays on; every lenient
#: parse in the library uses ``try_*`` functions instead.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Checkpoint files go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: A JSON object may repeat a key; the last value counts, as in the services that read the same bodies.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def builder(master: str | None = None, app_name: str = "lectern", **conf: str) -> SparkSession.Builder:
    """A session builder carrying :data:`RECOMMENDED_CONF` plus ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(key, value)
    return b


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every intermediate table, stream checkpoint and stored collection the jobs
    write without an explicit target lives below it, so that executors on any
    machine can reach it. The setting belongs to the cluster; the library only
    reads it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/lectern/{purpose}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
