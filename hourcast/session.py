"""Spark session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "hourcast", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Cluster deployments normally configure the session themselves; the jobs
    only rely on being able to read `spark.checkpoint.dir` when they cut lineage.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set `fallback` only when none is configured."""
    current = checkpoint_dir(spark)
    if current is None:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback
    spark.sparkContext.setCheckpointDir(current)
    return current


def materialize(df):
    """Compute a DataFrame once and cut its lineage.

    Checkpointed to the cluster's shared `spark.checkpoint.dir` when one is
    configured, so later stages (and a lost executor) read the stored copy
    instead of replanning and recomputing a wide plan; otherwise persisted.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        stored = df.checkpoint(eager=True)
        # Spark removes the shuffle files of finished steps once the driver has collected their plans.  A long job of
        # many steps would otherwise keep them all on the workers' disks.
        spark.sparkContext._jvm.java.lang.System.gc()
        return stored
    return df.persist()
