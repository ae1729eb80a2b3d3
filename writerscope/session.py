"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution (runtime broadcast of
#: small join sides, skew-join splitting, partition coalescing), UTC
#: session time and Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_DIR_KEY = "spark.writerscope.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "writerscope", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir`` (or the directory already set
    on the context).  Only when neither is set does it fall back to a folder
    under the SQL warehouse, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables, models and snapshots.

    Set ``spark.writerscope.output.dir`` to choose; the default is a folder
    under the SQL warehouse.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/writerscope"


def cut_lineage(df):
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder
    and return the table read back.

    The plan runs once (an eager ``checkpoint()`` runs it twice: once to
    count, once to write), the files survive the loss of an executor, and
    later stages start from real table statistics.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
