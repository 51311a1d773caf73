"""Spark session settings the jobs are designed for, and shared-folder lookup."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffles, split skewed join partitions,
    # turn joins with a small side into broadcasts once the size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """A checkpoint folder set with ``setCheckpointDir``; remote sessions have none."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except (PySparkNotImplementedError, PySparkAttributeError):
        return None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The location comes from the session's ``spark.checkpoint.dir`` and keeps its
    scheme. Only a session on one machine may do without: it uses its warehouse
    folder. On a cluster each machine would see another folder, so there a missing
    setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not base:
        if not (spark.conf.get("spark.master", "") or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([base.rstrip("/"), *parts])


def staged(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept as Parquet in the shared checkpoint folder.

    Later steps read only the columns they need from the files, so a lost executor
    costs nothing already done. The files go when the application ends.
    """
    spark = df.sparkSession
    folder = shared_dir(spark, "staged", uuid.uuid4().hex)
    df.write.parquet(folder)
    if hasattr(spark, "_jsc"):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
