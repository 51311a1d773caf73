"""Streaming form of the gateway outage report.

Gateway items arrive as files in any order and batch size. Each micro-batch is
reduced to its number of offline items per facility and heartbeat minute, which
add up across batches to the report. The checkpoint holds the source offsets, and
a batch that is run again replaces its own counts, so a stopped job resumes
without losing or repeating items.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import ReportParams
from fleetlens.operators import aggregates
from fleetlens.plans import gateways
from fleetlens.plans.sinks import dataset_key
from fleetlens.outputs import read_folder
from fleetlens.session import shared_dir
from fleetlens.sources import schemas
from fleetlens.sources.relational import stream_glob
from fleetlens.streaming import batches

COUNTS_SCHEMA = "facility_id bigint, heartbeat_at timestamp_ntz, items bigint"


def read_gateway_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Gateway items as a stream of Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.GATEWAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_gateway_outage_stream(
    spark: SparkSession,
    source_path: str,
    work_dir: str,
    params: ReportParams | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Count the offline items of every batch available now, then stop."""
    params = params or ReportParams()
    batches.run_stream(
        read_gateway_stream(spark, source_path, max_files_per_trigger),
        lambda items: aggregates.outage_minute_counts(gateways.outage_heartbeats(items, params)),
        f"{work_dir}/counts",
        f"{work_dir}/checkpoint",
    )


def read_outage_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The outage report over all batches so far."""
    counts = read_folder(spark, f"{work_dir}/counts", COUNTS_SCHEMA)
    totals = counts.groupBy("facility_id", "heartbeat_at").agg(F.sum("items").alias("items"))
    return aggregates.outage_times_by_facility(totals).select("facility_id", "outage_times")


def gateway_outage_stream(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, params: ReportParams | None = None
) -> DataFrame:
    """Run the streaming outage report over the gateway export and read its table."""
    # Without a work folder, each call streams the current data from scratch into
    # a folder of its own; pass ``work_dir`` to resume from an earlier run.
    work = work_dir or shared_dir(spark, "fleetlens", "gateway_outage_stream", dataset_key(base_dir), uuid.uuid4().hex)
    run_gateway_outage_stream(spark, stream_glob(base_dir, "gateways"), work, params)
    return read_outage_table(spark, work)
