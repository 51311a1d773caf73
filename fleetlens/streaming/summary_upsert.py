"""Keep the latest daily summary per activator as summaries stream in.

Each micro-batch is reduced to the greatest (created_at, report_id) row per
activator and written to a folder of its own. Reading takes the greatest row over
all batches, so late rows lose against newer ones in whatever order they come. A
batch that is run again after a failure replaces its own rows only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.functions import jsonfields
from fleetlens.plans.sinks import dataset_key
from fleetlens.outputs import read_folder
from fleetlens.session import shared_dir
from fleetlens.sources.relational import stream_glob
from fleetlens.sources import schemas
from fleetlens.streaming import batches

TARGET_SCHEMA = "activator_id string, report_id bigint, created_at timestamp_ntz, report string"


def qualifying_daily_rows(summaries: DataFrame) -> DataFrame:
    """Rows whose report is a JSON object of type exactly 'DAILY' with a string id."""
    key = jsonfields.typed_report_key(F.col("report"), config.DAILY_REPORT_TYPE)
    return summaries.select(key.alias("activator_id"), "report_id", "created_at", "report").where(
        F.col("activator_id").isNotNull()
    )


def latest_per_activator(rows: DataFrame) -> DataFrame:
    """Greatest (created_at, report_id) row per activator."""
    best = F.max(F.struct("created_at", "report_id", "report"))
    return rows.groupBy("activator_id").agg(best.alias("b")).select(
        "activator_id", "b.report_id", "b.created_at", "b.report"
    )


def run_daily_summary_upsert(
    spark: SparkSession, source_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the latest rows of every batch available now, then stop."""
    reader = spark.readStream.schema(schemas.SUMMARIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    batches.run_stream(
        reader.parquet(source_path),
        lambda rows: latest_per_activator(qualifying_daily_rows(rows)),
        f"{work_dir}/latest",
        f"{work_dir}/checkpoint",
    )


def read_latest_summaries(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest daily summary per activator over all batches so far."""
    return latest_per_activator(read_folder(spark, f"{work_dir}/latest", TARGET_SCHEMA))


def daily_summary_upsert_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the upsert stream over the summaries and read the latest rows."""
    # Without a work folder, each call streams the current data from scratch into
    # a folder of its own; pass ``work_dir`` to resume from an earlier run.
    work = work_dir or shared_dir(spark, "fleetlens", "daily_summary_upsert", dataset_key(base_dir), uuid.uuid4().hex)
    run_daily_summary_upsert(spark, stream_glob(base_dir, "summaries"), work)
    return read_latest_summaries(spark, work)
