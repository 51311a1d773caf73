"""Gateway outages kept current while heartbeats stream in.

Heartbeats of a gateway that follow each other closely enough form a session, and an
outage is what lies between two sessions or after the last. Each batch of heartbeats is
merged with the sessions known so far, and the result is written to a folder of its own,
under the next number: a late heartbeat extends a session, opens one or joins two,
however late it comes. So the table grows with the outages, not with the heartbeats.
A batch that runs again after a failure changes nothing, as its heartbeats lie in
sessions already.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import ReportParams
from fleetlens.outputs import latest_number, read_folder, replace_folder
from fleetlens.plans.maintenance import LOG_START, heartbeats_in_period, local_millis, outage_rows
from fleetlens.plans.sinks import dataset_key
from fleetlens.session import shared_dir
from fleetlens.sources import schemas
from fleetlens.sources.relational import stream_glob

SESSIONS_SCHEMA = "gateway_id string, first_ms bigint, last_ms bigint"
#: What a batch takes in at most, unless a single file is larger.
BATCH_BYTES = 2**30
ROWS_PER_TASK = 500_000
#: Up to so many partitions Spark writes a shuffle straight to files; for more, tasks hold their rows in memory first.
MOST_TASKS = 200


def merge_sessions(spans: DataFrame, limit_ms: float) -> DataFrame:
    """Join up the spans of each gateway that overlap or lie no further apart than the limit."""
    order = Window.partitionBy("gateway_id").orderBy("first_ms")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opening = spans.withColumns(
        {"before_ms": F.max("last_ms").over(before), "end_ms": F.max("last_ms").over(whole)}
    ).where(F.col("before_ms").isNull() | (F.col("first_ms") - F.col("before_ms") > limit_ms))
    # A session ends with the last heartbeat before the next one opens.
    return opening.select("gateway_id", "first_ms", F.coalesce(F.lead("before_ms").over(order), "end_ms").alias("last_ms"))


def _take_in(log: DataFrame, table_dir: str, params: ReportParams, log_start: dt.datetime) -> None:
    """Merge a batch of the log with the sessions known so far.

    The rows are dealt out by their number, so a task sorts about as many in a long log as in a short one.
    """
    latest = latest_number(log.sparkSession, table_dir)
    known = read_folder(log.sparkSession, f"{table_dir}/{latest}", SESSIONS_SCHEMA)
    tasks = min((known.count() + log.count()) // ROWS_PER_TASK + 1, MOST_TASKS)
    beats = heartbeats_in_period(log, params, log_start).select("gateway_id", "sent_ms", "sent_ms")
    spans = known.union(beats).repartition(tasks, "gateway_id")
    replace_folder(merge_sessions(spans, params.gateway_max_age_minutes * 60_000), f"{table_dir}/{latest + 1}")


def run_live_outages(
    spark: SparkSession,
    source_path: str,
    work_dir: str,
    params: ReportParams | None = None,
    log_start: dt.datetime = LOG_START,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in the heartbeats available now, then stop; heartbeats after the report clock are ignored."""
    params = params or ReportParams()
    reader = spark.readStream.schema(schemas.HEARTBEATS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    query = (
        reader.parquet(source_path)
        .writeStream.option("checkpointLocation", f"{work_dir}/progress")
        .foreachBatch(lambda log, _: _take_in(log, f"{work_dir}/sessions", params, log_start))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_live_outages(spark: SparkSession, work_dir: str, params: ReportParams | None = None) -> DataFrame:
    """The outages as known now, the open ones included."""
    params = params or ReportParams()
    now = F.lit(local_millis(params.as_of, params))
    order = Window.partitionBy("gateway_id").orderBy("first_ms")
    table = f"{work_dir}/sessions"
    gaps = (
        read_folder(spark, f"{table}/{latest_number(spark, table)}", SESSIONS_SCHEMA)
        .select("gateway_id", F.col("last_ms").alias("sent_ms"), F.lead("first_ms").over(order).alias("next_ms"))
        .withColumn("until_ms", F.coalesce("next_ms", now))
    )
    limit = params.gateway_max_age_minutes * 60_000
    return outage_rows(gaps.withColumn("down", F.col("until_ms") - F.col("sent_ms") > limit))


def live_gateway_outages(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, params: ReportParams | None = None
) -> DataFrame:
    """Stream the heartbeat log and read the table of outages.

    Pass ``work_dir`` to go on from an earlier run; without it each call starts afresh.
    """
    work = work_dir or shared_dir(spark, "fleetlens", "live_gateway_outages", dataset_key(base_dir), uuid.uuid4().hex)
    run_live_outages(spark, stream_glob(base_dir, "heartbeats"), work, params)
    return read_live_outages(spark, work, params)
