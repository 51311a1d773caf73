"""Aggregations of the report: outage times per facility and distinct occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import timefns


def outage_minute_counts(outages: DataFrame) -> DataFrame:
    """(facility_id, heartbeat_at, items): offline items per facility and minute.

    A plain count with map-side combine; it bounds every later per-facility
    list by the number of distinct minutes, not by the number of gateways.
    """
    return outages.groupBy("facility_id", "heartbeat_at").agg(F.count(F.lit(1)).alias("items"))


def outage_times_by_facility(minute_counts: DataFrame) -> DataFrame:
    """(facility_id, outage_times): minutes as 'yyyy-MM-dd HH:mm', ascending,
    joined by ', ', each repeated once per offline item on that minute."""
    minute = timefns.minute_text(F.col("heartbeat_at"))
    again = F.repeat(F.concat(F.lit(", "), minute), (F.col("items") - 1).cast("int"))
    pairs = F.array_sort(F.collect_list(F.struct("heartbeat_at", F.concat(minute, again).alias("text"))))
    return minute_counts.groupBy("facility_id").agg(F.array_join(pairs["text"], ", ").alias("outage_times"))


def distinct_outage_minutes(minute_counts: DataFrame) -> DataFrame:
    """(facility_id, outage_minutes): ascending array of distinct outage minutes."""
    return minute_counts.groupBy("facility_id").agg(
        F.array_sort(F.collect_list("heartbeat_at")).alias("outage_minutes")
    )


def distinct_occurrences(occurrence_rows: DataFrame, offset_hours: float) -> DataFrame:
    """Distinct (asset_id, created_local, diagnostic), created_local being the local
    creation time to the second; NULLs compare equal for distinctness."""
    shifted = F.timestamp_add(
        "MICROSECOND", F.lit(int(round(offset_hours * 3600 * 1_000_000))), F.col("created_at")
    )
    return occurrence_rows.select(
        "asset_id", timefns.second_text(shifted).alias("created_local"), "diagnostic"
    ).distinct()
