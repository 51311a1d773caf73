"""Gateway heartbeats: classification, outages per facility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import ReportParams
from fleetlens.functions import classify, numeric, text, timefns
from fleetlens.operators import aggregates, filters


def gateway_items(gateways: DataFrame, params: ReportParams) -> DataFrame:
    """One row per gateway item, classified.

    ``gateway_id`` is cleaned of unprintable characters (``raw_gateway_id``
    keeps the original). ``facility_id`` is the facility text read as a whole
    number (NULL for 'n/a', empty, fractional or missing text; the raw text is
    ``facility_text``). ``heartbeat_at`` is the local minute of the last
    heartbeat, and ``connected`` says whether it is recent enough. ``network`` and
    ``hardware`` are kept where the items have them.
    """
    heartbeat = timefns.epoch_ms_to_local_minute(F.col("health_check_ms"), params.offset_hours)
    return gateways.select(
        F.col("gateway_id").alias("raw_gateway_id"),
        text.strip_unprintable(F.col("gateway_id")).alias("gateway_id"),
        F.col("facility_id").alias("facility_text"),
        numeric.whole_number(text.strip_unprintable(F.col("facility_id"))).alias("facility_id"),
        "health_check_ms",
        heartbeat.alias("heartbeat_at"),
        *[name for name in ("network", "hardware") if name in gateways.columns],
    ).withColumn(
        "connected",
        classify.gateway_connected(
            F.col("heartbeat_at"), params.as_of, params.offset_hours, params.gateway_max_age_minutes
        ),
    )


def outage_heartbeats(gateways: DataFrame, params: ReportParams) -> DataFrame:
    """(facility_id, heartbeat_at) of offline items that have both."""
    return (
        filters.offline_gateway_filter(gateway_items(gateways, params))
        .where(F.col("facility_id").isNotNull() & F.col("heartbeat_at").isNotNull())
        .select("facility_id", "heartbeat_at")
    )


def gateway_outage_report(gateways: DataFrame, params: ReportParams) -> DataFrame:
    """Per facility, the heartbeat minutes of its offline gateway items.

    One row per facility with at least one offline item that has a heartbeat;
    ``outage_times`` lists the minutes ascending, once per item. Items are
    first counted per (facility, minute) with a map-side combine, so only
    distinct minutes reach the per-facility list.
    """
    counts = aggregates.outage_minute_counts(outage_heartbeats(gateways, params))
    return aggregates.outage_times_by_facility(counts).select(
        F.col("facility_id").cast("bigint"), "outage_times"
    )


def facility_outage_minutes(gateways: DataFrame, params: ReportParams) -> DataFrame:
    """(facility_id, outage_minutes): distinct outage minutes per facility, ascending."""
    counts = aggregates.outage_minute_counts(outage_heartbeats(gateways, params))
    return aggregates.distinct_outage_minutes(counts)
