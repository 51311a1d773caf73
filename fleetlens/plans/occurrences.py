"""Maintenance occurrences: street-light faults still open after several days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import ReportParams
from fleetlens.functions import timefns
from fleetlens.operators import aggregates, filters, joins
from fleetlens.sources.relational import FleetSources


def occurrence_rows(src: FleetSources) -> DataFrame:
    return joins.occurrence_join(src.occurrences, src.assets, src.diagnostics, src.lookups)


def open_light_occurrences(src: FleetSources, params: ReportParams) -> DataFrame:
    return filters.open_occurrence_filter(
        occurrence_rows(src), params.as_of, min_age_days=params.occurrence_min_age_days
    )


def aged_open_occurrences(src: FleetSources, params: ReportParams) -> DataFrame:
    """Distinct (asset_id, created_local, diagnostic) of open street-light faults
    diagnosed as a probable light defect and raised at least five days ago."""
    return aggregates.distinct_occurrences(open_light_occurrences(src, params), params.offset_hours)


def format_timestamps(occurrences: DataFrame, offset_hours: float) -> DataFrame:
    """Local creation time of each occurrence as text, to the second and day-first."""
    offset_micros = int(round(offset_hours * 3600 * 1_000_000))
    shifted = F.timestamp_add("MICROSECOND", F.lit(offset_micros), F.col("created_at"))
    minute = timefns.local_minute(F.col("created_at"), offset_hours)
    return occurrences.select(
        F.col("id").alias("occurrence_id"),
        timefns.second_text(shifted).alias("created_local"),
        timefns.day_first_minute_text(minute).alias("created_day_first"),
    )
