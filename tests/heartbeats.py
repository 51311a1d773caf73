"""Gateways and their heartbeats as plain Python values, for tests that count by hand."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from fleetlens.config import ReportParams
from fleetlens.functions.text import strip_unprintable
from fleetlens.plans import maintenance
from fleetlens.plans.gateways import gateway_items
from fleetlens.sources import schemas
from fleetlens.sources.relational import FleetSources

LOCAL = dt.timedelta(hours=-3)
AS_OF = dt.datetime(2024, 1, 31)


def save(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.ALL_SOURCES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def gateways_by_python(spark, base):
    """Facilities of each gateway, and its heartbeats in local time, from the given tables."""
    places, beats = defaultdict(set), defaultdict(set)
    src = FleetSources(spark, base)
    for r in gateway_items(src.gateways, ReportParams()).collect():
        if r.facility_id is not None:
            places[r.gateway_id].add(r.facility_id)
    clean = strip_unprintable(F.col("gateway_id"))
    for r in src.heartbeats.select(clean.alias("gateway_id"), "sent_ms").collect():
        at = maintenance.EPOCH + dt.timedelta(milliseconds=r.sent_ms) if r.sent_ms and r.sent_ms < 10**13 else None
        if at and maintenance.LOG_START <= at <= AS_OF:
            beats[r.gateway_id].add(at + LOCAL)
    outages = {}
    for gateway, times in beats.items():
        ends = [*sorted(times), AS_OF + LOCAL]
        outages[gateway] = [(a, b) for a, b in zip(ends, ends[1:]) if b - a > dt.timedelta(minutes=30)]
    return places, beats, outages
