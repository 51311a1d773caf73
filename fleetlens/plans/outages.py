"""What gateway outages have in common: whole sites in the dark, common causes, the fleet's worst moments.

Every outage begins and ends at a heartbeat. Before anything is put in order, what
changes at one moment is added up, so an ordered group has at most one row per moment
of the log's period, however many gateways a facility or operator has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import ReportParams
from fleetlens.functions import timefns
from fleetlens.operators.ordering import running_totals
from fleetlens.plans.gateways import gateway_items
from fleetlens.plans.maintenance import DAY_MS, LOG_START, gateway_places, heartbeat_gaps, local_millis, local_time
from fleetlens.session import staged
from fleetlens.sources.relational import fleet_sources

#: Entries of a quantile sketch per level; ranks are then off by about 0.15 % of the values.
SKETCH_SIZE = 4000


def _changes(*changes: tuple[Column, int, int]) -> Column:
    """(moment, change of gateways monitored, change of gateways down) for each pair that has a moment."""
    names = ("ms", "monitored", "down")
    parts = [F.struct(at.alias("ms"), *[F.lit(x).alias(n) for x, n in zip(counts, names[1:])]) for at, *counts in changes]
    return F.filter(F.array(*parts), lambda change: change["ms"].isNotNull())


def _gap_changes() -> Column:
    """A gateway counts as monitored from its first heartbeat, and as down from an outage's start until its end."""
    return _changes(
        (F.when(F.col("first"), F.col("sent_ms")), 1, 0),
        (F.when(F.col("down"), F.col("sent_ms")), 0, 1),
        (F.when(F.col("down"), F.col("next_ms")), 0, -1),
    )


def facility_blackouts(
    spark: SparkSession, base_dir: str, params: ReportParams | None = None, log_start: dt.datetime = LOG_START
) -> DataFrame:
    """When a facility had no working gateway at all, so that none of its sensors could report.

    One row per facility and unbroken span, with the number of ``gateways`` monitored
    when it began. A span that still lasts has no end.
    """
    src, params = fleet_sources(spark, base_dir), params or ReportParams()
    gaps = heartbeat_gaps(src, params, log_start).where("first or down").select("gateway_id", F.inline(_gap_changes()))
    moments = (
        gaps.join(gateway_places(src, params), "gateway_id")
        .groupBy("facility_id", "ms")
        .agg(F.sum("monitored").alias("monitored"), F.sum("down").alias("down"))
    )
    order = Window.partitionBy("facility_id").orderBy("ms")
    totals = moments.select(
        "facility_id", "ms", F.sum("monitored").over(order).alias("gateways"), F.sum("down").over(order).alias("down")
    ).withColumn("dark", F.col("gateways") == F.col("down"))
    turns = totals.withColumn("before", F.lag("dark", 1, False).over(order)).where("dark <> before")
    end = F.lit(local_millis(params.as_of, params))
    return (
        turns.withColumn("end_ms", F.lead("ms").over(order))
        .where("dark")
        .select(
            "facility_id",
            local_time("ms").alias("started_at"),
            local_time("end_ms").alias("ended_at"),
            ((F.coalesce("end_ms", end) - F.col("ms")) / 60_000).alias("minutes"),
            "gateways",
        )
    )


def common_cause_outages(
    spark: SparkSession,
    base_dir: str,
    params: ReportParams | None = None,
    log_start: dt.datetime = LOG_START,
    apart_minutes: int = 30,
) -> DataFrame:
    """Outages of two or more gateways that began together at one facility and network operator.

    An outage belongs with the one before if it starts at most ``apart_minutes`` later,
    so a group may last longer. Items without a facility or operator are left out.
    """
    src, params = fleet_sources(spark, base_dir), params or ReportParams()
    pair = ["facility_id", "operator"]
    places = gateway_places(src, params, F.col("network.operator").alias("operator")).where("operator is not null")
    gaps = staged(heartbeat_gaps(src, params, log_start).where("first or down").join(places, "gateway_id"))
    monitored = gaps.where("first").groupBy(pair).agg(F.count(F.lit(1)).alias("monitored_gateways"))
    outages = gaps.where("down").groupBy(*pair, "sent_ms", "gateway_id").agg(F.max(F.isnull("next_ms")).alias("open"))
    order = Window.partitionBy(pair).orderBy("sent_ms")
    opens = F.coalesce(F.col("sent_ms") - F.lag("sent_ms").over(order) > apart_minutes * 60_000, F.lit(True))
    starts = (
        outages.select(*pair, "sent_ms")
        .distinct()
        .withColumn("opened_ms", F.when(opens, F.col("sent_ms")))
        .withColumn("first_ms", F.max("opened_ms").over(order))
    )
    return (
        outages.join(starts, [*pair, "sent_ms"])
        .groupBy(*pair, "first_ms", "gateway_id")
        .agg(F.max("sent_ms").alias("last_ms"), F.max("open").alias("open"))
        .groupBy(*pair, "first_ms")
        .agg(F.max("last_ms").alias("last_ms"), F.count(F.lit(1)).alias("gateways"), F.count_if("open").alias("open_gateways"))
        .where("gateways > 1")
        .join(monitored, pair)
        .select(
            *pair,
            local_time("first_ms").alias("first_started_at"),
            local_time("last_ms").alias("last_started_at"),
            "gateways",
            "open_gateways",
            "monitored_gateways",
        )
    )


def gateway_outage_peaks(
    spark: SparkSession, base_dir: str, params: ReportParams | None = None, log_start: dt.datetime = LOG_START
) -> DataFrame:
    """Each local day's worst moment: when most gateways of the fleet were down at once, and how many.

    ``gateways_heard`` counts those with a heartbeat up to the end of the day.
    """
    src, params = fleet_sources(spark, base_dir), params or ReportParams()
    gaps = staged(heartbeat_gaps(src, params, log_start).where("first or down"))
    # Every day begins with a moment of no change, which carries over who was down before.
    first_day, end = local_millis(log_start, params) // DAY_MS, local_millis(params.as_of, params)
    days = spark.range(first_day, (end - 1) // DAY_MS + 1).withColumnRenamed("id", "day")
    midnights = days.select((F.col("day") * DAY_MS).alias("ms"), F.lit(0).alias("monitored"), F.lit(0).alias("down"))
    moments = (
        gaps.select(F.inline(_gap_changes()))
        .unionByName(midnights)
        .groupBy("ms")
        .agg(F.sum("monitored").alias("monitored"), F.sum("down").alias("down"))
        .withColumn("day", timefns.floor_div(F.least("ms", F.lit(end - 1)), DAY_MS))  # the clock's own moment opens no day
    )
    totals = running_totals(moments, [F.asc("ms")], {"gateways": F.col("monitored"), "total": F.col("down")})
    worst = F.max(F.struct("total", (-F.col("ms")).alias("negated"))).alias("worst")
    return (
        totals.groupBy("day")
        .agg(worst, F.max("gateways").alias("gateways_heard"))
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
            F.col("worst.total").alias("peak_down"),
            F.when(F.col("worst.total") > 0, local_time(-F.col("worst.negated"))).alias("peak_at"),
            "gateways_heard",
        )
    )


def heartbeat_interval_sketches(
    spark: SparkSession, base_dir: str, params: ReportParams | None = None, log_start: dt.datetime = LOG_START
) -> DataFrame:
    """Per gateway model and local day, a mergeable quantile sketch of the milliseconds between heartbeats.

    A day's sketches can be kept, and longer periods profiled from them without the log.
    """
    src, params = fleet_sources(spark, base_dir), params or ReportParams()
    gaps = heartbeat_gaps(src, params, log_start).where("next_ms is not null")
    models = gateway_items(src.gateways, params).select("gateway_id", "hardware.model").distinct()
    return (
        gaps.join(models, "gateway_id", "left")
        .groupBy("model", timefns.floor_div(F.col("next_ms"), DAY_MS).alias("day"))
        .agg(F.kll_sketch_agg_bigint(F.col("next_ms") - F.col("sent_ms"), SKETCH_SIZE).alias("sketch"))
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
    )


def heartbeat_interval_quantiles(
    spark: SparkSession, base_dir: str, params: ReportParams | None = None, log_start: dt.datetime = LOG_START
) -> DataFrame:
    """How regularly each gateway model sends heartbeats: median and slow ends of the minutes between two.

    One row per model and day, and one with a NULL day for the whole period, whose
    sketch is merged from those of the days.
    """
    daily = staged(heartbeat_interval_sketches(spark, base_dir, params, log_start))
    whole = daily.groupBy("model").agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))

    def minutes(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)) / 60_000

    return daily.unionByName(whole, allowMissingColumns=True).select(
        "model",
        "day",
        F.kll_sketch_get_n_bigint("sketch").alias("intervals"),
        *[minutes(share).alias(name) for name, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))],
    )
