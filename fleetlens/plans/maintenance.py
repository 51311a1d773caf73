"""Jobs for the people who keep the fleet running: outages, backlog and broken links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import CONNECTED_NO, ReportParams
from fleetlens.functions import classify, jsonfields, text, timefns
from fleetlens.operators import filters
from fleetlens.plans.gateways import gateway_items
from fleetlens.session import staged
from fleetlens.sources.relational import FleetSources, fleet_sources

#: First moment that the heartbeat log covers (UTC).
LOG_START = dt.datetime(2024, 1, 27, 3)
EPOCH = dt.datetime(1970, 1, 1)
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def millis(at: dt.datetime) -> int:
    return (at - EPOCH) // dt.timedelta(milliseconds=1)


def local_millis(at: dt.datetime, params: ReportParams) -> int:
    return millis(at) + int(params.offset_hours * HOUR_MS)


def heartbeats_in_period(heartbeats: DataFrame, params: ReportParams, log_start: dt.datetime) -> DataFrame:
    """``gateway_id`` (cleaned) and ``sent_ms`` (local) of every heartbeat from the log's start to the report clock."""
    shift = int(params.offset_hours * HOUR_MS)
    return heartbeats.where(F.col("sent_ms").between(millis(log_start), millis(params.as_of))).select(
        text.strip_unprintable(F.col("gateway_id")).alias("gateway_id"), (F.col("sent_ms") + shift).alias("sent_ms")
    )


def local_time(ms: str | Column) -> Column:
    """The time that so many local milliseconds stand for."""
    return F.timestamp_add("MICROSECOND", (F.col(ms) if isinstance(ms, str) else ms) * 1000, timefns.epoch())


def heartbeat_gaps(src: FleetSources, params: ReportParams, log_start: dt.datetime) -> DataFrame:
    """Each heartbeat in the log's period with the gateway's next one, in local milliseconds.

    ``next_ms`` is NULL for a gateway's last heartbeat, ``until_ms`` is then the report
    clock; ``first`` marks its first one and ``down`` a silence longer than the limit.
    A gateway sends a bounded number of heartbeats in the period, so ordering them stays cheap.
    """
    beats = heartbeats_in_period(src.heartbeats, params, log_start).distinct()
    order = Window.partitionBy("gateway_id").orderBy("sent_ms")
    gaps = beats.withColumns(
        {"next_ms": F.lead("sent_ms").over(order), "first": F.lag("sent_ms").over(order).isNull()}
    ).withColumn("until_ms", F.coalesce("next_ms", F.lit(local_millis(params.as_of, params))))
    return gaps.withColumn("down", F.col("until_ms") - F.col("sent_ms") > params.gateway_max_age_minutes * 60_000)


def gateway_outage_history(
    spark: SparkSession, base_dir: str, params: ReportParams | None = None, log_start: dt.datetime = LOG_START
) -> DataFrame:
    """Every silence of a gateway longer than the limit: when it began, when it ended and its minutes.

    Heartbeats outside the log's period are ignored. The last silence of a gateway
    may still go on at the report clock; it has no end then.
    """
    return outage_rows(heartbeat_gaps(fleet_sources(spark, base_dir), params or ReportParams(), log_start))


def outage_rows(gaps: DataFrame) -> DataFrame:
    """The silences among the gaps as ``gateway_id``, ``started_at``, ``ended_at`` and ``minutes``."""
    return gaps.where("down").select(
        "gateway_id",
        local_time("sent_ms").alias("started_at"),
        local_time("next_ms").alias("ended_at"),
        ((F.col("until_ms") - F.col("sent_ms")) / 60_000).alias("minutes"),
    )


def gateway_places(src: FleetSources, params: ReportParams, *more: Column) -> DataFrame:
    """Each gateway with its facility; one listed under several facilities belongs to each."""
    items = gateway_items(src.gateways, params).where("facility_id is not null")
    return items.select("gateway_id", "facility_id", *more).distinct()


def _cut_spans(spans: DataFrame, slot_ms: int) -> DataFrame:
    """Cut spans from ``from_ms`` to ``to_ms`` at every multiple of ``slot_ms``; those without length go."""
    slots = F.sequence(timefns.floor_div(F.col("from_ms"), slot_ms), timefns.floor_div(F.col("to_ms") - 1, slot_ms))
    return (
        spans.where("from_ms < to_ms")
        .withColumn("slot", F.explode(slots))
        .withColumns(
            {
                "from_ms": F.greatest("from_ms", F.col("slot") * slot_ms),
                "to_ms": F.least("to_ms", (F.col("slot") + 1) * slot_ms),
            }
        )
    )


def facility_gateway_downtime(
    spark: SparkSession, base_dir: str, params: ReportParams | None = None, log_start: dt.datetime = LOG_START
) -> DataFrame:
    """Hours that each facility's gateways were monitored and down per local day, to find sites that need a better link.

    A gateway is monitored from its first heartbeat to the report clock.
    """
    src, params = fleet_sources(spark, base_dir), params or ReportParams()
    end = F.lit(local_millis(params.as_of, params))
    monitored = F.struct(F.lit(False).alias("down"), F.col("sent_ms").alias("from_ms"), end.alias("to_ms"))
    silent = F.struct(F.lit(True).alias("down"), F.col("sent_ms").alias("from_ms"), F.col("until_ms").alias("to_ms"))
    spans = F.array_compact(F.array(F.when(F.col("first"), monitored), F.when(F.col("down"), silent)))
    parts = _cut_spans(heartbeat_gaps(src, params, log_start).select("gateway_id", F.inline(spans)), DAY_MS)
    length = F.col("to_ms") - F.col("from_ms")
    days = parts.join(gateway_places(src, params), "gateway_id").groupBy("facility_id", "slot").agg(
        F.count(F.when(~F.col("down"), 1)).alias("gateways"),  # a gateway is monitored in one stretch
        F.sum(F.when(F.col("down"), 0).otherwise(length)).alias("monitored_ms"),
        F.sum(F.when(F.col("down"), length).otherwise(0)).alias("down_ms"),
    )
    return days.select(
        "facility_id",
        F.date_from_unix_date(F.col("slot").cast("int")).alias("day"),
        "gateways",
        (F.col("monitored_ms") / HOUR_MS).alias("monitored_hours"),
        (F.col("down_ms") / HOUR_MS).alias("down_hours"),
        (F.col("down_ms") / F.col("monitored_ms")).alias("down_share"),
    )


def outage_time_attribution(
    spark: SparkSession, base_dir: str, params: ReportParams | None = None, log_start: dt.datetime = LOG_START
) -> DataFrame:
    """How many of its facility's gateways were down when a disconnected position last sent a signal.

    Outages and signals are put in order within each facility and hour, where a running
    total says how many outages have begun and not ended. So no signal is paired with
    every outage, and a large facility is spread over the hours. The count is NULL for
    signals that are missing or older than the log.
    """
    src, params = fleet_sources(spark, base_dir), params or ReportParams()
    active = filters.active_positions(src.positions, src.boards, src.assets, src.facilities, src.companies)
    connected = classify.sensor_connected(
        timefns.local_minute(F.col("last_acquisition_at"), params.offset_hours),
        params.as_of,
        params.offset_hours,
        params.sensor_max_age_hours,
    )
    shift = F.lit(int(params.offset_hours * 3_600_000_000))
    signal = F.timestamp_add("MICROSECOND", shift, F.col("last_acquisition_at"))
    at = F.timestamp_diff("MICROSECOND", timefns.epoch(), F.col("last_signal_at"))
    in_log = F.coalesce(F.col("at") >= local_millis(log_start, params) * 1000, F.lit(False))
    signals = (
        active.where(connected == CONNECTED_NO)
        .select("position_id", "facility_id", signal.alias("last_signal_at"))
        .withColumn("at", at)
        .withColumn("in_log", in_log)
        # Signals outside the log need no order; slots of their own spread them.
        .withColumn("slot", F.when(in_log, timefns.floor_div(F.col("at"), HOUR_MS * 1000)).otherwise(-F.col("position_id")))
    )

    gaps = staged(heartbeat_gaps(src, params, log_start).where("first or down"))
    places = gateway_places(src, params)
    monitored = gaps.where("first").join(places, "gateway_id").groupBy("facility_id").agg(F.count(F.lit(1)).alias("gateways"))
    outages = gaps.where("down").select("gateway_id", F.col("sent_ms").alias("from_ms"), F.col("until_ms").alias("to_ms"))
    begins = F.struct(F.col("from_ms").alias("ms"), F.lit(1).alias("change"))
    ends = F.struct(F.col("to_ms").alias("ms"), F.lit(-1).alias("change"))
    changes = (
        _cut_spans(outages.join(places, "gateway_id"), HOUR_MS)
        .select("facility_id", "slot", F.inline(F.array(begins, ends)))
        .groupBy("facility_id", "slot", (F.col("ms") * 1000).alias("at"))
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("facility_id", "slot").orderBy("at")  # all changes of one moment count together
    return (
        signals.unionByName(changes, allowMissingColumns=True)
        .withColumn("down", F.coalesce(F.sum("change").over(so_far), F.lit(0)))
        .where("position_id is not null")
        .join(monitored, "facility_id", "left")
        .select(
            "position_id",
            "facility_id",
            "last_signal_at",
            F.coalesce("gateways", F.lit(0)).alias("gateways"),
            F.when(F.col("in_log"), F.col("down")).alias("gateways_down"),
        )
    )


def live_occurrences(src: FleetSources, params: ReportParams) -> DataFrame:
    """Occurrences raised up to the report clock on live assets, as they stood then."""
    as_of = timefns.ntz_literal(params.as_of)
    assets = src.assets.where("deleted_at is null").select(F.col("id").alias("asset_id"), "facility_id")
    live = src.occurrences.where(F.col("deleted_at").isNull() & (F.col("created_at") <= as_of))
    return live.withColumn("closed_at", F.when(F.col("closed_at") <= as_of, F.col("closed_at"))).join(assets, "asset_id")


def returning_faults(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Occurrences raised on an asset after an earlier one was closed, to see where repairs don't hold.

    Closings and openings of an asset are put in order together, so they are never paired.
    """
    src, params = fleet_sources(spark, base_dir), params or ReportParams()
    live = live_occurrences(src, params).select("asset_id", "id", "created_at", "closed_at")
    repair = F.struct("closed_at", "id")
    before = F.lag(repair).over(Window.partitionBy("asset_id").orderBy("closed_at", "id"))
    closings = live.where("closed_at is not null").select(
        "asset_id", F.col("closed_at").alias("at"), F.struct(repair.alias("last"), before.alias("before")).alias("repair")
    )
    openings = live.select("asset_id", F.col("created_at").alias("at"), F.struct("id", "closed_at").alias("opened"))
    order = [F.asc("at"), F.asc(F.isnotnull("opened")), F.asc("repair.last.id")]
    so_far = Window.partitionBy("asset_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # Some are closed before they were raised; those are no repair of their own.
    own = F.coalesce(F.col("opened.closed_at") <= F.col("at"), F.lit(False)).cast("int")
    previous = F.when(F.col("repair.last.id") == F.col("opened.id"), F.col("repair.before")).otherwise(F.col("repair.last"))
    return (
        closings.unionByName(openings, allowMissingColumns=True)
        .withColumns({"repairs": F.count("repair").over(so_far), "repair": F.last("repair", ignorenulls=True).over(so_far)})
        .where("opened is not null")
        .withColumns({"repairs": F.col("repairs") - own, "previous": previous})
        .where("repairs > 0")
        .select(
            F.col("opened.id").alias("occurrence_id"),
            "asset_id",
            F.col("at").alias("created_at"),
            F.col("previous.id").alias("previous_id"),
            F.col("repairs").alias("earlier_repairs"),
            (F.timestamp_diff("MICROSECOND", F.col("previous.closed_at"), F.col("at")) / 86_400_000_000).alias("days_since_repair"),
        )
    )


def occurrence_backlog_by_month(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Occurrences opened, closed and still open per company and local month, and the mean hours to close.

    Every month from a company's first occurrence to the report clock has a row.
    """
    src, params = fleet_sources(spark, base_dir), params or ReportParams()
    as_of = timefns.ntz_literal(params.as_of)
    facilities = src.facilities.select(F.col("id").alias("facility_id"), "company_id")
    live = live_occurrences(src, params).join(facilities, "facility_id", "left")

    def month(at):
        # Text of a wall time never depends on the session's time zone.
        shifted = F.timestamp_add("MICROSECOND", F.lit(int(params.offset_hours * 3_600_000_000)), at)
        return F.concat(F.substring(shifted.cast("string"), 1, 7), F.lit("-01")).cast("date")

    created, closed = month(F.col("created_at")), month(F.col("closed_at"))
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("closed_at")) / 3_600_000_000
    none, one = F.lit(None).cast("double"), F.lit(1)
    zero = F.lit(0)
    # An occurrence counts in the month it was opened in, in that it was closed in, and leaves the backlog in the later one.
    events = F.array(
        F.struct(created.alias("month"), one.alias("opened"), zero.alias("closed"), zero.alias("left"), none.alias("hours")),
        F.struct(closed.alias("month"), zero.alias("opened"), one.alias("closed"), zero.alias("left"), hours.alias("hours")),
        F.struct(F.when(closed.isNotNull(), F.greatest(created, closed)).alias("month"), zero.alias("opened"), zero.alias("closed"), one.alias("left"), none.alias("hours")),
    )
    monthly = (
        live.select("company_id", F.inline(events))
        .where("month is not null")
        .groupBy("company_id", "month")
        .agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "left")], F.avg("hours").alias("mean_hours_to_close"))
    )
    first = monthly.where("opened > 0").groupBy(F.col("company_id").alias("company")).agg(F.min("month").alias("first"))
    months = F.explode(F.sequence("first", month(as_of), F.expr("interval 1 month")))
    same = F.col("company").eqNullSafe(F.col("company_id")) & (F.col("at") == F.col("month"))
    so_far = Window.partitionBy("company").orderBy("at")
    return (
        first.select("company", months.alias("at"))
        .join(monthly, same, "left")
        .na.fill(0, ["opened", "closed", "left"])
        .withColumn("open_at_end", F.sum(F.col("opened") - F.col("left")).over(so_far))
        .select(
            F.col("company").alias("company_id"), F.col("at").alias("month"), "opened", "closed", "open_at_end", "mean_hours_to_close"
        )
    )


#: (table, column, target table or kind of code) of every link between the sources.
LINKS = (
    ("positions", "board_id", "boards"),
    ("positions", "sensor_type_id", "lookups.sensor_type"),
    ("boards", "board_type_id", "lookups.board_type"),
    ("boards", "asset_id", "assets"),
    ("boards", "updated_by", "users"),
    ("assets", "facility_id", "facilities"),
    ("assets", "sector_id", "lookups.sector"),
    ("assets", "sys_asset_type_id", "lookups.sys_asset_type"),
    ("assets", "asset_type_id", "lookups.asset_type"),
    ("facilities", "company_id", "companies"),
    ("companies", "representative_id", "representatives"),
    ("users", "representative_id", "representatives"),
    ("occurrences", "asset_id", "assets"),
    ("diagnostics", "occurrence_id", "occurrences"),
    ("summaries", "report", "boards.activator_id"),
)


def _targets(src: FleetSources, target: str) -> DataFrame:
    table, _, part = target.partition(".")
    if table == "lookups":
        return src.lookups.where(F.col("kind") == part).select(F.col("id").alias("value"))
    return src.read(table).select(F.col(part or "id").alias("value"))


def source_reference_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per link between two sources whose value is found, missing or dangling.

    Values are counted before they are joined, so a frequent one costs one row.
    """
    src, parts = fleet_sources(spark, base_dir), []
    for table, column, target in LINKS:
        value = jsonfields.report_struct(F.col(column))["id"] if column == "report" else F.col(column)
        values = src.read(table).select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        known = _targets(src, target).where("value is not null").distinct().withColumn("known", F.lit(True))

        def rows(condition):
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

        parts.append(
            values.join(known, "value", "left").agg(
                rows(F.col("known").isNotNull()).alias("matched"),
                rows(F.col("value").isNull()).alias("missing"),
                rows(F.col("value").isNotNull() & F.col("known").isNull()).alias("dangling"),
            ).select(F.lit(f"{table}.{column}").alias("reference"), "matched", "missing", "dangling")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
