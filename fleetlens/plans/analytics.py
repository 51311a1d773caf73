"""Dashboards and data-quality views built on the report and its sources.

All of them are aggregations that combine map-side before they shuffle, so a
hot company, facility or activator costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.config import ReportParams
from fleetlens.functions import jsonfields, numeric, text, timefns
from fleetlens.operators import filters, joins
from fleetlens.plans import gateways as gw
from fleetlens.plans import occurrences
from fleetlens.plans import report as report_plan
from fleetlens.sources.relational import FleetSources

_NO = config.CONNECTED_NO
_YES = config.CONNECTED_YES
_GW = config.PROBLEM_GATEWAY_OFFLINE

#: Distinct counts keep 2^17 registers at most, which is off by about 0.3 %.
DISTINCT_BITS = 17


def _count_if(cond) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def fleet_connectivity_by_company(report: DataFrame) -> DataFrame:
    return report.groupBy("company_id").agg(
        F.first("company", ignorenulls=True).alias("company"),
        F.count(F.lit(1)).alias("positions"),
        _count_if(F.col("connected") == _YES).alias("connected"),
        _count_if(F.col("connected") == _NO).alias("disconnected"),
        _count_if(F.col("problem_1") == _GW).alias("gateway_offline"),
    )


def portfolio_connectivity(report: DataFrame) -> DataFrame:
    return report.groupBy("portfolio").agg(
        F.countDistinct("company_id").alias("companies"),
        F.count(F.lit(1)).alias("positions"),
        _count_if(F.col("connected") == _NO).alias("disconnected"),
        _count_if(F.col("problem_1") == _GW).alias("gateway_offline"),
    )


def installer_census(report: DataFrame) -> DataFrame:
    return report.groupBy("representative", "installed_by").agg(F.count(F.lit(1)).alias("positions"))


def sensor_type_census(report: DataFrame) -> DataFrame:
    return report.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("positions"),
        _count_if(F.col("connected") == _YES).alias("connected"),
    )


def firmware_version_census(report: DataFrame) -> DataFrame:
    vib = report.where(F.col("sensor_type") == F.lit(config.VIBRATION_SENSOR_TYPE))
    return vib.groupBy("company_id", "version", "firmware").agg(F.count(F.lit(1)).alias("positions"))


def silent_hours(params: ReportParams) -> Column:
    now = timefns.local_now(params.as_of, params.offset_hours)
    return F.timestamp_diff("MICROSECOND", F.col("last_signal_at"), now) / F.lit(3_600_000_000.0)


def unexplained_dropouts(report: DataFrame, params: ReportParams) -> DataFrame:
    """The field-service worklist: dropouts no gateway outage explains."""
    rows = report.where((F.col("connected") == _NO) & (F.col("problem_1") == F.lit(config.PROBLEM_NORMAL)))
    return rows.select(
        "position_id", "company_id", "facility_id", "last_signal_at",
        silent_hours(params).alias("silent_hours"),
    )


def field_visit_worklist(report: DataFrame, src: FleetSources, params: ReportParams) -> DataFrame:
    """What a technician can fix at each facility in one visit.

    Counts unexplained dropouts, devices whose battery has run out by forecast, offline
    gateways and aged street-light faults. Each source is counted per facility before
    the counts meet, so only one small row per facility and source is shuffled together.
    Facilities with nothing to fix are left out, as is work without a facility.
    """
    now = timefns.local_now(params.as_of, params.offset_hours)
    no_forecast = timefns.epoch_ms_to_local_minute(F.lit(0).cast("bigint"), params.offset_hours)
    run_out = (F.col("battery_forecast_at") < now) & (F.col("battery_forecast_at") != no_forecast)
    silent = (F.col("connected") == _NO) & (F.col("problem_1") == F.lit(config.PROBLEM_NORMAL))
    of_positions = report.groupBy("facility_id").agg(
        _count_if(silent).alias("silent_positions"),
        F.count_distinct(F.when(run_out, F.col("activator_id"))).alias("empty_batteries"),
    )
    of_gateways = (
        filters.offline_gateway_filter(gw.gateway_items(src.gateways, params))
        .groupBy(F.col("facility_id").cast("bigint").alias("facility_id"))
        .agg(F.count_distinct("gateway_id").alias("offline_gateways"))
    )
    of_assets = (
        occurrences.aged_open_occurrences(src, params)
        .groupBy("asset_id")
        .agg(F.count(F.lit(1)).alias("faults"))
        .join(src.assets.select(F.col("id").alias("asset_id"), "facility_id"), "asset_id")
        .groupBy("facility_id")
        .agg(F.sum("faults").alias("aged_faults"))
    )
    work = of_positions.unionByName(of_gateways, allowMissingColumns=True).unionByName(of_assets, allowMissingColumns=True)
    counts = [c for c in work.columns if c != "facility_id"]
    facilities = src.facilities.select(F.col("id").alias("facility_id"), F.col("name").alias("facility"), "company_id")
    companies = src.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company"))
    return (
        work.where(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in counts])
        .where(F.greatest(*counts) > 0)
        .join(facilities, "facility_id", "left")
        .join(companies, "company_id", "left")
        .select("facility_id", "facility", "company", *counts)
    )


def silence_duration_quantiles(report: DataFrame, params: ReportParams, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of silence per company.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a company with millions of positions costs no more
    memory than a small one.
    """
    rows = report.where((F.col("connected") == _NO) & F.col("last_signal_at").isNotNull())
    q = F.percentile_approx(silent_hours(params), [0.5, 0.9], accuracy)
    return (
        rows.groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("positions"), q.alias("q"))
        .select("company_id", "positions", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
    )


def positions_with_aged_occurrences(report: DataFrame, aged: DataFrame) -> DataFrame:
    per_asset = aged.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("aged_occurrences"), F.min("created_local").alias("oldest_created_local")
    )
    return report.select("position_id", "asset_id").join(per_asset, "asset_id").select(
        "position_id", "asset_id", "aged_occurrences", "oldest_created_local"
    )


def facility_outage_overview(report: DataFrame, gateways: DataFrame, params: ReportParams) -> DataFrame:
    """Per facility: gateway items, offline items, outage minutes, dropouts and
    the dropouts the outages explain."""
    items = gw.gateway_items(gateways, params).where(F.col("facility_id").isNotNull())
    offline = F.col("connected") == _NO
    per_gateway_facility = items.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("gateway_items"),
        _count_if(offline).alias("offline_items"),
        F.countDistinct(F.when(offline, F.col("heartbeat_at"))).alias("outage_minutes"),
        _count_if(offline & F.col("heartbeat_at").isNotNull()).alias("_reported"),
    )
    per_report_facility = report.groupBy("facility_id").agg(
        _count_if(F.col("connected") == _NO).alias("disconnected_positions"),
        _count_if(F.col("problem_1") == _GW).alias("attributed_positions"),
        F.lit(True).alias("_in_report"),
    )
    joined = per_report_facility.join(per_gateway_facility, "facility_id", "full_outer")
    keep = F.coalesce(F.col("_in_report"), F.lit(False)) | (F.coalesce(F.col("_reported"), F.lit(0)) > 0)
    zero = F.lit(0).cast("bigint")
    return joined.where(keep).select(
        "facility_id",
        F.coalesce("gateway_items", zero).alias("gateway_items"),
        F.coalesce("offline_items", zero).alias("offline_items"),
        F.coalesce(F.col("outage_minutes").cast("bigint"), zero).alias("outage_minutes"),
        F.coalesce("disconnected_positions", zero).alias("disconnected_positions"),
        F.coalesce("attributed_positions", zero).alias("attributed_positions"),
    )


def offline_gateways_by_company(src: FleetSources, params: ReportParams) -> DataFrame:
    items = gw.gateway_items(src.gateways, params).where(F.col("connected") == _NO)
    facilities = src.facilities.select(F.col("id").alias("facility_id"), "company_id")
    companies = src.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company"))
    located = items.join(facilities, "facility_id").join(companies, "company_id")
    return located.groupBy("company_id").agg(
        F.first("company", ignorenulls=True).alias("company"),
        F.countDistinct("facility_id").alias("facilities_with_outage"),
        F.count(F.lit(1)).alias("offline_items"),
    )


def unmapped_gateways(src: FleetSources, params: ReportParams) -> DataFrame:
    items = gw.gateway_items(src.gateways, params)
    known = src.facilities.select(F.col("id").alias("facility_id")).distinct().withColumn("_known", F.lit(True))
    joined = items.join(known, "facility_id", "left")
    reason = F.when(F.col("facility_id").isNull(), F.lit("unreadable")).when(
        F.col("_known").isNull(), F.lit("unknown facility")
    )
    return joined.select("gateway_id", "facility_text", reason.alias("reason")).where(F.col("reason").isNotNull())


def daily_report_fanout(summaries: DataFrame) -> DataFrame:
    """Activators with two or more daily reports: count, distinct bodies, time span.

    Bodies are compared by the SHA-256 digest of their bytes, so the distinct
    count shuffles 32 bytes per (activator, body) pair instead of report texts
    of several kilobytes; pairs are reduced map-side first, so an activator
    repeating a few bodies many times costs few shuffled rows.
    """
    key = jsonfields.typed_report_key(F.col("report"), config.DAILY_REPORT_TYPE)
    daily = (
        summaries
        .select(key.alias("activator_id"), F.sha2(F.col("report"), 256).alias("body_digest"), "created_at")
        .where(F.col("activator_id").isNotNull())
    )
    return (
        daily.groupBy("activator_id")
        .agg(
            F.count(F.lit(1)).alias("daily_reports"),
            F.countDistinct("body_digest").alias("distinct_bodies"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .where(F.col("daily_reports") >= 2)
    )


COERCED_FIELDS = (
    ("initialBatteryVoltage", "initial_battery_voltage", "double"),
    ("temperature", "temperature", "double"),
    ("batteryConsumption", "battery_consumption", "double"),
    ("lastCollectRSSI", "last_collect_rssi", "double"),
    ("spectralWindow", "spectral_window", "integer"),
    ("batteryLifeForecast", "battery_life_forecast", "epoch"),
)


def coercion_audit(summaries: DataFrame, params: ReportParams) -> DataFrame:
    """Per numeric summary field: rows with text, and rows whose text is unreadable.

    One pass over the reports computes all twelve counts; ``stack`` then turns
    the single result row into one row per field.
    """
    fields = summaries.select(jsonfields.report_struct(F.col("report")).alias("r"))
    aggs = []
    for key, _, kind in COERCED_FIELDS:
        raw = F.col("r").getField(key)
        if kind == "double":
            value = numeric.lenient_double(raw)
        elif kind == "integer":
            value = numeric.lenient_integer(raw)
        else:
            value = timefns.epoch_ms_to_local_minute(numeric.epoch_millis(raw), params.offset_hours)
        aggs.append(_count_if(raw.isNotNull()).alias(f"{key}_present"))
        aggs.append(_count_if(raw.isNotNull() & value.isNull()).alias(f"{key}_malformed"))
    totals = fields.agg(*aggs)
    args = ", ".join(f"'{key}', `{key}_present`, `{key}_malformed`" for key, _, _ in COERCED_FIELDS)
    return totals.selectExpr(f"stack({len(COERCED_FIELDS)}, {args}) as (field, present, malformed)")


def reporting_activators_approx(src: FleetSources) -> DataFrame:
    """Distinct activators per company that sent a daily report.

    One sketch per company, which starts small and grows with its activators up to
    a hundred kilobytes; the relative error is about 0.3%.
    """
    active = filters.active_positions(src.positions, src.boards, src.assets, src.facilities, src.companies)
    reporting = joins.daily_reports(src.summaries).select("activator_id").distinct()
    return (
        active.select("company_id", "activator_id")
        .join(reporting, "activator_id", "left_semi")
        .groupBy("company_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("activator_id", DISTINCT_BITS)).alias("daily_activators"))
    )


def fleet_totals(report: DataFrame) -> DataFrame:
    """Positions, dropouts and distinct devices at every level of ownership, for drill-down.

    A level groups by its own column and those above it. Devices are counted by one
    sketch per asset, and the levels above merge those instead of the device ids.
    """
    owners = ["representative", "company_id", "facility_id", "asset_id"]
    totals = {
        "positions": F.count(F.lit(1)),
        "disconnected": _count_if(F.col("connected") == _NO),
        "gateway_offline": _count_if(F.col("problem_1") == _GW),
    }
    assets = report.groupBy(owners).agg(
        *[total.alias(name) for name, total in totals.items()], F.hll_sketch_agg("activator_id", DISTINCT_BITS).alias("sketch")
    )
    # Each level leaves out one more owner, which sets one more bit of the grouping id.
    level = F.element_at(F.array(*map(F.lit, ("asset", "facility", "company", "representative", "fleet"))), F.bit_count("left_out") + 1)
    return (
        assets.rollup(owners)
        .agg(
            F.grouping_id().alias("left_out"),
            *[F.sum(name).alias(name) for name in totals],
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
        .select(level.alias("level"), *owners, *totals, "devices")
    )


def battery_replacement_due(src: FleetSources, params: ReportParams, horizon_days: int = 90) -> DataFrame:
    """Reported positions whose battery is forecast to run out within the horizon.

    Reads the forecast of each position's latest daily report; positions whose
    report has no forecast (shown as epoch 0 in the report) are left out rather
    than listed as overdue. ``days_left`` is negative when the date has passed.
    """
    rows = report_plan.positions_with_latest_report(src, params).where(
        F.col("battery_life_forecast").isNotNull()
    )
    forecast = timefns.epoch_ms_to_local_minute(
        numeric.epoch_millis(F.col("battery_life_forecast")), params.offset_hours
    )
    now = timefns.local_now(params.as_of, params.offset_hours)
    days_left = F.timestamp_diff("MINUTE", now, F.col("battery_forecast_at")) / F.lit(1440.0)
    return (
        rows.select("position_id", "company_id", "facility_id", forecast.alias("battery_forecast_at"))
        .where(F.col("battery_forecast_at").isNotNull())
        .withColumn("days_left", days_left)
        .where(F.col("days_left") <= F.lit(float(horizon_days)))
    )


def dropouts_by_reporting_gateway(report: DataFrame, gateways: DataFrame, params: ReportParams) -> DataFrame:
    """Per gateway that reported positions name in their latest daily summary:
    how many positions, how many disconnected, and that gateway's own status.

    The report attributes dropouts by facility; this view shows the gateway each
    sensor reports through. ``gateway_connected`` is 'Sim' when any item with
    that (cleaned) id is online, 'Não' when all are offline, NULL when the export
    has no such item.
    """
    online = F.max(F.col("connected") == _YES)
    status = (
        gw.gateway_items(gateways, params)
        .groupBy("gateway_id")
        .agg(F.when(online, F.lit(_YES)).otherwise(F.lit(_NO)).alias("gateway_connected"))
    )
    per_gateway = (
        report.where(F.col("gateway_id").isNotNull())
        .groupBy(text.strip_unprintable(F.col("gateway_id")).alias("gateway_id"))
        .agg(
            F.count(F.lit(1)).alias("positions"),
            _count_if(F.col("connected") == _NO).alias("disconnected"),
        )
    )
    return per_gateway.join(status, "gateway_id", "left")


def own_gateway_attribution(src: FleetSources, params: ReportParams) -> DataFrame:
    """Disconnected positions whose own gateway was offline near their last signal.

    The gateway is the one named in the position's latest daily summary; it
    explains the dropout when an offline item with that (cleaned) id has a
    heartbeat within the tolerance of the last signal, bounds included. A
    stricter reading than the report's attribution by facility, for comparing
    the two. Same band join, keyed by gateway instead of facility.
    """
    positions = report_plan.positions_with_latest_report(src, params).where(
        (F.col("connected") == _NO) & F.col("gateway_id").isNotNull()
    )
    offline = (
        gw.gateway_items(src.gateways, params)
        .where((F.col("connected") == _NO) & F.col("heartbeat_at").isNotNull())
        .select("gateway_id", "heartbeat_at")
    )
    matched = joins.gateway_outage_match(
        positions.select(
            "position_id", "facility_id", text.strip_unprintable(F.col("gateway_id")).alias("gateway_id"), "last_signal_at"
        ),
        offline,
        params.tolerance_hours,
        key="gateway_id",
    )
    return matched.select(
        "position_id", "facility_id", "gateway_id", "last_signal_at", F.col("outage_match").alias("own_gateway_offline")
    )
