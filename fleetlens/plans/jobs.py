"""Job entry points: each takes a session and the folder holding the sources.

Every job reads its sources with declared schemas from ``base_dir`` (one
``<name>.parquet`` dataset per source; a ``FleetSources`` in its place reads them
from elsewhere) and returns a DataFrame; nothing is collected. Report parameters default to the standard report (clock
2024-01-31 00:00 UTC, local offset -3 h) and can be overridden per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.config import ReportParams
from fleetlens.functions import classify, jsonfields, numeric, text, timefns
from fleetlens.operators import aggregates, filters, joins, problems, projections, windows
from fleetlens.plans import analytics, gateways, inventory, occurrences, report
from fleetlens.sources import documents
from fleetlens.sources import relational as rel
from fleetlens.sources.relational import FleetSources, fleet_sources


def _setup(spark: SparkSession, base_dir: str, params: ReportParams | None):
    return fleet_sources(spark, base_dir), params or ReportParams()


# ---------------------------------------------------------------- reports


def asset_health_report(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """The BI report: one row per active position, 46 columns."""
    src, params = _setup(spark, base_dir, params)
    return report.asset_health_report(src, params)


def endpoint_inventory(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Classified inventory, one row per (active position, matching daily report)."""
    src, params = _setup(spark, base_dir, params)
    return inventory.endpoint_inventory(src, params)


def gateway_outage_report(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Offline heartbeat minutes per facility."""
    src, params = _setup(spark, base_dir, params)
    return gateways.gateway_outage_report(src.gateways, params)


def aged_open_occurrences(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Street-light faults still open five days after they were raised."""
    src, params = _setup(spark, base_dir, params)
    return occurrences.aged_open_occurrences(src, params)


def _timed_active_positions(src: FleetSources, params: ReportParams) -> DataFrame:
    """Active positions with local activation and last-signal minutes and status."""
    active = filters.active_positions(src.positions, src.boards, src.assets, src.facilities, src.companies)
    return (
        active.withColumn("activated_at", timefns.local_minute(F.col("board_updated_at"), params.offset_hours))
        .withColumn("last_signal_at", timefns.local_minute(F.col("last_acquisition_at"), params.offset_hours))
        .withColumn(
            "connected",
            classify.sensor_connected(
                F.col("last_signal_at"), params.as_of, params.offset_hours, params.sensor_max_age_hours
            ),
        )
    )


def _disconnected_with_match(src: FleetSources, params: ReportParams) -> DataFrame:
    positions = projections.connectivity_split(_timed_active_positions(src, params), connected=False)
    return joins.gateway_outage_match(
        positions.select("position_id", "facility_id", "last_signal_at"),
        gateways.outage_heartbeats(src.gateways, params),
        params.tolerance_hours,
    )


def gateway_attributed_dropouts(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Disconnected active positions explained by an offline gateway in their facility."""
    src, params = _setup(spark, base_dir, params)
    matched = _disconnected_with_match(src, params)
    return matched.where(F.col("outage_match")).select("position_id", "facility_id", "last_signal_at")


# ---------------------------------------------------------------- sources


def relational_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read from each of the eleven relational sources."""
    return rel.relational_scan(fleet_sources(spark, base_dir))


def gateway_document_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gateway item of the export with all attributes."""
    return fleet_sources(spark, base_dir).gateways


def flatten_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gateway items with nested attributes as parent_child columns."""
    return documents.flatten_records(fleet_sources(spark, base_dir).gateways)


def strip_unprintable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gateway id and facility text without unprintable characters."""
    g = fleet_sources(spark, base_dir).gateways
    return g.select(
        text.strip_unprintable(F.col("gateway_id")).alias("gateway_id"),
        text.strip_unprintable(F.col("facility_id")).alias("facility_id"),
        "health_check_ms",
    )


# ---------------------------------------------------------------- filters


def active_position_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the positions the report covers."""
    src = fleet_sources(spark, base_dir)
    return filters.active_position_filter(src.positions, src.boards, src.assets, src.facilities, src.companies)


def excluded_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions the report leaves out, with the first failing check."""
    src = fleet_sources(spark, base_dir)
    return filters.excluded_positions(src.positions, src.boards, src.assets, src.facilities, src.companies)


def open_occurrence_filter(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Open street-light occurrences diagnosed as a light defect, five days old or more."""
    src, params = _setup(spark, base_dir, params)
    return occurrences.open_light_occurrences(src, params).select(
        "occurrence_id", "asset_id", "created_at", "diagnostic"
    )


def offline_gateway_filter(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Gateway items whose heartbeat is missing or too old."""
    src, params = _setup(spark, base_dir, params)
    items = filters.offline_gateway_filter(gateways.gateway_items(src.gateways, params))
    return items.select("gateway_id", "facility_id", "heartbeat_at")


# ---------------------------------------------------------------- joins


def hierarchy_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names along the ownership chain and code-table names of each active position."""
    src = fleet_sources(spark, base_dir)
    active = filters.active_positions(src.positions, src.boards, src.assets, src.facilities, src.companies)
    df = joins.hierarchy_join(active, src.lookups, src.representatives)
    return df.select(
        "position_id",
        F.col("company_name").alias("company"),
        "company_id",
        F.col("facility_name").alias("facility"),
        "facility_id",
        F.col("asset_name").alias("asset"),
        "asset_id",
        "position_name",
        "representative",
        "sector",
        "asset_type",
        "sensor_type",
        F.col("matched_sensor_type_id").alias("sensor_type_id"),
        "board_type_id",
        "acquisition_count",
        "last_acquisition_at",
        "battery_voltage",
    )


def daily_report_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active position paired with every daily report of its activator."""
    src = fleet_sources(spark, base_dir)
    active = filters.active_positions(src.positions, src.boards, src.assets, src.facilities, src.companies)
    daily = joins.daily_reports(src.summaries).select("activator_id", "report_id")
    return joins.daily_report_join(active.select("position_id", "activator_id"), daily, src.boards).select(
        "position_id", "activator_id", "report_id"
    )


def installer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The installing user, their profile and representative, per active position."""
    src = fleet_sources(spark, base_dir)
    active = filters.active_positions(src.positions, src.boards, src.assets, src.facilities, src.companies)
    return joins.installer_join(active, src.users, src.representatives).select(
        "position_id", "installer", "installer_profile", "installer_representative"
    )


def occurrence_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences on live assets with live diagnoses and asset type names."""
    return occurrences.occurrence_rows(fleet_sources(spark, base_dir))


def _enriched_inventory(src: FleetSources, params: ReportParams) -> DataFrame:
    """(position, daily report) pairs of the inventory, once per aged occurrence of the asset."""
    active = filters.active_positions(src.positions, src.boards, src.assets, src.facilities, src.companies)
    positions = active.select("position_id", "asset_id", "activator_id")
    daily = joins.daily_reports(src.summaries).select("activator_id", "report_id")
    pairs = joins.daily_report_join(positions, daily, src.boards)
    aged = occurrences.aged_open_occurrences(src, params)
    return joins.occurrence_enrich(pairs, aged)


def occurrence_enrich(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Inventory rows repeated once per aged open occurrence of their asset."""
    src, params = _setup(spark, base_dir, params)
    return _enriched_inventory(src, params).select(
        "position_id", "asset_id", "occurrence_created_local", "occurrence_diagnostic"
    )


def dedupe_keep_last(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """One row per position: latest occurrence, then highest report_id, NULLs last."""
    src, params = _setup(spark, base_dir, params)
    rows = _enriched_inventory(src, params).select("position_id", "report_id", "occurrence_created_local")
    return windows.dedupe_keep_last(rows, ["position_id"], ["occurrence_created_local", "report_id"]).select(
        "position_id", "report_id", "occurrence_created_local"
    )


def _disconnected_facilities_minutes(src: FleetSources, params: ReportParams) -> tuple[DataFrame, DataFrame]:
    positions = projections.connectivity_split(_timed_active_positions(src, params), connected=False)
    return positions, gateways.facility_outage_minutes(src.gateways, params)


def facility_outage_join(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Each disconnected position with its facility's distinct outage minutes as text."""
    src, params = _setup(spark, base_dir, params)
    positions, minutes = _disconnected_facilities_minutes(src, params)
    listed = F.array_join(F.transform(F.col("outage_minutes"), timefns.minute_text), ", ")
    return positions.select("position_id", "facility_id").join(minutes, "facility_id", "left").select(
        "position_id", "facility_id", F.coalesce(listed, F.lit("")).alias("outage_times")
    )


def distinct_outage_times(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Distinct outage minutes of each facility that has a disconnected position."""
    src, params = _setup(spark, base_dir, params)
    positions, minutes = _disconnected_facilities_minutes(src, params)
    facilities = positions.select("facility_id").distinct()
    empty = F.array().cast("array<timestamp_ntz>")
    return facilities.join(minutes, "facility_id", "left").select(
        "facility_id", F.coalesce(F.col("outage_minutes"), empty).alias("outage_minutes")
    )


def gateway_outage_attribution(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Disconnected positions with problem_1 'Gateway Offline' when an outage explains them."""
    src, params = _setup(spark, base_dir, params)
    matched = _disconnected_with_match(src, params)
    problem = F.when(F.col("outage_match"), F.lit(config.PROBLEM_GATEWAY_OFFLINE)).otherwise(
        F.lit(config.PROBLEM_NORMAL)
    )
    return matched.select("position_id", "facility_id", "last_signal_at", problem.alias("problem_1"))


def explode_outage_times(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """One row per listed outage time of each facility."""
    src, params = _setup(spark, base_dir, params)
    outages = gateways.outage_heartbeats(src.gateways, params)
    return outages.select("facility_id", timefns.minute_text(F.col("heartbeat_at")).alias("outage_time"))


def distinct_occurrences(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Distinct (asset, local creation second, diagnosis) over all live occurrence rows."""
    src, params = _setup(spark, base_dir, params)
    return aggregates.distinct_occurrences(occurrences.occurrence_rows(src), params.offset_hours)


# ---------------------------------------------------------------- summary fields


def _summary_fields(summaries: DataFrame) -> DataFrame:
    """Every summary row with its sixteen report fields as text."""
    parsed = summaries.select(
        "report_id", jsonfields.report_struct(F.col("report")).alias("r")
    )
    return parsed.select("report_id", *jsonfields.report_field_columns(F.col("r")))


def report_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sixteen fields of each summary report, as text; numbers keep all digits."""
    parsed = fleet_sources(spark, base_dir).summaries.select(
        "report_id", jsonfields.exact_report_struct(F.col("report")).alias("r")
    )
    return parsed.select("report_id", *jsonfields.report_field_columns(F.col("r")))


def firmware_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firmware text of each summary, with letter-less values as 'Indefinido'."""
    f = _summary_fields(fleet_sources(spark, base_dir).summaries)
    return f.select(
        "report_id",
        F.col("firmware").alias("firmware_raw"),
        text.firmware_normalize(F.col("firmware")).alias("firmware"),
    )


def battery_forecast(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Battery-life forecast of each summary as a local minute."""
    src, params = _setup(spark, base_dir, params)
    f = _summary_fields(src.summaries)
    ms = numeric.epoch_millis(F.coalesce(F.col("battery_life_forecast"), F.lit("0")))
    return f.select("report_id", timefns.epoch_ms_to_local_minute(ms, params.offset_hours).alias("battery_forecast_at"))


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric summary fields read leniently."""
    f = _summary_fields(fleet_sources(spark, base_dir).summaries)
    return f.select(
        "report_id",
        numeric.lenient_double(F.col("initial_battery_voltage")).alias("initial_voltage"),
        numeric.lenient_double(F.col("temperature")).alias("temperature"),
        numeric.lenient_double(F.col("battery_consumption")).alias("consumption"),
        numeric.lenient_double(F.col("last_collect_rssi")).alias("rssi"),
    )


def rssi_rescale(spark: SparkSession, base_dir: str) -> DataFrame:
    """RSSI of each summary, short readings scaled by ten, missing as zero."""
    f = _summary_fields(fleet_sources(spark, base_dir).summaries)
    value = numeric.lenient_double(F.col("last_collect_rssi"))
    return f.select("report_id", numeric.rssi_rescale(value).alias("rssi"))


def round_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voltages, temperature and consumption rounded for display, halves to even."""
    f = _summary_fields(fleet_sources(spark, base_dir).summaries)
    return f.select(
        "report_id",
        numeric.round_half_even(numeric.lenient_double(F.col("initial_battery_voltage")), 2).alias("initial_voltage"),
        numeric.round_half_even(numeric.lenient_double(F.col("temperature")), 0).alias("temperature"),
        numeric.round_half_even(numeric.lenient_double(F.col("battery_consumption")), 3).alias("consumption"),
    )


def spectral_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spectral window of each summary, halved as an integer."""
    f = _summary_fields(fleet_sources(spark, base_dir).summaries)
    value = numeric.half_of(numeric.lenient_integer(F.col("spectral_window")))
    return f.select("report_id", value.alias("spectral_window"))


def coercion_audit(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Per numeric summary field: present texts and unreadable ones."""
    src, params = _setup(spark, base_dir, params)
    return analytics.coercion_audit(src.summaries, params)


def daily_report_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activators with two or more daily reports."""
    return analytics.daily_report_fanout(fleet_sources(spark, base_dir).summaries)


# ---------------------------------------------------------------- position fields


def measure_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label of each position's first measure."""
    p = fleet_sources(spark, base_dir).positions
    return p.select(F.col("id").alias("position_id"), jsonfields.measure_label(F.col("details")).alias("label"))


def position_link(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Link to each position's page."""
    src, params = _setup(spark, base_dir, params)
    return src.positions.select(
        F.col("id").alias("position_id"), text.position_link(F.col("id"), params.url_template).alias("link")
    )


def local_minute(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Local activation and last-signal minutes of each position."""
    src, params = _setup(spark, base_dir, params)
    boards = src.boards.select(F.col("id").alias("board_id"), F.col("updated_at").alias("board_updated_at"))
    return src.positions.join(boards, "board_id", "left").select(
        F.col("id").alias("position_id"),
        timefns.local_minute(F.col("board_updated_at"), params.offset_hours).alias("activated_at"),
        timefns.local_minute(F.col("last_acquisition_at"), params.offset_hours).alias("last_signal_at"),
    )


def sensor_status(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Connectivity of each active position from the age of its last signal."""
    src, params = _setup(spark, base_dir, params)
    return _timed_active_positions(src, params).select("position_id", "last_signal_at", "connected")


def service_life_days(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Whole days in service of each active position."""
    src, params = _setup(spark, base_dir, params)
    days = timefns.whole_days_between(F.col("activated_at"), F.col("last_signal_at"))
    return _timed_active_positions(src, params).select("position_id", days.alias("service_life_days"))


def _typed_positions(src: FleetSources, params: ReportParams) -> DataFrame:
    active = filters.active_positions(
        inventory.positions_with_labels(src.positions), src.boards, src.assets, src.facilities, src.companies
    )
    df = joins.hierarchy_join(active, src.lookups, src.representatives)
    by_label = classify.sensor_type_from_label(F.col("sensor_type"), F.col("label"))
    final = classify.sensor_model_override(
        by_label, F.col("board_type_id"), F.col("matched_sensor_type_id"), params.model_label
    )
    return df.withColumn("by_label", by_label).withColumn("final_type", final)


def sensor_type_from_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mod Bus sensors reclassified by keywords of their measure label."""
    src, params = _setup(spark, base_dir, None)
    return _typed_positions(src, params).select(
        "position_id", F.col("sensor_type").alias("sensor_type_raw"), "label", F.col("by_label").alias("sensor_type")
    )


def sensor_model_override(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Final sensor type, with the model label for its board-type / sensor-type pair."""
    src, params = _setup(spark, base_dir, params)
    return _typed_positions(src, params).select("position_id", F.col("final_type").alias("sensor_type"))


def sensor_version(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Hardware generation per (active position, daily report) pair."""
    src, params = _setup(spark, base_dir, params)
    typed = _typed_positions(src, params).select("position_id", "activator_id", "final_type")
    daily = joins.daily_reports(src.summaries).select("activator_id", "report_id", "hardware_version", "firmware")
    pairs = joins.daily_report_join(typed, daily, src.boards)
    version = classify.sensor_version(
        F.col("final_type"), F.col("hardware_version"), text.firmware_normalize(F.col("firmware"))
    )
    return pairs.select("position_id", "report_id", version.alias("version"))


# ---------------------------------------------------------------- gateway fields


def heartbeat_time(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Local heartbeat minute of each gateway item (raw id)."""
    src, params = _setup(spark, base_dir, params)
    items = gateways.gateway_items(src.gateways, params)
    return items.select(F.col("raw_gateway_id").alias("gateway_id"), "heartbeat_at")


def gateway_status(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Online or offline status of each gateway item."""
    src, params = _setup(spark, base_dir, params)
    return gateways.gateway_items(src.gateways, params).select("gateway_id", "heartbeat_at", "connected")


def unmapped_gateways(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Gateway items that cannot be placed in a known facility."""
    src, params = _setup(spark, base_dir, params)
    return analytics.unmapped_gateways(src, params)


def offline_gateways_by_company(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Offline gateway items per company."""
    src, params = _setup(spark, base_dir, params)
    return analytics.offline_gateways_by_company(src, params)


# ---------------------------------------------------------------- company, board, user fields


def portfolio_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portfolio label of each company."""
    c = fleet_sources(spark, base_dir).companies
    return c.select(F.col("id").alias("company_id"), text.portfolio_extract(F.col("complement")).alias("portfolio"))


def portfolio_note_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned note of each company."""
    c = fleet_sources(spark, base_dir).companies
    return c.select(
        F.col("id").alias("company_id"), text.portfolio_note_clean(F.col("complement")).alias("company_note")
    )


def qr_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short QR code of each board."""
    b = fleet_sources(spark, base_dir).boards
    return b.select(F.col("id").alias("board_id"), text.qr_code(F.col("activator_id")).alias("qr_code"))


def installer_class(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Installer class of each user."""
    src, params = _setup(spark, base_dir, params)
    return src.users.select(
        F.col("id").alias("user_id"),
        classify.installer_class(F.col("profile"), params.vendor_label).alias("installed_by"),
    )


def format_timestamps(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Local creation time of each occurrence, as text."""
    src, params = _setup(spark, base_dir, params)
    return occurrences.format_timestamps(src.occurrences, params.offset_hours)


# ---------------------------------------------------------------- problem stack


def position_condition_rules() -> list[problems.Rule]:
    """Example problem rules on a position's own stored values, in push order."""
    return [
        (F.col("last_acquisition_at").isNull(), "Sem sinal"),
        (F.col("battery_voltage") < 3.0, "Bateria baixa"),
        (~F.coalesce(F.col("visible"), F.lit(False)), config.PROBLEM_DISCONNECTED),
        (F.col("acquisition_count") < 1000, "Sem sinal"),
        (F.col("battery_voltage") < 2.95, "Bateria baixa"),
    ]


def problem_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problem stack of every position under the position-condition rules."""
    p = fleet_sources(spark, base_dir).positions
    stacked = problems.problem_stack(p, position_condition_rules())
    return stacked.select(F.col("id").alias("position_id"), *problems.unpack())


# ---------------------------------------------------------------- dashboards over the report


def _report(spark: SparkSession, base_dir: str, params: ReportParams | None):
    src, params = _setup(spark, base_dir, params)
    return src, params, report.asset_health_report(src, params)


def fleet_connectivity_by_company(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Reported, connected, disconnected and gateway-explained positions per company."""
    _, _, rep = _report(spark, base_dir, params)
    return analytics.fleet_connectivity_by_company(rep)


def fleet_totals(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Positions, dropouts and devices of the fleet and of each representative, company, facility and asset."""
    _, _, rep = _report(spark, base_dir, params)
    return analytics.fleet_totals(rep)


def portfolio_connectivity(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Companies, positions, dropouts and explained dropouts per portfolio."""
    _, _, rep = _report(spark, base_dir, params)
    return analytics.portfolio_connectivity(rep)


def installer_census(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Positions per company representative and installer class."""
    _, _, rep = _report(spark, base_dir, params)
    return analytics.installer_census(rep)


def sensor_type_census(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Positions and connected positions per final sensor type."""
    _, _, rep = _report(spark, base_dir, params)
    return analytics.sensor_type_census(rep)


def firmware_version_census(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Vibration sensors per company, version and firmware."""
    _, _, rep = _report(spark, base_dir, params)
    return analytics.firmware_version_census(rep)


def unexplained_dropouts(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Disconnected positions no gateway outage explains, with hours of silence."""
    _, params, rep = _report(spark, base_dir, params)
    return analytics.unexplained_dropouts(rep, params)


def field_visit_worklist(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Everything that needs fixing at each facility in one list, to plan a single visit."""
    src, params, rep = _report(spark, base_dir, params)
    return analytics.field_visit_worklist(rep, src, params)


def silence_duration_quantiles(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Approximate median and 90th percentile of silence per company."""
    _, params, rep = _report(spark, base_dir, params)
    return analytics.silence_duration_quantiles(rep, params)


def positions_with_aged_occurrences(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Reported positions whose asset has aged open street-light occurrences."""
    src, params, rep = _report(spark, base_dir, params)
    return analytics.positions_with_aged_occurrences(rep, occurrences.aged_open_occurrences(src, params))


def facility_outage_overview(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Gateway items, offline items, outage minutes and dropouts per facility."""
    src, params, rep = _report(spark, base_dir, params)
    return analytics.facility_outage_overview(rep, src.gateways, params)


def reporting_activators_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct activators per company that sent a daily report."""
    return analytics.reporting_activators_approx(fleet_sources(spark, base_dir))


# ---------------------------------------------------------------- problem and action rules


def report_problem_rules() -> tuple[list[problems.Rule], list[problems.Rule]]:
    """Example problem rules over the report, before and after gateway attribution.

    Before: a disconnected sensor is 'Desconectado' (gateway attribution then
    overwrites it when an outage explains the dropout); a battery below 3.0 V
    is 'Bateria baixa'; a sensor that never reported is 'Sem sinal'. After: an
    asset with an aged open street-light occurrence pushes
    'Provável defeito na Luminária'.
    """
    before = [
        (F.col("connected") == config.CONNECTED_NO, config.PROBLEM_DISCONNECTED),
        (F.col("voltage") < 3.0, "Bateria baixa"),
        (F.col("last_signal_at").isNull(), "Sem sinal"),
    ]
    after = [(F.col("aged_occurrences") > 0, config.LIGHT_DEFECT_DIAGNOSTIC)]
    return before, after


def problem_rules(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """The report with its problem rules applied around gateway attribution."""
    src, params = _setup(spark, base_dir, params)
    before, after = report_problem_rules()
    return report.asset_health_report(src, params, before, after, with_occurrences=True)


# Follow-up action of a position, by its slot-1 problem, first match wins.
ACTION_RULES = (
    (config.PROBLEM_GATEWAY_OFFLINE, "Verificar gateway"),
    (config.PROBLEM_DISCONNECTED, "Visita técnica"),
    ("Sem sinal", "Visita técnica"),
    ("Bateria baixa", "Trocar bateria"),
    (config.LIGHT_DEFECT_DIAGNOSTIC, "Substituir luminária"),
)


def action_rules(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Follow-up action for each reported position, from its problem stack."""
    rows = problem_rules(spark, base_dir, params)
    action = F.lit("Nenhuma")
    for problem, act in reversed(ACTION_RULES):
        action = F.when(F.col("problem_1") == problem, F.lit(act)).otherwise(action)
    return rows.select("position_id", "company_id", "facility_id", "problem_1", "problem_2", action.alias("action"))


def battery_replacement_due(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Reported positions whose battery is forecast to run out within 90 days."""
    src, params = _setup(spark, base_dir, params)
    return analytics.battery_replacement_due(src, params)


def dropouts_by_reporting_gateway(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Positions and dropouts per gateway the sensors report through, with its status."""
    src, params, rep = _report(spark, base_dir, params)
    return analytics.dropouts_by_reporting_gateway(rep, src.gateways, params)


def own_gateway_attribution(spark: SparkSession, base_dir: str, params: ReportParams | None = None) -> DataFrame:
    """Disconnected positions with whether the gateway they report through explains the dropout."""
    src, params = _setup(spark, base_dir, params)
    return analytics.own_gateway_attribution(src, params)
