"""The cleaned, classified inventory of active sensor positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import ReportParams
from fleetlens.functions import classify, jsonfields, numeric, text, timefns
from fleetlens.operators import filters, joins
from fleetlens.sources.relational import FleetSources

# The inventory's columns, in report order.
INVENTORY_COLUMNS = (
    "company", "facility", "asset", "position_name", "position_id", "connected", "rssi",
    "battery_forecast_at", "initial_voltage", "voltage", "consumption", "temperature",
    "sensor_type", "qr_code", "activated_at", "last_signal_at", "gateway_id", "firmware",
    "representative", "company_id", "facility_id", "asset_id", "activator_id",
    "acquisition_count", "sector", "company_note", "portfolio", "hardware", "is_retrofit",
    "batch", "acquisition_interval", "spectral_window", "gateway_on_facility",
    "service_life_days", "gateway_connected", "installer", "installer_representative",
    "installer_profile", "asset_type", "version", "installed_by",
)


def companies_with_notes(companies: DataFrame) -> DataFrame:
    """Companies with their portfolio label and cleaned note.

    Derived on the company table, before any join, so the text work runs once
    per company rather than once per position.
    """
    return companies.withColumn("portfolio", text.portfolio_extract(F.col("complement"))).withColumn(
        "company_note", text.portfolio_note_clean(F.col("complement"))
    )


def positions_with_labels(positions: DataFrame) -> DataFrame:
    """Positions with the label of their first measure; the JSON details column
    is parsed here and dropped, so it never travels through a shuffle."""
    return positions.withColumn("label", jsonfields.measure_label(F.col("details"))).drop("details")


def active_chain(src: FleetSources) -> DataFrame:
    """Active positions with their chain, company notes and measure labels."""
    return filters.active_positions(
        positions_with_labels(src.positions),
        src.boards,
        src.assets,
        src.facilities,
        companies_with_notes(src.companies),
    )


def classified_positions(src: FleetSources, params: ReportParams) -> DataFrame:
    """One row per active position with every position-level column of the inventory.

    Adds hierarchy names, the installing user, local times, connectivity,
    service life and the final sensor type. Summary fields are added later.
    """
    df = joins.hierarchy_join(active_chain(src), src.lookups, src.representatives)
    df = joins.installer_join(df, src.users, src.representatives)
    by_label = classify.sensor_type_from_label(F.col("sensor_type"), F.col("label"))
    final_type = classify.sensor_model_override(
        by_label, F.col("board_type_id"), F.col("matched_sensor_type_id"), params.model_label
    )
    activated = timefns.local_minute(F.col("board_updated_at"), params.offset_hours)
    last_signal = timefns.local_minute(F.col("last_acquisition_at"), params.offset_hours)
    df = df.withColumns(
        {
            "sensor_type_raw": F.col("sensor_type"),
            "sensor_type": final_type,
            "activated_at": activated,
            "last_signal_at": last_signal,
            "qr_code": text.qr_code(F.col("activator_id")),
            "installed_by": classify.installer_class(F.col("installer_profile"), params.vendor_label),
        }
    )
    connected = classify.sensor_connected(
        F.col("last_signal_at"), params.as_of, params.offset_hours, params.sensor_max_age_hours
    )
    life = timefns.whole_days_between(F.col("activated_at"), F.col("last_signal_at"))
    return df.withColumns({"connected": connected, "service_life_days": life})


def summary_columns(params: ReportParams) -> dict[str, Column]:
    """Inventory columns derived from the text fields of a joined daily report.

    A row without a report has NULL text everywhere; its battery forecast then
    reads as epoch 0 (or NULL with ``missing_forecast="null"``) and its RSSI as 0,
    as the report has always shown them.
    """
    forecast_text = F.col("battery_life_forecast")
    if params.missing_forecast == "epoch":
        forecast_text = F.coalesce(forecast_text, F.lit("0"))
    forecast_ms = numeric.epoch_millis(forecast_text)
    return {
        "rssi": numeric.rssi_rescale(numeric.lenient_double(F.col("last_collect_rssi")), params.rssi_mode),
        "battery_forecast_at": timefns.epoch_ms_to_local_minute(forecast_ms, params.offset_hours),
        "initial_voltage": numeric.lenient_double(F.col("initial_battery_voltage")),
        "consumption": numeric.lenient_double(F.col("battery_consumption")),
        "temperature": numeric.lenient_double(F.col("temperature")),
        "gateway_id": F.col("gateway_id"),
        "firmware": text.firmware_normalize(F.col("firmware")),
        "hardware": F.col("hardware_version"),
        "is_retrofit": F.col("is_retrofit"),
        "batch": F.col("batch"),
        "acquisition_interval": F.col("acquisition_interval"),
        "spectral_window": numeric.half_of(numeric.lenient_integer(F.col("spectral_window"))),
        "gateway_on_facility": F.col("is_gateway_on_facility"),
        "gateway_connected": F.col("is_gateway_connected"),
    }


def position_columns() -> dict[str, Column]:
    return {
        "company": F.col("company_name"),
        "facility": F.col("facility_name"),
        "asset": F.col("asset_name"),
        "voltage": F.col("battery_voltage"),
    }


def inventory_select(df: DataFrame, params: ReportParams, keep: tuple[str, ...] = ()) -> DataFrame:
    """Final projection to the inventory's 41 columns (plus ``keep``)."""
    derived = {**summary_columns(params), **position_columns()}
    firmware = derived["firmware"]
    derived["version"] = classify.sensor_version(F.col("sensor_type"), F.col("hardware_version"), firmware)
    cols = [derived[name].alias(name) if name in derived else F.col(name) for name in INVENTORY_COLUMNS]
    return df.select(*cols, *keep)


def endpoint_inventory(src: FleetSources, params: ReportParams) -> DataFrame:
    """One row per (active position, matching daily report), or one row with NULL
    report fields when the position's activator sent no daily report."""
    positions = classified_positions(src, params)
    daily = joins.daily_reports(src.summaries)
    return inventory_select(joins.daily_report_join(positions, daily, src.boards), params)
