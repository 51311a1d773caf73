"""Classification rules of the report, each one ``when`` chain over built-ins."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.functions import timefns


def sensor_type_from_label(sensor_type: Column, label: Column) -> Column:
    """Mod Bus sensors take the type of the first keyword group in their label.

    Matching is by substring of the lower-cased label: case-blind, accent-
    sensitive. Other sensor types, NULL included, pass through unchanged.
    """
    lowered = F.lower(label)
    by_label = F.lit(config.MODBUS_FALLBACK_TYPE)
    for keywords, target in reversed(config.MODBUS_LABEL_RULES):
        hit = None
        for word in keywords:
            test = lowered.contains(word)
            hit = test if hit is None else (hit | test)
        by_label = F.when(hit, F.lit(target)).otherwise(by_label)
    return F.when(sensor_type == F.lit(config.MODBUS_SENSOR_TYPE), by_label).otherwise(sensor_type)


def sensor_model_override(
    sensor_type: Column, board_type_id: Column, sensor_type_id: Column, model_label: str
) -> Column:
    """One board-type / sensor-type pair is shown under a model label."""
    hit = (board_type_id == F.lit(config.MODEL_BOARD_TYPE_ID)) & (
        sensor_type_id == F.lit(config.MODEL_SENSOR_TYPE_ID)
    )
    return F.when(hit, F.lit(model_label)).otherwise(sensor_type)


def sensor_version(sensor_type: Column, hardware: Column, firmware: Column) -> Column:
    """Hardware generation of vibration sensors; 'Indefinido' for other types.

    Hardware '1.3' wins; otherwise second-generation firmware gives '1.2';
    anything else, 'Indefinido' firmware included, gives '1.1'.
    """
    vibration = F.coalesce(sensor_type == F.lit(config.VIBRATION_SENSOR_TYPE), F.lit(False))
    return (
        F.when(~vibration, F.lit(config.UNDEFINED))
        .when(hardware == F.lit(config.THIRD_GENERATION_HARDWARE), F.lit("1.3"))
        .when(firmware.isin(*config.SECOND_GENERATION_FIRMWARE), F.lit("1.2"))
        .otherwise(F.lit("1.1"))
    )


def installer_class(profile: Column, vendor_label: str) -> Column:
    """Who installed a sensor, from the installing user's profile (exact match)."""
    return (
        F.when(profile.isin(*config.VENDOR_PROFILES), F.lit(vendor_label))
        .when(profile.isin(*config.CLIENT_PROFILES), F.lit(config.CLIENT_LABEL))
        .otherwise(F.lit(config.REPRESENTATIVE_LABEL))
    )


def sensor_connected(
    last_signal_at: Column, as_of: _dt.datetime, offset_hours: float, max_age_hours: float
) -> Column:
    """'Sim' when the last signal is less than ``max_age_hours`` old (future included)."""
    now = as_of + _dt.timedelta(hours=offset_hours)
    limit = timefns.ntz_literal(now - _dt.timedelta(hours=max_age_hours))
    return F.when(last_signal_at > limit, F.lit(config.CONNECTED_YES)).otherwise(
        F.lit(config.CONNECTED_NO)
    )


def gateway_connected(
    heartbeat_at: Column, as_of: _dt.datetime, offset_hours: float, max_age_minutes: float
) -> Column:
    """'Sim' when the heartbeat is at most ``max_age_minutes`` old (future included)."""
    now = as_of + _dt.timedelta(hours=offset_hours)
    limit = timefns.ntz_literal(now - _dt.timedelta(minutes=max_age_minutes))
    return F.when(heartbeat_at >= limit, F.lit(config.CONNECTED_YES)).otherwise(
        F.lit(config.CONNECTED_NO)
    )
