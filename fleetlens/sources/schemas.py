"""Declared schemas of every source; nothing is inferred from the data."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REPRESENTATIVES = _schema(("id", _L), ("name", _S))
LOOKUPS = _schema(("kind", _S), ("id", _L), ("name", _S))
COMPANIES = _schema(
    ("id", _L), ("name", _S), ("complement", _S), ("representative_id", _L), ("skip_metrics", _B)
)
FACILITIES = _schema(("id", _L), ("name", _S), ("company_id", _L))
USERS = _schema(("id", _L), ("name", _S), ("profile", _S), ("representative_id", _L))
ASSETS = _schema(
    ("id", _L),
    ("name", _S),
    ("facility_id", _L),
    ("sector_id", _L),
    ("sys_asset_type_id", _L),
    ("asset_type_id", _L),
    ("deleted_at", _TS),
)
BOARDS = _schema(
    ("id", _L),
    ("board_type_id", _L),
    ("asset_id", _L),
    ("activator_id", _S),
    ("updated_at", _TS),
    ("updated_by", _L),
)
POSITIONS = _schema(
    ("id", _L),
    ("board_id", _L),
    ("sensor_type_id", _L),
    ("name", _S),
    ("acquisition_count", _L),
    ("last_acquisition_at", _TS),
    ("battery_voltage", _D),
    ("details", _S),
    ("visible", _B),
    ("deleted_at", _TS),
)
SUMMARIES = _schema(("report_id", _L), ("created_at", _TS), ("report", _S))
OCCURRENCES = _schema(
    ("id", _L), ("asset_id", _L), ("created_at", _TS), ("closed_at", _TS), ("deleted_at", _TS)
)
DIAGNOSTICS = _schema(("occurrence_id", _L), ("diagnostic", _S), ("deleted_at", _TS))

GATEWAY_NETWORK = _schema(("rssi", _L), ("technology", _S), ("operator", _S))
GATEWAY_HARDWARE = _schema(("model", _S), ("firmware", _S), ("serial", _S))
GATEWAYS = _schema(
    ("gateway_id", _S),
    ("facility_id", _S),
    ("health_check_ms", _L),
    ("network", GATEWAY_NETWORK),
    ("hardware", GATEWAY_HARDWARE),
    ("tags", T.ArrayType(_S, True)),
)

# The eleven relational sources, in the order the scan report lists them.
RELATIONAL: dict[str, T.StructType] = {
    "representatives": REPRESENTATIVES,
    "lookups": LOOKUPS,
    "companies": COMPANIES,
    "facilities": FACILITIES,
    "users": USERS,
    "assets": ASSETS,
    "boards": BOARDS,
    "positions": POSITIONS,
    "summaries": SUMMARIES,
    "occurrences": OCCURRENCES,
    "diagnostics": DIAGNOSTICS,
}

HEARTBEATS = _schema(("gateway_id", _S), ("sent_ms", _L))

ALL_SOURCES: dict[str, T.StructType] = {**RELATIONAL, "gateways": GATEWAYS, "heartbeats": HEARTBEATS}
