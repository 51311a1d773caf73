"""Report parameters, thresholds and label tables.

Label values stay in Portuguese because they are what the BI dashboards
filter on; column names are English snake_case.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

# Report clock: a UTC instant, held zone-less.
DEFAULT_AS_OF = _dt.datetime(2024, 1, 31, 0, 0, 0)

# Sensor and gateway times are shown at this fixed offset from UTC (no DST).
DEFAULT_OFFSET_HOURS = -3

# A gateway whose last heartbeat is older than this is offline.
GATEWAY_MAX_AGE_MINUTES = 30
# A sensor whose last signal is this old or older is disconnected.
SENSOR_MAX_AGE_HOURS = 3
# An offline gateway explains a dropout when its last heartbeat is this close
# to the sensor's last signal, either way, bounds included.
OUTAGE_TOLERANCE_HOURS = 12
# Occurrences must have been created at or before midnight this many days ago.
OCCURRENCE_MIN_AGE_DAYS = 5

DEFAULT_URL_TEMPLATE = "https://fleet.example/positions/{position_id}?tab=global"
DEFAULT_MODEL_LABEL = "Modelo EX"
DEFAULT_VENDOR_LABEL = "Fornecedor"

# Values the report compares against, byte for byte.
CONNECTED_YES = "Sim"
CONNECTED_NO = "Não"
UNDEFINED = "Indefinido"
EMPTY_NOTE = "Vazio"
PROBLEM_NORMAL = "Normal"
PROBLEM_DISCONNECTED = "Desconectado"
PROBLEM_GATEWAY_OFFLINE = "Gateway Offline"
DAILY_REPORT_TYPE = "DAILY"
MODBUS_SENSOR_TYPE = "Mod Bus"
VIBRATION_SENSOR_TYPE = "Vibração e temperatura"
STREET_LIGHT_ASSET_TYPE = "Luminária Pública"
LIGHT_DEFECT_DIAGNOSTIC = "Provável defeito na Luminária"

# Board type and sensor type ids whose sensors are shown under the model label.
MODEL_BOARD_TYPE_ID = 5
MODEL_SENSOR_TYPE_ID = 1

# Mod Bus sensors are reclassified by the first keyword group found in the
# lower-cased label of their first measure; no match gives "Outro".
MODBUS_LABEL_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("vazão", "velocidade", "volume", "consumo"), "Vazão / Hidrômetro"),
    (("nível",), "Nível"),
    (("status",), "ON/OFF"),
    (("pressão",), "Pressão"),
    (("temperatura",), "Temperatura Mod Bus"),
    (("tensão", "totalizador", "corrente"), "Multimedidor"),
)
MODBUS_FALLBACK_TYPE = "Outro"

# Firmware releases of the second hardware generation of vibration sensors.
SECOND_GENERATION_FIRMWARE = ("FwC-1.7", "FwC-1.6", "FwC-1.7-rc0")
THIRD_GENERATION_HARDWARE = "1.3"

# User profiles that identify who installed a sensor.
CLIENT_PROFILES = ("CLIENTE_MASTER_VIEW", "CLIENTE_MASTER", "CLIENTE_COMUM", "MESA_ANALISTA")
VENDOR_PROFILES = ("MESA_MASTER", "EXECUTIVO_MASTER")
CLIENT_LABEL = "Cliente"
REPRESENTATIVE_LABEL = "Representante"

# Portfolio tokens in a company note, tested and removed in this order.
PORTFOLIO_TOKENS = ("carteira 1", "carteira 2", "carteira 3", "carteira")


@dataclass(frozen=True)
class ReportParams:
    """Everything that changes what the report computes."""

    as_of: _dt.datetime = DEFAULT_AS_OF
    offset_hours: float = DEFAULT_OFFSET_HOURS
    url_template: str = DEFAULT_URL_TEMPLATE
    model_label: str = DEFAULT_MODEL_LABEL
    vendor_label: str = DEFAULT_VENDOR_LABEL
    tolerance_hours: float = OUTAGE_TOLERANCE_HOURS
    gateway_max_age_minutes: float = GATEWAY_MAX_AGE_MINUTES
    sensor_max_age_hours: float = SENSOR_MAX_AGE_HOURS
    occurrence_min_age_days: int = OCCURRENCE_MIN_AGE_DAYS
    # How short RSSI readings are recognised: "float" or "integer".
    rssi_mode: str = "float"
    # A daily report without a battery forecast shows epoch 0 ("epoch") or NULL ("null").
    missing_forecast: str = "epoch"

    def with_as_of(self, as_of) -> "ReportParams":
        """The same parameters at another report clock."""
        return replace(self, as_of=parse_as_of(as_of))


def parse_as_of(value) -> _dt.datetime:
    """Accept a datetime (naive UTC or aware) or ISO text; return naive UTC."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("Z", "+00:00")
    return parse_as_of(_dt.datetime.fromisoformat(text))


# Column headers of the report as the BI dashboards display them, in report order.
DISPLAY_HEADERS: tuple[tuple[str, str], ...] = (
    ("company", "Empresa"),
    ("facility", "Unidade"),
    ("asset", "Equipamento"),
    ("position_name", "Ponto"),
    ("position_id", "Position"),
    ("connected", "Conectado"),
    ("rssi", "RSSI"),
    ("battery_forecast_at", "Data Bateria"),
    ("initial_voltage", "Tensão Inicial"),
    ("voltage", "Tensão Atual"),
    ("consumption", "Consumo"),
    ("temperature", "Temperatura"),
    ("sensor_type", "SensorType"),
    ("qr_code", "QR Code"),
    ("activated_at", "Ativado"),
    ("last_signal_at", "Ultimo Sinal"),
    ("gateway_id", "GatewayId"),
    ("firmware", "Firmware"),
    ("representative", "Representante"),
    ("company_id", "CompanyId"),
    ("facility_id", "FacilityId"),
    ("asset_id", "AssetId"),
    ("activator_id", "UUID"),
    ("acquisition_count", "N° Coletas"),
    ("sector", "Setor"),
    ("company_note", "Observação Empresa"),
    ("portfolio", "Carteira"),
    ("hardware", "Hardware"),
    ("is_retrofit", "Retrofit"),
    ("batch", "Lote"),
    ("acquisition_interval", "Tempo de Coleta"),
    ("spectral_window", "Janela Spectral"),
    ("gateway_on_facility", "Gateway na Unidade"),
    ("service_life_days", "Tempo de Vida (dias)"),
    ("gateway_connected", "Gateway Online"),
    ("installer", "User Ativação"),
    ("installer_representative", "User Representante"),
    ("installer_profile", "User Profile"),
    ("asset_type", "Tipo de Equipamento"),
    ("version", "Versão"),
    ("installed_by", "Implantação"),
    ("problem_1", "Problema"),
    ("problem_2", "Problema Secundário"),
    ("problem_3", "Problema Terciário"),
    ("problem_4", "Problema Quaternário"),
    ("link", "Link"),
)
