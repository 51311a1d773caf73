"""Reading the JSON text columns: summary reports and position details.

``from_json`` stops after the first value of a text and ignores what follows. So
each text is read as the first element of a list that a marker object ends: only
if the list has exactly those two elements was the text one whole JSON object.
Any other text yields NULL in every field, never a partial result. The reader is
strict (no NaN literals, single quotes or raw control characters), and each text
is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "__end_of_text"

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# JSON key of each summary field and the column it becomes, in report order.
REPORT_FIELDS: tuple[tuple[str, str], ...] = (
    ("id", "summary_activator_id"),
    ("type", "summary_type"),
    ("batteryLifeForecast", "battery_life_forecast"),
    ("initialBatteryVoltage", "initial_battery_voltage"),
    ("temperature", "temperature"),
    ("lastCollectRSSI", "last_collect_rssi"),
    ("gatewayId", "gateway_id"),
    ("firmware", "firmware"),
    ("batteryConsumption", "battery_consumption"),
    ("isRetrofit", "is_retrofit"),
    ("hardwareVersion", "hardware_version"),
    ("batch", "batch"),
    ("acquisitionInterval", "acquisition_interval"),
    ("spectralWindow", "spectral_window"),
    ("isGatewayOnFacility", "is_gateway_on_facility"),
    ("isGatewayConnected", "is_gateway_connected"),
)
REPORT_COLUMNS = tuple(name for _, name in REPORT_FIELDS)

_REPORT_FIELDS = [T.StructField(key, T.StringType()) for key, _ in REPORT_FIELDS]
_KEY_FIELDS = [T.StructField("id", T.VariantType()), T.StructField("type", T.StringType())]


def _whole_object(text: Column, fields: list[T.StructField]) -> Column:
    """The text as a struct of ``fields`` if it is one JSON object and nothing else, or NULL."""
    schema = T.ArrayType(T.StructType([*fields, T.StructField(END, T.StringType())]))
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{END}":"1"}}]'))
    parsed = F.from_json(listed, schema, STRICT_JSON)
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)).getField(END) == "1")
    return F.when(whole, F.get(parsed, F.lit(0)))


def report_struct(report: Column) -> Column:
    """Parse a summary report into a struct with sixteen text fields (NULL if invalid)."""
    return _whole_object(report, _REPORT_FIELDS)


def exact_report_struct(report: Column) -> Column:
    """As ``report_struct``, with all digits of long decimal numbers.

    Numbers with a fraction are read as doubles there, which is enough to work with and
    fast. What may come from a longer number is read again as a variant.
    """
    quick = report_struct(report)
    exact = _whole_object(report, [T.StructField(key, T.VariantType()) for key, _ in REPORT_FIELDS])

    def text(key: str) -> Column:
        value = quick.getField(key)
        rounded = value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z") & (F.length(value) > 16)
        return F.when(rounded, F.variant_get(exact.getField(key), "$", "string")).otherwise(value)

    return F.when(quick.isNotNull(), F.struct(*[text(key).alias(key) for key, _ in REPORT_FIELDS]))


def report_field_columns(parsed: Column) -> list[Column]:
    """The sixteen fields of a parsed report, named as the report's columns."""
    return [parsed.getField(key).alias(name) for key, name in REPORT_FIELDS]


def typed_report_key(report: Column, report_type: str) -> Column:
    """The report's ``id`` text when the report is a valid JSON object of the
    given ``type`` (exactly) whose ``id`` is a JSON string; NULL otherwise.

    ``id`` is parsed as a variant in the same single parse, so a string id and
    a numeric one, which read alike as text, are told apart.
    """
    parsed = _whole_object(report, _KEY_FIELDS)
    ident = parsed.getField("id")
    qualifies = (parsed.getField("type") == F.lit(report_type)) & (F.schema_of_variant(ident) == F.lit("STRING"))
    return F.when(qualifies, F.variant_get(ident, "$", "string"))


def reported_value(report: Column, key: str) -> Column:
    """A struct of the report's ``id`` and the text of one field, ``value``; the id is NULL unless it is a JSON string."""
    parsed = _whole_object(report, [T.StructField("id", T.VariantType()), T.StructField(key, T.StringType())])
    ident = parsed.getField("id")
    text_id = F.when(F.schema_of_variant(ident) == F.lit("STRING"), F.variant_get(ident, "$", "string"))
    return F.struct(text_id.alias("id"), parsed.getField(key).alias("value"))


def measure_label(details: Column) -> Column:
    """Label of the first measure; NULL when any step is missing or the text is invalid.

    Measures are read as a variant, so they may be anything, and a text that happens to
    hold JSON stays a text.
    """
    parsed = _whole_object(details, [T.StructField("measures", T.VariantType())])
    return F.try_variant_get(parsed.getField("measures"), "$[0].label", "string")
