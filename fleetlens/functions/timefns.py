"""Zone-free time arithmetic on TIMESTAMP_NTZ columns.

All report times are wall-clock minutes at a fixed offset from UTC. Spark's
``date_trunc`` and ``date_format`` route TIMESTAMP_NTZ values through the
session time zone, so here every conversion is done as whole-unit arithmetic
from the epoch (``timestampdiff`` / ``timestampadd``), which never consults a
zone and stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MILLIS_PER_MINUTE = 60_000

# Instants a nanosecond-resolution clock can hold: 1677-09-22 00:00:00 UTC up
# to 2262-04-11 23:47:16.854 UTC, as epoch milliseconds. Outside them an epoch
# value is treated as unreadable.
MIN_EPOCH_MS = -9_223_286_400_000
MAX_EPOCH_MS = 9_223_372_036_854


def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; the text is parsed without any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact on bigint."""
    d = F.lit(divisor).cast("bigint")
    return F.call_function("div", value - F.pmod(value, d), d)


def minutes_since_epoch(ts: Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts``, rounded down (bigint)."""
    micros = F.timestamp_diff("MICROSECOND", epoch(), ts)
    return floor_div(micros, MICROS_PER_MINUTE)


def from_epoch_minutes(minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, epoch())


def local_minute(ts: Column, offset_hours: float) -> Column:
    """Shift a UTC wall time by a fixed offset and cut it down to the minute."""
    offset_micros = int(round(offset_hours * 3600 * 1_000_000))
    micros = F.timestamp_diff("MICROSECOND", epoch(), ts) + F.lit(offset_micros)
    return from_epoch_minutes(floor_div(micros, MICROS_PER_MINUTE))


def epoch_ms_to_local_minute(ms: Column, offset_hours: float) -> Column:
    """Epoch milliseconds (UTC) to the local minute; out-of-range gives NULL."""
    offset_ms = int(round(offset_hours * 3600 * 1000))
    in_range = (ms >= F.lit(MIN_EPOCH_MS)) & (ms <= F.lit(MAX_EPOCH_MS))
    minutes = floor_div(ms + F.lit(offset_ms), MILLIS_PER_MINUTE)
    return F.when(in_range, from_epoch_minutes(minutes))


def local_now(as_of: _dt.datetime, offset_hours: float) -> Column:
    """The report clock at the local offset, not truncated."""
    return ntz_literal(as_of + _dt.timedelta(hours=offset_hours))


def minute_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm' without consulting a time zone."""
    return F.substring(ts.cast("string"), 1, 16)


def second_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', fractions of a second dropped."""
    return F.substring(ts.cast("string"), 1, 19)


def day_first_minute_text(ts: Column) -> Column:
    """'dd/MM/yyyy HH:mm' of a minute-truncated time."""
    text = ts.cast("string")
    return F.concat(
        F.substring(text, 9, 2),
        F.lit("/"),
        F.substring(text, 6, 2),
        F.lit("/"),
        F.substring(text, 1, 4),
        F.lit(" "),
        F.substring(text, 12, 5),
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, rounded down; negative gives 0."""
    days = floor_div(F.timestamp_diff("MINUTE", start, end), 1440)
    return F.when(days < 0, F.lit(0).cast("bigint")).otherwise(days)
