"""Lenient number reading and display rounding, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. No spaces, no thousands or comma separators.
# (Patterns end in \z: $ would also match before a final line break.)
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole numbers written without an exponent; zeros may follow the point.
PLAIN_WHOLE_PATTERN = r"^([+-]?[0-9]+)(?:\.0*)?\z"
# An integer with optional sign, surrounding ASCII white space allowed.
INTEGER_PATTERN = r"^[ \t\n\r\f\x0B]*([+-]?)0*([0-9]+)[ \t\n\r\f\x0B]*\z"
# Epoch milliseconds: an optional minus sign and digits only.
EPOCH_MS_PATTERN = r"^-?[0-9]+\z"
ASCII_SPACE = " \t\n\x0b\f\r"


def lenient_double(text: Column) -> Column:
    """Decimal text to double, ASCII white space around it allowed; other text, NaN and infinities give NULL."""
    text = F.btrim(text, F.lit(ASCII_SPACE))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def whole_number(text: Column) -> Column:
    """Decimal text whose value is whole ('17', '17.0', '1.7e1') to bigint, else NULL."""
    plain = F.when(text.rlike(PLAIN_WHOLE_PATTERN), F.regexp_extract(text, PLAIN_WHOLE_PATTERN, 1).try_cast("bigint"))
    # With an exponent the decimal may be rounded to a whole number; the double tells.
    value = F.when(text.rlike(DECIMAL_PATTERN) & text.rlike("[eE]"), text.try_cast("decimal(38,18)"))
    exact = (value == F.floor(value)) & (value.cast("double") == text.try_cast("double"))
    return F.coalesce(plain, F.when(exact, value.try_cast("bigint")))


def lenient_integer(text: Column) -> Column:
    """Integer text (sign and digits, padding allowed) to bigint, else NULL."""
    sign = F.regexp_extract(text, INTEGER_PATTERN, 1)
    digits = F.regexp_extract(text, INTEGER_PATTERN, 2)
    return F.when(text.rlike(INTEGER_PATTERN), F.concat(sign, digits).try_cast("bigint"))


def epoch_millis(text: Column) -> Column:
    """Text of an optional '-' and digits to bigint milliseconds, else NULL."""
    return F.when(text.rlike(EPOCH_MS_PATTERN), text.try_cast("bigint"))


def half_of(value: Column) -> Column:
    """Integer halving, truncated toward zero."""
    return F.call_function("div", value, F.lit(2).cast("bigint"))


def rssi_rescale(value: Column, mode: str = "float") -> Column:
    """Scale by ten when the reading's shortest text has fewer than four characters.

    In ``float`` mode (the default, readings as doubles) that is exactly
    0 <= v < 10 with at most one decimal ('7.0', '9.5'); in ``integer`` mode
    (readings as whole numbers) it is -99 to 999 ('-7', '999'). Such readings
    were sent in a coarser unit. NULL becomes 0.
    """
    if mode == "integer":
        whole = value.try_cast("bigint")
        short = F.length(whole.cast("string")) < 4
        return F.coalesce(F.when(short, whole * F.lit(10)).otherwise(whole), F.lit(0).cast("bigint")).cast("double")
    if mode != "float":
        raise ValueError(f"unknown rssi mode {mode!r}")
    short = F.length(value.cast("string")) < 4
    return F.coalesce(F.when(short, value * F.lit(10.0)).otherwise(value), F.lit(0.0))


def round_half_even(value: Column, digits: int) -> Column:
    """Scale by 10^digits in double arithmetic, round half to even, scale back.

    1.015 gives 1.01 (1.015 * 100 is just below 101.5); -0.0 becomes 0.0.
    """
    scale = float(10**digits)
    rounded = F.rint(value * F.lit(scale)) / F.lit(scale)
    return F.when(rounded == F.lit(0.0), F.lit(0.0)).otherwise(rounded)
