"""Lenient number readers agree with a plain-Python reading on generated text."""

import math
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions import numeric

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
INTEGER = re.compile(r"[+-]?\d+")
SPACE = " \t\n\r\f\x0b"

pieces = st.sampled_from(["", "-", "+", "0", "1", "7", "12", "3", ".", ",", "5", "e", "E", "-3", "+2", " ", "\t", "\n", "NaN", "inf", "x", "00", "9"])
texts = st.lists(pieces, max_size=7).map("".join)
SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def run_all(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    v = F.col("v")
    out = df.select(
        "i",
        numeric.lenient_double(v).alias("d"),
        numeric.whole_number(v).alias("w"),
        numeric.lenient_integer(v).alias("n"),
    )
    return [(r.d, r.w, r.n) for r in out.orderBy("i").collect()]


def py_double(text):
    if text is None or not DECIMAL.fullmatch(text.strip(SPACE)):
        return None
    value = float(text)
    return None if math.isinf(value) or math.isnan(value) else value


def py_whole(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    if value != value.to_integral_value() or abs(value) >= 2**63:
        return None
    return int(value)


def py_integer(text):
    if text is None or not INTEGER.fullmatch(text.strip(SPACE)):
        return None
    value = int(text.strip(SPACE))
    return value if -(2**63) <= value < 2**63 else None


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_number_readers_match_python(spark, values):
    assert run_all(spark, values) == [(py_double(v), py_whole(v), py_integer(v)) for v in values]
