"""Edge cases of the column functions, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import classify, jsonfields, numeric, text, timefns


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def apply(spark, values, fn, dtype="string"):
    df = one_col(spark, values, dtype)
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_firmware_normalize(spark):
    got = apply(spark, [None, "", "1.7", "FwC-1.7", "é1", "Ünknown", " 1.6 "], text.firmware_normalize)
    assert got == ["Indefinido", "Indefinido", "Indefinido", "FwC-1.7", "é1", "Ünknown", "Indefinido"]


def test_strip_unprintable(spark):
    # Made-up ids with tab, NUL, CR LF, zero-width and no-break spaces.
    raw = ["gw\t-1", "gw\x00-2", "gw-3\r\n", "g​w-4", "gw -5", "gw ç 6", None]
    got = apply(spark, raw, text.strip_unprintable)
    assert got == ["gw-1", "gw-2", "gw-3", "gw-4", "gw-5", "gw ç 6", None]


@pytest.mark.parametrize(
    "note, portfolio, cleaned",
    [
        (None, "Vazio", "Vazio"),
        ("", "Vazio", "Vazio"),
        ("CARTEIRA 2", "Carteira 2", "Vazio"),
        ("Carteira 1, são-paulo", "Carteira 1", "São-Paulo"),
        ("carteira 10", "Carteira 1", "0"),
        ("carteira sul", "Carteira", "Sul"),
        ("sem grupo", "Vazio", "Sem Grupo"),
        ("carteira 3, carteira 1", "Carteira 1", "Vazio"),
        ("3m, carteira 1", "Carteira 1", "3M"),
        ("   ", "Vazio", "Vazio"),
        ("carteira  1", "Carteira", "1"),
        ("piloto\tcarteira 2", "Carteira 2", "Piloto"),
        ("vip  grupo, x", "Vazio", "Vip  Grupo X"),
        ("they're ok", "Vazio", "They'Re Ok"),
    ],
)
def test_portfolio_rules(spark, note, portfolio, cleaned):
    df = one_col(spark, [note])
    row = df.select(
        text.portfolio_extract(F.col("v")).alias("p"), text.portfolio_note_clean(F.col("v")).alias("n")
    ).first()
    assert (row.p, row.n) == (portfolio, cleaned)


def test_title_case_matches_python(spark):
    samples = ["são-paulo", "3m", "ábc déf", "x1y2", "o'neil", "ǆemal", "straße", "mIxEd CaSe"]
    got = apply(spark, samples, text.title_case)
    assert got[:6] == [s.title() for s in samples[:6]]
    assert got[7] == samples[7].title()


def test_qr_code_and_link(spark):
    assert apply(spark, ["ACT-00001234", "abc", "", None], text.qr_code) == ["001234", "abc", "", None]
    got = apply(spark, [7, 1234567890123], lambda c: text.position_link(c, "u/{position_id}?t={position_id}"), "bigint")
    assert got == ["u/7?t=7", "u/1234567890123?t=1234567890123"]


def test_lenient_double(spark):
    raw = ["3.6", "3,6", "abc", "", "n/d", "NaN", "Infinity", "1e400", "-7", "+2.5", ".5", "5.", "1E3", None]
    got = apply(spark, raw, numeric.lenient_double)
    assert got == [3.6, None, None, None, None, None, None, None, -7.0, 2.5, 0.5, 5.0, 1000.0, None]


def test_whole_number(spark):
    raw = ["17", "17.0", "1.7e1", "17.5", "n/a", "", None, "-3", "9223372036854775807"]
    got = apply(spark, raw, numeric.whole_number)
    assert got == [17, 17, 17, None, None, None, None, -3, 9223372036854775807]


def test_spectral_window(spark):
    raw = ["1025", "-7", "12.5", "abc", "", None, " 8 ", "+9", "0"]
    got = apply(spark, raw, lambda c: numeric.half_of(numeric.lenient_integer(c)))
    assert got == [512, -3, None, None, None, None, 4, 4, 0]


def test_rssi_rescale(spark):
    raw = [-7.0, 7.0, 12.0, None, 0.0, 9.5, 5.0, 99.0, -71.5, 0.30000000000000004, 10.0]
    got = apply(spark, raw, numeric.rssi_rescale, "double")
    assert got == [-7.0, 70.0, 12.0, 0.0, 0.0, 95.0, 50.0, 99.0, -71.5, 0.30000000000000004, 10.0]


def test_round_half_even(spark):
    got = apply(spark, [2.5, -0.5, 0.125, 1.015, 3.5, None, -0.004], lambda c: numeric.round_half_even(c, 0), "double")
    assert got[:2] == [2.0, 0.0] and str(got[1]) == "0.0"
    got2 = apply(spark, [0.125, 1.015, -0.004, None], lambda c: numeric.round_half_even(c, 2), "double")
    assert got2 == [0.12, 1.01, 0.0, None] and str(got2[2]) == "0.0"


def test_local_minute_is_zone_free(spark):
    raw = [dt.datetime(2024, 1, 1, 2, 59, 59), dt.datetime(1969, 12, 31, 23, 59, 30), None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "i int, v timestamp_ntz")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = [r.o for r in df.select("i", timefns.local_minute(F.col("v"), -3).alias("o")).orderBy("i").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert got == [dt.datetime(2023, 12, 31, 23, 59), dt.datetime(1969, 12, 31, 20, 59), None]


def test_epoch_conversion(spark):
    raw = [0, 1706659259999, -1, None, 10**16, 1706607644, -9223286400001]
    got = apply(spark, raw, lambda c: timefns.epoch_ms_to_local_minute(c, -3), "bigint")
    assert got == [
        dt.datetime(1969, 12, 31, 21, 0),
        dt.datetime(2024, 1, 30, 21, 0),
        dt.datetime(1969, 12, 31, 20, 59),
        None,
        None,
        dt.datetime(1970, 1, 20, 15, 3),
        None,
    ]


def test_battery_forecast_text(spark):
    raw = [None, "0", "1706659259999", "abc", "", "1735689600000.0", "+5"]
    conv = lambda c: timefns.epoch_ms_to_local_minute(numeric.epoch_millis(F.coalesce(c, F.lit("0"))), -3)
    got = apply(spark, raw, conv)
    assert got == [
        dt.datetime(1969, 12, 31, 21, 0),
        dt.datetime(1969, 12, 31, 21, 0),
        dt.datetime(2024, 1, 30, 21, 0),
        None,
        None,
        None,
        None,
    ]


def test_whole_days(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 2, 1, 0)),
        (dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 2, 0, 0)),
        (dt.datetime(2024, 1, 5, 0, 0), dt.datetime(2024, 1, 2, 0, 0)),
        (None, dt.datetime(2024, 1, 2, 0, 0)),
        (dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 3, 23, 59)),
    ]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i int, a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select("i", timefns.whole_days_between(F.col("a"), F.col("b")).alias("d")).orderBy("i").collect()]
    assert got == [0, 1, 0, None, 2]


def test_status_thresholds(spark):
    as_of = dt.datetime(2024, 1, 31)
    signals = [
        dt.datetime(2024, 1, 30, 18, 0),  # exactly 3 h
        dt.datetime(2024, 1, 30, 18, 1),  # 2 h 59 min
        dt.datetime(2024, 1, 30, 23, 0),  # future
        None,
    ]
    got = apply(spark, signals, lambda c: classify.sensor_connected(c, as_of, -3, 3), "timestamp_ntz")
    assert got == ["Não", "Sim", "Sim", "Não"]
    beats = [dt.datetime(2024, 1, 30, 20, 30), dt.datetime(2024, 1, 30, 20, 29), dt.datetime(2024, 1, 30, 21, 5), None]
    got = apply(spark, beats, lambda c: classify.gateway_connected(c, as_of, -3, 30), "timestamp_ntz")
    assert got == ["Sim", "Não", "Sim", "Não"]


def test_sensor_type_from_label(spark):
    labels = ["Consumo nível", "NÍVEL", "nivel", None, "Status bomba", "Pressão", "Pressão", "Corrente fase", "Temperatura"]
    df = spark.createDataFrame([(i, "Mod Bus", v) for i, v in enumerate(labels)], "i int, t string, l string")
    got = [r.o for r in df.select("i", classify.sensor_type_from_label(F.col("t"), F.col("l")).alias("o")).orderBy("i").collect()]
    assert got == [
        "Vazão / Hidrômetro", "Nível", "Outro", "Outro", "ON/OFF", "Outro", "Pressão", "Multimedidor",
        "Temperatura Mod Bus",
    ]
    other = spark.createDataFrame([("Corrente", "Vazão"), (None, "Vazão")], "t string, l string")
    assert [r.o for r in other.select(classify.sensor_type_from_label(F.col("t"), F.col("l")).alias("o")).collect()] == [
        "Corrente",
        None,
    ]


def test_sensor_version(spark):
    rows = [
        ("Vibração e temperatura", None, "Indefinido", "1.1"),
        ("Vibração e temperatura", None, "FwC-1.6", "1.2"),
        ("Vibração e temperatura", "1.3", "FwC-1.5", "1.3"),
        ("Vibração e temperatura", "1.30", "fwc-1.7", "1.1"),
        ("Modelo EX", "1.3", "FwC-1.7", "Indefinido"),
        (None, "1.3", "FwC-1.7", "Indefinido"),
    ]
    df = spark.createDataFrame(rows, "t string, h string, f string, want string")
    got = df.select(classify.sensor_version(F.col("t"), F.col("h"), F.col("f")).alias("o"), "want").collect()
    assert all(r.o == r.want for r in got)


def test_installer_class(spark):
    profiles = ["MESA_ANALISTA", "MESA_MASTER", None, "cliente_master", "CLIENTE_MASTER ", "EXECUTIVO_MASTER"]
    got = apply(spark, profiles, lambda c: classify.installer_class(c, "Fornecedor"))
    assert got == ["Cliente", "Fornecedor", "Representante", "Representante", "Representante", "Fornecedor"]


def test_report_struct_strictness(spark):
    reports = [
        '{"id": "a", "type": "DAILY", "temperature": 1.30, "isRetrofit": true, "batch": [1, 2]}',
        '{"id": "a", "type": "DAI',
        '[{"id": "a"}]',
        '{"id": "a", "temperature": NaN}',
        "{'id': 'a'}",
        '"text"',
        "",
        None,
        '{"id": null, "type": "DAILY"}',
        '{"type": "daily", "id": "b", "extra": {"x": 1}}',
    ]
    df = one_col(spark, reports)
    rows = df.select("i", jsonfields.report_struct(F.col("v")).alias("r")).orderBy("i").collect()
    first = rows[0].r
    assert (first.id, first.type, float(first.temperature), first.isRetrofit, first.batch.replace(" ", "")) == (
        "a", "DAILY", 1.3, "true", "[1,2]",
    )
    assert all(r.r is None for r in rows[1:8])
    assert rows[8].r.id is None and rows[8].r.type == "DAILY"
    assert rows[9].r.type == "daily"


def test_measure_label(spark):
    details = [
        '{"measures": [{"label": "Vaz\\u00e3o total"}, {"label": "x"}]}',
        '{"measures": []}',
        "{}",
        '{"measures": [{"unit": "m"}]}',
        '{"measures": [{"label": null}]}',
        '{"measures": [{"label": "Nível"}',
        None,
        "",
        '{"measures": [{"label": "  Padded "}]}',
        '{"measures": "oops"}',
    ]
    got = apply(spark, details, jsonfields.measure_label)
    assert got == ["Vazão total", None, None, None, None, None, None, None, "  Padded ", None]


def test_typed_report_key(spark):
    reports = [
        '{"id": "a", "type": "DAILY"}',
        '{"id": 5, "type": "DAILY"}',
        '{"id": null, "type": "DAILY"}',
        '{"type": "DAILY"}',
        '{"id": "a", "type": "daily"}',
        '{"id": "a", "type": "DAILY"',
        '{"id": "A\\u00e7 ", "type": "DAILY", "x": NaN}',
        '{"id": "A\\u00e7 ", "type": "DAILY"}',
        None,
    ]
    got = apply(spark, reports, lambda c: jsonfields.typed_report_key(c, "DAILY"))
    assert got == ["a", None, None, None, None, None, None, "Aç ", None]


def test_rssi_rescale_integer_mode(spark):
    got = apply(spark, [-7.0, -99.0, -100.0, 999.0, None, 12.0], lambda c: numeric.rssi_rescale(c, "integer"), "double")
    assert got == [-70.0, -990.0, -100.0, 9990.0, 0.0, 120.0]
