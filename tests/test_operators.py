"""Operators against brute-force versions on small rows built here."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators import joins, problems, windows
from fleetlens.sources import documents, schemas


def test_band_match_equals_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 20)
    outages = [
        (rng.choice([1, 2, 3]), base + dt.timedelta(minutes=rng.randrange(0, 20000))) for _ in range(60)
    ]
    # Exact boundary cases: 12 h before and after, and 12 h 1 min.
    t0 = dt.datetime(2024, 1, 25, 10, 0)
    outages += [(9, t0)]
    positions = [(i, rng.choice([1, 2, 3, 4]), base + dt.timedelta(minutes=rng.randrange(-2000, 22000))) for i in range(300)]
    positions += [
        (1000, 9, t0 + dt.timedelta(hours=12)),
        (1001, 9, t0 - dt.timedelta(hours=12)),
        (1002, 9, t0 + dt.timedelta(hours=12, minutes=1)),
        (1003, 9, t0 - dt.timedelta(hours=12, minutes=1)),
        (1004, 9, None),
        (1005, 8, t0),
    ]
    pos_df = spark.createDataFrame(positions, "position_id long, facility_id long, last_signal_at timestamp_ntz")
    out_df = spark.createDataFrame(outages, "facility_id long, heartbeat_at timestamp_ntz")
    got = {r.position_id: r.outage_match for r in joins.gateway_outage_match(pos_df, out_df, 12).collect()}
    tol = dt.timedelta(hours=12)
    want = {
        pid: (sig is not None and any(f == fac and abs(sig - t) <= tol for f, t in outages))
        for pid, fac, sig in positions
    }
    assert got == want
    assert got[1000] and got[1001] and not got[1002] and not got[1003] and not got[1004] and not got[1005]


def test_band_match_against_semi_join_law(spark):
    rng = random.Random(11)
    base = dt.datetime(2023, 6, 1)
    outages = [(rng.randrange(5), base + dt.timedelta(minutes=rng.randrange(0, 50000))) for _ in range(200)]
    positions = [(i, rng.randrange(6), base + dt.timedelta(minutes=rng.randrange(0, 50000))) for i in range(500)]
    pos_df = spark.createDataFrame(positions, "position_id long, facility_id long, last_signal_at timestamp_ntz")
    out_df = spark.createDataFrame(outages, "facility_id long, heartbeat_at timestamp_ntz")
    matched = joins.gateway_outage_match(pos_df, out_df, 3).where("outage_match").select("position_id")
    band = pos_df.alias("p").join(
        out_df.alias("o"),
        (F.col("p.facility_id") == F.col("o.facility_id"))
        & (F.abs(F.timestamp_diff("MINUTE", F.col("o.heartbeat_at"), F.col("p.last_signal_at"))) <= 180),
        "left_semi",
    ).select("position_id")
    assert sorted(r[0] for r in matched.collect()) == sorted(r[0] for r in band.collect())


def _stack_by_python(labels):
    stack = ["Normal", "", "", ""]
    for n in labels:
        if stack[0] in ("Normal", "Desconectado"):
            stack[0] = n
        else:
            earlier = list(dict.fromkeys(s for s in stack if s))
            stack = ([n] + earlier + ["", "", "", ""])[:4]
    return stack


def test_problem_stack_examples(spark):
    cases = [list("ABCDE"), list("AAA"), ["A", "Desconectado", "B"], ["A", "B", "A", "C"], [], ["Desconectado"]]
    rows = [(i, c) for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, labels array<string>")
    stacked = df.withColumn(
        "s", F.aggregate(F.col("labels"), problems.initial_stack(), problems.push)
    ).orderBy("i").collect()
    got = [list(r.s) for r in stacked]
    assert got == [_stack_by_python(c) for c in cases]
    assert got[0] == ["E", "D", "C", "B"]
    assert got[1] == ["A", "A", "", ""]
    assert got[2] == ["B", "A", "", ""]
    assert got[3] == ["C", "A", "B", ""]


def test_problem_rules_see_nulls_as_no_match(spark):
    df = spark.createDataFrame([(1, None), (2, 2.9), (3, 3.1)], "id int, v double")
    rules = [(F.col("v") < 3.0, "Bateria baixa"), (F.col("v") > 3.0, "Alta")]
    out = problems.problem_stack(df, rules).select("id", *problems.unpack()).orderBy("id").collect()
    assert [tuple(r)[1:] for r in out] == [
        ("Normal", "", "", ""),
        ("Bateria baixa", "", "", ""),
        ("Alta", "", "", ""),
    ]


def test_dedupe_keep_last_against_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for pid in range(40):
        for _ in range(rng.randrange(1, 6)):
            occ = rng.choice([None, "2024-01-01 10:00:00", "2024-01-02 09:00:00"])
            rep = rng.choice([None, 1, 5, 9])
            rows.append((pid, rep, occ))
    df = spark.createDataFrame(rows, "position_id long, report_id long, occurrence_created_local string")
    got = {
        r.position_id: (r.report_id, r.occurrence_created_local)
        for r in windows.dedupe_keep_last(df, ["position_id"], ["occurrence_created_local", "report_id"]).collect()
    }

    def rank(r):
        return (r[2] is not None, r[2] or "", r[1] is not None, r[1] or 0)

    want = {}
    for r in rows:
        if r[0] not in want or rank(r) > rank(want[r[0]]):
            want[r[0]] = r
    assert got == {k: (v[1], v[2]) for k, v in want.items()}


def test_daily_report_join_fanout_and_hot_key(spark):
    left = spark.createDataFrame([(1, "hot"), (2, "hot"), (3, "cold"), (4, "none")], "position_id long, activator_id string")
    daily_rows = [("hot", i) for i in range(500)] + [("cold", 1000), ("cold", 1001)]
    daily = spark.createDataFrame(daily_rows, "activator_id string, report_id long")
    boards = spark.createDataFrame([("hot",), ("cold",), ("none",), ("none",), (None,)], "activator_id string")
    out = joins.daily_report_join(left, daily, boards)
    counts = {r.position_id: r.n for r in out.groupBy("position_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 500, 2: 500, 3: 2, 4: 1}
    assert out.where("position_id = 4").first().report_id is None
    latest = joins.latest_daily_report(daily)
    assert {r.activator_id: r.report_id for r in latest.collect()} == {"hot": 499, "cold": 1001}


def test_flatten_records(spark):
    rows = [
        ("g1", "1", 5, (1, "lte", "op"), ("m", "f", "s"), ["a", "b"]),
        ("g1", "1", 5, (1, "lte", "op"), ("m", "f", "s"), ["a", "b"]),
        ("g2", None, None, None, (None, "f2", None), None),
    ]
    df = spark.createDataFrame(rows, schemas.GATEWAYS)
    flat = documents.flatten_records(df)
    assert flat.columns == [
        "gateway_id", "facility_id", "health_check_ms", "network_rssi", "network_technology",
        "network_operator", "hardware_model", "hardware_firmware", "hardware_serial", "tags",
    ]
    got = sorted(flat.collect(), key=lambda r: (r.gateway_id, str(r)))
    assert len(got) == 3
    assert got[2].network_rssi is None and got[2].hardware_firmware == "f2" and got[2].tags is None
    assert got[0].tags == ["a", "b"]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    tolerance=st.sampled_from([0.0, 0.01, 0.5, 1.0, 1.5, 12.0, 25.25]),
    outages=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 6000)), max_size=30),
    signals=st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(-100, 6100))), min_size=1, max_size=40),
)
def test_band_match_property(spark, tolerance, outages, signals):
    base = dt.datetime(2024, 1, 1)
    out_rows = [(f, base + dt.timedelta(minutes=m)) for f, m in outages]
    pos_rows = [(i, f, None if m is None else base + dt.timedelta(minutes=m)) for i, (f, m) in enumerate(signals)]
    pos_df = spark.createDataFrame(pos_rows, "position_id long, facility_id long, last_signal_at timestamp_ntz")
    out_df = spark.createDataFrame(out_rows, "facility_id long, heartbeat_at timestamp_ntz")
    got = {r.position_id: r.outage_match for r in joins.gateway_outage_match(pos_df, out_df, tolerance).collect()}
    limit = dt.timedelta(hours=tolerance)
    want = {
        pid: sig is not None and any(f == fac and abs(sig - t) <= limit for f, t in out_rows)
        for pid, fac, sig in pos_rows
    }
    assert got == want
