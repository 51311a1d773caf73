"""What devices last reported and how their signal changed, returning faults, totals and typed exports, against plain Python."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetlens.operators.asof import latest_state
from fleetlens.plans import jobs, maintenance
from fleetlens.sources import schemas
from fleetlens.sources.relational import FleetSources
from fleetlens.sources.typed_json import TypedJsonSource

from .conftest import data_dir
from .heartbeats import AS_OF, save

DATASETS = pytest.mark.parametrize("dataset", ["sf0.001", "odd"])


def _table(dataset, name, *columns):
    return pq.read_table(os.path.join(data_dir(dataset), f"{name}.parquet"), columns=list(columns) or None).to_pylist()


def test_latest_state_over_empty_slots_and_ties(spark):
    day = lambda hours, micros=0: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours, microseconds=micros)
    states = [("a", day(h, m), (n, "x")) for n, (h, m) in enumerate([(1, 0), (1, 0), (1.5, 0), (40, 1), (40.2, 0)])] + [("b", None, (9, "x"))]
    asked = [("a", day(0.5)), ("a", day(1)), ("a", day(1.6)), ("a", day(30)), ("a", day(40)), ("a", day(40, 1)), ("a", day(99)), ("a", None), ("b", day(1))]
    states = spark.createDataFrame(states, "k string, at timestamp_ntz, state struct<n:int,text:string>")
    events = spark.createDataFrame(asked, "k string, at timestamp_ntz")
    for slot_hours in (1, 24):
        found = {(r.k, r.at): r.state and r.state.n for r in latest_state(events, states, "k", slot_hours).collect()}
        assert [found[event] for event in asked] == [None, 1, 2, 2, 2, 3, 4, None, None]


def _returning(occurrences):
    """(id, previous, number) by comparing every pair of one asset's occurrences."""
    want = set()
    for o in occurrences:
        earlier = [p for p in occurrences if p is not o and p[1] == o[1] and p[3] and p[3] <= o[2]]
        if earlier:
            last = max(earlier, key=lambda p: (p[3], p[0]))
            want.add((o[0], o[1], o[2], last[0], len(earlier), round((o[2] - last[3]).total_seconds() / 86400, 6)))
    return want


def _rounded(rows):
    return {(*r[:5], round(r[5], 6)) for r in rows}


@DATASETS
def test_returning_faults(spark, dataset):
    live = {r["id"] for r in _table(dataset, "assets", "id", "deleted_at") if r["deleted_at"] is None}
    taken = [
        (r["id"], r["asset_id"], r["created_at"], r["closed_at"] if r["closed_at"] and r["closed_at"] <= AS_OF else None)
        for r in _table(dataset, "occurrences")
        if r["deleted_at"] is None and r["asset_id"] in live and r["created_at"] and r["created_at"] <= AS_OF
    ]
    assert _rounded(maintenance.returning_faults(spark, data_dir(dataset)).collect()) == _returning(taken)


def test_an_occurrence_is_not_its_own_repair(spark, scratch_dir):
    day = lambda n: dt.datetime(2023, 5, n)
    # Made up: 2 is closed as it is raised, 3 before that, and 4 and 5 tie.
    rows = [(1, 9, day(1), day(3)), (2, 9, day(3), day(3)), (3, 9, day(8), day(7)), (4, 9, day(8), day(9)), (5, 9, day(8), day(9)), (6, 9, day(9), None)]
    save(spark, scratch_dir, occurrences=[(*r, None) for r in rows], assets=[(9, "", None, None, None, None, None)])
    assert _rounded(maintenance.returning_faults(spark, scratch_dir).collect()) == _returning(rows)


@DATASETS
def test_fleet_totals(spark, dataset):
    report = jobs.asset_health_report(spark, data_dir(dataset)).collect()
    owners = ["representative", "company_id", "facility_id", "asset_id"]
    want = defaultdict(lambda: [0, 0, 0, set()])
    for r in report:
        for n, level in enumerate(["fleet", "representative", "company", "facility", "asset"]):
            total = want[(level, *[r[o] for o in owners[:n]], *[None] * (4 - n))]
            total[0] += 1
            total[1] += r.connected == "Não"
            total[2] += r.problem_1 == "Gateway Offline"
            total[3].add(r.activator_id)
    rows = jobs.fleet_totals(spark, data_dir(dataset)).collect()
    assert len(rows) == len(want)
    for r in rows:
        *counts, devices = want[tuple(r)[:5]]
        assert list(r[5:8]) == counts
        assert abs(r.devices - len(devices)) <= (1 if len(devices) < 50 else 0.02 * len(devices))


def test_typed_json_items(spark, scratch_dir):
    # Made-up items: every way of writing a missing value, odd key order and spaces, and long numbers.
    lines = [
        '{"Item": {"gateway_id": {"S": "g\\u0000\\t1"}, "health_check_ms": {"N": "9007199254740993"}, "tags": {"L": [{"S": ""}, {"NULL": true}, {"S": "b"}]}}}',
        '{ "Item" : {"tags": {"L": []}, "network": {"M": {"operator": {"S": "x"}, "rssi": {"N": "-70"}, "technology": {"NULL": true}}}, "gateway_id": {"S": ""}, "more": {"BOOL": true}}}',
        '{"Item": {"gateway_id": {"NULL": true}, "network": {"M": {}}, "hardware": {"NULL": true}, "tags": {"NULL": true}}}',
    ]
    path = os.path.join(scratch_dir, "items.json")
    with open(path, "w") as file:
        file.write("\n".join(lines))
    found = FleetSources(spark, scratch_dir, overrides={"gateways": TypedJsonSource(path)}).gateways
    assert found.schema == schemas.GATEWAYS
    rows = [r.asDict(recursive=True) for r in found.collect()]
    nothing = {"rssi": None, "technology": None, "operator": None}
    blank = dict.fromkeys(schemas.GATEWAYS.names)
    assert rows == [
        blank | {"gateway_id": "g\0\t1", "health_check_ms": 9007199254740993, "tags": ["", None, "b"]},
        blank | {"gateway_id": "", "tags": [], "network": nothing | {"rssi": -70, "operator": "x"}},
        blank | {"network": nothing},
    ]
