"""Outage history, backlog and link audit against plain Python on small made-up and given tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.config import ReportParams
from fleetlens.functions.text import strip_unprintable
from fleetlens.plans import jobs, maintenance
from fleetlens.plans.gateways import gateway_items
from fleetlens.sources import schemas
from fleetlens.sources.relational import FleetSources

from .conftest import data_dir
from .heartbeats import AS_OF, LOCAL, gateways_by_python, save

def test_gateway_outage_history(spark, scratch_dir):
    at = lambda minutes: maintenance.millis(AS_OF) - minutes * 60_000
    rows = [("a", at(200)), ("a\t", at(170)), ("a", at(139)), ("a", at(139)), ("a", at(30)), ("b", at(31)), ("b", None),
            ("b", at(40) // 1000), ("b", at(-5)), ("c", at(0))]
    save(spark, scratch_dir, heartbeats=rows)
    local = lambda minutes: AS_OF + LOCAL - dt.timedelta(minutes=minutes)
    found = {tuple(r) for r in maintenance.gateway_outage_history(spark, scratch_dir).collect()}
    assert found == {("a", local(170), local(139), 31.0), ("a", local(139), local(30), 109.0), ("b", local(31), None, 31.0)}


def test_occurrence_backlog(spark, scratch_dir):
    day = lambda month, d, hour=12: dt.datetime(2023, month, d, hour)
    gone = AS_OF
    occurrences = [
        (1, 10, day(10, 5), day(12, 5), None),
        (2, 10, day(12, 1, 2), None, None),  # still November in local time
        (3, 10, day(12, 2), AS_OF + dt.timedelta(days=1), None),
        (4, 10, day(10, 5), None, gone),
        (5, 11, day(10, 5), None, None),
        (6, 12, AS_OF, None, None),
        (7, None, day(10, 5), None, None),
    ]
    assets = [(10, "", 1, None, None, None, None), (11, "", 1, None, None, None, gone), (12, "", 9, None, None, None, None)]
    save(spark, scratch_dir, occurrences=occurrences, assets=assets, facilities=[(1, "", 5)])
    found = sorted(map(tuple, maintenance.occurrence_backlog_by_month(spark, scratch_dir).collect()), key=str)
    month = lambda year, m: dt.date(year, m, 1)
    assert found == [
        (5, month(2023, 10), 1, 0, 1, None),
        (5, month(2023, 11), 1, 0, 2, None),
        (5, month(2023, 12), 1, 1, 2, 61 * 24.0),
        (5, month(2024, 1), 0, 0, 2, None),
        (None, month(2024, 1), 1, 0, 1, None),
    ]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_outage_time_attribution(spark, dataset):
    base = data_dir(dataset)
    places, beats, outages = gateways_by_python(spark, base)
    members = defaultdict(set)
    for gateway in beats:
        for facility in places[gateway]:
            members[facility].add(gateway)
    positions = {r["id"]: r for r in pq.read_table(os.path.join(base, "positions.parquet"), columns=["id", "last_acquisition_at"]).to_pylist()}
    facilities = {r.position_id: r.facility_id for r in jobs.active_position_filter(spark, base).collect()}
    want = set()
    for r in jobs.sensor_status(spark, base).where("connected = 'Não'").collect():
        at, own = positions[r.position_id]["last_acquisition_at"], members[facilities[r.position_id]]
        at = at and at + LOCAL
        down = None
        if at and at >= maintenance.LOG_START + LOCAL:
            down = sum(any(a <= at < b for a, b in outages[g]) for g in own)
        want.add((r.position_id, facilities[r.position_id], at, len(own), down))
    rows = maintenance.outage_time_attribution(spark, base).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    assert any(r.gateways_down for r in rows) or dataset == "odd"


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_facility_gateway_downtime(spark, dataset):
    base = data_dir(dataset)
    places, beats, outages = gateways_by_python(spark, base)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for gateway, times in beats.items():
        for n in range(5):
            midnight = dt.datetime(2024, 1, 27 + n)
            inside = lambda a, b: max(0.0, (min(b, midnight + dt.timedelta(days=1)) - max(a, midnight)).total_seconds() / 3600)
            hours = inside(min(times), AS_OF + LOCAL)
            for facility in places[gateway] if hours else ():
                day = want[facility, midnight.date()]
                day[0] += 1
                day[1] += hours
                day[2] += sum(inside(a, b) for a, b in outages[gateway])
    rows = maintenance.facility_gateway_downtime(spark, base).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        gateways, monitored, down = want[r.facility_id, r.day]
        assert r.gateways == gateways
        assert (r.monitored_hours, r.down_hours, r.down_share) == pytest.approx((monitored, down, down / monitored))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_source_reference_audit(spark, dataset):
    base = data_dir(dataset)
    read = lambda name, column: pq.read_table(os.path.join(base, f"{name}.parquet"), columns=[column]).column(column).to_pylist()
    found = {r.reference: (r.matched, r.missing, r.dangling) for r in maintenance.source_reference_audit(spark, base).collect()}
    assert len(found) == 15
    for table, column, target in maintenance.LINKS:
        values = read(table, column)
        assert sum(found[f"{table}.{column}"]) == len(values)
        if "." not in target:
            known = set(read(target, "id")) - {None}
            counts = Counter("missing" if v is None else "matched" if v in known else "dangling" for v in values)
            assert found[f"{table}.{column}"] == (counts["matched"], counts["missing"], counts["dangling"])
