"""Blackouts, common causes, peaks, intervals and live outages against plain Python."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetlens.functions.text import strip_unprintable
from fleetlens.outputs import latest_number, replace_folder
from fleetlens.plans import maintenance, outages
from fleetlens.sources import schemas
from fleetlens.streaming import live_outages

from .conftest import data_dir
from .heartbeats import AS_OF, LOCAL, gateways_by_python, save

END = AS_OF + LOCAL
HALF_HOUR = dt.timedelta(minutes=30)


def at(minutes):
    """Epoch milliseconds so many minutes before the report clock."""
    return maintenance.millis(AS_OF) - minutes * 60_000


def local(minutes):
    return END - dt.timedelta(minutes=minutes)


def beats_of(gateway, *stretches):
    """Heartbeats every 20 minutes over stretches of (first, last) minutes before the clock."""
    return [(gateway, at(m)) for first, last in stretches for m in {*range(last, first + 1, 20), first}]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_facility_blackouts(spark, dataset):
    places, beats, down = gateways_by_python(spark, data_dir(dataset))
    members = defaultdict(set)
    for gateway in beats:
        for facility in places[gateway]:
            members[facility].add(gateway)
    want = set()
    for facility, gateways in members.items():
        moments = sorted({t for g in gateways for t in (min(beats[g]), *[t for span in down[g] for t in span])} - {END})
        start = None
        for t in moments:
            monitored = [g for g in gateways if min(beats[g]) <= t]
            dark = bool(monitored) and all(any(a <= t < b for a, b in down[g]) for g in monitored)
            if dark and start is None:
                start = (t, len(monitored))
            elif not dark and start:
                want.add((facility, start[0], t, (t - start[0]).total_seconds() / 60, start[1]))
                start = None
        if start:
            want.add((facility, start[0], None, (END - start[0]).total_seconds() / 60, start[1]))
    rows = outages.facility_blackouts(spark, data_dir(dataset)).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0


def test_a_lone_heartbeat_does_not_end_a_blackout(spark, scratch_dir):
    beats = beats_of("a", (400, 300), (200, 200), (100, 0)) + beats_of("b", (400, 250), (90, 0))
    gateways = [(g, "7", None, None, None, None) for g in ("a", "b")]
    save(spark, scratch_dir, heartbeats=beats, gateways=gateways)
    assert [tuple(r) for r in outages.facility_blackouts(spark, scratch_dir).collect()] == [(7, local(250), local(100), 150.0, 2)]


def _common_causes(spark, base):
    """Groups by a plain sweep over the outages of each facility and operator."""
    _, beats, down = gateways_by_python(spark, base)
    src = maintenance.FleetSources(spark, base)
    pairs = maintenance.gateway_places(src, maintenance.ReportParams(), F.col("network.operator").alias("operator")).collect()
    members = defaultdict(set)
    for r in pairs:
        if r.operator is not None and r.gateway_id in beats:
            members[r.facility_id, r.operator].add(r.gateway_id)
    want = set()
    for pair, gateways in members.items():
        groups = []
        for start, end, gateway in sorted((a, b, g) for g in gateways for a, b in down[g]):
            if not groups or start - groups[-1][-1][0] > HALF_HOUR:
                groups.append([])
            groups[-1].append((start, gateway, end == END and END not in beats[gateway]))
        for group in groups:
            names = {g for _, g, _ in group}
            if len(names) > 1:
                still = {g for _, g, open_ in group if open_}
                want.add((*pair, group[0][0], group[-1][0], len(names), len(still), len(gateways)))
    return want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_common_cause_outages(spark, dataset):
    rows = outages.common_cause_outages(spark, data_dir(dataset)).collect()
    assert {tuple(r) for r in rows} == _common_causes(spark, data_dir(dataset))


def test_common_cause_groups_chain_up_to_the_limit(spark, scratch_dir):
    starts = {"a": 500, "b": 470, "c": 440, "d": 409}  # 30, 30 and 31 minutes apart
    beats = [row for g, m in starts.items() for row in beats_of(g, (m + 40, m), *([(100, 0)] if g != "c" else []))]
    network = (None, None, "Operator")
    save(spark, scratch_dir, heartbeats=beats, gateways=[(g, "7", None, network, None, None) for g in starts])
    found = [tuple(r) for r in outages.common_cause_outages(spark, scratch_dir).collect()]
    assert found == [(7, "Operator", local(500), local(440), 3, 1, 4)] and set(found) == _common_causes(spark, scratch_dir)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("partitions", [1, 23])
def test_gateway_outage_peaks(spark, dataset, partitions):
    _, beats, down = gateways_by_python(spark, data_dir(dataset))
    spans = [(a, b if b != END or END in beats[g] else None) for g in down for a, b in down[g]]
    want = []
    for n in range(4):
        midnight = dt.datetime(2024, 1, 27 + n)
        tomorrow = midnight + dt.timedelta(days=1)
        moments = {midnight} | {t for span in spans for t in span if t and midnight <= t < tomorrow}
        most, first = max((sum(a <= t and (b is None or t < b) for a, b in spans), END - t) for t in moments)
        heard = sum(min(times) < tomorrow for times in beats.values())
        want.append((midnight.date(), most, END - first if most else None, heard))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(map(tuple, outages.gateway_outage_peaks(spark, data_dir(dataset)).collect())) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heartbeat_interval_quantiles(spark, dataset):
    base = data_dir(dataset)
    _, beats, _ = gateways_by_python(spark, base)
    models = defaultdict(set)
    items = spark.read.schema(schemas.GATEWAYS).parquet(os.path.join(base, "gateways.parquet"))
    for r in items.select(strip_unprintable(F.col("gateway_id")).alias("g"), "hardware.model").collect():
        models[r.g].add(r.model)
    values = defaultdict(list)
    for gateway, times in beats.items():
        times = sorted(times)
        for a, b in zip(times, times[1:]):
            for model in models.get(gateway) or {None}:
                for day in (b.date(), None):
                    values[model, day].append((b - a).total_seconds() / 60)
    rows = outages.heartbeat_interval_quantiles(spark, base).collect()
    assert len(rows) == len(values) > 0
    for r in rows:
        ordered = sorted(values[r.model, r.day])
        n = len(ordered)
        assert r.intervals == n
        for share, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            wanted, slack = -(-share * n // 1), max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - value) < 1e-9]
            assert ranks and ranks[0] - slack <= wanted <= ranks[-1] + slack


def _history(spark, base):
    return sorted(map(str, maintenance.gateway_outage_history(spark, base).collect()))


def test_live_outages_with_late_rows_and_a_restart(spark, scratch_dir):
    base, folder, work = data_dir("odd"), os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "work")
    log = spark.read.schema(schemas.HEARTBEATS).parquet(os.path.join(base, "heartbeats.parquet"))
    for n, part in enumerate(log.randomSplit([1.0] * 4, seed=3)):  # so every batch is late for the one before
        part.coalesce(1).write.parquet(f"{folder}/part={n}")
        if n % 2:
            live_outages.run_live_outages(spark, f"{folder}/*", work, max_files_per_trigger=1)
    assert sorted(map(str, live_outages.read_live_outages(spark, work).collect())) == _history(spark, base)


def test_late_heartbeats_correct_the_list(spark, scratch_dir):
    # Made-up heartbeats, each list a batch: an outage, one split by a late row, one that goes, an earlier one.
    batches = [
        ([("a", at(500)), ("a", at(400)), ("a", at(340)), ("a", at(20))], {(500, 400), (400, 340), (340, 20)}),
        ([("a", at(450)), ("a", at(370))], {(500, 450), (450, 400), (340, 20)}),
        ([("a", at(560)), ("a", at(450))], {(560, 500), (500, 450), (450, 400), (340, 20)}),
    ]
    work = os.path.join(scratch_dir, "work")
    for n, (rows, spans) in enumerate(batches):
        spark.createDataFrame(rows, schemas.HEARTBEATS).coalesce(1).write.parquet(f"{scratch_dir}/log/part={n}")
        live_outages.run_live_outages(spark, f"{scratch_dir}/log/*", work)
        found = {(r.started_at, r.ended_at) for r in live_outages.read_live_outages(spark, work).collect()}
        assert found == {(local(a), local(b)) for a, b in spans}


def test_a_longer_log_is_shared_out_over_more_batches_and_tasks(spark, scratch_dir, monkeypatch):
    # Made-up heartbeats: 60 gateways, each with an outage between the two files and one after.
    monkeypatch.setattr(live_outages, "BATCH_BYTES", 1)
    monkeypatch.setattr(live_outages, "ROWS_PER_TASK", 10)
    names, work = [f"g{n}" for n in range(60)], os.path.join(scratch_dir, "work")
    for n, stretch in enumerate([(700, 600), (500, 400)]):
        rows = [row for g in names for row in beats_of(g, stretch)]
        spark.createDataFrame(rows, schemas.HEARTBEATS).coalesce(1).write.parquet(f"{scratch_dir}/log/part={n}")
    live_outages.run_live_outages(spark, f"{scratch_dir}/log/*", work)
    assert latest_number(spark, f"{work}/sessions") == 2
    files = spark.read.parquet(f"{work}/sessions/2").select(F.input_file_name()).distinct().count()
    assert files > int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = sorted((r.gateway_id, r.started_at, r.ended_at) for r in live_outages.read_live_outages(spark, work).collect())
    assert found == [(g, local(a), b) for g in sorted(names) for a, b in ((600, local(500)), (400, None))]


def test_a_batch_that_runs_again_changes_nothing(spark, scratch_dir, monkeypatch):
    def write_and_stop(*args):
        replace_folder(*args)
        raise OSError("stopped before the batch was noted as done")

    spark.createDataFrame(beats_of("a", (500, 400), (300, 0)), schemas.HEARTBEATS).write.parquet(f"{scratch_dir}/log/part=0")
    work = os.path.join(scratch_dir, "work")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_outages, "replace_folder", write_and_stop)
        live_outages.run_live_outages(spark, f"{scratch_dir}/log/*", work)
    live_outages.run_live_outages(spark, f"{scratch_dir}/log/*", work)
    assert latest_number(spark, f"{work}/sessions") == 2
    assert [tuple(r) for r in live_outages.read_live_outages(spark, work).collect()] == [("a", local(400), local(300), 100.0)]
