"""Jobs over the test tables: round trips, reruns, restarts, laws and approximations."""

import datetime as dt
import json
import math
import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetlens.config import ReportParams
from fleetlens.plans import jobs, sinks
from fleetlens.outputs import read_folder, replace_folder
from fleetlens.sources import schemas
from fleetlens.streaming import batches, gateway_outages, summary_upsert

from .conftest import data_dir
from .heartbeats import AS_OF

SMALL = "sf0.001"


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("dataset", [SMALL, "odd"])
def test_relational_scan_counts_every_row(spark, dataset):
    base = data_dir(dataset)
    got = {r.table: r.rows for r in jobs.relational_scan(spark, base).collect()}
    want = {name: pq.ParquetFile(os.path.join(base, f"{name}.parquet")).metadata.num_rows for name in schemas.RELATIONAL}
    assert got == want


def test_gateway_document_scan_keeps_every_item_unchanged(spark):
    base = data_dir("odd")
    df = jobs.gateway_document_scan(spark, base)
    raw = pq.read_table(os.path.join(base, "gateways.parquet")).to_pylist()
    assert df.count() == len(raw)
    assert Counter(r.gateway_id for r in df.collect()) == Counter(r["gateway_id"] for r in raw)


def test_export_round_trip_and_rerun(spark, scratch_dir):
    base = data_dir(SMALL)
    out = os.path.join(scratch_dir, "report")
    first = sinks.asset_health_export(spark, base, out)
    report = jobs.asset_health_report(spark, base)
    assert [(f.name, f.dataType) for f in first.schema] == [(f.name, f.dataType) for f in report.schema]
    assert rows_of(first) == rows_of(report)
    again = sinks.asset_health_export(spark, base, out)
    assert again.count() == spark.read.parquet(out).count() == report.count()
    assert again.select("position_id").distinct().count() == report.count()


def test_snapshot_history_rerun_replaces(spark, scratch_dir):
    base = data_dir(SMALL)
    hist = os.path.join(scratch_dir, "history")
    df = sinks.health_snapshot_upsert(spark, base, hist)
    counts = {r.as_of: r.n for r in df.groupBy("as_of").agg(F.count("*").alias("n")).collect()}
    for as_of in (dt.datetime(2024, 1, 30), dt.datetime(2024, 1, 31)):
        rep = jobs.asset_health_report(spark, base, ReportParams().with_as_of(as_of))
        want = rows_of(rep.select("position_id", "connected", "problem_1", "last_signal_at"))
        got = rows_of(df.where(F.col("as_of") == F.lit(as_of.isoformat(" ")).cast("timestamp_ntz")).select(
            "position_id", "connected", "problem_1", "last_signal_at"))
        assert got == want
        assert counts[as_of] == rep.count()
    assert df.groupBy("as_of", "position_id").count().where("count > 1").count() == 0


def _split_source(spark, base, name, folder, parts, order_by=None):
    df = spark.read.schema(schemas.ALL_SOURCES[name]).parquet(os.path.join(base, f"{name}.parquet"))
    if order_by:
        df = df.repartitionByRange(parts, order_by)
    else:
        df = df.repartition(parts)
    df.write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_gateway_outage_stream_restart(spark, scratch_dir):
    base = data_dir("odd")
    staged = os.path.join(scratch_dir, "staged")
    files = _split_source(spark, base, "gateways", staged, 4)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    work = os.path.join(scratch_dir, "work")
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(incoming, f))
    gateway_outages.run_gateway_outage_stream(spark, incoming, work, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(incoming, f))
    gateway_outages.run_gateway_outage_stream(spark, incoming, work, max_files_per_trigger=1)
    gateway_outages.run_gateway_outage_stream(spark, incoming, work, max_files_per_trigger=1)
    got = rows_of(gateway_outages.read_outage_table(spark, work))
    assert got == rows_of(jobs.gateway_outage_report(spark, base))


def _latest_daily_by_python(base):
    best = {}
    for r in pq.read_table(os.path.join(base, "summaries.parquet")).to_pylist():
        try:
            obj = json.loads(r["report"]) if r["report"] is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("type") != "DAILY" or not isinstance(obj.get("id"), str):
            continue
        key = obj["id"]
        rank = (r["created_at"], r["report_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return Counter((k, v[1]["report_id"], v[1]["created_at"], v[1]["report"]) for k, v in best.items())


def test_daily_summary_upsert_stream_restart(spark, scratch_dir):
    base = data_dir("odd")
    staged = os.path.join(scratch_dir, "staged")
    files = _split_source(spark, base, "summaries", staged, 5, order_by="report_id")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    work = os.path.join(scratch_dir, "work")
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(incoming, f))
    summary_upsert.run_daily_summary_upsert(spark, incoming, work, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(incoming, f))
    summary_upsert.run_daily_summary_upsert(spark, incoming, work, max_files_per_trigger=1)
    # After a crash once a batch was written but not committed, the batch runs again.
    last = max(os.listdir(os.path.join(work, "checkpoint", "commits")), key=lambda f: int(f) if f.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        if os.path.exists(path := os.path.join(work, "checkpoint", "commits", name)):
            os.remove(path)
    summary_upsert.run_daily_summary_upsert(spark, incoming, work, max_files_per_trigger=1)
    got = summary_upsert.read_latest_summaries(spark, work)
    assert rows_of(got.select("activator_id", "report_id", "created_at", "report")) == _latest_daily_by_python(base)


@pytest.mark.parametrize("dataset", [SMALL, "odd"])
def test_excluded_and_active_partition_positions(spark, dataset):
    base = data_dir(dataset)
    active = {r.position_id for r in jobs.active_position_filter(spark, base).collect()}
    excluded = [r.position_id for r in jobs.excluded_positions(spark, base).collect()]
    total = pq.ParquetFile(os.path.join(base, "positions.parquet")).metadata.num_rows
    assert len(excluded) == len(set(excluded))
    assert not active & set(excluded)
    assert len(active) + len(excluded) == total


@pytest.mark.parametrize("dataset", [SMALL, "odd"])
def test_report_laws(spark, dataset):
    base = data_dir(dataset)
    rep = jobs.asset_health_report(spark, base)
    n = rep.count()
    assert rep.select("position_id").distinct().count() == n
    assert rep.where("connected = 'Sim' AND problem_1 = 'Gateway Offline'").count() == 0
    assert len(rep.columns) == 46
    by_company = jobs.fleet_connectivity_by_company(spark, base).collect()
    assert sum(r.positions for r in by_company) == n
    assert all(r.connected + r.disconnected == r.positions and r.gateway_offline <= r.disconnected for r in by_company)
    assert sum(r.positions for r in jobs.installer_census(spark, base).collect()) == n
    assert sum(r.positions for r in jobs.sensor_type_census(spark, base).collect()) == n
    folios = jobs.portfolio_connectivity(spark, base).collect()
    assert sum(r.positions for r in folios) == n
    assert all(r.gateway_offline <= r.disconnected <= r.positions for r in folios)
    overview = jobs.facility_outage_overview(spark, base).collect()
    assert all(r.attributed_positions <= r.disconnected_positions for r in overview)
    assert all(r.attributed_positions == 0 for r in overview if r.outage_minutes == 0)
    attributed = {r.position_id for r in jobs.gateway_attributed_dropouts(spark, base).collect()}
    marked = {r.position_id for r in rep.where("problem_1 = 'Gateway Offline'").collect()}
    assert attributed == marked


def test_silence_quantiles_within_rank_bound(spark):
    base = data_dir("sf0.01")
    got = {r.company_id: r for r in jobs.silence_duration_quantiles(spark, base).collect()}
    rows = jobs.unexplained_dropouts(spark, base).union(
        jobs.asset_health_report(spark, base)
        .where("connected = 'Não' AND problem_1 = 'Gateway Offline'")
        .select("position_id", "company_id", "facility_id", "last_signal_at",
                (F.timestamp_diff("SECOND", F.col("last_signal_at"), F.lit("2024-01-30 21:00:00").cast("timestamp_ntz")) / 3600.0).alias("h"))
    ).where("last_signal_at IS NOT NULL").collect()
    by_company = {}
    for r in rows:
        by_company.setdefault(r.company_id, []).append(r[4])
    assert set(got) == set(by_company)
    for cid, values in by_company.items():
        values.sort()
        n = len(values)
        assert got[cid].positions == n
        for p, q in ((0.5, got[cid].p50_hours), (0.9, got[cid].p90_hours)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - q) < 1e-9]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_reporting_activators_close_to_exact(spark):
    base = data_dir("sf0.01")
    got = {r.company_id: r.daily_activators for r in jobs.reporting_activators_approx(spark, base).collect()}
    pairs = jobs.daily_report_join(spark, base).where("report_id IS NOT NULL")
    active = jobs.active_position_filter(spark, base)
    exact = {
        r.company_id: r.n
        for r in pairs.join(active, "position_id").groupBy("company_id")
        .agg(F.countDistinct("activator_id").alias("n")).collect()
    }
    for cid, n in exact.items():
        allowed = 1 if n < 50 else 0.02 * n
        assert abs(got.get(cid, 0) - n) <= allowed


def test_problem_stack_job_against_python(spark):
    base = data_dir("odd")
    got = {r.position_id: tuple(r)[1:] for r in jobs.problem_stack(spark, base).collect()}
    rows = pq.read_table(os.path.join(base, "positions.parquet")).to_pylist()
    for r in rows:
        labels = []
        if r["last_acquisition_at"] is None:
            labels.append("Sem sinal")
        if r["battery_voltage"] is not None and r["battery_voltage"] < 3.0:
            labels.append("Bateria baixa")
        if r["visible"] is not True:
            labels.append("Desconectado")
        if r["acquisition_count"] is not None and r["acquisition_count"] < 1000:
            labels.append("Sem sinal")
        if r["battery_voltage"] is not None and r["battery_voltage"] < 2.95:
            labels.append("Bateria baixa")
        stack = ["Normal", "", "", ""]
        for n in labels:
            if stack[0] in ("Normal", "Desconectado"):
                stack[0] = n
            else:
                stack = ([n] + list(dict.fromkeys(s for s in stack if s)) + [""] * 4)[:4]
        assert got[r["id"]] == tuple(stack)


def test_report_fields_against_python(spark):
    base = data_dir("odd")
    got = {r.report_id: r for r in jobs.report_fields(spark, base).collect()}
    from fleetlens.functions.jsonfields import REPORT_FIELDS

    for r in pq.read_table(os.path.join(base, "summaries.parquet")).to_pylist():
        try:
            obj = json.loads(r["report"], parse_constant=lambda c: float("nan")) if r["report"] else None
            if obj is not None and any(isinstance(v, float) and math.isnan(v) for v in obj.values()):
                obj = None
        except (ValueError, AttributeError):
            obj = None
        row = got[r["report_id"]]
        for key, col in REPORT_FIELDS:
            value = obj.get(key) if isinstance(obj, dict) else None
            text = row[col]
            if value is None:
                assert text is None
            elif isinstance(value, bool):
                assert text == ("true" if value else "false")
            elif isinstance(value, (int, float)):
                assert float(text) == float(value)
            elif isinstance(value, str):
                assert text == value
            else:
                assert json.loads(text) == value


def test_publish_with_display_headers(spark, scratch_dir):
    from fleetlens.config import DISPLAY_HEADERS

    base = data_dir(SMALL)
    out = os.path.join(scratch_dir, "bi")
    back = sinks.publish_report(spark, base, out, as_of="2024-01-31T00:00:00Z", fmt="csv", display_headers=True)
    assert back.columns == [h for _, h in DISPLAY_HEADERS]
    assert back.count() == jobs.asset_health_report(spark, base).count()


def test_publish_report_replaces_an_earlier_day(spark, scratch_dir):
    base = data_dir(SMALL)
    out = os.path.join(scratch_dir, "bi")
    for day in ("2024-01-30T00:00:00Z", "2024-01-31T00:00:00Z", "2024-01-31T00:00:00Z"):
        sinks.publish_report(spark, base, out, as_of=day)
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.asset_health_report(spark, base))


def test_report_ignores_session_time_zone(spark):
    base = data_dir("odd")
    want = rows_of(jobs.asset_health_report(spark, base))
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = rows_of(jobs.asset_health_report(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert got == want


def test_report_ignores_input_partitioning_and_order(spark, scratch_dir):
    base = data_dir("odd")
    shuffled = os.path.join(scratch_dir, "shuffled")
    for name, schema in schemas.ALL_SOURCES.items():
        df = spark.read.schema(schema).parquet(os.path.join(base, f"{name}.parquet"))
        df.orderBy(F.rand(5)).repartition(7).write.parquet(os.path.join(shuffled, f"{name}.parquet"))
    assert rows_of(jobs.asset_health_report(spark, shuffled)) == rows_of(jobs.asset_health_report(spark, base))
    assert rows_of(jobs.endpoint_inventory(spark, shuffled)) == rows_of(jobs.endpoint_inventory(spark, base))


def test_gateway_scan_from_json_export(spark, scratch_dir):
    from fleetlens.sources.documents import flatten_records, gateway_document_scan
    from fleetlens.sources.relational import FileSource

    base = data_dir("odd")
    parquet = gateway_document_scan(spark, os.path.join(base, "gateways.parquet"))
    export = os.path.join(scratch_dir, "gateways_json")
    parquet.write.json(export)
    from_json = gateway_document_scan(spark, FileSource(export, "json"))
    assert from_json.schema == parquet.schema

    def hashable(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    assert hashable(flatten_records(from_json)) == hashable(flatten_records(parquet))


def test_problem_rules_against_python(spark):
    base = data_dir("odd")
    got = {r.position_id: tuple(r[c] for c in ("problem_1", "problem_2", "problem_3", "problem_4"))
           for r in jobs.problem_rules(spark, base).collect()}
    report = {r.position_id: r for r in jobs.asset_health_report(spark, base).collect()}
    inventory = {r.position_id: r for r in jobs.endpoint_inventory(spark, base).collect()}
    aged = Counter(r.asset_id for r in jobs.aged_open_occurrences(spark, base).collect())

    def push(stack, label):
        if stack[0] in ("Normal", "Desconectado"):
            return [label] + stack[1:]
        return ([label] + list(dict.fromkeys(s for s in stack if s)) + [""] * 4)[:4]

    assert set(got) == set(report)
    for pid, row in report.items():
        stack = ["Normal", "", "", ""]
        voltage = inventory[pid].voltage
        if row.connected == "Não":
            stack = push(stack, "Desconectado")
        if voltage is not None and voltage < 3.0:
            stack = push(stack, "Bateria baixa")
        if row.last_signal_at is None:
            stack = push(stack, "Sem sinal")
        if row.problem_1 == "Gateway Offline":
            stack = ["Gateway Offline"] + stack[1:]
        if aged[row.asset_id] > 0:
            stack = push(stack, "Provável defeito na Luminária")
        assert got[pid] == tuple(stack), pid


def test_upsert_stream_keeps_newest_against_late_rows(spark, scratch_dir):
    # Made-up summary rows: a newer report first, then a late, older one for the
    # same activator, a tie on created_at broken by report_id, and rows that
    # must never qualify (numeric id, other type, invalid JSON).
    batches = [
        [
            (10, dt.datetime(2024, 1, 20, 12), '{"id": "act-1", "type": "DAILY", "v": 1}'),
            (11, dt.datetime(2024, 1, 20, 12), '{"id": "act-2", "type": "DAILY", "v": 1}'),
            (12, dt.datetime(2024, 1, 21, 12), '{"id": 7, "type": "DAILY"}'),
        ],
        [
            (20, dt.datetime(2024, 1, 10, 12), '{"id": "act-1", "type": "DAILY", "v": 2}'),
            (21, dt.datetime(2024, 1, 20, 12), '{"id": "act-2", "type": "DAILY", "v": 2}'),
            (22, dt.datetime(2024, 1, 25, 12), '{"id": "act-1", "type": "daily"}'),
            (23, dt.datetime(2024, 1, 26, 12), '{"id": "act-1", "type": "DAILY"'),
        ],
    ]
    incoming = os.path.join(scratch_dir, "incoming")
    work = os.path.join(scratch_dir, "work")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.SUMMARIES).coalesce(1).write.parquet(os.path.join(incoming, f"batch={i}"))
        summary_upsert.run_daily_summary_upsert(spark, os.path.join(incoming, "*"), work)
    got = {r.activator_id: r.report_id for r in summary_upsert.read_latest_summaries(spark, work).collect()}
    assert got == {"act-1": 10, "act-2": 21}


def test_sources_from_catalog_tables(spark):
    from fleetlens.sources.relational import FleetSources, TableSource

    base = data_dir(SMALL)
    spark.read.parquet(os.path.join(base, "gateways.parquet")).createOrReplaceTempView("fleet_gateway_items")
    src = FleetSources(spark, base, overrides={"gateways": TableSource("fleet_gateway_items")})
    assert src.gateways.schema == schemas.GATEWAYS
    assert src.gateways.count() == FleetSources(spark, base).gateways.count()


def test_shared_dir_uses_the_session_checkpoint_folder(spark):
    from fleetlens.session import shared_dir

    base = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark, "a", "b") == f"{base}/a/b"


def test_report_options_for_forecast_and_rssi(spark):
    base = data_dir(SMALL)
    plain = {r.position_id: r for r in jobs.endpoint_inventory(spark, base).collect()}
    params = ReportParams(missing_forecast="null", rssi_mode="integer")
    other = {r.position_id: r for r in jobs.endpoint_inventory(spark, base, params).collect()}
    assert set(plain) == set(other)
    epoch_zero = dt.datetime(1969, 12, 31, 21, 0)
    for pid, row in other.items():
        if plain[pid].battery_forecast_at == epoch_zero and row.battery_forecast_at is None:
            break
    else:
        raise AssertionError("no position without a forecast")


def test_streams_without_qualifying_rows_give_empty_tables(spark, scratch_dir):
    spark.createDataFrame([], schemas.SUMMARIES).write.parquet(os.path.join(scratch_dir, "summaries.parquet"))
    assert summary_upsert.daily_summary_upsert_stream(spark, scratch_dir).count() == 0


def test_stream_stopped_inside_a_batch(spark, scratch_dir, monkeypatch):
    base, work = data_dir("odd"), os.path.join(scratch_dir, "work")
    written = []

    def fails_once(rows, folder):
        replace_folder(rows, folder)
        written.append(folder)
        if len(written) == 2:
            raise OSError("stopped here by the test")

    folder = os.path.join(scratch_dir, "parts")
    _split_source(spark, base, "gateways", folder, 4)
    monkeypatch.setattr(batches, "replace_folder", fails_once)
    with pytest.raises(StreamingQueryException):
        gateway_outages.run_gateway_outage_stream(spark, folder, work, max_files_per_trigger=1)
    gateway_outages.run_gateway_outage_stream(spark, folder, work, max_files_per_trigger=1)
    assert len(written) == 5 and written[1] == written[2]
    assert rows_of(gateway_outages.read_outage_table(spark, work)) == rows_of(jobs.gateway_outage_report(spark, base))


def test_folders_are_replaced_and_nothing_is_deleted(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a\nb"), (2, "c")], "x int, y string")
    table = os.path.join(scratch_dir, "table")
    assert read_folder(spark, table, rows.schema).count() == 0
    for part, fmt in (("p=1", "parquet"), ("p=2", "parquet"), ("p=1", "parquet")):
        replace_folder(rows, os.path.join(table, part), fmt)
    assert read_folder(spark, table, rows.schema).count() == spark.read.parquet(table).count() == 4
    replace_folder(rows.where("false"), os.path.join(table, "p=1"))
    assert read_folder(spark, table, rows.schema).count() == 2
    assert len(os.listdir(os.path.join(table, "_replaced"))) == 2
    replace_folder(rows, os.path.join(scratch_dir, "sheet"), "csv")
    assert sorted(read_folder(spark, os.path.join(scratch_dir, "sheet"), rows.schema, "csv").collect()) == sorted(rows.collect())


def test_health_changes(spark, scratch_dir):
    base = data_dir(SMALL)
    days = dt.datetime(2024, 1, 30), dt.datetime(2024, 1, 31)
    reports = []
    for day in days:
        rep = jobs.asset_health_report(spark, base, ReportParams().with_as_of(day)).collect()
        reports.append({r.position_id: (r.connected, r.problem_1) for r in rep})
    old, new = reports
    want = {p: old.get(p, (None, None)) + new.get(p, (None, None)) for p in old | new if old.get(p) != new.get(p)}
    found = sinks.health_changes(spark, base, scratch_dir).collect()
    assert {r.position_id: (r.connected_before, r.problem_before, r.connected_after, r.problem_after) for r in found} == want
    assert len(found) == len(want) > 0
    swapped = sinks.compare_snapshots(spark, scratch_dir, *reversed(days)).collect()
    assert {r.position_id: (r.connected_after, r.problem_after, r.connected_before, r.problem_before) for r in swapped} == want


def test_changes_include_positions_of_one_snapshot_only(spark, scratch_dir):
    days = dt.datetime(2024, 1, 30), dt.datetime(2024, 1, 31)
    for day, rows in zip(days, ([(1, "Sim"), (2, "Sim"), (3, None)], [(2, "Não"), (3, None), (4, "Sim")])):
        full = [(day, position, connected, "Normal", day, 7, day.day) for position, connected in rows]
        replace_folder(spark.createDataFrame(full, sinks.HISTORY_SCHEMA), f"{scratch_dir}/snapshot={day:%Y%m%d}")
    found = {tuple(r) for r in sinks.compare_snapshots(spark, scratch_dir, *days).collect()}
    assert found == {
        (1, 7, 30, days[0], "Sim", None, "Normal", None),
        (2, 7, 31, days[1], "Sim", "Não", "Normal", "Normal"),
        (4, 7, 31, days[1], None, "Sim", None, "Normal"),
    }


# Made-up reports: one whole object, then texts that only begin with one.
ODD_REPORTS = {
    '{"id": "a", "type": "DAILY"}': "a",
    ' {"id": "b", "type": "DAILY", "more": [1, {"x": null}]} ': "b",
    '{"id": "c", "type": "DAILY"} trailing': None,
    '{"id": "d", "type": "DAILY"}{"id": "e"}': None,
    '{"id": "f", "type": "DAILY"}, {"id": "g"}': None,
    '{"id": "h", "type": "DAILY"': None,
    '[{"id": "i", "type": "DAILY"}]': None,
    '"text"': None,
    "": None,
    None: None,
}


def test_only_whole_json_objects_are_reports(spark):
    from fleetlens.operators import joins

    rows = [(i, dt.datetime(2024, 1, 1), text) for i, text in enumerate(ODD_REPORTS)]
    summaries = spark.createDataFrame(rows, schemas.SUMMARIES)
    want = {i: found for i, found in enumerate(ODD_REPORTS.values()) if found}
    assert {r.report_id: r.activator_id for r in joins.daily_reports(summaries).collect()} == want
    assert {r.report_id: r.activator_id for r in summary_upsert.qualifying_daily_rows(summaries).collect()} == want


def test_measure_label_reads_the_first_measure_only(spark):
    from fleetlens.functions.jsonfields import measure_label

    # Made-up details and their labels.
    texts = {
        '{"measures": [{"label": "x"}, 5]}': "x",
        '{"measures": [{"label": "x"}]} trailing': None,
        '{"measures": [5, {"label": "x"}]}': None,
        '{"measures": []}': None,
        '{"measures": [{"other": 1}]}': None,
        '{"measures": ["{\\"label\\": \\"x\\"}"]}': None,
        '{"measures": {"label": "x"}}': None,
        '{"measures": [{"label": null}]}': None,
        '{"measures": [{"label": " Vaz\\u00e3o "}]}': " Vazão ",
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(measure_label(df["t"])).collect()] == list(texts.values())


def test_number_readers_on_odd_texts(spark):
    from fleetlens.functions import numeric

    doubles = {" 3.6": 3.6, "3.6\n": 3.6, "\x0b-.5e1\t": -5.0, "3,6": None, "- 5": None, "\u00a03.6": None, " ": None, "NaN": None, "1e999": None}
    wholes = {"17": 17, "17.0": 17, "1.7e1": 17, "1e-30": None, "17.0000000000000000001": None, "17.5": None, "-0": 0}
    epochs = {"12": 12, "-12": -12, "12\n": None, " 12": None}
    for reader, texts in ((numeric.lenient_double, doubles), (numeric.whole_number, wholes), (numeric.epoch_millis, epochs)):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in df.select(reader(df["t"])).collect()] == list(texts.values())


def test_facility_text_is_stripped_before_it_is_read(spark):
    from fleetlens.plans.gateways import gateway_items

    rows = [(str(i), text, 0) for i, text in enumerate(["\t17", "17\n", "1e-30", "n/a"])]
    items = gateway_items(spark.createDataFrame(rows, "gateway_id string, facility_id string, health_check_ms bigint"), ReportParams())
    assert [r.facility_id for r in items.orderBy("raw_gateway_id").collect()] == [17, 17, None, None]


def test_report_numbers_keep_their_digits(spark, scratch_dir):
    # Made-up numbers, as long as no real report has them.
    numbers = ["12345678901234567890.5", "0.12345678901234567891", "3.600", "-7", "12345678901234567890123456789012345678901234567"]
    rows = [(i, AS_OF, f'{{"id": {n}, "batch": "{n}", "firmware": [1, {{"a": null}}]}}') for i, n in enumerate(numbers)]
    spark.createDataFrame(rows, schemas.SUMMARIES).write.parquet(os.path.join(scratch_dir, "summaries.parquet"))
    for r in jobs.report_fields(spark, scratch_dir).collect():
        assert Decimal(r.summary_activator_id) == Decimal(numbers[r.report_id]) and r.batch == numbers[r.report_id]
        assert json.loads(r.firmware) == [1, {"a": None}]
