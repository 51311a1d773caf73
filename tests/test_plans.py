"""Physical plans stay in the JVM and never pair rows without a key."""

import contextlib
import inspect
import io
import re

import pytest

from fleetlens.plans import jobs, maintenance, outages

from .conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
)


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_pairing_nodes(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [node for node in FORBIDDEN if node in plan]
    assert "RoundRobinPartitioning" not in plan
    # Keep-last reductions are aggregates, so no job needs a window operator.
    assert not re.search(r"^\(\d+\) Window\b", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["endpoint_inventory", "daily_report_join", "sensor_version", "dedupe_keep_last", "occurrence_enrich"])
def test_summaries_are_parsed_once(spark, name):
    """Daily reports are staged, so no plan scans the summaries, let alone twice."""
    assert "summaries.parquet" not in physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_relational_scan_reads_every_column(spark):
    plan = physical_plan(jobs.relational_scan(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<>" not in plan


def scan_lines(plan: str, table: str) -> str:
    """The formatted-plan block of the scan of ``table``."""
    blocks = plan.split("\n\n")
    return "\n".join(b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b)


def test_report_scans_are_pruned_and_filtered(spark):
    plan = physical_plan(jobs.asset_health_report(spark, data_dir("sf0.001")))
    positions = scan_lines(plan, "positions")
    assert "IsNull(deleted_at)" in positions and "EqualTo(visible,true)" in positions
    assert "Not(EqualTo(skip_metrics,true))" in scan_lines(plan, "companies")
    assert "IsNotNull(activator_id)" in scan_lines(plan, "boards")
    gateways = scan_lines(plan, "gateways")
    assert "ReadSchema: struct<facility_id:string,health_check_ms:bigint>" in gateways
    summaries = scan_lines(plan, "summaries")
    assert "ReadSchema: struct<report_id:bigint,report:string>" in summaries


@pytest.mark.parametrize(
    "job",
    [outages.facility_blackouts, outages.common_cause_outages, outages.gateway_outage_peaks, outages.heartbeat_interval_quantiles,
      maintenance.returning_faults],
)
def test_ordered_jobs_neither_pair_rows_nor_gather_them(spark, job):
    plan = physical_plan(job(spark, data_dir("sf0.001")))
    assert not [node for node in FORBIDDEN if node in plan]
    # A window over all rows would need them in one partition.
    assert "SinglePartition" not in plan
