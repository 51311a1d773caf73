"""The command line publishes a job's result to the output folder, in place of an earlier run."""

import os

from fleetlens.__main__ import available_jobs, main

from .conftest import data_dir


def test_cli_lists_every_job():
    names = set(available_jobs())
    assert {"asset_health_report", "gateway_outage_report", "asset_health_export", "gateway_outage_stream"} <= names


def test_cli_publishes_and_replaces(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    args = ["gateway_outage_report", "--source", data_dir("sf0.001"), "--output", out, "--as-of", "2024-01-31T00:00:00Z"]
    assert main(args) == 0
    first = spark.read.parquet(out).count()
    assert main(args) == 0
    assert spark.read.parquet(out).count() == first > 0


def test_cli_reports_now_and_reads_catalog_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "gateways.parquet")).createOrReplaceTempView("cli_gateways")
    args = ["offline_gateway_filter", "--source", scratch_dir, "--output", out, "--table", "gateways=cli_gateways"]
    assert main(args) == 0
    # Every heartbeat of the test data is long past now.
    assert spark.read.parquet(out).count() == spark.table("cli_gateways").where("health_check_ms < 9e12 or health_check_ms is null").count()


def test_daily_changes_find_the_day_before(spark, scratch_dir, capsys):
    out, history = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "history")
    args = ["health_changes", "--source", data_dir("sf0.001"), "--output", out, "--history", history, "--as-of"]
    assert main([*args, "2024-01-30T06:00:03.12Z"]) == 0
    assert "no snapshot before" in capsys.readouterr().out and not os.path.exists(out)
    assert main([*args, "2024-01-31T06:00:01.45Z"]) == 0
    changed = spark.read.parquet(out)
    assert changed.count() > 0 and changed.where("connected_before is not null and connected_after is not null").count() > 0
