"""Each job with a DuckDB statement returns the same multiset of rows as that statement."""

import pytest

from fleetlens.plans import jobs, sinks
from fleetlens.streaming import gateway_outages, summary_upsert
from fleetlens.plans.sql_statements import duckdb_statements

from .conftest import data_dir
from .helpers import diff_summary, duck_connection, duck_rows, spark_rows

STATEMENTS = duckdb_statements()

# Jobs that write and read back live beside the sinks and streams.
WRITING_JOBS = {
    "asset_health_export": sinks.asset_health_export,
    "health_snapshot_upsert": sinks.health_snapshot_upsert,
    "gateway_outage_stream": gateway_outages.gateway_outage_stream,
    "daily_summary_upsert_stream": summary_upsert.daily_summary_upsert_stream,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    job = WRITING_JOBS.get(name) or getattr(jobs, name)
    df = job(spark, base)
    cols, got = spark_rows(df)
    con = duck_connection(base)
    want = duck_rows(con, STATEMENTS[name], cols)
    assert got == want, diff_summary(got, want)
