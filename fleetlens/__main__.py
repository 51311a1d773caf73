"""Command line: run one job over a source folder and publish its result.

    python -m fleetlens asset_health_report --source /data/fleet \
        --output /bi/asset_health --as-of 2024-01-31T00:00:00Z

On a cluster, ship the package and submit this file:
``spark-submit --py-files fleetlens.zip fleetlens/__main__.py asset_health_report ...``. The
result takes the place of what is in the ``--output`` folder; without one the job's row
count is printed instead. ``health_changes`` needs ``--history``, a folder where each run
keeps its snapshot for the next one to compare with. The clock is the current time unless ``--as-of`` sets
another. ``--table positions=fleet.positions`` reads a source from the session's
catalog, which may itself point to a database.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from fleetlens.config import ReportParams, parse_as_of
from fleetlens.outputs import replace_folder
from fleetlens.plans import jobs, maintenance, outages, signals, sinks
from fleetlens.session import build_session
from fleetlens.sources.relational import FleetSources, TableSource
from fleetlens.streaming import gateway_outages, live_outages, summary_upsert

SPECIAL = {
    "asset_health_export": sinks.asset_health_export,
    "health_snapshot_upsert": sinks.health_snapshot_upsert,
    "health_changes": sinks.health_changes,
    "live_gateway_outages": live_outages.live_gateway_outages,
    "gateway_outage_stream": gateway_outages.gateway_outage_stream,
    "daily_summary_upsert_stream": summary_upsert.daily_summary_upsert_stream,
}


def available_jobs() -> dict:
    found = {
        name: fn
        for name, fn in {**vars(jobs), **vars(maintenance), **vars(outages), **vars(signals)}.items()
        if callable(fn) and not name.startswith("_") and inspect.isfunction(fn)
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    }
    return {**found, **SPECIAL}


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="fleetlens", description="Run a fleet health job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--source", required=True, help="folder holding the source datasets")
    parser.add_argument("--output", help="folder to publish the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--as-of", help="report clock, ISO 8601 (UTC if no offset); default: now")
    parser.add_argument("--table", action="append", default=[], metavar="SOURCE=TABLE", help="read a source from a catalog table")
    parser.add_argument("--since", help="where the heartbeat jobs begin to read the log; default: four days before the clock")
    parser.add_argument("--history", help="folder of stored snapshots, for health_changes")
    parser.add_argument("--display-headers", action="store_true", help="publish the report under the dashboard's headers")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).isoformat()
    tables = dict(pair.split("=", 1) for pair in args.table)
    source = args.source
    if tables:
        source = FleetSources(spark, source, overrides={name: TableSource(table) for name, table in tables.items()})
    if args.job == "asset_health_report" and args.output:
        sinks.publish_report(
            spark, source, args.output, as_of=as_of, fmt=args.format, display_headers=args.display_headers
        )
        return 0
    if args.job == "health_snapshot_upsert":
        print(sinks.health_snapshot_upsert(spark, source, args.output, snapshots=[as_of]).count())
        return 0
    fn = registry[args.job]
    kwargs = {}
    if "params" in inspect.signature(fn).parameters:
        kwargs["params"] = ReportParams().with_as_of(as_of)
    if "log_start" in inspect.signature(fn).parameters:
        kwargs["log_start"] = parse_as_of(args.since) if args.since else parse_as_of(as_of) - dt.timedelta(days=4)
    if args.job == "health_changes":
        if not args.history:
            parser.error("health_changes needs --history")
        try:
            df = sinks.changes_since_last_snapshot(spark, source, args.history, as_of, kwargs["params"])
        except sinks.NoEarlierSnapshot as first:
            print(first)
            return 0
    else:
        df = fn(spark, source, **kwargs)
    if args.output:
        replace_folder(df, args.output, args.format)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
