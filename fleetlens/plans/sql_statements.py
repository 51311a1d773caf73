"""DuckDB statements that state what some jobs return, used to check them.

Each ``<job name>.sql`` file in this folder computes one job's result from the
source tables, registered as views under their own names. The statements are
written from the job's definition, independently of the Spark code. Where a file
says ``{asset_health_report}``, the statement of that report stands.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statements() -> dict[str, str]:
    folder = resources.files("fleetlens.plans")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    report = out["asset_health_report"]
    return {name: sql.replace("{asset_health_report}", report) for name, sql in out.items()}
