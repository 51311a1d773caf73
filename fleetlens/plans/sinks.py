"""Publishing the report for BI tools and keeping a history of snapshots.

Outputs go to a folder the caller names, or by default under the cluster's
shared folder (``spark.checkpoint.dir``), in a
sub-folder keyed by the source folder so two datasets never share outputs.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DISPLAY_HEADERS, ReportParams, parse_as_of
from fleetlens.functions import timefns
from fleetlens.operators import projections
from fleetlens.outputs import read_folder, replace_folder
from fleetlens.plans import report
from fleetlens.session import shared_dir
from fleetlens.sources.relational import FleetSources, fleet_sources


def dataset_key(base: str | FleetSources) -> str:
    return hashlib.sha1(getattr(base, "base_dir", base).encode("utf-8")).hexdigest()[:12]


def publish_report(
    spark: SparkSession,
    base_dir: str,
    output_dir: str,
    as_of=None,
    params: ReportParams | None = None,
    fmt: str = "parquet",
    display_headers: bool = False,
) -> DataFrame:
    """Compute the report at ``as_of``, put it in ``output_dir`` in place of an earlier one and read it back.

    Column names and types travel in the files (Parquet by default).
    With ``display_headers`` the columns carry the dashboard's display headers
    instead of their snake_case names (CSV output for spreadsheet-style tools).
    """
    params = params or ReportParams()
    if as_of is not None:
        params = params.with_as_of(as_of)
    rep = report.asset_health_report(fleet_sources(spark, base_dir), params)
    if display_headers:
        rep = projections.project_rename(rep, DISPLAY_HEADERS)
    replace_folder(rep, output_dir, fmt)
    return read_folder(spark, output_dir, rep.schema, fmt)


def asset_health_export(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, params: ReportParams | None = None
) -> DataFrame:
    """Publish the report to a folder, in place of an earlier run, and read the rows back."""
    out = output_dir or shared_dir(spark, "fleetlens", "asset_health_report", dataset_key(base_dir))
    return publish_report(spark, base_dir, out, params=params)


HISTORY_SCHEMA = (
    "as_of timestamp_ntz, position_id bigint, connected string, problem_1 string, last_signal_at timestamp_ntz, "
    "company_id bigint, facility_id bigint"
)
DAY_BEFORE = _dt.datetime(2024, 1, 30)
DAY_AFTER = _dt.datetime(2024, 1, 31)


class NoEarlierSnapshot(LookupError):
    """There is nothing yet to compare a snapshot with."""


def merge_snapshot(spark: SparkSession, src: FleetSources, history_dir: str, as_of, params: ReportParams) -> None:
    """Merge one report run into the history keyed by (as_of, position_id).

    Each clock has a folder of its own, so a rerun takes the place of that clock's rows.
    """
    at = parse_as_of(as_of)
    rep = report.asset_health_report(src, params.with_as_of(at)).withColumn("as_of", timefns.ntz_literal(at))
    names = [column.split()[0] for column in HISTORY_SCHEMA.split(", ")]
    # No ':' in the name, so that any file system takes it.
    replace_folder(rep.select(names), f"{history_dir}/snapshot={at.strftime('%Y%m%dT%H%M%S.%f')}")


def health_snapshot_upsert(
    spark: SparkSession,
    base_dir: str,
    history_dir: str | None = None,
    snapshots=(DAY_BEFORE, DAY_AFTER, DAY_AFTER),
    params: ReportParams | None = None,
) -> DataFrame:
    """Run the report at each clock in ``snapshots`` and merge each into the history."""
    src = fleet_sources(spark, base_dir)
    out = history_dir or shared_dir(spark, "fleetlens", "health_snapshots", dataset_key(base_dir))
    for as_of in snapshots:
        merge_snapshot(spark, src, out, as_of, params or ReportParams())
    history = read_folder(spark, out, HISTORY_SCHEMA)
    return history.select("as_of", "position_id", "connected", "problem_1", "last_signal_at")


def compare_snapshots(spark: SparkSession, history_dir: str, before, after) -> DataFrame:
    """Positions whose connectivity or first problem differs between two stored clocks, or that only one of them holds."""

    def side(as_of, name: str) -> DataFrame:
        rows = read_folder(spark, history_dir, HISTORY_SCHEMA).where(F.col("as_of") == timefns.ntz_literal(parse_as_of(as_of)))
        place = F.struct("company_id", "facility_id", "last_signal_at").alias(f"place_{name}")
        return rows.select(
            "position_id", place, F.col("connected").alias(f"connected_{name}"), F.col("problem_1").alias(f"problem_{name}")
        )

    pairs = side(before, "before").join(side(after, "after"), "position_id", "full")
    same = F.lit(True)
    for column in ("connected", "problem"):
        same = same & F.col(f"{column}_before").eqNullSafe(F.col(f"{column}_after"))
    both = F.col("place_before").isNotNull() & F.col("place_after").isNotNull()
    return pairs.where(~(same & both)).withColumn("place", F.coalesce("place_after", "place_before")).select(
        "position_id",
        "place.company_id",
        "place.facility_id",
        "place.last_signal_at",
        "connected_before",
        "connected_after",
        "problem_before",
        "problem_after",
    )


def changes_since_last_snapshot(
    spark: SparkSession, base_dir: str, history_dir: str, as_of, params: ReportParams | None = None
) -> DataFrame:
    """Take the snapshot at ``as_of`` and compare it with the latest earlier one in the history.

    The sources keep only the latest signals, so an earlier state can't be worked out
    later: the first run stores its snapshot for the next one and raises NoEarlierSnapshot.
    """
    at = parse_as_of(as_of)
    merge_snapshot(spark, fleet_sources(spark, base_dir), history_dir, at, params or ReportParams())
    earlier = read_folder(spark, history_dir, HISTORY_SCHEMA).where(F.col("as_of") < timefns.ntz_literal(at))
    before = earlier.agg(F.max("as_of")).first()[0]
    if before is None:
        raise NoEarlierSnapshot(f"{history_dir} had no snapshot before {at}; the next run can compare with this one")
    return compare_snapshots(spark, history_dir, before, at)


def health_changes(
    spark: SparkSession, base_dir: str, history_dir: str | None = None, params: ReportParams | None = None
) -> DataFrame:
    """What changed between the reports of two days, for the team that follows up on new faults."""
    out = history_dir or shared_dir(spark, "fleetlens", "health_changes", dataset_key(base_dir), uuid.uuid4().hex)
    merge_snapshot(spark, fleet_sources(spark, base_dir), out, DAY_BEFORE, params or ReportParams())
    return changes_since_last_snapshot(spark, base_dir, out, DAY_AFTER, params)
