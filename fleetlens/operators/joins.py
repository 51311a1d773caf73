"""Joins of the report: hierarchy names, daily summaries, installers, occurrences,
and the attribution of sensor dropouts to gateway outages."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.functions import jsonfields, timefns
from fleetlens.session import staged


def lookup(lookups: DataFrame, kind: str, id_col: str, name_col: str | None) -> DataFrame:
    """One kind of code table as (id_col, name_col).

    Rows are grouped by id (repeated rows are copies, so ``max`` keeps the
    name), which proves the id unique: the join can never fan out, and a job
    that reads none of the code table's columns drops the join altogether.
    """
    rows = lookups.where(F.col("kind") == F.lit(kind)).groupBy("id").agg(F.max("name").alias("name"))
    cols = [F.col("id").alias(id_col)]
    if name_col is not None:
        cols.append(F.col("name").alias(name_col))
    return rows.select(*cols)


def hierarchy_join(active: DataFrame, lookups: DataFrame, representatives: DataFrame) -> DataFrame:
    """Adds representative, sector, asset type, sensor type and board type to active positions.

    A dangling or NULL code gives NULL in both its name and id. The code tables
    are tiny and are joined by broadcast when their size allows.
    """
    reps = representatives.select(
        F.col("id").alias("company_representative_id"), F.col("name").alias("representative")
    )
    sensor_types = lookup(lookups, "sensor_type", "sensor_type_id", "sensor_type").withColumn(
        "matched_sensor_type_id", F.col("sensor_type_id")
    )
    board_types = lookup(lookups, "board_type", "board_board_type_id", None).withColumn(
        "board_type_id", F.col("board_board_type_id")
    )
    return (
        active.join(reps, "company_representative_id", "left")
        .join(lookup(lookups, "sector", "sector_id", "sector"), "sector_id", "left")
        .join(lookup(lookups, "sys_asset_type", "sys_asset_type_id", "asset_type"), "sys_asset_type_id", "left")
        .join(sensor_types, "sensor_type_id", "left")
        .join(board_types, "board_board_type_id", "left")
    )


def installer_join(df: DataFrame, users: DataFrame, representatives: DataFrame) -> DataFrame:
    """Adds the user who last updated the board, their profile and representative.

    Joined as two single-table lookups rather than one pre-joined table, so the
    planner sees each side's real size and can broadcast the small ones.
    """
    reps = representatives.select(
        F.col("id").alias("user_representative_id"), F.col("name").alias("installer_representative")
    )
    installers = users.select(
        F.col("id").alias("board_updated_by"),
        F.col("name").alias("installer"),
        F.col("profile").alias("installer_profile"),
        F.col("representative_id").alias("user_representative_id"),
    )
    return (
        df.join(installers, "board_updated_by", "left")
        .join(reps, "user_representative_id", "left")
        .drop("user_representative_id")
    )


def daily_reports(summaries: DataFrame, report_type: str = config.DAILY_REPORT_TYPE) -> DataFrame:
    """Summary rows whose report is a valid JSON object of the given type.

    One JSON parse per row; the sixteen fields come out as text. The report's
    ``id`` text is the join key (``activator_id``).
    """
    parsed = summaries.select(
        "report_id", "created_at", jsonfields.report_struct(F.col("report")).alias("r")
    )
    fields = [F.col("r").getField(key).alias(name) for key, name in jsonfields.REPORT_FIELDS[2:]]
    return parsed.where(
        (F.col("r.type") == F.lit(report_type)) & F.col("r.id").isNotNull()
    ).select(F.col("r.id").alias("activator_id"), "report_id", "created_at", *fields)


def daily_report_join(left: DataFrame, daily: DataFrame, boards: DataFrame) -> DataFrame:
    """Every (row, matching daily report) pair; rows without one keep NULL report fields.

    ``left`` rows carry the non-NULL ``activator_id`` of a board in ``boards``.
    The right side is the daily reports plus one row with NULL report fields
    for each board activator that sent none, so a single inner join yields the
    pairs and the rows without reports at once. An inner join lets adaptive
    execution split a skewed partition on either side (one activator may send
    a large share of all reports), which a left join cannot do for its right
    side; and the wide left side is planned once. The activator sets are
    aggregated before they shuffle. The daily reports are parsed once and staged,
    as both branches read them.
    """
    daily = staged(daily)
    reporting = daily.select("activator_id").distinct()
    silent = (
        boards.select("activator_id")
        .where(F.col("activator_id").isNotNull())
        .distinct()
        .join(reporting, "activator_id", "left_anti")
    )
    right = daily.unionByName(silent, allowMissingColumns=True)
    return left.join(right, "activator_id", "inner")


def latest_daily_report(daily: DataFrame) -> DataFrame:
    """The daily report with the highest report_id per activator.

    ``max_by`` aggregates map-side first, so a hot activator costs one row per
    partition in the shuffle, not one row per report.
    """
    payload = [c for c in daily.columns if c != "activator_id"]
    best = F.max_by(F.struct(*payload), F.col("report_id"))
    return daily.groupBy("activator_id").agg(best.alias("best")).select("activator_id", "best.*")


def occurrence_join(
    occurrences: DataFrame, assets: DataFrame, diagnostics: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Occurrences on live assets, paired with each live diagnosis and the asset type name."""
    live_assets = assets.where(F.col("deleted_at").isNull()).select(
        F.col("id").alias("asset_id"), "asset_type_id"
    )
    live_diagnoses = diagnostics.where(F.col("deleted_at").isNull()).select(
        "occurrence_id", "diagnostic"
    )
    return (
        occurrences.select(
            F.col("id").alias("occurrence_id"), "asset_id", "created_at", "closed_at", "deleted_at"
        )
        .join(live_assets, "asset_id")
        .join(live_diagnoses, "occurrence_id", "left")
        .join(lookup(lookups, "asset_type", "asset_type_id", "asset_type"), "asset_type_id", "left")
        .select(
            "occurrence_id", "asset_id", "created_at", "closed_at", "deleted_at", "diagnostic",
            "asset_type",
        )
    )


def occurrence_enrich(inventory: DataFrame, aged: DataFrame) -> DataFrame:
    """Each inventory row once per aged occurrence of its asset, or once with NULLs."""
    occ = aged.select(
        "asset_id",
        F.col("created_local").alias("occurrence_created_local"),
        F.col("diagnostic").alias("occurrence_diagnostic"),
    )
    return inventory.join(occ, "asset_id", "left")


def outage_band_index(outage_minutes: DataFrame, tolerance_minutes: int, key: str = "facility_id") -> DataFrame:
    """Index of outage minutes by (facility, time bucket) for a band existence test.

    Buckets are ``tolerance_minutes`` wide. A signal in bucket b is within the
    tolerance of some outage exactly when its facility has an outage in bucket
    b, or the latest outage of bucket b-1 is at most the tolerance before it,
    or the earliest outage of bucket b+1 is at most the tolerance after it.
    So each (facility, bucket) needs only three values, the index grows with
    the time span rather than the number of gateways, and the test becomes an
    equi-join with no fan-out.

    Input: (key, heartbeat_at) of offline items, the key being the facility by
    default; output: (key, bucket, has_outage, previous_latest, next_earliest)
    in epoch minutes.
    """
    width = max(1, int(tolerance_minutes))
    per_bucket = (
        outage_minutes.select(key, timefns.minutes_since_epoch(F.col("heartbeat_at")).alias("m"))
        .withColumn("bucket", timefns.floor_div(F.col("m"), width))
        .groupBy(key, "bucket")
        .agg(F.min("m").alias("earliest"), F.max("m").alias("latest"))
    )
    # Each bucket's values are offered to itself and to its two neighbours in
    # one pass; the second aggregate folds them per (facility, bucket).
    null_long = F.lit(None).cast("bigint")
    offers = F.array(
        F.struct(F.col("bucket").alias("b"), F.lit(True).alias("h"), null_long.alias("p"), null_long.alias("n")),
        F.struct((F.col("bucket") + 1).alias("b"), F.lit(False).alias("h"), F.col("latest").alias("p"), null_long.alias("n")),
        F.struct((F.col("bucket") - 1).alias("b"), F.lit(False).alias("h"), null_long.alias("p"), F.col("earliest").alias("n")),
    )
    return (
        per_bucket.select(key, F.inline(offers))
        .groupBy(key, F.col("b").alias("bucket"))
        .agg(
            F.max("h").alias("has_outage"),
            F.max("p").alias("previous_latest"),
            F.min("n").alias("next_earliest"),
        )
    )


def gateway_outage_match(
    positions: DataFrame, outage_minutes: DataFrame, tolerance_hours: float, key: str = "facility_id"
) -> DataFrame:
    """Adds ``outage_match``: an offline heartbeat in the position's facility lies
    within the tolerance of its ``last_signal_at``, bounds included.

    Equivalent to a semi-join on ``key`` (the facility by default) with the band
    |last_signal_at - heartbeat_at| <= tolerance. A NULL signal never matches.
    """
    # Times are whole minutes, so |s - t| <= tolerance exactly when it is at most
    # the whole minutes in the tolerance.
    tol = math.floor(tolerance_hours * 60 + 1e-9)
    width = max(1, tol)
    index = outage_band_index(outage_minutes, width, key)
    sig = timefns.minutes_since_epoch(F.col("last_signal_at"))
    keyed = positions.select("*", sig.alias("_sig_minute"), timefns.floor_div(sig, width).alias("bucket"))
    joined = keyed.join(index, [key, "bucket"], "left")
    same_ok = F.coalesce(F.col("has_outage"), F.lit(False)) & F.lit(width - 1 <= tol)
    prev_ok = (F.col("_sig_minute") - F.col("previous_latest")) <= F.lit(tol)
    next_ok = (F.col("next_earliest") - F.col("_sig_minute")) <= F.lit(tol)
    match = F.col("_sig_minute").isNotNull() & (
        same_ok | F.coalesce(prev_ok, F.lit(False)) | F.coalesce(next_ok, F.lit(False))
    )
    return joined.select(*[F.col(c) for c in positions.columns], match.alias("outage_match"))
