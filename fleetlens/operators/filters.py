"""Row selections of the report: active positions, aged occurrences, offline gateways.

The operators take source DataFrames as read with the declared schemas. They
only filter and join; Catalyst pushes the predicates into the scans and turns
the written-as-inner joins into broadcast or shuffle joins by size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.functions import timefns


def _renamed(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """All columns, with the key and name columns given unambiguous names."""
    return df.withColumnsRenamed(renames)


def positions_view(positions: DataFrame) -> DataFrame:
    return _renamed(
        positions,
        {"id": "position_id", "name": "position_name", "deleted_at": "position_deleted_at"},
    )


def boards_view(boards: DataFrame) -> DataFrame:
    return _renamed(
        boards,
        {
            "id": "board_id",
            "board_type_id": "board_board_type_id",
            "updated_at": "board_updated_at",
            "updated_by": "board_updated_by",
        },
    )


def assets_view(assets: DataFrame) -> DataFrame:
    return _renamed(
        assets, {"id": "asset_id", "name": "asset_name", "deleted_at": "asset_deleted_at"}
    )


def facilities_view(facilities: DataFrame) -> DataFrame:
    return _renamed(facilities, {"id": "facility_id", "name": "facility_name"})


def companies_view(companies: DataFrame) -> DataFrame:
    return _renamed(
        companies,
        {"id": "company_id", "name": "company_name", "representative_id": "company_representative_id"},
    )


def active_positions(
    positions: DataFrame,
    boards: DataFrame,
    assets: DataFrame,
    facilities: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Positions the report covers, with the columns of their ownership chain.

    Live and visible positions on an activated board, whose asset, facility and
    company exist, the company being metered (``skip_metrics`` false; NULL
    fails). A soft-deleted asset does not exclude its positions.

    The chain is joined from the company end: the metered-company filter and
    the small facility table cut the asset and board rows before the two large
    joins, each of which shuffles once on its key.
    """
    metered = companies_view(companies).where(F.col("skip_metrics") == F.lit(False))
    chain = (
        assets_view(assets)
        .join(facilities_view(facilities), "facility_id")
        .join(metered, "company_id")
        .join(boards_view(boards).where(F.col("activator_id").isNotNull()), "asset_id")
    )
    live = positions_view(positions).where(
        F.col("position_deleted_at").isNull() & (F.col("visible") == F.lit(True))
    )
    return live.join(chain, "board_id")


def active_position_filter(
    positions: DataFrame,
    boards: DataFrame,
    assets: DataFrame,
    facilities: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Ids of the active positions and of their chain."""
    return active_positions(positions, boards, assets, facilities, companies).select(
        "position_id", "board_id", "asset_id", "facility_id", "company_id"
    )


def excluded_positions(
    positions: DataFrame,
    boards: DataFrame,
    assets: DataFrame,
    facilities: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Every position the report leaves out, with the first check it fails.

    The chain is followed with left joins so a dangling link shows up as a
    reason rather than a lost row. It is assembled from the board end first,
    so the positions, the largest input, are joined (and shuffled) once.
    """
    a = assets_view(assets).select(
        F.col("asset_id").alias("b_asset_id"), F.col("facility_id").alias("a_facility_id"),
        F.lit(True).alias("a_ok"),
    )
    f = facilities_view(facilities).select(
        F.col("facility_id").alias("a_facility_id"), F.col("company_id").alias("f_company_id"),
        F.lit(True).alias("f_ok"),
    )
    c = companies_view(companies).select(
        F.col("company_id").alias("f_company_id"), "skip_metrics", F.lit(True).alias("c_ok")
    )
    chain = (
        boards_view(boards)
        .select("board_id", F.col("asset_id").alias("b_asset_id"), "activator_id", F.lit(True).alias("b_ok"))
        .join(a, "b_asset_id", "left")
        .join(f, "a_facility_id", "left")
        .join(c, "f_company_id", "left")
    )
    joined = (
        positions_view(positions)
        .select("position_id", "board_id", "visible", "position_deleted_at")
        .join(chain, "board_id", "left")
    )
    reason = (
        F.when(F.col("position_deleted_at").isNotNull(), F.lit("deleted"))
        .when(F.coalesce(F.col("visible"), F.lit(False)) == F.lit(False), F.lit("hidden"))
        .when(F.col("b_ok").isNull(), F.lit("no board"))
        .when(F.col("activator_id").isNull(), F.lit("not activated"))
        .when(F.col("a_ok").isNull(), F.lit("no asset"))
        .when(F.col("f_ok").isNull(), F.lit("no facility"))
        .when(F.col("c_ok").isNull(), F.lit("no company"))
        .when(F.coalesce(F.col("skip_metrics"), F.lit(True)), F.lit("metrics skipped"))
    )
    return joined.select("position_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def occurrence_cutoff(as_of: _dt.datetime, min_age_days: int) -> _dt.datetime:
    """Midnight of the report's UTC date, ``min_age_days`` days back."""
    midnight = _dt.datetime(as_of.year, as_of.month, as_of.day)
    return midnight - _dt.timedelta(days=min_age_days)


def open_occurrence_filter(
    occurrence_rows: DataFrame,
    as_of: _dt.datetime,
    asset_type: str = config.STREET_LIGHT_ASSET_TYPE,
    diagnostic: str = config.LIGHT_DEFECT_DIAGNOSTIC,
    min_age_days: int = config.OCCURRENCE_MIN_AGE_DAYS,
) -> DataFrame:
    """Open, live occurrences old enough and of the given type and diagnosis.

    Comparisons are byte-exact. Takes rows shaped like ``occurrence_join``.
    """
    cutoff = timefns.ntz_literal(occurrence_cutoff(as_of, min_age_days))
    return occurrence_rows.where(
        F.col("closed_at").isNull()
        & F.col("deleted_at").isNull()
        & (F.col("created_at") <= cutoff)
        & (F.col("asset_type") == F.lit(asset_type))
        & (F.col("diagnostic") == F.lit(diagnostic))
    )


def offline_gateway_filter(gateway_items: DataFrame) -> DataFrame:
    """Gateway items classified offline; takes rows shaped like ``gateway_items``."""
    return gateway_items.where(F.col("connected") == F.lit(config.CONNECTED_NO))
