"""The asset health report: one row per active sensor position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.config import ReportParams
from fleetlens.functions import numeric, text
from fleetlens.operators import joins, problems
from fleetlens.plans import gateways, inventory, occurrences
from fleetlens.sources.relational import FleetSources

REPORT_COLUMNS = inventory.INVENTORY_COLUMNS + problems.SLOTS + ("link",)

# Display rounding of the measures, in decimals.
ROUNDING = (("initial_voltage", 2), ("voltage", 2), ("temperature", 0), ("consumption", 3))


def positions_with_latest_report(src: FleetSources, params: ReportParams) -> DataFrame:
    """Active positions with the fields of their activator's latest daily report.

    The report keeps, for a position with several daily reports, the one with
    the highest report_id, so reports are reduced to one per activator before
    the join; the join then neither fans out nor skews on a busy activator.
    """
    daily = joins.daily_reports(src.summaries).drop("created_at")
    latest = joins.latest_daily_report(daily)
    return inventory.classified_positions(src, params).join(latest, "activator_id", "left")


def mark_gateway_outages(df: DataFrame, src: FleetSources, params: ReportParams) -> DataFrame:
    """Adds ``outage_match``: an offline heartbeat of the facility explains the
    position's silence (evaluated for every row; only disconnected rows use it)."""
    outages = gateways.outage_heartbeats(src.gateways, params)
    return joins.gateway_outage_match(df, outages, params.tolerance_hours)


def asset_health_report(
    src: FleetSources,
    params: ReportParams = ReportParams(),
    rules: Sequence[problems.Rule] = (),
    late_rules: Sequence[problems.Rule] = (),
    with_occurrences: bool = False,
) -> DataFrame:
    """The 46-column BI report, one row per active position.

    ``rules`` fill the problem stack before gateway attribution; an explained
    dropout then overwrites slot 1 with 'Gateway Offline'; ``late_rules`` push
    afterwards. Rule conditions may read any inventory column, and with
    ``with_occurrences`` also ``aged_occurrences``, the number of aged open
    street-light occurrences of the position's asset (counted per asset
    before the join, so the join cannot fan out).
    """
    inv = inventory.inventory_select(positions_with_latest_report(src, params), params)
    if with_occurrences:
        aged = occurrences.aged_open_occurrences(src, params)
        per_asset = aged.groupBy("asset_id").agg(F.count(F.lit(1)).alias("aged_occurrences"))
        inv = inv.join(per_asset, "asset_id", "left").withColumn(
            "aged_occurrences", F.coalesce(F.col("aged_occurrences"), F.lit(0).cast("bigint"))
        )
    # Early rules see the unrounded measures; rounding is for display.
    inv = inv.withColumns(
        {
            "problem_stack": problems.apply_rules(problems.initial_stack(), rules),
            **{name: numeric.round_half_even(F.col(name), d) for name, d in ROUNDING},
        }
    )
    inv = mark_gateway_outages(inv, src, params)
    explained = (F.col("connected") == F.lit(config.CONNECTED_NO)) & F.col("outage_match")
    attributed = F.concat(
        F.array(F.lit(config.PROBLEM_GATEWAY_OFFLINE)), F.slice(F.col("problem_stack"), 2, 3)
    )
    stack = problems.apply_rules(F.when(explained, attributed).otherwise(F.col("problem_stack")), late_rules)
    return inv.select(
        *inventory.INVENTORY_COLUMNS,
        *[stack[i].alias(name) for i, name in enumerate(problems.SLOTS)],
        text.position_link(F.col("position_id"), params.url_template).alias("link"),
    )
