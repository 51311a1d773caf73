"""As-of join: the latest known state at the moment of each event, without pairing the two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import timefns
from fleetlens.session import staged

HOUR_MICROS = 3_600_000_000


def _slot(at: Column, slot_hours: int) -> Column:
    return timefns.floor_div(F.timestamp_diff("MICROSECOND", timefns.epoch(), at), slot_hours * HOUR_MICROS)


def latest_state(events: DataFrame, states: DataFrame, key: str, slot_hours: int = 1) -> DataFrame:
    """Add to each event the ``state`` of its key that was the latest at or before ``at``, or NULL.

    ``events`` has ``key`` and ``at`` (TIMESTAMP_NTZ) besides other columns; ``states`` has
    ``key``, ``at`` and a struct ``state``, the greatest of which counts if several share a
    moment. Time is cut into slots. The last state of each slot is carried into the next
    ones that need it, so only states of the slots with events are put in order with them,
    and a busy key is spread over its slots.
    """
    slot = _slot(F.col("at"), slot_hours).alias("slot")
    # Repeated states of one moment shrink to one where they are read.
    states = staged(states.where(F.col("at").isNotNull()).groupBy(key, "at").agg(F.max("state").alias("state")).select("*", slot))
    packed = events.select(key, "at", slot, F.struct("*").alias("event"))
    asked = packed.where("at is not null")
    slots = asked.select(key, "slot").distinct()

    last = states.groupBy(key, "slot").agg(F.max_by("state", "at").alias("state"))
    earlier = Window.partitionBy(key).orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        last.unionByName(slots.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(earlier))
        .where("asked")
        .select(key, "slot", "state")
    )
    inside = states.join(slots, [key, "slot"], "left_semi")
    # In order of time, and of states and events at one moment the states first.
    rows = carried.withColumn("event", F.lit(None).cast(packed.schema["event"].dataType)).unionByName(inside, allowMissingColumns=True)
    rows = rows.unionByName(asked, allowMissingColumns=True).withColumn("asks", F.col("event").isNotNull())
    so_far = Window.partitionBy(key, "slot").orderBy(F.asc_nulls_first("at"), "asks").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("asks").select("event.*", "state")
    return found.unionByName(packed.where("at is null").select("event.*"), allowMissingColumns=True)
