"""Running totals and ranks over all rows of a table, in an order that spans every task.

A window without partitions would send all rows to one task. Here each task gets a
stretch of the order, and only the stretches' subtotals, a row per task, are added
up in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.projections import free_names
from fleetlens.session import staged


def running_totals(rows: DataFrame, order: list[Column], amounts: dict[str, Column]) -> DataFrame:
    """Add, under each name, the total of its amount over all rows up to and including each one.

    Amounts are whole numbers, and NULL counts as zero. ``order`` should tell any two
    rows apart: rows that agree in it count in an order of Spark's choice.
    """
    stretch, *own = free_names(rows, "stretch", *[f"own_{name}" for name in amounts])
    befores = free_names(rows, *[f"before_{name}" for name in amounts])
    placed = {name: F.coalesce(amount.cast("bigint"), F.lit(0)) for name, amount in zip(own, amounts.values())}
    placed = staged(rows.repartitionByRange(*order).withColumns({stretch: F.spark_partition_id(), **placed}))
    subtotals = sorted(map(tuple, placed.groupBy(stretch).agg(*[F.sum(name) for name in own]).collect()))  # a row per task
    so_far, offsets = [0] * len(own), []
    for at, *totals in subtotals:
        offsets.append((at, *so_far))
        so_far = [a + b for a, b in zip(so_far, totals)]
    columns = ", ".join([f"`{stretch}` int", *[f"`{name}` bigint" for name in befores]])
    window = Window.partitionBy(stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {name: F.col(before) + F.sum(mine).over(window) for name, before, mine in zip(amounts, befores, own)}
    joined = placed.join(F.broadcast(rows.sparkSession.createDataFrame(offsets, columns)), stretch)
    return joined.withColumns(totals).drop(stretch, *own, *befores)


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from one in the given order."""
    return running_totals(rows, order, {name: F.lit(1)})
