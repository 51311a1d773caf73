"""Connected components of links, as rounds of joins over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import join_groups
from fleetlens.session import staged


def _point_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace each node's links by links to its least neighbour.

    With ``both_ways``, larger neighbours are re-pointed (a large star); without,
    smaller neighbours and the node itself (a small star).
    """
    if both_ways:
        links = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    moved = join_groups(links, least, ["high"])
    if both_ways:
        pairs = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        pairs = moved.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = pairs.union(least.select("high", F.col("least").alias("low")))
    return pairs.where("high <> low").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node each linked node can reach.

    ``links`` has two columns of one type, in any order and with repeats. Returns
    ``node`` and ``root`` for every node that is not itself its component's least.
    Each round re-points links at ever smaller nodes; it ends when a round changes
    nothing, after about as many rounds as the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    state = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    state, before = staged(state), None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == before or mark[0] == 0:
            return state.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = mark
        state = staged(_point_to_least(_point_to_least(state, True), False))
