"""Keep-one-row-per-key reductions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (descending), NULLs last.

    Done as a ``max`` over a struct of (is-not-null flag, value) pairs rather
    than a ``row_number`` window: the aggregate combines map-side, so a key with
    a huge number of rows never has to be sorted or held in one task.
    """
    rank = []
    for name in order_by:
        rank.append(F.col(name).isNotNull().alias(f"_has_{name}"))
        rank.append(F.col(name).alias(f"_by_{name}"))
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*rank, F.struct(*rest).alias("_row")))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best._row.*")
