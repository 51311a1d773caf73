"""Projections: renaming and ordering columns, splitting by connectivity."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import config


def project_rename(df: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Select the mapped columns in mapping order under their new names; others drop."""
    return df.select([F.col(source).alias(target) for source, target in mapping])


def connectivity_split(df: DataFrame, connected: bool) -> DataFrame:
    """Connected ('Sim') or disconnected ('Não') rows; the two sets cover every row."""
    value = config.CONNECTED_YES if connected else config.CONNECTED_NO
    return df.where(F.col("connected") == F.lit(value))


def free_names(rows: DataFrame, *names: str) -> list[str]:
    """The names, with underscores in front where needed, so that none is a column of ``rows`` in any case."""
    taken, free = {c.lower() for c in rows.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free
