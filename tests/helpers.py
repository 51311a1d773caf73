"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from fleetlens.sources import schemas


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.ALL_SOURCES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9) + 0.0
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (list, tuple, str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", str(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    data = [tuple(_norm(r[c]) for c in cols) for r in rows]
    return cols, sorted(data, key=_key)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted([tuple(_norm(r[i]) for i in idx) for r in data], key=_key)


def diff_summary(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_left = list((lc - rc).elements())[:limit]
    only_right = list((rc - lc).elements())[:limit]
    return f"spark-only={only_left}\nduckdb-only={only_right}\ncounts spark={len(left)} duckdb={len(right)}"
