"""Reading the fleet's relational sources under declared schemas.

A ``FleetSources`` names where each source lives. The default layout is one
Parquet dataset per source, ``<base_dir>/<name>.parquet``; any source can be
pointed elsewhere (another folder or file format, a catalog table, or a JDBC
table) with ``overrides``. Every read applies the declared schema from
:mod:`fleetlens.sources.schemas`, so column types never depend on the data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources import schemas
from fleetlens.sources.typed_json import TypedJsonSource, read_typed_json


@dataclass(frozen=True)
class JdbcSource:
    """A relational table read over JDBC, in parallel ranges of a numeric column.

    The bounds are the column's least and greatest values; they only decide how
    rows are dealt out, so rows outside them are read too.
    """

    url: str
    table: str
    partition_column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int = 64
    properties: dict = field(default_factory=dict)


@dataclass(frozen=True)
class TableSource:
    """A table (or view) of the session's catalog, read by name."""

    name: str


@dataclass(frozen=True)
class FileSource:
    path: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)


@dataclass
class FleetSources:
    """Where the sources live and how to read them."""

    spark: SparkSession
    base_dir: str
    format: str = "parquet"
    overrides: dict = field(default_factory=dict)

    def location(self, name: str):
        if name in self.overrides:
            return self.overrides[name]
        return FileSource(os.path.join(self.base_dir, f"{name}.{self.format}"), self.format)

    def read(self, name: str) -> DataFrame:
        """A fresh DataFrame over the source (each use gets its own attributes)."""
        return read_source(self.spark, self.location(name), schemas.ALL_SOURCES[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.ALL_SOURCES:
            return self.read(name)
        raise AttributeError(name)


def fleet_sources(spark: SparkSession, base: str | FleetSources) -> FleetSources:
    """The sources in a folder; sources set up by the caller are taken as they are."""
    return base if isinstance(base, FleetSources) else FleetSources(spark, base)


def stream_glob(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """A path the file stream source accepts for one dataset, file or folder.

    The stream source needs a folder or a glob; a one-alternative brace glob
    names exactly the dataset, whether it is a single file or a folder of parts.
    """
    return os.path.join(base_dir, "{" + f"{name}.{fmt}" + "}")


def read_source(spark: SparkSession, location, schema: T.StructType) -> DataFrame:
    """Read one source with its declared schema; columns come out in schema order."""
    if isinstance(location, str):
        location = FileSource(location)
    if isinstance(location, TableSource):
        table = spark.read.table(location.name)
        return table.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if isinstance(location, TypedJsonSource):
        return read_typed_json(spark, location.path, schema)
    if isinstance(location, JdbcSource):
        props = dict(location.properties)
        df = spark.read.jdbc(
            location.url,
            location.table,
            column=location.partition_column,
            lowerBound=location.lower_bound,
            upperBound=location.upper_bound,
            numPartitions=location.num_partitions,
            properties=props,
        )
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    reader = spark.read.schema(schema).options(**location.options)
    return reader.format(location.format).load(location.path)


def relational_scan(sources: FleetSources) -> DataFrame:
    """Row count of each relational source, read in full; nothing is filtered.

    A row counts once all its columns are hashed, so a source whose files do not
    fit the declared schema fails here and not in a report. Each count is its own
    small aggregate; the eleven one-row results are unioned, so the sources are
    scanned in parallel and no data moves.
    """
    parts = []
    for name in schemas.RELATIONAL:
        rows = sources.read(name)
        whole = F.xxhash64(*rows.columns) % 2 < 2  # true for every row, but only known once it is read
        parts.append(rows.agg(F.count_if(whole).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
