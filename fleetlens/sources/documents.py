"""The gateway document export: scan and flattening of nested items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources import schemas
from fleetlens.sources.relational import FileSource, read_source


def gateway_document_scan(spark, location, schema: T.StructType = schemas.GATEWAYS) -> DataFrame:
    """Every gateway item with all attributes, under the declared schema.

    The export is read whole: there is no page limit, repeated items stay,
    nothing is cleaned. ``location`` is a path (Parquet) or a ``FileSource``,
    e.g. ``FileSource(path, "json")`` for a JSON-lines export.
    """
    if isinstance(location, str):
        location = FileSource(location)
    return read_source(spark, location, schema)


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become top-level ``parent<sep>child`` columns.

    Works at any depth from the schema alone, in one ``select``. A NULL struct
    gives NULL in all its leaves. Arrays and maps stay whole.
    """
    cols = []

    def walk(prefix: str, path, dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                name = f"{prefix}{sep}{field.name}" if prefix else field.name
                walk(name, path.getField(field.name) if path is not None else F.col(field.name), field.dataType)
        else:
            cols.append(path.alias(prefix))

    walk("", None, df.schema)
    return df.select(*cols)
