"""Exports in a document store's typed JSON, where an object around every value names its type.

    {"Item": {"gateway_id": {"S": "gw-1"}, "network": {"M": {"rssi": {"N": "-70"}}}}}

``S`` holds text, ``N`` a number written as text, ``BOOL`` a truth value, ``L`` a list and
``M`` a map; ``NULL`` stands for a missing value. The declared schema says which types to
expect at every depth, so a file is read once, and only the fields that a query needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TypedJsonSource:
    """A folder or file of such an export, one item per line under the key ``Item``."""

    path: str


def _typed(kind: T.DataType) -> T.StructType:
    """The type of a value's wrapping object."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField("M", _typed_fields(kind))])
    if isinstance(kind, T.ArrayType):
        return T.StructType([T.StructField("L", T.ArrayType(_typed(kind.elementType)))])
    if isinstance(kind, T.BooleanType):
        return T.StructType([T.StructField("BOOL", kind)])
    tag = "N" if isinstance(kind, T.NumericType) else "S"
    return T.StructType([T.StructField(tag, T.StringType())])  # as text, so that numbers keep all digits


def _typed_fields(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, _typed(f.dataType)) for f in schema.fields])


def _value(wrapped: Column, kind: T.DataType) -> Column:
    """The plain value of a wrapping object; an empty text, list or map is not NULL."""
    if isinstance(kind, T.StructType):
        fields = wrapped["M"]
        plain = F.struct(*[_value(fields[f.name], f.dataType).alias(f.name) for f in kind.fields])
        return F.when(fields.isNotNull(), plain)
    if isinstance(kind, T.ArrayType):
        return F.transform(wrapped["L"], lambda element: _value(element, kind.elementType))
    if isinstance(kind, T.BooleanType):
        return wrapped["BOOL"]
    return wrapped["N" if isinstance(kind, T.NumericType) else "S"].cast(kind)


def read_typed_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every item of the export under the declared schema; keys it does not name are ignored."""
    items = spark.read.schema(T.StructType([T.StructField("Item", _typed_fields(schema))])).json(path)
    return items.select([_value(F.col("Item")[f.name], f.dataType).alias(f.name) for f in schema.fields])
