"""Output folders that hold the latest result only, and tables that grow by one such folder at a time.

New files are written beside a folder and take its place once they are complete, so a
plain read never meets half a result or two at once. What was there before is moved to
the hidden folder ``_replaced`` next to it: outputs are never deleted here.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def replace_folder(rows: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write the rows to ``folder``, in place of what is there."""
    spark, (parent, _, name) = rows.sparkSession, folder.rstrip("/").rpartition("/")
    parent = parent or ("/" if folder.startswith("/") else ".")
    path = spark._jvm.org.apache.hadoop.fs.Path
    target, written = path(parent, name), path(f"{parent}/_written", f"{uuid.uuid4().hex}-{name}")
    writer = rows.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(written.toString())
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        earlier = path(f"{parent}/_replaced", f"{time.time_ns()}-{name}")
        files.mkdirs(earlier.getParent())
        if not files.rename(target, earlier):
            raise OSError(f"{folder} could not be moved aside; the new files are in {written}")
    if not files.rename(written, target):
        raise OSError(f"the new files could not be moved from {written} to {folder}")


def read_folder(spark: SparkSession, folder: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """The rows of a folder, or of all ``name=value`` folders in it; none if nothing was written yet."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        # Text fields may hold line breaks; quoted records span lines.
        reader = reader.option("header", "true").option("multiLine", "true")
    empty = spark.createDataFrame([], schema)
    try:
        return reader.load(folder).select([f"`{name}`" for name in empty.columns])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def latest_number(spark: SparkSession, folder: str) -> int:
    """The highest number that names a folder in ``folder``; 0 if none does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []
    return max((int(name) for name in names if name.isdigit()), default=0)
