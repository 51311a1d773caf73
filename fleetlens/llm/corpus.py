"""What the corpus operators share: reading texts, Arrow text buffers, keeping rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PORTION_BYTES = 1 << 20


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def whole_text(name: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def place_of(*values: Column) -> Column:
    """A number from 0 to 1 that depends on the values alone, to choose samples by."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(2.0**53)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows to the one row that ``groups`` has for their keys, whatever the size of a group.

    Spark splits a partition with a frequent key only if it was dealt out for the
    join itself, but after an aggregation by the same keys it reuses that one's
    partitions. The hash as one more key makes it deal both sides anew.
    """
    named = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.xxhash64(*[rows[k] for k in keys]) == F.xxhash64(*[named[f"_{k}"] for k in keys])
    for k in keys:
        same = same & (rows[k] == named[f"_{k}"])
    return rows.join(named, same).drop(*[f"_{k}" for k in keys])


def portions(batches: Iterator[pa.RecordBatch], column: str = "content") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most 1 MB of text (or one longer text), which bounds what a task holds."""
    for batch in batches:
        ends, at = text_bytes(batch.column(column))[1], 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(ends, ends[at] + PORTION_BYTES, "right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column without copying, and the len + 1 offsets into them."""
    large = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    kind = np.int64 if large else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return values[bounds[0] : bounds[-1]], bounds - bounds[0]


def keep_rows(docs: DataFrame, keepers: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents named by ``keepers`` (``keep_id``, ``keep_sha256``), each once, columns unchanged.

    Id and digest of the text together name a document, so rows that share an id
    but not a text are told apart; of rows that agree in both, one stays.
    """
    # The row travels as one value, so its column names never meet those used here. A key
    # that is a struct equals itself even with a NULL id, and serves the join and the
    # window alike, so texts are dealt out once.
    key = F.struct(F.col(id_col).alias("id"), F.sha2(whole_text(text_col).cast("binary"), 256).alias("sha256"))
    wanted = keepers.select(F.struct(F.col("keep_id").alias("id"), F.col("keep_sha256").alias("sha256")).alias("key"))
    one = Window.partitionBy("key").orderBy(F.lit(0))
    return (
        docs.select(key.alias("key"), F.struct("*").alias("row"))
        .join(wanted, "key", "left_semi")
        .withColumn("copy", F.row_number().over(one))
        .where("copy = 1")
        .select("row.*")
    )
