"""Exact duplicates, found by comparing lists of chunk identifiers.

Every text is cut into chunks where its own content says so, each chunk gets a
short identifier, and two texts are equal when their ordered identifier lists
are. Only those lists travel between machines (16 bytes for about 4 KB of
text), however long the documents are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.corpus import join_groups, portions, text_bytes, whole_text
from fleetlens.session import staged

MIN_CHUNK = 1 << 10
MEAN_CHUNK = 1 << 12
MAX_CHUNK = 1 << 15
WINDOW = 16
BYTES_AT_ONCE = 1 << 20


def chunk_candidates(values: np.ndarray) -> np.ndarray:
    """Positions whose last 16 bytes hash to a cut, in ascending order."""
    found = [np.empty(0, np.int64)]
    for at in range(0, len(values), BYTES_AT_ONCE):
        begin = max(0, at - WINDOW)
        cuts = _cuts(values[begin : at + BYTES_AT_ONCE]) + begin
        found.append(cuts[cuts > at])
    return np.concatenate(found)


def _cuts(values: np.ndarray) -> np.ndarray:
    """The hash of 16 bytes is built from two hashes of 8, those from two of 4, and so on: four passes over the bytes."""
    hashes = (values.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    span, factor = 1, 0x85EBCA6B
    while span < WINDOW:
        joined = hashes.copy()
        joined[span:] += hashes[:-span] * np.uint32(factor)
        hashes = joined ^ (joined >> np.uint32(15))
        span, factor = span * 2, (factor * factor) & 0xFFFFFFFF
    return np.flatnonzero(hashes >> np.uint32(32 - (MEAN_CHUNK.bit_length() - 1)) == 0) + 1


def chunk_ends(start: int, end: int, candidates: np.ndarray) -> list[int]:
    """Ends of the chunks of the text at [start, end): between 1 KB and 32 KB long, the last one as it falls."""
    ends = []
    while end - start > MIN_CHUNK:
        at = np.searchsorted(candidates, start + MIN_CHUNK)
        cut = int(candidates[at]) if at < len(candidates) else end
        start = min(cut, start + MAX_CHUNK, end)
        ends.append(start)
    if start < end:
        ends.append(end)
    return ends


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        values, offsets = text_bytes(batch.column("content"))
        candidates = chunk_candidates(values) if np.diff(offsets).max(initial=0) > MIN_CHUNK else np.empty(0, np.int64)
        raw = memoryview(values)
        known: dict[bytes, bytes] = {}  # a chunk met before is recognised by its bytes
        recipes, digests = [], []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            recipe, at = [], start
            for cut in chunk_ends(start, end, candidates):
                chunk = bytes(raw[at:cut])
                name = known.get(chunk)
                if name is None:
                    name = known[chunk] = hashlib.sha256(chunk).digest()[:16]
                recipe.append(name)
                at = cut
            recipes.append(b"".join(recipe))
            digests.append(hashlib.sha256(raw[start:end]).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(recipes, pa.binary())],
            names=["doc_id", "text_sha256", "recipe"],
        )


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` and ``recipe``, its chunk identifiers in order.

    An empty or NULL text has an empty recipe.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("text_sha256", T.StringType()),
            T.StructField("recipe", T.BinaryType()),
        ]
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).cast("binary").alias("content"))
    return texts.mapInArrow(_recipes, schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts; the row with the largest id of a group stays.

    Returns one row per document: ``doc_id``, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when identical
    byte for byte; NULL counts as empty. Of repeated rows with the same id and
    text exactly one is marked kept. NULL ids sort below all others. No rows in,
    no rows out.
    """
    rows = staged(chunk_recipes(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    groups = rows.groupBy("recipe", "text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size")
    )
    return join_groups(rows, groups, ["recipe", "text_sha256"]).select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )
