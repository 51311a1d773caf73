"""Resample documents towards a target text: draw those that look most like it, with some chance.

Words and runs of two and three words are hashed into buckets. A bucket's gain says how
much more frequent it is in the target than in the corpus, a document's weight adds up
the gains of its features, and noise that depends on the id alone turns the highest
scores into a draw without replacement in proportion to the weights. The lowest drawn
score is found without sorting all: a quantile sketch proposes a bracket, exact counts on
both sides of it confirm or widen it, and only the scores inside are put in order.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.corpus import portions, whole_text
from fleetlens.llm.licenses import text_words
from fleetlens.operators.ordering import ranked
from fleetlens.session import staged

BUCKETS = 10_000
LONGEST_RUN = 3
TABLED_WORD = 64  # bytes; checksums of longer words are joined without tables
SKETCH_ROWS = 10_000


@lru_cache
def _zeros_after() -> np.ndarray:
    """What a CRC-32 register becomes after n zero bytes, for each value of each of its four bytes."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    tables = np.empty((TABLED_WORD + 2, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for n in range(1, len(tables)):
        tables[n] = tables[n - 1] >> np.uint32(8) ^ step[tables[n - 1] & 0xFF]
    return tables


def _shifted(register: np.ndarray, size: np.ndarray) -> np.ndarray:
    tables, out = _zeros_after(), np.zeros(len(register), np.uint32)
    for byte in range(4):
        out ^= tables[size, byte, register >> np.uint32(8 * byte) & np.uint32(0xFF)]
    return out


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """Bucket of every run of one to three consecutive words: the CRC-32 of the words joined by a space.

    The checksum of a run follows from those of its words, so no run is built.
    """
    if not words:
        return np.empty(0, np.int64)
    if max(map(len, words)) > TABLED_WORD:
        runs = (b" ".join(words[i : i + n]) for n in range(1, LONGEST_RUN + 1) for i in range(len(words) - n + 1))
        return np.fromiter(map(zlib.crc32, runs), np.int64) % BUCKETS
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    spaced = np.fromiter((zlib.crc32(b" " + w) for w in words), np.uint32, len(words))
    found, runs = [single], single
    for n in range(1, min(LONGEST_RUN, len(words))):
        runs = _shifted(runs[:-1], sizes[n:]) ^ spaced[n:]
        found.append(runs)
    return np.concatenate(found).astype(np.int64) % BUCKETS


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Features per bucket over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in portions(batches):
            for text in batch.column("content"):
                total += np.bincount(feature_buckets(text_words(text.as_py())), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    texts = docs.select(whole_text(text_col).cast("binary").alias("content"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    own, wanted = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * own / ((s + 1) * wanted) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def noise(doc_id: object, seed: int = 42) -> int:
    """Gumbel noise in thousandths, from a hash of seed and id; a missing id reads as empty."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each document."""
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType)]
        + [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight", "score")]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("content")):
                words = text_words(text.as_py())
                buckets = feature_buckets(words)
                weight = int(gains[buckets].sum())
                found.append((len(words), len(buckets), weight, weight + noise(doc_id, seed)))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=schema.names)

    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).cast("binary").alias("content"))
    return texts.mapInArrow(rows, schema)


def _bracket(scores: DataFrame, drawn: int, rows: int) -> tuple[int, int, int]:
    """Two scores that the last drawn one lies between, both included, and how many are above them.

    The sketch is off by a small share of the rows; if the counts show that the cutoff
    lies outside, the bracket grows on both sides until it lies inside.
    """
    slack = 2 / SKETCH_ROWS
    while True:
        shares = [max(0.0, 1 - drawn / rows - slack), min(1.0, 1 - drawn / rows + slack)]
        low, high = scores.agg(F.percentile_approx("score", shares, SKETCH_ROWS)).first()[0]
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < drawn <= above + within:
            return low, high, above
        slack *= 4


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    share: tuple[int, int] = (5, 100),
    min_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Draw the given share of the documents of ``min_words`` or more, likest to the target first.

    ``share`` is a fraction as (numerator, denominator); the number drawn is rounded
    down. Returns one row per document: ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``, which counts the drawn from one, ties by the smaller id, and is NULL
    for the others. Words are runs of ASCII letters, digits and characters beyond ASCII,
    A-Z in lower case. NULL and empty texts have no features and weight zero. Repeated
    rows are drawn each on its own; a missing id comes after all others of its score.
    No rows in, no rows out; an empty target favours what the corpus has least of.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    scored = staged(
        score_documents(docs, gains, seed, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    )
    long_enough = scored.where(F.col("n_words") >= min_words)
    rows = long_enough.count()
    drawn = share[0] * rows // share[1]
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("bigint").alias("rank")
    if not drawn:
        return scored.select(*columns, unranked)
    low, high, above = _bracket(long_enough, drawn, rows)
    # A missing id sorts after all others; the row number tells repeated rows apart.
    key = {"negated": -F.col("score"), "missing": F.isnull("doc_id"), "doc_id": F.col("doc_id"), "row": F.col("row")}
    order = [F.asc(column) for column in key.values()]
    inside = ranked(long_enough.where(F.col("score").between(low, high)), order, "rank").where(F.col("rank") == drawn - above)
    last = inside.select(*[column.alias(name) for name, column in key.items()])
    last = F.struct(*[F.lit(value).cast(last.schema[name].dataType) for name, value in last.first().asDict().items()])
    chosen = (F.col("n_words") >= min_words) & (F.struct(*key.values()) <= last)
    best = ranked(scored.where(chosen), order, "rank").select(*columns, "rank")
    return best.unionByName(scored.where(~chosen).select(*columns, unranked))
