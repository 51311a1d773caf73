"""Passages that repeat across documents, found by anchors at the positions of a difference cover.

A window of 13 words is a repeat if an earlier document has it too. Comparing every
window of a corpus would move all of it several times over. So only runs of 7 words
are compared at first, and only at positions that are 0, 1 or 3 modulo 7. Any
difference modulo 7 is the difference of two of these, so whatever the positions of
two equal windows, some 7 words within them stand at such a position in both. Anchors
found in one place only rule out all the windows they stand for; around the others the
whole windows are compared. Whole copies of a text are told by their digests beforehand.

Within a task, anchors and windows that many documents share are settled at once, and
only one of each goes on to be compared with the other tasks. So no frequent passage
gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.corpus import join_groups, portions, text_bytes, whole_text

WINDOW = 13
ANCHOR = 7
COVER = (0, 1, 3)  # a difference cover modulo 7; ANCHOR + 7 - 1 words make a window
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PLACE_BITS = 40  # of a word's number in its text
SETTLED = np.uint64(1 << 12)  # keys below this one belong to rows whose answer is known; they only spread the rows
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
STEP, BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.full(count - 1, base, np.uint64))).cumprod(dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts that lie one after another in ``values``, and words per text.

    Words are runs of bytes other than ASCII white space.
    """
    if not len(values):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~SPACES[values]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]  # a text may end in a word and the next begin with one
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[firsts[1:] - 1] = inside[firsts[1:] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = 1 << int(len(values)).bit_length()
    sums = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_CODES[values] * _powers(STEP, size)[: len(values)])))
    hashes = _mixed((sums[stops] - sums[starts]) * _powers(BACK, size)[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def run_hashes(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on, for every word that so many follow."""
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(factor) + words[i : i + count]
    return _mixed(hashes)


def _owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place: whether its key stands there first, and the least and greatest owner of the key."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    first = np.zeros(len(keys), bool)
    first[order[starts]] = True
    least, most = np.empty(len(keys), owners.dtype), np.empty(len(keys), owners.dtype)
    least[order] = np.repeat(np.minimum.reduceat(owners[order], starts), sizes)
    most[order] = np.repeat(np.maximum.reduceat(owners[order], starts), sizes)
    return first, least, most


class Portion:
    """Some documents of a task: their words' hashes, and for each word its document and place in it."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.words, self.sizes = word_hashes(*text_bytes(batch.column("content")))
        self.row = np.repeat(np.arange(len(batch)), self.sizes)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(len(self.words)) - self.firsts[self.row]
        self.left = self.sizes[self.row] - self.place  # words from here to the end of the document
        # Documents in the order of their ids; those without one come last and are equal.
        self.rank = pc.rank(batch.column("doc_id"), null_placement="at_end", tiebreaker="dense").to_numpy()

    def where(self, at: np.ndarray) -> np.ndarray:
        """Version and place of the words ``at`` as one number."""
        return self.batch.column("version").to_numpy()[self.row[at]] << PLACE_BITS | self.place[at]

    def keyed(self, at: np.ndarray, keys: np.ndarray, where: np.ndarray) -> pa.RecordBatch:
        ids = self.batch.column("doc_id").take(pa.array(self.row[at]))
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), ids, pa.array(where)], names=["key", "doc_id", "place"])

    def anchors(self) -> pa.RecordBatch:
        """The anchors of all texts that are long enough for a window.

        48 bits of hash are enough, as a chance match only costs time; the last 16
        bits of the place fill up the key, which makes the rows a third smaller.
        """
        keys = run_hashes(self.words, ANCHOR, 0xA0761D6478BD642F) >> np.uint64(16)
        fits = (self.left[: len(keys)] >= ANCHOR) & (self.sizes[self.row[: len(keys)]] >= WINDOW)
        at = np.flatnonzero(fits & np.isin(self.place[: len(keys)] % ANCHOR, COVER))
        keys = keys[at]
        if len(at):
            first, least, most = _owners(keys, self.row[at])
            settled = least < most
            # Each shared anchor goes on once, for other tasks to find; all its places are settled.
            keys = np.concatenate([np.where(settled, at.astype(np.uint64) % SETTLED, keys), keys[settled & first]])
            at = np.concatenate([at, at[settled & first]])
        where = self.where(at)
        return self.keyed(at, keys << np.uint64(16) | (where & 0xFFFF).astype(np.uint64), where >> 16)

    def windows(self) -> pa.RecordBatch:
        """The windows around shared anchors; those that an earlier document here has are settled."""
        places = self.batch.column("places")
        marked = np.repeat(np.arange(len(self.batch)), pc.list_value_length(places).to_numpy())
        where = places.flatten().to_numpy()
        own = where >> PLACE_BITS == self.batch.column("version").to_numpy()[marked]
        shared = np.zeros(len(self.words) + 1, np.int64)
        shared[(self.firsts[marked] + (where & ((1 << PLACE_BITS) - 1)))[own] + 1] = 1
        before = np.cumsum(shared)
        keys = run_hashes(self.words, WINDOW, 0xE7037ED1A0B428DB)
        near = before[ANCHOR : ANCHOR + len(keys)] > before[: len(keys)]  # an anchor begins within the window
        at = np.flatnonzero(near & (self.left[: len(keys)] >= WINDOW))
        keys, ranks = np.maximum(keys[at], SETTLED), self.rank[self.row[at]]
        if len(at):
            keys = np.where(ranks > _owners(keys, ranks)[1], at.astype(np.uint64) % SETTLED, keys)
        return self.keyed(at, keys, self.where(at))


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text without the words under the windows that begin at ``places``; words are joined by one space."""
    for batch in portions(batches):
        texts, totals, removed = [], [], []
        for text, version, copied, places in zip(*(batch.column(c) for c in ("content", "version", "copied", "places"))):
            words = text.as_py().split()
            totals.append(len(words))
            where = places.values.to_numpy() if places.is_valid else np.empty(0, np.int64)
            where = where[where >> PLACE_BITS == version.as_py()] & ((1 << PLACE_BITS) - 1)
            if copied.as_py() and len(words) >= WINDOW:
                words = []
            elif len(where):
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, where, 1)
                np.add.at(covered, where + WINDOW, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _kept_words(batches):
        digests = [hashlib.sha256(text.as_py()).hexdigest() for text in batch.column("kept")]
        yield batch.set_column(3, "kept_sha256", pa.array(digests, pa.string()))


def _rows_of(part: Callable[[Portion], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield part(Portion(batch))

    return rows


def _follows(first: str, doc_id: Column) -> Column:
    """Whether a document comes after the first one; those without an id come last."""
    return doc_id.isNull() & F.col(first).isNotNull() | F.coalesce(F.col(first) < doc_id, F.lit(False))


def _without_repeats(docs: DataFrame, id_col: str, text_col: str, result: Callable, kept: T.StructField) -> DataFrame:
    id_type = docs.schema[id_col].dataType
    found = T.StructType(
        [
            T.StructField("key", T.LongType()),
            T.StructField("doc_id", id_type),
            T.StructField("place", T.LongType()),
        ]
    )
    schema = T.StructType(
        [T.StructField("doc_id", id_type), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), kept]
    )
    id_of, content = F.col("document.doc_id"), whole_text(text_col).cast("binary")
    # An id within a struct equals itself even if it is NULL.
    named = docs.select(F.struct(F.col(id_col).alias("doc_id")).alias("document"), content.alias("content"))

    # A text that an earlier document has word for word is a repeat as a whole.
    digests = named.select("document", F.sha2("content", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min(id_of).alias("first"))
    copies = join_groups(digests, firsts, ["digest"]).where(_follows("first", id_of)).groupBy("document").agg(F.collect_set("digest").alias("copies"))

    # Texts are dealt out by id once; all steps below read that same exchange. Rows that share an id get versions.
    version = F.dense_rank().over(Window.partitionBy("document").orderBy("content")).cast("bigint")
    copied = F.coalesce(F.array_contains("copies", F.sha2("content", 256)), F.lit(False))
    texts = named.withColumn("version", version).join(copies, "document", "left").withColumn("copied", copied).drop("copies")

    def with_places(places: DataFrame) -> DataFrame:
        listed = places.groupBy(F.struct("doc_id").alias("document")).agg(F.collect_list("place").alias("places"))
        return texts.join(listed, "document", "left").select("document.doc_id", "content", "version", "copied", "places")

    anchors = texts.where("not copied").select("document.doc_id", "content", "version").mapInArrow(_rows_of(Portion.anchors), found)
    anchors = anchors.repartition(F.shiftrightunsigned("key", 16)).withColumns(  # dealt out as they are, then unpacked
        {"key": F.shiftrightunsigned("key", 16), "place": F.shiftleft("place", 16).bitwiseOR(F.col("key").bitwiseAND(0xFFFF))}
    )
    settled = F.col("key").between(0, int(SETTLED) - 1)
    same = Window.partitionBy("key")
    ids = {"first": F.min("doc_id").over(same), "last": F.max("doc_id").over(same), "lost": F.count_if(F.isnull("doc_id")).over(same)}
    shared = anchors.withColumns(ids).where(settled | (F.col("first") < F.col("last")) | F.col("first").isNotNull() & (F.col("lost") > 0))
    windows = with_places(shared).where("places is not null and not copied").mapInArrow(_rows_of(Portion.windows), found)
    repeats = windows.withColumn("first", F.min("doc_id").over(same)).where(settled | _follows("first", F.col("doc_id")))
    return with_places(repeats).mapInArrow(result, schema)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the passages of 13 words or more that a document with a smaller id has too.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space, as UTF-8 bytes. Words are runs without ASCII
    white space and compared unchanged. A NULL or empty text has none; a text of fewer
    than 13 words stays whole. A document without an id comes after all others, and
    rows that share an id, or have none, take nothing from each other. No rows in, no
    rows out.
    """
    return _without_repeats(docs, id_col, text_col, _kept_words, T.StructField("kept", T.BinaryType()))


def repeated_passage_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``without_repeated_passages``, with the SHA-256 ``kept_sha256`` of what is left in place of the text."""
    return _without_repeats(docs, id_col, text_col, _digests, T.StructField("kept_sha256", T.StringType()))
