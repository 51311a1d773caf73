"""Near duplicates by SimHash: fingerprints that differ in few bits.

Close fingerprints are found with covering codes. The 64 bits are cut into
three blocks, so fingerprints that differ in at most ``max_bits`` bits differ in
at most a third of them in some block. The codewords of a block are its anchors:
every block value lies within one bit of an anchor. Each fingerprint is sent to
all anchors within that radius plus the block's share of the threshold, and is
compared there with the fingerprints whose nearest anchor it is, the anchor's
residents. No close pair is missed, and no fingerprint meets more than a small
part of the others. An anchor with many residents is shared out over several
tasks: each has some of the residents in memory and reads the others past them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.components import components
from fleetlens.llm.corpus import join_groups, portions, whole_text
from fleetlens.session import staged

BLOCKS = ((0, 21), (21, 21), (42, 22))
CODED = 15  # bits of a block under the perfect Hamming code; the others are sent as they are
PAIRS_AT_ONCE = 1 << 21
HASHES_AT_ONCE = 1 << 16
RESIDENTS_AT_ONCE = 1 << 17


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text: a bit is set if it is in over half the shingle hashes.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    firsts, lasts = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(firsts), HASHES_AT_ONCE):
        spans = zip(firsts[at : at + HASHES_AT_ONCE], lasts[at : at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(firsts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` and the fingerprint as a signed 64-bit ``bits``."""
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("text_sha256", T.StringType()),
            T.StructField("bits", T.LongType()),
        ]
    )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            bits = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("content")], np.uint64)
            columns = [batch.column("doc_id"), batch.column("text_sha256"), pa.array(bits.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    content = whole_text(text_col).cast("binary")
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.sha2(content, 256).alias("text_sha256"), content.alias("content")
    )
    return texts.mapInArrow(compute, schema)


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Where each value leaves the code: the bit (1 to 15) to flip for its codeword, or 0."""
    out = np.zeros(len(values), np.uint64)
    for bit in range(CODED):
        out ^= ((values >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit + 1)
    return out


@lru_cache
def _flips(width: int, reach: int) -> list[np.ndarray]:
    """For each syndrome, the flips of up to ``reach`` bits that lead from such a value to an anchor."""
    masks = np.array(
        [sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(width), n)], np.uint64
    )
    return [masks[_syndromes(masks) == s] for s in range(CODED + 1)]


def anchor_rows(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor in reach of each fingerprint: key, fingerprint, and whether it is a resident there.

    A key holds the block number and the anchor. A fingerprint is a resident of
    the one anchor per block that is at most one coded bit away.
    """
    keys, prints, residents = [], [], []
    for number, (shift, width) in enumerate(BLOCKS):
        block = (bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        syndromes = _syndromes(block)
        for syndrome, flips in enumerate(_flips(width, 1 + max_bits // len(BLOCKS))):
            here = syndromes == syndrome
            keys.append((block[here][:, None] ^ flips[None, :]).ravel() | np.uint64(number << 32))
            prints.append(np.repeat(bits[here], len(flips)))
            residents.append(np.tile(flips == (1 << syndrome) >> 1, int(here.sum())))
    return np.concatenate(keys), np.concatenate(prints), np.concatenate(residents)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join the same fingerprints: one from each to the least of its group."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = flat[: len(a)], flat[len(a) :]
    parent = np.arange(len(nodes))
    while True:
        low = np.minimum(parent[u], parent[v])
        if (parent[u] == parent[v]).all():
            break
        for ends in (u, v, parent[u], parent[v]):
            np.minimum.at(parent, ends, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
    moved = parent != np.arange(len(nodes))
    return nodes[moved], nodes[parent[moved]]


def close_pairs(
    keys: np.ndarray, prints: np.ndarray, residents: np.ndarray, max_bits: int, known: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Links between residents and fingerprints within ``max_bits`` of them at the same anchor.

    Rows are sorted by key. The first ``known`` of them, all residents of the first
    anchor, have been compared with each other before.
    """
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(firsts, len(keys)))
    group = np.repeat(np.arange(len(firsts)), sizes)
    owners = np.flatnonzero(residents & (sizes[group] > 1))
    firsts[0] += known
    sizes[0] -= known
    work = np.cumsum(sizes[group[owners]])
    found = (np.empty(0, np.uint64), np.empty(0, np.uint64))
    at = 0
    while at < len(owners):
        done = work[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(work, done + PAIRS_AT_ONCE, "right")))
        own, count = owners[at:upto], sizes[group[owners[at:upto]]]
        before = np.cumsum(count) - count
        other = np.arange(count.sum()) - np.repeat(before - firsts[group[own]], count)
        own = np.repeat(own, count)
        near = np.bitwise_count(prints[own] ^ prints[other]) <= max_bits
        near &= own != other
        if near.any():
            found = spanning_links(
                np.concatenate([found[0], prints[own[near]]]), np.concatenate([found[1], prints[other[near]]])
            )
        at = upto
    return found


def fingerprint_links(distinct: DataFrame, max_bits: int, residents_at_once: int = RESIDENTS_AT_ONCE) -> DataFrame:
    """Links ``a``, ``b`` that join every two of the distinct ``bits`` within ``max_bits`` bits, directly or in steps.

    A task holds about ``residents_at_once`` residents of an anchor at most.
    """

    def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            keys, prints, residents = anchor_rows(bits, max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(prints.view(np.int64)), pa.array(residents)],
                names=["anchor", "bits", "resident"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, np.empty(0, np.uint64)  # residents of the anchor and part that the rows so far ended in
        for batch in batches:
            if not len(batch):
                continue
            anchor, part, bits = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "part", "bits"))
            keys, prints = anchor << 24 | part, bits.view(np.uint64)
            residents = batch.column("resident").to_numpy(zero_copy_only=False)
            if keys[0] != last:
                held = held[:0]
            keys = np.concatenate([np.full(len(held), keys[0]), keys])
            prints = np.concatenate([held, prints])
            residents = np.concatenate([np.ones(len(held), bool), residents])
            a, b = close_pairs(keys, prints, residents, max_bits, known=len(held))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
            last = keys[-1]
            held = prints[(keys == last) & residents]

    anchored = distinct.select("bits").mapInArrow(to_anchors, "anchor bigint, bits bigint, resident boolean")
    crowded = (
        anchored.where("resident")
        .groupBy("anchor")
        .agg(F.ceil(F.count(F.lit(1)) / residents_at_once).cast("int").alias("parts"))
        .where("parts > 1")
    )
    parts = F.coalesce("parts", F.lit(1))
    return (
        anchored.join(F.broadcast(crowded), "anchor", "left")  # there are 2^19 anchors in all
        .select("anchor", "bits", "resident", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        .withColumn("resident", F.col("resident") & (F.pmod(F.xxhash64("bits"), "parts") == F.col("part")))
        .select("anchor", "part", "bits", "resident")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", F.desc("resident"))
        .mapInArrow(compare, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or in steps.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the least id of its group, itself included), ``kept`` (true
    for one document of each group, that of the least id) and ``text_sha256``.
    Equal fingerprints always link, so all texts without words (NULL and empty
    ones too) form one group with whatever lies within ``max_bits`` of zero. A
    group whose ids are all NULL has a NULL component. No rows in, no rows out.
    """
    if not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be between 0 and 8")
    rows = staged(
        fingerprints(docs, shingle_words, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    )
    # Ids sort with NULL last, so that a group takes a NULL id only if it has no other.
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    distinct = staged(rows.groupBy("bits").agg(F.min(rank).alias("first")))
    roots = components(fingerprint_links(distinct, max_bits)).withColumnsRenamed({"node": "bits"})
    grouped = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = grouped.groupBy("root").agg(F.min("first").alias("least"))
    members = join_groups(grouped, least, ["root"]).select("bits", "least")
    return rows.join(members, "bits").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("least.doc_id").alias("component_id"),
        (F.col("row") == F.col("least.row")).alias("kept"),
        "text_sha256",
    )
