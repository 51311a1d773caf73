"""A trie of conversations: what they share from their first turn on, and how much a shared cache would save.

Conversations are put in the order of their turns, so that those with a common beginning
lie next to each other. Each task walks through a stretch of that order and peels turns
off the end: before the next conversation is read, every node deeper than what the two
have in common is complete, so it is reported and merged into its parent, deepest first.
Only the nodes on a stretch's first and last conversation may go on in another stretch.
They stay open, two rows per task, and are peeled together in the end. So a beginning
that most conversations share is spread over many tasks, and long conversations take no
more steps than short ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import join_groups
from fleetlens.session import staged

DIGEST = 16  # bytes per turn in a path
ROWS_AT_ONCE = 10_000

_PART = "n_convs bigint, conv_id bigint, n_children bigint, n_leaves bigint, saved bigint, ends string"
_NODE = "key binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_OPEN = f"path binary, sizes array<bigint>, start bigint, parts array<struct<{_PART.replace(' bigint', ':bigint').replace(' string', ':string')}>>"
_PART_TYPE = pa.struct([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _PART.split(", ")])
_TYPES = {
    "key": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
    "path": pa.binary(), "sizes": pa.list_(pa.int64()), "start": pa.int64(), "parts": pa.list_(_PART_TYPE),
}


class Node:
    """What is known of a node so far, without its open children."""

    __slots__ = ("key", "size", "unsure", "n_convs", "conv_id", "n_children", "n_leaves", "saved", "ends", "digest")

    def __init__(self, key: bytes, size: int, unsure: bool):
        self.key, self.size, self.unsure = key, size, unsure
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.conv_id, self.ends, self.digest = None, [], None

    def add(self, n_convs: int, conv_id: int | None, n_children: int, n_leaves: int, saved: int) -> None:
        self.n_convs += n_convs
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved

    def add_ends(self, ids: str) -> None:
        """More ids of conversations that end here, hashed at once so that they need no memory."""
        if self.digest is None:
            self.digest = hashlib.sha256(ids.encode())
        else:
            self.digest.update(b"," + ids.encode())

    def part(self) -> dict:
        names = ("n_convs", "conv_id", "n_children", "n_leaves", "saved")
        return {name: getattr(self, name) for name in names} | {"ends": ",".join(self.ends) or None}


class Peeling:
    """The open nodes from the root to the latest conversation, and the rows of the complete ones."""

    def __init__(self):
        self.open: list[Node] = []
        self.path, self.rows, self.left = b"", [], []

    def go_to(self, path: bytes, sizes: list[int], unsure: bool = False) -> None:
        """Complete the nodes that the path has not, deepest first, and open those that it adds."""
        shared, most = 0, min(len(path), len(self.path))
        while shared < most and path[shared : shared + DIGEST] == self.path[shared : shared + DIGEST]:
            shared += DIGEST
        while len(self.open) > shared // DIGEST + 1:
            self.close()
        if not self.open:
            self.open.append(Node(b"", 0, unsure))
        for depth in range(len(self.open) - 1, len(sizes)):
            turn = path[depth * DIGEST : (depth + 1) * DIGEST]
            key = hashlib.blake2b(self.open[-1].key + turn, digest_size=DIGEST).digest()
            self.open.append(Node(key, sizes[depth], unsure))
        self.path = path

    def close(self) -> None:
        node = self.open.pop()
        if node.unsure:
            self.left.append(node)
            return
        parent, leaves = self.open[-1] if self.open else None, node.n_leaves if node.n_children else 1
        saved = node.saved + (node.n_convs - 1) * node.size
        if parent:
            parent.add(node.n_convs, node.conv_id, 1, leaves, saved)
        if node.ends:
            node.add_ends(",".join(node.ends))
        ends = (node.digest or hashlib.sha256()).hexdigest()
        self.rows.append(
            {
                "key": node.key, "parent": parent and parent.key, "depth": len(self.open), "conv_id": node.conv_id,
                "n_convs": node.n_convs, "n_children": node.n_children, "n_leaves": leaves, "saved_tokens": saved,
                "ends_sha256": ends,
            }
        )

    def take_rows(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], t) for c, t in _TYPES.items()], names=list(_TYPES))


def _peel_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete nodes of a stretch, and its first and last path with what is known of their nodes."""
    peeling, first = Peeling(), None
    for batch in batches:
        for conv_id, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
            peeling.go_to(path, sizes, unsure=first is None)
            first = first or (path, sizes)
            peeling.open[-1].add(1, conv_id, 0, 0, 0)
            peeling.open[-1].ends.append(str(conv_id))
            if len(peeling.rows) >= ROWS_AT_ONCE:
                yield peeling.take_rows()
    if first:
        left = peeling.left[::-1]  # the end of the first path, if the stretch went on to others
        ends = [(*first, len(first[1]) + 1 - len(left), left)] if left else []
        last_sizes = [node.size for node in peeling.open[1:]]
        for path, sizes, start, nodes in [*ends, (peeling.path, last_sizes, 0, peeling.open)]:
            parts = [node.part() for node in nodes]
            peeling.rows.append({"path": path, "sizes": sizes, "start": start, "parts": parts})
    yield peeling.take_rows()


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the nodes that the stretches left open."""
    peeling = Peeling()
    for batch in batches:
        for row in batch.to_pylist():
            peeling.go_to(row["path"], row["sizes"])
            for node, part in zip(peeling.open[row["start"] :], row["parts"]):
                ends = part.pop("ends")
                node.add(**part)
                if ends:
                    node.add_ends(ends)
            if len(peeling.rows) >= ROWS_AT_ONCE:
                yield peeling.take_rows()
    while peeling.open:
        peeling.close()
    yield peeling.take_rows()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (a digest per turn) and ``sizes`` (code points per text)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), F.lit(2 * DIGEST))
    step = F.struct("turn", digest.alias("digest"), F.length(text).cast("bigint").alias("size"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return listed.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.unhex(F.array_join("steps.digest", "")).alias("path"),
        F.col("steps.size").alias("sizes"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the root (no turns) down to whole ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may name further ``conv_id`` that have no turns and count at the root.

    ``conv_id`` is the smallest id that begins so, ``depth`` the number of turns,
    ``parent_conv_id`` the ``conv_id`` of the beginning one turn shorter, ``n_convs`` the
    conversations that begin so, ``n_children`` the beginnings one turn longer and
    ``n_leaves`` those below, or itself, that nothing continues. ``saved_tokens`` adds up,
    over all beginnings from here on, the code points of the last text times the
    conversations but one: what a cache of common beginnings saves. ``ends_sha256`` is the
    digest of the ids that end here, in ascending order and joined by commas.

    A NULL role or text counts as empty, a NULL turn comes first, and turns with the same
    number follow in the order of their digests. Repeated rows are turns of their own.
    Rows without a ``conv_id`` belong to no conversation. No rows in, no rows out.
    """
    order = ["path", "conv_id"]
    paths = conversation_paths(turns, conversations).repartitionByRange(*order).sortWithinPartitions(*order)
    peeled = staged(paths.mapInArrow(_peel_stretch, f"{_NODE}, {_OPEN}").withColumn("stretch", F.spark_partition_id()))
    unsure = peeled.where("path is not null").repartition(1).sortWithinPartitions("path", "stretch", F.desc("start"))
    rest = unsure.select("path", "sizes", "start", "parts").mapInArrow(_peel_rest, f"{_NODE}, {_OPEN}")
    names = [column.split()[0] for column in _NODE.split(", ")]
    nodes = staged(peeled.where("key is not null").select(names).unionByName(rest.select(names)))
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = join_groups(nodes.where("depth > 0"), parents, ["parent"])
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return linked.select(columns).unionByName(root.select(columns))
