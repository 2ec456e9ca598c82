"""A trie of conversations: which beginnings they share, and what storing those once saves.

A node stands for a sequence of turns (role and text) with which at least one conversation
starts; the root is the empty sequence. Conversations are sorted by their turns and cut
into ranges. Each range builds a z-fast trie: nodes that branch or end a conversation are
kept in a hash table under the depth between them and the node above that has the most
trailing zero bits. A new conversation finds the node where it leaves the trie by a binary
search over such depths, with one lookup a step, and is spliced in there. Edges are then
expanded into one node per turn. Nodes that lie in several ranges, along the paths on which
ranges meet, are added up at the end.

A null role or text counts as empty. Turns are ordered by ``turn``, null first, and equal
ones by content. A row in which all but conv_id is null adds no turn: it stands for a
conversation that may have none. Rows without conv_id take no part; repeated rows are
repeated turns. Conversations without turns end at the root. No rows give no nodes.
Turns are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.skew import materialize

#: ids joined into one row on their way to a digest
IDS_PER_ROW = 1000
#: conversations that are looked up together
BATCH = 1000
#: turns of the conversations in one range
RANGE = 100_000
NOBODY = 2**63 - 1
#: paths of the neighbouring ranges, which add no members
OWN, BEFORE, AFTER = 0, 1, 2
NODE = (
    "node long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, shared boolean"
)


def prefix_hashes(turns: np.ndarray) -> np.ndarray:
    """A hash of the first d turns, for each d from 0."""
    powers = np.cumprod(np.full(len(turns), 0x9E3779B97F4A7C15, np.uint64))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(turns.view(np.uint64) * powers)]).view(np.int64)


def fattest(low: int, high: int) -> int:
    """The number in (low, high] with the most trailing zero bits."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class Node:
    """The end of an edge: ``depth`` turns of the conversation whose ``turns`` it keeps."""

    __slots__ = ("turns", "hashes", "lengths", "above", "depth", "children", "ends")

    def __init__(self, turns, hashes, lengths, above: int, depth: int):
        self.turns, self.hashes, self.lengths, self.above, self.depth = turns, hashes, lengths, above, depth
        self.children: dict[int, Node] = {}
        self.ends: list[tuple] = []

    @property
    def handle(self) -> tuple[int, int]:
        depth = fattest(self.above, self.depth)
        return depth, int(self.hashes[depth])


class ZFastTrie:
    def __init__(self):
        empty = np.empty(0, np.int64)
        self.root = Node(empty, prefix_hashes(empty), empty, 0, 0)
        self.by_handle: dict[tuple[int, int], Node] = {}

    def exit_node(self, hashes: np.ndarray) -> Node:
        """The deepest node whose whole sequence begins the conversation with these hashes."""
        low, high, found = 0, len(hashes) - 1, self.root
        while low < high:
            depth = fattest(low, high)
            node = self.by_handle.get((depth, int(hashes[depth])))
            if node is None:
                high = depth - 1
            elif node.depth < len(hashes) and node.hashes[node.depth] == hashes[node.depth]:
                low, found = node.depth, node
            else:  # it leaves on the way to this node
                high = node.above
        return found

    def insert(self, conversations: list[tuple[np.ndarray, np.ndarray, tuple]]) -> None:
        """Adds a batch of (turn hashes, turn lengths, what to keep where it ends)."""
        hashes = [prefix_hashes(turns) for turns, _, _ in conversations]
        exits = [self.exit_node(h) for h in hashes]
        for (turns, lengths, end), own, node in zip(conversations, hashes, exits):
            # Earlier ones of the batch may have put nodes below the exit node.
            while node.depth < len(turns):
                child = node.children.get(int(turns[node.depth]))
                if child is None:
                    child = self._link(node, Node(turns, own, lengths, node.depth, len(turns)))
                elif child.depth > len(turns) or child.hashes[child.depth] != own[child.depth]:
                    reach = min(child.depth, len(turns))
                    differ = np.flatnonzero(child.turns[node.depth : reach] != turns[node.depth : reach])
                    child = self._split(node, child, node.depth + int(differ[0]) if len(differ) else reach)
                node = child
            node.ends.append(end)

    def _link(self, node: Node, child: Node) -> Node:
        node.children[int(child.turns[node.depth])] = child
        self.by_handle[child.handle] = child
        return child

    def _split(self, node: Node, child: Node, depth: int) -> Node:
        del self.by_handle[child.handle]
        middle = self._link(node, Node(child.turns, child.hashes, child.lengths, child.above, depth))
        child.above = depth
        self._link(middle, child)
        return middle

    def expanded(self) -> Iterator[list]:
        """A row of ``NODE`` for each turn of each edge, with sums over what this trie holds."""
        order, open_ = [], [self.root]
        while open_:
            order.append(node := open_.pop())
            open_ += node.children.values()
        sums: dict[int, tuple] = {}
        for node in reversed(order):
            below = [sums.pop(id(child)) for child in node.children.values()]
            members, leaves, saved, new = (sum(child[i] for child in below) for i in range(4))
            smallest = min((child[4] for child in below), default=NOBODY)
            before, after = (any(child[i] for child in below) for i in (5, 6))
            digest = None
            for kind, conv_id, n, sha in node.ends:
                if kind == OWN:
                    members, smallest, digest = members + n, min(smallest, conv_id), sha
                before, after = before or kind == BEFORE, after or kind == AFTER
            if not node.children and members:
                leaves += 1
            for depth in range(node.depth, node.above if node.depth else -1, -1):
                # A node counts as new where no earlier range has it too.
                length = int(node.lengths[depth - 1]) if depth else 0
                saved += (members - (not before)) * length if members else 0
                if members:
                    parent = int(node.hashes[depth - 1]) if depth else None
                    yield [int(node.hashes[depth]), parent, depth, smallest, None, members, new, leaves, saved, digest, before or after]
                new, digest = int(members > 0 and not before), None
            sums[id(node)] = members, leaves, saved, new, smallest, before, after


def _nodes(paths: pa.Table) -> pa.Table:
    trie, rows = ZFastTrie(), []
    for batch in paths.to_batches(max_chunksize=BATCH):
        columns = [batch[name] for name in ("turns", "lengths")]
        ends = zip(*(batch[name].to_pylist() for name in ("kind", "conv_id", "n", "sha")))
        trie.insert([(turns.values.to_numpy(), lengths.values.to_numpy(), end) for turns, lengths, end in zip(*columns, ends)])
    smallest = {}
    for row in trie.expanded():
        smallest[row[2], row[0]] = row[3]
        rows.append(row)
    for row in rows:
        row[4] = smallest.get((row[2] - 1, row[1]))
    names = [field.split()[0] for field in NODE.split(", ")]
    kinds = [pa.int64()] * 9 + [pa.string(), pa.bool_()]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, columns, kinds)})


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one path that follow each other, joined into rows of up to ``IDS_PER_ROW``."""
    for batch in batches:
        path, ids = (batch[name].to_numpy() for name in ("path", "conv_id"))
        starts = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
        cuts = np.unique(np.concatenate([starts, np.arange(0, len(path), IDS_PER_ROW)])) if len(path) else starts[:0]
        ends = [*cuts[1:], len(path)]
        yield pa.RecordBatch.from_pydict({
            "path": path[cuts], "conv_id": ids[cuts], "n": pa.array([int(b - a) for a, b in zip(cuts, ends)], pa.int64()),
            "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in zip(cuts, ends)], pa.string()),
        })


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of all ids of each path, from their sorted rows."""
    path = first = digest = None
    n = 0

    def row(done: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([first] * done, pa.int64()), "n": pa.array([n] * done, pa.int64()), "sha": pa.array([digest.hexdigest()] if done else [], pa.string())})

    for batch in batches:
        done = []
        for key, conv_id, count, ids in zip(*(batch[name].to_pylist() for name in ("path", "conv_id", "n", "ids"))):
            if digest is not None and key == path:
                digest.update(b",")
            else:
                if digest is not None:
                    done.append(row(True))
                path, first, digest, n = key, conv_id, hashlib.sha256(), 0
            digest.update(ids.encode())
            n += count
        yield from pa.Table.from_batches(done, row(False).schema).combine_chunks().to_batches()
    yield row(digest is not None)


def _distinct_paths(turns: DataFrame) -> DataFrame:
    """(turns, lengths, conv_id, n, sha): each sequence of turns that some conversation is,
    with the smallest, the number and the digest of those."""
    text = F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("key"), F.length(text).alias("length"))
    given = F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull()
    listed = (
        turns.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.when(given, turn))).alias("t"))
        .select("conv_id", F.col("t.key").alias("turns"), F.col("t.length").cast("array<long>").alias("lengths"))
    )
    conversations = materialize(listed.withColumn("path", F.xxhash64("turns")))
    # Many conversations may be alike, so their ids are joined where they lie before one task reads them.
    joined = conversations.select("path", "conv_id").sort("path", "conv_id").mapInArrow(_joined_ids, "path long, conv_id long, n long, ids string")
    sorted_ = joined.repartition("path").sortWithinPartitions("path", "conv_id")
    ends = sorted_.mapInArrow(_digests, "conv_id long, n long, sha string")
    return conversations.drop("path").join(ends, "conv_id")


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs (conversations that
    start with the node's turns), n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (code points that need not be stored again, over its subtree) and
    ends_sha256 (of the ids, ascending and joined by commas, of those that end there).
    """
    distinct = materialize(_distinct_paths(turns))
    total = distinct.agg(F.sum(F.size("turns"))).first()[0] or 0
    ranges = distinct.repartitionByRange(total // RANGE + distinct.sparkSession.sparkContext.defaultParallelism, "turns")
    paths = materialize(ranges.select("*", F.spark_partition_id().alias("range")))

    # One row per range: the last path before it and the first one after it.
    place = Window.orderBy("range")
    ends = [F.min(F.struct("turns", "lengths")).alias("first"), F.max(F.struct("turns", "lengths")).alias("last")]
    edges = paths.groupBy("range").agg(*ends).select(
        "range", F.lag("last").over(place).alias("before"), F.lead("first").over(place).alias("after")
    )
    beside = [
        edges.where(F.col(side).isNotNull()).select("range", f"{side}.*", F.lit(kind).alias("kind"))
        for side, kind in (("before", BEFORE), ("after", AFTER))
    ]
    dealt = paths.withColumn("kind", F.lit(OWN))
    for rows in beside:
        dealt = dealt.unionByName(rows, allowMissingColumns=True)
    nodes = materialize(dealt.groupBy("range").applyInArrow(_nodes, NODE))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = materialize(
        nodes.where("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    )
    whole = nodes.where("NOT shared").unionByName(shared, allowMissingColumns=True)
    above = shared.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("shared_parent"))
    return whole.join(above, ["parent", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
