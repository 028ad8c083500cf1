"""Prefix trie of conversations: which openings are shared, by whom, and what sharing them saves.

A node stands for the first turns of one or more conversations. Conversations are
written as paths of turn digests and range-partitioned, so each task holds a
sorted share in which nearly every node's conversations are neighbours. Only the
nodes on paths that run on into the next share, the skeleton, lie in several
tasks. Their paths are broadcast; tasks finish all other nodes and hand in sums
for these, which are then added up. A skeleton has no more nodes than one
conversation's turns for each border between tasks, whatever the number of
conversations, and a group of equal conversations may spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage

#: Hex digits of a turn's digest in a path.
DIGEST = 32
#: Digits and commas per piece of a long list of conversation ids.
PIECE = 1_000_000
_NODES = "node long, up long, seq long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends string"
_TRIE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns``, an array of (turn, digest, size) in order.

    A null turn number comes first, and a null role or text counts as empty.
    ``size`` is the text's length in bytes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(DIGEST))
    turn = F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def graft(paths: DataFrame, stem: Column, kept: Column) -> DataFrame:
    """Replace the first ``kept`` turns of each conversation by those of conversation ``stem``.

    A shorter stem gives all its turns, an absent one none.
    """
    stems = paths.select(F.col("conv_id").alias("stem_id"), F.col("turns").alias("stem_turns"))
    empty = F.slice("turns", 1, 0)
    opening = F.slice(F.coalesce("stem_turns", empty), F.lit(1), kept)
    return paths.withColumn("stem_id", stem).join(stems, "stem_id", "left").select(
        "conv_id", F.concat(opening, F.slice("turns", kept + 1, F.lit(2**30))).alias("turns"))


@dataclass
class _Node:
    """Sums for one node, over the part of its conversations that a task has seen."""

    depth: int
    digest: str
    size: int
    #: The node's number in the skeleton, or -1.
    shared: int
    #: Whether the node lies on the path that continues from the share before, and on that into the next.
    on_left: bool
    on_right: bool
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[str] = field(default_factory=list)
    ends_size: int = 0
    sha: object = None


class _Share:
    """The nodes of one task's sorted conversations, each put out when its last conversation has passed."""

    def __init__(self, left: list, right: list) -> None:
        #: (digest, number) of the skeleton's nodes at either end of the share, from the root on.
        self.left, self.right = left, right
        self.rows: list[tuple] = []
        self.open: list[_Node] = []
        self.seq = 0
        self._enter("", 0)

    def _enter(self, digest: str, size: int) -> None:
        depth = len(self.open)
        on_left = depth < len(self.left) and self.left[depth][0] == digest and (not depth or self.open[-1].on_left)
        on_right = depth < len(self.right) and self.right[depth][0] == digest and (not depth or self.open[-1].on_right)
        shared = self.left[depth][1] if on_left else self.right[depth][1] if on_right else -1
        self.open.append(_Node(depth, digest, size, shared, on_left, on_right))

    def add(self, conv_id: int, path: str, sizes: list[int]) -> None:
        """Take the next conversation; ``path`` never sorts before the one added last."""
        depth = 1
        while depth < len(self.open) and self.open[depth].digest == path[(depth - 1) * DIGEST : depth * DIGEST]:
            depth += 1
        self.leave(depth)
        for i in range(depth - 1, len(sizes)):
            self._enter(path[i * DIGEST : (i + 1) * DIGEST], sizes[i])
        node = self.open[-1]
        node.n_convs += 1
        node.conv_id = min(node.conv_id, conv_id)
        text = str(conv_id)
        node.ends.append(text)
        node.ends_size += len(text) + 1
        if node.ends_size > PIECE:
            self._flush(node)

    def _flush(self, node: _Node) -> None:
        """Hash the ids gathered so far, or put them out if other tasks hold more of the node's."""
        ids = ",".join(node.ends)
        if node.shared >= 0:
            self._put(node.shared, -1, node.depth, ends=ids)
        elif node.sha is None:
            node.sha = hashlib.sha256(ids.encode())
        else:
            node.sha.update(b"," + ids.encode())
        node.ends, node.ends_size = [], 0

    def _put(self, node: int, up: int, depth: int, sums: tuple = (None,) * 6, ends: str | None = None) -> None:
        self.rows.append((node, up, self.seq, depth, *sums, ends))
        self.seq += 1

    def leave(self, depth: int) -> None:
        """Finish the open nodes from ``depth`` on, the deepest first."""
        while len(self.open) > depth:
            node = self.open.pop()
            if node.ends or node.sha is None and node.shared < 0:
                self._flush(node)
            if node.shared >= 0:
                self._put(node.shared, -1, node.depth, (node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved, node.size))
                continue
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.size
            up = -1
            if self.open:
                parent = self.open[-1]
                parent.conv_id = min(parent.conv_id, node.conv_id)
                parent.n_convs += node.n_convs
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
                up = parent.shared
            self._put(-1, up, node.depth, (node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved, node.size), node.sha.hexdigest())


class Skeleton:
    """The nodes that lie in several tasks' shares, numbered so that parents come before their children."""

    def __init__(self, shares: list[tuple[int, str, str]]) -> None:
        """``shares`` has the number, first path and last path of every share with rows, in order."""
        self.parents: list[int] = []
        self.at_start: dict[int, list] = {}
        self.at_end: dict[int, list] = {}
        border: list[tuple[str, int]] = []
        for (share, _, last), (following, first, _) in zip(shares, shares[1:]):
            path = [("", 0)]
            for i in range(0, min(len(last), len(first)), DIGEST):
                if last[i : i + DIGEST] != first[i : i + DIGEST]:
                    break
                path.append((last[i : i + DIGEST], -1))
            same = True
            for depth, (digest, _) in enumerate(path):
                same = same and depth < len(border) and border[depth][0] == digest
                if not same:
                    self.parents.append(path[depth - 1][1] if depth else -1)
                path[depth] = (digest, border[depth][1] if same else len(self.parents) - 1)
            border = path
            self.at_end[share] = self.at_start[following] = border

    def combine(self, sums: dict[int, tuple]) -> list[tuple]:
        """Rows of the trie for the skeleton's nodes.

        ``sums`` has, by node: depth, smallest conversation, conversations,
        children, leaves and savings outside the skeleton, and the last text's size.
        """
        total = {node: list(values) for node, values in sums.items()}
        for node in range(len(self.parents) - 1, -1, -1):
            here = total[node]
            here[4] = here[4] or 1
            here[5] += (here[2] - 1) * here[6]
            if (up := self.parents[node]) >= 0:
                parent = total[up]
                parent[1] = min(parent[1], here[1])
                parent[2] += here[2]
                parent[3] += 1
                parent[4] += here[4]
                parent[5] += here[5]
        return [
            (node, here[1], here[0], total[up][1] if (up := self.parents[node]) >= 0 else None, *here[2:6])
            for node, here in total.items()]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    names, types = zip(*(column.split() for column in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``paths`` has one row per conversation: ``conv_id``, never null, and
    ``turns`` as in :func:`conversation_paths`; one without turns ends at the
    root. Returns ``conv_id`` (the smallest with this opening), ``depth`` (its
    turns), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children below it, or itself), ``saved_tokens``
    (bytes of text that one copy per node instead of one per conversation saves, at
    and below it) and ``ends_sha256`` (digest of the ascending, comma-joined ids of
    the conversations that end here). No conversation gives no node.
    """
    spark = paths.sparkSession
    path = F.array_join(F.transform("turns", lambda t: t["digest"]), "")
    placed = cut_lineage(
        paths.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes"))
        .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .withColumn("share", F.spark_partition_id()))
    borders = placed.groupBy("share").agg(F.min("path"), F.max("path")).orderBy("share").collect()
    skeleton = Skeleton([tuple(row) for row in borders])
    shared = spark.sparkContext.broadcast((skeleton.at_start, skeleton.at_end))

    def nodes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = None
        for part in parts:
            for conv_id, path, sizes, number in zip(*(column.to_pylist() for column in part.columns), strict=True):
                if share is None:
                    at_start, at_end = shared.value
                    share = _Share(at_start.get(number, []), at_end.get(number, []))
                share.add(conv_id, path, sizes)
                if len(share.rows) > 10_000:
                    yield _batch(share.rows, _NODES)
                    share.rows = []
        if share:
            share.leave(0)
            yield _batch(share.rows, _NODES)

    found = cut_lineage(placed.mapInArrow(nodes, _NODES))
    sums = found.where("node >= 0 and conv_id is not null").groupBy("node").agg(
        F.max("depth"), F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"), F.max("size"))
    joint = skeleton.combine({node: values for node, *values in map(tuple, sums.collect())})
    smallest = spark.sparkContext.broadcast({row[0]: row[1] for row in joint})

    def with_parents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in reverse, so a node's parent is the last one seen a level higher."""
        above: dict[int, int] = {}
        for part in parts:
            up, depth, conv_id = (part.column(i).to_pylist() for i in range(3))
            parents = []
            for u, d, c in zip(up, depth, conv_id, strict=True):
                above[d] = c
                parents.append(smallest.value[u] if u >= 0 else above[d - 1] if d else None)
            yield pa.RecordBatch.from_arrays(
                [part.column(2), part.column(1), pa.array(parents, pa.int64()), *part.columns[3:]],
                [column.split()[0] for column in _TRIE.split(", ")])

    whole = found.where("node < 0").sortWithinPartitions(F.desc("seq")).select(
        "up", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends").mapInArrow(with_parents, _TRIE)

    def joined_ends(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for part in parts:
            for number, ids in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                if number == node:
                    sha.update(b"," + ids.encode())
                    continue
                if sha:
                    yield _batch([(node, sha.hexdigest())], "node long, ends_sha256 string")
                node, sha = number, hashlib.sha256(ids.encode())
        if sha:
            yield _batch([(node, sha.hexdigest())], "node long, ends_sha256 string")

    pieces = found.where("node >= 0 and ends is not null").withColumn("share", F.spark_partition_id())
    ends = pieces.repartition("node").sortWithinPartitions("node", "share", "seq").select("node", "ends").mapInArrow(
        joined_ends, "node long, ends_sha256 string")
    rows = spark.createDataFrame(
        joint, "node long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    joint_nodes = rows.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("node")
    return whole.unionByName(joint_nodes)
