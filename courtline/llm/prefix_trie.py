"""The trie of shared beginnings of conversations, built from sorted neighbours.

Distinct conversations are sorted by their turns.  Two neighbours share the turns up to
their common depth.  Taking these common depths from deep to shallow, a union-find
structure merges the neighbours; each merge is a node where conversations part.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import md5, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import shuffle_partitions, staged

#: Bytes that stand for one turn in a path, conversations folded at once, and forests merged by one task.
STEP, CHUNK, FOREST = 16, 20_000, 500

NODE = "key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
NAMES = [column.split()[0] for column in NODE.split(", ")]
NO_ENDS = sha256(b"").hexdigest()


class Node:
    """What is known so far of one distinct beginning."""

    __slots__ = ("n", "first", "kids", "leaves", "saved", "ends", "rows")

    def __init__(self, n=0, first=None, kids=0, leaves=0, saved=0, ends=None):
        self.n, self.first, self.kids, self.leaves, self.saved, self.ends = n, first, kids, leaves, saved, ends
        self.rows: list[list] = []  # finished children that wait for this node's first member

    def add(self, n, first, kids, leaves, saved, ends=None):
        self.n, self.kids, self.leaves, self.saved = self.n + n, self.kids + kids, self.leaves + leaves, self.saved + saved
        self.first = first if self.first is None else self.first if first is None else min(self.first, first)
        self.ends = self.ends or ends

    def counts(self) -> tuple:
        return self.n, self.first, self.kids, self.leaves, self.saved, self.ends


class Branch:
    """A path of turns with the nodes along it; ``top`` is the depth up to which they are merged."""

    def __init__(self, path: bytes, sizes: list[int], nodes: dict[int, Node]):
        self.path, self.sizes, self.nodes, self.top = path, sizes, nodes, len(sizes)
        self.outer = False  # whether it may go on in a neighbouring part of the sorted paths

    def key(self, depth: int) -> bytes:
        return md5(self.path[: STEP * depth]).digest()


def shared_depth(a: bytes, b: bytes) -> int:
    depth, most = 0, min(len(a), len(b))
    while depth < most and a[depth : depth + STEP] == b[depth : depth + STEP]:
        depth += STEP
    return depth // STEP


def fold(branches: list[Branch], whole: bool, keyed: bool) -> tuple[list[list], list[Branch]]:
    """Merge sorted branches; return the finished nodes and the branches still open.

    The nodes along the first and the last path may go on in neighbouring parts, so they
    stay open, unless the branches are the ``whole`` trie.  ``keyed`` nodes carry a key by
    which children finished earlier find them.
    """
    done: list[list] = []
    leader = list(range(len(branches)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    def finish(branch: Branch, depth: int) -> None:
        node = branch.nodes.pop(depth, None) or Node()
        saved = node.saved + (node.n - 1) * (branch.sizes[depth - 1] if depth else 0)
        row = [branch.key(depth) if keyed else None, None, node.first, depth, None, node.n, node.kids, node.leaves or 1, saved, node.ends or NO_ENDS]
        for child in node.rows:
            child[4] = node.first
        done.append(row)
        if depth:
            above = branch.nodes.setdefault(depth - 1, Node())
            above.add(node.n, node.first, 1, node.leaves or 1, saved)
            above.rows.append(row)

    def lift(branch: Branch, depth: int) -> None:
        if not branch.outer:
            for at in range(branch.top, depth, -1):
                finish(branch, at)
        branch.top = depth

    branches[0].outer = branches[-1].outer = not whole
    depths = [shared_depth(a.path, b.path) for a, b in zip(branches, branches[1:])]
    for i in sorted(range(len(depths)), key=depths.__getitem__, reverse=True):
        left, right = find(i), find(i + 1)
        a, b = branches[left], branches[right]
        lift(a, depths[i])
        lift(b, depths[i])
        kept, joined = (b, a) if b.outer and not a.outer else (a, b)
        for depth in [d for d in joined.nodes if d <= depths[i]]:
            node = joined.nodes.pop(depth)
            here = kept.nodes.setdefault(depth, Node())
            here.add(*node.counts())
            here.rows += node.rows
        leader[left] = leader[right] = right if kept is b else left
    if whole:
        root = branches[find(0)]
        lift(root, 0)
        finish(root, 0)
        return done, []
    still_open = branches[:1] if len(branches) == 1 else [branches[0], branches[-1]]
    for branch in still_open:
        branch.top = len(branch.sizes)
        for depth, node in branch.nodes.items():
            for child in node.rows:
                child[1] = branch.key(depth)
            node.rows = []
    return done, still_open


def _packed(branch: Branch) -> bytes:
    return pickle.dumps((branch.path, branch.sizes, {d: n.counts() for d, n in branch.nodes.items()}))


def _unpacked(data: bytes) -> Branch:
    path, sizes, nodes = pickle.loads(data)
    return Branch(path, sizes, {d: Node(*counts) for d, counts in nodes.items()})


def _forest(whole: bool):
    """Fold one sorted part, a chunk at a time: its finished nodes, then its open branches."""

    def branches(batches: Iterable[pa.RecordBatch]) -> Iterator[Branch]:
        for batch in batches:
            if "branch" in batch.schema.names:
                yield from map(_unpacked, batch.column("branch").to_pylist())
            else:
                for path, sizes, n, first, ends in zip(*(c.to_pylist() for c in batch.columns)):
                    yield Branch(path, sizes, {len(sizes): Node(n, first, ends=ends)})

    def nodes(rows: list[list], part: int) -> Iterator[pa.RecordBatch]:
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), pa.binary()), pa.array([part] * len(rows), pa.int32()), pa.array([0] * len(rows), pa.int32())], [*NAMES, "branch", "part", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, edges, keyed = TaskContext.get().partitionId(), [], [], False
        for batch in batches:
            keyed = "branch" in batch.schema.names
            for branch in branches([batch]):
                chunk.append(branch)
                if len(chunk) == CHUNK:
                    rows, still_open = fold(chunk, False, keyed)
                    edges += still_open
                    chunk = []
                    yield from nodes(rows, part)
        edges_only = bool(edges)
        edges += chunk
        if not edges:
            return
        rows, edges = fold(edges, whole, keyed or edges_only)
        yield from nodes(rows, part)
        if edges:
            empty = [pa.nulls(len(edges), k) for k in [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]]
            order = [pa.array([part] * len(edges), pa.int32()), pa.array(range(len(edges)), pa.int32())]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(map(_packed, edges), pa.binary()), *order], [*NAMES, "branch", "part", "place"])

    return run


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct path from rows sorted by path and id, however many share it."""
    now, sizes, n, first, ends = None, None, 0, None, sha256()
    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        kinds = [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["path", "sizes", "n", "first", "ends"])

    for rows in batches:
        for path, lengths, conv in zip(*(rows.column(c).to_pylist() for c in ("path", "sizes", "conv_id"))):
            if path != now:
                if now is not None:
                    found.append((now, sizes, n, first, ends.hexdigest()))
                now, sizes, n, first, ends = path, lengths, 0, None, sha256()
            ends.update(("," * (n > 0) + ("" if conv is None else str(conv))).encode())
            n, first = n + 1, conv if first is None else first
        if found:
            yield batch()
            found = []
    if now is not None:
        found.append((now, sizes, n, first, ends.hexdigest()))
        yield batch()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations (``conv_id``, ``turns`` of role and text).

    A node's members are the conversations that start with its turns; the root, at depth 0,
    has them all.  Columns: ``conv_id`` (least member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children from here down),
    ``saved_tokens`` (characters that storing each beginning once saves from here down) and
    ``ends_sha256`` (digest of the ids that end here).

    Null turns, roles and texts count as empty, null lists as no turns.  Each row counts as a
    conversation, also where ids repeat; a null id is written as empty text.  Without
    conversations there are no nodes.  A task holds a conversation's turns as digests.
    Equal conversations are read as a sorted stream, so their number doesn't matter.
    """
    text = lambda c: F.coalesce(c, F.lit(""))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    digest = lambda t: F.md5(F.concat(F.length(text(t["role"])).cast("string"), F.lit(":"), text(t["role"]), text(t["text"])).cast("binary"))
    paths = conversations.select(
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.length(text(t["text"]))).alias("sizes"),
        F.col("conv_id").cast("bigint").alias("conv_id"),
    )
    alike = paths.withColumn("hash", F.xxhash64("path")).repartition("hash").sortWithinPartitions("path", "conv_id").select("path", "sizes", "conv_id")
    distinct = staged(alike.mapInArrow(_distinct, "path binary, sizes array<int>, n bigint, first bigint, ends string"), "distinct-paths")

    schema = NODE + ", branch binary, part int, place int"
    parts = shuffle_partitions(conversations.sparkSession)
    level = distinct.repartitionByRange(parts, "path").sortWithinPartitions("path")
    levels = [staged(level.mapInArrow(_forest(False), schema), "forest")]
    while parts > 0:
        parts = -(-parts // FOREST) if parts > 1 else 0
        edges = levels[-1].where("branch IS NOT NULL").select("branch", "part", "place")
        level = edges.repartitionByRange(max(1, parts), "part").sortWithinPartitions("part", "place")
        levels.append(staged(level.mapInArrow(_forest(parts <= 1), schema), "forest"))
        if parts <= 1:
            break
    nodes = reduce(DataFrame.union, levels).where("branch IS NULL").select(*NAMES)
    above = nodes.where("key IS NOT NULL").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    found = nodes.where("parent_key IS NOT NULL").join(above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return nodes.where("parent_key IS NULL").select(*NAMES[2:]).union(found.select(*NAMES[2:]))
