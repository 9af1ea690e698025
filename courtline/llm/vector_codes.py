"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds over all vectors.  Trees of balls, built once
over each block of vectors, save most of the comparisons: a ball that lies nearer to one
entry than to any other adds its cached sum and count to that entry as a whole.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import staged
from courtline.sources.tables import read_table

#: Vectors in one block, and points in the smallest balls.
BLOCK, LEAF = 8192, 48


def whole_numbers(vectors: np.ndarray, scale: int = 1024) -> np.ndarray:
    """``floor(scale * x)`` of each component.

    Values are held to a range in which squared distances fit 64 bits
    (for 64 components: 131,072 before scaling), far outside any embedding.
    """
    limit = float(1 << (60 - max(1, vectors.shape[1]).bit_length() + 1) // 2)
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -limit, limit).astype(np.int64)


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number points and entries.

    Floating-point products are exact while every sum stays below 2^53.
    """
    top = max((int(np.abs(a).max()) for a in (points, entries) if a.size), default=0)
    kind = np.float64 if 4 * top * top * max(1, points.shape[1]) < 1 << 53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return (p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)


class BallTree:
    """A metric tree over the points of one block, grown from the middle.

    About sqrt(n) anchors are chosen, each the point farthest from its own anchor, and
    take the points nearest to them.  Anchors are merged upwards, the closest pair first,
    and each anchor's points are split downwards in the same way.  Balls are slices of
    the reordered points, with their sum, size, centre and radius at hand.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.points = points
        self.balls: list[tuple[int, int, int, int]] = []  # start, end, first child, second child
        self._grow(0, len(points))
        self.balls = np.array(self.balls, dtype=np.int64).reshape(-1, 4)
        start, end = self.balls[:, 0], self.balls[:, 1]
        running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), self.points.cumsum(0)])
        self.sums, self.sizes = running[end] - running[start], end - start
        self.centres = self.sums / self.sizes[:, None]
        self.radii = np.array([np.sqrt(((self.points[a:b] - c) ** 2).sum(1).max()) for a, b, c in zip(start, end, self.centres)])

    def _anchored(self, points: np.ndarray) -> np.ndarray:
        """The anchor that each point belongs to."""
        owner, anchors = np.zeros(len(points), np.int64), [points[0]]
        away = ((points - anchors[0]) ** 2).sum(1)
        while len(anchors) ** 2 < len(points) and away.max() > 0:
            anchor = points[away.argmax()]
            gaps = ((np.array(anchors) - anchor) ** 2).sum(1)
            near = np.flatnonzero(4 * away > gaps[owner])  # nearer points can't change hands
            new = ((points[near] - anchor) ** 2).sum(1)
            moved = new < away[near]
            owner[near[moved]], away[near[moved]] = len(anchors), new[moved]
            anchors.append(anchor)
        return owner

    def _grow(self, start: int, end: int) -> int:
        """Build the balls of a slice, reordering its points, and return the top one."""
        points = self.points[start:end].astype(np.float64)
        owner = self._anchored(points) if end - start > LEAF else np.zeros(end - start, np.int64)
        groups = int(owner.max(initial=0)) + 1
        if groups == 1:
            self.balls.append((start, end, -1, -1))
            return len(self.balls) - 1
        centres = np.array([points[owner == k].mean(0) for k in range(groups)])
        radii = np.array([np.sqrt(((points[owner == k] - centres[k]) ** 2).sum(1).max()) for k in range(groups)])
        sizes = np.bincount(owner)
        merged = {k: k for k in range(groups)}
        across = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii[:, None] + radii
        np.fill_diagonal(across, np.inf)
        for _ in range(groups - 1):
            a, b = divmod(int(across.argmin()), groups)
            merged[a] = (merged[a], merged.pop(b))
            gap, share = np.sqrt(((centres[a] - centres[b]) ** 2).sum()), sizes[b] / (sizes[a] + sizes[b])
            radii[a] = max(radii[a] + share * gap, radii[b] + (1 - share) * gap)
            centres[a] += share * (centres[b] - centres[a])
            sizes[a] += sizes[b]
            across[b, :] = across[:, b] = np.inf
            left = np.array([k for k in merged if k != a], dtype=np.int64)
            across[a, left] = across[left, a] = np.sqrt(((centres[left] - centres[a]) ** 2).sum(1)) + radii[left] + radii[a]
        # Lay the groups out in the order of the merged pairs, so that each ball is one slice.
        leaves, steps, todo = [], [], [next(iter(merged.values()))]
        while todo:
            tree = todo.pop()
            steps.append(tree)
            if isinstance(tree, tuple):
                todo += [tree[1], tree[0]]
            else:
                leaves.append(tree)
        place = np.argsort(np.argsort(leaves)[owner], kind="stable")
        self.points[start:end], self.order[start:end] = self.points[start:end][place], self.order[start:end][place]
        at, built = end, []
        for tree in reversed(steps):
            if isinstance(tree, tuple):
                first, second = built.pop(), built.pop()
                self.balls.append((self.balls[first][0], self.balls[second][1], first, second))
                built.append(len(self.balls) - 1)
            else:
                at -= np.count_nonzero(owner == tree)
                built.append(self._grow(at, at + np.count_nonzero(owner == tree)))
        return built[0]

    def stored(self) -> dict[str, np.ndarray]:
        return {"points": self.points.astype(np.int32), "order": self.order.astype(np.int32), "balls": self.balls.astype(np.int32), "radii": self.radii}


def settle(points: np.ndarray, balls: np.ndarray, radii: np.ndarray, entries: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Give every point to its nearest entry, whole balls where one entry owns them.

    Each ball inherits the entries that its parent could not rule out.  An entry goes when
    some other one is nearer throughout the ball.  Returns (ball, entry) for the owned
    balls and (place, entry) for the remaining points, each as two rows of numbers.
    """
    running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points.cumsum(0, dtype=np.int64)])
    size = np.einsum("ij,ij->i", entries.astype(float), entries.astype(float))
    between = np.sqrt(np.maximum(_distances(entries, entries), 0).astype(float))
    first_of_equals = ~np.tril(between == 0, -1).any(1)
    now, lists = np.array([len(balls) - 1]), first_of_equals[None, :]
    whole, single = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
    while len(now):
        start, end, one, two = balls[now].T
        centres = (running[end] - running[start]) / (end - start)[:, None]
        reach = (centres * centres).sum(1)[:, None]
        away = np.where(lists, reach - 2 * centres @ entries.T + size, np.inf)
        best = away.argmin(1)
        least = away[np.arange(len(now)), best][:, None]
        rounding = 1e-9 * (1 + reach + size)
        lists = lists & (away - least <= 2 * radii[now][:, None] * between[best] + rounding)
        owned = lists.sum(1) == 1
        whole.append(np.array([now[owned], best[owned]]))
        last = ~owned & (one < 0)
        for a, b, live in zip(start[last], end[last], lists[last]):
            live = np.flatnonzero(live)
            single.append(np.array([np.arange(a, b), live[_distances(points[a:b], entries[live]).argmin(1)]]))
        down = ~owned & (one >= 0)
        now, lists = np.concatenate([one[down], two[down]]), np.concatenate([lists[down], lists[down]])
    return np.concatenate(whole, axis=1), np.concatenate(single, axis=1)


def _blocks(parts: int):
    """Turn rows of (id, label, vector) into blocks: ids, labels and a tree for each part."""

    def block(ids: pa.Array, labels: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        held = io.BytesIO()
        cuts = np.array_split(whole_numbers(vectors), parts, axis=1)
        np.savez(held, **{f"{name}{k}": value for k, cut in enumerate(cuts) for name, value in BallTree(np.ascontiguousarray(cut)).stored().items()})
        rows = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in (ids, labels)]
        return pa.RecordBatch.from_arrays([*rows, pa.array([held.getvalue()])], ["ids", "labels", "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                waiting.append(batch.slice(at, BLOCK))
                rows += waiting[-1].num_rows
                if rows >= BLOCK:
                    yield joined(waiting)
                    waiting, rows = [], 0
        if rows:
            yield joined(waiting)

    def joined(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, labels, vectors = (pa.concat_arrays([b.column(k) for b in waiting]) for k in range(3))
        return block(ids, labels, np.asarray(vectors.flatten()).reshape(len(ids), -1))

    return run


def _trees(block: bytes, codebooks: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: the order of its points, the points, and what :func:`settle` says of them."""
    held = np.load(io.BytesIO(block))
    for k, entries in enumerate(codebooks):
        points, balls = held[f"points{k}"].astype(np.int64), held[f"balls{k}"]
        yield held[f"order{k}"], points, balls, settle(points, balls, held[f"radii{k}"], entries)


def _totals(codebooks: list[np.ndarray]):
    """Sum and count of the parts that each entry gets, one row per entry and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), codebooks[0].shape[1]), np.int64) for c in codebooks]
        counts = [np.zeros(len(c), np.int64) for c in codebooks]
        for batch in batches:
            for block in batch.column(0):
                for k, (_, points, balls, (whole, single)) in enumerate(_trees(block.as_py(), codebooks)):
                    running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points.cumsum(0)])
                    start, end = balls[whole[0], 0], balls[whole[0], 1]
                    width = points.shape[1]
                    np.add.at(sums[k][:, :width], whole[1], running[end] - running[start])
                    np.add.at(sums[k][:, :width], single[1], points[single[0]])
                    np.add.at(counts[k], whole[1], end - start)
                    counts[k] += np.bincount(single[1], minlength=len(counts[k]))
        for k, (total, count) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), k)), pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "sums"],
            )

    return run


def _codes(codebooks: list[np.ndarray]):
    """Code and error of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, block in zip(*batch.columns):
                codes, errors = np.zeros((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                for k, (order, points, balls, (whole, single)) in enumerate(_trees(block.as_py(), codebooks)):
                    entry = np.zeros(len(points), np.int64)
                    entry[single[0]] = single[1]
                    for (start, end), owner in zip(balls[whole[0], :2], whole[1]):
                        entry[start:end] = owner
                    codes[order, k] = entry
                    errors[order] += ((points - codebooks[k][entry]) ** 2).sum(1)
                text = codes.tobytes().hex()
                width = 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([text[i : i + width] for i in range(0, len(text), width)], pa.string()), pa.array(errors)],
                    ["id", "label", "code", "error"],
                )

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` is there, has components, and all of them are finite numbers."""
    inf = float("inf")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf))
    return vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for rows of (``id``, ``vector``, ``label``), and the codebooks they refer to.

    Returns (id, label, code, error) for every usable row: two hexadecimal digits for each
    part, and the squared distance to the entries it stands for, in whole-number components.
    Codebooks start as the parts of the ``entries`` (256 at most) least ids; ties go to the lower entry
    and entries that nothing is near to stay.  Null vectors, and ones with null or non-finite
    components, have no code.  All vectors must be as long as that of the least id; others
    have no code either.  Repeated ids are coded row by row.  Without rows there are no codebooks.
    """
    rows = usable(vectors.select("id", "label", F.col("vector").cast("array<double>")))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), []
    length = len(first[0].vector)
    start = whole_numbers(np.array([r.vector for r in first if len(r.vector) == length]))
    codebooks = [np.ascontiguousarray(c) for c in np.array_split(start, parts, axis=1)]
    kind = rows.schema["label"].dataType.simpleString()
    id_kind = rows.schema["id"].dataType.simpleString()
    blocks = staged(rows.where(F.size("vector") == length).mapInArrow(_blocks(parts), f"ids array<{id_kind}>, labels array<{kind}>, trees binary"), "balls")
    for _ in range(rounds):
        totals = blocks.select("trees").mapInArrow(_totals(codebooks), "part bigint, entry bigint, n bigint, sums array<bigint>")
        sums = [F.sum(F.col("sums")[i]) for i in range(codebooks[0].shape[1])]
        for part, entry, n, *total in totals.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
            width = codebooks[part].shape[1]
            codebooks[part][entry] = np.array(total[:width], dtype=np.int64) // n
    return blocks.mapInArrow(_codes(codebooks), f"id {id_kind}, label {kind}, code string, error bigint"), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every stored embedding, the error of all that share its label, and a digest of the codebooks."""
    table = read_table(spark, folder, "embeddings")
    coded, codebooks = compress(table.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")))
    coded = staged(coded, "codes")
    digest = sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()
    labels = staged(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
