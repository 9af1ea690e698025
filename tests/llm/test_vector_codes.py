"""Vector codes against plain rounds over every vector and entry."""

import random
from hashlib import sha256

import numpy as np
import pytest

from courtline.llm import vector_codes
from courtline.llm.vector_codes import embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id string"


def plain(rows, entries=256):
    """Every part compared with every entry, in Python's whole numbers."""
    kept = sorted((i, [int(np.floor(1024 * float(x))) for x in v]) for i, v, *_ in rows if v and all(x is not None and np.isfinite(x) for x in v))
    parts = [[v[len(v) // 4 * k : len(v) // 4 * (k + 1)] for _, v in kept] for k in range(4)]
    codes, errors, books = [[] for _ in kept], [0] * len(kept), []
    for part in parts:
        book = [list(p) for p in part[:entries]]
        near = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(book))
        for _ in range(4):
            owners = [near(p)[1] for p in part]
            book = [[sum(c) // len(c) for c in zip(*own)] if (own := [p for p, o in zip(part, owners) if o == k]) else e for k, e in enumerate(book)]
        for i, p in enumerate(part):
            error, owner = near(p)
            codes[i].append(f"{owner:02x}")
            errors[i] += error
        books += [x for e in book for x in e]
    return {i: ("".join(c), e) for (i, _), c, e in zip(kept, codes, errors)}, sha256(",".join(map(str, books)).encode()).hexdigest()


def invented(n, seed=5):
    """Made-up vectors around a few centres, with many equal and odd ones."""
    pick = random.Random(seed)
    centres = [[pick.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + pick.gauss(0, 0.02) for x in pick.choice(centres)], i % 3, "c", "i") for i in range(n)]
    rows += [(n + i, centres[0], None, "c", "i") for i in range(n // 3)]
    bad = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    return rows + [(10_000 + i, v, 1, "c", "i") for i, v in enumerate(bad)]


@pytest.mark.parametrize("n", [3, 700])
def test_codes_equal_plain_rounds(spark, scratch_dir, monkeypatch, n):
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *more) for i, v, *more in invented(n)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/vectors-{n}/embeddings.parquet")
    got = embedding_codes(spark, f"{scratch_dir}/vectors-{n}").collect()
    codes, digest = plain(rows)
    assert {r.vec_id: (r.code, r.error) for r in got} == codes and len(got) == len(codes)
    assert {r.codebooks_sha256 for r in got} == {digest}
    label = {r[0]: r[2] for r in rows}
    totals = {}
    for i, (_, error) in codes.items():
        totals[label[i]] = totals.get(label[i], 0) + error
    assert all(r.label_error == totals[label[r.vec_id]] for r in got)


def test_balls_hold_their_points_and_own_entries():
    pick = np.random.default_rng(2)
    points = (pick.normal(size=(3000, 4)) * 40 + pick.integers(0, 9, (3000, 1)) * 4000).astype(np.int64)
    tree = vector_codes.BallTree(points.copy())
    assert (tree.points == points[tree.order]).all()
    assert all(np.sqrt(((tree.points[a:b] - c) ** 2).sum(1)).max() <= r + 1e-6 for (a, b, *_), c, r in zip(tree.balls, tree.centres, tree.radii))
    far_apart = np.arange(9)[:, None] * 4000 + np.zeros(4, np.int64)
    whole, single = vector_codes.settle(tree.points, tree.balls, tree.radii, far_apart)
    assert whole.shape[1] < 100 and single.shape[1] == 0


def test_no_vectors_and_far_ones(spark, scratch_dir):
    spark.createDataFrame([(1, None, 1, "c", "i")], SCHEMA).write.parquet(f"{scratch_dir}/no-vectors/embeddings.parquet")
    assert embedding_codes(spark, f"{scratch_dir}/no-vectors").collect() == []
    spark.createDataFrame([(1, [3e30] * 64, 1, "c", "i"), (2, [-3e30] * 64, 1, "c", "i"), (3, [1.0] * 5, 1, "c", "i")], SCHEMA).write.parquet(f"{scratch_dir}/far/embeddings.parquet")
    assert [r.vec_id for r in embedding_codes(spark, f"{scratch_dir}/far").orderBy("vec_id").collect()] == [1, 2]
