"""The conversation trie against one built by looking at every beginning."""

import random
from hashlib import sha256

import pytest

from courtline.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, path string, sizes int"


def plain(rows):
    """Rows of the trie from the set of all beginnings."""
    rows = [(c, tuple((r or "", t or "") for r, t in (turn or (None, None) for turn in turns or []))) for c, turns, *_ in rows]
    nodes = {turns[:d] for _, turns in rows for d in range(len(turns) + 1)}
    members = {v: [c for c, turns in rows if turns[: len(v)] == v] for v in nodes}
    kids = {v: [w for w in nodes if len(w) == len(v) + 1 and w[: len(v)] == v] for v in nodes}

    def below(v):
        return [v] + [x for w in kids[v] for x in below(w)]

    out = []
    for v in nodes:
        tree = below(v)
        ends = sorted(c for c, turns in rows if turns == v)
        out.append((
            min(members[v]), len(v), min(members[v[:-1]]) if v else None, len(members[v]), len(kids[v]), sum(not kids[w] for w in tree),
            sum((len(members[w]) - 1) * len(w[-1][1]) for w in tree if w), sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def invented(n):
    """Made-up chats: a third are equal, many share beginnings, some are empty or odd."""
    pick = random.Random(n)
    rows = [(i, [(pick.choice(["user", "bot"]), pick.choice(["hi", "serve?", "ace é", ""])) for _ in range(pick.randrange(6))], "p", 1) for i in range(n)]
    rows += [(n + i, [("user", "hi"), ("bot", "welcome"), ("user", "bye")], "p", 1) for i in range(n // 2)]
    return rows + [(9000, None, "p", 1), (9001, [], "p", 1), (9002, [(None, None)], "p", 1), (9003, [None, ("user", None)], "p", 1), (9003, [("user", "hi")], "p", 1), (9004, [("user", "long")] * 60, "p", 1)]


@pytest.mark.parametrize("n, forest, parts", [(150, 3, 8), (40, 500, 3), (60, 2, 5)])
def test_trie_equals_the_set_of_all_beginnings(spark, monkeypatch, n, forest, parts):
    rows = invented(n)
    monkeypatch.setattr(trie, "FOREST", forest)
    monkeypatch.setattr(trie, "shuffle_partitions", lambda _: parts)
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_parts_of_any_size_fold_into_the_same_trie():
    pick = random.Random(3)
    paths = sorted({b"".join(pick.choice([b"a", b"b"]) * trie.STEP for _ in range(pick.randrange(7))) for _ in range(60)})
    build = lambda: [trie.Branch(p, [1] * (len(p) // trie.STEP), {len(p) // trie.STEP: trie.Node(1, i)}) for i, p in enumerate(paths)]
    counts = lambda rows: sorted((r[3], r[2], *r[5:9]) for r in rows)
    expected = counts(trie.fold(build(), True, True)[0])
    for size in (1, 2, 5, 59):
        branches, rows, edges = build(), [], []
        for at in range(0, len(branches), size):
            done, still_open = trie.fold(branches[at : at + size], False, False)
            rows, edges = rows + done, edges + [trie._unpacked(trie._packed(b)) for b in still_open]
        assert counts(rows + trie.fold(edges, True, True)[0]) == expected


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
