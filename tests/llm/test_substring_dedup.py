"""Removed passages against a look at every window of every text."""

import random
import re

import pytest

from courtline.llm import substring_dedup
from courtline.llm.substring_dedup import without_repeats

from tests.llm.helpers import ODD, frame, prose


def plain(rows):
    """(id, number of words, kept words) by looking every window up among the earlier ones."""
    seen, out = set(), []
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((doc, len(words), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def invented(n):
    """Made-up texts: shared passages in differing surroundings, near and exact copies, repetition within a text."""
    pick = random.Random(n)
    passages = [prose(1000 + k, pick.choice([19, 20, 21, 25, 33, 60, 200])) for k in range(12)]
    rows = []
    for i in range(n):
        parts = [prose(i, pick.randrange(60)), pick.choice(passages), prose(-i, pick.randrange(3)), pick.choice(passages)]
        rows.append((i, pick.choice([" ", "\n", " \t"]).join(parts)))
    rows += [(n + i, rows[7][1]) for i in range(n // 3)] + [(3 * n + i, passages[5].replace("a", "e", i)) for i in range(30)]
    return rows + [(5 * n, "rally " * 500), (5 * n + 1, "serve ace " * 100), (5 * n + 2, "é ü " * 30), (5 * n + 3, "x" * 5000), (5 * n + 4, ""), (5 * n + 5, None)]


@pytest.mark.parametrize("settings", [{}, {"common": True}])
def test_removed_words_equal_a_look_at_every_window(spark, monkeypatch, settings):
    rows = invented(240)
    if settings:
        monkeypatch.setattr(substring_dedup, "COMMON", 17)
    monkeypatch.setattr(substring_dedup, "PART", 5000)
    docs = frame(spark, random.Random(1).sample(rows, len(rows))).repartition(4)
    got = sorted((r.doc_id, r.n_words, r.kept, r.n_removed) for r in without_repeats(docs).collect())
    assert [g[:3] for g in got] == plain(rows)
    assert all(n - removed == len(kept.split(" ")) * bool(kept) for _, n, kept, removed in got)


def test_odd_rows_and_empty_tables(spark):
    assert without_repeats(frame(spark, [])).collect() == []
    got = without_repeats(frame(spark, ODD)).collect()
    assert len(got) == len(ODD) and all(r.n_removed == 0 for r in got)
    assert {r.doc_id for r in got} == {i for i, _ in ODD}
