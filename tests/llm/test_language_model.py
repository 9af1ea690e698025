"""The pair model against the same formulas over plain Python counts."""

import math
import random
import zlib
from collections import Counter

from courtline.llm import language_model
from courtline.llm.language_model import text_scores

from tests.llm.helpers import ODD, frame

END = b"\n"


def _tokens(text):
    return [*(text or "").encode().lower().split(), END]


def _discounts(values):
    n = [max(1, sum(v == k for v in values)) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *[min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]]


def _expected(rows):
    training = [_tokens(t) for i, t in rows if zlib.crc32(str("" if i is None else i).encode()) % 10]
    count = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip([END, *t[:-1]], t))
    follows = Counter(w for _, w in pairs)
    total, size = sum(count.values()), len(count)
    upper, lower = _discounts(pairs.values()), _discounts(follows.values())
    unseen = sum(lower[min(f, 3)] for f in follows.values()) / len(pairs) / (size + 1)
    left = Counter()
    for (v, _), n in pairs.items():
        left[v] += upper[min(n, 3)]
    out = []
    for i, text in rows:
        words, base, score = _tokens(text), 0.0, 0.0
        for v, w in zip([END, *words[:-1]], words):
            base += math.log10((count[w] + 0.1) / (total + 0.1 * (size + 1)))
            chance = (follows[w] - lower[min(follows[w], 3)]) / len(pairs) + unseen
            n = pairs[v, w]
            score += math.log10((n - upper[min(n, 3)] + left[v] * chance) / count[v] if v in count else chance)
        out.append((i, len(words), sum(w in count for w in words), total, round(base, 6), round(score, 6)))
    return sorted(out, key=str)


def test_scores_match_plain_counts(spark):
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choice(["a", "B", "b", "c", "dd", "e", str(i)]) for _ in range(pick.randrange(40)))) for i in range(80)] + ODD
    got = text_scores(frame(spark, rows)).collect()
    assert sorted([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in got], key=str) == _expected(rows)


def test_no_rows_and_no_training_text(spark):
    assert text_scores(frame(spark, [])).collect() == []
    assert [r.score for r in text_scores(frame(spark, [(None, "a b")])).collect()] == [0.0]


def test_equal_words_and_only_those_have_equal_hashes(monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK", 64)  # so that texts and single words span blocks
    pick = random.Random(2)
    texts = ["", " ", "A a\tB\x0bb\x0c\r\nc", "ab ba aab aba baa", "É é \x00 \x1f    ", "x" * 500 + " " + "x" * 501]
    texts += ["".join(pick.choice("abAB \n") for _ in range(pick.randrange(300))) for _ in range(50)]
    expected = [w for t in texts for w in _tokens(t)]
    hashes = language_model.word_hashes([t.encode() for t in texts]).tolist()
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))
