"""Fixed patterns against Python's regular expressions; learned ones on invented account numbers."""

import hashlib
import re

from courtline.llm.personal_data import KINDS, personal_data

from tests.llm.helpers import ODD, frame

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _spans(text):
    found = []
    for rank, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255, "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                found.append((m.start(), rank, m.end()))
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_fixed_patterns_match_python(spark):
    # Invented addresses and test card numbers, with near misses between them.
    rows = [(1, "a@b.com_x@c.de é😀 x@y@z.com 1.2.3.4.5.6.7.8 256.1.1.1 001.002.3.4"), (3, "3@3.3.3.3.3 ..@a.b +1+1+123456789"),
            (2, "4111 1111 1111 1111 +1 (017) 555-7713 ++44-20-7946-0958) 4111-1111-1111-1112."), (4, "a" * 20_000 + " " + "1 " * 9_000)] + ODD
    got = sorted((str(r.doc_id), r.base_sha256) for r in personal_data(frame(spark, rows)).collect())
    assert got == sorted((str(i), hashlib.sha256(_spans(t).encode()).hexdigest()) for i, t in rows)


def test_patterns_learned_from_seeds_find_other_identifiers(spark):
    # Invented: twelve known addresses after "write to", then one that no fixed pattern accepts.
    rows = [(i, f"please write to user{i}@mail.example today") for i in range(12)] + [(50, "please write to user77@intranet today"), (51, "room 4821 was free")]
    spans = {r.doc_id: r.spans for r in personal_data(frame(spark, rows)).collect()}
    assert spans[50] == "email:16:31" and spans[51] == "" and spans[3] == "email:16:34"


def test_no_rows(spark):
    assert personal_data(frame(spark, [])).collect() == []
