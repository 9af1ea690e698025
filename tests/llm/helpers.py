"""Rows that every operator must take: made up for these tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, stats string, leaf string, row string, kept string"
WORDS = "court serve volley ace match point game set final title season grass clay hard rally lob".split()


def prose(seed, n=60):
    """``n`` made-up words, the same for a seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ed", "ing"]) for _ in range(n))


def frame(spark, texts):
    """Documents from (id, text), with columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 3}", len(t or ""), "a", "b", "c", "d") for i, t in texts], SCHEMA)


#: Null and empty texts, white space only, a repeated row, a null id, one very long word, marks beyond ASCII.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, prose(3)), (903, prose(3)), (None, prose(4)), (904, "x" * 50_000), (905, "é😀 \x0b ﬁn İ\x00")]
