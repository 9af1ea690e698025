"""Changes between versions of a table, and misspelled names, on invented rows."""

import random
import unicodedata

from courtline.operators.changes import table_changes
from courtline.plans import rebuild_reports
from courtline.plans.rebuild_reports import similar_names


def test_applying_the_changes_to_the_old_version_gives_the_new(spark):
    schema = "k string, a int, b string"
    old = [("same", 1, "x"), ("gone", None, "y"), ("turned", 1, None), ("nulled", 5, "z"), ("nulls", None, None)]
    new = [("same", 1, "x"), ("turned", 2, "n"), ("nulled", None, "z"), ("nulls", None, None), ("fresh", None, "w")]
    changes = table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k"], ["a", "b"]).collect()
    assert len(changes) == 7
    rows = {k: {"a": None if a is None else str(a), "b": b} for k, a, b in old}
    for c in changes:
        assert rows.setdefault(c.k, {}).get(c.column_name) == c.old_value
        rows[c.k][c.column_name] = c.new_value
    for k in {c.k for c in changes if c.change == "removed"}:
        del rows[k]
    assert rows == {k: {"a": None if a is None else str(a), "b": b} for k, a, b in new}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_similar_names_equal_a_look_at_all_pairs(spark):
    # Made-up names: changed by up to three letters, in mixed case, composed and decomposed, some one letter long.
    pick = random.Random(6)
    names = ["Zoé Lund", "Ann Bay", "Bo", "X", "", "Ivo Marsh-Hill", "Teo  Brandt"]
    for _ in range(150):
        letters = list(pick.choice(names))
        for _ in range(pick.randrange(1, 4)):
            at = pick.randrange(len(letters) + 1)
            letters[at : at + pick.randrange(2)] = pick.choice(["", "e", "é", "B", " "])
        names.append("".join(letters))
    players = [(name if i % 3 else unicodedata.normalize("NFD", name.upper()), pick.choice(["DEN", "NOR"])) for i, name in enumerate(names)]
    got = sorted(map(tuple, similar_names(spark.createDataFrame([*players, (None, "DEN"), ("Bo", None)], "name string, ioc string")).collect()))
    folded = {(ioc, " ".join(unicodedata.normalize("NFC", name).split()).lower()) for name, ioc in players}
    expected = [(c, a, b, distance(a, b)) for c, a in folded for d, b in folded if c == d and a < b and distance(a, b) <= 2]
    assert got == sorted(expected) and len(got) > 50


def test_forms_of_one_name_alone_are_not_kept(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(rebuild_reports, "staged", lambda df, label: kept.append(df) or df)
    players = [("Ann Bay", "DEN"), ("Ann Day", "DEN"), ("Ann Bay", "NOR"), ("Christopher Marsh", "DEN")]  # made-up names
    assert [tuple(r) for r in similar_names(spark.createDataFrame(players, "name string, ioc string")).collect()] == [("DEN", "ann bay", "ann day", 1)]
    assert {(r.ioc, r.name) for r in kept[0].collect()} == {("DEN", "ann bay"), ("DEN", "ann day")}
