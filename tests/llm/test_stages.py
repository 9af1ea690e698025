"""Every pipeline stage on odd rows, on an empty table, and on what it is there to catch."""

import random
from hashlib import md5

import numpy as np
import pytest

from courtline.llm import line_dedup
from courtline.llm.components import _stars
from courtline.llm.decontamination import keep_uncontaminated
from courtline.llm.line_dedup import allowed_edits, drop_repeated_lines, edit_distance, line_classes, probes, repeated_lines
from courtline.llm.mixing import leaf_budgets, mix_documents, mixed
from courtline.llm.quality_rules import keep_good_documents
from courtline.llm.simhash import close_pairs, fingerprint, keep_one_of_each, near_duplicates

from tests.helpers import physical_plan
from tests.llm.helpers import ODD, frame, prose

QUESTION = "Which invented player won the first final on the blue indoor court in the winter season? It was the left handed qualifier from the northern islands."
STAGES = [keep_good_documents, drop_repeated_lines, keep_one_of_each, keep_uncontaminated]


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    path = f"{scratch_dir}/stage-tables"
    spark.createDataFrame([(1, QUESTION), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(120)] + [(None, 1, 0), (1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("stage", STAGES, ids=lambda s: s.__name__)
def test_odd_rows_and_empty_tables(spark, folder, stage):
    docs = frame(spark, ODD)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} >= {903}
    assert stage(spark, frame(spark, []), folder).collect() == []


def test_rules_drop_poor_texts_and_keep_clean_ones(spark, folder):
    # Every fourth document is made-up junk: marks between words.
    rows = [(i, prose(i) if i % 4 else " ".join(w + " ###" for w in prose(i).split())) for i in range(120)]
    kept = {r.doc_id for r in keep_good_documents(spark, frame(spark, rows), folder).collect()}
    assert kept == {i for i in range(120) if i % 4}


def test_repeated_lines_go_from_later_documents(spark, folder):
    line = "All rights to this invented notice are reserved by nobody."
    rows = [(1, f"{line}\n{prose(1)}"), (2, f"{prose(2)}\n{line}"), (3, f"{prose(3)}\n{line.replace('notice', 'notise')}"), (4, line)]
    out = {r.doc_id: r.text for r in drop_repeated_lines(spark, frame(spark, rows), folder).collect()}
    assert out == {1: rows[0][1], 2: prose(2), 3: prose(3)}


def test_near_lines_are_found_among_thousands_that_share_a_passage(spark):
    # More different lines than one block holds, all with the same made-up beginning.
    head = "This invented notice opens every page of the club's yearly report: "
    rows = [(i, head + md5(str(i).encode()).hexdigest()) for i in range(2500)]
    near = [(5000 + i, rows[i][1][:-4] + "-" + rows[i][1][-3:]) for i in range(0, 2500, 50)]
    found = repeated_lines(frame(spark, rows + near)).collect()
    assert sorted((r.doc_id, r.exact) for r in found) == [(i, False) for i, _ in near]


def test_every_link_between_different_lines_is_counted(spark):
    # Made-up lines: the second and third are near the first but not each other, the fifth copies the first.
    line = "The invented committee met on a quiet Tuesday in the old hall."
    texts = [line, line.replace("quiet", "q___t"), line.replace("hall", "h___"), prose(7), line, prose(7)]
    found = {r.doc_id: r for r in line_classes(frame(spark, list(enumerate(texts)))).collect()}
    assert {i: (r.links, r.class_links, r.exact) for i, r in found.items()} == {0: (2, 2, False), 1: (1, 2, False), 2: (1, 2, False), 3: (0, 0, False), 4: (2, 2, True), 5: (0, 0, True)}
    assert len({found[i].class_id for i in (0, 1, 2, 4)}) == 1 and found[3].class_id == found[5].class_id != found[0].class_id


def test_near_copies_give_rows_by_line_and_not_by_pair(spark):
    # Made-up copies of one line, each with a character of its own: every two are near.
    line = "The invented committee met on a quiet Tuesday in the old hall of the town."
    texts = [line[:i] + "#" + line[i + 1 :] for i in range(60)]
    near = line_dedup._linked(line_dedup._lines(frame(spark, list(enumerate(texts)))))[1].collect()
    assert sum(r.links for r in near) == 60 * 59 and len(near) < 60 * 10


def test_a_line_has_few_keys():
    assert [len(line_dedup.lookups(n)) for n in (25, 50, 100, 250, 900)] == [2, 5, 13, 41, 61]


def test_short_notices_go_and_headings_stay(spark, folder):
    rows = [(i, f"Summary\n{prose(i)}\nAll rights reserved.") for i in (1, 2)]
    assert sorted((r.doc_id, r.line_no) for r in repeated_lines(frame(spark, rows)).collect()) == [(2, 0), (2, 2)]
    out = {r.doc_id: r.text for r in drop_repeated_lines(spark, frame(spark, rows), folder).collect()}
    assert out == {1: rows[0][1], 2: f"Summary\n{prose(2)}"}


def test_a_replaced_word_does_not_hide_a_long_line(spark):
    line = "The invented committee met on a quiet Tuesday in the old hall to name the winners of the blue indoor court and their coaches."
    found = repeated_lines(frame(spark, [(1, line), (2, line.replace("quiet", "gloomy")), (3, line.replace("winners", "umpires"))])).collect()
    assert sorted(r.doc_id for r in found) == [2, 3]


def test_edit_distance_and_segments_on_random_pairs():
    pick = random.Random(5)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    for _ in range(3000):
        a, b = ("".join(pick.choice("abc") for _ in range(pick.randint(3, 12))) for _ in range(2))
        b = a[: pick.randint(0, len(a))] + b[-2:] if pick.random() < 0.5 else b
        for most in (1, 2):
            real = distance(a, b)
            assert edit_distance(a, b, most) == min(real, most + 1)
            if real <= most < min(len(a), len(b)):
                keys = [{(k, s[at : at + size]) for k, at, size in probes(len(s), most)} for s in (a, b)]
                assert keys[0] & keys[1]


def test_near_duplicates_match_all_pairs(spark):
    rows = [(i, prose(i % 25, 300) + (f" extra{i}" if i > 25 else "")) for i in range(60)] + [r for r in ODD if r[0]]
    prints = [(i, fingerprint((t or "").encode())) for i, t in rows]
    group = {p: p for _, p in prints}
    for _ in group:  # spread the smaller name along links until nothing can change
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 3)
    least = {g: min(i for i, p in prints if group[p] == g) for g in group.values()}
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(frame(spark, rows)).collect())
    assert got == sorted((i, f"{p:016x}", least[group[p]]) for i, p in prints)


def test_one_document_per_group_stays(spark, folder):
    rows = [(1, prose(1)), (2, prose(1)), (3, prose(3)), (4, prose(1)), (3, prose(1))]
    out = sorted((r.doc_id, r.text) for r in keep_one_of_each(spark, frame(spark, rows), folder).collect())
    assert out == sorted([(1, prose(1)), (3, prose(3)), (3, prose(1))])


def test_documents_with_a_test_item_go(spark, folder):
    half = " ".join(QUESTION.split()[:12])
    rows = [(1, f"{prose(1, 400)} {QUESTION} {prose(2, 400)}"), (2, prose(2)), (3, f"{prose(4)} {half}"), (4, QUESTION.upper())]
    assert sorted(r.doc_id for r in keep_uncontaminated(spark, frame(spark, rows), folder).collect()) == [2, 3]


def test_mix_keeps_to_weights_and_hands_shortages_on(spark, folder):
    rows = [(i, prose(i, 50)) for i in range(300)]
    out = mixed(frame(spark, rows), weights={"domain": {"core": 3.0, "wide": 1.0}}, share=0.4, epochs=1).collect()
    core = sum(r.domain == "core" for r in out)
    assert abs(core - 90) <= 2 and abs(len(out) - core - 30) <= 1
    short = mixed(frame(spark, rows), weights={"domain": {"core": 0.0, "wide": 1.0}}, share=1.0, epochs=2).collect()
    assert len(short) == 200 and {r.source for r in short} == {"src1"}
    assert mix_documents(spark, frame(spark, ODD), folder).columns[-2:] == ["epoch", "domain"]
    assert mix_documents(spark, frame(spark, []), folder).collect() == []


def test_links_equal_a_look_at_all_pairs(spark, monkeypatch):
    # Made-up lines of many lengths, most of them changed copies of others by a few characters.
    pick = random.Random(11)
    texts = [prose(i, pick.choice([1, 2, 4, 9, 20, 45, 90])) for i in range(60)]
    for _ in range(240):
        letters = list(pick.choice(texts))
        for _ in range(pick.randrange(1, 11)):
            at = pick.randrange(len(letters))
            letters[at : at + pick.randrange(2)] = pick.choice(["", "x", "é", "😀"])
        texts.append("".join(letters).strip() or "x")
    texts = sorted(set(texts))
    monkeypatch.setattr(line_dedup, "PART_KEYS", 3000)
    got = {r.doc_id: (r.links, r.class_id) for r in line_classes(frame(spark, list(enumerate(texts)))).collect()}
    near = {i: [j for j, b in enumerate(texts) if i != j and edit_distance(a, b, most := allowed_edits(min(len(a), len(b)))) <= most] for i, a in enumerate(texts)}
    assert {i: n for i, (n, _) in got.items()} == {i: len(n) for i, n in near.items() if n} and len(got) > 150
    assert all(got[i][1] == got[j][1] for i, others in near.items() for j in others)
    later = {r.doc_id for r in repeated_lines(frame(spark, list(enumerate(texts)))).collect()}
    assert later == {i for i, others in near.items() if others and min(others) < i}


def test_single_keys_equal_those_of_many(spark):
    text = "An invented line with é, 😀 and more."
    places = np.array([[0, 5, 0], [3, 9, 1], [20, 10, 2], [0, len(text), 3]]).T
    many = line_dedup.segment_hashes(line_dedup.code_points(text), *places).tolist()
    assert [line_dedup.key_of(text[at : at + size], k, 7) for at, size, k in places.T.tolist()] == [h % 7 << 30 | h >> 34 for h in many]


@pytest.mark.parametrize("weights", [{"lang": {"de": 0.0}}, {"source": {"a": 0.0}}, {"domain": {"core": 0.0}, "lang": {"de": 3.0}}])
def test_a_weight_of_zero_loses_no_budget(spark, weights):
    # Tokens of an invented corpus; there is always room for the whole budget.
    leaves = [("core", "de", "a", 100), ("core", "en", "b", 20), ("wide", "en", "a", 200), ("wide", "en", "b", 90), ("wide", "de", "b", 10)]
    given = leaf_budgets(spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long"), 100, 1, weights).collect()
    room = {leaf[:3]: leaf[3] for leaf in leaves}
    assert sum(r.budget for r in given) == pytest.approx(100)
    assert all(r.budget <= room[r.domain, r.lang, r.source] + 1e-9 for r in given)
    assert all(weights.get(level, {}).get(r[level], 1) > 0 for r in given for level in ("domain", "lang", "source"))


def test_fingerprint_index_is_not_broadcast(spark, tmp_path):
    # 70 index rows for each of these look small by the size of the file they come from.
    spark.createDataFrame([(7,), (15,), (255,)], "print long").write.parquet(f"{tmp_path}/prints")
    pairs = close_pairs(spark.read.parquet(f"{tmp_path}/prints"))
    assert "Broadcast" not in physical_plan(pairs)
    assert [tuple(r) for r in pairs.collect()] == [(7, 15)]


def test_near_duplicates_broadcast_no_table_of_fingerprints(spark):
    grouped = near_duplicates(frame(spark, [(i, prose(i % 5)) for i in range(20)]))
    assert "BroadcastHashJoin" not in physical_plan(grouped)
    links = spark.createDataFrame([(2, 1), (3, 2), (4, 3)], "a long, b long")
    assert all("BroadcastHashJoin" not in physical_plan(_stars(links, larger)) for larger in (True, False))
