"""The quality model, the archive join and the secret filter on small made-up inputs."""

import datetime as dt

from courtline.llm.quality_model import quality_scores
from courtline.llm.revisits import resolved_revisits
from courtline.llm.secret_filter import findings, judged_findings, train

from tests.llm.helpers import ODD, frame, prose

LABELS = "doc_id long, quality int, toxic int"
RECORDS = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name:string,value:string>>"


def test_quality_on_held_out_documents(spark):
    rows = [(i, prose(i) if i % 2 else " ".join(w + " ###!" for w in prose(i).split())) for i in range(150)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(150)], LABELS)
    out = quality_scores(frame(spark, rows + ODD), labels).collect()
    assert len(out) == 150 + len(ODD) and all(0 <= r.score <= 1 for r in out)
    assert all(r.predicted == r.doc_id % 2 for r in out if r.doc_id is not None and r.doc_id < 150 and r.held_out)
    assert {r.score for r in quality_scores(frame(spark, ODD), labels.where("false")).collect()} == {0.5}


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day: dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    rows = [
        (1, "http://www.a.example/x/", at(1), 200, [("ETag", "one"), ("Server", "s")]), (2, "https://A.example/x", at(3), 200, [("ETag", "two"), ("Server", "s")]),
        (3, "http://a.example/x#top", at(2), 304, [("etag", "W/one"), ("Server", "t"), ("Date", "d")]), (4, "http://a.example/x", at(3), 304, [("etag", "two")]),
        (5, "http://a.example/x", at(4), 304, [("etag", "two")]), (6, "http://a.example/x", at(5), 304, None), (7, "http://b.example/", at(5), 304, None), (8, None, None, 304, None),
    ]
    out = {r.record_id: r for r in resolved_revisits(spark.createDataFrame(rows, RECORDS)).collect()}
    assert {k: (r.verdict, r.response_id) for k, r in out.items()} == {
        3: ("etag", 1), 4: ("changed", None), 5: ("etag", 2), 6: ("unchecked", None), 7: ("missing", None), 8: ("missing", None)}
    assert sorted(tuple(h) for h in out[3].headers) == [("Date", "d"), ("Server", "s"), ("etag", "W/one")]
    assert resolved_revisits(spark.createDataFrame([], RECORDS)).collect() == []


def test_the_filter_tells_secrets_from_checksums(spark):
    # Invented strings: none is a real credential.
    secret = lambda i: f"token Zx{i * 7919:08d}QwErTyUi{i}Kp"
    rows = [(i, f"{prose(i, 5)} {secret(i) if i % 2 else f'checksum {i * 104729:032x}a'} {prose(i + 1, 5)}") for i in range(80)]
    found = findings(frame(spark, rows + ODD))
    labelled = found.where("doc_id < 40").selectExpr("*", "CAST(doc_id % 2 AS INT) AS is_secret")
    judged = judged_findings(found.where("doc_id BETWEEN 40 AND 79"), train(labelled, ["court"]), ["court"]).collect()
    assert len(judged) == 40 and all(r.is_secret == bool(r.doc_id % 2) for r in judged)


def test_without_findings_or_labels_nothing_is_filtered(spark):
    none = findings(frame(spark, []))
    assert train(none.selectExpr("*", "1 AS is_secret"), []) is None
    assert judged_findings(none, None, []).collect() == []
    found = findings(frame(spark, [(1, "token Zx00112233QwErTyUiKp")]))  # invented, not a credential
    assert [(r.secret_score, r.is_secret) for r in judged_findings(found, None, []).collect()] == [(0.5, True)]
