"""Small raw-row frames built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtline.schemas import RAW_COLUMNS

BASE_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw rows with every raw field (absent ones null); each dict needs tour and source_file.

    ``line_no`` defaults to the position of the row within its file and
    ``landed_at`` to a fixed time.
    """
    counters: dict[str, int] = {}
    records = []
    for r in rows:
        counters[r["source_file"]] = counters.get(r["source_file"], 0) + 1
        line_no = r.get("line_no", counters[r["source_file"]])
        landed = r.get("landed_at", BASE_TIME)
        records.append((r["tour"], r["source_file"], line_no, landed, *[r.get(c) for c in RAW_COLUMNS]))
    schema = "tour string, source_file string, line_no long, landed_at timestamp, " + ", ".join(
        f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(records, schema)


GOLDEN_HEADER = ("tour,tourney_id,tourney_name,surface,draw_size,tourney_level,tourney_date,winner_name,"
                 "winner_hand,winner_ht,winner_ioc,loser_name,loser_hand,loser_ht,loser_ioc,score")
# Eight made-up result lines covering copies, a rematch, an impossible date, a player without a
# country, a rejected tournament, a missing tourney_id and a tourney_id reused by a second tour.
GOLDEN_LINES = """wta,T1,Alpha,Hard,32,G,20240115,Ana,R,170,FRA,Bo,L,165,USA,6-1 6-2
wta,T1,Alpha,Hard,32,G,20240115,Ana,R,170,FRA,Bo,L,165,USA,6-1 6-2
wta,T1,Alpha,Hard,32,G,20240115,Bo,L,166,USA,Ana,R,170,FRA,7-5 6-4
wta,T1,Alpha,Hard,32,G,20240115,Ana,R,170,FRA,Bo,L,165,USA,6-0 6-0
wta,T2,Beta,Clay,,A,20240230,Cy,R,,ESP,Di,R,180,,6-3 6-3
wta,T3,,Grass,16,A,20240601,Cy,R,,ESP,Bo,L,165,USA,W/O
wta,,Gamma,Hard,16,A,20240701,Cy,R,,ESP,Bo,L,165,USA,6-4 6-4
atp,T1,Alpha Men,Clay,64,M,20240116,Ana,L,190,ITA,Ed,R,185,GER,6-2 6-2"""


def golden_rows(spark: SparkSession) -> DataFrame:
    names = GOLDEN_HEADER.split(",")
    rows = []
    for line in GOLDEN_LINES.splitlines():
        values = dict(zip(names, line.split(",")))
        values["source_file"] = f"{values['tour']}/golden.csv"
        rows.append(values)
    return raw_frame(spark, rows)
