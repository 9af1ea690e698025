from pyspark.sql import functions as F

from courtline.functions import fold_name, int_or_null, is_int_text, normalize_nulls, parse_compact_date
from courtline.schemas import NULL_TOKENS


def test_every_token_becomes_null_and_near_misses_stay(spark):
    values = [*NULL_TOKENS, "na", " NA", "NA ", "Nan", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_nulls("v")).collect()]
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == ["na", " NA", "NA ", "Nan", "x", None]




def test_integer_text(spark):
    cases = {"183": 183, " 183": 183, "+183": 183, "-5": -5, "183 ": 183, "183.0": None, "1,83": None,
             "6ft": None, "2147483648": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", int_or_null("v")).collect()}
    assert got == cases
    flags = {r[0]: r[1] for r in df.select("v", is_int_text("v")).collect()}
    assert flags["183.0"] is False and flags[" 183"] is True and flags[None] is None


def test_compact_dates(spark):
    import datetime as dt
    cases = {"20190105": dt.date(2019, 1, 5), "20240229": dt.date(2024, 2, 29), "20230229": None,
             "20190230": None, "2019011": None, "01/05/2019": None, "2019-01-05": None, " 20190105": None,
             "201901050": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", parse_compact_date("v")).collect()}
    assert got == cases


def test_folded_names_ignore_case_spacing_and_unicode_form(spark):
    composed, decomposed = "Renée  Müller ", "RENÉE Müller"
    df = spark.createDataFrame([(composed,), (decomposed,), (None,)], "v string")
    got = [r[0] for r in df.select(fold_name(F.col("v"))).collect()]
    assert got[0] == got[1] == "renée müller"
    assert got[2] is None
