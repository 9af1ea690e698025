"""Resolve not-modified revisits of a web archive to the full response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.common import shuffle_partitions, staged

#: Headers that a 304 answer may bring up to date in a stored response.
PERMITTED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Scheme, ``www.``, default port, fragment, tracking parameters and a final slash
    go; the host is lower case, path and other parameters stay as they are.
    """
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"(?<=[?&])(?:utm_[a-z]+|ref)=[^&]*&?", "")
    return F.concat(host, F.regexp_replace(rest, r"/?[?&]*$", ""))


def _header(headers: str, name: str) -> Column:
    """The first value of a header, null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored headers, with permitted ones replaced by those of the 304 answer."""
    sent = F.filter(fresh, lambda h: F.lower(h["name"]).isin(*PERMITTED))
    stays = F.filter(stored, lambda h: ~F.exists(sent, lambda s: F.lower(s["name"]) == F.lower(h["name"])))
    return F.concat(stays, sent)


def resolved_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit, with the latest earlier full response of the same page.

    ``records`` has record_id, url, captured_at, status, and headers as an array of
    (name, value).  Status 200 is a full response, 304 a revisit; others are ignored.
    ``verdict`` says what was compared: ``etag`` or ``last-modified`` if that validator
    agrees, ``changed`` if it doesn't, ``unchecked`` if no validator is on both sides,
    ``missing`` without an earlier response.  Only the first two get ``response_id`` and
    ``headers``.  A response of the same instant is not earlier.  Null headers
    count as none; rows without url or time can't be placed and give ``missing``.

    Records are dealt out by ranges of (page, time), so one page with a third of all
    captures spreads over many tasks; what a range needs from the ranges
    before it is one row per page and range.
    """
    none = F.array().cast("array<struct<name:string,value:string>>")
    rows = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", (F.col("status") == 200).alias("full"),
        F.coalesce("headers", none).alias("headers"),
    )
    # A revisit sorts before a response of the same instant.
    order = ["page", "captured_at", "full", "record_id"]
    dealt = rows.repartitionByRange(shuffle_partitions(records.sparkSession), *order)
    dealt = staged(dealt.withColumn("part", F.spark_partition_id()), "captures")
    response = F.when(F.col("full") & F.col("page").isNotNull() & F.col("captured_at").isNotNull(), F.struct("record_id", "headers"))
    inside = Window.partitionBy("part", "page").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    found = dealt.withColumn("near", F.last(response, ignorenulls=True).over(inside)).where(~F.col("full"))
    ends = dealt.groupBy("part", "page").agg(F.max_by(response, F.when(response.isNotNull(), F.struct(*order[1:]))).alias("final"))
    before = F.last("final", ignorenulls=True).over(Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    carried = ends.withColumn("carried", before).where(F.col("carried").isNotNull()).select("part", "page", "carried")
    rows = found.join(carried, ["part", "page"], "left").withColumn("stored", F.coalesce("near", "carried"))
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    rows = rows.withColumn("stored_headers", F.col("stored.headers"))
    tags = [weak(_header(h, "etag")) for h in ("headers", "stored_headers")]
    dates = [_header(h, "last-modified") for h in ("headers", "stored_headers")]
    timed = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    verdict = (
        F.when(F.col("stored").isNull() | ~timed, "missing")
        .when(tags[0] == tags[1], "etag").when(tags[0] != tags[1], "changed")
        .when(dates[0] == dates[1], "last-modified").when(dates[0] != dates[1], "changed")
        .otherwise("unchecked")
    )
    good = F.col("verdict").isin("etag", "last-modified")
    return rows.withColumn("verdict", verdict).select(
        "record_id", "page", "captured_at", "verdict", F.when(good, F.col("stored.record_id")).alias("response_id"),
        F.when(good, merged_headers(F.col("stored_headers"), F.col("headers"))).alias("headers"),
    )
