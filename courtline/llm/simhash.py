"""Near duplicates by SimHash: fingerprints, a byte-position index and components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents, staged, text_of
from courtline.llm.components import components

SEED = 42
BYTES = 8


def fingerprint(text: bytes, width: int = 3) -> int:
    """64-bit SimHash over the XXH64 of all ``width``-word shingles; zero without words."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(width)])) if len(words) >= width else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):  # a long text is counted piece by piece
        block = hashes[part : part + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, print) for every row; ``print`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("bigint"), text_of().cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, print bigint")


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs of different fingerprints at most ``max_bits`` bits apart, from distinct ``print`` values.

    Two such fingerprints differ in at most ``max_bits`` of their eight bytes, so
    at least ``8 - max_bits`` bytes agree in place.  The index holds each
    fingerprint under every choice of one byte fewer than that, values and
    positions together: a posting list is then a few rows long, where one byte alone
    would hold a 256th of all rows.  The join tallies the bytes that agree,
    keeps pairs that reach the guaranteed count, verifies the bits, and reports a
    pair only from the first list that both share.  The index is many times larger than
    its input, by whose size Spark would judge it, so it is asked not to broadcast it.
    """
    shared = BYTES - max_bits
    chosen = list(combinations(range(BYTES), max(1, shared - 1)))
    masks = [sum(0xFF << (8 * p) for p in places) for places in chosen]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    lists = F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("places", "value")
    index = prints.select("print", lists)
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.print").bitwiseXOR(F.col("b.print"))
    same = [(differ.bitwiseAND(F.lit(0xFF << (8 * p) if p < 7 else -(1 << 56))) == 0) for p in range(BYTES)]
    tally = sum((s.cast("int") for s in same[1:]), same[0].cast("int"))
    first = F.lit(len(chosen))
    for k in reversed(range(len(chosen))):
        first = F.when(differ.bitwiseAND(F.lit(signed[k])) == 0, k).otherwise(first)
    return a.join(
        b.hint("merge"),
        (F.col("a.places") == F.col("b.places")) & (F.col("a.value") == F.col("b.value")) & (F.col("a.print") < F.col("b.print"))
        & (tally >= shared) & (F.bit_count(differ) <= max_bits) & (first == F.col("a.places")),
    ).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; a
    component is named by the least id that links reach.  Texts without words, null
    ones included, share the fingerprint zero and link like any other.  Equal
    fingerprints are joined into one before pairs are sought, so thousands of copies
    cost one index entry.  A null id is kept and named by its component's least id.
    Tables with a row for each fingerprint are merged, not broadcast: their files are
    small, but in the driver's memory they take many times that size.
    """
    rows = staged(fingerprints(docs, width), "fingerprints")
    classes = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    joined = components(close_pairs(classes.select("print"), max_bits))
    known = classes.join(joined.hint("merge"), classes["print"] == joined["node"], "left").select(classes["print"], "least", F.coalesce("component", "print").alias("component"))
    names = known.groupBy("component").agg(F.min("least").alias("component_id"))
    named = known.join(names.hint("merge"), "component").select("print", "component_id")
    return rows.join(named.hint("merge"), "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document of the corpus."""
    return near_duplicates(documents(spark, folder))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near duplicates, columns unchanged.

    Rows that repeat both id and text are reduced to one; rows without an id stay.
    Where different texts share an id, all of them stay if one stands for its group,
    so no group is lost.
    """
    stands = near_duplicates(docs).groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stands"))
    rows = docs.join(stands.where("NOT stands").select("doc_id"), "doc_id", "left_anti")
    rows = rows.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("hash"))
    return rows.dropDuplicates(["doc_id", "hash"]).select("row.*")
