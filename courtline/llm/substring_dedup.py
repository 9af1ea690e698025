"""Passages that repeat anywhere in the corpus, removed from all places but the first.

A window is a number of consecutive words.  Equal windows hold the same rarest-looking
short run of words, their anchor, so they can meet in the part of the work that its hash
names.  Neighbouring windows mostly share an anchor and travel together, as a few bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents, mix, staged, text_of

#: Words in a window and in an anchor; anchors in a window.
WINDOW, ANCHOR = 20, 8
CHOICES = WINDOW - ANCHOR + 1
#: Bytes of text looked at together, words hashed at once, and windows in one part of the work.
SLICE, BLOCK, PART = 1 << 22, 1 << 18, 1 << 21
#: Anchors seen this often, and in at least one of 2^20 places, have their windows dealt singly.
COMMON, COMMON_SHARE = 1000, 1 << 20

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTES_KEPT = 6  # of a window's digest, beside its anchor's 64 bits


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words at the given places of a byte array, by running polynomial sums."""
    out = np.empty(len(starts), dtype=np.uint64)
    for at in range(0, len(starts), BLOCK):
        s, e = starts[at : at + BLOCK], ends[at : at + BLOCK]
        piece = data[s[0] : e[-1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * _powers(BASE, len(piece)), out=sums[1:])
        out[at : at + BLOCK] = (sums[e - s[0]] - sums[s - s[0]]) * _powers(INVERSE, len(sums))[s - s[0]]
    return mix(out)


def _joined(a: np.ndarray, width: int, b: np.ndarray, more: int) -> np.ndarray:
    """Hashes of ``width + more`` neighbours from those of ``width`` and of ``more``."""
    n = max(0, len(b) - width)
    return a[:n] * np.uint64(pow(BASE, more, 1 << 64)) + b[width:]


class Windows:
    """All windows of some texts: which text, first word, anchor and digest of each."""

    def __init__(self, texts: pa.BinaryArray):
        count = len(texts) + 1
        offsets = np.frombuffer(texts.buffers()[1], np.int32, count, 4 * texts.offset).astype(np.int64)
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = IN_WORD[data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[offsets < len(data)]] = False
        after[offsets[offsets > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        self.words = words = word_hashes(data, starts, np.flatnonzero(inside & ~after) + 1)
        bounds = np.searchsorted(starts, offsets)

        two = _joined(words, 1, words, 1)
        four = _joined(two, 2, two, 2)
        eight = _joined(four, 4, four, 4)
        digests = _joined(_joined(eight, 8, eight, 8), 16, four, 4)
        least = mix(eight)
        for step in (1, 2, 4, CHOICES - 8):  # the least of 2, 4, 8 and then all choices
            least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        counts = np.maximum(0, np.diff(bounds) - WINDOW + 1)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.start = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.place = self.start + bounds[:-1][self.text]
        self.anchor, self.digest = least[self.place], mix(digests[self.place])

    def second_digest(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), dtype=np.uint64)
        for k in range(WINDOW):
            out = mix(out + self.words[self.place[at] + k])
        return out


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Windows]]:
    """Ids and windows of a few megabytes of text at a time, in the order of the ids."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE, side="right")))
            ids = batch.column(0).slice(at, end - at).to_numpy()
            order = np.argsort(ids, kind="stable")
            yield ids[order], Windows(batch.column(1).slice(at, end - at).take(pa.array(order)))
            at = end


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _later(order: np.ndarray, same: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have an equal one earlier; ``same`` tells equal neighbours in ``order``."""
    later = np.zeros(len(order), bool)
    if len(order):
        runs = np.flatnonzero(np.concatenate([[True], ~same]))
        sizes = np.diff(np.append(runs, len(order)))
        first = np.repeat(np.minimum.reduceat(ids[order], runs), sizes)
        in_first = ids[order] == first
        start = np.minimum.reduceat(np.where(in_first, starts[order], np.iinfo(np.int64).max), runs)
        later[order] = ~in_first | (starts[order] > np.repeat(start, sizes))
    return later


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of windows (without an anchor) and anchors that occur often in a slice."""
    total = 0
    for _, windows in _slices(batches):
        total += len(windows.text)
        anchors, counts = np.unique(windows.anchor[_changes(windows.text, windows.anchor)] if len(windows.text) else windows.anchor, return_counts=True)
        often = counts >= 16
        yield pa.RecordBatch.from_arrays([pa.array(anchors[often].view(np.int64)), pa.array(counts[often])], ["anchor", "n"])
    yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total])], ["anchor", "n"])


PACKED = "part bigint, anchors binary, ids binary, starts binary, sizes binary, digests binary"


def _dealt(common: np.ndarray, parts: int):
    """Deal the windows to ``parts`` parts, as runs that share an anchor.

    A window that repeats within its slice is settled here: its run has a negative size
    and carries no digests.  So a passage in a third of all documents sends one window per slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, w in _slices(batches):
            if not len(w.text):
                continue
            order = np.argsort(w.digest, kind="stable")
            same = (w.digest[order][1:] == w.digest[order][:-1]) & (w.anchor[order][1:] == w.anchor[order][:-1])
            later = _later(order, same, ids[w.text], w.start)
            anchor, single = np.where(later, np.uint64(0), w.anchor), np.flatnonzero(~later & np.isin(w.anchor, common))
            anchor[single] = w.second_digest(single)
            runs = _changes(w.text, anchor, later)
            sizes = np.diff(np.append(runs, len(anchor)))
            first = anchor[runs]
            part = np.where(later[runs], ids[w.text[runs]].view(np.uint64), mix(first)) % np.uint64(parts)
            by_part = np.argsort(part, kind="stable")
            sent = sizes * ~later[runs]
            # The digests in the order of the parts, those of one run side by side.
            ends = np.cumsum(sent[by_part])
            at = np.repeat(runs[by_part] - (ends - sent[by_part]), sent[by_part]) + np.arange(ends[-1])
            digests = w.digest[at].view(np.uint8).reshape(-1, 8)[:, :BYTES_KEPT]
            cuts = np.append(_changes(part[by_part]), len(part))
            runs, first = runs[by_part], first[by_part]
            columns = first, ids[w.text[runs]], w.start[runs].astype(np.int32), np.where(later[runs], -sizes[by_part], sizes[by_part]).astype(np.int32)
            rows = [[int(part[by_part[a]]), *(c[a:b].tobytes() for c in columns), digests[ends[a] - sent[by_part[a]] : ends[b - 1]].tobytes()] for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k == 0 else pa.binary()) for k, c in enumerate(zip(*rows))], [c.split()[0] for c in PACKED.split(", ")])

    return run


def _settled(rows: pa.Table) -> pa.Table:
    """Runs of windows of one part that occur earlier: document, first word, number of windows."""
    kinds = {"anchors": np.uint64, "ids": np.int64, "starts": np.int32, "sizes": np.int32, "digests": np.uint8}
    anchors, ids, starts, sizes, held = (np.frombuffer(b"".join(rows.column(c).to_pylist()), kind) for c, kind in kinds.items())
    known = sizes < 0
    out = [(ids[known], starts[known].astype(np.int64), -sizes[known].astype(np.int64))]
    anchors, ids, starts, sizes = (c[~known] for c in (anchors, ids, starts, sizes))
    of = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[of]
    digests = np.zeros((len(of), 8), np.uint8)
    digests[:, :BYTES_KEPT] = held.reshape(-1, BYTES_KEPT)
    digest, anchor = digests.view(np.uint64).ravel(), anchors[of]
    order = np.lexsort((digest, anchor))
    same = (digest[order][1:] == digest[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
    later = _later(order, same, ids[of], start)
    runs = _changes(of, later) if len(of) else np.zeros(0, np.int64)
    lengths = np.diff(np.append(runs, len(of)))
    runs, lengths = runs[later[runs]], lengths[later[runs]]
    out.append((ids[of[runs]], start[runs], lengths))
    return pa.table([np.concatenate(c) for c in zip(*out)], names=["id", "start", "n"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(id, start, n): from word ``start``, ``n`` windows in a row occur earlier too.

    Earlier means in a document with a smaller id or before it in the same one; ``docs`` has
    columns ``id`` and ``text``, without nulls.
    """
    rows = docs.select("id", F.col("text").cast("binary").alias("text"))
    counts = staged(rows.mapInArrow(_frequent, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n")), "anchors")
    total = counts.where("anchor IS NULL").agg(F.sum("n")).first()[0] or 0
    often = counts.where("anchor IS NOT NULL").where(F.col("n") >= max(COMMON, total // COMMON_SHARE)).select("anchor").collect()
    common = np.array([r.anchor for r in often], dtype=np.int64).view(np.uint64)
    dealt = rows.mapInArrow(_dealt(common, 1 + total // PART), PACKED)
    return dealt.groupBy("part").applyInArrow(_settled, "id bigint, start bigint, n bigint")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, starts, sizes in zip(*(batch.column(c) for c in ("text", "starts", "sizes"))):
            words = text.as_py().split()  # on bytes, this knows the same six spaces
            counts.append(len(words))
            if starts.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                begin = starts.values.to_numpy()
                end = begin + sizes.values.to_numpy() + WINDOW - 1
                fits = end <= len(words)
                np.add.at(edges, begin[fits], 1)
                np.add.at(edges, end[fits], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    Every word goes that lies in a window of 20 words which also starts earlier.  Windows
    are judged on the texts as given, not on what is left.  ``kept`` holds the other words, joined by single spaces.

    Null texts count as empty.  Rows without an id come after all others, as one document.
    Ids should be unique: rows that share one count as the same document, so windows at the
    same place of both don't repeat each other, and what goes from one goes from both.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), last).alias("id"), text_of().alias("text"))
    found = repeated_windows(rows.select("id", "text"))
    lists = found.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    lists = staged(lists.select("id", F.col("runs.start").alias("starts"), F.col("runs.n").alias("sizes")), "repeats")
    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = rows.join(lists, "id", "left").select("doc_id", F.col("text").cast("binary").alias("text"), "starts", "sizes")
    return joined.mapInArrow(_kept, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the others."""
    return without_repeats(documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
