"""Group lines that equal each other, give or take a few edits, and remove those that repeat.

Lines within ``k`` edits of each other share at least one of ``k + 1`` segments
unchanged, shifted by no more than the edits allow.  Each line is therefore looked
up under its own segments and under the substrings where a segment of a
line of similar length could lie; only lines that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents, mix, shuffle_partitions, staged, text_of
from courtline.llm.components import components

#: Shorter lines may be headings, list marks and the like, which repeat for good reason.
#: They leave a text only as exact repeats of so many words, as short notices are.
SHORT_CHARS = 30
NOTICE_WORDS = 3
#: Most lines of one segment that are held in memory together, on each side of a comparison.
BLOCK = 1000
#: Keys in one part of the hash range, which a task holds as plain numbers.
PART_KEYS = 4_000_000
BASE, LOW = 0x9E3779B97F4A7C15, (1 << 64) - 1
POWERS = [1]


def allowed_edits(length: int) -> int:
    """Edits between a line of ``length`` characters and a longer one that count as the same line.

    None below 10 characters, one below 30, two up to 59, and two more each time the
    length doubles from 60 on, so that a replaced word does not hide a copy of a long line.
    """
    if length < 30:
        return int(length >= 10)
    return 2 * (length // 30).bit_length()


@lru_cache(maxsize=10_000)
def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """(start, size) of ``edits + 1`` even parts of a line, one more than half from its left end on, the others up to its right end.

    From 30 characters on, the size grows only when the length has grown by a third or a half, so
    lines of nearly the same length mostly have segments of the same size.
    """
    step = 15 << (length // 30).bit_length() - 1 if length >= 30 else 1
    size, left = length // step * step // (edits + 1), edits // 2 + 1
    return [(k * size if k < left else length - (edits + 1 - k) * size, size) for k in range(edits + 1)]


def reach(part: int, start: int, size: int, less: int, length: int, edits: int) -> tuple[int, int]:
    """First and last place of a segment in a line of ``length`` characters, ``less`` more than its own line has.

    Either the left segments hold at most half of the edits, or the right ones hold less than
    half.  Then one of them is unchanged, and no more edits than segments lie between it and its end of the line.
    """
    if part > edits // 2:
        part, start = edits - part, start + less
    return max(start - part, 0), min(start + part, length - size)


def places(length: int, less: int, edits: int) -> set[tuple[int, int, int]]:
    """(segment, start, size) where a segment of a line of ``less`` fewer characters may lie."""
    if length - less <= edits:
        return set()
    found = [(k, size, reach(k, start, size, less, length, edits)) for k, (start, size) in enumerate(segments(length - less, edits))]
    return {(k, at, size) for k, size, (low, high) in found for at in range(low, high + 1)}


def probes(length: int, edits: int) -> set[tuple[int, int, int]]:
    """The places of segments of all lines of up to ``edits`` fewer characters; the line's own segments are among them."""
    return set().union(*[places(length, less, edits) for less in range(edits + 1)])


@lru_cache(maxsize=20_000)
def lookups(length: int) -> np.ndarray:
    """(segment, start, size, own) of the probes of a line, with the number of edits that the shorter line of a pair allows.

    Lines of most lengths near this one have segments of the same size, and so the same probes.
    """
    kinds: dict[tuple[int, int], int] = {}
    for less in range(min(allowed_edits(length), length) + 1):
        edits = allowed_edits(length - less)
        if less <= edits:
            kinds.setdefault((edits, segments(length - less, edits)[0][1]), less)
    own = {(k, at, size) for k, (at, size) in enumerate(segments(length, allowed_edits(length)))}
    found = set().union(*[places(length, less, edits) for (edits, _), less in kinds.items()])
    return np.array([(*probe, probe in own) for probe in sorted(found)], dtype=np.int64).reshape(-1, 4)


def meeting_key(a: str, b: str, edits: int, parts: int) -> int | None:
    """Key of the first segment of the shorter line that lies within reach in the longer one.

    Lines may share many keys; this one alone stands for the pair, so it is compared once.
    """
    a, b = sorted((a, b), key=lambda text: (len(text), text))
    less = len(b) - len(a)
    if less <= edits:
        for k, (start, size) in enumerate(segments(len(a), edits)):
            low, high = reach(k, start, size, less, len(b), edits)
            part = a[start : start + size]
            if b.find(part, low, high + size) >= 0:
                return key_of(part, k, parts)
    return None


def segment_hashes(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """64-bit hashes of many segments of one text, given as code points, each with its place in its line.

    A running polynomial sum over the text gives the hash of any segment in a few operations.
    """
    powers = np.full(len(letters) + 1, BASE, dtype=np.uint64)
    powers[0] = 1
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], out=sums[1:])
    powers[1:] = pow(BASE, -1, 1 << 64)
    return mix((sums[starts + sizes] - sums[starts]) * np.cumprod(powers)[starts] + places.astype(np.uint64))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


@lru_cache(maxsize=10_000)
def key_of(part: str, k: int, parts: int) -> int:
    """The key of a k-th segment: its part of the hash range, then 30 bits.

    The same hash as :func:`segment_hashes`, in plain numbers, which are faster for a single one.
    """
    while len(POWERS) < len(part):
        POWERS.append(POWERS[-1] * BASE & LOW)
    letters = memoryview(part.encode("utf-32-le", "surrogatepass")).cast("I")
    full = sum(map(mul, letters, POWERS)) + sum(POWERS[: len(part)]) + k & LOW
    full = (full ^ full >> 30) * 0xBF58476D1CE4E5B9 & LOW
    full = (full ^ full >> 27) * 0x94D049BB133111EB & LOW
    full ^= full >> 31
    return full % parts << 30 | full >> 34


def shared_end(a: str, b: str, i: int, j: int) -> int:
    """Place in ``a`` up to which it goes on like ``b``, from places ``i`` and ``j`` on."""
    size = 16 if a[i : i + 1] == b[j : j + 1] else 0
    while size:
        if i + size <= len(a) and a[i : i + size] == b[j : j + size]:
            i, j, size = i + size, j + size, size * 4
        else:
            size //= 2
    return i


def edit_distance(a: str, b: str, most: int) -> int:
    """Edits between two texts, or ``most + 1`` if there are more.

    For each number of edits and each shift between the texts, only the farthest place reached
    counts (Ukkonen, Myers), so texts with few edits are compared in few steps, at any length.
    """
    last = len(b) - len(a)
    farthest = {0: shared_end(a, b, 0, 0)}
    for edits in range(most + 1):
        if farthest.get(last) == len(a):
            return edits
        before, farthest = farthest, {}
        room = most - edits - 1  # edits left to get from a shift to the last one
        for shift in range(max(-edits - 1, last - room), min(edits + 1, last + room) + 1):
            i = max(before.get(shift, -2) + 1, before.get(shift - 1, -1), before.get(shift + 1, -2) + 1)
            if i >= 0:
                i = min(i, len(a), len(b) - shift)
                farthest[shift] = shared_end(a, b, i, i + shift)
    return most + 1


def _by_key(pieces: DataFrame) -> DataFrame:
    """(key, line, own, block, blocks) where a line's own segment lies within reach in another line.

    ``own`` tells whether the key is one of the line's own segments.  Keys that are no line's own
    go: two lines can share a great many of them, and meet in an own one anyway.  The lines
    of a key are dealt into ``blocks`` blocks of at most ``BLOCK`` lines.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
        keys = joined("keys", np.uint32)
        order = np.argsort(keys >> 2)
        again = np.diff(keys[order] >> 2) == 0
        order = order[np.append(again, False) | np.insert(again, 0, False)[: len(order)]]  # most keys occur once
        owner = (np.cumsum(keys >> 1 & 1) - 1)[order]
        keys, lines = keys[order], joined("lines", np.int64)[owner]
        order = np.lexsort((~keys & 1, lines, keys >> 2))  # of equal keys of a line, the own one comes first
        keys, lines = keys[order], lines[order]
        fresh = _run_starts(keys >> 2, lines)
        keys, lines = keys[fresh], lines[fresh]
        met = _with_own(_run_starts(keys >> 2), keys)
        keys, lines = keys[met], lines[met]
        starts = np.flatnonzero(_run_starts(keys >> 2))
        sizes = np.diff(starts, append=len(keys))
        rank, size = np.arange(len(keys)) - np.repeat(starts, sizes), np.repeat(sizes, sizes)
        return pa.table({
            "key": (keys >> 2).astype(np.int64) | key[0].as_py() << 30, "line": lines, "own": (keys & 1).astype(bool),
            "block": (rank // BLOCK).astype(np.int32), "blocks": (-(-size // BLOCK)).astype(np.int32),
        })

    return pieces.groupBy("part").applyInArrow(run, "key bigint, line bigint, own boolean, block int, blocks int")


def _with_own(starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a row's run has several rows and an own segment among them."""
    if not len(keys):
        return starts
    first = np.flatnonzero(starts)
    sizes = np.diff(first, append=len(keys))
    return np.repeat((sizes > 1) & np.logical_or.reduceat((keys & 1).astype(bool), first), sizes)


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before in any of the columns."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return starts


def _pieces(lines: DataFrame, parts: int) -> DataFrame:
    """Keys of every line, packed by part of the hash range.

    A key takes 32 bits.  The last one marks own segments; the one before, the first key of a line.
    """
    def pack(lines: list[int], texts: list[str]) -> pa.RecordBatch:
        plans = [lookups(len(t)) for t in texts]
        k, at, size, own = np.concatenate(plans).T
        counts = [len(p) for p in plans]
        lengths = np.array([len(t) for t in texts])
        full = segment_hashes(code_points("".join(texts)), at + np.repeat(np.cumsum(lengths) - lengths, counts), size, k)
        owner = np.repeat(np.arange(len(texts)), counts)
        part = full % np.uint64(parts)
        order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")  # small numbers sort much faster
        found, starts = np.unique(part[order], return_index=True)
        keys = (full >> np.uint64(34) << np.uint64(2) | own.astype(np.uint64)).astype(np.uint32)
        ids, rows = np.array(lines), []
        for number, here in zip(found, np.split(order, starts[1:])):
            owners = owner[here]  # ascending, as the order is stable
            fresh = np.diff(owners, prepend=-1) > 0
            rows.append((int(number), (keys[here] | fresh.astype(np.uint32) << 1).tobytes(), ids[owners[fresh]].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], ["part", "keys", "lines"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, str] = {}  # copies of a line are one
        letters = 0
        for batch in batches:
            for line, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if line not in held and allowed_edits(len(text)):  # the others equal no different line
                    held[line] = text
                    letters += len(text)
                if letters > 4_000_000:
                    yield pack(list(held), list(held.values()))
                    held, letters = {}, 0
        if held:
            yield pack(list(held), list(held.values()))

    return lines.mapInArrow(run, "part bigint, keys binary, lines binary")


def _near_letters(texts: list[str], run_ends: np.ndarray, blocks: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j), i before j, of lines of one run whose letters allow them to be near.

    Lines of one run share a key, which must be an own segment of either.  An edit changes the
    letter counts by two at most.
    """
    lengths = np.array([len(t) for t in texts])
    edits = np.array([allowed_edits(n) for n in lengths.tolist()])
    cells = np.repeat(np.arange(len(texts)) * 64, lengths) + (code_points("".join(texts)) & 63)
    counts = np.bincount(cells, minlength=64 * len(texts)).reshape(-1, 64).astype(np.int32)
    first, apart = np.arange(len(texts)), 1
    while len(first := first[first + apart < run_ends[first]]):
        i, j = first, first + apart
        most = np.minimum(edits[i], edits[j])
        some = (own[i] | own[j]) & (blocks[i] != blocks[j]) & (np.abs(lengths[i] - lengths[j]) <= most)
        i, j, most = i[some], j[some], most[some]
        close = np.abs(counts[i] - counts[j]).sum(axis=1) <= 2 * most
        yield i[close], j[close]
        apart += 1


def _compared(meeting: DataFrame, parts: int, every: bool) -> DataFrame:
    """(line, tied, links, later) of lines within the allowed edits of others, from rows (key, low, high, block, line, own, text).

    ``links`` counts the lines near this one and ``later`` tells whether one of them comes
    earlier.  Lines that links connect are all tied to one of them, so a large group of near copies gives
    one row a line, not one for each two.  Unless ``every`` link is asked for, a line
    stops looking at the first earlier one near it.

    Rows arrive sorted by key, pair of blocks and place, so what one pair of blocks
    holds is a run.  A line is compared with those of the other block, or with
    those of its own where a block is paired with itself.  Each two lines are counted in one run only.
    """

    def top(tied: list[int], i: int) -> int:
        while tied[i] != i:
            tied[i] = i = tied[tied[i]]
        return i

    def compare(table: pa.Table) -> pa.RecordBatch:
        keys, low, high, block, lines, own = [table.column(i).to_numpy() for i in range(6)]
        key = keys.tolist()
        texts = table.column("text").to_pylist()
        starts = np.flatnonzero(_run_starts(keys, low, high))
        ends = np.repeat(np.append(starts[1:], len(keys)), np.diff(starts, append=len(keys)))
        sides = np.where(low == high, np.arange(len(keys)), -1 - block)
        tied, links, later = list(range(len(keys))), [0] * len(keys), [False] * len(keys)
        for earlier_lines, later_lines in _near_letters(texts, ends, sides, own):
            for i, j in zip(earlier_lines.tolist(), later_lines.tolist()):
                if later[j] and not every:
                    continue
                edits = allowed_edits(min(len(texts[i]), len(texts[j])))
                if meeting_key(texts[i], texts[j], edits, parts) == key[i] and edit_distance(texts[i], texts[j], edits) <= edits:
                    links[i], links[j], later[j] = links[i] + 1, links[j] + 1, True
                    tied[top(tied, j)] = top(tied, i)
        linked = [i for i, n in enumerate(links) if n]
        return pa.RecordBatch.from_arrays(
            [pa.array(lines[linked]), pa.array(lines[[top(tied, i) for i in linked]]), pa.array([links[i] for i in linked], pa.int64()), pa.array([later[i] for i in linked], pa.bool_())],
            ["line", "tied", "links", "later"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*rest, batch])
            last = np.flatnonzero(_run_starts(*[table.column(i).to_numpy() for i in range(3)]))[-1]
            if last:
                yield compare(table.slice(0, last))
            rest = table.slice(last).to_batches()  # its run may go on
        if rest:
            yield compare(pa.Table.from_batches(rest))

    return meeting.select("key", "low", "high", "block", "line", "own", "text").mapInArrow(run, "line bigint, tied bigint, links bigint, later boolean")


def _lines(docs: DataFrame, **more: Column) -> DataFrame:
    """(doc_id, line_no, text, line, chars) of every line that is not blank, and ``more`` columns.

    ``line`` is a hash of the text, so equal lines are one before anything is compared.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split(text_of(), "\n")).alias("line_no", "text"))
    lines = lines.withColumn("text", F.btrim("text", F.lit(" \t\n\v\f\r"))).where("text != ''")
    return staged(lines.withColumns({"line": F.xxhash64("text"), "chars": F.length("text"), **more}), "lines", compression="zstd")


def _linked(lines: DataFrame, every: bool = True) -> tuple[DataFrame, DataFrame]:
    """(line, place, copies) of every different line, and the near lines as in :func:`_compared`."""
    first = lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("place"), F.count("*").alias("copies"))
    first = staged(first, "line-places")
    # A line with e allowed edits has about (e / 2 + 1)^2 + (e / 2)^2 keys.
    half = F.when(F.col("chars") < 30, 0).otherwise(F.floor(F.log2(F.floor(F.col("chars") / 30))) + 1)
    parts = 1 + int(lines.agg(F.sum(2 * half * (half + 1) + 1)).first()[0] or 0) // PART_KEYS
    keys = staged(_by_key(_pieces(lines.select("line", "text"), parts)), "line-keys")
    # Texts are found by their places, as one line may have very many copies.
    met = keys.select("line").distinct().join(first, "line").select("line", "place.*")
    texts = lines.select("line", "doc_id", "line_no", "text").join(met, ["line", "doc_id", "line_no"])
    texts = texts.groupBy("line", "doc_id", "line_no").agg(F.first("text").alias("text"))  # a document may be there twice
    texts = staged(texts, "line-texts", compression="zstd")
    # A segment in very many different lines: each pair of its blocks is a piece of work of its own.
    meeting = keys.join(texts, "line").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = meeting.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    pair = ["key", "low", "high"]
    meeting = meeting.repartition(shuffle_partitions(lines.sparkSession), *pair).sortWithinPartitions(*pair, "doc_id", "line_no")
    return first, staged(_compared(meeting, parts, every), "line-links")


def line_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, exact, line_id, links, class_id, class_links) of each line that has an equal or a near one.

    Different lines within the allowed edits are linked, and what links reach is a class.
    ``line_id`` is the same for equal lines, ``links`` counts the different lines near
    this one, and ``class_links`` the links of the whole class.  ``exact`` marks lines
    that equal an earlier one.
    """
    lines = _lines(docs)
    first, near = _linked(lines)
    counts = near.groupBy(F.col("line").alias("node")).agg(F.sum("links").alias("links"))
    known = staged(counts.join(components(near.select("line", "tied")), "node"), "line-classes")
    sums = known.groupBy("component").agg((F.sum("links") / 2).cast("bigint").alias("class_links"))
    known = known.join(sums, "component").withColumnRenamed("node", "line")
    known = first.join(known, "line", "left").where((F.col("copies") > 1) | F.col("links").isNotNull())
    none = F.lit(0).cast("bigint")
    return lines.select("doc_id", "line_no", "line").join(known, "line").select(
        "doc_id", "line_no", (F.struct("doc_id", "line_no") != F.col("place")).alias("exact"), F.col("line").alias("line_id"),
        F.coalesce("links", none).alias("links"), F.coalesce("component", "line").alias("class_id"), F.coalesce("class_links", none).alias("class_links"),
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, exact, chars, words) of each line that repeats an earlier one within the allowed edits.

    Lines are what line feeds part, without the white space around them; blank ones
    do not count.  Earlier means a smaller (doc_id, line_no).  Null and
    empty texts have no such lines; rows with a null id are not looked at.
    """
    lines = _lines(docs, words=F.regexp_count("text", F.lit(r"\p{L}+")))
    first, near = _linked(lines, every=False)
    near = near.where("later").select("line", F.lit(True).alias("near")).distinct()
    known = first.join(near, "line", "left").where((F.col("copies") > 1) | F.col("near"))
    rows = lines.select("doc_id", "line_no", "line", "chars", "words").join(known, "line")
    rows = rows.withColumn("exact", F.struct("doc_id", "line_no") != F.col("place"))
    return rows.where(F.col("exact") | F.col("near")).select("doc_id", "line_no", "exact", "chars", "words")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` less the lines that repeat earlier ones, columns unchanged.

    Lines under ``SHORT_CHARS`` characters go only if they equal an earlier one and have
    ``NOTICE_WORDS`` words at least, so headings and list marks stay and short notices go.
    A document left without a word by this goes; others keep their order of lines.
    ``n_chars``, where there is such a column, is brought up to date; a column named
    ``_gone`` is dropped.
    """
    again = repeated_lines(docs).where((F.col("chars") >= SHORT_CHARS) | (F.col("exact") & (F.col("words") >= NOTICE_WORDS)))
    gone = again.groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    rows = docs.drop("_gone").join(gone, "doc_id", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    rows = rows.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
    rows = rows.where(F.col("_gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return rows.select(*[c for c in docs.columns if c != "_gone"])


def document_line_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every line of the corpus that has an equal or a near one."""
    return line_classes(documents(spark, folder))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones."""
    return without_repeats(docs)
