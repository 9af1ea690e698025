"""Score texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and pairs; the tasks that merge the counts write them to the shared
folder as sorted arrays of hashes and numbers, one file per part of the hash range.
Scoring tasks map those files into memory, so only the pages that they look at are
read, and all workers of a machine share them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents, held_out, mix, shuffle_partitions, staged, text_of
from courtline.session import new_work_dir

#: The end of a text counts as a word; this byte occurs in no UTF-8 text.
END = b"\xff"
#: Lower-cases A-Z and turns every separator into a space.
FOLD = bytes(32 if 9 <= c <= 13 else c for c in range(256)).lower()
#: Bytes hashed at once.
BLOCK = 1 << 20
#: Word hashes are polynomials in this odd number, over one value per byte.
BASE = 0x5851F42D4C957F2D
#: Entries gathered by a task before it hands them on.
PIECE = 1 << 20
#: Added to each count of the plain word model.
ADDED = 0.1
PACKED = "part int, keys binary, counts binary"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257))
    values[32] = 0
    return values


@cache
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)


def _block_hashes(block: np.ndarray) -> np.ndarray:
    word = block != 32
    starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    size = max(BLOCK, len(block))
    sums = np.add.reduceat(_byte_values()[block] * _powers(BASE, size)[: len(block)], starts)
    return mix(sums * _powers(pow(BASE, -1, 1 << 64), size)[starts])


def word_hashes(texts: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, text after text, each text followed by its end."""
    data = b"".join(part for text in texts for part in (text, b" ", END, b" ")).translate(FOLD)
    values, found, at = np.frombuffer(data, np.uint8), [], 0
    while at < len(data):
        to = data.rfind(b" ", at, at + BLOCK) + 1 or data.find(b" ", at + BLOCK) + 1  # a word may be longer than a block
        found.append(_block_hashes(values[at:to]))
        at = to
    return np.concatenate(found)


END_HASH = word_hashes([b""])[0]


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of some megabytes together, with the place of the first; a longer text stands alone."""
    first, size, group = 0, 0, []
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1])
        if size > 8 * BLOCK:
            yield first, group
            first, size, group = first + len(group), 0, []
    if group:
        yield first, group


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges each 64-bit hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _packed(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per part with its keys and counts."""
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    cut = lambda x: pa.array([p.tobytes() for p in np.split(x[order], starts[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), cut(keys.astype(np.int64)), cut(counts.astype(np.uint32))], ["part", "keys", "counts"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
    return _merged(join("keys", np.int64), join("counts", np.uint32).astype(np.int64))


def _write(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays one after the other to a new file; a repeated task leaves the first one's alone."""
    where, root = fs.FileSystem.from_uri(folder)
    where.create_dir(root, recursive=True)
    name = uuid.uuid4().hex
    with where.open_output_stream(f"{root}/{name}") as out:
        for array in arrays:
            out.write(array.tobytes())
    return f"{folder}/{name}"


def _mapped(path: str) -> np.ndarray:
    """The bytes of a file, mapped into memory; one in a remote store is first copied to an unnamed local file."""
    where, name = fs.FileSystem.from_uri(path)
    if isinstance(where, fs.LocalFileSystem):
        return np.memmap(name, dtype=np.uint8, mode="r")
    with tempfile.TemporaryFile() as copy, where.open_input_stream(name) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype=np.uint8, mode="r")


def _by_part(part: np.ndarray, look: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Answers of ``look(part, places)`` put back in the order asked."""
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    out = np.zeros(len(part), dtype=np.int64)
    for k, places in zip(found.tolist(), np.split(order, starts[1:])):
        out[places] = look(k, places)
    return out


@dataclass
class Words:
    """Every word seen in training, as sorted hashes with counts; a word's number is its rank."""

    files: list[tuple[str, int]]

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum([0, *[n for _, n in self.files]])

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    @cached_property
    def maps(self) -> list[tuple[np.ndarray, np.ndarray]]:
        both = [(_mapped(p), n) for p, n in self.files if n]
        full = iter([(m[: 8 * n].view(np.uint64), m[8 * n :].view(np.int64)) for m, n in both])
        return [next(full) if n else (np.zeros(0, np.uint64), np.zeros(0, np.int64)) for _, n in self.files]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the word with each hash, or -1."""

        def look(k: int, at: np.ndarray) -> np.ndarray:
            known = self.maps[k][0]
            if not len(known):
                return np.full(len(at), -1)
            place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            return np.where(known[place] == hashes[at], self.starts[k] + place, -1)

        return _by_part(_part(hashes, len(self.files)), look)

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        """Training count of each known word number."""
        part = np.searchsorted(self.starts, numbers, side="right") - 1
        return _by_part(part, lambda k, at: self.maps[k][1][numbers[at] - self.starts[k]])


def count_words(texts: DataFrame, parts: int, folder: str) -> tuple[Words, int]:
    """All words of ``texts``, and how many there are with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, texts in _groups(batch.column(0)):
                more = np.unique(word_hashes(texts), return_counts=True)
                hashes, counts = _merged(np.concatenate([hashes, more[0]]), np.concatenate([counts, more[1]]))
                if len(hashes) > PIECE:
                    yield _packed(_part(hashes, parts), hashes, counts)
                    hashes, counts = hashes[:0], counts[:0]
        if len(hashes):
            yield _packed(_part(hashes, parts), hashes, counts)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = _unpacked(table)
        hashes, counts = _merged(keys.view(np.uint64), counts)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "path": [_write(folder, hashes, counts)], "size": [len(hashes)], "total": [int(counts.sum())]})

    rows = staged(texts.mapInArrow(count, PACKED).groupBy("part").applyInArrow(merge, "part int, path string, size bigint, total bigint"), "word-files").collect()
    known = {r["part"]: (r["path"], r["size"]) for r in rows}
    return Words([known.get(k, ("", 0)) for k in range(parts)]), sum(r["total"] for r in rows)


def _discounts(repeats: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many entries have counts 1 to 4."""
    n = np.maximum(repeats, 1).astype(float)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *[min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]])


@dataclass
class PairModel:
    """Modified Kneser-Ney over pairs of neighbouring words, interpolated down to single words.

    ``slots`` files hold four numbers for each of ``span`` words: how many different
    words it was seen to follow, and how many pairs it starts that occur once, twice,
    and more often.
    """

    words: Words
    total: int
    pairs: list[tuple[str, int]]
    slots: list[str]
    span: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen: float

    @cached_property
    def pair_maps(self) -> list[tuple[np.ndarray, np.ndarray]]:
        both = [(_mapped(p), n) if n else (np.zeros(0, np.uint8), 0) for p, n in self.pairs]
        return [(m[: 8 * n].view(np.int64), m[8 * n :].view(np.float32)) for m, n in both]

    @cached_property
    def slot_maps(self) -> list[np.ndarray]:
        return [_mapped(p).view(np.uint32) for p in self.slots]

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        def look(k: int, at: np.ndarray) -> np.ndarray:
            keys, counts = self.pair_maps[k]
            if not len(keys):
                return np.zeros(len(at))
            place = np.minimum(np.searchsorted(keys, pairs[at]), len(keys) - 1)
            return np.where(keys[place] == pairs[at], counts[place], 0)

        return _by_part(_part(mix(pairs), len(self.pairs)), look)

    def slot(self, numbers: np.ndarray, k: int) -> np.ndarray:
        return _by_part(numbers // self.span, lambda part, at: self.slot_maps[part][4 * (numbers[at] % self.span) + k])

    def scores(self, words: np.ndarray) -> list[np.ndarray]:
        """Number of words, known words, plain word score and model score (both log10) of each text in ``words``, given as hashes."""
        ends = np.flatnonzero(words == END_HASH)
        starts = np.concatenate([[0], ends[:-1] + 1])
        lengths = ends + 1 - starts
        if not self.total:
            return [lengths, *[np.zeros(len(ends))] * 3]
        kinds, at = np.unique(words, return_inverse=True)
        numbers = self.words.find(kinds)
        known = numbers >= 0

        def of_known(values: np.ndarray, other: float) -> np.ndarray:
            out = np.full(len(kinds), float(other))
            out[known] = values
            return out

        counts, follows = self.words.counts(numbers[known]), self.slot(numbers[known], 0)
        base = np.log10((of_known(counts, 0) + ADDED) / (self.total + ADDED * (self.words.size + 1)))
        chance = of_known((follows - self.word_discounts[np.minimum(follows, 3)]) / sum(n for _, n in self.pairs), 0) + self.unseen
        left = of_known(sum(self.pair_discounts[k] * self.slot(numbers[known], k) for k in (1, 2, 3)) / counts, 1)
        # Every text ends in the same word, which thus also stands before the first one.
        now, before = numbers[at], np.roll(at, 1)
        both = known[before] & known[at]
        pairs, own = np.unique(numbers[before][both] << 32 | now[both], return_inverse=True)
        found = self.pair_counts(pairs)
        seen = np.zeros(len(now))
        seen[both] = (found - self.pair_discounts[np.minimum(found, 3)])[own]
        chance = seen / of_known(counts, 1)[before] + left[before] * chance[at]
        return [lengths, *[np.add.reduceat(x, starts) for x in (known[at].astype(np.int64), base[at], np.log10(chance))]]


def count_pairs(texts: DataFrame, words: Words, total: int, parts: int, folder: str) -> PairModel:
    """The model of the neighbouring words in ``texts``."""
    if words.size >= 1 << 31:
        raise ValueError("pairs hold word numbers of 31 bits; there are more different words")
    span = max(1, -(-words.size // parts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def handed() -> pa.RecordBatch:
            now = np.concatenate(waiting)
            pairs, counts = np.unique(np.roll(now, 1) << 32 | now, return_counts=True)
            return _packed(_part(mix(pairs), parts), pairs, counts)

        for batch in batches:
            for _, texts in _groups(batch.column(0)):
                kinds, at = np.unique(word_hashes(texts), return_inverse=True)
                waiting.append(words.find(kinds)[at])
                if sum(map(len, waiting)) > 4 * PIECE:
                    yield handed()
                    waiting = []
        if waiting:
            yield handed()

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        pairs, counts = _unpacked(table)
        path = _write(folder, pairs, counts.astype(np.float32))
        slots = np.concatenate([4 * (pairs >> 32) + np.minimum(counts, 3), 4 * (pairs & 0xFFFFFFFF)])
        slots, many = np.unique(slots, return_counts=True)
        out = pa.Table.from_batches([_packed(slots // (4 * span), slots, many)])
        file = {"part": pa.array([key[0].as_py()], pa.int32()), "path": [path], "size": [len(pairs)], "repeats": [np.bincount(np.minimum(counts, 5), minlength=6)[1:5]]}
        return pa.concat_tables([out, pa.table(file)], promote_options="permissive").select(names).cast(kinds)

    def spread(key: tuple, table: pa.Table) -> pa.Table:
        slots, many = _unpacked(table)
        dense = np.zeros(4 * span, np.uint32)
        dense[slots - 4 * span * key[0].as_py()] = many
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "path": [_write(folder, dense)], "repeats": [np.bincount(np.minimum(dense[::4], 5), minlength=6)[1:5]]})

    kinds = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("path", pa.string()), ("size", pa.int64()), ("repeats", pa.list_(pa.int64()))])
    names = kinds.names
    found = staged(texts.mapInArrow(count, PACKED).groupBy("part").applyInArrow(merge, PACKED + ", path string, size bigint, repeats array<bigint>"), "pair-files")
    files = {r["part"]: r for r in found.where("path IS NOT NULL").select("part", "path", "size", "repeats").collect()}
    slots = found.where("path IS NULL").select("part", "keys", "counts").groupBy("part").applyInArrow(spread, "part int, path string, repeats array<bigint>")
    slots = staged(slots, "slot-files").orderBy("part").collect()
    of_pairs = _discounts(np.sum([r["repeats"] for r in files.values()] or [[0] * 4], axis=0))
    repeats = np.sum([r["repeats"] for r in slots] or [[0] * 4], axis=0)
    of_words = _discounts(repeats)
    often = words.size - repeats[0] - repeats[1]
    spare = of_words[1:] @ [repeats[0], repeats[1], often] / max(1, sum(r["size"] for r in files.values()))
    pairs = [(files[k]["path"], files[k]["size"]) if k in files else ("", 0) for k in range(parts)]
    return PairModel(words, total, pairs, [r["path"] for r in slots], span, of_pairs, of_words, float(spare) / (words.size + 1))


def text_scores(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text, by a plain word model and by word pairs.

    Both learn from the documents that aren't held out, one in ten by a checksum of
    the id.  ``score / n_tokens`` gives the perplexity.  Null and empty texts consist
    of their end alone.  Repeated rows count, and are scored, each time.  Without any
    training text every score is 0.
    """
    out = held_out("doc_id", 10, 0)
    rows = docs.select(F.col("doc_id").cast("bigint"), out.alias("held_out"), text_of().cast("binary").alias("text"))
    folder, parts = new_work_dir(docs.sparkSession, "pair-model"), shuffle_partitions(docs.sparkSession)
    training = rows.where(~F.col("held_out")).select("text")
    words, total = count_words(training, parts, folder)
    model = count_pairs(training, words, total, max(parts, total // (16 * PIECE)), folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _groups(batch.column(2)):
                lengths, known, base, score = model.scores(word_hashes(texts))
                columns = [pa.array(lengths), pa.array(known.astype(np.int64)), pa.array(np.full(len(texts), total)), pa.array(base), pa.array(score)]
                yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(first, len(texts)) for c in (0, 1)], *columns], [x.split()[0] for x in SCORES.split(", ")])

    return rows.mapInArrow(run, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document of the corpus."""
    return text_scores(documents(spark, folder))
