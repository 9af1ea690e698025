"""Benchmark decontamination: find test items inside training texts.

Every passage of every text is a BM25 query against an inverted index of the test
items.  Posting lists carry the highest impact per block of items, so that a
passage, and then a block, is skipped when even its best case stays below the
threshold.  What is retrieved is verified word for word, question and answer apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents, text_of
from courtline.sources.tables import read_table

#: BM25's usual saturation and length constants.
K1, B = 1.2, 0.75
#: Parts of the item list; each posting list knows its highest impact in every part.
BLOCKS = 32
SHINGLE = 5
RESULT = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double, word_start bigint"

_words = re.compile(r"[^\W_]+").findall


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters and digits, so that marks stuck to a word don't hide it."""
    return _words(text.lower())


def split_item(text: str) -> tuple[list[str], list[str]]:
    """Words of the question and of the answer: the last sentence of an item is its answer.

    An item of one sentence is all question.
    """
    parts = [w for w in (words_of(p) for p in re.split(r"(?<=[.?!])\s+", text.strip())) if w]
    return (sum(parts[:-1], []), parts[-1]) if len(parts) > 1 else (parts[0] if parts else [], [])


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(*[words[k:] for k in range(SHINGLE)])) if len(words) >= SHINGLE else ({tuple(words)} if words else set())


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of ``part``'s five-word shingles found in ``passage``; a shorter part counts as one shingle."""
    wanted = _shingles(part)
    if not wanted:
        return 1.0
    width = min(SHINGLE, len(part))
    return len(wanted & set(zip(*[passage[k:] for k in range(width)]))) / len(wanted)


class ItemIndex:
    """Inverted index of test items with impacts scaled so that a full copy of an item scores 1.

    Words shared by many items can't bring a passage to the threshold alone: the most
    shared ones, as long as no item gets more than half the threshold from them,
    are left out when passages are screened, and the rest must then make up ``need``.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.threshold = threshold
        self.ids = [i for i, _ in items]
        self.parts = [split_item(t) for _, t in items]
        counts = [Counter(q + a) for q, a in self.parts]
        lengths = [sum(c.values()) for c in counts]
        mean = sum(lengths) / max(1, len(lengths)) or 1.0
        frequency = Counter(w for c in counts for w in c)
        self.longest = max(lengths, default=0)
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for item, (count, length) in enumerate(zip(counts, lengths)):
            impact = {
                w: math.log(1 + (len(items) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))
                for w, n in count.items()
            }
            whole = sum(impact.values())
            for w, x in impact.items():
                self.postings[w].append((item, x / whole))
        self.size = max(1, math.ceil(len(items) / BLOCKS))
        self.number = {w: k for k, w in enumerate(self.postings)}
        self.block_max = np.zeros((len(self.number) + 1, BLOCKS))  # the last row is for words of no item
        for w, found in self.postings.items():
            for item, x in found:
                row = self.block_max[self.number[w]]
                row[item // self.size] = max(row[item // self.size], x)
        self.screen = self.block_max.copy()
        self.need = threshold
        shared = np.zeros(len(items))
        for w in sorted(frequency, key=lambda w: (-frequency[w], w)):
            for item, x in self.postings[w]:
                shared[item] += x
            if shared.max() > threshold / 2:
                break
            self.screen[self.number[w]] = 0
            self.need = threshold - float(shared.max())
        self.telling = self.screen.any(axis=1)

    def search(self, passage: set[str]) -> dict[int, float]:
        """All items that score at least the threshold for the passage, with their scores."""
        terms = [w for w in passage if w in self.number]
        open_blocks = self.block_max[[self.number[w] for w in terms]].sum(axis=0) >= self.threshold - 1e-9
        scores: dict[int, float] = defaultdict(float)
        if open_blocks.any():
            for w in terms:
                for item, x in self.postings[w]:
                    if open_blocks[item // self.size]:
                        scores[item] += x
        return {item: x for item, x in scores.items() if x >= self.threshold}

    def matches(self, text: str, min_overlap: float) -> dict[int, tuple[float, float, float, int]]:
        """Verified items in a text: score, overlaps of question and answer, and where the passage starts.

        Passages are twice as long as the longest item and start every such length,
        so each copy of an item lies whole in one of them.
        """
        words = words_of(text)
        number, unknown = self.number.get, len(self.number)
        numbers = np.fromiter((number(w, unknown) for w in words), dtype=np.int64, count=len(words))
        places = np.nonzero(self.telling[numbers])[0]
        sums = np.concatenate([np.zeros((1, BLOCKS)), np.cumsum(self.screen[numbers[places]], axis=0)])
        step = max(1, self.longest)
        starts = np.arange(0, max(1, len(words)), step)
        bounds = sums[np.searchsorted(places, starts + 2 * step)] - sums[np.searchsorted(places, starts)]
        promising = bounds.max(axis=1) >= self.need - 1e-9
        found: dict[int, tuple[float, float, float, int]] = {}
        for start in starts[promising].tolist():
            passage = words[start : start + 2 * step]
            for item, score in self.search(set(passage)).items():
                question, answer = (overlap(p, passage) for p in self.parts[item])
                if min(question, answer) >= min_overlap and (item not in found or score > found[item][0] + 1e-12):
                    found[item] = (score, question, answer, start)
        return found


def _index_blocks(items: DataFrame, max_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in parts of at most about ``max_chars`` characters, one collected at a time by its hash."""
    rows = items.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(F.col("item_id").cast("bigint"), "text").distinct()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / max_chars))
    for k in range(parts):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        yield [(r[0], r[1]) for r in part.orderBy("item_id", "text").collect() if words_of(r[1])]


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.75, min_overlap: float = 0.8, max_index_chars: int = 20_000_000) -> DataFrame:
    """One row per document and test item found in it.

    ``score`` is the BM25 score over that of a full copy.  An item counts when at
    least ``min_overlap`` of the five-word shingles of its question, and of its
    answer, stand in the passage.  ``items`` has item_id and text.  A large item set is
    searched in several indexes of at most ``max_index_chars`` characters, each
    over all documents.  Null or empty texts and items match nothing; repeated rows
    are reported once each; of items that share an id the best match is kept.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    outs = []
    for block in _index_blocks(items, max_index_chars):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            lookup = ItemIndex(index.value, threshold)
            names = [x.split()[0] for x in RESULT.split(", ")]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
            for batch in batches:
                found = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    best: dict[int, tuple] = {}
                    for item, match in lookup.matches(text.as_py(), min_overlap).items():
                        best[lookup.ids[item]] = max(best.get(lookup.ids[item], (0.0,)), match)
                    found += [(doc, item, *match) for item, match in best.items()]
                columns = list(zip(*found)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        outs.append(rows.mapInArrow(run, RESULT))
    return reduce(DataFrame.union, outs)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the corpus, with the document that holds it."""
    return contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged; rows without an id stay."""
    found = contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
