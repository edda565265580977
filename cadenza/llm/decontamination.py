"""Benchmark items that leaked into training documents, found by containment of word shingles.

An item leaks into a document when at least ``threshold`` of its distinct 5-word shingles occur
there, however long the document is. Items are partitioned by their number of shingles. Within
a partition every item gets a bottom-k MinHash signature: the k of its shingles with the
smallest hashes, where k is one more than the largest number of shingles that an item of that
partition may lack. A document that contains enough of an item must therefore hold at least one
shingle of its signature, so the search misses nothing. Candidates are confirmed by comparing
the shingles themselves.

Words are lower-cased runs of letters, digits and underscores. Defined results: texts that are
null or have no word match nothing. An item shorter than a shingle is a shingle of its own length
and is looked up among a document's word runs of that length. Repeated documents are reported
each, repeated items once per id.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import table

_WORD = re.compile(r"\w+")
_FILTER_BITS = 20
_BLOCK_CHARS = 32_000_000


class _WordHashes(dict):
    """Hashes of words seen so far; emptied when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _shingle_hashes(words: list[str], size: int, known: _WordHashes) -> np.ndarray:
    """One hash for each run of ``size`` words; for a shorter text, one for the whole."""
    each = np.array([known[w] for w in words], np.uint64)
    size = min(size, len(each))
    total = np.full(len(each) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ each[i : len(each) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


class ItemIndex:
    """Signatures of benchmark items, and their shingles for the exact check."""

    def __init__(self, items: list[tuple[int, str | None]], size: int, threshold: float):
        self.size, self.threshold, self.shingles, self.by_hash = size, threshold, [], defaultdict(list)
        known, hashes, partitions = _WordHashes(), [], defaultdict(list)
        for item_id, text in items:
            if words := _WORD.findall((text or "").lower()):
                own = dict(zip(_shingle_hashes(words, size, known).tolist(), self.texts(words, range(max(1, len(words) - size + 1)))))
                partitions[len(own).bit_length()].append(len(self.shingles))
                self.shingles.append((item_id, min(size, len(words)), frozenset(own.values())))
                hashes.append(sorted(own))
        for members in partitions.values():
            k = max(self.may_lack(len(hashes[i])) for i in members) + 1
            for i in members:
                for h in hashes[i][:k]:
                    self.by_hash[h].append(i)
        self.sizes = sorted({n for _, n, _ in self.shingles})
        self.signature = np.array(sorted(self.by_hash), np.uint64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.signature >> np.uint64(64 - _FILTER_BITS)] = True

    def may_lack(self, n: int) -> int:
        return n - math.ceil(self.threshold * n - 1e-9)

    def texts(self, words: list[str], starts, size: int | None = None) -> list[str]:
        return [" ".join(words[i : i + (size or self.size)]) for i in starts]

    def leaks(self, text: str | None, known: _WordHashes) -> list[tuple[int, float]]:
        """Ids of the items that the text contains, each with the share of its shingles found."""
        words = _WORD.findall((text or "").lower())
        if not words or not len(self.signature):
            return []
        found = []
        for size in self.sizes:
            if size > len(words):
                break
            hashes = _shingle_hashes(words, size, known)
            likely = hashes[self.filter[hashes >> np.uint64(64 - _FILTER_BITS)]]
            candidates = {i for h in set(likely.tolist()) if h in self.by_hash for i in self.by_hash[h] if self.shingles[i][1] == size}
            if candidates:
                own = set(self.texts(words, range(len(hashes)), size))
                found += [(item_id, len(own & shingles) / len(shingles)) for item_id, _, shingles in (self.shingles[i] for i in candidates)]
        return sorted((i, share) for i, share in found if share >= self.threshold - 1e-9)


def _indexes(benchmark: DataFrame, size: int, threshold: float) -> Iterator[ItemIndex]:
    """Indexes over blocks of items, each small enough to be sent to every executor."""
    block, chars = [], 0
    for r in benchmark.select("item_id", "text").where("text is not null and item_id is not null").toLocalIterator():
        block.append((r["item_id"], r["text"]))
        chars += len(r["text"])
        if chars >= _BLOCK_CHARS:
            yield ItemIndex(block, size, threshold)
            block, chars = [], 0
    yield ItemIndex(block, size, threshold)


def _held(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        yield batch, [index.leaks(t.as_py(), known) for t in batch.column(batch.schema.get_field_index("text"))]


def leaked_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every benchmark item that a document contains."""
    found = None
    for index in _indexes(benchmark, shingle_words, threshold):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch, leaks in _held(batches, sent.value):
                rows = [(d.as_py(), *leak) for d, own in zip(batch.column(0), leaks) for leak in own]
                columns = list(zip(*rows)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "item_id", "containment"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, item_id long, containment double")
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    for index in _indexes(benchmark, shingle_words, threshold):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch, leaks in _held(batches, sent.value):
                yield batch.filter(pa.array([not own for own in leaks], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document, with the share of its 5-word shingles that occur there."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
