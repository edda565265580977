"""Ranked word search of many items over all documents, with the work that items share done once.

Items with terms in common repeat each other's additions. A set of terms that two or more items
hold is therefore a node of its own: its sum over a document is one accumulator, made once from
two smaller ones, and every item adds up the few nodes that cover its terms. Sets are mined by
taking, again and again, the pair of nodes that most items still hold together. Several items
use one node, so the nodes form a graph, walked once for each slice of documents.

1. The items are dealt into blocks of bounded size, and Spark mines each block's graph.
2. One pass counts the terms of a block in every whole text; the counts are stored.
3. Document frequencies and lengths come from all documents. A second pass over the counts adds
   up the graph and keeps each item's best documents; the lists of all tasks are merged.

A term's weight is w = floor(1000·ln((2N + 2) / (2·df + 1))), with N documents that hold a term. A
document of n terms among L in all has m = 75 + (25·n·N) div L, and scores
Σ w·((10⁹·tf) div (1000·tf + 12·m)) over the item's terms, repeats included.

Defined results: a term is a longest run of A-Z, a-z, 0-9 and characters beyond ASCII, with A-Z in
lower case. Null or empty texts have none and are not ranked, nor are documents without an id,
though they count as documents. Equal scores go to the smaller id. An item id with several
different texts asks for the terms of all of them; rows without an item id ask nothing.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

# Letters and digits stay, A-Z in lower case, and so does every byte of a character beyond ASCII.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_PIECE = 256
_CELLS = 1 << 22
_PLAN = "terms array<binary>, pairs array<array<int>>, items array<struct<item_id:long, parts:array<int>>>"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def shared_sets(sets: list[set[int]], first: int) -> tuple[list[tuple[int, int]], list[set[int]]]:
    """New nodes, numbered from ``first``, as pairs of older ones, and every set rewritten with them.

    No two of the returned sets hold the same two nodes.
    """
    sets = [set(s) for s in sets]
    holders = defaultdict(set)
    for i, s in enumerate(sets):
        for a in s:
            holders[a].add(i)
    together = Counter(pair for s in sets for pair in itertools.combinations(sorted(a for a in s if len(holders[a]) > 1), 2))
    heap = [(-n, a, b) for (a, b), n in together.items() if n > 1]
    heapq.heapify(heap)
    pairs: list[tuple[int, int]] = []
    while heap:
        n, a, b = heapq.heappop(heap)
        both = holders[a] & holders[b]
        if len(both) < 2:
            continue
        if len(both) < -n:
            heapq.heappush(heap, (-len(both), a, b))
            continue
        node = first + len(pairs)
        pairs.append((a, b))
        holders[a] -= both
        holders[b] -= both
        holders[node] = both
        beside = Counter()
        for i in both:
            sets[i] -= {a, b}
            beside.update(sets[i])
            sets[i].add(node)
        for other, n in beside.items():
            if n > 1:
                heapq.heappush(heap, (-n, other, node))
    return pairs, sets


def plan(ids: list[int], texts: list[bytes]) -> dict:
    """The graph of one block: its terms, the nodes above them as pairs, and the nodes that each item adds up."""
    asked = defaultdict(Counter)
    for i, text in zip(ids, texts):
        asked[i].update(terms_of(text))
    held = Counter((t, n) for c in asked.values() for t, k in c.items() for n in range(k))
    # The second occurrence of a term is a leaf of its own with the same value. Common leaves come first, so that the pieces of long items match.
    leaves = sorted(held, key=lambda leaf: (-held[leaf], leaf))
    number = {leaf: i for i, leaf in enumerate(leaves)}
    pieces, owner = [], []
    for i, c in asked.items():
        own = sorted(number[t, n] for t, k in c.items() for n in range(k))
        for start in range(0, len(own), _PIECE):
            pieces.append(set(own[start : start + _PIECE]))
            owner.append(i)
    pairs, pieces = shared_sets(pieces, len(leaves))
    terms = sorted({t for t, _ in leaves})
    place = {t: i for i, t in enumerate(terms)}
    row = [place[t] for t, _ in leaves] + [len(terms) + i for i in range(len(pairs))]
    parts = {i: [] for i in asked}
    for i, piece in zip(owner, pieces):
        parts[i] += sorted(row[a] for a in piece)
    return {"terms": terms, "pairs": [[row[a], row[b]] for a, b in pairs], "items": [{"item_id": i, "parts": p} for i, p in parts.items() if p]}


def _plan_block(items: pa.Table) -> pa.Table:
    found = plan(items.column("item_id").to_pylist(), items.column("text").cast(pa.binary()).to_pylist())
    item = pa.struct([("item_id", pa.int64()), ("parts", pa.list_(pa.int32()))])
    kinds = {"terms": pa.list_(pa.binary()), "pairs": pa.list_(pa.list_(pa.int32())), "items": pa.list_(item)}
    return pa.table({name: pa.array([found[name]], kind) for name, kind in kinds.items()})


def _count_terms(terms):
    """Length of each text in terms, and its counts of the block's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {t: i for i, t in enumerate(terms.value)}
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms_of(text.as_py())
                found = Counter(map(place.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                held.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return run


def best_of(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best rows of every item, best first, equal scores by smaller document."""
    order = np.lexsort((doc, -score, item))
    begins = np.flatnonzero(np.r_[True, item[order][1:] != item[order][:-1]]) if len(order) else order
    return order[np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)])) < k]


def _rank(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, pairs, parts, ids, documents, total = shared.value
        sums = np.zeros((len(weights) + len(pairs), max(16, _CELLS // (len(weights) + len(pairs)))), np.int64)
        least = np.ones(len(ids), np.int64)
        kept = [np.zeros(0, np.int64)] * 3

        for batch in batches:
            for start in range(0, batch.num_rows, sums.shape[1]):
                part = batch.slice(start, sums.shape[1])
                docs, n = part.column("doc_id").to_numpy(), part.column("n").to_numpy()
                place = np.repeat(np.arange(len(docs)), part.column("terms").value_lengths().to_numpy())
                held, tf = part.column("terms").flatten().to_numpy(), part.column("counts").flatten().to_numpy()
                m = 75 + (25 * n * documents) // total
                sums[: len(weights)] = 0
                sums[held, place] = weights[held] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m[place]))
                for node, (a, b) in enumerate(pairs, len(weights)):
                    np.add(sums[a], sums[b], out=sums[node])
                scores = np.stack([sums[p, : len(docs)].sum(axis=0) for p in parts])
                item, doc = np.nonzero(scores >= least[:, None])
                kept = [np.concatenate(c) for c in zip(kept, (item, docs[doc], scores[item, doc]))]
                if len(kept[0]) > 4 * k * len(ids):
                    best = best_of(*kept, k)
                    kept = [c[best] for c in kept]
                    full = np.flatnonzero(np.bincount(kept[0], minlength=len(ids)) == k)
                    last = np.searchsorted(kept[0], full, side="right") - 1
                    least[full] = kept[2][last]
        best = best_of(*kept, k)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[kept[0][best]], kept[1][best], kept[2][best])], ["item_id", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 4 << 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``k`` best documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Each ``block_bytes`` of item texts take one pass over the documents.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "search")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_bytes))
    dealt = items.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"))
    plans = save_table(dealt.applyInArrow(_plan_block, _PLAN).where(F.size("items") > 0).withColumn("block", F.monotonically_increasing_id()), folder + "/plans")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for block in [r["block"] for r in plans.select("block").collect()]:
        graph = plans.where(F.col("block") == block).first()
        counter = _count_terms(spark.sparkContext.broadcast([bytes(t) for t in graph["terms"]]))
        counts = save_table(texts.mapInArrow(counter, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0"), f"{folder}/{block}/counts")
        documents, total = counts.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            break
        holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(graph["terms"]))], np.int64)
        parts = [np.array(i["parts"]) for i in graph["items"]]
        shared = spark.sparkContext.broadcast((weights, graph["pairs"], parts, np.array([i["item_id"] for i in graph["items"]]), documents, total))
        ranked = counts.where("doc_id is not null and size(terms) > 0").mapInArrow(_rank(shared, k), found[0].schema)
        found.append(save_table(ranked, f"{folder}/{block}/best"))
    order = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)
