"""Near-duplicate groups of documents by SimHash fingerprints, searched with a Gray-order hierarchical index.

A document's fingerprint takes, for each of 64 bits, the majority among the XXH64 hashes of
its word shingles. Two fingerprints are linked when they differ in at most ``max_bits`` bits,
and a group is everything reachable over links.

The search is exact. Equal fingerprints are one row. The 64 bits are cut into ``max_bits + 2``
blocks; fingerprints within the distance agree on at least two of them, so each fingerprint is
sent once to every pair of its blocks. Among the rows that share a pair, fingerprints are
sorted by Gray rank, which puts similar bit patterns side by side, and runs of them form the
nodes of a tree. A node holds the bits that all its members share. Two nodes whose shared bits
already differ too often are dropped with everything below them. Of the links found, each task
passes on a spanning forest, never all pairs. Pairs of blocks with very many fingerprints are
cut into cells that different tasks compare.

Defined results: a null or empty text has fingerprint zero, linked like any other. Rows with a
null id keep their fingerprint and are in no group (null).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

_FANOUT = 8
_PAIRS_AT_ONCE = 1 << 20
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of the lower-cased (A-Z) text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    starts = [0, *ends[: n - 1].tolist()]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, n, _HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[i : i + _HASHES_AT_ONCE], stops[i : i + _HASHES_AT_ONCE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` (as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, fp long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


def _roots(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Union the rows i and j in ``parent``, which stays flat: every row points at its root."""
    while len(i):
        a, b = parent[i], parent[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def link_groups(groups: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by (group, Gray rank): the first row reachable from each over links inside its group."""
    size = len(bits)
    parent = np.arange(size)
    # Levels from the leaves up: first row of each node, and the bits that are one, or zero, in all its members.
    levels = [(np.arange(size + 1), bits, ~bits, groups)]
    while len(levels[-1][3]) > len(np.unique(levels[-1][3])):
        _, one, zero, group = levels[-1]
        begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        place = np.arange(len(group)) - np.repeat(begins, np.diff(np.r_[begins, len(group)]))
        first = np.flatnonzero(place % _FANOUT == 0)
        levels.append((np.r_[first, len(group)], np.bitwise_and.reduceat(one, first), np.bitwise_and.reduceat(zero, first), group[first]))
    top = np.arange(len(levels[-1][3]))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if level == 0:
            _roots(parent, a, b)
            continue
        if len(a) > _PAIRS_AT_ONCE // _FANOUT**2:
            half = len(a) // 2
            work += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        child, (_, one, zero, _) = levels[level][0], levels[level - 1]
        wide, high = child[a + 1] - child[a], child[b + 1] - child[b]
        each = wide * high
        at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        tall = np.repeat(high, each)
        x, y = np.repeat(child[a], each) + at // tall, np.repeat(child[b], each) + at % tall
        # Bits shared as one by all of x's members and as zero by all of y's, or the other way round, differ in every pair below.
        near = (x <= y) & (np.bitwise_count((one[x] & zero[y]) | (zero[x] & one[y])) <= max_bits)
        if level == 1:
            near &= x != y
        work.append((level - 1, x[near], y[near]))
    return parent


def _search(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches arrive sorted by group; a group is searched once its last row is in."""
        kept: list[pa.RecordBatch] = []

        def found(rows: pa.Table) -> pa.RecordBatch:
            group, node = (rows.column(c).to_numpy() for c in ("cell", "node"))
            bits = rows.column("fp").to_numpy().view(np.uint64)
            _, group = np.unique(group, return_inverse=True)
            order = np.lexsort((gray_rank(bits), group))
            root = node[order][link_groups(group[order], bits[order], max_bits)]
            linked = root != node[order]
            return pa.RecordBatch.from_arrays([pa.array(node[order][linked]), pa.array(root[linked])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append(batch)
            if sum(b.num_rows for b in kept) >= 100_000:
                rows = pa.Table.from_batches(kept)
                group = rows.column("cell").to_numpy()
                cut = int(np.searchsorted(group, group[-1]))
                if cut:
                    yield found(rows.slice(0, cut))
                    kept = rows.slice(cut).to_batches()
        if kept:
            yield found(pa.Table.from_batches(kept))

    return run


def near_links(nodes: DataFrame, max_bits: int, cell_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` ids of distinct fingerprints ``fp`` that span all groups within ``max_bits``."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]
    part = [F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << n) - 1)) for a, n in blocks]
    keys = [F.xxhash64(F.lit(i), F.lit(j), part[i], part[j]) for i, j in itertools.combinations(range(len(blocks)), 2)]
    rows = nodes.select("fp", "node", F.explode(F.array(*keys)).alias("key"))
    # At most rows / cell_rows keys are crowded. Their rows go to one cell for each pair of slices, the others' to one.
    crowded = rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > cell_rows).select("key", F.ceil(F.col("n") / cell_rows).cast("int").alias("slices"))
    mine = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.xxhash64("key", F.least(mine, other), F.greatest(mine, other)))
    crowded = crowded.collect()
    if crowded:
        slices = nodes.sparkSession.createDataFrame(crowded, "key long, slices int")
        rows = rows.join(slices, "key", "left").select("fp", "node", F.explode(F.when(F.col("slices").isNull(), F.array("key")).otherwise(cells)).alias("cell"))
    else:
        rows = rows.withColumnRenamed("key", "cell")
    return rows.repartition("cell").sortWithinPartitions("cell").select("cell", "fp", "node").mapInArrow(_search(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest id in the document's group."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    prints = save_table(with_fingerprints(docs, shingle_words), folder + "/fingerprints")
    nodes = save_table(prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), folder + "/nodes")
    links = save_table(near_links(nodes, max_bits).distinct(), folder + "/links")
    groups = connected_components(links, folder + "/components")
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp", "left").select("doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with the smallest id of their group, and all rows without an id.

    Texts that share an id are judged each by its own group; of rows with equal id and text one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id is not null")
    leads = F.col("doc_id") == F.col("component_id")
    by_id = groups.groupBy("doc_id").agg(F.collect_set(F.when(leads, F.col("fp"))).alias("__leads"), F.bool_and(leads).alias("__all_lead")).where("size(__leads) > 0")

    @F.pandas_udf("long")
    def fingerprints(asked: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) if a else 0 for a, t in zip(asked, text)], dtype="int64")

    # Only where an id has leading and other texts does it take the fingerprint to tell them apart.
    own = fingerprints(~F.col("__all_lead"), F.when(~F.col("__all_lead"), F.col("text")))
    kept = docs.join(by_id, "doc_id").where(F.col("__all_lead") | F.array_contains("__leads", own))
    return kept.select(docs.columns).dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
