"""Exact top-k search by inner product over integer vectors, with a KD-tree for each shard.

Vectors are dealt into shards by a hash of their id, queries into blocks. A task gets one shard
and one block. It splits the shard at medians into a tree whose nodes know the tight box around
their vectors, and walks it best node first: no vector of a box can score more with a query than
the box's best corner. A node is opened only for the queries whose k-th best score it may still
reach. Every block meets one shard first; the k-th scores found there go with its queries to the
other shards, where they close most nodes early if the data lets them.

Defined results: components x become floor(scale * x). Vectors that are null, empty or hold a
null or non-finite component take no part, nor do rows with a null id; vectors only meet vectors
of their own length. Equal scores go to the smaller id. Of a repeated query id, one row asks.
Scores must stay below 2**44.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

_LEAF_ROWS = 256
_TIE_BITS = 19
_NONE = np.iinfo(np.int64).min
_FOUND = "query_id long, vec_id long, score long"


def best_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors that score ``floor`` or more: positions of the queries, ids and scores."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order].astype(float)
    queries = queries.astype(float)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    # Scores and ids are compared as one number; a smaller position in the shard wins ties.
    best = np.full((len(queries), k), _NONE)
    least = floor.copy()

    def bound(rows: np.ndarray, asking: np.ndarray) -> np.ndarray:
        return up[asking] @ vectors[rows].max(axis=0) + down[asking] @ vectors[rows].min(axis=0)

    everyone = np.arange(len(queries))
    rows = np.arange(len(ids))
    heap = [(-np.inf, 0, rows, everyone, bound(rows, everyone))]
    pushed = 0
    while heap:
        _, _, rows, asking, reach = heapq.heappop(heap)
        open_ = reach >= least[asking]
        asking = asking[open_]
        if not len(asking):
            continue
        if len(rows) > _LEAF_ROWS:
            inside = vectors[rows]
            axis = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
            parts = np.argpartition(inside[:, axis], len(rows) // 2)
            for part in (rows[parts[: len(rows) // 2]], rows[parts[len(rows) // 2 :]]):
                reach = bound(part, asking)
                pushed += 1
                heapq.heappush(heap, (-float(reach.max()), pushed, part, asking, reach))
            continue
        scores = (queries[asking] @ vectors[rows].T).astype(np.int64)
        ranked = (scores << _TIE_BITS) + ((1 << _TIE_BITS) - 1 - rows)
        ranked[(query_ids[asking][:, None] == ids[rows]) | (scores < floor[asking][:, None])] = _NONE
        merged = np.concatenate([best[asking], ranked], axis=1)
        best[asking] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
        kth = best[asking].min(axis=1)
        least[asking] = np.where(kth == _NONE, floor[asking], np.maximum(kth >> _TIE_BITS, floor[asking]))
    asking, place = np.nonzero(best != _NONE)
    found = best[asking, place]
    return asking, ids[(1 << _TIE_BITS) - 1 - (found & ((1 << _TIE_BITS) - 1))], found >> _TIE_BITS


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, shard_rows: int = 16_384, block_rows: int = 4_096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` for columns ``vec_id`` and ``embedding``."""
    if shard_rows > 1 << (_TIE_BITS - 2):
        raise ValueError("a shard must stay well below 2**19 rows")
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "nearest")
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & (F.size("embedding") > 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.size("embedding").alias("dims"), is_query.alias("asks")
    )
    rows = save_table(rows, folder + "/vectors")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(n / shard_rows)), max(1, math.ceil(asking / block_rows))
    stored = rows.select("vec_id", "v", "dims", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    queries = save_table(rows.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "v", "dims", block.alias("block")), folder + "/queries")

    def search(asked: DataFrame, first: bool) -> DataFrame:
        """First each block meets the shard of its own number (modulo the shards), later all others."""
        def meets(shard: Column, block: Column) -> Column:
            own = block % shards == shard
            return own if first else ~own

        every = lambda count, test: F.explode(F.filter(F.sequence(F.lit(0), F.lit(count - 1)), test))
        left = stored.withColumn("block", every(blocks, lambda b: meets(F.col("shard"), b)))
        right = asked.withColumn("shard", every(shards, lambda s: meets(s, F.col("block"))))
        key = ["dims", "shard", "block"]

        def run(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not shard.num_rows or not block.num_rows:
                return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
            ids = block.column("vec_id").to_numpy()
            who, found, scores = best_in_shard(shard.column("vec_id").to_numpy(), _matrix(shard.column("v")), ids, _matrix(block.column("v")), block.column("least").to_numpy(), k)
            return pa.table({"query_id": ids[who], "vec_id": found, "score": scores})

        return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(run, _FOUND)

    lowest = F.lit(-(2**44)).cast("long")
    near = save_table(search(queries.withColumn("least", lowest), True), folder + "/first")
    kth = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    known = queries.join(kth, queries["vec_id"] == kth["query_id"], "left").select("vec_id", "v", "dims", "block", F.coalesce("kth", lowest).alias("least"))
    found = near.union(search(known, False)) if shards > 1 else near
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-scoring other vectors for every twentieth vector id, by integer inner product."""
    return top_k(table(spark, folder, "embeddings"), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))
