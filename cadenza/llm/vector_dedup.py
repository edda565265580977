"""Near-duplicate vectors by cosine, found with a pivot-permutation index.

Reference points (pivots) are vectors of the table that lie apart from each other. Every vector
is described by its ``compared`` nearest pivots and stands in the inverted lists of the
``posted`` nearest ones. Similar vectors see the same pivots nearby: two members of a list are
candidates when at least ``shared`` of their compared pivots agree, and are linked when their
cosine, in double precision, reaches the threshold. A pair that meets in several lists counts
in the one with the smallest number only.

Equal vectors are one class with a count, so copies are never compared. Lists are kept per label.
Lists over ``cell_rows`` classes are cut into slices, and every pair of slices is a task of its
own. Tasks pass on each class's number of links and a spanning forest, never all pairs. Pivots
grow with the square root of the number of classes, up to ``max_pivots``; they are the only data
sent to every task.

The index may miss links: recall is measured in the tests (above 99% at cosine 0.93).

Defined results: every row returns. Vectors that are null, empty, zero or hold a null or
non-finite component, and rows without a label or id, link with nothing. Vectors only meet
vectors of their own length. A repeated row is a vector of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.components import connected_components
from cadenza.llm.simhash_dedup import _roots
from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

_BLOCK = 512
_EARLIER = 1000.0


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_pivots(vectors: np.ndarray, count: int, apart: float = 0.8) -> np.ndarray:
    """The first ``count`` rows whose cosine with every earlier chosen row is below ``apart``."""
    chosen = vectors[:0]
    for start in range(0, len(vectors), _BLOCK):
        block = vectors[start : start + _BLOCK]
        block = block[(block @ chosen.T < apart).all(axis=1)]
        near, keep = block @ block.T >= apart, np.ones(len(block), bool)
        for i in range(len(block)):
            if keep[i]:
                keep[i + 1 :] &= ~near[i, i + 1 :]
        chosen = np.concatenate([chosen, block[keep]])
        if len(chosen) >= count:
            break
    return chosen[:count]


def _describe(pivots, compared: int):
    """Adds ``near``: the numbers of the nearest pivots, nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            near: list = [None] * len(dims)
            for d in np.unique(dims):
                at = np.flatnonzero(dims == d)
                points = pivots.value.get(int(d))
                # A length without pivots has one list, which holds all its vectors.
                order = np.zeros((len(at), 1), np.int32)
                if points is not None:
                    cosines = unit_rows(batch.column("v").take(pa.array(at))) @ points.T
                    order = np.argsort(-cosines, axis=1, kind="stable")[:, :compared].astype(np.int32)
                for i, row in zip(at, order):
                    near[i] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.list_(pa.int32()))], [*batch.schema.names, "near"])

    return run


def links_in_list(pivot: int, near: np.ndarray, vectors: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, posted: int, shared: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows ``left`` and ``right`` of one inverted list: linked vectors of every row, and a root for each linked group.

    With equal sides every pair is taken once.
    """
    names, at = np.unique(near, return_inverse=True)
    at = at.reshape(near.shape)
    # Two halves: all compared pivots, and the posted ones before this list's own, where the pair has met already.
    marks = np.zeros((len(near), 2 * len(names)), np.float32)
    rows = np.arange(len(near))[:, None]
    marks[rows, at] = 1
    earlier = near[:, :posted] < pivot
    who, place = np.nonzero(earlier)
    marks[who, len(names) + at[who, place]] = math.sqrt(_EARLIER)
    found, parent, same = np.zeros(len(near), np.int64), np.arange(len(near)), left is right
    for i in range(0, len(left), _BLOCK):
        a = left[i : i + _BLOCK]
        for j in range(i if same else 0, len(right), _BLOCK):
            b = right[j : j + _BLOCK]
            agree = marks[a] @ marks[b].T
            candidate = (agree > shared - 0.5) & (agree < _EARLIER - 0.5)
            if same and i == j:
                candidate = np.triu(candidate, 1)
            x, y = np.flatnonzero(candidate.any(axis=1)), np.flatnonzero(candidate.any(axis=0))
            linked = candidate[np.ix_(x, y)] & (vectors[a[x]] @ vectors[b[y]].T >= cosine)
            found[a[x]] += linked @ copies[b[y]]
            found[b[y]] += copies[a[x]] @ linked
            p, q = np.nonzero(linked)
            _roots(parent, a[x[p]], b[y[q]])
    return found, parent


def near_links(classes: DataFrame, folder: str, cosine: float, posted: int, compared: int, shared: int, max_pivots: int, cell_rows: int) -> DataFrame:
    """``node``, ``root`` and ``links`` from all lists, for classes ``node``, ``copies``, ``label``, ``dims``, ``v``."""
    spark = classes.sparkSession
    count = min(max_pivots, max(compared, math.ceil(4 * math.sqrt(classes.count()))))
    drawn = classes.orderBy(F.xxhash64("node"), "node").limit(2 * count).select("dims", "v").toArrow()
    lengths = drawn.column("dims").to_numpy()
    vectors = drawn.column("v").combine_chunks()
    pivots = {int(d): spread_pivots(unit_rows(vectors.take(pa.array(np.flatnonzero(lengths == d)))), count) for d in np.unique(lengths)}
    least = {d: min(shared, len(p)) for d, p in pivots.items()}
    schema = T.StructType([*classes.schema.fields, T.StructField("near", T.ArrayType(T.IntegerType()))])
    described = classes.mapInArrow(_describe(spark.sparkContext.broadcast(pivots), compared), schema)
    described = save_table(described, folder + "/described")
    lists = described.withColumn("pivot", F.explode(F.slice("near", 1, posted)))
    sizes = lists.groupBy("label", "dims", "pivot").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("slices"))
    mine = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda o: F.struct(F.least(mine, o).alias("low"), F.greatest(mine, o).alias("high")))
    cells = lists.join(sizes, ["label", "dims", "pivot"]).select("label", "dims", "pivot", "node", "copies", "v", "near", mine.alias("slice"), F.explode(meets).alias("cell"))

    def search(rows: pa.Table) -> pa.Table:
        node = rows.column("node").to_numpy()
        near = rows.column("near").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        side = rows.column("slice").to_numpy()
        low = np.flatnonzero(side == rows.column("low")[0].as_py())
        high = low if rows.column("low")[0] == rows.column("high")[0] else np.flatnonzero(side == rows.column("high")[0].as_py())
        found, root = links_in_list(
            rows.column("pivot")[0].as_py(), near, unit_rows(rows.column("v").combine_chunks()), rows.column("copies").to_numpy(),
            low, high, posted, least.get(rows.column("dims")[0].as_py(), 1), cosine,
        )
        hit = found > 0
        return pa.table({"node": node[hit], "root": node[root[hit]], "links": found[hit]})

    cells = cells.select("label", "dims", "pivot", "cell.low", "cell.high", "slice", "node", "copies", "v", "near")
    return cells.groupBy("label", "dims", "pivot", "low", "high").applyInArrow(search, "node long, root long, links long")


def near_duplicate_vectors(
    rows: DataFrame, cosine: float = 0.93, posted: int = 8, compared: int = 16, shared: int = 3, max_pivots: int = 32_768, cell_rows: int = 2_048
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for columns ``vec_id``, ``embedding`` and ``label``."""
    folder = new_run_dir(rows.sparkSession, "near-vectors")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    # Two hashes of 64 bits name a vector.
    rows = rows.select(F.col("vec_id").cast("long"), F.when(usable, F.col("label")).alias("label"), F.col("embedding").alias("v"))
    rows = rows.withColumns({"h": F.xxhash64("v"), "g": F.xxhash64(F.lit(1), "v")})
    key = ["label", "h", "g"]
    classes = rows.where("label is not null").groupBy(key).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("v").alias("v"))
    classes = save_table(classes.withColumn("dims", F.size("v")), folder + "/classes")
    found = save_table(near_links(classes.select("node", "copies", "label", "dims", "v"), folder, cosine, posted, compared, shared, max_pivots, cell_rows), folder + "/links")
    groups = connected_components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")), folder + "/components")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(links, "node", "left").join(groups, "node", "left")
    named = save_table(named.select(*key, "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), folder + "/named")
    # A vector with a thousandth of all copies or more is one of at most a thousand: those go to every task, so that their rows stay where they are.
    often = F.col("copies") * 1000 >= named.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    ids = rows.select("vec_id", *key)
    common = ids.join(F.broadcast(named.where(often)), key, "left")
    rare = common.where("label is not null and copies is null").select("vec_id", *key).join(named.where(~often), key)
    out = common.where("label is null or copies is not null").select("vec_id", "n_links", "component_id").union(rare.select("vec_id", "n_links", "component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector among those of its label, from cosine 0.93 on; the smallest id of a group is kept."""
    groups = near_duplicate_vectors(table(spark, folder, "embeddings"), cosine=0.93)
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
