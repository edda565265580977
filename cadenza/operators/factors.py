"""Factor tables: Gram matrices, pair scores, weighted error and the implicit loss.

A factor table has columns ``(id, factors array<double>)``; an id without a
row has the zero vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.vectors import dot, vector_sum_agg


def factor_matrix(batch: pa.RecordBatch, col: str, rank: int) -> np.ndarray:
    """An Arrow list<double> column of fixed length as an (n, rank) array."""
    arr = batch.column(col)
    if len(arr) == 0:
        return np.zeros((0, rank))
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(arr), -1)[:, :rank]


def _partial_gram(col: str, rank: int):
    def run(batches):
        acc = np.zeros((rank, rank))
        for b in batches:
            x = factor_matrix(b, col, rank)
            if len(x):
                acc += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([acc.ravel()], type=pa.list_(pa.float64()))], names=["g"])

    return run


def gram_vector(factors: DataFrame, rank: int, col: str = "factors") -> DataFrame:
    """One row ``g`` = FᵀF flattened row-major (rank² values).

    Each partition reduces its rows to one rank × rank partial in NumPy; the
    partials are summed by a JVM aggregate. Cost O(rows·rank²), output fixed.
    """
    schema = T.StructType([T.StructField("g", T.ArrayType(T.DoubleType()))])
    parts = factors.select(col).mapInArrow(_partial_gram(col, rank), schema)
    # One zero partial keeps the sum defined for a table without rows.
    zero = factors.sparkSession.createDataFrame([([0.0] * (rank * rank),)], schema)
    return parts.unionByName(zero).agg(vector_sum_agg(F.col("g")).alias("g"))


def gramian(factors: DataFrame, rank: int, col: str = "factors") -> np.ndarray:
    """FᵀF as a driver-side rank × rank array (a fixed-size summary)."""
    row = gram_vector(factors, rank, col).first()
    if row is None or row["g"] is None:
        return np.zeros((rank, rank))
    return np.asarray(row["g"], dtype=float).reshape(rank, rank)


def gramian_table(factors: DataFrame, rank: int, col: str = "factors") -> DataFrame:
    """FᵀF as rows (i, j, value); stays in Spark."""
    g = gram_vector(factors, rank, col)
    e = g.select(F.posexplode("g").alias("pos", "value"))
    return e.select(
        (F.col("pos") / rank).cast("int").alias("i"),
        F.pmod(F.col("pos"), F.lit(rank)).cast("int").alias("j"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
    )


def attach_factors(pairs: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Left-join both factor tables onto (user_id, song_id, …) pairs as ``x`` and ``y``."""
    u = users.select(F.col("id").alias("user_id"), F.col("factors").alias("x"))
    s = songs.select(F.col("id").alias("song_id"), F.col("factors").alias("y"))
    return pairs.join(u, "user_id", "left").join(s, "song_id", "left")


def score_col() -> F.Column:
    """x·y with an absent factor row scoring 0."""
    return F.coalesce(dot(F.col("x"), F.col("y")), F.lit(0.0))


def predict_pairs(pairs: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    scored = attach_factors(pairs.select("user_id", "song_id"), users, songs)
    return scored.select("user_id", "song_id", score_col().alias("score"))


def weighted_error(cells: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Per set (is_validation false, true): n_cells and mean (1 + r)·(x·y − 1)².

    Only stored cells count; an empty set has error 0.
    """
    spark = cells.sparkSession
    scored = attach_factors(cells.select("user_id", "song_id", "weight", "is_validation"), users, songs)
    err = (F.lit(1.0) + F.col("weight")) * F.pow(score_col() - F.lit(1.0), 2)
    agg = scored.groupBy("is_validation").agg(F.count("*").alias("n_cells"), F.avg(err).alias("error"))
    sets = spark.createDataFrame([(False,), (True,)], "is_validation boolean")
    out = sets.join(agg, "is_validation", "left")
    return out.select(
        "is_validation",
        F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
        F.coalesce("error", F.lit(0.0)).alias("error"),
    ).orderBy("is_validation")


def objective_terms(train: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Σ over training cells of (1 + r)(1 − x·y)² − (x·y)² (one row, ``cell_term``)."""
    scored = attach_factors(train.select("user_id", "song_id", "weight"), users, songs)
    d = score_col()
    term = (F.lit(1.0) + F.col("weight")) * F.pow(F.lit(1.0) - d, 2) - d * d
    return scored.agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("cell_term"))


def implicit_objective(
    train: DataFrame, users: DataFrame, songs: DataFrame, rank: int, reg: float
) -> float:
    """The implicit-feedback loss over every listener–song pair, without a cross join.

    L = Σ_all (1 + r)(p − x·y)² + reg·(‖X‖² + ‖Y‖²). Pairs without a training
    cell have r = 0 and p = 0, so they add (x·y)², and Σ_all (x·y)² is the
    Frobenius product of the two Gram matrices. What remains is a sum over
    training cells only.
    """
    gx = gramian(users, rank)
    gy = gramian(songs, rank)
    cell_term = objective_terms(train, users, songs).first()["cell_term"]
    return float(np.sum(gx * gy) + cell_term + reg * (np.trace(gx) + np.trace(gy)))
