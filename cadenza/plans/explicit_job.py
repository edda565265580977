"""Explicit ALS on the ratings panel, where every panel cell is observed.

The panel is every distinct rating user × every distinct rated song. A cell's
rating is its latest row (latest rated_at, then larger rating_id); a null
rating or a missing row is an observed 0, not a gap. Each half-step is

    y = (FᵀF + reg·n_fixed·I)⁻¹ · Σ r·f

over the fixed side F. All rows of one side share the left-hand matrix, so a
step is a join, a native per-id vector sum and one K × K matrix applied as a
column expression. The error over the whole panel uses the Gram identity
Σ_all (r − x·y)² = Σ_stored (r² − 2r·x·y) + ⟨XᵀX, YᵀY⟩, so the panel grid is
never built to score it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.vectors import dot, head, sum_vectors, zeros
from cadenza.operators.factors import attach_factors, gramian, score_col
from cadenza.session import save_table


@dataclass(frozen=True)
class ExplicitParams:
    rank: int = 10
    iterations: int = 5
    reg: float = 0.01


def panel_cells(ratings: DataFrame) -> DataFrame:
    """(user_id, song_id, rating): the latest row per cell, null read as 0."""
    latest = ratings.groupBy("user_id", "song_id").agg(
        F.max_by("rating", F.struct("rated_at", "rating_id")).alias("rating")
    )
    return latest.select("user_id", "song_id", F.coalesce("rating", F.lit(0.0)).alias("rating"))


def panel_ids(ratings: DataFrame, col: str) -> DataFrame:
    return ratings.select(F.col(col).alias("id")).distinct()


def stored_start(ids: DataFrame, stored: DataFrame, rank: int) -> DataFrame:
    """Leading ``rank`` stored factors of the given ids; ids without a row are zero."""
    s = stored.select(F.col("user_id").alias("id"), head(F.col("factors"), rank).alias("factors"))
    j = ids.join(s, "id", "left")
    return j.select("id", F.coalesce("factors", zeros(rank)).alias("factors"))


def _apply_matrix(v: F.Column, m: np.ndarray) -> F.Column:
    """m · v for a literal K × K matrix, as array expressions."""
    rows = [F.array(*[F.lit(float(x)) for x in m[k]]) for k in range(m.shape[0])]
    return F.array(*[dot(r, v) for r in rows])


def explicit_step(
    cells: DataFrame, fixed: DataFrame, gram: np.ndarray, solve_ids: DataFrame, side: str, reg: float, n_fixed: int
) -> DataFrame:
    """Ridge solve of every id of ``side`` against the ``fixed`` factors (id, factors) with Gram matrix ``gram``."""
    solve_col, fixed_col = ("song_id", "user_id") if side == "song" else ("user_id", "song_id")
    rank = len(gram)
    inv = np.linalg.inv(gram + reg * n_fixed * np.eye(rank))
    f = fixed.select(F.col("id").alias(fixed_col), F.col("factors").alias("f"))
    joined = cells.where(F.col("rating") != 0).join(f, fixed_col)
    rhs = sum_vectors(joined, [solve_col], F.col("f"), rank, "b", F.col("rating"))
    solved = solve_ids.join(rhs.withColumnRenamed(solve_col, "id"), "id", "left")
    b = F.coalesce(F.col("b"), zeros(rank))
    return solved.select("id", _apply_matrix(b, inv).alias("factors"))


def panel_rmse(cells: DataFrame, users: DataFrame, songs: DataFrame, gram_users: np.ndarray, gram_songs: np.ndarray, n_users: int, n_songs: int):
    """(sse, rmse, rmse_scaled) over every panel cell, absent cells observed as 0."""
    scored = attach_factors(cells.where(F.col("rating") != 0), users, songs)
    r = F.col("rating")
    stored = scored.agg(F.coalesce(F.sum(r * r - 2.0 * r * score_col()), F.lit(0.0))).first()[0]
    sse = max(float(stored + np.sum(gram_users * gram_songs)), 0.0)
    rmse = math.sqrt(sse / (n_songs * n_users)) if n_songs * n_users else 0.0
    return sse, rmse, n_users * rmse


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("rmse_scaled", T.DoubleType()),
        T.StructField("objective", T.DoubleType()),
    ]
)


def explicit_als(
    spark: SparkSession,
    ratings: DataFrame,
    start: Callable[[DataFrame], DataFrame],
    state: str,
    p: ExplicitParams = ExplicitParams(),
):
    """Alternate song and user solves; returns (history, users, songs, first_songs, first_users).

    ``start`` gives the panel's users (id) their starting factors. Factors are
    written after each half-step, and the history at the end. Its objective is
    Σ_all (r − x·y)² + reg·(n_users·‖Y‖² + n_songs·‖X‖²), which no step raises.
    """
    cells = save_table(panel_cells(ratings), f"{state}/cells")
    user_ids = save_table(panel_ids(ratings, "user_id"), f"{state}/panel_users")
    song_ids = save_table(panel_ids(ratings, "song_id"), f"{state}/panel_songs")
    n_users, n_songs = user_ids.count(), song_ids.count()
    users = save_table(start(user_ids), f"{state}/start_users")
    gram_users = gramian(users, p.rank)
    history, steps = [], []
    for t in range(1, p.iterations + 1):
        songs = save_table(explicit_step(cells, users, gram_users, song_ids, "song", p.reg, n_users), f"{state}/iter_{t}/songs")
        gram_songs = gramian(songs, p.rank)
        users = save_table(explicit_step(cells, songs, gram_songs, user_ids, "user", p.reg, n_songs), f"{state}/iter_{t}/users")
        gram_users = gramian(users, p.rank)
        steps.append((songs, users))
        sse, rmse, scaled = panel_rmse(cells, users, songs, gram_users, gram_songs, n_users, n_songs)
        objective = sse + p.reg * (n_users * np.trace(gram_songs) + n_songs * np.trace(gram_users))
        history.append((t, rmse, scaled, float(objective)))
    hist = save_table(spark.createDataFrame(history, HISTORY_SCHEMA), f"{state}/history").orderBy("iteration")
    save_table(songs, f"{state}/final/songs")
    save_table(users, f"{state}/final/users")
    return hist, users, songs, *steps[0]
