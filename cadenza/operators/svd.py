"""Truncated SVD of the training matrix R (listeners × songs, uncentred).

Exact route: for catalogues up to a few thousand songs RᵀR is accumulated on
Spark (each listener's sparse row adds its outer product to a dense per-task
accumulator; rows of the partial matrices are summed by a JVM vector
aggregate), eigendecomposed on the driver (a fixed n_songs² summary), and the
listener side is recovered by a join and a sum, U = R·V·Σ⁻¹. No pair of cells
is ever emitted as a row. Wider catalogues take ``block_lanczos``, where every
matrix with a row per song or listener is a Spark table and the driver holds
only products of such tables, a few hundred rows square.

Approximate route, for wide catalogues: randomized block subspace iteration
(Halko, Martinsson and Tropp, 2011). Every orthonormalisation is a Cholesky QR on
an l × l Gram matrix. Nothing of size n_songs² is formed.

Products with R and Rᵀ keep each listener's cells in one row, so that no vector is
shuffled for every cell: R·M sends a song's vector once to each block of listeners,
and Rᵀ·M adds up the listeners' vectors by song before the sums are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.vectors import normal_factors, sum_vectors, vector_sum_agg
from cadenza.operators.factors import factor_matrix, gramian
from cadenza.operators.implicit import Routing, in_blocks, in_pieces, list_column, route, rows_with_factors
from cadenza.session import new_run_dir, save_table

DENSE_GRAM_SONGS = 4096
_ZERO_RTOL = 1e-6


def _partial_column_gram(n_songs: int):
    def run(batches):
        acc = np.zeros((n_songs, n_songs))
        cur_user, idx, val = None, [], []

        def add(ix, vx):
            ix = np.asarray(ix, dtype=np.int64)
            vx = np.asarray(vx, dtype=float)
            acc[np.ix_(ix, ix)] += np.outer(vx, vx)

        for batch in batches:
            users = batch.column("user_id").to_numpy(zero_copy_only=False)
            songs = batch.column("song_id").to_numpy(zero_copy_only=False) - 1
            w = batch.column("weight").to_numpy(zero_copy_only=False)
            n = len(users)
            if n == 0:
                continue
            change = np.ones(n, dtype=bool)
            change[1:] = users[1:] != users[:-1]
            starts = np.flatnonzero(change)
            ends = np.append(starts[1:], n)
            for s, e in zip(starts, ends):
                if cur_user is not None and users[s] == cur_user:
                    idx.extend(songs[s:e])
                    val.extend(w[s:e])
                    continue
                if cur_user is not None:
                    add(idx, val)
                cur_user, idx, val = users[s], list(songs[s:e]), list(w[s:e])
        if cur_user is not None:
            add(idx, val)
        rows = np.flatnonzero(acc.any(axis=1))
        if len(rows):
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.astype(np.int32)), list_column(acc[rows])], names=["i", "g"]
            )

    return run


def column_gram(train: DataFrame, n_songs: int) -> np.ndarray:
    """RᵀR (n_songs × n_songs) for a catalogue small enough to hold densely."""
    by_user = (
        train.select("user_id", "song_id", "weight")
        .repartition("user_id")
        .sortWithinPartitions("user_id")
    )
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("g", T.ArrayType(T.DoubleType()))])
    parts = by_user.mapInArrow(_partial_column_gram(n_songs), schema)
    rows = parts.groupBy("i").agg(vector_sum_agg(F.col("g")).alias("g")).collect()
    g = np.zeros((n_songs, n_songs))
    for r in rows:
        g[r["i"]] = r["g"]
    return g


def _fix_signs(v: np.ndarray) -> np.ndarray:
    """Make the largest-magnitude entry of each column positive."""
    pick = np.argmax(np.abs(v), axis=0)
    signs = np.sign(v[pick, np.arange(v.shape[1])])
    signs[signs == 0] = 1.0
    return v * signs


def top_singular(gram: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """σ (descending) and V from the eigendecomposition of RᵀR."""
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(vals)[::-1][:rank]
    sigma = np.sqrt(np.clip(vals[order], 0.0, None))
    v = _fix_signs(vecs[:, order])
    if len(sigma) and sigma[0] > 0:
        small = sigma < _ZERO_RTOL * sigma[0]
        sigma[small] = 0.0
    return sigma, v


def _song_rows(spark: SparkSession, m: np.ndarray, present: np.ndarray) -> DataFrame:
    """Rows (song_id, v) of a driver-side n_songs × k matrix, for songs present."""
    table = pa.table({"song_id": pa.array(present + 1, type=pa.int64()), "v": list_column(m[present])})
    return spark.createDataFrame(table, "song_id long, v array<double>")


def svd_model(
    train: DataFrame, n_songs: int, rank: int = 40
) -> tuple[np.ndarray, DataFrame, DataFrame]:
    """σ, user factors U and song factors V·Σ of the rank-``rank`` truncated SVD.

    Songs and users without training cells have zero vectors and are absent.
    Requires rank < n_songs.
    """
    if rank >= n_songs:
        raise ValueError("rank must be below the number of songs")
    if n_songs > DENSE_GRAM_SONGS:
        cells = route(train, "user", new_run_dir(train.sparkSession, "svd-cells"))
        sigma, v = block_lanczos(train, n_songs, rank, cells=cells)
        songs = _times(v, "id", "m", np.diag(sigma)).withColumnRenamed("m", "factors")
        users = _times(_by_user(cells, v, rank), "id", "m", np.diag(_inverse(sigma))).withColumnRenamed("m", "factors")
        return sigma, users, songs
    g = column_gram(train, n_songs)
    sigma, v = top_singular(g, rank)
    present = np.flatnonzero(np.diag(g) > 0)
    v_rows = _song_rows(train.sparkSession, v, present)
    songs = _song_rows(train.sparkSession, v * sigma, present).select(F.col("song_id").alias("id"), F.col("v").alias("factors"))
    return sigma, _left_vectors(train, v_rows, sigma), songs


def _inverse(sigma: np.ndarray) -> np.ndarray:
    return np.where(sigma > 0, 1.0 / np.where(sigma > 0, sigma, 1.0), 0.0)


def _left_vectors(train: DataFrame, v: DataFrame, sigma: np.ndarray) -> DataFrame:
    """U = R·V·Σ⁻¹ as (id, factors), for a ``v`` small enough to broadcast; directions with σ = 0 are zero.

    The cells are dealt by listener before they meet their vectors, so only cells are shuffled.
    """
    contrib = train.select("user_id", "song_id", "weight").repartition("user_id").join(F.broadcast(v), "song_id")
    sums = sum_vectors(contrib, ["user_id"], F.col("v"), len(sigma), "s", F.col("weight"))
    inv_lit = F.array(*[F.lit(float(x)) for x in _inverse(sigma)])
    return sums.select(F.col("user_id").alias("id"), F.zip_with("s", inv_lit, lambda a, b: a * b).alias("factors"))


# ---------------------------------------------------------------- approximate


def _right_multiply(m: np.ndarray, col: str, out: str):
    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = factor_matrix(batch, col, m.shape[0])
            cols = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != col]
            names = [n for n in batch.schema.names if n != col]
            yield pa.RecordBatch.from_arrays(cols + [list_column(x @ m)], names=names + [out])

    return run


def _times(df: DataFrame, key: str, col: str, m: np.ndarray) -> DataFrame:
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField(col, T.ArrayType(T.DoubleType()))])
    return df.select(key, col).mapInArrow(_right_multiply(m, col, col), schema)


def _orthonormalize(df: DataFrame, key: str, col: str, width: int, path: str, passes: int = 1, floor: float = 0.0) -> tuple[DataFrame, int]:
    """Make the columns of a tall table orthonormal (eigen-QR, ``passes`` times).

    Q = Y·V·Λ^(−1/2) from the eigendecomposition YᵀY = VΛVᵀ of an l × l Gram
    matrix; directions with a negligible eigenvalue, or one up to ``floor``, are dropped,
    so a rank-deficient block shrinks instead of failing. Returns (Q, its width).
    """
    for i in range(passes):
        g = gramian(df.select(F.col(col).alias("factors")), width)
        vals, vecs = np.linalg.eigh(g)
        keep = vals > max(1e-12 * vals.max(), 1e-300, floor)
        m = vecs[:, keep] / np.sqrt(vals[keep])[None, :]
        df = save_table(_times(df, key, col, m), f"{path}-{i}")
        width = int(keep.sum())
    return df, width


def _sums_by_user(width: int):
    """Arrow function over one block of listeners: Σ weight·m over the cells of each row."""

    def run(batches):
        for rows, lengths, _, m in rows_with_factors(batches, width):
            m *= rows.column("weight").flatten().to_numpy()[:, None]
            sums = np.add.reduceat(m, np.cumsum(lengths, dtype=np.int64) - lengths)
            yield pa.RecordBatch.from_arrays([rows.column("id"), list_column(sums)], names=["id", "m"])

    return run


def _by_user(cells: Routing, table: DataFrame, width: int) -> DataFrame:
    """R·M for a table M of songs (id, m), as (id, m) of the listeners."""
    blocks = in_blocks(cells, table.select("id", F.col("m").alias("factors")), width)
    sums = blocks.mapInArrow(_sums_by_user(width), "id long, m array<double>")
    return sum_vectors(sums, ["id"], F.col("m"), width, "m") if cells.any_split else sums


def _sums_by_song(width: int):
    """Arrow function over rows of a listener's ``m`` and cells: Σ weight·m of each song, for many cells at once."""

    def run(batches):
        for rows, owner, song, weight in in_pieces(batches):
            starts = np.flatnonzero(np.r_[True, song[1:] != song[:-1]])
            sums = np.add.reduceat(factor_matrix(rows, "m", width)[owner] * weight[:, None], starts)
            yield pa.RecordBatch.from_arrays([pa.array(song[starts]), list_column(sums)], names=["id", "m"])

    return run


def _by_song(cells: Routing, table: DataFrame, width: int) -> DataFrame:
    """Rᵀ·M for a table M of listeners (id, m), as (id, m) of the songs."""
    rows = cells.cells.join(table.select("id", "m"), "id").select("fixed", "weight", "m")
    return sum_vectors(rows.mapInArrow(_sums_by_song(width), "id long, m array<double>"), ["id"], F.col("m"), width, "m")


def approx_svd(
    train: DataFrame,
    n_songs: int,
    rank: int = 40,
    oversample: int = 40,
    power_iterations: int = 4,
    seed: int = 7,
    work: str | None = None,
) -> tuple[np.ndarray, DataFrame]:
    """σ (descending) and V as a table (id = song_id, m = the rank values of its row)."""
    spark = train.sparkSession
    n_users = train.select("user_id").distinct().count()
    width = min(rank + oversample, n_songs, max(n_users, 1))
    omega = spark.range(1, n_songs + 1).select(
        F.col("id"), normal_factors(F.col("id"), width, seed).alias("m")
    )
    work = work or new_run_dir(spark, "approx-svd")
    cells = route(train, "user", f"{work}/routing")
    q, width = _orthonormalize(_by_user(cells, omega, width), "id", "m", width, f"{work}/q0")
    for it in range(power_iterations):
        z, width = _orthonormalize(_by_song(cells, q, width), "id", "m", width, f"{work}/z{it}")
        last = 2 if it == power_iterations - 1 else 1
        q, width = _orthonormalize(
            _by_user(cells, z, width), "id", "m", width, f"{work}/q{it + 1}", last
        )
    z = save_table(_by_song(cells, q, width), f"{work}/z")  # Z = RᵀQ, so B = Zᵀ
    bbt = gramian(z.select(F.col("m").alias("factors")), width)
    vals, vecs = np.linalg.eigh(bbt)
    order = np.argsort(vals)[::-1][: min(rank, width)]
    sigma = np.sqrt(np.clip(vals[order], 0.0, None))
    u_small = vecs[:, order]
    inv = np.where(sigma > 0, 1.0 / np.where(sigma > 0, sigma, 1.0), 0.0)
    v = _times(z, "id", "m", u_small * inv[None, :])
    return sigma, v


# ---------------------------------------------------------------- wide catalogues


def block_lanczos(
    train: DataFrame, n_songs: int, rank: int, tol: float = 1e-7, max_width: int = 480, max_steps: int = 100, seed: int = 7,
    cells: Routing | None = None,
) -> tuple[np.ndarray, DataFrame]:
    """σ (descending) and V (id = song_id, m) by block Lanczos on A = RᵀR.

    The table ``space`` has a row per song: its entries ``q`` in an orthonormal
    basis Q, and ``a`` in A·Q. One Gram matrix of both gives the best vectors
    within Q and their residuals ‖A·v − σ²·v‖. While one is above ``tol``·σ₁², a
    step adds what A makes of the newest columns beyond Q: a product with R, and one
    with Rᵀ. A basis of ``max_width`` columns is cut back to its best. ``cells`` may
    pass ``train`` routed by listener.
    """
    work = new_run_dir(train.sparkSession, "lanczos")
    cells = cells or route(train, "user", f"{work}/routing")

    def image(block: DataFrame, width: int) -> DataFrame:
        return _by_song(cells, _by_user(cells, block, width), width)

    newest = min(rank + 8, n_songs)
    draws = train.sparkSession.range(1, n_songs + 1).select("id", normal_factors(F.col("id"), newest, seed).alias("m"))
    block, newest = _orthonormalize(image(draws, newest), "id", "m", newest, f"{work}/start", 2)
    space, size = block.select("id", F.array().cast("array<double>").alias("q"), F.array().cast("array<double>").alias("a")), 0
    for step in range(max_steps):
        if newest:
            added = block.join(image(block, newest).withColumnRenamed("m", "am"), "id")
            space = save_table(space.join(added, "id").select("id", F.concat("q", "m").alias("q"), F.concat("a", "am").alias("a")), f"{work}/space-{step}")
            size += newest
        g = gramian(space.select(F.concat("q", "a").alias("factors")), 2 * size)
        values, vectors = np.linalg.eigh((g[:size, size:] + g[size:, :size]) / 2)
        values, vectors = values[::-1], vectors[:, ::-1]
        best = vectors[:, :rank]
        residuals = np.einsum("ik,ij,jk->k", best, g[size:, size:], best) - values[:rank] ** 2
        if not newest or residuals.max() <= (tol * values[0]) ** 2:
            break
        if size + newest > max_width:
            lead = np.kron(np.eye(2), vectors[:, : rank + 8])
            size = newest = lead.shape[1] // 2
            cut = _times(space.select("id", F.concat("q", "a").alias("m")), "id", "m", lead)
            space = save_table(cut.select("id", F.slice("m", 1, size).alias("q"), F.slice("m", size + 1, size).alias("a")), f"{work}/cut-{step}")
            g = lead.T @ g @ lead
        # A·(newest columns) without its part in Q; cleaned twice, for the first time leaves rounding errors.
        beyond = np.vstack([-g[:size, 2 * size - newest :], np.eye(size)[:, size - newest :]])
        least = 1e-24 * np.trace(g[size:, size:])
        rest = _times(space.select("id", F.concat("q", "a").alias("m")), "id", "m", beyond)
        block, newest = _orthonormalize(rest, "id", "m", newest, f"{work}/rest-{step}", floor=least)
        if newest:
            beside = space.join(block, "id").select("id", F.concat("q", "m").alias("m"))
            again = gramian(beside.select(F.col("m").alias("factors")), size + newest)
            rest = _times(beside, "id", "m", np.vstack([-again[:size, size:], np.eye(newest)]))
            block, newest = _orthonormalize(rest, "id", "m", newest, f"{work}/block-{step}")
    sigma, v = np.zeros(rank), np.zeros((size, rank))
    sigma[: len(values[:rank])] = np.sqrt(np.clip(values[:rank], 0, None))
    sigma[sigma < _ZERO_RTOL * sigma[0]] = 0.0
    v[:, : best.shape[1]] = best
    return sigma, save_table(_times(space.select("id", F.col("q").alias("m")), "id", "m", v * (sigma > 0)), f"{work}/v")
