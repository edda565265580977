"""Implicit-feedback ALS half-step (Hu, Koren and Volinsky, 2008).

For every id on the solving side (songs, or listeners):

    x = (FᵀF + Σ_{c∈N(x)} r_c·f_c·f_cᵀ + λI)⁻¹ · Σ_{c∈N(x)} (1 + r_c)·f_c

where F holds *all* factor rows of the fixed side and N(x) the id's training
cells. λ is not scaled by the number of cells.

Cells never meet their factors in a join, which would copy a vector for every
cell. The cells are cut into blocks by the id to solve, once per fit, and a
routing table says which blocks hold cells of each fixed id. A half-step then

1. sums ``FᵀF`` as a rank × rank aggregate (``gramian``),
2. sends each fixed factor once to every block that needs it, and the cells
   (two numbers each, in one row for each id) to their block, sorted by id behind the factors,
3. walks each block's cells, looks their factors up, and solves one rank × rank
   system per id.

An id with more than ``max_group_rows`` cells (a hit song can hold a third of
all) is spread over several blocks. Their partial systems, and only those, are
summed by a JVM vector aggregate and then solved. At most a million ids qualify,
which bounds the table of heavy ids before it is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.vectors import head, vector_sum_agg, zeros
from cadenza.operators.factors import factor_matrix, gramian
from cadenza.session import new_run_dir, path_exists, save_table

SIDES = {"song": ("song_id", "user_id"), "user": ("user_id", "song_id")}

_MAX_HEAVY_IDS = 1_000_000
# Cells of a block, on average; its factors are at most as many.
_BLOCK_CELLS = 1 << 18
# Cells whose factors a task looks up at once.
_PIECE_CELLS = 1 << 16

_DOUBLES = T.ArrayType(T.DoubleType())
_STEP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("split", T.BooleanType()),
        T.StructField("factors", _DOUBLES),
        T.StructField("a", _DOUBLES),
        T.StructField("b", _DOUBLES),
    ]
)
FACTOR_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("factors", _DOUBLES)])


def list_column(rows: np.ndarray, valid: np.ndarray | None = None) -> pa.Array:
    """A 2-D array as an Arrow list<double> column, null where ``valid`` is False."""
    n, width = rows.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    values = pa.array(np.ascontiguousarray(rows, dtype=np.float64).ravel())
    if valid is None:
        return pa.ListArray.from_arrays(offsets, values)
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~valid))


@dataclass(frozen=True)
class Routing:
    """Training cells cut into blocks by the id to solve, and the blocks that need each fixed id."""

    cells: DataFrame  # block, id, split, and lists of fixed ids and weights
    routes: DataFrame  # fixed, block
    blocks: int
    any_split: bool


def heavy_ids(train: DataFrame, solve_col: str, max_group_rows: int) -> DataFrame:
    """(id, parts) for ids with more than the group bound of training cells."""
    counts = train.groupBy(solve_col).agg(F.count("*").alias("n"))
    bound = max(max_group_rows, math.ceil(train.count() / _MAX_HEAVY_IDS))
    return counts.where(F.col("n") > bound).select(F.col(solve_col), F.ceil(F.col("n") / F.lit(bound)).cast("int").alias("parts"))


def route(train: DataFrame, side: str, folder: str, max_group_rows: int = _BLOCK_CELLS, by: tuple[str, ...] = ()) -> Routing:
    """Cut ``train`` into blocks for the steps of ``side``; tables already written to ``folder`` are used again.

    An id has one row in a block, or one for each value of the columns ``by``.
    """
    spark = train.sparkSession
    solve_col, fixed_col = SIDES[side]
    if not path_exists(spark, f"{folder}/routes/_SUCCESS"):
        blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(train.count() / _BLOCK_CELLS))
        heavy = heavy_ids(train, solve_col, max_group_rows)
        part = F.pmod(F.xxhash64(fixed_col), F.coalesce("parts", F.lit(1)))
        cells = train.join(F.broadcast(heavy), solve_col, "left").select(
            F.pmod(F.xxhash64(solve_col, part), F.lit(blocks)).cast("int").alias("block"),
            F.col(solve_col).alias("id"),
            F.col(fixed_col).alias("fixed"),
            "weight",
            F.col("parts").isNotNull().alias("split"),
            *by,
        )
        rows = cells.groupBy("block", "id", "split", *by).agg(F.collect_list(F.struct("fixed", "weight")).alias("cell"))
        rows = rows.select("block", "id", "split", *by, F.col("cell.fixed").alias("fixed"), F.col("cell.weight").alias("weight"))
        save_table(save_table(rows, f"{folder}/cells").select(F.explode("fixed").alias("fixed"), "block").distinct(), f"{folder}/routes")
    cells, routes = spark.read.parquet(f"{folder}/cells"), spark.read.parquet(f"{folder}/routes")
    last, split = cells.agg(F.max("block"), F.max("split")).first()
    return Routing(cells, routes, (last or 0) + 1, bool(split))


def rows_with_factors(batches, rank: int):
    """The rows of one block, sorted by id behind the block's factors: (rows, cells of each, fixed ids, factors of each cell).

    A fixed id without factors is the zero vector. Several rows come at once, up to ``_PIECE_CELLS`` cells.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    ids, factors = np.zeros(0, np.int64), np.zeros((0, rank))
    for batch in batches:
        n_factors = batch.column("id").null_count
        if n_factors:
            sent = batch.slice(0, n_factors)
            found.append((sent.column("fixed").flatten().to_numpy(), factor_matrix(sent, "factors", rank)))
            batch = batch.slice(n_factors)
        if not batch.num_rows:
            continue
        if found:
            ids, factors = (np.concatenate(c) for c in zip(*found))
            order = np.argsort(ids, kind="stable")
            ids, factors, found = ids[order], factors[order], []
        lengths = batch.column("fixed").value_lengths().to_numpy()
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(lengths):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] - lengths[start] + _PIECE_CELLS, side="right")))
            rows = batch.slice(start, stop - start)
            fixed = rows.column("fixed").flatten().to_numpy()
            if len(ids):
                at = np.minimum(np.searchsorted(ids, fixed), len(ids) - 1)
                f = factors[at]
                f[ids[at] != fixed] = 0
            else:
                f = np.zeros((len(fixed), rank))
            yield rows, lengths[start:stop], fixed, f
            start = stop


def with_factors(batches, rank: int):
    """``rows_with_factors`` cell by cell: batches of (id, fixed, weight, split), each with its factors."""
    for rows, lengths, fixed, f in rows_with_factors(batches, rank):
        each = lambda c: pa.array(np.repeat(rows.column(c).to_numpy(zero_copy_only=False), lengths))
        yield pa.RecordBatch.from_arrays([each("id"), pa.array(fixed), rows.column("weight").flatten(), each("split")], names=["id", "fixed", "weight", "split"]), f


def _accumulate(rank: int, base: np.ndarray | None):
    """Arrow function over one block: solved ids, or the systems of split ones.

    With ``base`` None nothing is solved, and every id returns its system.
    """

    def run(batches):
        open_ = None  # id, split, a, b of the id that the last batch ended in
        done: list = []

        def flush() -> pa.RecordBatch:
            solved = np.array([not split and base is not None for _, split, _, _ in done], dtype=bool)
            a, b = np.stack([d[2] for d in done]), np.stack([d[3] for d in done])
            x = np.zeros_like(b)
            if solved.any():
                x[solved] = np.linalg.solve(base + a[solved], b[solved][:, :, None])[:, :, 0]
            columns = [pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.bool_())]
            columns += [list_column(x, solved), list_column(a.reshape(len(done), -1), ~solved), list_column(b, ~solved)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=_STEP_SCHEMA.names)

        for batch, f in with_factors(batches, rank):
            solve, r = batch.column("id").to_numpy(), batch.column("weight").to_numpy()
            split = batch.column("split").to_numpy(zero_copy_only=False)
            weighted = f * r[:, None]
            starts = np.flatnonzero(np.r_[True, solve[1:] != solve[:-1]])
            sums = np.add.reduceat(f + weighted, starts)
            for i, (s, e) in enumerate(zip(starts, np.r_[starts[1:], len(solve)])):
                a, b = weighted[s:e].T @ f[s:e], sums[i]
                if open_ is not None and open_[0] == solve[s]:
                    open_ = (open_[0], open_[1], open_[2] + a, open_[3] + b)
                    continue
                if open_ is not None:
                    done.append(open_)
                open_ = (int(solve[s]), bool(split[s]), a, b)
            if len(done) >= 1024:
                yield flush()
        if open_ is not None:
            done.append(open_)
            yield flush()

    return run


def few_to_solve(spark, train: DataFrame, side: str, rank: int, most: float = math.inf) -> bool:
    """Whether partial systems of every id in every partition are fewer numbers than the factors of every cell, and the ids at most ``most``."""
    cells, ids = train.agg(F.count("*"), F.count_distinct(SIDES[side][0])).first()
    return ids <= most and ids * int(spark.conf.get("spark.sql.shuffle.partitions")) * (rank + 1) < cells


def in_pieces(batches, cells: int = _PIECE_CELLS):
    """Rows with lists of cells, about ``cells`` at once: (rows, row of each cell, fixed ids, weights), cells sorted by fixed id."""
    for batch in batches:
        ends = np.cumsum(batch.column("fixed").value_lengths().to_numpy(), dtype=np.int64)
        cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, cells))
        for start, stop in zip(cuts, [*cuts[1:], len(ends)]):
            rows = batch.slice(start, stop - start)
            if rows.num_rows:
                fixed, weight = (rows.column(c).flatten().to_numpy() for c in ("fixed", "weight"))
                order = np.argsort(fixed, kind="stable")
                owner = np.repeat(np.arange(rows.num_rows), rows.column("fixed").value_lengths().to_numpy())
                yield rows, owner[order], fixed[order], weight[order]


def _partial_systems(rank: int):
    """Arrow function over rows of a fixed id, its factors ``x`` and its cells: the sums of each id to solve."""

    def run(batches):
        sums: dict[int, np.ndarray] = {}

        def flush() -> pa.RecordBatch:
            all_sums = np.stack(list(sums.values()))
            columns = [pa.array(list(sums), pa.int64()), list_column(all_sums[:, :-1].reshape(len(sums), -1)), list_column(all_sums[:, -1])]
            sums.clear()
            return pa.RecordBatch.from_arrays(columns, names=["id", "a", "b"])

        for rows, owner, solve, r in in_pieces(batches, 4 * _PIECE_CELLS):
            x = factor_matrix(rows, "x", rank)
            starts = np.flatnonzero(np.r_[True, solve[1:] != solve[:-1]])
            for s, e in zip(starts, np.r_[starts[1:], len(solve)]):
                f = x[owner[s:e]]
                weighted = f * r[s:e, None]
                system = np.vstack([weighted.T @ f, (f + weighted).sum(axis=0)])
                known = sums.get(solve[s])
                sums[solve[s]] = system if known is None else known + system
                if len(sums) >= 4096:
                    yield flush()
        if sums:
            yield flush()

    return run


def step_by_fixed(cells: Routing, fixed: DataFrame, out_path: str, rank: int, reg: float, gram: np.ndarray) -> DataFrame:
    """``implicit_step`` for few ids with many cells each, from cells routed by the fixed side.

    Every fixed factor stays with its own cells; partial systems are summed instead.
    """
    x = fixed.select("id", head(F.col("factors"), rank).alias("x"))
    rows = cells.cells.join(x, "id", "left").select("fixed", "weight", F.coalesce("x", zeros(rank)).alias("x"))
    parts = rows.mapInArrow(_partial_systems(rank), "id long, a array<double>, b array<double>")
    summed = _summed(parts.withColumn("split", F.lit(True)))
    return save_table(summed.mapInArrow(_solve_heavy(rank, gram + reg * np.eye(rank)), FACTOR_SCHEMA), out_path)


def _solve_heavy(rank: int, base: np.ndarray):
    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            a = factor_matrix(batch, "a", rank * rank).reshape(-1, rank, rank)
            b = factor_matrix(batch, "b", rank)
            x = np.linalg.solve(base[None, :, :] + a, b[:, :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), list_column(x)], names=["id", "factors"]
            )

    return run


def in_blocks(routing: Routing, fixed: DataFrame, rank: int) -> DataFrame:
    """Every block's factors, once each, then its cells sorted by id."""
    sent = fixed.select(F.col("id").alias("fixed"), head(F.col("factors"), rank).alias("factors")).join(routing.routes, "fixed").withColumn("fixed", F.array("fixed"))
    rows = routing.cells.unionByName(sent, allowMissingColumns=True).repartitionById(routing.blocks, "block")
    # Rows without an id, the factors, come first.
    return rows.sortWithinPartitions(F.asc_nulls_first("id")).drop("block")


def _systems(routing: Routing, fixed: DataFrame, rank: int, base: np.ndarray | None) -> DataFrame:
    return in_blocks(routing, fixed, rank).mapInArrow(_accumulate(rank, base), _STEP_SCHEMA)


def _summed(parts: DataFrame) -> DataFrame:
    return parts.where("split").groupBy("id").agg(vector_sum_agg(F.col("a")).alias("a"), vector_sum_agg(F.col("b")).alias("b"))


def normal_equations(train: DataFrame, fixed: DataFrame, side: str, folder: str, rank: int = 40, max_group_rows: int = _BLOCK_CELLS) -> DataFrame:
    """Per id of ``side``: a = Σ r·f·fᵀ (rank² values, row-major) and b = Σ (1 + r)·f."""
    routing = route(train, side, folder, max_group_rows)
    parts = _systems(routing, fixed, rank, None)
    whole = parts.where("not split").select("id", "a", "b")
    return whole.unionByName(_summed(parts)) if routing.any_split else whole


def implicit_step(
    train: DataFrame,
    fixed: DataFrame,
    side: str,
    out_path: str,
    rank: int = 40,
    reg: float = 0.8,
    max_group_rows: int = _BLOCK_CELLS,
    routing: Routing | None = None,
    gram: np.ndarray | None = None,
) -> DataFrame:
    """Solve every id of ``side`` ('song' or 'user') against the ``fixed`` factors.

    ``train`` has (user_id, song_id, weight); ``fixed`` has (id, factors) for the
    other side, absent ids being zero. ``routing`` and ``gram`` (FᵀF) may pass
    what is already known. The result (id, factors) is written to ``out_path``
    and read back; ids without training cells have the zero vector and are absent.
    """
    spark = train.sparkSession
    if gram is None:
        gram = gramian(fixed.select(head(F.col("factors"), rank).alias("factors")), rank)
    if routing is None:
        folder = new_run_dir(spark, "routing")
        if few_to_solve(spark, train, side, rank):
            return step_by_fixed(route(train, "user" if side == "song" else "song", folder, max_group_rows), fixed, out_path, rank, reg, gram)
        routing = route(train, side, folder, max_group_rows)
    base = gram + reg * np.eye(rank)
    parts = _systems(routing, fixed, rank, base)
    if not routing.any_split:
        return save_table(parts.select("id", "factors"), out_path)
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    solved = _summed(parts).mapInArrow(_solve_heavy(rank, base), FACTOR_SCHEMA)
    result = save_table(parts.where("not split").select("id", "factors").unionByName(solved), out_path)
    parts.unpersist()
    return result


def _errors(rank: int):
    def run(batches):
        sums = np.zeros((2, 3))
        for rows, lengths, _, f in rows_with_factors(batches, rank):
            score = np.einsum("ij,ij->i", np.repeat(factor_matrix(rows, "x", rank), lengths, axis=0), f)
            error = (1 + rows.column("weight").flatten().to_numpy()) * (score - 1) ** 2
            held = np.repeat(rows.column("is_validation").to_numpy(zero_copy_only=False).astype(int), lengths)
            for i, column in enumerate((np.ones(len(held)), error, error - score * score)):
                sums[:, i] += np.bincount(held, column, 2)
        yield pa.RecordBatch.from_arrays([pa.array([False, True]), *(pa.array(c) for c in sums.T)], names=["is_validation", "n", "error", "term"])

    return run


def errors_and_objective(cells: Routing, users: DataFrame, songs: DataFrame, rank: int, reg: float, grams: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[float, float, float]:
    """(training error, validation error, implicit loss) from one pass over all cells, routed by user and ``is_validation``.

    A listener's factors travel with their row of cells, a song's once to every block.
    The all-pairs part of the loss comes from the two Gram matrices.
    """
    x = users.select("id", head(F.col("factors"), rank).alias("x"))
    known = replace(cells, cells=cells.cells.join(x, "id", "left").withColumn("x", F.coalesce("x", zeros(rank))))
    sums = in_blocks(known, songs, rank).mapInArrow(_errors(rank), "is_validation boolean, n double, error double, term double")
    found = {r["is_validation"]: r for r in sums.groupBy("is_validation").agg(*[F.sum(c).alias(c) for c in ("n", "error", "term")]).collect()}
    train, held = (found[v]["error"] / found[v]["n"] if v in found and found[v]["n"] else 0.0 for v in (False, True))
    gx, gy = grams if grams is not None else (gramian(users, rank), gramian(songs, rank))
    term = found[False]["term"] if found else 0.0
    return train, held, float(np.sum(gx * gy) + term + reg * (np.trace(gx) + np.trace(gy)))
