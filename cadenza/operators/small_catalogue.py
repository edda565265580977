"""Implicit ALS iterations for a catalogue whose factors fit in every task.

With few songs and many listeners, what has to move is the songs' side. Every
listener's cells stay in one stored row, and each task gets all song factors. One
pass over the listeners then does the work of a whole iteration but the solving of
the songs: it solves the listener, scores their training and held-out cells, and
adds the new factors to the songs' next systems. No cell and no listener's
factors are shuffled; a task returns one partial system for each song.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.vectors import head, zeros
from cadenza.operators.factors import factor_matrix
from cadenza.operators.implicit import FACTOR_SCHEMA, _solve_heavy, _summed, list_column
from cadenza.session import save_table

# Their factors take 5 MB at rank 40.
MAX_SONGS = 1 << 14
_PIECE_CELLS = 1 << 17
_FILE_CELLS = 1 << 24
_OPEN_SYSTEMS = 4096
# A listener has factors. A song has its part of a system in ``a`` and ``b``. Without an id come the
# listeners' Gram matrix in ``a`` and the sums of the errors in ``b``.
_PASS_SCHEMA = "id long, factors array<double>, a array<double>, b array<double>"


def listener_rows(split: DataFrame) -> DataFrame:
    """One row for each listener: lists of the songs and weights of their training cells and of their held-out ones."""
    cell = F.struct("song_id", "weight")
    # Every file becomes a task that returns a system for each song: two for each core, more only for very many cells.
    files = max(2 * split.sparkSession.sparkContext.defaultParallelism, split.count() // _FILE_CELLS)
    lists = split.repartition(files, "user_id").groupBy("user_id").agg(
        F.collect_list(F.when(~F.col("is_validation"), cell)).alias("train"), F.collect_list(F.when(F.col("is_validation"), cell)).alias("held")
    )
    names = {"fixed": "train.song_id", "weight": "train.weight", "held": "held.song_id", "held_weight": "held.weight"}
    return lists.select(F.col("user_id").alias("id"), *[F.col(c).alias(name) for name, c in names.items()])


def _pieces(batches):
    """Slices of the rows with about ``_PIECE_CELLS`` training cells each, or fewer if the listeners have few."""
    for batch in batches:
        ends = np.cumsum(np.maximum(batch.column("fixed").value_lengths().to_numpy(), 64), dtype=np.int64)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, _PIECE_CELLS)))
        for start, stop in zip([0, *cuts[1:]], [*cuts[1:], len(ends)]):
            if stop > start:
                yield batch.slice(start, stop - start)


class _Sums:
    """What a task adds up over its listeners."""

    def __init__(self, rank: int):
        self.rank, self.systems = rank, {}
        self.gram, self.errors = np.zeros((rank, rank)), np.zeros((2, 3))

    def add_listeners(self, x: np.ndarray, owner: np.ndarray, song: np.ndarray, r: np.ndarray) -> None:
        """Add listeners' factors to the systems of the songs that they played."""
        self.gram += x.T @ x
        order = np.argsort(song, kind="stable")
        owner, song, r = owner[order], song[order], r[order]
        starts = np.flatnonzero(np.r_[True, song[1:] != song[:-1]]) if len(song) else []
        for s, e in zip(starts, [*starts[1:], len(song)]):
            f = x[owner[s:e]]
            weighted = f * r[s:e, None]
            system = np.vstack([weighted.T @ f, (f + weighted).sum(axis=0)])
            if song[s] in self.systems:
                self.systems[song[s]] += system
            else:
                self.systems[song[s]] = system

    def add_errors(self, held: int, x: np.ndarray, f: np.ndarray, r: np.ndarray) -> None:
        score = np.einsum("ij,ij->i", x, f)
        error = (1 + r) * (score - 1) ** 2
        self.errors[held] += len(r), error.sum(), (error - score * score).sum()

    def flush(self) -> pa.RecordBatch:
        both = np.stack(list(self.systems.values()))
        ids = pa.array(list(self.systems), pa.int64())
        self.systems = {}
        return _batch(ids, None, both[:, :-1].reshape(len(both), -1), both[:, -1])

    def rest(self):
        if self.systems:
            yield self.flush()
        yield _batch(pa.array([None], pa.int64()), None, self.gram.reshape(1, -1), self.errors.reshape(1, -1))


def _batch(ids: pa.Array, *columns: np.ndarray | None) -> pa.RecordBatch:
    lists = [pa.nulls(len(ids), pa.list_(pa.float64())) if c is None else list_column(c) for c in columns]
    return pa.RecordBatch.from_arrays([ids, *lists], names=["id", "factors", "a", "b"])


def _listeners(rank: int, songs: tuple[np.ndarray, np.ndarray], base: np.ndarray):
    """Arrow function over ``listener_rows``: solved listeners, then what the task adds up."""
    ids, factors = songs[0], np.vstack([songs[1], np.zeros(rank)])

    def of(song: np.ndarray) -> np.ndarray:
        """Factors of each song; a song without factors is the zero vector."""
        at = np.searchsorted(ids, song)
        at[np.append(ids, -1)[at] != song] = len(ids)
        return factors[at]

    def run(batches):
        sums = _Sums(rank)
        for rows in _pieces(batches):
            n = rows.column("fixed").value_lengths().to_numpy()
            song, r = (rows.column(c).flatten().to_numpy() for c in ("fixed", "weight"))
            f, solved, x = of(song), np.flatnonzero(n), np.zeros((len(n), rank))
            owner = np.repeat(np.arange(len(n)), n)
            if len(solved):
                weighted, ends = f * r[:, None], np.cumsum(n[solved], dtype=np.int64)
                starts = ends - n[solved]
                a, b = np.empty((len(solved), rank, rank)), np.add.reduceat(f + weighted, starts)
                for i, (s, e) in enumerate(zip(starts, ends)):
                    np.matmul(weighted[s:e].T, f[s:e], out=a[i])
                a += base
                x[solved] = np.linalg.solve(a, b[:, :, None])[:, :, 0]
                yield _batch(rows.column("id").take(pa.array(solved)), x[solved], None, None)
            sums.add_errors(0, x[owner], f, r)
            held, held_r = (rows.column(c).flatten().to_numpy() for c in ("held", "held_weight"))
            sums.add_errors(1, np.repeat(x, rows.column("held").value_lengths().to_numpy(), axis=0), of(held), held_r)
            sums.add_listeners(x, owner, song, r)
            if len(sums.systems) >= _OPEN_SYSTEMS:
                yield sums.flush()
        yield from sums.rest()

    return run


def _start(rank: int):
    """Arrow function over ``listener_rows`` with known factors ``x``: what the task adds up."""

    def run(batches):
        sums = _Sums(rank)
        for rows in _pieces(batches):
            n = rows.column("fixed").value_lengths().to_numpy()
            song, r = (rows.column(c).flatten().to_numpy() for c in ("fixed", "weight"))
            sums.add_listeners(factor_matrix(rows, "x", rank), np.repeat(np.arange(len(n)), n), song, r)
            if len(sums.systems) >= _OPEN_SYSTEMS:
                yield sums.flush()
        yield from sums.rest()

    return run


def start_systems(rows: DataFrame, users: DataFrame, rank: int) -> DataFrame:
    """The songs' partial systems under given listener factors (id, factors); listeners without a row are zero."""
    x = users.select("id", head(F.col("factors"), rank).alias("x"))
    known = rows.join(x, "id", "left").select("fixed", "weight", F.coalesce("x", zeros(rank)).alias("x"))
    return known.mapInArrow(_start(rank), _PASS_SCHEMA)


def solve_songs(systems: DataFrame, gram: np.ndarray, out_path: str, rank: int, reg: float) -> DataFrame:
    """Sum the partial systems of every song and solve them; ``gram`` is that of all listeners."""
    parts = systems.where("id is not null and a is not null").select("id", "a", "b", F.lit(True).alias("split"))
    return save_table(_summed(parts).mapInArrow(_solve_heavy(rank, gram + reg * np.eye(rank)), FACTOR_SCHEMA), out_path)


def solve_listeners(rows: DataFrame, songs: tuple[np.ndarray, np.ndarray], out_path: str, rank: int, reg: float) -> DataFrame:
    """Solve every listener against the ``song_factors``; the stored table also holds the songs' next systems and the errors."""
    base = songs[1].T @ songs[1] + reg * np.eye(rank)
    return save_table(rows.mapInArrow(_listeners(rank, songs, base), _PASS_SCHEMA), out_path)


def song_factors(songs: DataFrame, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and factors of at most ``MAX_SONGS`` songs."""
    found = songs.select("id", "factors").toArrow().sort_by("id").combine_chunks().to_batches()
    return (found[0].column("id").to_numpy(), factor_matrix(found[0], "factors", rank)) if found else (np.zeros(0, np.int64), np.zeros((0, rank)))


def listener_factors(solved: DataFrame) -> DataFrame:
    return solved.where("factors is not null").select("id", "factors")


def totals(solved: DataFrame, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """The listeners' Gram matrix, and (cells, error, loss term) summed over the training and the held-out cells."""
    found = solved.where("id is null").select("a", "b").toArrow()
    gram, errors = (np.array(found.column(c).to_pylist(), float).sum(axis=0) for c in ("a", "b"))
    return gram.reshape(rank, rank), errors.reshape(2, 3)
