"""Which played songs a listener's recommendations rest on.

A listener's factors solve A·x = Σ (1 + r_t)·y_t over their played songs t, so the
score of a song s is the sum of (1 + r_t)·y_sᵀ·A⁻¹·y_t: one contribution per played
song. Each listener's system A is set up once and solved for all their
recommended songs together.

A listener's cells stay in one task, at most one per song of the catalogue.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.factors import gramian
from cadenza.operators.implicit import with_factors, in_blocks, route
from cadenza.operators.recommend import best_places

_SCHEMA = "user_id long, song_id long, reason int, played_song_id long, contribution double"


def contributions(base: np.ndarray, played: np.ndarray, weight: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """What each played song (rows) adds to the score of each asked one (columns)."""
    system = base + (played * weight[:, None]).T @ played
    return (1 + weight)[:, None] * (played @ np.linalg.solve(system, asked.T))


def _reasons(base: np.ndarray, k: int):
    def run(batches):
        pieces, listener = [], None

        def explain():
            song, weight, f = (np.concatenate(c) for c in zip(*pieces))
            order = np.argsort(song, kind="stable")
            song, weight, f = song[order], weight[order], f[order]
            asked = np.isnan(weight)
            if asked.all() or not asked.any():
                return None
            shares = contributions(base, f[~asked], weight[~asked], f[asked]).T
            row, rank, place = best_places(shares, k)
            return np.full(len(row), listener), song[asked][row], rank, song[~asked][place], shares[row, place]

        def table(found):
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["user_id", "song_id", "reason", "played_song_id", "contribution"])

        found = []
        for batch, f in with_factors(batches, len(base)):
            ids, song = batch.column("id").to_numpy(), batch.column("fixed").to_numpy()
            weight = batch.column("weight").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            for s, e in zip(starts, np.r_[starts[1:], len(ids)]):
                if pieces and ids[s] != listener:
                    found.append(explain())
                    pieces = []
                listener = ids[s]
                pieces.append((song[s:e], weight[s:e], f[s:e]))
            found = [x for x in found if x is not None]
            if len(found) >= 1024:
                yield table(found)
                found = []
        if pieces:
            found.append(explain())
        if found := [x for x in found if x is not None]:
            yield table(found)

    return run


def explain(recommended: DataFrame, train: DataFrame, songs: DataFrame, folder: str, k: int = 3, rank: int = 40, reg: float = 0.8) -> DataFrame:
    """The ``k`` played songs that contribute most to each recommended one, ties by smaller id.

    ``recommended`` has (user_id, song_id), ``train`` the weighted cells of the fit
    and ``songs`` its factors. Listeners without cells get no rows.
    """
    base = gramian(songs, rank) + reg * np.eye(rank)
    # Recommended songs travel as cells without a weight.
    cells = train.select("user_id", "song_id", "weight").unionByName(recommended.select("user_id", "song_id"), allowMissingColumns=True)
    whole = route(cells, "user", folder, max_group_rows=1 << 62)
    return in_blocks(whole, songs, rank).mapInArrow(_reasons(base, k), _SCHEMA)
