"""Approximate nearest songs: an index of lists, searched exactly within the lists nearest to a song.

Centres are fitted to a bounded sample of the songs, and every song is filed in the list of
its nearest centre. A song is compared only with the songs of the few lists whose centres are
nearest to it. How many lists that takes is measured on the sample: as many as hold the share
``recall`` of the true neighbours there. Long lists are split over several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.vectors import squared_norm
from cadenza.operators.factors import factor_matrix
from cadenza.operators.recommend import TOP_SCHEMA, best_scores, in_slices
from cadenza.session import new_run_dir, read_table, save_table

_MEASURED = 512


def fit_lists(sample: np.ndarray, lists: int, k: int, recall: float, steps: int = 10) -> tuple[np.ndarray, int]:
    """Centres of ``lists`` groups of unit vectors, and how many lists a search has to open."""
    centres = sample[:lists]
    for _ in range(steps):
        own = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    own = np.argmax(sample @ centres.T, axis=1)
    asked = sample[:_MEASURED]
    cosines = asked @ sample.T
    np.fill_diagonal(cosines, -np.inf)
    nearest = np.argsort(-cosines, axis=1)[:, : min(k, len(sample) - 1)]
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    needed = np.take_along_axis(place, own[nearest], axis=1)
    return centres, 1 + int(np.quantile(needed, recall, method="higher")) if needed.size else 1


def _nearest_lists(centres: np.ndarray, opened: int, rank: int):
    def run(batches):
        for batch in in_slices(batches, len(centres)):
            lists = np.argsort(-(factor_matrix(batch, "factors", rank) @ centres.T), axis=1)[:, :opened]
            yield batch.append_column("lists", pa.array(list(lists.astype(np.int32)), pa.list_(pa.int32())))

    return run


def _search(k: int, rank: int):
    def run(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and asked.num_rows:
            songs = held.sort_by("id").combine_chunks().to_batches()[0]
            ids, m = songs.column("id").to_numpy(), factor_matrix(songs, "factors", rank)
            for batch in in_slices(asked.combine_chunks().to_batches(), len(ids)):
                qid = batch.column("id").to_numpy()
                scores = factor_matrix(batch, "factors", rank) @ m.T
                scores[qid[:, None] == ids] = -np.inf
                found.append(best_scores(qid, scores, ids, k))
        types = pa.schema([("qid", pa.int64()), ("rank", pa.int32()), ("cid", pa.int64()), ("score", pa.float64())])
        return pa.Table.from_batches(found, types)

    return run


def approx_similar(
    song_factors: DataFrame, k: int, rank: int, recall: float = 0.95, sample_rows: int = 8192, list_rows: int = 20_000, seed: int = 11
) -> DataFrame:
    """Up to ``k`` similar songs per song (song_id, rank, similar_song_id, cosine); zero vectors take no part."""
    norm = F.sqrt(squared_norm(F.col("factors")))
    normed = song_factors.where(norm > 0).select("id", F.transform("factors", lambda v: v / norm).alias("factors"))
    n = normed.count()
    if not n:
        return song_factors.sparkSession.createDataFrame([], "song_id long, rank int, similar_song_id long, cosine double")
    sample = normed.orderBy(F.xxhash64("id", F.lit(seed))).limit(sample_rows).toArrow().combine_chunks().to_batches()[0]
    centres, opened = fit_lists(factor_matrix(sample, "factors", rank), 1 + int(min(n**0.5, sample_rows / 8)), k, recall)
    filed = normed.mapInArrow(_nearest_lists(centres, opened, rank), "id long, factors array<double>, lists array<int>")
    folder = new_run_dir(song_factors.sparkSession, "song-lists")
    filed = save_table(filed, folder)
    asked = filed.select("id", "factors", F.posexplode("lists").alias("place", "list"))
    # One row for each list; both sides of a long list are cut, and every cut meets every other.
    cuts = asked.groupBy("list").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if(F.col("place") == 0) / list_rows)).cast("int").alias("held_cuts"),
        F.ceil(F.count("*") / list_rows).cast("int").alias("asked_cuts"),
    )
    asked = asked.join(F.broadcast(cuts), "list")
    held = read_table(song_factors.sparkSession, folder).select("id", "factors", F.col("lists")[0].alias("list")).join(F.broadcast(cuts), "list")
    every = lambda cuts: F.explode(F.sequence(F.lit(0), F.col(cuts) - 1))
    one = lambda cuts: F.pmod(F.xxhash64("id"), F.col(cuts)).cast("int")
    keys = ["list", "held_cut", "asked_cut"]
    held = held.select("id", "factors", "list", one("held_cuts").alias("held_cut"), every("asked_cuts").alias("asked_cut"))
    asked = asked.select("id", "factors", "list", every("held_cuts").alias("held_cut"), one("asked_cuts").alias("asked_cut"))
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(k, rank), TOP_SCHEMA)
    best = Window.partitionBy("qid").orderBy(F.col("score").desc(), "cid")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("qid").alias("song_id"), "rank", F.col("cid").alias("similar_song_id"), F.col("score").alias("cosine")
    )
