"""Ranks with many ties, the index of similar songs, bounded scoring, and late reports of a stream."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cadenza.operators.ranking import rank_desc
from cadenza.plans import queries as q


def test_ranks_when_most_values_tie(spark):
    values = [0.0] * 900 + [float(i % 7) for i in range(100)]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, x double")
    got = {r.id: r["rank"] for r in rank_desc(rows, "x").collect()}
    assert got == {i: 1 + sum(v > x for v in values) for i, x in enumerate(values)}
    assert rank_desc(rows.limit(0), "x").count() == 0


def _recall(exact, approx):
    want = {(r.song_id, r.similar_song_id) for r in exact.collect()}
    rows = approx.collect()
    got = {(r.song_id, r.similar_song_id) for r in rows}
    assert len(got) == len(rows) and all(a != b for a, b in got)
    return len(want & got) / len(want)
