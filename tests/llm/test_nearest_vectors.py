import math
import random

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import nearest_vectors as nv


def brute_force(rows, k):
    vectors = {i: np.array([math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in vectors:
        if q % 20 == 0:
            scored = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
            out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    draw = random.Random(1)
    rows = [(i, [draw.choice([-0.5, 0.1, 0.25, 0.7]) if i % 3 else draw.gauss(0, 0.3) for _ in range(6)]) for i in range(900)]
    rows += [(1000, None), (1020, []), (1001, [float("nan")] * 6), (1040, [None, 1.0, 1.0, 1.0, 1.0, 1.0]), (1002, [float("inf")] * 6), (None, [1.0] * 6), (1060, [1.0, 2.0]), (1061, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    for shard_rows, block_rows in ((16_384, 4_096), (300, 20)):
        out = nv.top_k(table, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), 7, 64, shard_rows, block_rows).collect()
        assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in out} == brute_force(rows, 7)
    assert nv.top_k(table.limit(0), F.lit(True)).count() == 0


def test_tree_closes_far_boxes():
    """Two clusters apart: a query never opens the boxes of the far one, and still gets its exact neighbours."""
    draw = np.random.default_rng(0)
    near, far = draw.integers(50, 64, (600, 4)), draw.integers(-64, -50, (600, 4))
    who, ids, scores = nv.best_in_shard(np.arange(1200), np.concatenate([near, far]), np.array([-1]), np.full((1, 4), 60), np.array([-(2**44)]), 5)
    assert sorted(scores, reverse=True) == sorted((near @ np.full(4, 60)).tolist(), reverse=True)[:5] and max(ids) < 600
