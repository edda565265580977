import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import vector_dedup as vd


def plain_groups(rows, cosine):
    """Links and groups from every pair of rows."""
    ok = [i for i, (k, v, label) in enumerate(rows) if k is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    unit = {i: np.array(rows[i][1], np.float32).astype(float) for i in ok}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links, root = {i: 0 for i in range(len(rows))}, {i: i for i in range(len(rows))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, i in enumerate(ok):
        for j in ok[n + 1 :]:
            if rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i in range(len(rows)):
        if rows[i][0] is not None:
            least[find(i)] = min(least.get(find(i), rows[i][0]), rows[i][0])
    return [(rows[i][0], links[i], least.get(find(i))) for i in range(len(rows))]


def near(draw, vector, cosine):
    other = draw.normal(size=len(vector))
    other -= (other @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    out = []
    for _ in range(150):
        centre = draw.normal(size=16)
        centre /= np.linalg.norm(centre)
        out += [near(draw, centre, c).tolist() for c in draw.uniform(0.9, 1, 4)]
    out += [out[0]] * 50 + [near(draw, np.eye(16)[0], c).tolist() for c in draw.uniform(0.97, 1, 150)]
    out = [(i, v, i % 2) for i, v in enumerate(out)]
    out += [(2000, None, 0), (2001, [], 0), (2002, [0.0] * 16, 0), (2003, [float("nan")] * 16, 0), (2004, [None] + [1.0] * 15, 0), (2005, out[0][1], None), (None, out[0][1], 0)]
    return out + [(2006, [1.0, 2.0], 0), (2007, [2.0, 4.0], 0), (2008, [-1.0, 2.0], 0), out[7], out[7]]


def test_groups_match_brute_force(spark, rows):
    """All pairs are found here, lists cut into slices or not; odd rows link with nothing and stay."""
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumns({"node": F.lit(1), "links": F.lit("x")})
    want = sorted(plain_groups(rows, 0.93), key=str)
    for cell_rows in (2_048, 100):
        assert sorted(map(tuple, vd.near_duplicate_vectors(table, 0.93, cell_rows=cell_rows).collect()), key=str) == want
    assert vd.near_duplicate_vectors(table.limit(0)).count() == 0


def test_recall_with_many_pivots():
    """At the threshold itself and with 4,000 pivots, over 99% of pairs share a list and enough pivots."""
    draw = np.random.default_rng(1)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    pivots = vd.spread_pivots(unit(draw.normal(size=(5_000, 64))), 4_000)
    assert len(pivots) == 4_000
    first = unit(draw.normal(size=(1_000, 64)))
    second = np.array([near(draw, v, 0.93) for v in first])
    a, b = (np.argsort(-(v @ pivots.T), axis=1)[:, :16] for v in (first, second))
    agree = (a[:, :, None] == b[:, None, :])
    assert (agree[:, :8, :8].any(axis=(1, 2)) & (agree.sum(axis=(1, 2)) >= 3)).mean() > 0.99


def test_stored_vectors(spark, sf001):
    out = vd.vector_groups(spark, sf001)
    assert out.columns == ["vec_id", "n_links", "component_id", "kept"]
    stored = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(tuple(r)[:3] for r in out.collect()) == sorted(plain_groups(stored, 0.93))
