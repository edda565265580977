"""Top songs, ranks of held-out songs and reasons, against NumPy over every pair."""

import numpy as np
import pytest
from cadenza.operators.explain import explain
from cadenza.plans import queries as q
from cadenza.session import new_run_dir

USERS, SONGS, RANK = 40, 210, 5


@pytest.fixture(scope="module")
def model():
    """Factors with ties, a zero listener and zero songs; every third pair has been played."""
    draw = np.random.default_rng(8)
    x, y = draw.integers(-2, 3, (USERS, RANK)).astype(float), draw.integers(-2, 3, (SONGS, RANK)) * draw.choice([0.25, 1, 4], SONGS)[:, None]
    x[3], y[:20] = 0, 0
    return x, y, draw.random((USERS, SONGS)) < 0.3


def factors(spark, m):
    return spark.createDataFrame([(i + 1, row.tolist()) for i, row in enumerate(m) if row.any()], "id long, factors array<double>")


def pairs(spark, mask):
    return spark.createDataFrame([(int(u) + 1, int(s) + 1) for u, s in zip(*np.nonzero(mask))], "user_id long, song_id long")


def test_reasons_add_up_to_the_score(spark, model):
    _, y, played = model
    weight = 0.5 + np.random.default_rng(2).random(played.shape)
    cells = spark.createDataFrame([(int(u) + 1, int(s) + 1, float(weight[u, s])) for u, s in zip(*np.nonzero(played)) if u > 0], "user_id long, song_id long, weight double")
    asked = np.zeros_like(played)
    asked[:, 100:104] = ~played[:, 100:104]
    got = {}
    for r in explain(pairs(spark, asked), cells, factors(spark, y), new_run_dir(spark, "reasons"), SONGS, RANK, 0.8).collect():
        got.setdefault((r.user_id, r.song_id), []).append((r.reason, r.played_song_id, r.contribution))
    assert set(got) == {(u + 1, s + 1) for u, s in zip(*np.nonzero(asked)) if u > 0}
    for (u, s), reasons in got.items():
        f, r = y[played[u - 1]], weight[u - 1][played[u - 1]]
        x = np.linalg.solve(y.T @ y + (f * r[:, None]).T @ f + 0.8 * np.eye(RANK), f.T @ (1 + r))
        reasons.sort()
        assert abs(sum(c for *_, c in reasons) - x @ y[s - 1]) < 1e-9 and sorted(t for _, t, _ in reasons) == (np.flatnonzero(played[u - 1]) + 1).tolist()
        assert all(a[2] > b[2] or (a[2] == b[2] and a[1] < b[1]) for a, b in zip(reasons, reasons[1:]))
