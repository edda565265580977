"""Published, refreshed and backtested recommendations against dense NumPy models."""

import numpy as np
import oracles
import pytest

from cadenza.plans import queries as q

from compare import duck


@pytest.fixture(scope="module")
def data(sf001):
    con = duck(sf001)
    n, songs = con.execute("SELECT (SELECT max(user_id) FROM listeners), (SELECT max(song_id) FROM songs)").fetchone()
    valid = f"user_id BETWEEN 1 AND {n} AND song_id BETWEEN 1 AND {songs} AND plays > 0 AND NOT isnan(plays)"

    def plays(until, since="2000-01-01"):
        """Latest counts of the reports in a span of time."""
        out = np.zeros((n, songs))
        rows = con.execute(f"SELECT user_id, song_id, arg_max(plays, report_id) FROM play_counts WHERE {valid} AND reported_at < '{until}' AND reported_at >= '{since}' GROUP BY 1, 2")
        for u, s, p in rows.fetchall():
            out[u - 1, s - 1] = p
        return out

    listeners = {r[0] for r in con.execute("SELECT user_id FROM listeners").fetchall()}
    return plays, oracles.start_users(sf001, n), listeners


def alpha(cells):
    return np.count_nonzero(cells == 0) / cells.sum()


def ten_best(scores, cells):
    """Song ids per listener, best first, without those played."""
    return np.argsort(np.where(cells > 0, np.inf, -scores), axis=1, kind="stable")[:, :10] + 1


def by_listener(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        out.setdefault(r.user_id, []).append((r.song_id, r.score))
    return out


def assert_lists(got, scores, cells, listeners):
    """The same scores in the same places; equal scores may swap songs."""
    best = ten_best(scores, cells)
    for u in listeners:
        assert not any(cells[u - 1, s - 1] for s, _ in got[u])
        np.testing.assert_allclose([p for _, p in got[u]], scores[u - 1, best[u - 1] - 1], atol=1e-6)
        np.testing.assert_allclose([scores[u - 1, s - 1] for s, _ in got[u]], [p for _, p in got[u]], atol=1e-6)


def test_predictions_of_the_regression(spark, sf001):
    points = {r.line_id: r for r in q.parse_regression_lines(spark, sf001).collect()}
    w = q.linear_regression_training(spark, sf001).first()
    rows = q.predict_linear(spark, sf001).collect()
    assert {r.line_id for r in rows} == set(points) and all(r.label == points[r.line_id].label for r in rows)
    np.testing.assert_allclose([r.prediction for r in rows], [np.dot(points[r.line_id].features, w.weights) for r in rows])
    assert np.mean([(r.label - r.prediction) ** 2 for r in rows]) == pytest.approx(w.mse)
