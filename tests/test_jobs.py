"""Sketch tolerances, the resumable job, explicit half-steps and ingest audit laws."""

import math

import numpy as np

from cadenza.plans import queries as q

from compare import duck


def test_sketches_within_tolerance(spark, sf01):
    con = duck(sf01)
    shape = "(SELECT max(user_id) FROM listeners) AS nu, (SELECT max(song_id) FROM songs) AS ns"
    valid = (
        f"WITH s AS (SELECT {shape}), v AS (SELECT p.* FROM play_counts p, s WHERE p.user_id BETWEEN 1 AND nu "
        "AND p.song_id BETWEEN 1 AND ns AND p.plays IS NOT NULL AND NOT isnan(p.plays) AND p.plays > 0) "
    )
    exact = dict(con.execute(valid + "SELECT song_id, count(DISTINCT user_id) FROM v GROUP BY 1").fetchall())
    got = {r.song_id: r.listeners_approx for r in q.approx_distinct_listeners(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.1 * exact[s] + 2 for s in exact)
    cells = con.execute(valid + "SELECT count(*) FROM (SELECT DISTINCT user_id, song_id FROM v)").fetchall()[0][0]
    approx = q.approx_distinct_pairs(spark, sf01).first().cells_approx
    assert abs(approx - cells) <= 0.03 * cells
    plays = sorted(
        r[0] for r in con.execute(valid + "SELECT arg_max(plays, report_id) FROM v GROUP BY user_id, song_id").fetchall()
    )
    n = len(plays)
    for r in q.approx_play_quantiles(spark, sf01).collect():
        assert r.value_approx in set(plays)
        lo = plays.index(r.value_approx) + 1
        hi = n - plays[::-1].index(r.value_approx)
        target = math.ceil(r.q * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_resumed_job_repeats_the_uninterrupted_history(spark, sf001):
    whole = [tuple(r) for r in q.svd_implicit_training(spark, sf001).orderBy("iteration").collect()]
    resumed = [tuple(r) for r in q.resume_svd_implicit_training(spark, sf001).orderBy("iteration").collect()]
    assert [r[0] for r in whole] == [0, 1, 2, 3, 4, 5] == [r[0] for r in resumed]
    assert whole[0][2] is None and whole[0][3] is None
    for a, b in zip(whole, resumed):
        np.testing.assert_allclose([x for x in a[1:] if x is not None], [x for x in b[1:] if x is not None], rtol=1e-9)
    obj = [r[3] for r in whole[1:]]
    assert all(b <= a + 1e-9 for a, b in zip(obj, obj[1:]))


def test_explicit_half_steps(spark, sf001):
    con = duck(sf001)
    cells = con.execute(
        "SELECT user_id, song_id, coalesce(arg_max(rating, (rated_at, rating_id)), 0) FROM song_ratings GROUP BY 1, 2"
    ).fetchall()
    users = sorted({c[0] for c in cells})
    songs = sorted({c[1] for c in cells})
    ui, si = {u: i for i, u in enumerate(users)}, {s: i for i, s in enumerate(songs)}
    r = np.zeros((len(users), len(songs)))
    for u, s, v in cells:
        r[ui[u], si[s]] = v
    x = np.zeros((len(users), 10))
    for u, f in con.execute("SELECT user_id, factors FROM user_start_factors").fetchall():
        if u in ui:
            x[ui[u]] = f[:10]
    y = np.linalg.solve(x.T @ x + 0.01 * len(users) * np.eye(10), x.T @ r).T
    got_y = {row.song_id: row.factors for row in q.explicit_song_step(spark, sf001).collect()}
    assert set(got_y) == set(songs)
    np.testing.assert_allclose(np.array([got_y[s] for s in songs]), y, atol=1e-9)
    x1 = np.linalg.solve(y.T @ y + 0.01 * len(songs) * np.eye(10), y.T @ r.T).T
    got_x = {row.user_id: row.factors for row in q.explicit_user_step(spark, sf001).collect()}
    np.testing.assert_allclose(np.array([got_x[u] for u in users]), x1, atol=1e-9)


def test_dump_audit_adds_up(spark, sf01):
    rows = q.dump_file_summary(spark, sf01).collect()
    total = 0
    for r in rows:
        assert r.lines == r.well_formed + r.quarantined
        assert r.quarantined == sum(
            r[f"bad_{k}"] for k in ("fields", "user", "song", "count", "user_range", "song_range")
        )
        total += r.lines
    assert total == duck(sf01).execute("SELECT count(*) FROM play_lines").fetchall()[0][0]
