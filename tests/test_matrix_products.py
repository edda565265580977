"""Products of the cell matrix with tables of vectors."""

import numpy as np

from cadenza.operators.implicit import route
from cadenza.operators.svd import _by_song, _by_user, svd_model


def cells(spark, n_users, n_songs, share=0.3):
    rng = np.random.default_rng(3)
    r = np.where(rng.random((n_users, n_songs)) < share, rng.integers(1, 9, (n_users, n_songs)), 0).astype(float)
    r[0] = 1.0
    rows = [(int(u) + 1, int(s) + 1, float(r[u, s])) for u, s in zip(*np.nonzero(r))]
    return r, spark.createDataFrame(rows, "user_id long, song_id long, weight double")


def vectors(df, n, width):
    out = np.zeros((n, width))
    for row in df.collect():
        out[row["id"] - 1] += row["m"]
    return out


def test_products_match_numpy_when_a_listener_is_split(spark, tmp_path):
    r, train = cells(spark, 40, 60)
    routed = route(train, "user", str(tmp_path / "routing"), max_group_rows=30)
    assert routed.any_split
    rng = np.random.default_rng(4)
    songs, users = rng.normal(size=(60, 7)), rng.normal(size=(40, 7))
    table = lambda m: spark.createDataFrame([(i + 1, [float(x) for x in row]) for i, row in enumerate(m)], "id long, m array<double>")
    by_user, by_song = _by_user(routed, table(songs), 7), _by_song(routed, table(users), 7)
    assert by_user.count() == 40 and by_song.count() == 60
    np.testing.assert_allclose(vectors(by_user, 40, 7), r @ songs, atol=1e-9)
    np.testing.assert_allclose(vectors(by_song, 60, 7), r.T @ users, atol=1e-9)


def test_listener_vectors_are_summed_where_the_cells_are(spark, capsys):
    """Only the cells are shuffled: no exchange follows the sums, which are many times as wide."""
    _, users, _ = svd_model(cells(spark, 40, 60)[1], 60, 5)
    users.explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_COL" in plan and "ENSURE_REQUIREMENTS" not in plan
