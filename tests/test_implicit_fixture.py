"""The implicit half-steps on a 3 × 4 matrix worked out by hand."""

import numpy as np

from cadenza.operators import implicit
from cadenza.operators.factors import implicit_objective, weighted_error
from cadenza.operators.implicit import implicit_step
from cadenza.session import new_run_dir

CELLS = [(1, 1, 2.0), (1, 2, 1.0), (2, 2, 0.5), (2, 3, 1.0), (3, 1, 1.0), (3, 3, 0.5)]
START = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]


def _as_dict(df):
    return {r["id"]: np.array(r["factors"]) for r in df.collect()}


def _cells(spark):
    return spark.createDataFrame(CELLS, "user_id long, song_id long, weight double")


def _factors(spark, rows):
    return spark.createDataFrame(rows, "id long, factors array<double>")


def test_song_then_user_step(spark):
    train = _cells(spark)
    run = new_run_dir(spark, "fixture")
    songs = implicit_step(train, _factors(spark, START), "song", run + "/s", rank=2, reg=0.8)
    got = _as_dict(songs)
    want = {1: [0.831486, 0.088692], 2: [0.441941, 0.320624], 3: [0.100503, 0.778894]}
    assert set(got) == set(want)
    for k, v in want.items():
        np.testing.assert_allclose(got[k], v, atol=1e-6)
    users = implicit_step(train, songs, "user", run + "/u", rank=2, reg=0.8)
    got = _as_dict(users)
    want = {1: [0.996059, 0.199715], 2: [0.261838, 0.883862], 3: [0.657673, 0.589708]}
    for k, v in want.items():
        np.testing.assert_allclose(got[k], v, atol=1e-6)
    cells = train.withColumn("is_validation", train.user_id < 0)
    err = {r["is_validation"]: r for r in weighted_error(cells, users, songs).collect()}
    assert abs(err[False]["error"] - 0.321058) < 1e-6
    assert err[True]["n_cells"] == 0 and err[True]["error"] == 0.0


def test_heavy_ids_are_split_and_give_the_same_factors(spark):
    train = _cells(spark)
    run = new_run_dir(spark, "fixture-heavy")
    plain = _as_dict(implicit_step(train, _factors(spark, START), "song", run + "/a", rank=2, reg=0.8))
    # A bound of one cell per group puts every song with two cells on salts.
    split = _as_dict(
        implicit_step(train, _factors(spark, START), "song", run + "/b", rank=2, reg=0.8, max_group_rows=1)
    )
    for k in plain:
        np.testing.assert_allclose(split[k], plain[k], atol=1e-12)


def test_few_ids_are_solved_without_sending_the_fixed_factors_to_them(spark, monkeypatch):
    train, start, run = _cells(spark), _factors(spark, START), new_run_dir(spark, "fixture-few")
    plain = _as_dict(implicit_step(train, start, "song", run + "/a", rank=2, reg=0.8))
    monkeypatch.setattr(implicit, "few_to_solve", lambda *_: True)
    monkeypatch.setattr(implicit, "in_blocks", None)
    few = _as_dict(implicit_step(train, start, "song", run + "/b", rank=2, reg=0.8))
    assert few.keys() == plain.keys()
    for k in plain:
        np.testing.assert_allclose(few[k], plain[k], atol=1e-12)


def test_summed_partial_systems_and_block_errors_match_the_plain_ones(spark):
    """Made-up cells: heavy songs, listeners without factors, held-out cells."""
    draw = np.random.default_rng(5)
    cells = [(int(u), int(s), float(draw.integers(1, 9)), bool(draw.random() < 0.2)) for u in range(1, 61) for s in draw.choice(np.arange(1, 13), 7, replace=False)]
    split = spark.createDataFrame(cells, "user_id long, song_id long, weight double, is_validation boolean")
    users = {u: draw.standard_normal(3) for u in range(1, 51)}
    fixed = spark.createDataFrame([(u, x.tolist()) for u, x in users.items()], "id long, factors array<double>")
    train, run, gram = split.where("not is_validation"), new_run_dir(spark, "by-fixed"), sum(np.outer(x, x) for x in users.values())
    songs = implicit.step_by_fixed(implicit.route(train, "user", run + "/routing", max_group_rows=4), fixed, run + "/songs", 3, 0.8, gram)
    found = {r["id"]: r["factors"] for r in songs.collect()}
    assert found.keys() == {s for _, s, _, held in cells if not held}
    for song, factors in found.items():
        a, b = gram + 0.8 * np.eye(3), np.zeros(3)
        for u, s, r, held in cells:
            if s == song and not held:
                x = users.get(u, np.zeros(3))
                a, b = a + r * np.outer(x, x), b + (1 + r) * x
        np.testing.assert_allclose(factors, np.linalg.solve(a, b), rtol=1e-9, atol=1e-12)
    routed = implicit.route(split, "user", run + "/all", max_group_rows=4, by=("is_validation",))
    train_error, held_error, loss = implicit.errors_and_objective(routed, fixed, songs, 3, 0.8)
    plain = {r["is_validation"]: r["error"] for r in weighted_error(split, fixed, songs).collect()}
    np.testing.assert_allclose([train_error, held_error, loss], [plain[False], plain[True], implicit_objective(train, fixed, songs, 3, 0.8)], rtol=1e-9)


def test_few_songs_with_many_cells_are_told_from_many_listeners(spark):
    cells = [(u, s, 1.0, u == s) for u in range(1, 401) for s in (1, 2)]
    split = spark.createDataFrame(cells, "user_id long, song_id long, weight double, is_validation boolean")
    assert implicit.few_to_solve(spark, split, "song", 2)
    assert not implicit.few_to_solve(spark, split, "user", 2)
