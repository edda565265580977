"""Wide catalogues and feature sets, saved runs, and the tables that ingest jobs write."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.functions.text import is_count, is_digits
from cadenza.operators.split import holdout_split
from cadenza.operators.svd import block_lanczos, svd_model
from cadenza.plans import queries as q, regression_job
from cadenza.plans.implicit_job import ImplicitParams, fit_implicit
from cadenza.session import list_names, new_run_dir, work_root


def test_svd_of_5000_songs(spark):
    draw = random.Random(1)
    cells = {(u, draw.randint(1, 5000)): draw.random() * (1 + u % 7) for u in range(1, 121) for _ in range(40)}
    r = np.zeros((120, 5000))
    for (u, s), w in cells.items():
        r[u - 1, s - 1] = w
    table = spark.createDataFrame([(u, s, w) for (u, s), w in cells.items()], "user_id long, song_id long, weight double")
    sigma, users, songs = svd_model(table, 5000, 10)
    u, s, v = np.linalg.svd(r, full_matrices=False)
    np.testing.assert_allclose(sigma, s[:10], rtol=1e-6)
    x, y = np.zeros((120, 10)), np.zeros((5000, 10))
    for row in users.collect():
        x[row["id"] - 1] = row["factors"]
    for row in songs.collect():
        y[row["id"] - 1] = row["factors"]
    np.testing.assert_allclose(x @ y.T, (u[:, :10] * s[:10]) @ v[:10], atol=1e-4)


def test_regression_of_600_features(spark):
    draw = np.random.default_rng(2)
    x = draw.random((700, 600)) / 10
    y = x @ draw.standard_normal(600)
    points = spark.createDataFrame([(i, a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))], "line_id long, features array<double>, label double")
    w = np.zeros(600)
    for t, step in enumerate(regression_job.gradient_descent(points, 600, iterations=3), 1):
        w = w - x.T @ (x @ w - y) / 700 / t**0.5
        np.testing.assert_allclose(step[1], w, atol=1e-9)
        assert abs(step[4] - np.mean((x @ w - y) ** 2)) < 1e-8


def test_saved_fit_continues_and_refuses_other_parameters(spark):
    draw = random.Random(3)
    cells = spark.createDataFrame([(u, s, 1 + draw.random()) for u in range(1, 21) for s in range(1, 11) if draw.random() < 0.5], "user_id long, song_id long, weight double")
    split = holdout_split(cells, 0.8, 42)
    start = spark.range(1, 21).select("id", F.array(F.rand(5), F.rand(6)).alias("factors"))
    state = new_run_dir(spark, "continued")
    factors = lambda rows: {r["id"]: tuple(r["factors"]) for r in rows.collect()}
    _, first, _ = fit_implicit(spark, split, start, state, ImplicitParams(rank=2, iterations=1))
    first = factors(first)
    history, second, _ = fit_implicit(spark, split, start, state, ImplicitParams(rank=2, iterations=2))
    assert history.count() == 2 and factors(second) != first
    history, again, _ = fit_implicit(spark, split, start, state, ImplicitParams(rank=2, iterations=1))
    assert history.count() == 1 and factors(again) == first
    with pytest.raises(ValueError):
        fit_implicit(spark, split, start, state, ImplicitParams(rank=2, iterations=1, reg=50.0))


def test_ingest_jobs_write_their_tables(spark, sf001):
    def newest(label, before):
        (name,) = [n for n in list_names(spark, work_root(spark) + "/runs") if n.startswith(label) and n not in before]
        return f"{work_root(spark)}/runs/{name}"

    before = list_names(spark, work_root(spark) + "/runs")
    cells = q.load_play_lines(spark, sf001)
    run = newest("play-lines", before)
    assert spark.read.parquet(run + "/cells").exceptAll(cells).count() == 0
    rejected = q.quarantine_play_lines(spark, sf001)
    assert spark.read.parquet(run + "/quarantine").exceptAll(rejected).count() == 0 < rejected.count()
    q.linear_regression_training(spark, sf001)
    rejected = q.quarantine_regression_lines(spark, sf001)
    assert spark.read.parquet(newest("linear-regression", before) + "/quarantine").count() == rejected.count()


def test_number_patterns_match_whole_values(spark):
    rows = spark.createDataFrame([("4",), ("4.0",), (".5",), ("4\n",), ("1e3",), ("-3",)], "x string")
    assert [tuple(r) for r in rows.select(is_count(F.col("x")), is_digits(F.col("x"))).collect()] == [(True, True), (True, False), (False, False), (False, False), (True, False), (True, False)]


def test_block_lanczos_cuts_its_basis_back(spark):
    """A slowly falling spectrum needs more columns than the basis may hold."""
    draw = np.random.default_rng(6)
    r = (draw.random((90, 150)) < 0.2) * draw.random((90, 150)) * np.linspace(2, 1, 150)
    table = spark.createDataFrame([(int(u) + 1, int(s) + 1, float(r[u, s])) for u, s in zip(*np.nonzero(r))], "user_id long, song_id long, weight double")
    sigma, v = block_lanczos(table, 150, 4, max_width=36)
    u, s, want = np.linalg.svd(r, full_matrices=False)
    np.testing.assert_allclose(sigma, s[:4], rtol=1e-9)
    got = np.zeros((150, 4))
    for row in v.collect():
        got[row["id"] - 1] = row["m"]
    np.testing.assert_allclose(np.abs(want[:4] @ got), np.eye(4), atol=1e-5)
