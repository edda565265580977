"""Small hand-worked inputs, and laws of the split and the random draws."""

import math

import numpy as np

from cadenza.functions.vectors import normal_factors
from cadenza.operators.interactions import train_count
from cadenza.operators.split import holdout_split
from cadenza.plans import explicit_job, regression_job
from cadenza.plans import queries as q
from cadenza.session import new_run_dir
from cadenza.sources import dump_lines, numeric_lines
from cadenza.sources.tables import MatrixShape
from pyspark.sql import functions as F


def test_explicit_fixture_one_iteration(spark):
    # Item rows [1,2] [2,4] [3,6]: user 1 rates items 1..3 as 1, 2, 3 and user 2 as 2, 4, 6.
    rows = [(i * 10 + u, u, i, float(i * u), "2026-03-01 00:00:00") for i in (1, 2, 3) for u in (1, 2)]
    ratings = spark.createDataFrame(rows, "rating_id long, user_id long, song_id long, rating double, rated_at string")
    ratings = ratings.withColumn("rated_at", F.to_timestamp("rated_at"))
    start = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "user_id long, factors array<double>")
    p = explicit_job.ExplicitParams(rank=1, iterations=1, reg=0.01)
    hist, users, songs, _, _ = explicit_job.explicit_als(
        spark, ratings, lambda users: explicit_job.stored_start(users, start, 1), new_run_dir(spark, "f3"), p
    )
    s = {r.id: r.factors[0] for r in songs.collect()}
    u = {r.id: r.factors[0] for r in users.collect()}
    np.testing.assert_allclose([s[1], s[2], s[3]], [1.485149, 2.970297, 4.455446], atol=1e-6)
    np.testing.assert_allclose([u[1], u[2]], [0.672680, 1.345360], atol=1e-6)
    h = hist.first()
    assert abs(h.rmse - 0.003315) < 1e-6 and abs(h.rmse_scaled - 0.006630) < 1e-6


def test_regression_fixture(spark):
    lines = ["1,,2", ",1,3", "", "1,1,5", "0,0,1"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_id long, line string")
    points = numeric_lines.to_points(numeric_lines.validate_numeric_lines(df, width=3))
    got = sorted((r.line_id, r.label, tuple(r.features)) for r in points.collect())
    assert got == [(1, 2.0, (1.0, 0.0)), (2, 3.0, (0.0, 1.0)), (4, 5.0, (1.0, 1.0)), (5, 1.0, (0.0, 0.0))]
    one = regression_job.gradient_descent(points, 2, iterations=1)
    np.testing.assert_allclose(one[-1][1], [1.75, 2.0], atol=1e-6)
    assert abs(one[-1][4] - 0.90625) < 1e-9
    two = regression_job.gradient_descent(points, 2, iterations=2)
    np.testing.assert_allclose(two[-1][1], [2.015165, 2.397748], atol=1e-6)
    assert abs(two[-1][4] - 0.426902) < 1e-6
    full = regression_job.gradient_descent(points, 2)
    assert full[-1][0] == 26
    np.testing.assert_allclose(full[-1][1], [2.047416, 2.951356], atol=1e-6)
    assert abs(regression_job.mse(points, full[-1][1]).first().mse - 0.251154) < 1e-6
    np.testing.assert_allclose(regression_job.exact_weights(points, 2), [2.0, 3.0], atol=1e-9)


def test_regression_queries_match_numpy(spark, sf001):
    pts = [(r.label, r.features) for r in q.parse_regression_lines(spark, sf001).collect()]
    y = np.array([p[0] for p in pts])
    x = np.array([p[1] for p in pts])
    w = np.zeros(8)
    for t in range(1, 101):
        new = w - (1 / math.sqrt(t)) * (x.T @ (x @ w) - x.T @ y) / len(y)
        delta = np.linalg.norm(new - w)
        w = new
        if t >= 2 and delta < 1e-3 * max(np.linalg.norm(w), 1):
            break
    row = q.linear_regression_training(spark, sf001).first()
    assert row.steps == t
    np.testing.assert_allclose(row.weights, w, rtol=1e-9)
    assert abs(row.mse - np.mean((y - x @ w) ** 2)) < 1e-9
    steps = q.linear_regression_steps(spark, sf001).orderBy("step").collect()
    assert steps[-1].step == t and abs(steps[-1].mse - row.mse) < 1e-9
    exact = q.linear_regression_exact(spark, sf001).first()
    np.testing.assert_allclose(exact.weights, np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-8)


def test_dump_line_rules(spark):
    # Made-up dump lines covering each rule, in load order.
    lines = ["1\t1\t4", "1\t1\t2", "1\t1\t0", "2\t1\t-3", "2\t2\tNaN", "3\t4\t1.5\tx",
             "0\t1\t1", "4\t1\t1", "1\t1", "a\t1\t1", " 2\t3\t7\r", "１\t1\t1"]
    df = spark.createDataFrame([(i, "f.tsv", l) for i, l in enumerate(lines, 1)], "line_id long, file_name string, line string")
    v = dump_lines.validate_dump_lines(df, MatrixShape(3, 4))
    reasons = {r.line_id: r.reason for r in v.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: None, 6: None, 7: "user_range", 8: "user_range",
                       9: "fields", 10: "user", 11: None, 12: "user"}
    cells = {(r.user_id, r.song_id): r.plays for r in dump_lines.latest_cells(v).collect()}
    assert cells == {(1, 1): 2.0, (3, 4): 1.5, (2, 3): 7.0}


def test_split_is_exact_and_partition_free(spark, sf01):
    split = q.holdout_split(spark, sf01)
    n = split.count()
    n_val = split.where("is_validation").count()
    assert n_val == n - train_count(n, 0.8)
    weighted = split.drop("is_validation")
    again = holdout_split(weighted.repartition(3, "song_id"), 0.8, 42)
    a = {(r.user_id, r.song_id): r.is_validation for r in split.collect()}
    b = {(r.user_id, r.song_id): r.is_validation for r in again.collect()}
    assert a == b


def test_random_start_factors_laws(spark, sf01):
    df = q.random_start_factors(spark, sf01)
    m = np.array([r.factors for r in df.orderBy("user_id").collect()])
    n = m.size
    assert n >= 2000 and np.all(np.isfinite(m))
    assert abs(m.mean()) <= 4 / math.sqrt(n)
    assert abs(m.var() - 1) <= 6 / math.sqrt(n)
    assert np.all(np.abs(m.mean(axis=0)) <= 5 / math.sqrt(n / 40))
    assert abs(np.corrcoef(m[:, 0], m[:, 1])[0, 1]) <= 5 / math.sqrt(n / 40)
    shuffled = df.repartition(7).select("user_id", normal_factors(F.col("user_id"), 40, 42).alias("f"))
    same = np.array([r.f for r in shuffled.orderBy("user_id").collect()])
    np.testing.assert_array_equal(same, m)
    other = np.array([r.factors for r in q.random_start_factors(spark, sf01, seed=43).orderBy("user_id").collect()])
    assert not np.allclose(other, m)
