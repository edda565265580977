"""Jobs that start from text files, and explicit ALS from a random start."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.functions.vectors import uniform_factors
from cadenza.plans import queries as q, regression_job
from cadenza.plans.implicit_job import ImplicitParams, JobStopped, fit_implicit, train_from_folder
from cadenza.session import new_run_dir
from cadenza.sources.dump_lines import read_dump_folder
from cadenza.sources.tables import matrix_shape


def write_files(folder, lines, sizes):
    """Cut ``lines`` into files of the given sizes, named in order."""
    os.makedirs(folder)
    start = 0
    for i, n in enumerate([*sizes, len(lines)]):
        with open(f"{folder}/listens-{i:03d}.tsv", "w", encoding="utf-8", newline="") as f:
            f.writelines(line + "\n" for line in lines[start : start + n])
        start += n
    return str(folder)


def history(rows):
    return [tuple(math.nan if v is None else v for v in r) for r in rows.orderBy("iteration").collect()]


def test_training_from_files_equals_the_table_job(spark, sf001, tmp_path):
    lines = [r[0] for r in spark.read.parquet(f"{sf001}/play_lines.parquet").orderBy("line_id").select("line").collect()]
    want, shape, p = history(q.svd_implicit_training(spark, sf001)), matrix_shape(spark, sf001), ImplicitParams()
    one = write_files(tmp_path / "one", lines, [])
    many = write_files(tmp_path / "many", lines, [1, 700, 0, 900, 3])
    np.testing.assert_allclose(history(train_from_folder(spark, one, shape, new_run_dir(spark, "one"), p)), want, rtol=1e-6)
    state = new_run_dir(spark, "many")
    with pytest.raises(JobStopped):
        train_from_folder(spark, many, shape, state, p, stop_after=("song", 2))
    np.testing.assert_allclose(history(train_from_folder(spark, many, shape, state, p)), want, rtol=1e-6)
    bad = spark.read.parquet(state + "/quarantine")
    assert bad.select("line", "reason").exceptAll(q.quarantine_play_lines(spark, sf001).select("line", "reason")).count() == 0 < bad.count()
    assert bad.where("file_name is null or file_name not like 'listens-%'").count() == 0
    with open(f"{many}/listens-900.tsv", "w") as f:
        f.write("1\t1\t5\n")
    with pytest.raises(ValueError):
        train_from_folder(spark, many, shape, state, p)


def test_lines_keep_their_order_across_splits(spark, tmp_path):
    """Files read in pieces by several tasks."""
    folder = write_files(tmp_path / "long", [f"{i}\t1\t1" for i in range(60_000)], [20_000, 5])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_dump_folder(spark, folder)
        assert lines.rdd.getNumPartitions() > 3
        found = [r[0] for r in lines.orderBy("seq").select("line").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [f"{i}\t1\t1" for i in range(60_000)]


def test_regression_from_files_equals_the_table_job(spark, sf001, tmp_path):
    lines = [r[0] for r in spark.read.parquet(f"{sf001}/regression_lines.parquet").select("line").collect()]
    run = new_run_dir(spark, "text-regression")
    got = regression_job.train_from_text(spark, write_files(tmp_path / "lines", lines, [100, 7]), run).first()
    want = q.linear_regression_training(spark, sf001).first()
    np.testing.assert_allclose([*got.weights, got.mse], [*want.weights, want.mse], rtol=1e-9)
    assert got.steps == want.steps
    assert spark.read.parquet(run + "/quarantine").count() == q.quarantine_regression_lines(spark, sf001).count()


def test_regression_of_1000_features_from_text(spark, tmp_path):
    draw = np.random.default_rng(4)
    x = draw.random((300, 1000)) / 30
    y = x @ draw.standard_normal(1000)
    lines = [",".join(map(repr, [*a.tolist(), float(b)])) for a, b in zip(x, y)]
    run = new_run_dir(spark, "wide-text")
    row = regression_job.train_from_text(spark, write_files(tmp_path / "wide", [*lines[:200], "", "1,2", *lines[200:]], [150]), run, width=1001).first()
    w = np.zeros(1000)
    for t in range(1, row.steps + 1):
        w = w - x.T @ (x @ w - y) / 300 / t**0.5
    np.testing.assert_allclose(row.weights, w, atol=1e-9)
    assert abs(row.mse - np.mean((x @ w - y) ** 2)) < 1e-12
    assert [(r.line, r.reason) for r in spark.read.parquet(run + "/quarantine").collect()] == [("1,2", "width")]


def test_uniform_starts(spark):
    """The same seed draws the same values however rows are dealt; they are spread evenly over [0, 1)."""
    draws = lambda ids, seed: {r[0]: r[1] for r in ids.select("id", uniform_factors(F.col("id"), 10, seed)).collect()}
    first = draws(spark.range(2_000), 42)
    assert first == draws(spark.range(2_000).repartition(7), 42) != draws(spark.range(2_000), 43)
    values = np.array(list(first.values()))
    assert 0 <= values.min() and values.max() < 1 and abs(values.mean() - 0.5) < 0.01 and abs(values.var() - 1 / 12) < 0.005
    assert np.abs(np.corrcoef(values.T) - np.eye(10)).max() < 0.1


def test_saved_fit_refuses_other_cells_or_start(spark):
    split = spark.createDataFrame([(u, s, 1.0 + u, (u + s) % 5 == 0) for u in range(1, 9) for s in range(1, 7)], "user_id long, song_id long, weight double, is_validation boolean")
    start = spark.range(1, 9).select("id", F.array(F.col("id") / 10, F.lit(1.0)).alias("factors"))
    state, p = new_run_dir(spark, "tied"), ImplicitParams(rank=2, iterations=1)
    fit_implicit(spark, split, start, state, p)
    fit_implicit(spark, split.repartition(3), start, state, p)
    for cells, factors in ((split.where("user_id > 1"), start), (split, start.where("id > 1"))):
        with pytest.raises(ValueError):
            fit_implicit(spark, cells, factors, state, p)
