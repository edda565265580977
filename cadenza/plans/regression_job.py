"""Least squares without intercept: full-batch gradient descent with the defaults of Spark MLlib's LinearRegressionWithSGD.

XᵀX, Xᵀy, yᵀy and n come from one pass over the points: every partition adds up
a Gram matrix, and the partial ones are summed. The recurrence

    w_0 = 0,   w_t = w_{t−1} − (step/√t)·(XᵀX·w_{t−1} − Xᵀy)/n

then runs on the driver on a d × d summary: it is the full-batch gradient
exactly, at the cost of one scan instead of one per step. Stop after
``iterations`` steps, or from step 2 once ‖w_t − w_{t−1}‖ < tol·max(‖w_t‖, 1).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.vectors import dot
from cadenza.operators.factors import gramian
from cadenza.session import save_table
from cadenza.sources import numeric_lines


def sufficient_stats(points: DataFrame, d: int):
    """(XᵀX, Xᵀy, yᵀy, n) of the points: the Gram matrix of the features with the label and a one behind them."""
    rows = points.select(F.concat("features", F.array(F.col("label"), F.lit(1.0))).alias("factors"))
    g = gramian(rows, d + 2)
    return g[:d, :d], g[:d, d], float(g[d, d]), int(round(g[d + 1, d + 1]))


def gradient_descent(points: DataFrame, d: int, iterations: int = 100, step: float = 1.0, tol: float = 1e-3):
    """Every step as (t, w_t, step_size, delta, mse). Raises if the weights diverge."""
    g, b, yy, n = sufficient_stats(points, d)
    if n == 0:
        raise ValueError("no points to fit")
    w = np.zeros(d)
    steps = []
    for t in range(1, iterations + 1):
        grad = (g @ w - b) / n
        size = step / math.sqrt(t)
        new = w - size * grad
        if not np.all(np.isfinite(new)):
            raise ArithmeticError(f"gradient descent diverged at step {t}; scale the features")
        delta = float(np.linalg.norm(new - w))
        w = new
        mse = float((w @ g @ w - 2 * w @ b + yy) / n)
        steps.append((t, w.copy(), size, delta, mse))
        if t >= 2 and delta < tol * max(float(np.linalg.norm(w)), 1.0):
            break
    return steps


def exact_weights(points: DataFrame, d: int) -> np.ndarray:
    """The least-squares minimiser from the normal equations."""
    g, b, _, n = sufficient_stats(points, d)
    if n == 0:
        raise ValueError("no points to fit")
    return np.linalg.lstsq(g, b, rcond=None)[0]


def predict(points: DataFrame, w: np.ndarray) -> DataFrame:
    wl = F.array(*[F.lit(float(x)) for x in w])
    return points.select("line_id", "label", dot(F.col("features"), wl).alias("prediction"))


def mse(points: DataFrame, w: np.ndarray) -> DataFrame:
    """One row: n and the mean squared residual (null with no points)."""
    wl = F.array(*[F.lit(float(x)) for x in w])
    r = F.col("label") - dot(F.col("features"), wl)
    return points.agg(F.count("*").alias("n"), F.avg(r * r).alias("mse"))


def train(lines: DataFrame, width: int, run: str) -> DataFrame:
    """Fit raw numeric lines of ``width`` fields, the last one the label: one row of weights, steps and mse.

    Writes the points, the rejected lines and the fitted row as ``points``, ``quarantine`` and ``model`` under ``run``.
    """
    validated = numeric_lines.validate_numeric_lines(lines, width)
    save_table(numeric_lines.quarantined(validated), run + "/quarantine")
    points = save_table(numeric_lines.to_points(validated), run + "/points")
    t, w, *_ = gradient_descent(points, width - 1)[-1]
    error = mse(points, w).first()["mse"]
    model = lines.sparkSession.createDataFrame([([float(x) for x in w], t, error)], "weights array<double>, steps int, mse double")
    return save_table(model, run + "/model")


def train_from_text(spark: SparkSession, path: str, run: str, width: int = 9) -> DataFrame:
    """``train`` on the comma-separated text files at ``path``; how the lines are cut into files doesn't matter."""
    return train(numeric_lines.read_numeric_text(spark, path), width, run)
