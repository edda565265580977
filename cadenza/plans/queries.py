"""Named queries over one table set: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the service's tables as ``<name>.parquet``. Each
query reads whole tables; jobs that fit a model write their intermediate
tables under the session's shared work folder. Within one process a fitted
model is shared by the queries that score it (keyed by folder and settings).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.vectors import built_factors, head, normal_factors, uniform_factors, zeros
from cadenza.operators import interactions as ops
from cadenza.operators.factors import (
    attach_factors,
    gramian as gramian_op,
    gramian_table,
    implicit_objective,
    predict_pairs as score_pairs,
    score_col,
    weighted_error as weighted_error_op,
)
from cadenza.operators.implicit import implicit_step, normal_equations as normal_equations_op
from cadenza.operators.ranking import rank_desc
from cadenza.operators.sketches import approx_similar
from cadenza.operators.explain import explain
from cadenza.operators.svd import approx_svd, svd_model as svd_model_op
from cadenza.plans import explicit_job, regression_job
from cadenza.plans.implicit_job import (
    ImplicitParams,
    JobStopped,
    fit_implicit as fit_implicit_job,
    load_dump,
    svd_implicit_training as svd_job,
)
from cadenza.plans.matrix import Matrix, dump_figures, matrix_from_reports, read_play_lines
from cadenza.session import new_run_dir, save_table
from cadenza.sources import dump_lines, numeric_lines
from cadenza.sources.tables import matrix_shape, table, tables_stamp

RANK = 40
BUILT_RANK_EXPLICIT = 10

_memo: dict = {}


def _matrix(spark: SparkSession, root: str) -> Matrix:
    key = ("matrix", spark.sparkContext.applicationId, tables_stamp(spark, root))
    if key not in _memo:
        _memo[key] = matrix_from_reports(spark, root)
    return _memo[key]


def _start_users(spark: SparkSession, root: str, rank: int = RANK) -> DataFrame:
    f = table(spark, root, "user_start_factors")
    return f.select(F.col("user_id").alias("id"), head(F.col("factors"), rank).alias("factors"))


def _built_songs(spark: SparkSession, n_songs: int, rank: int = RANK) -> DataFrame:
    """Deterministic song factors for every song id 1..n_songs of the catalogue."""
    return spark.range(1, n_songs + 1).select(F.col("id"), built_factors(F.col("id"), rank).alias("factors"))


# ------------------------------------------------------------- interactions


def positive_plays(spark: SparkSession, root: str) -> DataFrame:
    return ops.positive_plays(table(spark, root, "play_counts"))


def rebase_ids(spark: SparkSession, root: str) -> DataFrame:
    return ops.rebase_ids(table(spark, root, "play_counts"), matrix_shape(spark, root))


def latest_play_cells(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_play_cells(_matrix(spark, root).summary())


def matrix_stats(spark: SparkSession, root: str) -> DataFrame:
    return _matrix(spark, root).stats()


def confidence_alpha(spark: SparkSession, root: str) -> DataFrame:
    return ops.confidence_alpha(_matrix(spark, root).stats())


def scaled_cells(spark: SparkSession, root: str) -> DataFrame:
    return _matrix(spark, root).weighted()


def confidence_cells(spark: SparkSession, root: str) -> DataFrame:
    w = _matrix(spark, root).weighted().select("user_id", "song_id", "weight")
    return ops.with_confidence(w)


def matrix_job_entry(spark: SparkSession, root: str) -> DataFrame:
    """The confidence table of every positive pair: the job's smallest complete slice."""
    return ops.with_confidence(_matrix(spark, root).weighted())


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return _matrix(spark, root).split().select("user_id", "song_id", "weight", "is_validation")


def cold_listeners(spark: SparkSession, root: str) -> DataFrame:
    split = _matrix(spark, root).split()
    per_user = split.groupBy("user_id").agg(
        F.max(F.when(~F.col("is_validation"), 1).otherwise(0)).alias("has_train"),
        F.max(F.when(F.col("is_validation"), 1).otherwise(0)).alias("has_val"),
    )
    listeners = table(spark, root, "listeners").select("user_id").distinct()
    j = listeners.join(per_user, "user_id", "left")
    return j.where(F.coalesce("has_train", F.lit(0)) == 0).select(
        "user_id", (F.coalesce("has_val", F.lit(0)) == 1).alias("has_validation")
    )


def repeated_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ops.repeated_pairs(_matrix(spark, root).summary())


def song_popularity(spark: SparkSession, root: str) -> DataFrame:
    cells = _matrix(spark, root).summary()
    totals = ops.song_totals(cells)
    n_cells = cells.count()
    with_share = totals.withColumn("share", F.col("listeners") / F.lit(float(n_cells)))
    return rank_desc(with_share, "listeners").select("song_id", "listeners", "total_plays", "share", "rank")


def listener_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.listener_activity(_matrix(spark, root).summary())


# ------------------------------------------------------------- dump lines


def _validated_lines(spark: SparkSession, root: str) -> DataFrame:
    return dump_lines.validate_dump_lines(read_play_lines(spark, root), matrix_shape(spark, root))


def load_play_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the dump lines; writes them and the rejected lines as the tables ``cells`` and ``quarantine`` of a new run folder."""
    return load_dump(spark, read_play_lines(spark, root), "line_id", matrix_shape(spark, root), new_run_dir(spark, "play-lines"))[1]


def quarantine_play_lines(spark: SparkSession, root: str) -> DataFrame:
    return dump_lines.quarantined(_validated_lines(spark, root)).select("line_id", "file_name", "line", "reason")


def dump_file_summary(spark: SparkSession, root: str) -> DataFrame:
    v = _validated_lines(spark, root)
    ok = F.col("reason").isNull()
    counts = [
        F.count("*").alias("lines"),
        F.sum(ok.cast("long")).alias("well_formed"),
        F.sum((ok & ~dump_lines.positive_count(F.col("plays"))).cast("long")).alias("dropped"),
        F.sum((~ok).cast("long")).alias("quarantined"),
    ]
    counts += [F.sum((F.col("reason") == r).cast("long")).alias(f"bad_{r}") for r in dump_lines.REASONS]
    out = v.groupBy("file_name").agg(*counts)
    return out.select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out.columns[1:]])


def dump_confidence_alpha(spark: SparkSession, root: str) -> DataFrame:
    return dump_figures(_validated_lines(spark, root), matrix_shape(spark, root))


# ------------------------------------------------------------- numeric lines

N_FEATURES = 8


def _numeric(spark: SparkSession, root: str) -> DataFrame:
    return numeric_lines.validate_numeric_lines(table(spark, root, "regression_lines"), N_FEATURES + 1)


def _points(spark: SparkSession, root: str) -> DataFrame:
    return numeric_lines.to_points(_numeric(spark, root))


def parse_regression_lines(spark: SparkSession, root: str) -> DataFrame:
    return _points(spark, root)


def quarantine_regression_lines(spark: SparkSession, root: str) -> DataFrame:
    return numeric_lines.quarantined(_numeric(spark, root))


def regression_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    ok = _numeric(spark, root).where(F.col("reason").isNull())
    width = N_FEATURES + 1
    aggs = [F.count("*").alias("n")]
    for i in range(width):
        v, e = F.get(F.col("values"), i), F.get(F.col("empties"), i)
        aggs += [
            F.sum(e.cast("long")).alias(f"e{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"mu{i}"),
        ]
    row = ok.agg(*aggs)
    per_pos = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("position"),
                    F.col("n").alias("n"),
                    F.coalesce(F.col(f"e{i}"), F.lit(0)).cast("bigint").alias("empty"),
                    F.col(f"lo{i}").alias("min_value"),
                    F.col(f"hi{i}").alias("max_value"),
                    F.col(f"mu{i}").alias("mean_value"),
                )
                for i in range(width)
            ]
        )
    )
    return row.select(per_pos.alias("p")).select("p.*")


def regression_mse(spark: SparkSession, root: str, weights: list[float] | None = None) -> DataFrame:
    w = weights if weights is not None else [1.0] * N_FEATURES
    return regression_job.mse(_points(spark, root), w)


def _gd(spark: SparkSession, root: str):
    key = ("gd", spark.sparkContext.applicationId, tables_stamp(spark, root))
    if key not in _memo:
        points = _points(spark, root).cache()
        _memo[key] = (points, regression_job.gradient_descent(points, N_FEATURES))
    return _memo[key]


def linear_regression_training(spark: SparkSession, root: str) -> DataFrame:
    return regression_job.train(table(spark, root, "regression_lines"), N_FEATURES + 1, new_run_dir(spark, "linear-regression"))


def linear_regression_steps(spark: SparkSession, root: str) -> DataFrame:
    _, steps = _gd(spark, root)
    rows = [(t, [float(x) for x in w], float(s), float(d), float(m)) for t, w, s, d, m in steps]
    schema = "step int, weights array<double>, step_size double, delta double, mse double"
    return spark.createDataFrame(rows, schema)


def linear_regression_exact(spark: SparkSession, root: str) -> DataFrame:
    points = _points(spark, root)
    w = regression_job.exact_weights(points, N_FEATURES)
    m = regression_job.mse(points, w)
    return m.select(F.array(*[F.lit(float(x)) for x in w]).alias("weights"), "mse")


def predict_linear(spark: SparkSession, root: str) -> DataFrame:
    points, steps = _gd(spark, root)
    return regression_job.predict(points, steps[-1][1])


# ------------------------------------------------------------- factor tables


def gramian(spark: SparkSession, root: str) -> DataFrame:
    return gramian_table(_start_users(spark, root), RANK)


def random_start_factors(spark: SparkSession, root: str, seed: int = 42, rank: int = RANK) -> DataFrame:
    listeners = table(spark, root, "listeners").select("user_id")
    return listeners.select("user_id", normal_factors(F.col("user_id"), rank, seed).alias("factors"))


def normal_equations(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    weighted = m.weighted()
    ne = normal_equations_op(weighted, _built_songs(spark, m.shape.n_songs), "user", new_run_dir(spark, "normal-equations"), RANK)
    return ne.select(F.col("id").alias("user_id"), "a", "b")


def predict_pairs(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    cells = m.summary().select("user_id", "song_id")
    return score_pairs(cells, _start_users(spark, root), _built_songs(spark, m.shape.n_songs))


def weighted_error(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    return weighted_error_op(m.split(), _start_users(spark, root), _built_songs(spark, m.shape.n_songs))


def implicit_objective_query(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    train = m.split().where(~F.col("is_validation"))
    obj = implicit_objective(train, _start_users(spark, root), _built_songs(spark, m.shape.n_songs), RANK, 0.8)
    return spark.createDataFrame([(obj,)], "objective double")


# ------------------------------------------------------------- implicit model


def implicit_song_step(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    train = m.split().where(~F.col("is_validation"))
    songs = implicit_step(train, _start_users(spark, root), "song", new_run_dir(spark, "song-step"), RANK, 0.8)
    return songs.select(F.col("id").alias("song_id"), "factors")


def implicit_user_step(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    train = m.split().where(~F.col("is_validation"))
    run = new_run_dir(spark, "user-step")
    songs = implicit_step(train, _start_users(spark, root), "song", run + "/songs", RANK, 0.8)
    users = implicit_step(train, songs, "user", run + "/users", RANK, 0.8)
    return users.select(F.col("id").alias("user_id"), "factors")


def _fitted(spark: SparkSession, root: str, start: str = "stored", seed: int = 42):
    """(history, users, songs) of implicit ALS from the stored or a random start."""
    key = ("fit", spark.sparkContext.applicationId, tables_stamp(spark, root), start, seed)
    if key not in _memo:
        m = _matrix(spark, root)
        if start == "stored":
            init = _start_users(spark, root)
        elif start == "svd":
            init = _svd(spark, root)[1]
        else:
            init = random_start_factors(spark, root, seed).select(F.col("user_id").alias("id"), "factors")
        _memo[key] = fit_implicit_job(spark, m.split(), init, new_run_dir(spark, f"fit-{start}"), ImplicitParams())
    return _memo[key]


def fit_implicit(spark: SparkSession, root: str) -> DataFrame:
    return _fitted(spark, root)[0]


def fit_implicit_random_start(spark: SparkSession, root: str) -> DataFrame:
    return _fitted(spark, root, "random", 42)[0]


def _sided(users: DataFrame, songs: DataFrame) -> DataFrame:
    return songs.select(F.lit("song").alias("side"), "id", "factors").unionByName(
        users.select(F.lit("user").alias("side"), "id", "factors")
    )


def fit_implicit_factors(spark: SparkSession, root: str) -> DataFrame:
    _, users, songs = _fitted(spark, root)
    return _sided(users, songs)


def per_user_validation_error(spark: SparkSession, root: str) -> DataFrame:
    _, users, songs = _fitted(spark, root)
    val = _matrix(spark, root).split().where(F.col("is_validation"))
    scored = attach_factors(val.select("user_id", "song_id", "weight"), users, songs)
    err = (F.lit(1.0) + F.col("weight")) * F.pow(score_col() - F.lit(1.0), 2)
    return scored.groupBy("user_id").agg(F.count("*").alias("n_cells"), F.avg(err).alias("error"))


def _catalogue(spark: SparkSession, n_songs: int) -> DataFrame:
    return spark.range(1, n_songs + 1).select("id")


def cold_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs without a training cell, which no model can score, with their held-out cells."""
    cells = _matrix(spark, root).split().groupBy("song_id").agg(F.count_if(~F.col("is_validation")).alias("train"), F.count_if("is_validation").alias("held"))
    songs = table(spark, root, "songs").select("song_id").distinct().join(cells, "song_id", "left")
    return songs.where(F.coalesce("train", F.lit(0)) == 0).select("song_id", F.coalesce("held", F.lit(0)).alias("validation_cells"))


def implicit_rank_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Errors of implicit ALS at several ranks after the last iteration, from the same split and starting factors."""
    rows = []
    for rank in (10, 20, RANK):
        if rank == RANK:
            history = _fitted(spark, root)[0]
        else:
            history = fit_implicit_job(spark, _matrix(spark, root).split(), _start_users(spark, root, rank), new_run_dir(spark, f"rank-{rank}"), ImplicitParams(rank=rank))[0]
        rows.append(history.orderBy(F.desc("iteration")).select(F.lit(rank).alias("rank"), "train_error", "validation_error").first())
    return spark.createDataFrame(rows, "rank int, train_error double, validation_error double")


def fold_in_listeners(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    _, _, songs = _fitted(spark, root)
    split = m.split()
    has_train = split.where(~F.col("is_validation")).select("user_id").distinct()
    cold_val = split.where(F.col("is_validation")).join(has_train, "user_id", "left_anti")
    users = implicit_step(cold_val, songs, "user", new_run_dir(spark, "fold-in"), RANK, 0.8)
    return users.select(F.col("id").alias("user_id"), "factors")


# ------------------------------------------------------------- SVD


def _svd(spark: SparkSession, root: str):
    key = ("svd", spark.sparkContext.applicationId, tables_stamp(spark, root))
    if key not in _memo:
        m = _matrix(spark, root)
        if RANK >= min(m.shape.n_users, m.shape.n_songs):
            raise ValueError(f"{RANK} singular values need more than {RANK} listeners and songs")
        train = m.split().where(~F.col("is_validation")).select("user_id", "song_id", "weight")
        sigma, users, songs = svd_model_op(train, m.shape.n_songs, RANK)
        run = new_run_dir(spark, "svd")
        _memo[key] = (sigma, save_table(users, run + "/users"), save_table(songs, run + "/songs"))
    return _memo[key]


def truncated_svd(spark: SparkSession, root: str) -> DataFrame:
    sigma = _svd(spark, root)[0]
    rows = [(k + 1, float(s)) for k, s in enumerate(sigma)]
    return spark.createDataFrame(rows, "k int, sigma double")


def svd_model(spark: SparkSession, root: str) -> DataFrame:
    _, users, songs = _svd(spark, root)
    return _sided(users, songs)


def svd_training_error(spark: SparkSession, root: str) -> DataFrame:
    _, users, songs = _svd(spark, root)
    err = weighted_error_op(_matrix(spark, root).split(), users, songs)
    return err.where(~F.col("is_validation")).select("n_cells", "error")


def approx_truncated_svd(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    train = m.split().where(~F.col("is_validation")).select("user_id", "song_id", "weight")
    sigma, v = approx_svd(train, m.shape.n_songs, RANK)
    n = m.shape.n_songs
    entries = v.select("id", F.posexplode("m").alias("k0", "value"))
    per_k = entries.groupBy("k0").agg(F.map_from_entries(F.collect_list(F.struct("id", "value"))).alias("col"))
    sig = spark.createDataFrame([(k, float(s)) for k, s in enumerate(sigma)], "k0 int, sigma_approx double")
    out = sig.join(per_k, "k0", "left")
    vec = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda s: F.coalesce(F.col("col")[s.cast("long")], F.lit(0.0)))
    return out.select((F.col("k0") + 1).cast("int").alias("k"), "sigma_approx", vec.alias("v"))


def approx_similar_songs(spark: SparkSession, root: str) -> DataFrame:
    _, _, songs = _fitted(spark, root)
    return approx_similar(songs, 10, RANK)


# ------------------------------------------------------------- whole implicit job


def svd_implicit_training(spark: SparkSession, root: str) -> DataFrame:
    return svd_job(spark, root, new_run_dir(spark, "svd-implicit"), ImplicitParams())


def resume_svd_implicit_training(spark: SparkSession, root: str) -> DataFrame:
    """Stop the job after the song step of iteration 3, then run it again to the end."""
    state = new_run_dir(spark, "svd-implicit-resume")
    try:
        svd_job(spark, root, state, ImplicitParams(), stop_after=("song", 3))
    except JobStopped:
        pass
    return svd_job(spark, root, state, ImplicitParams())


# ------------------------------------------------------------- explicit model


def _explicit(spark: SparkSession, root: str):
    key = ("explicit", spark.sparkContext.applicationId, tables_stamp(spark, root))
    if key not in _memo:
        ratings = table(spark, root, "song_ratings")
        stored = table(spark, root, "user_start_factors")
        start = lambda users: explicit_job.stored_start(users, stored, BUILT_RANK_EXPLICIT)
        _memo[key] = explicit_job.explicit_als(spark, ratings, start, new_run_dir(spark, "explicit"))
    return _memo[key]


def explicit_als_training(spark: SparkSession, root: str) -> DataFrame:
    return _explicit(spark, root)[0].drop("objective")


def explicit_als_random_start(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Explicit ALS from uniform starting factors, with the loss that its steps lower."""
    start = lambda users: users.select("id", uniform_factors(F.col("id"), BUILT_RANK_EXPLICIT, seed).alias("factors"))
    return explicit_job.explicit_als(spark, table(spark, root, "song_ratings"), start, new_run_dir(spark, "explicit-random"))[0]


def explicit_als_factors(spark: SparkSession, root: str) -> DataFrame:
    _, users, songs, _, _ = _explicit(spark, root)
    return _sided(users, songs)


def explicit_song_step(spark: SparkSession, root: str) -> DataFrame:
    return _explicit(spark, root)[3].select(F.col("id").alias("song_id"), "factors")


def explicit_user_step(spark: SparkSession, root: str) -> DataFrame:
    return _explicit(spark, root)[4].select(F.col("id").alias("user_id"), "factors")


def reconstruction_rmse(spark: SparkSession, root: str) -> DataFrame:
    ratings = table(spark, root, "song_ratings")
    cells = explicit_job.panel_cells(ratings)
    user_ids = explicit_job.panel_ids(ratings, "user_id").cache()
    song_ids = explicit_job.panel_ids(ratings, "song_id").cache()
    k = BUILT_RANK_EXPLICIT
    users = explicit_job.stored_start(user_ids, table(spark, root, "user_start_factors"), k)
    songs = song_ids.select("id", built_factors(F.col("id"), k).alias("factors"))
    grams = gramian_op(users, k), gramian_op(songs, k)
    sse, rmse, scaled = explicit_job.panel_rmse(cells, users, songs, *grams, user_ids.count(), song_ids.count())
    return spark.createDataFrame([(sse, rmse, scaled)], "sse double, rmse double, rmse_scaled double")


def ratings_grid_check(spark: SparkSession, root: str) -> DataFrame:
    ratings = table(spark, root, "song_ratings")
    n_songs = ratings.select("song_id").distinct().count()
    per_cell = ratings.groupBy("user_id", "song_id").agg(
        F.count("*").alias("rows"),
        F.max_by("rating", F.struct("rated_at", "rating_id")).alias("latest"),
    )
    per_user = per_cell.groupBy("user_id").agg(
        F.count("*").alias("cells"),
        F.sum((F.col("rows") > 1).cast("long")).alias("repeated"),
        F.sum(F.col("latest").isNull().cast("long")).alias("null_ratings"),
    )
    return per_user.select(
        "user_id",
        (F.lit(n_songs) - F.col("cells")).cast("bigint").alias("missing"),
        F.col("repeated").cast("bigint"),
        F.col("null_ratings").cast("bigint"),
    )


# ------------------------------------------------------------- sketches


def approx_distinct_listeners(spark: SparkSession, root: str) -> DataFrame:
    valid = _matrix(spark, root).valid()
    return valid.groupBy("song_id").agg(F.approx_count_distinct("user_id", 0.02).alias("listeners_approx"))


def approx_distinct_pairs(spark: SparkSession, root: str) -> DataFrame:
    valid = _matrix(spark, root).valid()
    return valid.agg(F.approx_count_distinct(F.struct("user_id", "song_id"), 0.01).alias("cells_approx"))


def approx_play_quantiles(spark: SparkSession, root: str) -> DataFrame:
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    cells = _matrix(spark, root).summary()
    row = cells.agg(F.percentile_approx("plays", qs, 10000).alias("v"))
    e = row.select(F.posexplode("v").alias("pos", "value_approx"))
    return e.select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("pos") + 1).alias("q"), "value_approx")


# ------------------------------------------------------------- model audits


def svd_residual(spark: SparkSession, root: str) -> DataFrame:
    """How much of the training matrix the rank-40 warm start captures.

    ‖R − UΣVᵀ‖²_F = ‖R‖²_F − Σσ², so the residual needs only σ and one sum of
    squared weights.
    """
    sigma = _svd(spark, root)[0]
    train = _matrix(spark, root).split().where(~F.col("is_validation"))
    total = F.coalesce(F.sum(F.col("weight") * F.col("weight")), F.lit(0.0))
    captured = float(sum(float(s) ** 2 for s in sigma))
    out = train.agg(total.alias("frobenius_sq"))
    return out.select(
        F.lit(len(sigma)).cast("int").alias("rank"),
        "frobenius_sq",
        F.lit(captured).alias("captured_sq"),
        F.sqrt(F.greatest(F.col("frobenius_sq") - F.lit(captured), F.lit(0.0))).alias("residual"),
        (F.lit(captured) / F.col("frobenius_sq")).alias("captured_share"),
    )
