"""The implicit-feedback training job, resumable from its saved state.

Every stage writes its output under one state folder; Spark's ``_SUCCESS``
marker says a stage finished. A restarted job with the same state folder skips
finished stages, so a stop anywhere (a lost driver, a killed application)
costs only the stage in flight. Each history row is its own small table, so it
is written exactly once however often the job restarts.

Layout: ``cells``, ``quarantine``, ``split``, ``svd/users``, ``svd/songs``,
``routing``, ``iter_<t>/songs``, ``iter_<t>/users`` (``iter_<t>/listeners`` if the
catalogue is small), ``history/iteration=<t>``,
``final/iteration=<t>/users`` and ``songs``.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import interactions as ops
from cadenza.operators import small_catalogue as small
from cadenza.functions.vectors import head
from cadenza.operators.factors import gramian, weighted_error
from cadenza.operators.implicit import errors_and_objective, few_to_solve, implicit_step, route, step_by_fixed
from cadenza.operators.split import holdout_split
from cadenza.operators.svd import svd_model
from cadenza.plans.matrix import dump_figures, read_play_lines
from cadenza.session import content_stamp, folder_stamp, path_exists, save_table
from cadenza.sources import dump_lines
from cadenza.sources.tables import MatrixShape, matrix_shape, tables_stamp

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("train_error", T.DoubleType()),
        T.StructField("validation_error", T.DoubleType()),
        T.StructField("objective", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class ImplicitParams:
    rank: int = 40
    iterations: int = 5
    reg: float = 0.8
    train_fraction: float = 0.8
    seed: int = 42
    max_group_rows: int = 1 << 18


class JobStopped(RuntimeError):
    """Raised when a run is asked to stop after a given half-step."""


def done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def stage(spark: SparkSession, path: str, build) -> DataFrame:
    """The stored table at ``path``, building and writing it first if absent."""
    if not done(spark, path):
        save_table(build(), path)
    return spark.read.parquet(path)


def check_state(spark: SparkSession, state: str, p: ImplicitParams, source: str = "") -> None:
    """Tie the folder ``state`` to its parameters and input. More iterations may continue a run; any other change is refused."""
    wanted = json.dumps(asdict(replace(p, iterations=0)) | {"source": source}, sort_keys=True)
    stored = stage(spark, f"{state}/parameters", lambda: spark.createDataFrame([(wanted,)], "parameters string")).first()[0]
    if stored != wanted:
        raise ValueError(f"{state} holds a run with other parameters or input; use a new folder")


def _history_row(spark, state, t, figures) -> None:
    """Store what ``figures()`` gives: training error, validation error and loss."""
    path = f"{state}/history/iteration={t}"
    if done(spark, path):
        return
    row = [(t, *figures())]
    spark.createDataFrame(row, HISTORY_SCHEMA).drop("iteration").coalesce(1).write.mode("overwrite").parquet(path)


def read_history(spark: SparkSession, state: str, iterations: int) -> DataFrame:
    h = spark.read.schema(
        T.StructType(HISTORY_SCHEMA.fields[1:] + [T.StructField("iteration", T.IntegerType())])
    ).parquet(f"{state}/history")
    return h.where(F.col("iteration") <= iterations).select(*[f.name for f in HISTORY_SCHEMA.fields]).orderBy("iteration")


def run_iterations(
    spark: SparkSession,
    split: DataFrame,
    init_users: DataFrame,
    state: str,
    p: ImplicitParams,
    stop_after: tuple[str, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Alternate song and user steps ``p.iterations`` times; returns final (users, songs).

    Resumes from the last saved half-step under ``state``.
    """
    train = split.where(~F.col("is_validation")).select("user_id", "song_id", "weight")
    if few_to_solve(spark, train, "song", p.rank, small.MAX_SONGS):
        users, songs = _small_iterations(spark, split, init_users, state, p, stop_after)
    else:
        users, songs = _routed_iterations(spark, split, train, init_users, state, p, stop_after)
    final_users = stage(spark, f"{state}/final/iteration={p.iterations}/users", lambda: users)
    final_songs = stage(spark, f"{state}/final/iteration={p.iterations}/songs", lambda: songs)
    return final_users, final_songs


def _small_iterations(spark, split, init_users, state, p: ImplicitParams, stop_after) -> tuple[DataFrame, DataFrame | None]:
    """The iterations for a catalogue whose factors fit in every task: one pass over the listeners each."""
    rows = stage(spark, f"{state}/routing/listeners", lambda: small.listener_rows(split))
    solved, gram, songs = None, None, None
    for t in range(1, p.iterations + 1):
        sp, up = f"{state}/iter_{t}/songs", f"{state}/iter_{t}/listeners"
        finished = done(spark, up)
        if not done(spark, sp):
            if solved is None:
                gram = gramian(init_users.select(head(F.col("factors"), p.rank).alias("factors")), p.rank)
                solved = small.start_systems(rows, init_users, p.rank)
            small.solve_songs(solved, gram, sp, p.rank, p.reg)
        if stop_after == ("song", t) and not finished:
            raise JobStopped(f"stopped after the song step of iteration {t}")
        songs = spark.read.parquet(sp)
        factors = small.song_factors(songs, p.rank)
        solved = spark.read.parquet(up) if finished else small.solve_listeners(rows, factors, up, p.rank, p.reg)
        if stop_after == ("user", t) and not finished:
            raise JobStopped(f"stopped after the user step of iteration {t}")
        gram, sums = small.totals(solved, p.rank)

        def figures() -> tuple[float, float, float]:
            errors = [float(error / n) if n else 0.0 for n, error, _ in sums]
            song_gram = factors[1].T @ factors[1]
            return *errors, float(np.sum(gram * song_gram) + sums[0, 2] + p.reg * (np.trace(gram) + np.trace(song_gram)))

        _history_row(spark, state, t, figures)
    return init_users if solved is None else small.listener_factors(solved), songs


def _routed_iterations(spark, split, train, init_users, state, p: ImplicitParams, stop_after) -> tuple[DataFrame, DataFrame | None]:
    """The iterations for any catalogue: factors are sent to the blocks of cells that need them."""
    few_songs = few_to_solve(spark, train, "song", p.rank)
    route_songs = None if few_songs else route(train, "song", f"{state}/routing/song", p.max_group_rows)
    route_cells = route(split, "user", f"{state}/routing/user", p.max_group_rows, by=("is_validation",))
    route_users = replace(route_cells, cells=route_cells.cells.where("not is_validation").drop("is_validation"))
    users, songs = init_users, None
    # Each Gram matrix serves twice: as a step's left-hand side and in the loss.
    gram_users = None
    for t in range(1, p.iterations + 1):
        sp, up = f"{state}/iter_{t}/songs", f"{state}/iter_{t}/users"
        if done(spark, up):
            songs, users = spark.read.parquet(sp), spark.read.parquet(up)
            gram_users = None
            resumed = True
        else:
            resumed = False
            if done(spark, sp):
                songs = spark.read.parquet(sp)
            else:
                if gram_users is None:
                    gram_users = gramian(users.select("id", head(F.col("factors"), p.rank).alias("factors")), p.rank)
                if few_songs:
                    songs = step_by_fixed(route_users, users, sp, p.rank, p.reg, gram_users)
                else:
                    songs = implicit_step(
                        train, users, "song", sp, p.rank, p.reg, p.max_group_rows, routing=route_songs, gram=gram_users
                    )
            if stop_after == ("song", t):
                raise JobStopped(f"stopped after the song step of iteration {t}")
            gram_songs = gramian(songs, p.rank)
            users = implicit_step(
                train, songs, "user", up, p.rank, p.reg, p.max_group_rows, routing=route_users, gram=gram_songs
            )
            gram_users = gramian(users, p.rank)
            if stop_after == ("user", t):
                raise JobStopped(f"stopped after the user step of iteration {t}")
        grams = None if resumed else (gram_users, gram_songs)
        _history_row(spark, state, t, lambda: errors_and_objective(route_cells, users, songs, p.rank, p.reg, grams))
    return users, songs


def fit_implicit(
    spark: SparkSession,
    split: DataFrame,
    init_users: DataFrame,
    state: str,
    p: ImplicitParams = ImplicitParams(),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Implicit ALS from given starting user factors: (history, users, songs).

    ``state`` belongs to these cells, starting factors and parameters; a call with others is refused.
    """
    check_state(spark, state, p, f"{content_stamp(split)} {content_stamp(init_users)}")
    stored = stage(spark, f"{state}/split", lambda: split)
    users, songs = run_iterations(spark, stored, init_users, state, p)
    return read_history(spark, state, p.iterations), users, songs


def load_dump(spark: SparkSession, lines: DataFrame, order_col: str, shape: MatrixShape, state: str) -> tuple[DataFrame, DataFrame]:
    """Validate ``lines`` (file_name, line and the load order ``order_col``) once; store and return (validated, cells).

    Rejected lines are stored as ``quarantine``; only they keep their text.
    """

    def validate() -> DataFrame:
        typed = dump_lines.validate_dump_lines(lines, shape)
        return typed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))

    validated = stage(spark, f"{state}/validated", validate)
    stage(spark, f"{state}/quarantine", lambda: dump_lines.quarantined(validated).select(order_col, "file_name", "line", "reason"))
    cells = stage(spark, f"{state}/cells", lambda: dump_lines.latest_cells(validated, order_col))
    return validated, cells


def svd_implicit_training(
    spark: SparkSession,
    root: str,
    state: str,
    p: ImplicitParams = ImplicitParams(),
    stop_after: tuple[str, int] | None = None,
) -> DataFrame:
    """``train_from_lines`` on the ``play_lines`` table under ``root``."""
    check_state(spark, state, p, tables_stamp(spark, root))
    return train_from_lines(spark, read_play_lines(spark, root), "line_id", matrix_shape(spark, root), state, p, stop_after)


def train_from_folder(
    spark: SparkSession,
    folder: str,
    shape: MatrixShape,
    state: str,
    p: ImplicitParams = ImplicitParams(),
    stop_after: tuple[str, int] | None = None,
) -> DataFrame:
    """``train_from_lines`` on a folder of tab-separated dump files, read by file name, then by position."""
    check_state(spark, state, p, f"{folder_stamp(spark, folder)} {shape}")
    return train_from_lines(spark, dump_lines.read_dump_folder(spark, folder), "seq", shape, state, p, stop_after)


def train_from_lines(
    spark: SparkSession,
    lines: DataFrame,
    order_col: str,
    shape: MatrixShape,
    state: str,
    p: ImplicitParams,
    stop_after: tuple[str, int] | None = None,
) -> DataFrame:
    """Dump lines → cells → scale → exact split → rank-``p.rank`` SVD → implicit ALS.

    Returns the history: row 0 is the SVD model (training error only), rows
    1..iterations the model after each iteration.
    """
    validated, cells = load_dump(spark, lines, order_col, shape, state)

    def build_split():
        fig = dump_figures(validated, shape, order_col).first()
        if fig is None or not fig["nonzero"]:
            raise ValueError("confidence alpha needs at least one valid positive count")
        alpha = float(fig["alpha"])
        weighted = stage(spark, f"{state}/weighted", lambda: ops.scaled_cells(cells, alpha))
        return holdout_split(weighted, p.train_fraction, p.seed)

    split = stage(spark, f"{state}/split", build_split)
    train = split.where(~F.col("is_validation")).select("user_id", "song_id", "weight")
    if not done(spark, f"{state}/svd/songs"):
        _, svd_users, svd_songs = svd_model(train, shape.n_songs, p.rank)
        save_table(svd_users, f"{state}/svd/users")
        save_table(svd_songs, f"{state}/svd/songs")
    svd_users = spark.read.parquet(f"{state}/svd/users")
    svd_songs = spark.read.parquet(f"{state}/svd/songs")
    row0 = f"{state}/history/iteration=0"
    if not done(spark, row0):
        err = {r["is_validation"]: r["error"] for r in weighted_error(split, svd_users, svd_songs).collect()}
        spark.createDataFrame([(0, float(err[False]), None, None)], HISTORY_SCHEMA).drop("iteration").coalesce(
            1
        ).write.mode("overwrite").parquet(row0)
    run_iterations(spark, split, svd_users, state, p, stop_after)
    return read_history(spark, state, p.iterations)
