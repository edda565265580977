"""The fit for few songs and many listeners gives the model of the general one, from one pass over the cells each time."""

import numpy as np
import pytest

from cadenza.operators import implicit
from cadenza.plans import implicit_job
from cadenza.plans.implicit_job import ImplicitParams, JobStopped, fit_implicit, read_history, run_iterations
from cadenza.session import new_run_dir

P = ImplicitParams(rank=3, iterations=3)


def _cells_and_start(spark):
    """Made-up cells: listeners with held-out cells only, listeners without starting factors, a song that is only held out."""
    draw = np.random.default_rng(8)
    cells = [(u, int(s), float(draw.integers(1, 9)), u > 55 or bool(draw.random() < 0.2)) for u in range(1, 61) for s in draw.choice(np.arange(1, 13), 7, replace=False)]
    split = spark.createDataFrame([*cells, (3, 40, 2.0, True)], "user_id long, song_id long, weight double, is_validation boolean")
    start = spark.createDataFrame([(u, draw.standard_normal(3).tolist()) for u in range(1, 65) if u % 9], "id long, factors array<double>")
    return split, start


def _model(history, users, songs):
    return [{r[0]: np.array(list(r[1:]) if table is history else r[1], float) for r in table.collect()} for table in (history, users, songs)]


def test_few_songs_are_fitted_without_moving_cells(spark, monkeypatch):
    split, start = _cells_and_start(spark)
    plain = _model(*fit_implicit(spark, split, start, new_run_dir(spark, "fit-plain"), P))
    monkeypatch.setattr(implicit_job, "few_to_solve", lambda *_: True)
    monkeypatch.setattr(implicit, "in_blocks", None)  # would send cells and factors to blocks
    few = _model(*fit_implicit(spark, split, start, new_run_dir(spark, "fit-few"), P))
    for got, want in zip(few, plain):
        assert got.keys() == want.keys()
        for key, values in want.items():
            np.testing.assert_allclose(got[key], values, rtol=1e-8, atol=1e-10)


@pytest.mark.parametrize("stop", [("song", 2), ("user", 2)])
def test_a_stopped_fit_of_few_songs_goes_on(spark, monkeypatch, stop):
    split, start = _cells_and_start(spark)
    monkeypatch.setattr(implicit_job, "few_to_solve", lambda *_: True)
    whole, state = new_run_dir(spark, "few-whole"), new_run_dir(spark, "few-stopped")
    users, songs = run_iterations(spark, split, start, whole, P)
    want = _model(read_history(spark, whole, 3), users, songs)
    with pytest.raises(JobStopped):
        run_iterations(spark, split, start, state, P, stop_after=stop)
    users, songs = run_iterations(spark, split, start, state, P)
    for a, b in zip(_model(read_history(spark, state, 3), users, songs), want):
        assert a.keys() == b.keys()
        for key, values in b.items():
            np.testing.assert_allclose(a[key], values, rtol=1e-12)
