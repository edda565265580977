"""Dense NumPy statements of the model formulas, for small table sets."""

from __future__ import annotations

import numpy as np

from cadenza.plans.reference_sql import reference_sql

from compare import duck


def split_matrices(root: str):
    """(R_train, R_val, n_users, n_songs) as dense arrays from the reference split SQL."""
    con = duck(root)
    nu = con.execute("SELECT max(user_id) FROM listeners").fetchall()[0][0]
    ns = con.execute("SELECT max(song_id) FROM songs").fetchall()[0][0]
    rows = con.execute(reference_sql()["holdout_split"]).fetchall()
    rt = np.zeros((nu, ns))
    rv = np.zeros((nu, ns))
    for u, s, w, v in rows:
        (rv if v else rt)[u - 1, s - 1] = w
    return rt, rv, nu, ns


def start_users(root: str, nu: int, rank: int = 40) -> np.ndarray:
    con = duck(root)
    x = np.zeros((nu, rank))
    for u, f in con.execute("SELECT user_id, factors FROM user_start_factors").fetchall():
        x[u - 1] = f[:rank]
    return x


def implicit_half_step(r: np.ndarray, fixed: np.ndarray, reg: float) -> np.ndarray:
    """Solve every row of ``r`` (rows = solving side) against ``fixed``."""
    k = fixed.shape[1]
    base = fixed.T @ fixed + reg * np.eye(k)
    out = np.zeros((r.shape[0], k))
    for i in range(r.shape[0]):
        nz = np.flatnonzero(r[i])
        if len(nz) == 0:
            continue
        f = fixed[nz]
        w = r[i, nz]
        out[i] = np.linalg.solve(base + (f * w[:, None]).T @ f, f.T @ (1 + w))
    return out


def weighted_error(r: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    nz = np.nonzero(r)
    if len(nz[0]) == 0:
        return 0.0
    score = np.sum(x[nz[0]] * y[nz[1]], axis=1)
    return float(np.mean((1 + r[nz]) * (score - 1) ** 2))


def objective(rt: np.ndarray, x: np.ndarray, y: np.ndarray, reg: float) -> float:
    p = (rt != 0).astype(float)
    s = x @ y.T
    return float(np.sum((1 + rt) * (p - s) ** 2) + reg * (np.sum(x * x) + np.sum(y * y)))


def fit(rt, rv, x, iterations=5, reg=0.8):
    hist = []
    for t in range(1, iterations + 1):
        y = implicit_half_step(rt.T, x, reg)
        x = implicit_half_step(rt, y, reg)
        hist.append((t, weighted_error(rt, x, y), weighted_error(rv, x, y), objective(rt, x, y, reg)))
    return hist, x, y
