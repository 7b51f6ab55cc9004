"""Soft-margin dual SVM with an RBF kernel and intercept, by distributed SMO.

The dual problem is ``min 1/2 a'Qa - e'a`` subject to ``y'a = 0`` and
``0 <= a <= C``, with ``Q_st = y_s y_t exp(-gamma |z_s - z_t|^2)``.  With
``f_t = sum_s a_s y_s K(z_s, z_t)``, a row's pull is ``v_t = y_t - f_t``.  As long
as some row that may rise has a larger pull than one that may fall, moving the
same amount from the one to the other lowers the objective.

Each pass over the training rows is one Spark job: every task scores its rows
against the current support vectors with NumPy and keeps its rows with the
strongest pull either way, and Spark reduces them to ``WORKING_ROWS`` per
configuration and direction.  The driver then moves pairs among these few rows
until they agree within ``tol`` or ``max_iter`` pairs have been moved, and the
next pass looks for new ones.  All configurations advance in the same job.
Ties go to the smaller ``point_id``, so the choice does not depend on
partitioning.  The driver holds only the support set and the chosen rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORKING_ROWS = 24

#: Outcomes of a fit that give a prediction; without rows of both classes it is an intercept alone.
SCORED = ("ok", "one_class", "empty")


@dataclass
class DualSettings:
    config_id: int
    gamma: float | None
    c: float | None
    max_iter: int | None
    tol: float = 1e-3


@dataclass
class DualFit:
    config_id: int
    alpha: dict = field(default_factory=dict)
    y: dict = field(default_factory=dict)
    z: dict = field(default_factory=dict)
    rho: float = 0.0
    steps: int = 0
    moves: list = field(default_factory=list)
    status: str = "ok"
    n: int = 0

    def support(self) -> list[tuple[int, float, list]]:
        """``(point_id, alpha * y, z)`` of every non-zero coefficient, by point_id."""
        return [(p, self.alpha[p] * self.y[p], self.z[p]) for p in sorted(self.alpha) if self.alpha[p] != 0.0]

    @property
    def intercept(self) -> float:
        return -self.rho


def _support_payload(fits: dict[int, DualFit], active, gammas) -> dict:
    out = {}
    for c in active:
        f = fits[c]
        ids = np.array(sorted(f.alpha), dtype=np.int64)
        alpha = np.array([f.alpha[p] for p in ids], dtype=np.float64)
        ys = np.array([f.y[p] for p in ids], dtype=np.float64)
        zs = np.array([f.z[p] for p in ids], dtype=np.float64) if len(ids) else np.zeros((0, 0))
        out[int(c)] = (ids, alpha, ys, zs, float(gammas[c] or 0.0))
    return out


def _task_helpers():
    """NumPy helpers for task-side code, built as closures so tasks carry them by value."""

    def decision(z, payload):
        ids, alpha, ys, zs, gamma = payload
        if len(ids) == 0:
            return np.zeros(z.shape[0])
        d = (z * z).sum(1)[:, None] + (zs * zs).sum(1)[None, :] - 2.0 * (z @ zs.T)
        k = np.exp(-gamma * np.maximum(d, 0.0))
        return k @ (alpha * ys)

    def matrix(xs, idx, width):
        off = xs.offsets.to_numpy()
        flat = xs.values.to_numpy(zero_copy_only=False)
        return flat[off[idx][:, None] + np.arange(width)]

    def alphas(payload, ids):
        known = payload[0]
        if len(known) == 0:
            return np.zeros(len(ids))
        pos = np.minimum(np.searchsorted(known, ids), len(known) - 1)
        return np.where(known[pos] == ids, payload[1][pos], 0.0)

    return decision, matrix, alphas


def _select_fn(payloads: dict, bounds: dict):
    """Per task: the rows of each configuration with the strongest pull up and down, with that pull."""

    _decision, _matrix, _alphas = _task_helpers()
    count = WORKING_ROWS

    def select(batches):
        import pyarrow as pa

        for b in batches:
            cid, pid, y = (b.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            offsets = b.column(3).offsets.to_numpy()
            for c in np.unique(cid):
                if int(c) not in payloads:
                    continue
                idx = np.flatnonzero(cid == c)
                z = _matrix(b.column(3), idx, int(offsets[idx[0] + 1] - offsets[idx[0]]))
                pull = y[idx] - _decision(z, payloads[int(c)])
                room = bounds[int(c)] - _alphas(payloads[int(c)], pid[idx])
                used = bounds[int(c)] - room
                for side in (1.0, -1.0):
                    free = np.flatnonzero(np.where(y[idx] == side, room, used) > 0)
                    top = free[np.lexsort((pid[idx][free], -side * pull[free]))[:count]]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(top), c), pa.int64()), pa.array(np.full(len(top), side)), pa.array(pull[top]),
                        pa.array(pid[idx][top], pa.int64()), pa.array(y[idx][top], pa.float64()), pa.array(list(z[top]), pa.list_(pa.float64())),
                    ], names=["config_id", "side", "pull", "point_id", "y", "z"])

    return select


def _select(train: DataFrame, payloads: dict, bounds: dict) -> dict[int, list]:
    """One Spark job: the rows of each configuration that pull most, ``WORKING_ROWS`` up and as many down."""
    found = train.mapInArrow(_select_fn(payloads, bounds), "config_id bigint, side double, pull double, point_id bigint, y double, z array<double>")
    strongest = Window.partitionBy("config_id", "side").orderBy(F.desc(F.col("side") * F.col("pull")), "point_id")
    out: dict[int, list] = {}
    for r in found.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= WORKING_ROWS).collect():
        out.setdefault(r["config_id"], []).append(r)
    return out


def _kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


def move_pairs(fit: DualFit, rows: list, c: float, gamma: float, tol: float, most: int) -> int:
    """Moves up to ``most`` pairs among the given rows and returns how many; 0 when their pulls agree within ``tol``.

    Moving ``t`` from row j to row i adds ``y_i t`` to one coefficient and takes
    ``y_j t`` from the other, which keeps ``y'a``.  The objective is lowest at
    ``t = (v_i - v_j) / |k_i - k_j|^2``, or as near to it as the box allows.
    """
    rows = sorted({r["point_id"]: r for r in rows}.values(), key=lambda r: r["point_id"])
    y, pull = (np.array([r[k] for r in rows], dtype=np.float64) for k in ("y", "pull"))
    alpha = np.array([fit.alpha.get(r["point_id"], 0.0) for r in rows])
    z = np.array([r["z"] for r in rows], dtype=np.float64)
    k = _kernel(z, z, gamma)
    moved = 0
    while moved < most:
        rise, fall = np.where(y > 0, c - alpha, alpha), np.where(y > 0, alpha, c - alpha)
        i = int(np.where(rise > 0, pull, -np.inf).argmax())
        j = int(np.where(fall > 0, pull, np.inf).argmin())
        if not (rise[i] > 0 and fall[j] > 0 and pull[i] - pull[j] >= tol):
            break
        step = min((pull[i] - pull[j]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-12), rise[i], fall[j])
        # A coefficient that reaches its bound is set to it, so that rounding leaves no room.
        alpha[i] = (c if y[i] > 0 else 0.0) if step == rise[i] else alpha[i] + y[i] * step
        alpha[j] = (0.0 if y[j] > 0 else c) if step == fall[j] else alpha[j] - y[j] * step
        pull -= step * (k[i] - k[j])
        fit.moves.append((rows[i]["point_id"], rows[j]["point_id"], float(step), float(alpha[i]), float(alpha[j])))
        moved += 1
    touched = {p for move in fit.moves[len(fit.moves) - moved:] for p in move[:2]}
    for r, a in zip(rows, alpha):
        if r["point_id"] in touched:
            fit.alpha[r["point_id"]], fit.y[r["point_id"]], fit.z[r["point_id"]] = float(a), r["y"], list(r["z"])
    return moved


def _intercept(fit: DualFit, rows: list, c: float, gamma: float) -> float:
    """The pull that all rows strictly inside the box share; without such rows, the middle of what the others allow."""
    support = [p for p in sorted(fit.alpha) if fit.alpha[p] > 0]
    inside = [p for p in support if fit.alpha[p] < c]
    if inside:
        z = np.array([fit.z[p] for p in support])
        f = _kernel(np.array([fit.z[p] for p in inside]), z, gamma) @ np.array([fit.alpha[p] * fit.y[p] for p in support])
        return float(np.mean(np.array([fit.y[p] for p in inside]) - f))
    up = max(r["pull"] for r in rows if r["side"] > 0)
    return (up + min(r["pull"] for r in rows if r["side"] < 0)) / 2.0


def fit_dual_many(spark: SparkSession, train: DataFrame, settings: list[DualSettings]) -> dict[int, DualFit]:
    """Fit every configuration of ``train`` (``config_id, point_id, y, z``) with SMO.

    Configurations with no rows, a single class, non-finite or ragged ``z``,
    or unusable settings are returned with a non-ok ``status``.
    """
    train = train.select("config_id", "point_id", "y", "z")
    stats = {r["config_id"]: r for r in train.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") > 0).alias("pos"),
        F.min(F.size("z")).alias("lo"), F.max(F.size("z")).alias("hi"),
        F.count_if(~F.forall("z", lambda v: v.isNotNull() & ~F.isnan(v)
                                & (F.abs(v) != F.lit(float("inf"))))).alias("bad")).collect()}
    fits: dict[int, DualFit] = {}
    by_id = {s.config_id: s for s in settings}
    for s in settings:
        st = stats.get(s.config_id)
        f = DualFit(config_id=s.config_id, n=int(st["n"]) if st else 0)
        if not st or st["n"] == 0:
            f.status = "empty"
        elif st["lo"] != st["hi"] or st["lo"] == 0:
            f.status = "ragged"
        elif st["bad"]:
            f.status = "non_finite"
        elif st["pos"] in (0, st["n"]):
            f.status = "one_class"
            f.rho = -1.0 if st["pos"] else 1.0
        elif not (s.gamma and s.gamma > 0 and s.c and s.c > 0 and s.max_iter and s.max_iter > 0):
            f.status = "bad_settings"
        fits[s.config_id] = f
    gammas = {c: by_id[c].gamma for c in fits}
    bounds = {c: by_id[c].c for c in fits}
    running = {c for c, f in fits.items() if f.status == "ok"}
    while running:
        picks = _select(train, _support_payload(fits, running, gammas), bounds)
        for c in list(running):
            left = by_id[c].max_iter - fits[c].steps
            moved = move_pairs(fits[c], picks.get(c, []), bounds[c], gammas[c], by_id[c].tol, left)
            fits[c].steps += moved
            if not moved:
                # These pulls belong to the final coefficients.
                fits[c].rho = -_intercept(fits[c], picks[c], bounds[c], gammas[c])
                running.discard(c)
    return fits


def dual_scores(spark: SparkSession, rows: DataFrame, fits: dict[int, DualFit], gammas: dict) -> DataFrame:
    """``config_id, point_id, score`` of rows (``config_id, point_id, z``) under fitted models."""
    payloads = _support_payload(fits, [c for c, f in fits.items() if f.status in SCORED], gammas)
    rhos = {c: f.rho for c, f in fits.items()}
    _decision, _matrix, _ = _task_helpers()

    def score(batches):
        import pyarrow as pa

        for b in batches:
            if b.num_rows == 0:
                continue
            cid = b.column(0).to_numpy(zero_copy_only=False)
            pid = b.column(1).to_numpy(zero_copy_only=False)
            zs = b.column(2)
            out_c, out_p, out_s = [], [], []
            for c in np.unique(cid):
                pay = payloads.get(int(c))
                if pay is None:
                    continue
                idx = np.nonzero(cid == c)[0]
                width = pay[3].shape[1] if pay[3].size else 1
                z = _matrix(zs, idx, width) if pay[3].size else np.zeros((len(idx), 1))
                out_c.append(cid[idx])
                out_p.append(pid[idx])
                out_s.append(_decision(z, pay) - rhos[int(c)])
            if out_c:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out_c)), pa.array(np.concatenate(out_p)),
                     pa.array(np.concatenate(out_s))], names=["config_id", "point_id", "score"])

    return rows.select("config_id", "point_id", "z").mapInArrow(score, "config_id bigint, point_id bigint, score double")


def replayed_objectives(fit: DualFit, gamma: float) -> list[float]:
    """The dual objective at the start and after each pair update of a fit."""
    ids = sorted(fit.z)
    place = {p: i for i, p in enumerate(ids)}
    k = _kernel(*[np.array([fit.z[p] for p in ids])] * 2, gamma) if ids else None
    b, out = np.zeros(len(ids)), [0.0]
    for raised, lowered, step, _, _ in fit.moves:
        b[place[raised]] += step
        b[place[lowered]] -= step
        out.append(float(np.abs(b).sum() - b @ k @ b / 2))
    return out


def replayed_violations(train: DataFrame, fits: dict[int, DualFit], settings: dict) -> dict[tuple[int, int], float]:
    """How far the pulls of all training rows disagree at the start and after each update: ``(config_id, update)``.

    One pass over ``train`` (``config_id, point_id, y, z``): each task follows the
    pulls of its rows through all updates and keeps their extremes, which Spark
    reduces to one pair per configuration and update.
    """
    plans = {int(c): (fit.moves, fit.z, float(settings[c]["gamma"]), float(settings[c]["c"]))
             for c, fit in fits.items() if fit.status == "ok"}
    _, _matrix, _ = _task_helpers()

    def extremes(batches):
        import pyarrow as pa

        for b in batches:
            cid, pid, y = (b.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            offsets = b.column(3).offsets.to_numpy()
            for c in np.unique(cid):
                if int(c) not in plans:
                    continue
                moves, zs, gamma, bound = plans[int(c)]
                idx = np.flatnonzero(cid == c)
                z = _matrix(b.column(3), idx, int(offsets[idx[0] + 1] - offsets[idx[0]]))
                pull, alpha = y[idx].astype(float), np.zeros(len(idx))
                up, down = [], []
                for move in [None, *moves]:
                    if move:
                        raised, lowered, step, alpha_raised, alpha_lowered = move
                        near = [np.exp(-gamma * ((z - np.array(zs[p])) ** 2).sum(axis=1)) for p in (raised, lowered)]
                        pull = pull - step * (near[0] - near[1])
                        alpha[pid[idx] == raised], alpha[pid[idx] == lowered] = alpha_raised, alpha_lowered
                    positive = y[idx] > 0
                    rise, fall = np.where(positive, alpha < bound, alpha > 0), np.where(positive, alpha > 0, alpha < bound)
                    up.append(pull[rise].max() if rise.any() else -np.inf)
                    down.append(pull[fall].min() if fall.any() else np.inf)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(up), c), pa.int64()), pa.array(range(len(up)), pa.int32()), pa.array(up), pa.array(down),
                ], names=["config_id", "update", "up", "down"])

    found = train.select("config_id", "point_id", "y", "z").mapInArrow(
        extremes, "config_id bigint, update int, up double, down double")
    rows = found.groupBy("config_id", "update").agg((F.max("up") - F.min("down")).alias("gap")).collect()
    return {(r["config_id"], r["update"]): max(r["gap"], 0.0) for r in rows}
