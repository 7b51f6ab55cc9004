"""Soft-margin linear SVM by fixed-step subgradient descent, many models at once.

For a configuration with training rows ``(x_i, y_i)``, ``y_i = +-1``, and
``n`` rows, each step is

    g = n * reg * w - sum_{i: y_i (w . x_i) < 1} y_i x_i        (divided by n in mean mode)
    w <- w - lr * g

starting from ``w = 0`` for exactly ``max_iter`` steps.  The cost recorded at
each step, before its update, is ``reg * |w|_2 + (1/n) sum_i max(0, 1 - y_i (w . x_i))``.

All configurations train together: each step is ONE Spark aggregation over
the cached blocks of training rows (:mod:`hingeline.operators.blocks`).  The
current weights travel with the task code (their size is the number of
configurations times the model width, fixed by the catalogue, never by the
data).  Tasks add up their own rows first and are of equal size, so a
configuration holding a third of all rows costs no more than the others per
task.  Only the summed gradient (model-sized) comes back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.functions.vectors import all_finite
from hingeline.operators.blocks import block_sums, near_rows, packed, row_work
from hingeline.operators.mapping import slow_kernel


@dataclass
class SubgradientSettings:
    config_id: int
    lr: float | None
    reg: float | None
    max_iter: int | None
    mean_gradient: bool = False
    kernel_ok: bool = True
    width: int = 0


@dataclass
class SubgradientFit:
    config_id: int
    n: int = 0
    width: int = 0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    costs: list = field(default_factory=list)
    status: str = "ok"


class TrainingInputError(ValueError):
    """Raised for training input that cannot be fitted (empty, ragged, non-finite, bad labels)."""


def check_training_input(train: DataFrame) -> dict:
    """Per configuration: row count, width range, non-finite rows and bad targets."""
    rows = train.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size("x")).alias("min_w"),
        F.max(F.size("x")).alias("max_w"),
        F.sum(F.when(F.col("x").isNull() | ~all_finite("x"), 1).otherwise(0)).alias("bad_x"),
        F.sum(F.when(F.col("y").isNull() | ~F.col("y").isin(-1.0, 1.0), 1).otherwise(0)).alias("bad_y"),
    ).collect()
    return {r["config_id"]: r.asDict() for r in rows}


def input_status(stats: dict | None) -> str:
    if not stats or stats["n"] == 0:
        return "empty"
    if stats["min_w"] != stats["max_w"] or stats["min_w"] is None or stats["min_w"] <= 0:
        return "ragged"
    if stats["bad_x"]:
        return "non_finite"
    if stats["bad_y"]:
        return "bad_label"
    return "ok"


def settings_ok(s: SubgradientSettings) -> bool:
    return (s.kernel_ok and s.lr is not None and s.lr > 0 and s.reg is not None and s.reg >= 0
            and s.max_iter is not None and s.max_iter > 0)


def fit_many(spark: SparkSession, train: DataFrame, settings: list[SubgradientSettings],
             mappers: dict | None = None) -> dict[int, SubgradientFit]:
    """Fit every configuration of ``train`` (``config_id, y, x``) with its own settings.

    ``mappers`` (see :func:`hingeline.operators.mapping.kernel_sources`) names
    configurations whose ``x`` holds raw coordinates to be mapped to kernel
    rows inside the tasks.  ``train`` is read a few times to check it and to pack it into
    cached blocks, which the loop reads once per step.  Configurations with empty input keep
    ``w = 0`` at the ``width`` of their settings; those with ragged or non-finite input, or unusable settings,
    are returned with a non-ok ``status`` and are not stepped.
    """
    stats = check_training_input(train)
    fits: dict[int, SubgradientFit] = {}
    for s in settings:
        st = stats.get(s.config_id)
        status = input_status(st)
        if status == "ok" and not settings_ok(s):
            status = "bad_settings"
        width = int(st["max_w"]) if st and st["max_w"] is not None else s.width
        if mappers and s.config_id in mappers:
            width = int(mappers[s.config_id][1].shape[0])
        fits[s.config_id] = SubgradientFit(
            config_id=s.config_id, n=int(st["n"]) if st else 0, width=width,
            weights=np.zeros(width if status in ("ok", "empty", "bad_settings") else 0), status=status)
    by_id = {s.config_id: s for s in settings}
    ok = [c for c, f in fits.items() if f.status == "ok"]
    if not ok:
        return fits
    one = F.when(F.col("y") > 0, 1).otherwise(0)
    rows = train.select("config_id", F.lit(0).alias("fold"), one.alias("class"), "x", *(["point_id"] if "point_id" in train.columns else []))
    stored = {c: m for c, m in (mappers or {}).items() if c in ok and slow_kernel(m)}
    computed = {c: m for c, m in (mappers or {}).items() if c not in stored}
    work = {c: fits[c].n * row_work(fits[c].width if c in stored else int(stats[c]["max_w"]), computed.get(c)) for c in ok}
    blocks = packed(rows, ok, sum(fits[c].n for c in ok), work, stored, near_rows(computed))
    for step in range(max(by_id[c].max_iter for c in ok)):
        active = {c: fits[c].weights[:, None] for c in ok if step < by_id[c].max_iter}
        for c, sums in block_sums(blocks, active, computed, _violations).items():
            f, s = fits[c], by_id[c]
            f.costs.append(s.reg * float(np.linalg.norm(f.weights)) + float(sums[-1]) / f.n)
            grad = f.n * s.reg * f.weights - sums[:-1]
            if s.mean_gradient:
                grad = grad / f.n
            f.weights = f.weights - s.lr * grad
    blocks.unpersist()
    return fits


def _violations(_, scores: np.ndarray, fold: np.ndarray, cls: np.ndarray) -> tuple[np.ndarray, list]:
    """``y`` of the rows that violate the margin (0 for others), and the sum of their hinge losses."""
    y = np.where(cls[:, None] == 1, 1.0, -1.0)
    short = 1.0 - y * scores
    return y * (short > 0.0), [np.maximum(short, 0.0).sum()]


def persist(df: DataFrame) -> DataFrame:
    """Cache a table that an iterative loop reads once per step (spills to disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def score_fn(weights: dict[int, np.ndarray], mappers: dict):
    """Task code: ``w . x`` of every row (x mapped to kernel rows where a mapper is given)."""
    from hingeline.operators.mapping import task_mapper

    to_kernel = task_mapper(mappers)

    def scores(batches):
        import pyarrow as pa

        for b in batches:
            if b.num_rows == 0:
                continue
            cid = b.column(0).to_numpy(zero_copy_only=False)
            xs = b.column(4)
            off = xs.offsets.to_numpy()
            flat = xs.values.to_numpy(zero_copy_only=False)
            take, out = [], []
            for c in np.unique(cid):
                w = weights.get(int(c))
                if w is None:
                    continue
                idx = np.nonzero(cid == c)[0]
                width = int(off[idx[0] + 1] - off[idx[0]])
                x = flat[off[idx][:, None] + np.arange(width)]
                if int(c) in mappers:
                    x = to_kernel(int(c), x)
                take.append(idx)
                # Without training rows there is no kernel row or weight to multiply: w is still 0.
                out.append(x @ w if x.shape[1] == len(w) else np.full(len(idx), np.nan if len(w) else 0.0))
            if take:
                sub = b.take(pa.array(np.concatenate(take)))
                s = np.concatenate(out)
                yield pa.RecordBatch.from_arrays(
                    [sub.column(0), sub.column(1), sub.column(2), sub.column(3),
                     pa.array(s, pa.float64(), mask=np.isnan(s))],
                    names=["config_id", "point_id", "part", "class", "score"])

    return scores


SCORE_SCHEMA = "config_id bigint, point_id bigint, part string, class int, score double"
