"""Mapped training tables: each configuration's rows with their feature vector ``x``.

Explicit maps are pure projections.  Kernel maps replace a row by its kernel
values against the configuration's landmarks: the landmarks of all kernel
configurations (bounded by ``n_landmarks`` each) are gathered into one array
row per configuration and broadcast to the rows, so the large side is never
shuffled.  Standardized rows are centred and scaled by training moments.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.functions.sizing import broadcast_if_small, groups
from hingeline.functions.maps import explicit_map
from hingeline.operators.configs import (landmark_arrays, moment_arrays, select_landmarks, standardize,
                                         training_moments)

@dataclass(frozen=True)
class SuppliedKernel:
    """A caller's kernel with the settings of one configuration.

    ``function(p, l, settings)`` gets NumPy arrays whose last axis holds
    coordinates and returns one value for each pair that they broadcast to, so it
    is written as for two points.  ``settings`` maps the configuration's column
    names to their values.  The function travels to the tasks.
    """
    function: Callable
    settings: dict

    def values(self, points, centers):
        """Kernel values of every point (rows) against every center (columns), a few rows at a time.

        Coordinates lie one after the other in memory, so what the function does along its last axis runs over whole arrays.
        """
        import numpy as np

        out = np.empty((len(points), len(centers)))
        points, centers = np.asfortranarray(points), np.asfortranarray(centers)
        step = max(1, PART_VALUES // 2 // max(1, centers.size))
        for at in range(0, len(points), step):
            out[at:at + step] = self.function(points[at:at + step, None, :], centers[None, :, :], self.settings)
        return out


ROW_KEYS = ("config_id", "point_id", "part", "class")

# Kernel values that a task computes at a time: few enough to stay in a processor's cache.
PART_VALUES = 1 << 16

# A Gaussian kernel value exp(-FAR) is lost in the rounding of any sum with a landmark's own value.
FAR = 50.0


def signed(cls: str = "class") -> F.Column:
    """+1.0 for class 1 and -1.0 for class 0 (null otherwise)."""
    c = F.col(cls)
    return F.when(c == 1, F.lit(1.0)).when(c == 0, F.lit(-1.0))


def explicit_rows(rows: DataFrame) -> DataFrame:
    """Rows of raw, quadratic, cubic and radial configurations with ``x`` (bias appended when fit)."""
    # The maps stand in the expression only once; with a copy for each case this step takes twice as long.
    bias = F.when(F.col("fit_bias"), F.array(F.lit(1.0))).otherwise(F.array().cast("array<double>"))
    x = F.concat(explicit_map(F.col("feature_map"), F.col("features")), bias)
    return rows.select(*ROW_KEYS, signed().alias("y"), x.alias("x"))


def kernel_rows(spark: SparkSession, rows: DataFrame, configs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of gaussian and polynomial configurations with kernel features, plus the landmarks.

    The landmarks are model state bounded by ``n_landmarks`` per
    configuration, so they are gathered on the driver and shipped with the
    task code; each task then evaluates the kernel of its Arrow batches
    against them with NumPy, in row chunks that keep memory bounded.
    ``configs`` is the configuration catalogue (kernel settings).
    Returns ``(mapped rows, landmarks)`` where landmarks is
    ``config_id, pos, point_id, features``.
    """
    lms = select_landmarks(spark, rows)
    lms = lms.persist()
    centers: dict[int, list] = {}
    for r in landmark_arrays(lms).collect():
        centers[int(r["config_id"])] = r["centers"]
    params = {int(r["config_id"]): (r["feature_map"], r["sigma"], r["degree"]) for r in
              configs.where(F.col("feature_map").isin("gaussian", "polynomial"))
              .select("config_id", "feature_map", "sigma", "degree").collect()}
    src = rows.select(*ROW_KEYS, signed().alias("y"), "features")
    sizes = {c: sum(map(len, v)) for c, v in centers.items() if v and kernel_settings_ok(*params[c])}
    parts = [src.mapInArrow(_kernel_fn({c: centers[c] for c in some}, params), KERNEL_ROWS_SCHEMA)
             for some in groups(sizes) or [[]]]
    return reduce(DataFrame.unionAll, parts), lms


def kernel_settings_ok(feature_map: str, sigma: float | None, degree: int | None) -> bool:
    """Whether a kernel configuration has the width or degree that its kernel needs."""
    return bool(sigma and sigma > 0) if feature_map == "gaussian" else bool(degree and degree > 0)


KERNEL_ROWS_SCHEMA = "config_id bigint, point_id bigint, part string, class int, y double, x array<double>"


def _kernel_fn(centers: dict, params: dict):
    import numpy as np

    mats = {c: np.asarray(v, dtype=np.float64) for c, v in centers.items() if v}

    def kernel_features(batches):
        import pyarrow as pa

        for b in batches:
            if b.num_rows == 0:
                continue
            cid = b.column(0).to_numpy(zero_copy_only=False)
            feats = b.column(5)
            off = feats.offsets.to_numpy()
            flat = feats.values.to_numpy(zero_copy_only=False)
            keep, xs = [], []
            for c in np.unique(cid):
                lm = mats.get(int(c))
                if lm is None:
                    continue
                fm, sigma, degree = params[int(c)]
                idx = np.nonzero(cid == c)[0]
                width = int(off[idx[0] + 1] - off[idx[0]])
                p = flat[off[idx][:, None] + np.arange(width)]
                if fm == "gaussian":
                    step = max(1, (1 << 22) // max(1, lm.shape[0] * width))
                    vals = np.empty((len(idx), lm.shape[0]))
                    for s0 in range(0, len(idx), step):
                        d = p[s0:s0 + step, None, :] - lm[None, :, :]
                        vals[s0:s0 + step] = np.exp(-(d * d).sum(-1) / (2.0 * sigma * sigma))
                else:
                    vals = (1.0 + p @ lm.T) ** degree
                keep.append(idx)
                xs.append(vals)
            if not keep:
                continue
            order = np.concatenate(keep)
            x = np.concatenate([v.reshape(-1) for v in xs])
            lens = np.concatenate([np.full(len(k), v.shape[1]) for k, v in zip(keep, xs)])
            offsets = np.concatenate([[0], np.cumsum(lens)]).astype(np.int32)
            sub = b.take(pa.array(order))
            yield pa.RecordBatch.from_arrays(
                [sub.column(0), sub.column(1), sub.column(2), sub.column(3), sub.column(4),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(x, pa.float64()))],
                names=["config_id", "point_id", "part", "class", "y", "x"])

    return kernel_features


def standardized_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of standardized configurations with ``z`` scaled by training moments.

    Returns ``(rows with z, moments)``.  The moments (configurations times width)
    are computed once and kept, since several joins and results use them.
    """
    found = training_moments(rows)
    moments = rows.sparkSession.createDataFrame(found.collect(), found.schema)
    arrays = moment_arrays(moments)
    # Without training rows there are no moments; the rows stay as they are, to be predicted by the intercept.
    j = rows.join(broadcast_if_small(arrays), "config_id", "left")
    z = F.coalesce(standardize("features", "mean", "scale"), F.col("features"))
    return j.select(*ROW_KEYS, signed().alias("y"), z.alias("z")), moments


def kernel_sources(spark: SparkSession, rows: DataFrame, configs: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """Kernel configurations' rows kept as raw coordinates, plus landmarks and a mapper payload.

    Iterative training reads its table once per step.  Keeping each row's raw
    coordinates (a few to 64 values) instead of its kernel row (one value per
    landmark) makes every step move far less data; the tasks rebuild the
    kernel row from the landmarks, which are model state bounded by
    ``n_landmarks`` and travel with the task code (see :func:`task_mapper`).
    Returns ``(rows with x = raw features, landmarks, payload)``.
    """
    import numpy as np

    lms = select_landmarks(spark, rows).persist()
    centers = {int(r["config_id"]): r["centers"] for r in landmark_arrays(lms).collect()}
    params = {int(r["config_id"]): (r["feature_map"], r["sigma"], r["degree"]) for r in
              configs.where(F.col("feature_map").isin("gaussian", "polynomial"))
              .select("config_id", "feature_map", "sigma", "degree").collect()}
    payload = {c: (params[c][0], np.asarray(v, dtype=np.float64), params[c][1], params[c][2])
               for c, v in centers.items() if v and c in params and kernel_settings_ok(*params[c])}
    src = rows.select(*ROW_KEYS, signed().alias("y"), F.col("features").alias("x"))
    return src, lms, payload


def task_mapper(payload: dict):
    """A closure-safe function ``(config_id, raw n x w matrix) -> kernel rows`` for task code."""
    import numpy as np

    def apply(c: int, raw):
        fm, lm, sigma, degree = payload[c]
        if isinstance(fm, SuppliedKernel):
            return fm.values(raw, lm)
        if fm == "polynomial":
            return (1.0 + raw @ lm.T) ** degree
        # |p - l|^2 = |p|^2 + |l|^2 - 2 p.l as one matrix product (clamped at 0 against rounding).
        d = (raw * raw).sum(1)[:, None] + norms[c][None, :] - 2.0 * (raw @ lm.T)
        return np.exp(-np.maximum(d, 0.0) / (2.0 * sigma * sigma))

    norms = {c: (v[1] * v[1]).sum(1) for c, v in payload.items()}
    return apply


def kernel_work(mapper: tuple) -> float:
    """About how many nanoseconds :func:`kernel_parts` takes for a row, judged by the landmarks, which are rows themselves."""
    fm, lm, sigma, _ = mapper
    if isinstance(fm, SuppliedKernel):
        return 4.0 * lm.size + 4.0 * len(lm)
    if fm != "gaussian":
        return 8.0 * len(lm)
    some = lm[:64]
    near = ((some[:, None, :] - lm) ** 2).sum(axis=-1) <= 2.0 * FAR * sigma * sigma
    return 8.0 * near.sum() / len(some)


def reach(x):
    """Smallest and largest value of each column of ``x``."""
    import numpy as np

    columns = np.ascontiguousarray(x.T)  # much quicker than going down rows of a few values
    return columns.min(axis=1), columns.max(axis=1)


def slow_kernel(mapper: tuple) -> bool:
    """Whether a kernel row takes longer to compute than to read: a caller's kernel of more than a few coordinates."""
    return isinstance(mapper[0], SuppliedKernel) and mapper[1].shape[1] >= 8


def kernel_parts(mapper: tuple, raw):
    """Kernel rows of an ``n x w`` matrix a few rows at a time: places of the rows, places of the landmarks, values.

    Landmarks whose Gaussian kernel value is below exp(-FAR) at every row are left out.
    The next part overwrites the values of the one before.
    """
    import numpy as np

    fm, lm, sigma, degree = mapper
    near = slice(None)
    if fm == "gaussian":
        low, high = reach(raw)
        gap = np.maximum(np.maximum(low - lm, lm - high), 0.0) / sigma
        near = np.flatnonzero((gap * gap).sum(axis=1) <= 2.0 * FAR)
        # -|p - l|^2 / 2 as one matrix product, measured from the middle of the rows to keep all terms small.
        p, l = (raw - (low + high) / 2) / sigma, (lm[near] - (low + high) / 2) / sigma
        p = np.column_stack([p, -0.5 * (p * p).sum(axis=1), np.ones(len(p))])
        l = np.column_stack([l, np.ones(len(l)), -0.5 * (l * l).sum(axis=1)]).T.copy()
    width = len(lm[near])
    step = min(len(raw), max(32, PART_VALUES // max(1, width)))
    space = np.empty((step, width))
    for at in range(0, len(raw), step):
        rows = slice(at, min(at + step, len(raw)))
        x = space[:rows.stop - at]
        if isinstance(fm, SuppliedKernel):
            x[:] = fm.values(raw[rows], lm)
        elif fm == "gaussian":
            np.exp(np.matmul(p[rows], l, out=x), out=x)
        else:
            np.add(np.matmul(raw[rows], lm.T, out=x), 1.0, out=x)
            x **= degree
        yield rows, near, x
