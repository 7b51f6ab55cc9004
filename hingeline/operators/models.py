"""Stored models: assembly from the long ``models`` table and scoring of feature rows.

A stored model is a set of terms keyed by ``(model_id, term, pos)``:

* ``weight`` (pos 0..d-1) and ``bias`` (pos d): a linear model over mapped features;
* ``landmark`` (pos 0..m-1): kernel coefficient ``weight`` with landmark ``center``;
* ``mean``, ``scale`` (pos 0..w-1), ``support`` (pos 0..s-1, ``weight`` = alpha
  times the signed label, ``center`` the scaled support vector) and
  ``intercept``: a standardized dual RBF model.

Assembly gathers each model's terms into arrays (a group is bounded by the
model's own size) and attaches its configuration.  The assembled table is
sized by the fixed model catalogue, not by the data, so it is broadcast to the
rows being scored; the rows are never shuffled for scoring.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hingeline.functions.maps import append_bias, explicit_map
from hingeline.functions.sizing import broadcast_if_small, groups
from hingeline.functions.vectors import dot, sqdist
from hingeline.operators.configs import standardize

LINEAR_MAPS = ("raw", "quadratic", "cubic", "radial")

# Assembled models (one row per model) are broadcast below this many models.
MAX_BROADCAST_MODELS = 200_000


def center_groups(assembled: DataFrame) -> list[DataFrame]:
    """Kernel and dual models in groups whose centers are few enough to travel with task code."""
    models = assembled.where(F.col("kind").isin("kernel", "dual"))
    values = F.aggregate("centers", F.lit(0), lambda n, c: n + F.greatest(F.size(c), F.lit(0)))
    sizes = {r[0]: r[1] or 0 for r in models.select("model_id", values).collect()}
    return [models.where(F.col("model_id").isin(some)) for some in groups(sizes) or [[]]]


def kind_expr(feature_map: Column) -> Column:
    return (F.when(feature_map.isin(*LINEAR_MAPS), F.lit("linear"))
            .when(feature_map.isin("gaussian", "polynomial"), F.lit("kernel"))
            .when(feature_map == "standardized", F.lit("dual")))


def assemble_models(models: DataFrame, run_configs: DataFrame) -> DataFrame:
    """One row per model with its terms as arrays and its configuration's settings.

    Columns: ``model_id, config_id, dataset_id, feature_map, kind, sigma,
    degree, gamma, label_cut, split_seed, train_fraction, weights
    (array<struct<pos, weight>>), has_bias, bias, centers, center_weights,
    center_pos, mean, scale, intercept, n_weight, n_bias, n_landmark,
    n_support, n_mean``.
    """
    m = models.dropDuplicates(["model_id", "term", "pos"])
    term = F.col("term")

    def terms(name: str, *fields: str) -> Column:
        return F.array_sort(F.collect_list(F.when(term == name, F.struct("pos", *fields))))

    agg = m.groupBy("model_id").agg(
        F.first("config_id").alias("config_id"),
        terms("weight", "weight").alias("weights"),
        F.max(F.when(term == "bias", F.col("weight"))).alias("bias"),
        F.count_if(term == "bias").alias("n_bias"),
        terms("landmark", "weight", "center").alias("_lm"),
        terms("support", "weight", "center").alias("_sv"),
        terms("mean", "weight").alias("_mean"),
        terms("scale", "weight").alias("_scale"),
        F.max(F.when(term == "intercept", F.col("weight"))).alias("intercept"),
        F.count_if(term == "weight").alias("n_weight"),
        F.count_if(term == "landmark").alias("n_landmark"),
        F.count_if(term == "support").alias("n_support"),
        F.count_if(term == "mean").alias("n_mean"),
        F.count_if(term.isin("landmark", "support")
                   & F.col("center").isNull()).alias("_null_centers"),
    )
    cfg = run_configs.select("config_id", "dataset_id", "feature_map", "sigma", "degree", "gamma", "label_cut",
                             "split_seed", "train_fraction", "fit_bias", "reg", "gradient")
    j = agg.join(broadcast_if_small(cfg), "config_id", "left")
    centers_src = F.when(F.col("feature_map") == "standardized", F.col("_sv")).otherwise(F.col("_lm"))
    return j.select(
        "model_id", "config_id", "dataset_id", "feature_map", kind_expr(F.col("feature_map")).alias("kind"),
        "sigma", "degree", "gamma", "label_cut", "split_seed", "train_fraction", "fit_bias", "reg", "gradient",
        "weights", (F.col("n_bias") > 0).alias("has_bias"), "bias",
        F.transform(centers_src, lambda s: s["center"]).alias("centers"),
        F.transform(centers_src, lambda s: s["weight"]).alias("center_weights"),
        F.transform("_lm", lambda s: s["pos"]).alias("landmark_pos"),
        F.transform("_sv", lambda s: s["pos"]).alias("support_pos"),
        F.transform("_mean", lambda s: s["weight"]).alias("mean"),
        F.transform("_scale", lambda s: s["weight"]).alias("scale"),
        "intercept", "n_weight", "n_bias", "n_landmark", "n_support", "n_mean", "_lm", "_sv",
    )


def linear_x(features: Column, feature_map: Column) -> Column:
    return explicit_map(feature_map, features)


def linear_score(x: Column, weights: Column, has_bias: Column, bias: Column) -> Column:
    """Sum of ``weight * x[pos]`` over weight terms, plus the bias when present."""
    s = F.aggregate(weights, F.lit(0.0),
                    lambda acc, t: acc + t["weight"] * F.coalesce(F.try_element_at(x, t["pos"] + 1), F.lit(0.0)))
    return s + F.when(has_bias, F.coalesce(bias, F.lit(0.0))).otherwise(F.lit(0.0))


def kernel_values(p: Column, feature_map: Column, centers: Column, sigma: Column, degree: Column,
                  gamma: Column, z: Column) -> Column:
    """Kernel value of ``p`` (or its standardized ``z`` for dual models) against every center, in order."""
    return F.transform(centers, lambda c: (
        F.when(feature_map == "gaussian", F.exp(-sqdist(p, c) / (F.lit(2.0) * sigma * sigma)))
        .when(feature_map == "polynomial", F.pow(F.lit(1.0) + dot(p, c), degree))
        .when(feature_map == "standardized", F.exp(-gamma * sqdist(z, c)))))


def score_expr(p: Column) -> Column:
    """Decision value of features ``p`` under the assembled model columns of the same row."""
    fm = F.col("feature_map")
    lin = linear_score(linear_x(p, fm), F.col("weights"), F.col("has_bias"), F.col("bias"))
    kv = kernel_values(p, fm, F.col("centers"), F.col("sigma"), F.col("degree"), F.col("gamma"), F.col("_z"))
    # A center that is missing or of another width gives a null kernel value and contributes nothing.
    ksum = F.aggregate(F.zip_with(F.col("center_weights"), kv, lambda w, k: w * k), F.lit(0.0),
                       lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    return (F.when(F.col("kind") == "linear", lin)
            .when(F.col("kind") == "kernel", ksum)
            .when(F.col("kind") == "dual", ksum + F.coalesce(F.col("intercept"), F.lit(0.0))))


def score_rows(rows: DataFrame, assembled: DataFrame, features: str = "features") -> DataFrame:
    """Every row paired with every model of its dataset, with ``score`` and ``prediction``.

    ``rows`` needs ``dataset_id`` and the features column.  The assembled
    models (fixed-size catalogue) are broadcast.
    """
    mcols = [c for c in assembled.columns if c != "dataset_id"]
    am = broadcast_if_small(assembled.withColumnRenamed("dataset_id", "_m_ds"), MAX_BROADCAST_MODELS)
    j = rows.join(am, rows.dataset_id == F.col("_m_ds"))
    # The standardized request is computed once per (row, model), not once per support vector.
    j = j.withColumn("_z", F.when(F.col("kind") == "dual", standardize(F.col(features), F.col("mean"), F.col("scale"))))
    score = score_expr(F.col(features))
    out = j.withColumn("score", score).withColumn("prediction", (F.col("score") > 0).cast("int"))
    return out.drop("_m_ds", "_z", *[c for c in mcols if c not in ("model_id", "config_id", "kind", "feature_map",
                                                             "label_cut", "split_seed", "train_fraction")])


def linear_weight_vector(weights: Column, has_bias: Column, bias: Column) -> Column:
    """Dense ``w`` of a linear model by ``pos``, with the bias appended when present."""
    dense = F.transform(weights, lambda t: t["weight"])
    return F.when(has_bias, F.array_append(dense, F.coalesce(bias, F.lit(0.0)))).otherwise(dense)


def linear_training_x(features: Column, feature_map: Column, has_bias: Column) -> Column:
    x = explicit_map(feature_map, features)
    return F.when(has_bias, append_bias(x)).otherwise(x)


def _center_payload(assembled: DataFrame) -> dict:
    """Kernel and dual models grouped by dataset, as NumPy arrays (bounded by the model catalogue)."""
    import numpy as np

    by_ds: dict = {}
    rows = assembled.where(F.col("kind").isin("kernel", "dual")).select(
        "model_id", "dataset_id", "feature_map", "sigma", "degree", "gamma", "centers", "center_weights",
        "mean", "scale", "intercept").collect()
    for r in rows:
        cen = [c for c in (r["centers"] or [])]
        by_ds.setdefault(int(r["dataset_id"]), []).append((
            int(r["model_id"]), r["feature_map"], r["sigma"], r["degree"], r["gamma"],
            cen, np.asarray(r["center_weights"] or [], dtype=np.float64),
            np.asarray(r["mean"] or [], dtype=np.float64), np.asarray(r["scale"] or [], dtype=np.float64),
            float(r["intercept"] or 0.0)))
    return by_ds


def _kernel_score_fn(by_ds: dict, n_cols: int):
    import numpy as np

    def evaluate(model, p):
        _, fm, sigma, degree, gamma, cen, w, mean, scale, intercept = model
        out = np.zeros(p.shape[0])
        # A center that is missing or of another width contributes nothing (model_width_check reports it).
        good = [i for i, c in enumerate(cen) if c is not None and len(c) == p.shape[1]]
        if not good:
            return out + (intercept if fm == "standardized" else 0.0)
        lm = np.asarray([cen[i] for i in good], dtype=np.float64)
        w = w[good]
        if fm == "polynomial":
            return ((1.0 + p @ lm.T) ** degree) @ w
        if fm == "standardized":
            if len(mean) != p.shape[1] or len(scale) != p.shape[1]:
                return out
            q, g = (p - mean) / scale, gamma
        else:
            q, g = p, 1.0 / (2.0 * sigma * sigma)
        step = max(1, (1 << 22) // max(1, lm.size))
        for s0 in range(0, q.shape[0], step):
            d = q[s0:s0 + step, None, :] - lm[None, :, :]
            out[s0:s0 + step] = np.exp(-g * (d * d).sum(-1)) @ w
        return out + (intercept if fm == "standardized" else 0.0)

    def score(batches):
        import pyarrow as pa

        for b in batches:
            if b.num_rows == 0:
                continue
            ds = b.column(1).to_numpy(zero_copy_only=False)
            feats = b.column(2)
            off = feats.offsets.to_numpy()
            flat = feats.values.to_numpy(zero_copy_only=False)
            take, mids, scores = [], [], []
            for d in np.unique(ds):
                models = by_ds.get(int(d))
                if not models:
                    continue
                idx = np.nonzero(ds == d)[0]
                width = int(off[idx[0] + 1] - off[idx[0]])
                p = flat[off[idx][:, None] + np.arange(width)]
                for m in models:
                    take.append(idx)
                    mids.append(np.full(len(idx), m[0], dtype=np.int64))
                    scores.append(evaluate(m, p))
            if not take:
                continue
            sub = b.take(pa.array(np.concatenate(take)))
            s = np.concatenate(scores)
            yield pa.RecordBatch.from_arrays(
                [sub.column(i) for i in range(n_cols)]
                + [pa.array(np.concatenate(mids)), pa.array(s, pa.float64(), mask=np.isnan(s))],
                names=list(sub.schema.names[:n_cols]) + ["model_id", "score"])

    return score


def score_rows_fast(rows: DataFrame, assembled: DataFrame, features: str = "features") -> DataFrame:
    """:func:`score_rows` with kernel and dual models evaluated per Arrow batch in NumPy.

    Linear models keep their JVM expression.  Kernel and dual models sum a
    kernel over up to hundreds of centers per row; the stored models are a
    fixed catalogue, so their centers travel with the task code and each task
    evaluates its rows against them as dense matrix products.  Rows must be
    valid feature vectors of their dataset's width (scorable requests or valid
    points); the row columns are carried through unchanged.
    """
    lin = score_rows(rows, assembled.where(F.col("kind") == "linear"), features)
    # Column order expected by the task code: a placeholder, dataset_id, features, then the rest.
    src = rows.select(F.lit(0).alias("_k0"), "dataset_id", F.col(features),
                      *[c for c in rows.columns if c not in ("dataset_id", features)])
    n_cols = len(src.columns)
    schema = T.StructType(src.schema.fields + [T.StructField("model_id", T.LongType()),
                                               T.StructField("score", T.DoubleType())])
    scored = reduce(DataFrame.unionAll, [src.mapInArrow(_kernel_score_fn(_center_payload(some), n_cols), schema)
                                         for some in center_groups(assembled)])
    info = assembled.where(F.col("kind").isin("kernel", "dual")).select(
        "model_id", "config_id", "kind", "feature_map", "label_cut", "split_seed", "train_fraction")
    k = scored.drop("_k0").join(broadcast_if_small(info, MAX_BROADCAST_MODELS), "model_id").withColumn(
        "prediction", (F.col("score") > 0).cast("int"))
    return lin.unionByName(k.select(*lin.columns))


def _pairwise_fn(by_ds: dict, fixed_sigma: float | None, supplied: Callable | None):
    import numpy as np

    from hingeline.operators.mapping import SuppliedKernel

    def kernel(model, p):
        _, fm, sigma, degree, gamma, cen, _, mean, scale, _ = model[:10]
        width = p.shape[1]
        vals = np.full((p.shape[0], len(cen)), np.nan)
        good = [i for i, c in enumerate(cen) if c is not None and len(c) == width]
        if not good:
            return vals
        lm = np.asarray([cen[i] for i in good], dtype=np.float64)
        if supplied is not None:
            settings = {"feature_map": fm, "sigma": model[2], "degree": model[3], "gamma": model[4]}
            vals[:, good] = SuppliedKernel(supplied, settings).values(p, lm)
        elif fixed_sigma is not None or fm in ("gaussian", "standardized"):
            if fm == "standardized" and fixed_sigma is None:
                if len(mean) != width or len(scale) != width:
                    return vals
                q, g = (p - mean) / scale, gamma
            else:
                s = fixed_sigma if fixed_sigma is not None else sigma
                q, g = p, 1.0 / (2.0 * s * s)
            step = max(1, (1 << 22) // max(1, lm.size))
            for s0 in range(0, q.shape[0], step):
                d = q[s0:s0 + step, None, :] - lm[None, :, :]
                vals[s0:s0 + step, good] = np.exp(-g * (d * d).sum(-1))
        else:
            vals[:, good] = (1.0 + p @ lm.T) ** degree
        return vals

    def pairs(batches):
        import pyarrow as pa

        for b in batches:
            if b.num_rows == 0:
                continue
            rid = b.column(0).to_numpy(zero_copy_only=False)
            ds = b.column(1).to_numpy(zero_copy_only=False)
            feats = b.column(2)
            off = feats.offsets.to_numpy()
            flat = feats.values.to_numpy(zero_copy_only=False)
            for d in np.unique(ds):
                models = by_ds.get(int(d))
                if not models:
                    continue
                idx = np.nonzero(ds == d)[0]
                width = int(off[idx[0] + 1] - off[idx[0]])
                p = flat[off[idx][:, None] + np.arange(width)]
                for m in models:
                    if not m[5]:
                        continue
                    k = kernel(m, p)
                    n, c = k.shape
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(rid[idx], c)), pa.array(np.full(n * c, m[0], dtype=np.int64)),
                        pa.array(np.tile(np.asarray(m[10], dtype=np.int32), n)),
                        pa.array(k.reshape(-1), pa.float64(), mask=np.isnan(k.reshape(-1)))],
                        names=["request_id", "model_id", "pos", "k"])

    return pairs


def pairwise_kernel_rows(requests: DataFrame, assembled: DataFrame, fixed_sigma: float | None = None,
                         kernel: Callable | None = None) -> DataFrame:
    """One row per (request, model, center) with the kernel value, computed per Arrow batch.

    ``requests`` holds ``request_id, dataset_id, features`` (scorable rows).
    With ``fixed_sigma`` every model is evaluated as a Gaussian of that width.
    A ``kernel`` of the caller's (see :class:`hingeline.operators.mapping.SuppliedKernel`) takes the place of
    the models' own; it gets each request's coordinates as they are, and sigma, degree and gamma as settings.
    A center that is missing or of another width gives a null value.
    """
    parts = [_pairwise_group(requests, some, fixed_sigma, kernel) for some in center_groups(assembled)]
    return reduce(DataFrame.unionAll, parts)


def _pairwise_group(requests: DataFrame, models: DataFrame, fixed_sigma: float | None, kernel: Callable | None) -> DataFrame:
    payload = {}
    rows = models.select(
        "model_id", "dataset_id", "feature_map", "sigma", "degree", "gamma", "centers", "center_weights",
        "mean", "scale", "intercept", "landmark_pos", "support_pos").collect()
    import numpy as np

    for r in rows:
        pos = r["support_pos"] if r["feature_map"] == "standardized" else r["landmark_pos"]
        payload.setdefault(int(r["dataset_id"]), []).append((
            int(r["model_id"]), r["feature_map"], r["sigma"], r["degree"], r["gamma"], list(r["centers"] or []),
            None, np.asarray(r["mean"] or [], dtype=np.float64), np.asarray(r["scale"] or [], dtype=np.float64),
            None, list(pos or [])))
    src = requests.select("request_id", "dataset_id", "features")
    return src.mapInArrow(_pairwise_fn(payload, fixed_sigma, kernel), "request_id bigint, model_id bigint, pos int, k double")
