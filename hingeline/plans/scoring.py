"""Jobs that score pending requests and evaluate stored models on the points."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hingeline.functions.sizing import broadcast_if_small
from hingeline.functions.hashing import split_u
from hingeline.functions.vectors import dot
from hingeline.operators.configs import class_expr
from hingeline.operators.metrics import confusion_aggs, f1_expr, outcome_expr
from hingeline.operators.models import (MAX_BROADCAST_MODELS, assemble_models, linear_training_x, linear_weight_vector,
                                        pairwise_kernel_rows, score_rows_fast)
from hingeline.operators.validate import quarantined_requests, scorable_requests, valid_points
from hingeline.session import fresh_dir
from hingeline.sources.tables import Tables


def _models(t: Tables) -> DataFrame:
    return assemble_models(t.models, t.run_configs)


def score_requests(spark: SparkSession, root: str, kinds: tuple[str, ...]) -> DataFrame:
    """Scorable distinct requests scored by every stored model of the given kinds of their dataset."""
    t = Tables(spark, root)
    req = scorable_requests(t.pending_points, t.datasets)
    am = _models(t).where(F.col("kind").isin(*kinds))
    return score_rows_fast(req, am).select("request_id", "model_id", "kind", "score", "prediction")


def write_scoring(spark: SparkSession, root: str, kinds: tuple[str, ...], out_dir: str) -> str:
    """Write the predictions table and the request quarantine table below ``out_dir``."""
    t = Tables(spark, root)
    quarantined_requests(t.pending_points, t.datasets).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine"))
    pred = os.path.join(out_dir, "predictions")
    score_requests(spark, root, kinds).write.mode("overwrite").parquet(pred)
    return pred


def _scored(spark: SparkSession, root: str, kind: str, purpose: str) -> DataFrame:
    path = write_scoring(spark, root, (kind,), fresh_dir(spark, purpose))
    return spark.read.parquet(path).select("request_id", "model_id", "score", "prediction")


def score_pending_linear(spark: SparkSession, root: str) -> DataFrame:
    """Scores and classes of scorable requests under every linear model of their dataset."""
    return _scored(spark, root, "linear", "score_pending_linear")


def score_pending_kernel(spark: SparkSession, root: str) -> DataFrame:
    """Scores and classes of scorable requests under every landmark kernel model of their dataset."""
    return _scored(spark, root, "kernel", "score_pending_kernel")


def score_pending_rbf_svc(spark: SparkSession, root: str) -> DataFrame:
    """Scores and classes of scorable requests under every standardized dual model of their dataset."""
    return _scored(spark, root, "dual", "score_pending_rbf_svc")


def pending_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Requests that cannot be scored, one reason each (written, then read back)."""
    t = Tables(spark, root)
    path = os.path.join(fresh_dir(spark, "pending_quarantine"), "quarantine")
    quarantined_requests(t.pending_points, t.datasets).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)



def rbf_similarity(spark: SparkSession, root: str, sigma: float = 0.1) -> DataFrame:
    """Fixed-width Gaussian similarity between each scorable request and each Gaussian landmark."""
    t = Tables(spark, root)
    req = scorable_requests(t.pending_points, t.datasets)
    am = _models(t).where(F.col("feature_map") == "gaussian")
    return pairwise_kernel_rows(req, am, fixed_sigma=sigma)


def pairwise_kernel(spark: SparkSession, root: str, kernel: Callable | None = None) -> DataFrame:
    """Each scorable request against every landmark or support center of its dataset's models.

    Values come from each model's own kernel, or from ``kernel`` when the caller supplies one.
    """
    t = Tables(spark, root)
    req = scorable_requests(t.pending_points, t.datasets)
    return pairwise_kernel_rows(req, _models(t), kernel=kernel)


def model_width_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored models whose term counts or center widths do not fit their configuration."""
    t = Tables(spark, root)
    am = _models(t)
    ds = broadcast_if_small(t.datasets.select(F.col("dataset_id").alias("_d"), "width"))
    cfg = broadcast_if_small(t.run_configs.select(F.col("config_id").alias("_c"), "n_landmarks"))
    j = am.join(ds, am.dataset_id == F.col("_d"), "left").join(cfg, am.config_id == F.col("_c"), "left")
    fm = F.col("feature_map")
    expected = (F.when(fm == "raw", F.col("width")).when(fm == "quadratic", 5).when(fm == "cubic", 7)
                .when(fm == "radial", 3).when(fm.isin("gaussian", "polynomial"), F.col("n_landmarks"))
                .when(fm == "standardized", F.col("width")))
    found = (F.when(fm.isin("raw", "quadratic", "cubic", "radial"), F.col("n_weight"))
             .when(fm.isin("gaussian", "polynomial"), F.col("n_landmark"))
             .when(fm == "standardized", F.col("n_mean")))
    centers = F.concat(F.coalesce("_lm", F.array()), F.coalesce("_sv", F.array()))
    bad = F.size(F.filter(centers, lambda s: s["center"].isNull() | (F.size(s["center"]) != F.col("width"))))
    explicit = fm.isin("raw", "quadratic", "cubic", "radial")
    bias_ok = F.when(explicit, F.when(F.col("fit_bias"), F.col("n_bias") == 1).otherwise(F.col("n_bias") == 0)) \
        .otherwise(F.lit(True))
    out = j.select("model_id", "config_id", expected.cast("int").alias("expected"), found.cast("int").alias("found"),
                   bad.cast("int").alias("bad_centers"), bias_ok.alias("_bias_ok"))
    ok = (F.col("found") == F.col("expected")) & (F.col("bad_centers") == 0) & F.col("_bias_ok")
    return out.select("model_id", "config_id", "expected", "found", "bad_centers",
                      F.coalesce(ok, F.lit(False)).alias("ok"))


def model_points(spark: SparkSession, root: str, kinds=("linear", "kernel", "dual"), test_only: bool = False) -> DataFrame:
    """Every valid point scored by every stored model of its dataset, with class and split part.

    With ``test_only`` only held-out rows are kept, and rows that no model's split
    holds out are left out before scoring.
    """
    t = Tables(spark, root)
    v = valid_points(t.points, t.datasets).select("point_id", "dataset_id", "features", "label")
    am = _models(t).where(F.col("kind").isin(*kinds))
    if test_only:
        splits_used = am.select("split_seed", "train_fraction").distinct().collect()
        held_out = [F.coalesce(split_u(F.lit(r[0]), F.col("point_id")) >= F.lit(r[1]), F.lit(True)) for r in splits_used]
        v = v.where(reduce(Column.__or__, held_out, F.lit(False)))
    s = score_rows_fast(v, am)
    u = split_u(F.col("split_seed"), F.col("point_id"))
    out = s.select("point_id", "model_id", "config_id", "kind", "dataset_id", "score", "prediction",
                   class_expr("label", "label_cut").alias("class"),
                   F.when(u < F.col("train_fraction"), "train").otherwise("test").alias("part"))
    return out.where(F.col("part") == "test") if test_only else out


def decision_score(spark: SparkSession, root: str) -> DataFrame:
    """Decision value of every valid point under each linear model of its dataset."""
    return model_points(spark, root, ("linear",)).select("point_id", "model_id", "score")


def predict_labels(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and true class of every valid point under each model of its dataset."""
    return model_points(spark, root).select("point_id", "model_id", "class", "prediction")


def outcome_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each held-out test row of each model tagged tp, fp, fn or tn."""
    s = model_points(spark, root, test_only=True)
    return s.select("model_id", "point_id", "class", "prediction", outcome_expr().alias("outcome"))


def _model_ids(t: Tables) -> DataFrame:
    return t.models.select("model_id", "config_id").distinct()


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of each model over all valid points of its dataset (train and test)."""
    t = Tables(spark, root)
    agg = model_points(spark, root).groupBy("model_id").agg(*confusion_aggs())
    out = _model_ids(t).select("model_id").join(agg, "model_id", "left")
    return out.select("model_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")])


def _test_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    am = _models(t).select("model_id", "config_id", "kind", "dataset_id")
    agg = (model_points(spark, root, test_only=True).groupBy("model_id")
           .agg(F.count(F.lit(1)).alias("n_test"), *confusion_aggs()))
    out = am.join(agg, "model_id", "left")
    cnt = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_test", "tp", "fp", "fn", "tn")]
    return out.select("model_id", "config_id", "kind", "dataset_id", *cnt)


def model_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Held-out confusion counts and F1 of every stored model."""
    c = _test_counts(spark, root)
    return c.select("model_id", "config_id", "kind", "n_test", "tp", "fp", "fn", "tn", f1_expr().alias("f1"))


def f1_score(spark: SparkSession, root: str) -> DataFrame:
    """Held-out F1 of every model, ranked within its dataset (best first, ties by model_id)."""
    c = _test_counts(spark, root).withColumn("f1", f1_expr())
    w = Window.partitionBy("dataset_id").orderBy(F.col("f1").desc(), F.col("model_id"))
    return c.select("model_id", "dataset_id", "f1", F.rank().over(w).cast("int").alias("rank"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Four cells (class x prediction) per model on its test rows, empty cells as 0."""
    c = _test_counts(spark, root)
    cells = F.array(*[F.struct(F.lit(a).alias("class"), F.lit(b).alias("prediction"), F.col(n).alias("n"))
                      for a, b, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    e = c.select("model_id", F.explode(cells).alias("_c"))
    return e.select("model_id", F.col("_c.class").cast("int").alias("class"),
                    F.col("_c.prediction").cast("int").alias("prediction"), F.col("_c.n").cast("bigint").alias("n"))


def _linear_training(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of every linear model with ``x``, dense ``w``, ``y`` and the model's settings."""
    t = Tables(spark, root)
    v = valid_points(t.points, t.datasets).select("point_id", "dataset_id", "features", "label")
    am = _models(t).where(F.col("kind") == "linear")
    am = am.select("model_id", "config_id", F.col("dataset_id").alias("_d"), "feature_map", "has_bias",
                   "label_cut", "split_seed", "train_fraction", "reg", "gradient",
                   linear_weight_vector(F.col("weights"), F.col("has_bias"), F.col("bias")).alias("w"))
    j = v.join(broadcast_if_small(am, MAX_BROADCAST_MODELS), v.dataset_id == F.col("_d"))
    j = j.where(split_u(F.col("split_seed"), F.col("point_id")) < F.col("train_fraction"))
    cls = class_expr("label", "label_cut")
    return j.select("model_id", "config_id", "point_id", "reg", "gradient", "w",
                    linear_training_x(F.col("features"), F.col("feature_map"), F.col("has_bias")).alias("x"),
                    F.when(cls == 1, 1.0).when(cls == 0, -1.0).alias("y"))


def support_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows inside or beyond the margin (y * score < 1) of each linear model."""
    r = _linear_training(spark, root)
    return r.select("model_id", "point_id", (F.col("y") * dot("x", "w")).alias("margin")).where(
        F.col("margin") < 1.0)


def _models_with_w(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    am = _models(t).where(F.col("kind") == "linear")
    return am.select("model_id", "reg", "gradient",
                     linear_weight_vector(F.col("weights"), F.col("has_bias"), F.col("bias")).alias("w"))


def hinge_cost(spark: SparkSession, root: str) -> DataFrame:
    """Regularised hinge cost of each linear model on its training rows."""
    r = _linear_training(spark, root).withColumn("m", F.col("y") * dot("x", "w"))
    agg = r.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"),
                                    F.sum(F.greatest(F.lit(0.0), F.lit(1.0) - F.col("m"))).alias("_h"))
    out = _models_with_w(spark, root).join(agg, "model_id", "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    mean_hinge = F.when(n > 0, F.col("_h") / n)
    norm = F.sqrt(F.aggregate("w", F.lit(0.0), lambda a, v: a + v * v))
    return out.select("model_id", n.alias("n"), mean_hinge.alias("mean_hinge"),
                      F.when(n > 0, F.col("reg") * norm + mean_hinge).alias("cost"))


def hinge_subgradient(spark: SparkSession, root: str) -> DataFrame:
    """Hinge-loss subgradient ``n reg w - sum y x`` (over margin violators) of each linear model.

    Tasks add up whole vectors, apart for each class and side of the margin, so
    a model costs each task a few partial sums however many rows it has.
    """
    violates = F.coalesce(F.col("y") * dot("x", "w") < 1.0, F.lit(False))
    r = _linear_training(spark, root).select("model_id", "x", "y", violates.alias("violates"))
    sums = r.groupBy("model_id", "y", "violates").agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(array_to_vector("x")).alias("x"))
    part = F.struct(F.when(F.col("violates"), F.col("y")).otherwise(0.0).alias("y"), vector_to_array("x").alias("x"))
    total = sums.groupBy("model_id").agg(F.sum("n").alias("n"), F.collect_list(part).alias("parts"))
    mw = _models_with_w(spark, root).join(total, "model_id", "left")
    j = mw.select("model_id", "reg", "gradient", "n", "parts", F.posexplode("w").alias("pos", "w"))
    s = F.aggregate("parts", F.lit(0.0), lambda a, p: a + p["y"] * F.coalesce(F.get(p["x"], F.col("pos")), F.lit(0.0)))
    nn = F.coalesce("n", F.lit(0))
    g = nn * F.col("reg") * F.col("w") - F.coalesce(s, F.lit(0.0))
    g = F.when(F.col("gradient") == "mean", F.when(nn > 0, g / nn)).otherwise(g)
    return j.select("model_id", F.col("pos").cast("int").alias("pos"), g.alias("g"))
