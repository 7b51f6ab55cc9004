"""Jobs that fit models and return or save their terms and cost histories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.functions.maps import EXPLICIT_MAPS, KERNEL_MAPS
from hingeline.operators.current import current_points
from hingeline.functions.sizing import broadcast_if_small
from hingeline.operators.dual import SCORED, replayed_objectives, replayed_violations
from hingeline.operators.fixes import apply_fixes
from hingeline.operators.models import assemble_models, score_rows_fast
from hingeline.operators.validate import (catalogue, label_ok, quarantined_requests, scorable_requests,
                                          valid_points)
from hingeline.plans.experiments import (METRIC_COLUMNS, evaluate, materialize, run_dual, run_subgradient, written)
from hingeline.session import fresh_dir
from hingeline.sources.tables import Tables

MODEL_SCHEMA = "config_id bigint, term string, pos int, weight double, center array<double>"
TERM_COLUMNS = ("config_id", "term", "pos", "weight", "center")


def _weights_rows(run, only_maps=None) -> list:
    rows = []
    fm = {r["config_id"]: r["feature_map"] for r in run.configs}
    for c, f in run.fits.items():
        if f.status not in ("ok", "empty"):
            continue
        if only_maps and fm[c] not in only_maps:
            continue
        rows.extend((int(c), i, float(w)) for i, w in enumerate(f.weights))
    return rows


def fit_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """Final weights of every explicit-map subgradient configuration (bias last when fit)."""
    run = run_subgradient(spark, Tables(spark, root), EXPLICIT_MAPS)
    return spark.createDataFrame(_weights_rows(run), "config_id bigint, pos int, weight double")


def cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Training cost at every step of every subgradient fit, before that step's update."""
    run = run_subgradient(spark, Tables(spark, root), EXPLICIT_MAPS + KERNEL_MAPS)
    return spark.createDataFrame(_cost_rows(run), "config_id bigint, iteration int, cost double")


def _cost_rows(run) -> list:
    return [(int(c), i + 1, float(v)) for c, f in run.fits.items() for i, v in enumerate(f.costs)]


def _kernel_fit(spark: SparkSession, root: str, feature_map: str, out_dir: str | None) -> DataFrame:
    run = run_subgradient(spark, Tables(spark, root), (feature_map,))
    save_terms(spark, subgradient_terms(spark, run), out_dir or fresh_dir(spark, f"{feature_map}_models"))
    w = spark.createDataFrame(_weights_rows(run), "config_id bigint, pos int, weight double")
    return run.landmarks.select("config_id", "pos", "point_id").join(w, ["config_id", "pos"])


def fit_gaussian_svm(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One weight per landmark of every gaussian configuration, with the landmark's point.

    The models, landmarks included, are saved below ``out_dir`` (see :func:`save_terms`).
    """
    return _kernel_fit(spark, root, "gaussian", out_dir)


def fit_polynomial_svm(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One weight per landmark of every polynomial configuration, saved like :func:`fit_gaussian_svm`."""
    return _kernel_fit(spark, root, "polynomial", out_dir)


def subgradient_terms(spark: SparkSession, run) -> DataFrame:
    """Stored-model terms of a subgradient run: weight/bias rows, or landmark rows with centers."""
    fm = {r["config_id"]: r for r in run.configs}
    lin = []
    for c, f in run.fits.items():
        if f.status not in ("ok", "empty") or fm[c]["feature_map"] not in EXPLICIT_MAPS:
            continue
        d = len(f.weights) - (1 if fm[c]["fit_bias"] else 0)
        lin.extend((int(c), "weight" if i < d else "bias", i, float(w), None) for i, w in enumerate(f.weights))
    out = spark.createDataFrame(lin, MODEL_SCHEMA)
    if run.landmarks is not None:
        kw = spark.createDataFrame(_weights_rows(run, KERNEL_MAPS), "config_id bigint, pos int, weight double")
        km = run.landmarks.join(kw, ["config_id", "pos"]).select(
            "config_id", F.lit("landmark").alias("term"), "pos", "weight", F.col("features").alias("center"))
        out = out.unionByName(km)
    return out


def dual_terms(spark: SparkSession, run) -> DataFrame:
    """Stored-model terms of a dual run: mean, scale, support and intercept rows.

    Without training rows of both classes the intercept is the whole model.
    """
    rows = []
    for c, f in run.fits.items():
        if f.status not in SCORED:
            continue
        rows.extend((int(c), "support", i, float(coef), [float(v) for v in z])
                    for i, (_, coef, z) in enumerate(f.support()))
        rows.append((int(c), "intercept", 0, float(f.intercept), None))
    out = spark.createDataFrame(rows, MODEL_SCHEMA)
    for term in ("mean", "scale"):
        out = out.unionByName(run.moments.select(
            "config_id", F.lit(term).alias("term"), "pos", F.col(term).alias("weight"),
            F.lit(None).cast("array<double>").alias("center")))
    return out


def save_terms(spark: SparkSession, terms: DataFrame, out_dir: str) -> DataFrame:
    """Write model terms to ``models`` below ``out_dir`` in the layout of the stored models.

    A configuration has one model, so its id serves as ``model_id``; scoring
    jobs accept the table as it is.
    """
    path = os.path.join(out_dir, "models")
    terms.withColumn("model_id", F.col("config_id")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_and_save_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit every subgradient configuration and write its model terms and cost history.

    Writes ``models`` (see :func:`save_terms`) and ``cost_history`` (config_id,
    iteration, cost) below ``out_dir`` (a new folder under the checkpoint root
    by default) and returns the terms.
    """
    out_dir = out_dir or fresh_dir(spark, "train_and_save_model")
    run = run_subgradient(spark, Tables(spark, root), EXPLICIT_MAPS + KERNEL_MAPS)
    saved = save_terms(spark, subgradient_terms(spark, run), out_dir)
    spark.createDataFrame(_cost_rows(run), "config_id bigint, iteration int, cost double").write.mode(
        "overwrite").parquet(os.path.join(out_dir, "cost_history"))
    return saved.select(*TERM_COLUMNS)


def save_dual_models(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit every dual configuration and write its mean, scale, support and intercept terms."""
    run = run_dual(spark, Tables(spark, root))
    return save_terms(spark, dual_terms(spark, run), out_dir or fresh_dir(spark, "dual_models")).select(*TERM_COLUMNS)


def train_and_score_pending(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train every configuration, save the models and score all pending requests with them.

    Writes ``models``, ``quarantine`` (requests that can't be scored, with a
    reason) and ``predictions`` below ``out_dir`` and returns the predictions.
    """
    out_dir = out_dir or fresh_dir(spark, "train_and_score_pending")
    t = Tables(spark, root)
    valid = written(spark, valid_points(t.points, t.datasets), "valid_points")
    terms = subgradient_terms(spark, run_subgradient(spark, t, EXPLICIT_MAPS + KERNEL_MAPS, valid)).unionByName(
        dual_terms(spark, run_dual(spark, t, valid)))
    saved = save_terms(spark, terms, out_dir)
    quarantined_requests(t.pending_points, t.datasets).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    path = os.path.join(out_dir, "predictions")
    score_with_saved(scorable_requests(t.pending_points, t.datasets), saved, t.run_configs).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def usable_settings() -> F.Column:
    """Whether a configuration has every setting that its map and solver need."""
    feature_map = F.col("feature_map")
    subgradient = (F.col("lr") > 0) & (F.col("reg") >= 0) & (F.col("max_iter") > 0)
    needs = (F.when(F.col("solver") == "dual", (F.col("gamma") > 0) & (F.col("c") > 0) & (F.col("max_iter") > 0))
             .when(feature_map == "gaussian", subgradient & (F.col("sigma") > 0) & (F.col("n_landmarks") > 0))
             .when(feature_map == "polynomial", subgradient & (F.col("degree") > 0) & (F.col("n_landmarks") > 0))
             .otherwise(subgradient))
    return F.coalesce(needs, F.lit(False))


def score_with_saved(requests: DataFrame, saved: DataFrame, run_configs: DataFrame) -> DataFrame:
    """Scores of requests (``request_id, dataset_id, features``) under the saved model of every configuration.

    A configuration without usable settings scores null.  One with usable
    settings but no saved terms had no training rows, so it scores 0.
    """
    columns = ("config_id", "request_id", "score", "prediction")
    usable = run_configs.where(usable_settings())
    scored = score_rows_fast(requests.select("request_id", "dataset_id", "features"), assemble_models(
        saved.join(usable.select("config_id"), "config_id", "left_semi"), run_configs)).select(*columns)
    others = run_configs.join(saved.join(usable.select("config_id"), "config_id", "left_semi")
                              .select("config_id").distinct(), "config_id", "left_anti")
    score = F.when(usable_settings(), F.lit(0.0))
    others = others.select("config_id", "dataset_id", score.alias("score"), score.cast("int").alias("prediction"))
    return scored.unionByName(requests.join(broadcast_if_small(others), "dataset_id").select(*columns))


def dual_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Objective and violation after every pair update of each dual configuration, to choose ``max_iter``.

    The updates are replayed over all training rows in one more pass.  Fits that
    end early repeat their last values up to ``max_iter``; configurations
    without gamma or c have null values.
    """
    t = Tables(spark, root)
    run = run_dual(spark, t)
    violations = replayed_violations(run.rows.where(F.col("part") == "train"), run.fits, {r["config_id"]: r for r in run.configs})
    rows = []
    for r in run.configs:
        c, fit = r["config_id"], run.fits[r["config_id"]]
        known = r["gamma"] is not None and r["c"] is not None
        objectives = replayed_objectives(fit, r["gamma"]) if known else [None]
        for i in range((r["max_iter"] or 0) + 1):
            at = min(i, len(objectives) - 1)
            move = fit.moves[i - 1][:3] if 0 < i <= len(fit.moves) else (None, None, None)
            rows.append((c, i, *move, objectives[at], violations.get((c, at), 0.0) if known else None))
    return spark.createDataFrame(rows, "config_id bigint, iteration int, raised_id bigint, lowered_id bigint, "
                                       "step double, objective double, violation double")


def linear_svm_with_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Raw linear configurations retrained after merging reviewed label fixes, beside the unfixed F1.

    Labels are replaced by the winning fix before the split and the fit; a
    null fixed label or one outside the dataset's label space drops the row.
    """
    t = Tables(spark, root)
    valid = materialize(spark, _valid_fixed_and_plain(t), "fixed_points")
    fixed = valid.where(F.col("keep_fixed")).select("point_id", "dataset_id", "features", "label", "label_changed")
    plain = valid.where(F.col("keep_plain")).select("point_id", "dataset_id", "features",
                                                    F.col("orig_label").alias("label"))
    after = evaluate(spark, run_subgradient(spark, t, ("raw",), fixed.drop("label_changed")))
    before = evaluate(spark, run_subgradient(spark, t, ("raw",), plain)).select(
        "config_id", F.col("f1").alias("f1_before"))
    cfg = t.run_configs.where((F.col("feature_map") == "raw") & (F.col("solver") == "subgradient")).select(
        "config_id", F.col("dataset_id").alias("_d"))
    changed = fixed.where("label_changed").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_fixed"))
    n_fixed = cfg.join(changed, cfg._d == changed.dataset_id, "left").select(
        "config_id", F.coalesce("n_fixed", F.lit(0)).cast("bigint").alias("n_fixed"))
    return after.join(n_fixed, "config_id", "left").join(before, "config_id", "left").select(
        *METRIC_COLUMNS, "n_fixed", "f1_before")


def _valid_fixed_and_plain(t: Tables) -> DataFrame:
    """Current points with both their own and their fixed label, and validity of each."""
    cur = current_points(t.points)
    fixed = apply_fixes(cur.withColumn("orig_label", F.col("label")), t.label_fixes)
    j = fixed.join(catalogue(t.datasets), fixed.dataset_id == F.col("_ds_id"))
    from hingeline.functions.vectors import all_finite

    feats_ok = (F.col("features").isNotNull() & (F.size("features") == F.col("_width"))
                & all_finite("features"))
    return j.select(
        "point_id", "dataset_id", "features", "label", "orig_label", "label_changed",
        (feats_ok & label_ok(F.col("label"), F.col("t"), F.col("_shape"))
         & label_ok(F.col("orig_label"), F.col("t"), F.col("_shape"))).alias("keep_fixed"),
        (feats_ok & label_ok(F.col("orig_label"), F.col("t"), F.col("_shape"))).alias("keep_plain"),
    )
