"""Train-and-test experiments: one metrics row per training configuration.

Every subgradient configuration selected by an experiment trains in the same
loop (one Spark aggregation per step for all of them); the test rows of all
configurations are then scored and counted in one more pass.  Dual
configurations run the distributed SMO solver of :mod:`hingeline.operators.dual`.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.functions.sizing import broadcast_if_small
from hingeline.functions.maps import EXPLICIT_MAPS, KERNEL_MAPS, mapped_width
from hingeline.operators.blocks import mapper_groups
from hingeline.operators.configs import config_rows
from hingeline.operators.mapping import SuppliedKernel, explicit_rows, kernel_settings_ok, kernel_sources
from hingeline.operators.metrics import f1_expr, predict_expr
from hingeline.operators.dual import SCORED, DualSettings, dual_scores, fit_dual_many, replayed_objectives
from hingeline.operators.mapping import standardized_rows
from hingeline.operators.subgradient import SCORE_SCHEMA, SubgradientFit, SubgradientSettings, fit_many, score_fn
from hingeline.operators.validate import valid_points
from hingeline.session import fresh_dir, list_dir, path_exists
from hingeline.sources.tables import Tables

METRIC_COLUMNS = ("config_id", "n_train", "n_test", "tp", "fp", "fn", "tn", "f1")

METRICS_SCHEMA = ("config_id bigint, n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, "
                  "tn bigint, f1 double")


@dataclass
class SubgradientRun:
    """Everything a subgradient experiment produced: the mapped rows, fits and landmarks."""
    mapped: DataFrame
    fits: dict[int, SubgradientFit]
    landmarks: DataFrame | None
    configs: list
    mappers: dict


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a table that an iterative loop reads once per step, then read and cache it.

    The copy lives below the checkpoint root (a shared folder on a cluster), so
    the loop's plans start from a plain scan, a lost executor only re-reads its
    files, and no step recomputes the ingest and feature mapping.
    """
    path = fresh_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).persist(StorageLevel.MEMORY_AND_DISK)


def run_subgradient(spark: SparkSession, tables: Tables, maps, valid: DataFrame | None = None,
                    config_filter=None, kernel: Callable | None = None) -> SubgradientRun:
    """Map, split and fit every subgradient configuration whose feature map is in ``maps``.

    A ``kernel`` (see :class:`hingeline.operators.mapping.SuppliedKernel`) takes the place of the
    configurations' own kernels.
    """
    if valid is None:
        valid = valid_points(tables.points, tables.datasets)
        if any(m in KERNEL_MAPS for m in maps):
            # Landmarks and training rows both come from these points.
            valid = written(spark, valid, "valid_points")
    where = (F.col("solver") == "subgradient") & F.col("feature_map").isin(*maps)
    if config_filter is not None:
        where = where & config_filter
    configs = tables.run_configs.where(where).collect()
    rows = config_rows(valid, tables.run_configs, where)
    parts = []
    landmarks = None
    if any(m in EXPLICIT_MAPS for m in maps):
        parts.append(explicit_rows(rows.where(F.col("feature_map").isin(*EXPLICIT_MAPS))))
    mappers: dict = {}
    if any(m in KERNEL_MAPS for m in maps):
        krows, landmarks, mappers = kernel_sources(
            spark, rows.where(F.col("feature_map").isin(*KERNEL_MAPS)), tables.run_configs)
        if kernel is not None:
            named = {r["config_id"]: r.asDict() for r in configs}
            mappers = {c: (SuppliedKernel(kernel, named[c]), m[1], None, None) for c, m in mappers.items()}
        parts.append(krows)
    mapped = parts[0]
    for p in parts[1:]:
        mapped = mapped.unionByName(p)
    mapped = written(spark, mapped, "mapped_rows")
    widths = {r["dataset_id"]: r["width"] for r in tables.datasets.select("dataset_id", "width").collect()}
    settings = [SubgradientSettings(config_id=r["config_id"], width=model_width(r, widths.get(r["dataset_id"])), lr=r["lr"], reg=r["reg"], max_iter=r["max_iter"],
                                    mean_gradient=(r["gradient"] == "mean"),
                                    kernel_ok=r["feature_map"] not in KERNEL_MAPS or bool(
                                        r["n_landmarks"] and kernel_settings_ok(r["feature_map"], r["sigma"], r["degree"])))
                for r in configs]
    train = mapped.where(F.col("part") == "train").select("config_id", "point_id", "y", "x")
    fits = fit_many(spark, train, settings, mappers)
    return SubgradientRun(mapped=mapped, fits=fits, landmarks=landmarks, configs=configs, mappers=mappers)


def model_width(config, width: int | None) -> int:
    """Length of an explicit map's weight vector; kernel models have one weight per landmark that was found."""
    if width is None or config["feature_map"] not in EXPLICIT_MAPS:
        return 0
    return mapped_width(config["feature_map"], width) + bool(config["fit_bias"])


def evaluate(spark: SparkSession, run: SubgradientRun) -> DataFrame:
    """Metrics rows for every configuration of ``run``.

    Test rows are scored by task code against the final weights (model-sized,
    shipped with the task; kernel rows rebuilt from the landmarks) and counted
    in one aggregation.  A configuration whose input
    or settings could not be fitted still gets a row, with its row counts and
    null confusion counts, so failures are reported rather than dropped.
    """
    weights = {int(c): f.weights for c, f in run.fits.items() if f.status in ("ok", "empty")}
    test = run.mapped.where(F.col("part") == "test").select("config_id", "point_id", "part", "class", "x")
    scored = reduce(DataFrame.unionAll, [
        test.mapInArrow(score_fn({c: weights[c] for c in some}, {c: m for c, m in run.mappers.items() if c in some}),
                        SCORE_SCHEMA)
        for some in mapper_groups(weights, run.mappers) or [[]]]).withColumn("prediction", predict_expr(F.col("score")))
    fitted_ids = spark.createDataFrame([(c,) for c in weights] or [(None,)], "config_id bigint")
    counts = run.mapped.groupBy("config_id").agg(
        F.count_if(F.col("part") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("part") == "test").cast("bigint").alias("n_test"))
    agg = scored.groupBy("config_id").agg(
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in _cells()])
    ids = spark.createDataFrame([(int(r["config_id"]),) for r in run.configs] or [(None,)], "config_id bigint")
    out = ids.join(counts, "config_id", "left").join(agg, "config_id", "left").join(
        F.broadcast(fitted_ids.withColumn("_fitted", F.lit(1))), "config_id", "left")
    fitted = F.coalesce(F.col("_fitted"), F.lit(0)) == 1
    cells = ["tp", "fp", "fn", "tn"]
    out = out.select(
        "config_id",
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        *[F.when(fitted, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in cells],
    )
    return out.withColumn("f1", F.when(F.col("tp").isNotNull(), f1_expr()))


def _cells():
    c, p = F.col("class"), F.col("prediction")
    return [("tp", (c == 1) & (p == 1)), ("fp", (c == 0) & (p == 1)),
            ("fn", (c == 1) & (p == 0)), ("tn", (c == 0) & (p == 0))]


def written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a result table below the checkpoint root and return it read back."""
    path = fresh_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def map_experiment(spark: SparkSession, root: str, feature_map: str) -> DataFrame:
    """Metrics rows of every subgradient configuration with ``feature_map``, written as a table."""
    tables = Tables(spark, root)
    run = run_subgradient(spark, tables, (feature_map,))
    return written(spark, evaluate(spark, run), f"{feature_map}_svm_experiment")


def linear_svm_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Raw features (plus bias when fit): one metrics row per raw configuration."""
    return map_experiment(spark, root, "raw")


def quadratic_svm_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic map (a, b, ab, a^2, b^2): one metrics row per quadratic configuration."""
    return map_experiment(spark, root, "quadratic")


def cubic_svm_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Cubic map (a, b, ab, a^2 b, a b^2, a^3, b^3): one metrics row per cubic configuration."""
    return map_experiment(spark, root, "cubic")


def radial_svm_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Radial map (a, b, a^2 + b^2): one metrics row per radial configuration."""
    return map_experiment(spark, root, "radial")


def gaussian_svm_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian similarities to training landmarks: one metrics row per gaussian configuration."""
    return map_experiment(spark, root, "gaussian")


def polynomial_svm_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Polynomial-kernel values against landmarks: one metrics row per polynomial configuration."""
    return map_experiment(spark, root, "polynomial")


def laplacian(p, l, settings):
    """exp(-s / sigma), s being the sum of absolute coordinate differences."""
    return np.exp(-np.abs(p - l).sum(axis=-1) / settings["sigma"])


def supplied_kernel_experiment(spark: SparkSession, root: str, kernel: Callable = laplacian) -> DataFrame:
    """The gaussian configurations, trained and tested under a kernel of the caller's: one metrics row each.

    ``kernel(p, l, settings)`` is an ordinary NumPy function of two points and the configuration's settings.
    Everything but the kernel values is as in :func:`gaussian_svm_experiment`.
    """
    run = run_subgradient(spark, Tables(spark, root), ("gaussian",), kernel=kernel)
    return written(spark, evaluate(spark, run), "supplied_kernel_experiment")


@dataclass
class DualRun:
    rows: DataFrame
    fits: dict
    moments: DataFrame
    configs: list


def run_dual(spark: SparkSession, tables: Tables, valid: DataFrame | None = None, config_filter=None) -> DualRun:
    """Standardize and fit every dual (standardized) configuration with distributed SMO."""
    if valid is None:
        # The moments and the training rows both come from these points.
        valid = written(spark, valid_points(tables.points, tables.datasets), "valid_points")
    where = (F.col("solver") == "dual") & (F.col("feature_map") == "standardized")
    if config_filter is not None:
        where = where & config_filter
    configs = tables.run_configs.where(where).collect()
    rows = config_rows(valid, tables.run_configs, where)
    z, moments = standardized_rows(rows)
    z = materialize(spark, z, "standardized_rows")
    settings = [DualSettings(config_id=r["config_id"], gamma=r["gamma"], c=r["c"], max_iter=r["max_iter"])
                for r in configs]
    fits = fit_dual_many(spark, z.where(F.col("part") == "train"), settings)
    z.unpersist()
    return DualRun(rows=z, fits=fits, moments=moments, configs=configs)


def evaluate_dual(spark: SparkSession, run: DualRun) -> DataFrame:
    """Metrics rows of dual configurations: test rows scored by the fitted support vectors."""
    gammas = {r["config_id"]: r["gamma"] for r in run.configs}
    test = run.rows.where(F.col("part") == "test")
    scores = dual_scores(spark, test, run.fits, gammas)
    scored = test.join(scores, ["config_id", "point_id"], "left").withColumn(
        "prediction", predict_expr(F.col("score")))
    counts = run.rows.groupBy("config_id").agg(
        F.count_if(F.col("part") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("part") == "test").cast("bigint").alias("n_test"))
    cells = scored.groupBy("config_id").agg(
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in _cells()])
    ok = [(int(c),) for c, f in run.fits.items() if f.status in SCORED]
    ok_df = spark.createDataFrame(ok or [(None,)], "config_id bigint").withColumn("_ok", F.lit(True))
    ids = spark.createDataFrame([(int(r["config_id"]),) for r in run.configs] or [(None,)], "config_id bigint")
    out = ids.join(counts, "config_id", "left").join(cells, "config_id", "left").join(ok_df, "config_id", "left")
    fitted = F.coalesce(F.col("_ok"), F.lit(False))
    return out.select(
        "config_id",
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        *[F.when(fitted, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
    ).withColumn("f1", F.when(F.col("tp").isNotNull(), f1_expr()))


def rbf_svc_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Standardized dual RBF classifier, capped at max_iter pair updates: one metrics row per configuration."""
    tables = Tables(spark, root)
    return written(spark, evaluate_dual(spark, run_dual(spark, tables)), "rbf_svc_experiment")


def fit_rbf_svc(spark: SparkSession, root: str) -> DataFrame:
    """Support rows (coef = alpha * y) and intercept of every standardized dual configuration."""
    run = run_dual(spark, Tables(spark, root))
    rows = [(int(c), int(p), float(coef), float(f.intercept))
            for c, f in run.fits.items() if f.status == "ok" for p, coef, _ in f.support()]
    return spark.createDataFrame(rows, "config_id bigint, point_id bigint, coef double, intercept double")


GRID_COLUMNS = METRIC_COLUMNS + ("feature_map", "solver")


def grid_metrics(spark: SparkSession, tables: Tables, config_filter=None, cost_dir: str | None = None) -> DataFrame:
    """Metrics rows of every configuration selected by ``config_filter`` (all by default).

    All subgradient configurations share one training loop and all dual ones
    another; both read the same valid current points.
    """
    valid = written(spark, valid_points(tables.points, tables.datasets), "valid_points")
    sub = run_subgradient(spark, tables, EXPLICIT_MAPS + KERNEL_MAPS, valid, config_filter)
    dual = run_dual(spark, tables, valid, config_filter)
    if cost_dir is not None:
        gammas = {r["config_id"]: r["gamma"] for r in dual.configs}
        steps = {c: f.costs for c, f in sub.fits.items()} | {
            # The dual solver lowers the negated objective.
            c: [-v for v in replayed_objectives(f, gammas[c])][:-1] for c, f in dual.fits.items()}
        costs = [(int(c), i + 1, float(v)) for c, values in steps.items() for i, v in enumerate(values)]
        spark.createDataFrame(costs, "config_id bigint, iteration int, cost double").write.mode(
            "overwrite").parquet(cost_dir)
    out = evaluate(spark, sub).unionByName(evaluate_dual(spark, dual))
    cfg = tables.run_configs.select("config_id", "name", "feature_map", "solver")
    return out.join(broadcast_if_small(cfg), "config_id")


def experiment_grid(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every configuration of run_configs with its own map, solver and settings: one row each.

    Configurations whose input or settings cannot be fitted are reported with
    null confusion counts rather than dropped.  Explicit maps, kernel maps and
    dual classifiers are trained and written one after the other, each as its own
    folder below ``out_dir``.  A restart with the same ``out_dir`` (a new folder by
    default) trains only configurations without a finished folder; what a stopped
    write left behind is ignored.
    """
    out_dir = out_dir or fresh_dir(spark, "experiment_grid")
    tables = Tables(spark, root)
    configs = tables.run_configs.select("config_id", "name", "feature_map", "solver")
    catalogue = configs.collect()
    finished = finished_batches(spark, out_dir)
    done = {r[0] for r in spark.read.parquet(*finished).select("config_id").collect()} if finished else set()
    todo = [r for r in catalogue if r["config_id"] not in done]
    if not todo:
        return spark.read.parquet(*finished).select(*GRID_COLUMNS)
    valid = written(spark, valid_points(tables.points, tables.datasets), "valid_points")
    for maps in (EXPLICIT_MAPS, KERNEL_MAPS, None):
        ids = [r["config_id"] for r in todo if (r["solver"] == "dual" if maps is None else
                                                r["solver"] != "dual" and r["feature_map"] in maps)]
        if not ids:
            continue
        some = F.col("config_id").isin(ids)
        rows = (evaluate_dual(spark, run_dual(spark, tables, valid, some)) if maps is None else
                evaluate(spark, run_subgradient(spark, tables, maps, valid, some)))
        rows.join(broadcast_if_small(configs), "config_id").select(*GRID_COLUMNS).write.parquet(
            os.path.join(out_dir, f"batch-{uuid.uuid4().hex[:12]}"))
    return spark.read.parquet(*finished_batches(spark, out_dir)).select(*GRID_COLUMNS)


def finished_batches(spark: SparkSession, out_dir: str) -> list[str]:
    """Result folders whose write was committed."""
    batches = [os.path.join(out_dir, name) for name in list_dir(spark, out_dir) if name.startswith("batch-")]
    return [path for path in batches if path_exists(spark, os.path.join(path, "_SUCCESS"))]


PRESETS = tuple(f"e{i}" for i in range(1, 14))


def preset_experiments(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen original presets e1..e13 run end to end: one metrics row each."""
    out_dir = fresh_dir(spark, "preset_experiments")
    out = grid_metrics(spark, Tables(spark, root), F.col("name").isin(*PRESETS),
                       cost_dir=os.path.join(out_dir, "cost_history"))
    path = os.path.join(out_dir, "metrics")
    out.select(*METRIC_COLUMNS, "name").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_map_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Held-out F1 of raw against quadratic, cubic or radial configurations of the same dataset."""
    tables = Tables(spark, root)
    run = run_subgradient(spark, tables, EXPLICIT_MAPS)
    m = evaluate(spark, run)
    cfg = tables.run_configs.where(F.col("solver") == "subgradient").select("config_id", "dataset_id", "feature_map")
    m = m.join(broadcast_if_small(cfg), "config_id")
    raw = m.where(F.col("feature_map") == "raw").select(
        "dataset_id", F.col("config_id").alias("raw_config_id"), F.col("f1").alias("raw_f1"))
    mapped = m.where(F.col("feature_map").isin("quadratic", "cubic", "radial")).select(
        "dataset_id", F.col("config_id").alias("mapped_config_id"), "feature_map", F.col("f1").alias("mapped_f1"))
    return raw.join(mapped, "dataset_id").select(
        "dataset_id", "raw_config_id", "mapped_config_id", "feature_map", "raw_f1", "mapped_f1",
        (F.col("mapped_f1") - F.col("raw_f1")).alias("gain"))
