"""Subgradient experiments against a plain single-process implementation of the same rules."""

import os

import numpy as np
import pytest

from hingeline.functions.maps import EXPLICIT_MAPS, KERNEL_MAPS
from hingeline.plans.experiments import evaluate, run_subgradient
from hingeline.sources.tables import Tables

import brute


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    run = run_subgradient(spark, Tables(spark, root), EXPLICIT_MAPS + KERNEL_MAPS)
    metrics = {r["config_id"]: r.asDict() for r in evaluate(spark, run).collect()}
    return run, metrics, brute.experiments(root, EXPLICIT_MAPS + KERNEL_MAPS)


def test_every_config_has_a_row(runs):
    run, metrics, want = runs
    assert set(metrics) == set(want)


def test_counts_and_weights_match(runs):
    run, metrics, want = runs
    for cid, w in want.items():
        got = metrics[cid]
        assert (got["n_train"], got["n_test"]) == (w["n_train"], w["n_test"]), cid
        if w["closest_margin"] > 1e-9:
            assert (got["tp"], got["fp"], got["fn"], got["tn"]) == (w["tp"], w["fp"], w["fn"], w["tn"]), cid
            assert got["f1"] == pytest.approx(w["f1"]), cid
            np.testing.assert_allclose(run.fits[cid].weights, w["w"], rtol=1e-7, atol=1e-9)


def test_costs_start_at_one(runs):
    run, _, _ = runs
    for f in run.fits.values():
        if f.n:
            assert f.costs[0] == pytest.approx(1.0)


def test_a_stopped_grid_trains_only_what_is_missing(spark, small_root, tmp_path, monkeypatch):
    from hingeline.plans import experiments

    out, dual = str(tmp_path / "grid"), experiments.run_dual

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(experiments, "run_dual", stop)
    with pytest.raises(KeyboardInterrupt):
        experiments.experiment_grid(spark, small_root, out)
    # What a write leaves behind when it is stopped: a folder without a commit.
    os.makedirs(os.path.join(out, "batch-unfinished", "_temporary"))
    monkeypatch.setattr(experiments, "run_subgradient", stop)
    monkeypatch.setattr(experiments, "run_dual", dual)
    rows = experiments.experiment_grid(spark, small_root, out).collect()
    assert len(rows) == len({r.config_id for r in rows}) == 119
    monkeypatch.setattr(experiments, "run_dual", stop)
    assert sorted(experiments.experiment_grid(spark, small_root, out).collect()) == sorted(rows)


def changed_tables(spark, small_root, tmp_path, name, change):
    """A copy of the tables in which ``change`` was applied to one of them."""
    for file in os.listdir(small_root):
        if file != f"{name}.parquet":
            os.symlink(os.path.join(small_root, file), tmp_path / file)
    change(spark.read.parquet(os.path.join(small_root, f"{name}.parquet"))).write.parquet(str(tmp_path / f"{name}.parquet"))
    return Tables(spark, str(tmp_path))


def test_configurations_without_settings_or_training_rows_leave_the_others_alone(spark, small_root, tmp_path):
    from pyspark.sql import functions as F

    from hingeline.plans.experiments import evaluate_dual, run_dual

    configs = Tables(spark, small_root).run_configs
    picked = {m: [r.config_id for r in configs.where(F.col("feature_map") == m).orderBy("config_id").limit(3).collect()]
              for m in ("raw", "gaussian", "standardized")}
    no_sigma, no_landmarks = picked["gaussian"][:2]
    untrained = [picked["raw"][0], picked["gaussian"][2], picked["standardized"][0]]
    tables = changed_tables(spark, small_root, tmp_path, "run_configs", lambda t: t.withColumn(
        "sigma", F.when(F.col("config_id") != no_sigma, F.col("sigma"))).withColumn(
        "n_landmarks", F.when(F.col("config_id") != no_landmarks, F.col("n_landmarks"))).withColumn(
        "train_fraction", F.when(F.col("config_id").isin(untrained), 0.0).otherwise(F.col("train_fraction"))))
    some = F.col("config_id").isin(sum(picked.values(), []))
    rows = evaluate(spark, run_subgradient(spark, tables, ("raw", "gaussian"), config_filter=some)).collect()
    rows = {r.config_id: r for r in rows + evaluate_dual(spark, run_dual(spark, tables, config_filter=some)).collect()}
    assert set(rows) == set(sum(picked.values(), []))
    for config_id, r in rows.items():
        if config_id in (no_sigma, no_landmarks):
            assert r.tp is None and r.n_test > 0
        elif config_id in untrained:
            # The decision value is 0 for every row, which predicts class 0.
            assert r.n_train == 0 and r.tp == r.fp == 0 and r.fn + r.tn > 0
        else:
            assert r.tp + r.fp + r.fn + r.tn > 0


def test_a_fix_does_not_let_an_invalid_point_in(spark, small_root, tmp_path):
    from pyspark.sql import functions as F

    from hingeline.operators.validate import valid_points
    from hingeline.plans import training

    fixed = Tables(spark, small_root).label_fixes.where("label is not null").select(F.col("point_id").alias("_p")).distinct()
    tables = changed_tables(spark, small_root, tmp_path, "points", lambda t: t.join(fixed, F.col("point_id") == F.col("_p"), "left").withColumn(
        "label", F.when(F.col("_p").isNull(), F.col("label")).otherwise(F.lit(7))).drop("_p"))
    kept = {r.point_id for r in training._valid_fixed_and_plain(tables).where("keep_fixed").collect()}
    assert kept and kept <= {r.point_id for r in valid_points(tables.points, tables.datasets).collect()}
