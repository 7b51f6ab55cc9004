"""Studies of training settings against plain fits of one model at a time, on a few configurations."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hingeline.plans import experiments, scoring
from hingeline.sources.tables import Tables

import brute

KEPT = {"raw": 2, "cubic": 1, "gaussian": 3, "polynomial": 1}


@pytest.fixture(scope="module")
def root(spark, small_root, tmp_path_factory):
    """The small tables with a few configurations of each map; one embedding set, and one configuration without a step size."""
    folder = tmp_path_factory.mktemp("tables")
    for file in os.listdir(small_root):
        if file != "run_configs.parquet":
            os.symlink(os.path.join(small_root, file), folder / file)
    tables = Tables(spark, small_root)
    wide = {r.dataset_id for r in tables.datasets.where("shape = 'embedding'").collect()}
    configs = tables.run_configs.where("solver = 'subgradient'").orderBy(~F.col("dataset_id").isin(wide), "config_id").collect()
    kept = [c.config_id for m, n in KEPT.items() for c in [c for c in configs if c.feature_map == m][-n:] + [c for c in configs if c.feature_map == m and c.dataset_id in wide][:1]]
    lost = max(kept)
    tables.run_configs.where(F.col("config_id").isin(kept)).withColumn("lr", F.when(F.col("config_id") != lost, F.col("lr"))).write.parquet(str(folder / "run_configs.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def plain(root):
    """config_id -> settings and rows (u, landmark order, id, features, label)."""
    points = brute.current_valid(root)
    return {int(c.config_id): (c, [(brute.u(f"{c.split_seed}:{p}"), brute.u(f"{c.split_seed}:l:{p}"), p, f, label) for p, d, f, label in points if d == c.dataset_id])
            for c in brute._read(root, "run_configs").itertuples()}


def plain_scores(c, train, test, positive, lr=None, landmarks=None):
    """Scores of the test rows after a plain fit, or None if the settings are incomplete."""
    if np.isnan(c.lr):
        return None
    first = sorted(train, key=lambda r: (r[1], r[2]))[: int(landmarks or (0 if np.isnan(c.n_landmarks) else c.n_landmarks))]

    def x(f):
        if c.feature_map == "gaussian":
            return np.array([np.exp(-((l[3] - f) ** 2).sum() / (2 * c.sigma**2)) for l in first])
        if c.feature_map == "polynomial":
            return np.array([(1 + l[3] @ f) ** c.degree for l in first])
        return np.append(brute.mapped(c.feature_map, f), 1.0) if c.fit_bias else brute.mapped(c.feature_map, f)

    if not train:
        return np.zeros(len(test))
    rows, y = np.array([x(r[3]) for r in train]), np.array([1.0 if positive(r[4]) else -1.0 for r in train])
    w = np.zeros(rows.shape[1])
    for _ in range(int(c.max_iter)):
        low = y * (rows @ w) < 1
        g = len(train) * c.reg * w - rows[low].T @ y[low]
        w = w - (lr or c.lr) * (g / len(train) if c.gradient == "mean" else g)
    return np.array([x(r[3]) @ w for r in test])


def binary(c):
    return lambda label: label == 1 if np.isnan(c.label_cut) else label >= c.label_cut


def cells(scores, truth):
    said, truth = scores > 0, np.array(truth, bool)
    return [int(v.sum()) for v in (truth & said, ~truth & said, truth & ~said, ~truth & ~said)]


def test_a_supplied_gaussian_formula_gives_the_gaussian_results(spark, root):
    def gaussian(p, l, settings):
        return np.exp(-((p - l) ** 2).sum(axis=-1) / (2 * settings["sigma"] ** 2))

    own = sorted(experiments.gaussian_svm_experiment(spark, root).collect())
    assert own == sorted(experiments.supplied_kernel_experiment(spark, root, gaussian).collect())


def test_pairwise_values_of_a_supplied_kernel(spark, small_root):
    models = scoring._models(Tables(spark, small_root)).where("feature_map = 'gaussian'").select("model_id")
    own = scoring.pairwise_kernel(spark, small_root).join(models, "model_id", "left_semi")
    supplied = scoring.pairwise_kernel(spark, small_root, lambda p, l, s: np.exp(-((p - l) ** 2).sum(axis=-1) / (2 * (s["sigma"] or 1) ** 2)))
    both = own.join(supplied.withColumnRenamed("k", "other"), ["request_id", "model_id", "pos"], "left")
    rows, alike = both.agg(F.count("*"), F.count_if(F.abs(F.col("k") - F.col("other")) < 1e-9)).first()
    assert rows == alike > 0
