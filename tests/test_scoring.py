"""Stored-model scoring against a NumPy evaluation of the same model terms."""

import os

import numpy as np
import pandas as pd
import pytest

from hingeline.plans.scoring import score_requests


def _models(root):
    m = pd.read_parquet(os.path.join(root, "models.parquet")).drop_duplicates(["model_id", "term", "pos"])
    cfg = pd.read_parquet(os.path.join(root, "run_configs.parquet")).set_index("config_id")
    return m, cfg


def _score(p, terms, c):
    fm = c.feature_map
    t = {k: g.sort_values("pos") for k, g in terms.groupby("term")}
    if fm in ("raw", "quadratic", "cubic", "radial"):
        a, b = p[0], p[1]
        x = {"raw": p, "quadratic": [a, b, a * b, a * a, b * b],
             "cubic": [a, b, a * b, a * a * b, a * b * b, a ** 3, b ** 3], "radial": [a, b, a * a + b * b]}[fm]
        s = sum(w * x[i] for i, w in zip(t["weight"].pos, t["weight"].weight))
        return s + (t["bias"].weight.iloc[0] if "bias" in t else 0.0)
    if fm in ("gaussian", "polynomial"):
        L = np.stack(t["landmark"].center.to_numpy())
        k = (np.exp(-((L - p) ** 2).sum(1) / (2 * c.sigma ** 2)) if fm == "gaussian" else (1 + L @ p) ** c.degree)
        return float(k @ t["landmark"].weight.to_numpy())
    z = (p - t["mean"].weight.to_numpy()) / t["scale"].weight.to_numpy()
    S = np.stack(t["support"].center.to_numpy())
    k = np.exp(-c.gamma * ((S - z) ** 2).sum(1))
    return float(k @ t["support"].weight.to_numpy()) + t["intercept"].weight.iloc[0]


def test_scores_match_numpy(spark, small_root):
    got = {(r.request_id, r.model_id): r for r in
           score_requests(spark, small_root, ("linear", "kernel", "dual")).collect()}
    m, cfg = _models(small_root)
    req = pd.read_parquet(os.path.join(small_root, "pending_points.parquet")).drop_duplicates("request_id")
    sample = list(got)[::7]
    assert sample
    for rid, mid in sample:
        terms = m[m.model_id == mid]
        c = cfg.loc[terms.config_id.iloc[0]]
        p = np.asarray(req[req.request_id == rid].features.iloc[0], dtype=float)
        want = _score(p, terms, c)
        assert got[(rid, mid)].score == pytest.approx(want, rel=1e-9, abs=1e-9)
        assert got[(rid, mid)].prediction == int(want > 0)


def test_pairwise_kernel_sums_to_scores(spark, small_root):
    from pyspark.sql import functions as F

    from hingeline.plans.scoring import pairwise_kernel
    from hingeline.sources.tables import Tables

    t = Tables(spark, small_root)
    m = t.models.dropDuplicates(["model_id", "term", "pos"])
    w = m.where(F.col("term").isin("landmark", "support")).select("model_id", "pos", "weight")
    b = m.where(F.col("term") == "intercept").select("model_id", F.col("weight").alias("b"))
    pk = pairwise_kernel(spark, small_root).join(w, ["model_id", "pos"])
    sums = pk.groupBy("request_id", "model_id").agg(F.sum(F.coalesce(F.col("weight") * F.col("k"), F.lit(0.0))).alias("s"))
    sums = sums.join(b, "model_id", "left").select("request_id", "model_id",
                                                   (F.col("s") + F.coalesce("b", F.lit(0.0))).alias("s"))
    got = {(r.request_id, r.model_id): r.s for r in sums.collect()}
    want = {(r.request_id, r.model_id): r.score for r in score_requests(spark, small_root, ("kernel", "dual")).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)
