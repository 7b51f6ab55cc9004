"""Models that were just trained: saved, scored and, for dual ones, followed update by update."""

import os

import numpy as np
import pytest

from hingeline.operators.validate import scorable_requests
from hingeline.plans import training
from hingeline.sources.tables import Tables


def test_requests_are_scored_with_the_models_just_saved(spark, small_root, tmp_path):
    rows = training.train_and_score_pending(spark, small_root, str(tmp_path)).collect()
    t = Tables(spark, small_root)
    configs = {r.config_id: r for r in t.run_configs.collect()}
    requests = {r.request_id: r for r in scorable_requests(t.pending_points, t.datasets).collect()}
    assert {(r.config_id, r.request_id) for r in rows} == {
        (c, q) for c, config in configs.items() for q, request in requests.items() if request.dataset_id == config.dataset_id}
    assert len(rows) == len({(r.config_id, r.request_id) for r in rows})
    terms = {}
    for r in spark.read.parquet(os.path.join(tmp_path, "models")).collect():
        terms.setdefault(r.config_id, {}).setdefault(r.term, []).append(r)
    for r in rows:
        config, p = configs[r.config_id], np.array(requests[r.request_id].features)
        found = {k: sorted(v, key=lambda x: x.pos) for k, v in terms[r.config_id].items()}
        if config.feature_map == "raw":
            want = np.dot([x.weight for x in found["weight"]], p) + sum(x.weight for x in found.get("bias", []))
        elif config.feature_map == "gaussian":
            want = sum(x.weight * np.exp(-((p - x.center) ** 2).sum() / (2 * config.sigma ** 2)) for x in found["landmark"])
        elif config.feature_map == "standardized":
            z = (p - [x.weight for x in found["mean"]]) / [x.weight for x in found["scale"]]
            want = found["intercept"][0].weight + sum(
                x.weight * np.exp(-config.gamma * ((z - x.center) ** 2).sum()) for x in found["support"])
        else:
            continue
        assert r.score == pytest.approx(want, rel=1e-6, abs=1e-8)
        assert r.prediction == int(r.score > 0)


def test_dual_history_follows_from_its_updates(spark, small_root):
    from hingeline.plans.experiments import run_dual

    run = run_dual(spark, Tables(spark, small_root))
    train, history = {}, {}
    for r in run.rows.where("part = 'train'").collect():
        train.setdefault(r.config_id, []).append(r)
    for r in training.dual_cost_history(spark, small_root).orderBy("iteration").collect():
        history.setdefault(r.config_id, []).append(r)
    assert set(history) == {r.config_id for r in run.configs}
    for config in run.configs:
        steps, rows = history[config.config_id], train[config.config_id]
        assert [r.iteration for r in steps] == list(range(config.max_iter + 1))
        z, y = np.array([r.z for r in rows]), np.array([r.y for r in rows])
        place = {r.point_id: i for i, r in enumerate(rows)}
        k = np.exp(-config.gamma * ((z[:, None] - z[None]) ** 2).sum(axis=2))
        b = np.zeros(len(rows))
        for r in steps:
            if r.step is not None:
                b[place[r.raised_id]] += r.step
                b[place[r.lowered_id]] -= r.step
            g = y - k @ b
            top, bottom = np.where(y > 0, config.c, 0.0), np.where(y > 0, 0.0, -config.c)
            up, down = g[b < top - 1e-12], g[b > bottom + 1e-12]
            assert r.objective == pytest.approx(np.abs(b).sum() - b @ k @ b / 2, abs=1e-8)
            assert r.violation == pytest.approx(max(up.max() - down.min(), 0.0), abs=1e-8)
        assert steps[-1].violation <= 1e-3 or steps[-1].step is not None
