"""A plain pandas/NumPy implementation of the subgradient experiments, for comparison.

It follows the written rules directly (current copy, validity, md5 split,
landmarks, maps, fixed-step subgradient descent, held-out counts) on data
small enough for one process.
"""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd


def _read(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def u(text: str) -> float:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2 ** 32


def current_valid(root):
    p = _read(root, "points")
    d = _read(root, "datasets").set_index("dataset_id")
    out = []
    for pid, g in p.groupby("point_id"):
        top = g[g.loaded_at == g.loaded_at.max()]
        keyed = {(r.dataset_id, None if r.features is None else tuple(r.features), r.label, r.t, r.created_at,
                  r.source_file) for r in top.itertuples()}
        keyed = {tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in k[:1]) + k[1:] for k in keyed}
        if len({repr(k) for k in keyed}) > 1:
            continue
        r = top.iloc[0]
        if r.dataset_id not in d.index or r.features is None:
            continue
        ds = d.loc[r.dataset_id]
        f = np.asarray(r.features, dtype=float)
        if len(f) != ds.width or not np.all(np.isfinite(f)):
            continue
        lab = None if pd.isna(r.label) else int(r.label)
        if ds["shape"] in ("blobs", "spiral", "moons", "circles"):
            ok = lab in (0, 1)
        elif ds["shape"] == "embedding":
            ok = lab is not None and 0 <= lab <= 9
        else:
            ok = lab is None and not pd.isna(r.t)
        if ok:
            out.append((int(pid), int(r.dataset_id), f, lab))
    return out


def mapped(fm, f):
    a, b = f[0], f[1]
    if fm == "raw":
        return f
    if fm == "quadratic":
        return np.array([a, b, a * b, a * a, b * b])
    if fm == "cubic":
        return np.array([a, b, a * b, a * a * b, a * b * b, a ** 3, b ** 3])
    return np.array([a, b, a * a + b * b])


def experiments(root, maps):
    pts = current_valid(root)
    cfgs = _read(root, "run_configs")
    cfgs = cfgs[(cfgs.solver == "subgradient") & cfgs.feature_map.isin(maps)]
    res = {}
    for c in cfgs.itertuples():
        rows = [(pid, f, lab) for pid, ds, f, lab in pts if ds == c.dataset_id]
        cut = None if pd.isna(c.label_cut) else int(c.label_cut)
        data = []
        for pid, f, lab in rows:
            cls = int(lab >= cut) if cut is not None else lab
            part = "train" if u(f"{c.split_seed}:{pid}") < c.train_fraction else "test"
            data.append((pid, f, cls, part))
        train = [r for r in data if r[3] == "train"]
        if c.feature_map in ("gaussian", "polynomial"):
            cand = sorted(train, key=lambda r: (u(f"{c.split_seed}:l:{r[0]}"), r[0]))[: int(c.n_landmarks)]
            lms = np.array([r[1] for r in sorted(cand, key=lambda r: r[0])])

            def xmap(f):
                if c.feature_map == "gaussian":
                    return np.exp(-((lms - f) ** 2).sum(1) / (2 * c.sigma ** 2))
                return (1 + lms[:, :2] @ f[:2]) ** c.degree
        else:
            def xmap(f):
                x = mapped(c.feature_map, f)
                return np.append(x, 1.0) if c.fit_bias else x
        X = np.array([xmap(r[1]) for r in train]) if train else np.zeros((0, 1))
        y = np.array([1.0 if r[2] == 1 else -1.0 for r in train])
        n = len(train)
        w = np.zeros(X.shape[1])
        near = 0.0
        for _ in range(int(c.max_iter)):
            m = y * (X @ w)
            near = min([near or 1.0] + list(np.abs(m - 1.0)))
            g = n * c.reg * w - X[m < 1].T @ y[m < 1]
            if c.gradient == "mean":
                g = g / n
            w = w - c.lr * g
        test = [r for r in data if r[3] == "test"]
        pred = [int(xmap(r[1]) @ w > 0) for r in test]
        cls = [r[2] for r in test]
        tp = sum(1 for a, b in zip(cls, pred) if a == 1 and b == 1)
        fp = sum(1 for a, b in zip(cls, pred) if a == 0 and b == 1)
        fn = sum(1 for a, b in zip(cls, pred) if a == 1 and b == 0)
        tn = sum(1 for a, b in zip(cls, pred) if a == 0 and b == 0)
        f1 = 0.0 if tp + fp + fn == 0 else tp / (tp + (fp + fn) / 2)
        res[int(c.config_id)] = dict(n_train=n, n_test=len(test), tp=tp, fp=fp, fn=fn, tn=tn, f1=f1, w=w,
                                     closest_margin=near)
    return res
