"""Shape generators: layout independence and the geometry of each shape."""

import math

import numpy as np
from pyspark.sql import functions as F

from hingeline.sources import generators as G
from hingeline.sources.tables import Tables


def _collect(df):
    return sorted((r["dataset_id"], r["id"], tuple(round(v, 12) for v in r["features"])) for r in df.collect())


def test_layout_independent(spark, small_root):
    ds = Tables(spark, small_root).datasets
    a = _collect(G.make_moons(ds, 200))
    b = _collect(G.make_moons(ds.repartition(5), 200).repartition(7))
    assert a == b and len(a) == 200 * ds.where(F.col("shape") == "moons").count()


def test_circles_radii(spark, small_root):
    ds = Tables(spark, small_root).datasets.where(F.col("noise") == 0.05)
    rows = G.make_circles(ds, 400).join(ds.select("dataset_id", "factor"), "dataset_id").collect()
    for r in rows:
        radius = math.hypot(*r["features"])
        expect = 1.0 if r["label"] == 0 else r["factor"]
        assert abs(radius - expect) < 0.4


def test_blobs_centres_and_roll(spark, small_root):
    ds = Tables(spark, small_root).datasets
    b = G.make_blobs(ds, 100).collect()
    assert {r["label"] for r in b} == {0, 1} and all(len(r["features"]) == 2 for r in b)
    roll = G.make_swiss_roll(ds, 100).collect()
    ts = np.array([r["t"] for r in roll])
    assert ts.min() >= 1.5 * math.pi and ts.max() <= 4.5 * math.pi
    assert all(len(r["features"]) == 3 for r in roll)
