"""Hand-worked cases for maps, kernels, hashing, metrics and the trainers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hingeline.functions import kernels, maps
from hingeline.functions.hashing import unit_hash
from hingeline.operators.configs import standardize
from hingeline.operators.dual import DualSettings, fit_dual_many
from hingeline.operators.metrics import confusion_by, f1_expr
from hingeline.operators.subgradient import SubgradientSettings, fit_many


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_feature_maps(spark):
    x = F.array(F.lit(2.0), F.lit(3.0))
    assert one(spark, maps.quadratic(x)) == [2, 3, 6, 4, 9]
    assert one(spark, maps.cubic(x)) == [2, 3, 6, 12, 18, 8, 27]
    assert one(spark, maps.radial_two(x)) == [2, 3, 13]
    assert one(spark, maps.radial_full(F.array(F.lit(1.0), F.lit(2.0), F.lit(2.0)))) == [1, 2, 2, 9]
    assert one(spark, maps.append_bias(x)) == [2, 3, 1]
    assert one(spark, maps.drop_at(F.array(F.lit(1.0), F.lit(2.0), F.lit(3.0)), 1)) == [1, 3]


def test_kernels(spark):
    a, b, c = (F.array(F.lit(0.0), F.lit(0.0)), F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(2.0)))
    assert one(spark, kernels.gaussian(a, b, 1.0)) == pytest.approx(0.606531, abs=1e-6)
    assert one(spark, kernels.gaussian(a, c, 1.0)) == pytest.approx(0.135335, abs=1e-6)
    assert one(spark, kernels.gaussian(b, c, 1.0)) == pytest.approx(0.082085, abs=1e-6)
    assert one(spark, kernels.gaussian(c, c, 1.0)) == 1.0
    assert one(spark, kernels.polynomial(b, b, 2)) == 4
    assert one(spark, kernels.polynomial(c, c, 2)) == 25
    assert one(spark, kernels.polynomial(a, c, 2)) == 1


def test_unit_hash_known_values(spark):
    got = [r["u"] for r in spark.range(3).select(
        unit_hash(F.concat(F.lit("805:"), F.col("id").cast("string"))).alias("u")).orderBy("id").collect()]
    assert [round(u * 2 ** 32) for u in got] == [3690041302, 2878299079, 432272515]


def test_standardize(spark):
    rows = [(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)]
    mean = [2.0, 5.0]
    std = [math.sqrt(2.0 / 3.0), 0.0]
    scale = [s if s else 1.0 for s in std]
    df = spark.createDataFrame([([a, b],) for a, b in rows], "x array<double>")
    z = [r["z"] for r in df.select(standardize(F.col("x"), F.lit(mean), F.lit(scale)).alias("z")).collect()]
    assert [round(v[0], 6) for v in z] == [-1.224745, 0.0, 1.224745]
    assert all(v[1] == 0.0 for v in z)


def test_confusion_and_f1(spark):
    # (class, prediction) pairs: (1,1), (1,0) and three of (0,0)
    df = spark.createDataFrame([(1, 1, 1), (1, 1, 0), (1, 0, 0), (1, 0, 0), (1, 0, 0)], "k int, class int, prediction int")
    r = confusion_by(df, ["k"]).withColumn("f1", f1_expr()).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (1, 0, 1, 3)
    assert r.f1 == pytest.approx(2 / 3)
    none = spark.createDataFrame([(1, 0, 0)], "k int, class int, prediction int")
    assert confusion_by(none, ["k"]).withColumn("f1", f1_expr()).first().f1 == 0.0


@pytest.mark.parametrize("partitions", [1, 3])
def test_subgradient_golden_steps(spark, partitions):
    # Class 1: (2,0), (0,1); class 0: (-1,0), (0,-2); bias appended, lr 0.1, reg 0.1.
    rows = [(7, 1.0, [2.0, 0.0, 1.0]), (7, 1.0, [0.0, 1.0, 1.0]), (7, -1.0, [-1.0, 0.0, 1.0]), (7, -1.0, [0.0, -2.0, 1.0])]
    df = spark.createDataFrame(rows, "config_id bigint, y double, x array<double>").repartition(partitions)
    fits = fit_many(spark, df, [SubgradientSettings(7, lr=0.1, reg=0.1, max_iter=3)])
    f = fits[7]
    assert f.costs == pytest.approx([1.0, 0.592426407, 0.289155757], abs=1e-9)
    assert f.weights == pytest.approx([0.66448, 0.66448, 0.0], abs=1e-12)


def test_subgradient_margin_exactly_one(spark):
    # x = (1), y = +1, w = (1) after one step from 0 with lr 1, reg 0: the margin is then exactly 1.
    df = spark.createDataFrame([(1, 1.0, [1.0])], "config_id bigint, y double, x array<double>")
    f = fit_many(spark, df, [SubgradientSettings(1, lr=1.0, reg=0.1, max_iter=2)])[1]
    # Step 1: g = 0 - 1 -> w = 1.  Step 2: margin 1 adds nothing, g = 1 * 0.1 * 1 -> w = 0.9.
    assert f.weights == pytest.approx([0.9])
    assert f.costs == pytest.approx([1.0, 0.1])


def test_trainer_rejects_bad_input(spark):
    rows = [(1, 1.0, [1.0, 2.0]), (1, -1.0, [1.0]), (2, 1.0, [float("nan"), 1.0]), (2, -1.0, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "config_id bigint, y double, x array<double>")
    fits = fit_many(spark, df, [SubgradientSettings(1, 0.1, 0.1, 5), SubgradientSettings(2, 0.1, 0.1, 5),
                                SubgradientSettings(3, 0.1, 0.1, 5)])
    assert fits[1].status == "ragged"
    assert fits[2].status == "non_finite"
    assert fits[3].status == "empty" and fits[3].n == 0


def test_dual_two_points(spark):
    # (-1) in class 0 and (1) in class 1, gamma 0.1, C 1: both coefficients at the bound, intercept 0.
    df = spark.createDataFrame([(1, 10, -1.0, [-1.0]), (1, 11, 1.0, [1.0])],
                               "config_id bigint, point_id bigint, y double, z array<double>")
    f = fit_dual_many(spark, df, [DualSettings(1, gamma=0.1, c=1.0, max_iter=50)])[1]
    assert f.alpha == {10: 1.0, 11: 1.0}
    assert f.intercept == pytest.approx(0.0, abs=1e-12)
    k = math.exp(-0.1 * 4)
    assert (1.0 - k) == pytest.approx(0.329680, abs=1e-6)


def test_dual_constraints_on_rings(spark):
    # Two noisy rings (made up for the test): inner class 1, outer class 0.
    rng = np.random.default_rng(3)
    n = 300
    th = rng.uniform(0, 2 * np.pi, n)
    r = np.where(np.arange(n) % 2 == 0, 1.0, 0.5)
    pts = np.c_[r * np.cos(th), r * np.sin(th)] + rng.normal(0, 0.05, (n, 2))
    y = np.where(np.arange(n) % 2 == 0, -1.0, 1.0)
    rows = [(5, i, float(y[i]), [float(v) for v in pts[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "config_id bigint, point_id bigint, y double, z array<double>").repartition(4)
    f = fit_dual_many(spark, df, [DualSettings(5, gamma=1.0, c=1.0, max_iter=400)])[5]
    sup = f.support()
    assert len(sup) <= 2 * 400
    assert all(abs(coef) <= 1.0 + 1e-12 for _, coef, _ in sup)
    assert abs(sum(coef for _, coef, _ in sup)) < 1e-6
    ids = np.array([p for p, _, _ in sup])
    coefs = np.array([c for _, c, _ in sup])
    zs = np.array([z for _, _, z in sup])
    d = ((pts[:, None, :] - zs[None, :, :]) ** 2).sum(-1)
    pred = np.exp(-1.0 * d) @ coefs + f.intercept > 0
    assert ((pred == (y > 0)).mean()) > 0.95
    assert set(ids.tolist()) <= set(range(n))


def test_fits_of_rows_in_several_partitions(spark):
    rows = [(7, 1.0, [2.0, 0.0, 1.0]), (7, 1.0, [0.0, 1.0, 1.0]), (7, -1.0, [-1.0, 0.0, 1.0]), (7, -1.0, [0.0, -2.0, 1.0])]
    df = spark.createDataFrame(rows, "config_id bigint, y double, x array<double>").repartition(3)
    f = fit_many(spark, df, [SubgradientSettings(7, lr=0.1, reg=0.1, max_iter=3)])[7]
    assert f.costs == pytest.approx([1.0, 0.592426407, 0.289155757], abs=1e-9)
    assert f.weights == pytest.approx([0.66448, 0.66448, 0.0], abs=1e-12)
    two = spark.createDataFrame([(1, 10, -1.0, [-1.0]), (1, 11, 1.0, [1.0])],
                                "config_id bigint, point_id bigint, y double, z array<double>")
    d = fit_dual_many(spark, two, [DualSettings(1, gamma=0.1, c=1.0, max_iter=50)])[1]
    assert d.alpha == {10: 1.0, 11: 1.0}
