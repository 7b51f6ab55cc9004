"""Packed training rows: whole, close together, and with the sums of plain NumPy."""

import numpy as np
from pyspark.sql import functions as F

from hingeline.operators.blocks import BLOCK_ROWS, LONG_BLOCK_ROWS, block_sums, close_together, near_rows, packed, row_work, task_count
from hingeline.operators.mapping import SuppliedKernel, explicit_rows, kernel_parts, slow_kernel


def test_rows_are_halved_into_blocks_that_lie_close_together():
    x = np.random.default_rng(1).uniform(0, 8, (4 * BLOCK_ROWS, 2))
    cells = close_together(x, np.arange(len(x)))
    assert sorted(np.concatenate(cells)) == list(range(len(x)))
    assert len(cells) == 4 and all(np.ptp(x[k], axis=0).max() < 4.5 for k in cells)


def test_kernel_values_are_computed_only_near_the_rows():
    rng = np.random.default_rng(2)
    x, centers = rng.uniform(0, 1, (3000, 2)), rng.uniform(0, 100, (300, 2))
    exact = np.exp(-((x[:, None] - centers) ** 2).sum(-1) / 2)
    found, computed = np.zeros_like(exact), 0
    for rows, near, values in kernel_parts(("gaussian", centers, 1.0, None), x):
        found[rows, near] = values
        computed += values.size
    np.testing.assert_allclose(found, exact, atol=1e-13)
    assert 0 < computed < exact.size / 10


def test_other_kernels_are_computed_everywhere():
    rng = np.random.default_rng(3)
    x, centers = rng.normal(size=(700, 3)), rng.normal(size=(200, 3))
    city = SuppliedKernel(lambda p, l, s: np.exp(-np.abs(p - l).sum(axis=-1) / s["sigma"]), {"sigma": 2.0})
    for mapper, exact in ((("polynomial", centers, None, 3), (1 + x @ centers.T) ** 3),
                          ((city, centers, None, None), np.exp(-np.abs(x[:, None] - centers).sum(-1) / 2))):
        found = np.concatenate([values.copy() for _, _, values in kernel_parts(mapper, x)])
        np.testing.assert_allclose(found, exact, rtol=1e-12, atol=1e-12)


def test_sums_over_blocks_cover_every_row_once(spark):
    rows = spark.range(50_000).select(
        (F.col("id") % 3).alias("config_id"), F.col("id").alias("point_id"), (F.col("id") % 2).cast("int").alias("fold"), (F.col("id") % 5).cast("int").alias("class"),
        F.when(F.col("id") % 3 == 1, F.array(F.col("id") * 1.0)).otherwise(F.array(F.col("id") * 1.0, F.lit(1.0))).alias("x"))
    blocks = packed(rows, [0, 1], 33_334)
    sums = block_sums(blocks, {0: np.ones((2, 1)), 1: np.ones((1, 1))}, {}, lambda c, scores, fold, cls: ((cls == 4)[:, None] * 1.0, [scores.sum(), fold.sum(), len(cls)]))
    blocks.unpersist()
    for c in (0, 1):
        ids = np.arange(c, 50_000, 3)
        some = ids[ids % 5 == 4]
        extra = [len(some)] if c == 0 else []
        assert sums[c].tolist() == [some.sum(), *extra, ids.sum() + (len(ids) if c == 0 else 0), (ids % 2).sum(), len(ids)]
    assert set(sums) == {0, 1}


def test_tasks_get_equal_work_even_if_one_configuration_has_the_costly_rows(spark):
    city = SuppliedKernel(lambda p, l, s: np.exp(-np.abs(p - l).sum(axis=-1)), {})
    rows = spark.range(200_000).select(
        F.when(F.col("id") < 180_000, 0).otherwise(1).cast("long").alias("config_id"), F.col("id").alias("point_id"), F.lit(0).alias("fold"),
        F.lit(1).alias("class"), F.array((F.col("id") % 1000) / 1000.0, F.lit(0.5)).alias("x"))
    each = {0: row_work(2), 1: row_work(2, (city, np.zeros((500, 2)), None, None))}
    blocks = packed(rows, [0, 1], 200_000, {0: 180_000 * each[0], 1: 20_000 * each[1]})
    tasks = {}
    for task, c, n in blocks.select(F.spark_partition_id(), "config_id", "n").collect():
        tasks[task] = tasks.get(task, 0.0) + n * each[c]
    blocks.unpersist()
    assert len(tasks) > 2 and max(tasks.values()) < 1.2 * sum(tasks.values()) / len(tasks)


def test_many_quick_rows_share_a_task_and_costly_ones_do_not():
    assert task_count(8_000_000, 8_000_000 * row_work(3), 8) == 8
    assert task_count(8_000_000, 8_000_000 * row_work(65), 8) >= 50
    assert task_count(80_000_000, 80_000_000 * row_work(3), 8) == 80
    assert task_count(30_000, 30_000 * row_work(3), 8) == 1 and task_count(0, 0.0, 8) == 1


def test_rows_are_kept_close_together_only_for_gaussian_kernels(spark):
    centers = np.zeros((2, 2))
    assert near_rows({1: ("gaussian", centers, 1.0, None), 2: ("polynomial", centers, None, 2), 3: (SuppliedKernel(len, {}), centers, None, None)}) == {1}
    rows = spark.range(80_000).select((F.col("id") % 2).alias("config_id"), F.col("id").alias("point_id"), F.lit(0).alias("fold"), F.lit(1).alias("class"), F.array(F.col("id") * 1.0).alias("x"))
    blocks = packed(rows, [0, 1], 80_000, near={1})
    sizes = {c: [r.n for r in blocks.where(F.col("config_id") == c).collect()] for c in (0, 1)}
    sums = block_sums(blocks, {c: np.ones((1, 1)) for c in (0, 1)}, {}, lambda c, scores, fold, cls: (np.ones(scores.shape), [len(cls)]))
    blocks.unpersist()
    assert BLOCK_ROWS < max(sizes[0]) <= LONG_BLOCK_ROWS and max(sizes[1]) <= BLOCK_ROWS
    assert [sums[c].tolist() for c in (0, 1)] == [[sum(range(c, 80_000, 2)), 40_000] for c in (0, 1)]


def test_slow_kernels_are_computed_once_and_stored(spark):
    rng = np.random.default_rng(4)
    x, centers, weights = rng.normal(size=(3000, 9)), rng.normal(size=(20, 9)), rng.normal(size=(20, 1))
    city = (SuppliedKernel(lambda p, l, s: np.exp(-np.abs(p - l).sum(axis=-1)), {}), centers, None, None)
    assert slow_kernel(city) and not slow_kernel(("gaussian", centers, 1.0, None))
    rows = spark.createDataFrame([(7, k, 0, 1, v.tolist()) for k, v in enumerate(x)], "config_id long, point_id long, fold int, class int, x array<double>")
    blocks = packed(rows, [7], len(x), stored={7: city})
    sums = block_sums(blocks, {7: weights}, {}, lambda c, scores, fold, cls: (scores, [len(scores)]))
    blocks.unpersist()
    exact = np.exp(-np.abs(x[:, None] - centers).sum(-1))
    np.testing.assert_allclose(sums[7], [*(exact.T @ (exact @ weights)).ravel(), len(x)], rtol=1e-9)


def test_explicit_maps_are_evaluated_once_a_row_with_or_without_bias(spark):
    rows = spark.createDataFrame(
        [(k, 1, "train", 1, m, b, [2.0, 3.0]) for k, (m, b) in enumerate([("raw", True), ("raw", False), ("quadratic", True), ("radial", None)])] + [(4, 1, "train", 1, "raw", True, None)],
        "config_id long, point_id long, part string, class int, feature_map string, fit_bias boolean, features array<double>")
    mapped = explicit_rows(rows)
    assert [r.x for r in mapped.orderBy("config_id").collect()] == [[2, 3, 1], [2, 3], [2, 3, 6, 4, 9, 1], [2, 3, 13], None]
    assert mapped._jdf.queryExecution().optimizedPlan().toString().count("= quadratic") == 1
