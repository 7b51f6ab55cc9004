"""Snapshots of the change history of points, taken in steps, after stops and with repeated deliveries."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from hingeline.operators.validate import valid_points
from hingeline.plans import history, scoring
from hingeline.plans.points import read_current
from hingeline.sources.tables import POINTS_SCHEMA, Tables, stream_source
from hingeline.streaming import jobs

from helpers import spark_rows

UTC = dt.timezone.utc


def test_folding_in_steps_gives_the_same_snapshot_and_current_points(spark, small_root):
    t, d = Tables(spark, small_root), tempfile.mkdtemp(prefix="run-")
    twice = t.points.unionByName(t.points)
    for month in (2, 3):
        history.fold_points(spark, twice, os.path.join(d, "snapshots"), dt.datetime(2026, month, 1, tzinfo=UTC))
    in_steps, _ = spark_rows(history.compact_point_changes(spark, small_root, table_dir=d))
    at_once, _ = spark_rows(history.compact_point_changes(spark, small_root))
    assert in_steps == at_once and at_once
    got, cols = spark_rows(read_current(spark, os.path.join(d, "points", "table=current")))
    assert got == spark_rows(valid_points(t.points, t.datasets).select(*cols))[0]


def test_a_stopped_snapshot_is_not_read_and_is_written_anew(spark, small_root):
    t, d = Tables(spark, small_root), tempfile.mkdtemp(prefix="run-")
    first, second = (dt.datetime(2026, m, 1, tzinfo=UTC) for m in (2, 3))
    history.fold_points(spark, t.points, d, first)
    # What a stopped write leaves behind: some rows and no success mark.
    stopped = history._snapshot_path(d, history._micros(second))
    t.points.limit(5).withColumn("ambiguous", F.lit(False)).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    got, cols = spark_rows(valid_points(history.snapshot_and_later(spark, t.points, d), t.datasets))
    assert got == spark_rows(valid_points(t.points, t.datasets).select(*cols))[0]
    again, _ = spark_rows(history.fold_points(spark, t.points, d, second))
    assert again == spark_rows(history.fold_points(spark, t.points, tempfile.mkdtemp(prefix="run-"), second))[0]


def test_ties_are_told_by_nulls_inside_arrays_and_stay_until_a_later_copy(spark):
    day = lambda n: dt.datetime(2026, 1, n, tzinfo=UTC)
    row = lambda key, features, when, label=1: (key, 1, features, label, None, day(1), day(when), "f")
    rows = [
        row(1, [1.0, None], 2), row(1, [None, 1.0], 2),
        row(2, [0.0, float("nan")], 2), row(2, [-0.0, float("nan")], 2),
        row(3, None, 2, 1), row(3, None, 2, None),
        row(4, [1.0], 2), row(4, [2.0], 2), row(4, [3.0], 5),
    ]
    points, d = spark.createDataFrame(rows, POINTS_SCHEMA), tempfile.mkdtemp(prefix="run-")
    found = {r.point_id: r for r in history.fold_points(spark, points, d, day(3)).collect()}
    assert {k for k, r in found.items() if r.ambiguous} == {1, 3, 4}
    assert found[4].features is None and found[4].dataset_id is None and found[4].loaded_at is not None
    later = {r.point_id: r for r in history.fold_points(spark, points, d, day(6)).collect()}
    assert {k for k, r in later.items() if r.ambiguous} == {1, 3} and later[4].features == [3.0]


def test_compacted_stream_log_reads_the_same_and_scans_no_folded_batch(spark, small_root):
    t, d = Tables(spark, small_root), tempfile.mkdtemp(prefix="run-")
    landing, out = os.path.join(d, "landing"), os.path.join(d, "out")
    for month in (2, 4, 12):
        before = F.month("loaded_at") < month
        t.points.where(before if month == 2 else before & (F.month("loaded_at") >= {4: 2, 12: 4}[month])).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_point_ingest(spark, stream_source(spark, landing, "points"), t.datasets, out)
        if month == 4:
            jobs.compact_point_log(spark, out)
            read = jobs.current_valid_points(spark, out).inputFiles()
            assert read and all("_snapshots" in f for f in read)
    before, cols = spark_rows(jobs.current_valid_points(spark, out))
    jobs.compact_point_log(spark, out)
    assert spark_rows(jobs.current_valid_points(spark, out))[0] == before
    assert before == spark_rows(valid_points(t.points, t.datasets).select(*cols))[0]


def test_subgradient_equals_a_sum_over_all_violators(spark, small_root):
    rows = scoring._linear_training(spark, small_root).collect()
    want, size = {}, {}
    for r in rows:
        size[r.model_id] = size.get(r.model_id, 0) + 1
        total = want.setdefault(r.model_id, [0.0] * len(r.w))
        if r.y * sum(a * b for a, b in zip(r.x, r.w)) < 1:
            for i, v in enumerate(r.x):
                total[i] += r.y * v
    about = {r.model_id: r for r in rows}
    found = scoring.hinge_subgradient(spark, small_root).collect()
    assert {r.model_id for r in found} >= set(want)
    for r in found:
        if r.model_id in want:
            m, n = about[r.model_id], size[r.model_id]
            g = n * m.reg * m.w[r.pos] - want[r.model_id][r.pos]
            assert abs(r.g - (g / n if m.gradient == "mean" else g)) < 1e-7 * max(1.0, abs(g))
