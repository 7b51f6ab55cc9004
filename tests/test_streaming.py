"""Streaming jobs survive stops and restarts and end equal to their batch counterparts."""

import os
import tempfile

import pytest

from hingeline.plans.fixes import corrected_points
from hingeline.operators.fixes import winning_fixes
from hingeline.operators.validate import valid_points
from hingeline.plans.scoring import score_requests
from hingeline.sources.tables import Tables, stream_source
from hingeline.streaming import jobs

from helpers import spark_rows


def _land(spark, df, folder, parts, seed):
    """Write ``df`` in shuffled order as ``parts`` landing files, one folder per arrival wave."""
    shuffled = df.orderBy(__import__("pyspark.sql.functions", fromlist=["rand"]).rand(seed))
    waves = shuffled.randomSplit([1.0] * parts, seed)
    paths = []
    for i, w in enumerate(waves):
        p = os.path.join(folder, f"wave-{i}")
        w.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stream_in_waves(spark, name, waves, landing, start):
    """Make waves visible one at a time, restarting the query after each (a stop between waves)."""
    os.makedirs(landing)
    for i, w in enumerate(waves):
        for f in os.listdir(w):
            if f.endswith(".parquet"):
                os.link(os.path.join(w, f), os.path.join(landing, f"{i:03d}-{f}"))
        start(stream_source(spark, landing, name, max_files_per_trigger=1))


def test_stream_ingest_restarts_equal_batch(spark, small_root):
    t = Tables(spark, small_root)
    d = tempfile.mkdtemp(prefix="run-")
    waves = _land(spark, t.points, os.path.join(d, "waves"), 4, 7)
    out = os.path.join(d, "out")
    _stream_in_waves(spark, "points", waves, os.path.join(d, "landing"),
                     lambda s: jobs.start_point_ingest(spark, s, t.datasets, out))
    got, cols = spark_rows(jobs.current_valid_points(spark, out))
    want, _ = spark_rows(valid_points(t.points, t.datasets).select(*cols))
    assert got == want


def test_stream_fix_winners_restarts_equal_batch(spark, small_root):
    t = Tables(spark, small_root)
    d = tempfile.mkdtemp(prefix="run-")
    waves = _land(spark, t.label_fixes, os.path.join(d, "waves"), 3, 11)
    out = os.path.join(d, "out")
    _stream_in_waves(spark, "label_fixes", waves, os.path.join(d, "landing"),
                     lambda s: jobs.start_fix_winners(spark, s, out))
    got, cols = spark_rows(jobs.fix_winners_table(spark, out))
    want, _ = spark_rows(winning_fixes(t.label_fixes).select(*cols))
    assert got == want


def test_stream_scoring_exactly_once(spark, small_root):
    t = Tables(spark, small_root)
    d = tempfile.mkdtemp(prefix="run-")
    # Every request lands twice, in different waves, as a retry would.
    doubled = t.pending_points.unionByName(t.pending_points)
    waves = _land(spark, doubled, os.path.join(d, "waves"), 3, 5)
    out = os.path.join(d, "out")
    _stream_in_waves(spark, "pending_points", waves, os.path.join(d, "landing"),
                     lambda s: jobs.start_request_scoring(spark, s, t.datasets, t.models, t.run_configs, out))
    got, cols = spark_rows(jobs.streamed_predictions(spark, out))
    want, _ = spark_rows(score_requests(spark, small_root, ("linear", "kernel", "dual")).select(*cols))
    assert got == want
