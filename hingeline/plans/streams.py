"""Streaming versions of ingest, label-fix winners and request scoring over a folder of tables.

Each job streams one table (its landing files) through a checkpointed query
and returns the resulting keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hingeline.session import fresh_dir
from hingeline.sources.tables import Tables, stream_source, table_glob
from hingeline.streaming import jobs


def stream_ingest_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current valid points upserted from a stream of point loads."""
    out_dir = out_dir or fresh_dir(spark, "stream_ingest_points")
    t = Tables(spark, root)
    jobs.start_point_ingest(spark, stream_source(spark, table_glob(root, "points"), "points"), t.datasets, out_dir)
    return jobs.current_valid_points(spark, out_dir)


def stream_apply_label_fixes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Winning label fix per point, kept while fixes stream in."""
    out_dir = out_dir or fresh_dir(spark, "stream_apply_label_fixes")
    jobs.start_fix_winners(spark, stream_source(spark, table_glob(root, "label_fixes"), "label_fixes"), out_dir)
    return jobs.fix_winners_table(spark, out_dir)


def stream_score_pending(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scores of streamed pending requests under every stored model of their dataset."""
    out_dir = out_dir or fresh_dir(spark, "stream_score_pending")
    t = Tables(spark, root)
    src = stream_source(spark, table_glob(root, "pending_points"), "pending_points")
    jobs.start_request_scoring(spark, src, t.datasets, t.models, t.run_configs, out_dir)
    return jobs.streamed_predictions(spark, out_dir)
