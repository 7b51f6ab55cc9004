"""The three streaming jobs and their keyed output tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.operators.current import POINT_COLUMNS, POINT_VALUE_COLUMNS
from hingeline.operators.models import assemble_models, score_rows_fast
from hingeline.operators.validate import catalogue, reason_expr
from hingeline.streaming.changelog import compact, latest, read_log, write_batch

POINT_LOG_SCHEMA = ("point_id bigint, dataset_id bigint, features array<double>, label int, t double, "
                    "created_at timestamp, loaded_at timestamp, source_file string, reason string")
FIX_LOG_SCHEMA = ("point_id bigint, fix_id bigint, label int, fixed_at timestamp, fixed_by string, "
                  "n_fixes bigint")
PRED_SCHEMA = "request_id bigint, model_id bigint, kind string, score double, prediction int"


def _run(query, trigger_once: bool):
    q = query.trigger(availableNow=True).start() if trigger_once else query.start()
    if trigger_once:
        q.awaitTermination()
    return q


def start_point_ingest(spark: SparkSession, points_stream: DataFrame, datasets: DataFrame, out_dir: str,
                       available_now: bool = True):
    """Upsert the current copy of every point from a stream of landed points.

    State: per ``point_id`` the greatest and least row at the latest
    ``loaded_at`` (the same aggregation as batch ingest), kept without a
    watermark because late copies must never be dropped.  Every batch writes
    the changed points with their validation reason to ``out_dir/changes``;
    the current valid table is :func:`current_valid_points`.
    """
    vals = [F.col(c) for c in POINT_VALUE_COLUMNS]
    agg = points_stream.groupBy("point_id").agg(
        F.max(F.struct(F.col("loaded_at").alias("_t"), *vals)).alias("_hi"),
        F.min(F.struct((-F.unix_micros("loaded_at")).alias("_t"), *vals)).alias("_lo"))
    cat = catalogue(datasets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        same = F.struct(*[F.col(f"_hi.{c}") for c in POINT_VALUE_COLUMNS]).eqNullSafe(
            F.struct(*[F.col(f"_lo.{c}") for c in POINT_VALUE_COLUMNS]))
        cur = batch.select("point_id", *[F.col(f"_hi.{c}").alias(c) for c in POINT_VALUE_COLUMNS],
                           F.col("_hi._t").alias("loaded_at"), (~same).alias("ambiguous"))
        j = cur.join(cat, cur.dataset_id == F.col("_ds_id"), "left")
        out = j.select(*POINT_COLUMNS, reason_expr(F.col("features"), F.col("label"), F.col("t"),
                                                   F.col("ambiguous")).alias("reason"))
        write_batch(out, os.path.join(out_dir, "changes"), batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    return _run(q, available_now)


def current_valid_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid current points of a point-ingest stream (newest change per point, reason null)."""
    log = read_log(spark, os.path.join(out_dir, "changes"), POINT_LOG_SCHEMA)
    cur = latest(log, "point_id")
    return cur.where(F.col("reason").isNull()).select(*POINT_COLUMNS)


def compact_point_log(spark: SparkSession, out_dir: str) -> None:
    """Fold the changes that a point-ingest stream has written into a snapshot; the stream may go on meanwhile."""
    compact(spark, os.path.join(out_dir, "changes"), POINT_LOG_SCHEMA, "point_id")


def quarantined_stream_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """Points whose current streamed copy is rejected, with the reason."""
    cur = latest(read_log(spark, os.path.join(out_dir, "changes"), POINT_LOG_SCHEMA), "point_id")
    return cur.where(F.col("reason").isNotNull())


def start_fix_winners(spark: SparkSession, fixes_stream: DataFrame, out_dir: str, available_now: bool = True):
    """Keep the winning label fix per point while fixes arrive in any order.

    The state is a running ``max(fixed_at, fix_id, ...)`` and a count per
    point, so a late fix with an older ``fixed_at`` can never replace a newer
    winner, and the result does not depend on arrival order.
    """
    agg = fixes_stream.groupBy("point_id").agg(
        F.max(F.struct("fixed_at", "fix_id", "label", "fixed_by")).alias("_w"),
        F.count(F.lit(1)).alias("n_fixes"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("point_id", F.col("_w.fix_id").alias("fix_id"), F.col("_w.label").alias("label"),
                           F.col("_w.fixed_at").alias("fixed_at"), F.col("_w.fixed_by").alias("fixed_by"),
                           "n_fixes")
        write_batch(out, os.path.join(out_dir, "changes"), batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    return _run(q, available_now)


def compact_fix_log(spark: SparkSession, out_dir: str) -> None:
    """Fold the changes that a label-fix stream has written into a snapshot; the stream may go on meanwhile."""
    compact(spark, os.path.join(out_dir, "changes"), FIX_LOG_SCHEMA, "point_id")


def fix_winners_table(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_log(spark, os.path.join(out_dir, "changes"), FIX_LOG_SCHEMA)
    return latest(log, "point_id").select("point_id", "fix_id", "label", "fixed_at", "fixed_by", "n_fixes")


def start_request_scoring(spark: SparkSession, requests_stream: DataFrame, datasets: DataFrame, models: DataFrame,
                          run_configs: DataFrame, out_dir: str, available_now: bool = True):
    """Score each request once per model of its dataset, however far apart its retries arrive.

    Retries are removed with a keyed ``dropDuplicates(request_id)`` whose
    state keeps every seen key (no watermark: a retry may come arbitrarily
    late).  Each batch validates its new requests against the catalogue,
    writes the unscorable ones to ``quarantine`` and the scores of the others,
    against the broadcast assembled models, to ``predictions``.
    """
    first = requests_stream.dropDuplicates(["request_id"])
    cat = catalogue(datasets)
    assembled = assemble_models(models, run_configs)

    def score(batch: DataFrame, batch_id: int) -> None:
        j = batch.join(cat, batch.dataset_id == F.col("_ds_id"), "left").withColumn(
            "reason", reason_expr(F.col("features"), None, None))
        j = j.select("request_id", "dataset_id", "features", "received_at", "reason").cache()
        write_batch(j.where(F.col("reason").isNotNull()).drop("features"),
                    os.path.join(out_dir, "quarantine"), batch_id)
        ok = j.where(F.col("reason").isNull())
        pred = score_rows_fast(ok, assembled).select("request_id", "model_id", "kind", "score", "prediction")
        write_batch(pred, os.path.join(out_dir, "predictions"), batch_id)
        j.unpersist()

    q = (first.writeStream.outputMode("append").foreachBatch(score)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    return _run(q, available_now)


def streamed_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_log(spark, os.path.join(out_dir, "predictions"), PRED_SCHEMA).drop("_batch")
