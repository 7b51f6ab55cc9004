"""Change-log tables written by micro-batches and read as keyed tables.

``compact`` folds the batches written so far into a snapshot below the table's
``_snapshots`` folder.  Readers take the newest complete snapshot and the batches
after it, so what they scan doesn't grow with the table's history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.session import list_dir, path_exists


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's changes to ``batch=<id>`` (overwrite makes replays idempotent)."""
    df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        os.path.join(table_dir, f"batch={batch_id:09d}"))


def _snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    """The last batches of the complete snapshots, in rising order; one whose write was stopped has no success mark."""
    folder = os.path.join(table_dir, "_snapshots")
    found = [d for d in list_dir(spark, folder) if d.startswith("until=")]
    return sorted(int(d[6:]) for d in found if path_exists(spark, os.path.join(folder, d, "_SUCCESS")))


def read_log(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest complete snapshot and all changes after it."""
    done = _snapshots(spark, table_dir)[-1:]
    batches = sorted(d for d in list_dir(spark, table_dir) if d.startswith("batch="))
    paths = [os.path.join(table_dir, "_snapshots", f"until={b:09d}") for b in done]
    paths += [os.path.join(table_dir, d) for d in batches if not done or int(d[6:]) > done[0]]
    schema += ", _batch bigint"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def compact(spark: SparkSession, table_dir: str, schema: str, key: str) -> int | None:
    """Fold all complete batches into a snapshot with the newest change per key; returns the last batch folded.

    Batches stay as they are, and a snapshot counts only once it is complete.  So
    a stop at any moment loses nothing, and the next call writes it anew.
    """
    batches = [int(d[6:]) for d in list_dir(spark, table_dir)
               if d.startswith("batch=") and path_exists(spark, os.path.join(table_dir, d, "_SUCCESS"))]
    last = max(batches, default=None)
    if last is not None and last not in _snapshots(spark, table_dir):
        log = read_log(spark, table_dir, schema).where(F.col("_batch") <= last)
        newest = latest(log.withColumn("_at", F.col("_batch")), key).withColumnRenamed("_at", "_batch")
        newest.select(*log.columns).write.mode("overwrite").parquet(os.path.join(table_dir, "_snapshots", f"until={last:09d}"))
    return last


def latest(log: DataFrame, key: str) -> DataFrame:
    """The newest change per key (highest batch id), a keyed table view of the log."""
    cols = [c for c in log.columns if c not in (key, "_batch")]
    agg = log.groupBy(key).agg(F.max(F.struct("_batch", *cols)).alias("_l"))
    return agg.select(key, *[F.col(f"_l.{c}").alias(c) for c in cols])
