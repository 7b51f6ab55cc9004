"""Fold the change history of points into snapshots, so that later reads need only a snapshot and the changes since.

Snapshots lie in one folder, each named by the last load time that it covers.
One counts only once its write is complete.  So a stop at any moment leaves the
one before it to read, and the next run writes the stopped one anew.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.operators.current import POINT_COLUMNS, current_copies
from hingeline.plans.points import write_classified
from hingeline.session import fresh_dir, list_dir, path_exists
from hingeline.sources.tables import POINTS_SCHEMA, Tables

FOLD_UNTIL = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _micros(time: dt.datetime) -> int:
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _up_to(micros: int) -> Column:
    return F.col("loaded_at") <= F.timestamp_micros(F.lit(micros))


def _snapshot_path(table_dir: str, micros: int) -> str:
    return os.path.join(table_dir, f"until={micros:020d}")


def snapshot_and_later(spark: SparkSession, points: DataFrame, table_dir: str, micros: int | None = None) -> DataFrame:
    """The newest complete snapshot (of those up to ``micros``) and the copies of points loaded after it, with ``ambiguous``."""
    done = [int(d[6:]) for d in list_dir(spark, table_dir)
            if d.startswith("until=") and path_exists(spark, os.path.join(table_dir, d, "_SUCCESS"))]
    last = max((d for d in done if micros is None or d <= micros), default=None)
    rows = points.select(*POINT_COLUMNS, F.lit(False).alias("ambiguous"))
    if last is None:
        return rows
    return read_snapshot(spark, table_dir, last).unionByName(rows.where(~_up_to(last)))


def read_snapshot(spark: SparkSession, table_dir: str, micros: int) -> DataFrame:
    schema = type(POINTS_SCHEMA)(list(POINTS_SCHEMA.fields)).add("ambiguous", "boolean")
    return spark.read.schema(schema).parquet(_snapshot_path(table_dir, micros))


def fold_points(spark: SparkSession, points: DataFrame, table_dir: str, as_of: dt.datetime) -> DataFrame:
    """One row per point: its latest copy among those loaded up to ``as_of``, valid or not.

    Exact repeats count once.  Where distinct copies tie, ``ambiguous`` is true
    and only the key and the load time are kept.  Starts from the newest earlier
    snapshot, and does nothing if this one is complete.  ``loaded_at`` is the time
    of landing: copies that land later carry a later one, or are repeats.
    """
    micros = _micros(as_of)
    path = _snapshot_path(table_dir, micros)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        copies = current_copies(snapshot_and_later(spark, points, table_dir, micros).where(_up_to(micros)))
        kept = [F.col(c) if c in ("point_id", "loaded_at") else F.when(~F.col("ambiguous"), F.col(c)).alias(c) for c in POINT_COLUMNS]
        copies.select(*kept, "ambiguous").write.mode("overwrite").parquet(path)
    return read_snapshot(spark, table_dir, micros)


def compact_point_changes(spark: SparkSession, root: str, as_of: dt.datetime = FOLD_UNTIL, table_dir: str | None = None) -> DataFrame:
    """The snapshot of all points as of ``as_of``; also brings the current points table up to date from it.

    Below ``table_dir``, ``snapshots`` holds the snapshots, and ``points`` the
    current and quarantined points, made from the newest snapshot and the copies
    loaded since.
    """
    t = Tables(spark, root)
    table_dir = table_dir or fresh_dir(spark, "compact_point_changes")
    folder = os.path.join(table_dir, "snapshots")
    snapshot = fold_points(spark, t.points, folder, as_of)
    write_classified(snapshot_and_later(spark, t.points, folder), t.datasets, os.path.join(table_dir, "points"))
    return snapshot
