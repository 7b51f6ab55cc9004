"""Jobs that merge reviewed label fixes into the points."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.operators.current import current_points
from hingeline.operators.fixes import apply_fixes, fix_conflicts, winning_fixes
from hingeline.session import fresh_dir, list_dir
from hingeline.sources.tables import Tables

CORRECTED_COLUMNS = ("point_id", "dataset_id", "features", "label", "fix_id", "fixed_by")


def corrected_points(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return apply_fixes(current_points(t.points), t.label_fixes)


def upsert_corrected(spark: SparkSession, corrected: DataFrame, table_dir: str) -> DataFrame:
    """Upsert corrected points into a table keyed by ``point_id``.

    The new version is the existing table with every updated key replaced
    (an anti join on ``point_id`` plus the new rows), written to a fresh
    version folder ``v=NNNNNN``; the highest version is the live table.  Applying the same
    fixes twice produces an identical table.
    """
    versions = sorted(d for d in list_dir(spark, table_dir) if d.startswith("v="))
    new_rows = corrected.select(*CORRECTED_COLUMNS)
    if versions:
        old = spark.read.parquet(os.path.join(table_dir, versions[-1]))
        merged = old.join(new_rows.select("point_id"), "point_id", "left_anti").unionByName(new_rows)
        nxt = int(versions[-1][2:]) + 1
    else:
        merged, nxt = new_rows, 0
    path = os.path.join(table_dir, f"v={nxt:06d}")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def apply_label_fixes(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Current points with their winning reviewed fix merged in, upserted by ``point_id`` into the table at ``table_dir``."""
    return upsert_corrected(spark, corrected_points(spark, root), table_dir or fresh_dir(spark, "apply_label_fixes"))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Features of current points paired with a non-null label from their winning fix."""
    t = Tables(spark, root)
    cur = current_points(t.points).select("point_id", "features")
    win = winning_fixes(t.label_fixes).where(F.col("label").isNotNull()).select("point_id", "label")
    return cur.join(win, "point_id")


def label_fix_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Points whose latest fixes disagree, for reviewers to settle."""
    return fix_conflicts(Tables(spark, root).label_fixes)
