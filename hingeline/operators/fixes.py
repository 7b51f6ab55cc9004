"""Reviewed label fixes: winners, merges and conflicts.

The winning fix of a point is the one with the latest ``fixed_at``; ties go to
the larger ``fix_id`` (the later decision).  A single ``max`` over the struct
``(fixed_at, fix_id, ...)`` keyed by ``point_id`` picks it, with partial
aggregation before the shuffle, so a reviewer or point with many fixes never
funnels rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def winning_fixes(fixes: DataFrame) -> DataFrame:
    """One row per point with at least one fix: the winner and the fix count."""
    agg = fixes.groupBy("point_id").agg(
        F.max(F.struct("fixed_at", "fix_id", "label", "fixed_by")).alias("_w"),
        F.count(F.lit(1)).alias("n_fixes"),
    )
    return agg.select(
        "point_id",
        F.col("_w.fix_id").alias("fix_id"),
        F.col("_w.label").alias("label"),
        F.col("_w.fixed_at").alias("fixed_at"),
        F.col("_w.fixed_by").alias("fixed_by"),
        "n_fixes",
    )


def apply_fixes(current: DataFrame, fixes: DataFrame) -> DataFrame:
    """Current points with the winning fix merged in.

    ``label`` becomes the winner's label (a null fixed label clears it);
    points without a fix keep their own.  Adds ``fix_id``, ``fixed_by`` and
    ``label_changed``.  Fixes naming no current point change nothing (left join).
    """
    win = winning_fixes(fixes).select(
        "point_id", F.col("fix_id"), F.col("label").alias("_fix_label"), "fixed_by")
    j = current.join(win, "point_id", "left")
    has_fix = F.col("fix_id").isNotNull()
    new_label = F.when(has_fix, F.col("_fix_label")).otherwise(F.col("label"))
    return j.select(
        *[c for c in current.columns if c != "label"],
        new_label.alias("label"),
        (has_fix & ~F.col("label").eqNullSafe(F.col("_fix_label"))).alias("label_changed"),
        "fix_id", "fixed_by",
    ).select(*current.columns, "fix_id", "fixed_by", "label_changed")


def fix_conflicts(fixes: DataFrame) -> DataFrame:
    """Points whose fixes at their latest ``fixed_at`` carry two or more distinct labels.

    Two aggregations keyed by ``point_id`` on a shared partitioning: the
    latest time per point, then the fixes at that time.  Null counts as a
    label of its own.
    """
    latest = fixes.groupBy("point_id").agg(F.max("fixed_at").alias("_latest"))
    at = fixes.join(latest, "point_id").where(F.col("fixed_at") == F.col("_latest"))
    agg = at.groupBy("point_id").agg(
        F.max("fixed_at").alias("fixed_at"),
        F.count(F.lit(1)).alias("n_fixes"),
        (F.count_distinct("label") + F.max(F.col("label").isNull().cast("int"))).cast("bigint").alias("n_labels"),
        F.max_by("label", "fix_id").alias("winner_label"),
    )
    return agg.where(F.col("n_labels") >= 2)
