"""Resolve the current copy of each point among repeated deliveries.

A point may land several times: exact re-deliveries, and corrections that
carry the same key with a later ``loaded_at``.  The current copy is the row
with the latest ``loaded_at``; identical rows count once; when distinct rows
tie at that time the point is *ambiguous*.

One aggregation keyed by ``point_id`` keeps, among the rows at the latest time,
the full row with the greatest digest and the least digest alone.  The point is
ambiguous exactly when the two digests differ, so one full row per point is
shuffled.  ``point_id`` is close to unique, so this shuffle carries no hot key,
and the partial aggregation already collapses re-deliveries inside each input
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

POINT_VALUE_COLUMNS = ("dataset_id", "features", "label", "t", "created_at", "source_file")


def row_digest(df: DataFrame, cols: tuple[str, ...]) -> Column:
    """A 64-bit code of the values in ``cols``; which values and array entries are null counts too."""
    missing = [F.col(c).isNull() for c in cols]
    inside = [F.transform(c, lambda v: v.isNull()) for c in cols if isinstance(df.schema[c].dataType, ArrayType)]
    return F.xxhash64(*cols, *missing, *inside)


def current_copies(points: DataFrame, key: str = "point_id", time_col: str = "loaded_at",
                   value_cols: tuple[str, ...] = POINT_VALUE_COLUMNS) -> DataFrame:
    """One row per key: the current copy's columns plus ``ambiguous BOOLEAN``.

    For an ambiguous key the returned values are those of one of the tied
    rows; callers decide whether to drop or quarantine it.  Input rows may
    carry ``ambiguous`` themselves, as those of a snapshot do: such a row stands
    for several that tied, and stays ambiguous until a later one arrives.
    """
    known = F.col("ambiguous") if "ambiguous" in points.columns else F.lit(False)
    rows = points.select(key, time_col, *value_cols, known.alias("_tied"), row_digest(points, value_cols).alias("_digest"))
    latest = F.max(F.struct(F.col(time_col).alias("_t"), "_tied", "_digest", *value_cols)).alias("_hi")
    least = F.min(F.struct((-F.unix_micros(F.col(time_col))).alias("_t"), "_digest")).alias("_lo")
    return rows.groupBy(key).agg(latest, least).select(
        key,
        *[F.col(f"_hi.{c}").alias(c) for c in value_cols],
        F.col("_hi._t").alias(time_col),
        (F.col("_hi._tied") | (F.col("_hi._digest") != F.col("_lo._digest"))).alias("ambiguous"),
    )


def current_points(points: DataFrame) -> DataFrame:
    """Current copies of points in the points column order, ambiguous keys dropped."""
    cur = current_copies(points)
    return cur.where(~F.col("ambiguous")).select(*POINT_COLUMNS)


POINT_COLUMNS = ("point_id", "dataset_id", "features", "label", "t", "created_at", "loaded_at", "source_file")
