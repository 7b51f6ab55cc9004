"""Ingest, validation and per-point preparation jobs over the points table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.functions.sizing import broadcast_if_small
from hingeline.functions.maps import append_bias as append_bias_expr
from hingeline.functions.maps import cubic, drop_at, first_two, quadratic, radial_full
from hingeline.functions.vectors import all_finite, is_finite
from hingeline.operators.current import POINT_COLUMNS, current_copies, current_points
from hingeline.operators.validate import classify_points, valid_points, valid_points_with_shape
from hingeline.session import fresh_dir, path_exists
from hingeline.sources.tables import POINTS_SCHEMA, Tables


def write_ingest(spark: SparkSession, root: str, out_dir: str) -> tuple[str, str]:
    """Validate landed points and write ``current`` (valid) and ``quarantine`` tables.

    One pass classifies every current copy and writes both tables at once as
    the two partitions of ``out_dir/table=...``; the valid table drops the
    (null) reason column when read.  Both are rewritten whole from the same
    inputs, so a rerun over the same files produces the same tables.
    """
    t = Tables(spark, root)
    return write_classified(t.points, t.datasets, out_dir)


def write_classified(points: DataFrame, datasets: DataFrame, out_dir: str) -> tuple[str, str]:
    """The two tables of :func:`write_ingest` for any point copies; returns their folders."""
    classified = classify_points(points, datasets)
    table = F.when(F.col("reason").isNull(), F.lit("current")).otherwise(F.lit("quarantine"))
    classified.select(*POINT_COLUMNS, "reason", table.alias("table")).write.mode("overwrite").partitionBy(
        "table").parquet(out_dir)
    return os.path.join(out_dir, "table=current"), os.path.join(out_dir, "table=quarantine")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The valid current points written by :func:`write_ingest` (empty when none were valid)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], POINTS_SCHEMA)
    return spark.read.parquet(path).select(*POINT_COLUMNS)


def ingest_points(spark: SparkSession, root: str) -> DataFrame:
    """Current valid points, one row per point (written, then read back).

    Rejected current copies go to a quarantine table beside it with one reason
    each (ambiguous, unknown_dataset, null_features, bad_width, non_finite,
    bad_label).  Older copies of a point appear in neither.
    """
    cur, _ = write_ingest(spark, root, fresh_dir(spark, "ingest_points"))
    return read_current(spark, cur)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Points per dataset and validation outcome (``valid`` or the first failing reason)."""
    t = Tables(spark, root)
    c = classify_points(t.points, t.datasets)
    return c.groupBy("dataset_id", F.coalesce("reason", F.lit("valid")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n"))


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    """Raw load profile per dataset: rows, distinct points, null features and width range."""
    p = Tables(spark, root).points
    w = F.when(F.col("features").isNotNull(), F.size("features"))
    return p.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("point_id").alias("n_points"),
        F.count_if(F.col("features").isNull()).cast("bigint").alias("n_null"),
        F.min(w).cast("int").alias("min_width"),
        F.max(w).cast("int").alias("max_width"),
    )


def class_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labels (null included) among each dataset's current points, with counts."""
    cur = current_points(Tables(spark, root).points)
    return cur.groupBy("dataset_id", "label").agg(F.count(F.lit(1)).alias("n"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return valid_points(t.points, t.datasets)


def append_bias(spark: SparkSession, root: str) -> DataFrame:
    """Valid points with a constant 1.0 appended, so a linear model learns an intercept."""
    return _valid(spark, root).select("point_id", append_bias_expr("features").alias("x"))


def select_first_two(spark: SparkSession, root: str) -> DataFrame:
    """Valid points projected to their first two coordinates, label unchanged."""
    return _valid(spark, root).select("point_id", first_two("features").alias("features"), "label")


def drop_feature(spark: SparkSession, root: str, pos: int = 1) -> DataFrame:
    """Valid points without the coordinate at zero-based ``pos`` (default: a roll's middle one)."""
    return _valid(spark, root).select("point_id", drop_at("features", pos).alias("features"))


def threshold_label(spark: SparkSession, root: str, cut: float = 10.0) -> DataFrame:
    """Binary label from roll position ``t``: 1 at or above ``cut``, else 0 (NaN t gives no row)."""
    t = Tables(spark, root)
    v = valid_points_with_shape(t.points, t.datasets).where(
        (F.col("shape") == "roll") & F.col("t").isNotNull() & ~F.isnan("t"))
    return v.select("point_id", "t", F.when(F.col("t") >= cut, 1).otherwise(0).cast("int").alias("label"))


def roll_to_spiral(spark: SparkSession, root: str, cut: float = 10.0, out_dir: str | None = None) -> DataFrame:
    """Labelled two-coordinate spiral points from raw roll points.

    Uses each roll point's current copy with exactly three finite features and
    a finite ``t``; drops the middle coordinate and labels by ``t >= cut``.
    The table is written (below the checkpoint root unless ``out_dir`` is
    given) and read back.
    """
    t = Tables(spark, root)
    cur = current_points(t.points)
    rolls = broadcast_if_small(t.datasets.where(F.col("shape") == "roll").select(F.col("dataset_id").alias("_d")))
    r = cur.join(rolls, cur.dataset_id == F.col("_d")).where(
        F.col("features").isNotNull() & (F.size("features") == 3) & all_finite("features") & is_finite(F.col("t")))
    out = r.select("point_id", "dataset_id", drop_at("features", 1).alias("features"),
                   F.when(F.col("t") >= cut, 1).otherwise(0).cast("int").alias("label"))
    path = out_dir or fresh_dir(spark, "roll_to_spiral")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _two_wide(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return valid_points_with_shape(t.points, t.datasets).where(F.col("width") == 2)


def quadratic_features(spark: SparkSession, root: str) -> DataFrame:
    """(a, b, ab, a^2, b^2) for valid points of two-wide datasets."""
    return _two_wide(spark, root).select("point_id", quadratic("features").alias("x"), "label")


def cubic_features(spark: SparkSession, root: str) -> DataFrame:
    """(a, b, ab, a^2 b, a b^2, a^3, b^3) for valid points of two-wide datasets."""
    return _two_wide(spark, root).select("point_id", cubic("features").alias("x"), "label")


def radial_features(spark: SparkSession, root: str) -> DataFrame:
    """Features followed by their sum of squares, for valid points of any width."""
    return _valid(spark, root).select("point_id", radial_full("features").alias("x"), "label")


def class_scatter(spark: SparkSession, root: str, cell: float = 0.5) -> DataFrame:
    """Point counts per dataset, label and grid cell of the first two coordinates."""
    v = _valid(spark, root)
    return v.groupBy(
        "dataset_id", "label",
        F.floor(F.col("features")[0] / cell).cast("bigint").alias("cell_x"),
        F.floor(F.col("features")[1] / cell).cast("bigint").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("n"))


def ambiguous_points(spark: SparkSession, root: str) -> DataFrame:
    """Points whose distinct latest copies tie on ``loaded_at`` (for reload audits)."""
    return current_copies(Tables(spark, root).points).where("ambiguous").select("point_id", "dataset_id", "loaded_at")
