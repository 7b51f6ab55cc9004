"""Validation of current point copies and pending requests against the dataset catalogue.

A current copy is valid when its dataset is known; its features are non-null,
exactly the dataset's width and all finite; and its label fits the dataset's
shape: 0 or 1 for blobs, spiral, moons and circles, 0..9 for embedding, or
null with a non-null ``t`` for roll.  Rejected rows get the first reason that
applies, in the order ambiguous, unknown_dataset, null_features, bad_width,
non_finite, bad_label.

The catalogue of datasets is a fixed, small table; it is joined by broadcast
so the large side is never shuffled for validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hingeline.functions.sizing import broadcast_if_small
from hingeline.functions.vectors import all_finite
from hingeline.operators.current import POINT_COLUMNS, current_copies

TWO_CLASS_SHAPES = ("blobs", "spiral", "moons", "circles")

REASONS = ("ambiguous", "unknown_dataset", "null_features", "bad_width", "non_finite", "bad_label")


def catalogue(datasets: DataFrame) -> DataFrame:
    """The columns of the dataset catalogue that validation needs, broadcast when small.

    The catalogue is a fixed table of tens of rows; its size is checked before
    it is broadcast, so the point tables are never shuffled to meet it.
    """
    return broadcast_if_small(datasets.select(
        F.col("dataset_id").alias("_ds_id"), F.col("shape").alias("_shape"), F.col("width").alias("_width")))


def label_ok(label: Column, t: Column, shape: Column) -> Column:
    return (
        F.when(shape.isin(*TWO_CLASS_SHAPES), label.isNotNull() & label.isin(0, 1))
        .when(shape == "embedding", label.isNotNull() & label.between(0, 9))
        .when(shape == "roll", label.isNull() & t.isNotNull())
        .otherwise(F.lit(False))
    )


def reason_expr(features: Column, label: Column | None, t: Column | None, ambiguous: Column | None = None) -> Column:
    """First failing reason of a row joined with :func:`catalogue`, or null when valid."""
    r = F.when(F.lit(False), F.lit(None))
    if ambiguous is not None:
        r = F.when(ambiguous, F.lit("ambiguous"))
    r = (
        r.when(F.col("_ds_id").isNull(), F.lit("unknown_dataset"))
        .when(features.isNull(), F.lit("null_features"))
        .when(F.size(features) != F.col("_width"), F.lit("bad_width"))
        .when(~all_finite(features), F.lit("non_finite"))
    )
    if label is not None:
        r = r.when(~label_ok(label, t, F.col("_shape")), F.lit("bad_label"))
    return r


def classify_points(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Current copy of every point with its validation ``reason`` (null when valid).

    Returns the point columns plus ``ambiguous``, ``shape``, ``width`` and ``reason``.
    One row per distinct ``point_id``.
    """
    cur = current_copies(points)
    joined = cur.join(catalogue(datasets), cur.dataset_id == F.col("_ds_id"), "left")
    reason = reason_expr(F.col("features"), F.col("label"), F.col("t"), F.col("ambiguous"))
    return joined.select(
        *POINT_COLUMNS, "ambiguous",
        F.col("_shape").alias("shape"), F.col("_width").alias("width"),
        reason.alias("reason"),
    )


def valid_points(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """The current valid points, columns unchanged (what ingest writes)."""
    return classify_points(points, datasets).where(F.col("reason").isNull()).select(*POINT_COLUMNS)


def valid_points_with_shape(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid current points plus their dataset's ``shape`` and ``width``."""
    return (classify_points(points, datasets).where(F.col("reason").isNull())
            .select(*POINT_COLUMNS, "shape", "width"))


def quarantined_points(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per rejected current point with its reason."""
    return (classify_points(points, datasets).where(F.col("reason").isNotNull())
            .select(*POINT_COLUMNS, "reason"))


def distinct_requests(pending: DataFrame) -> DataFrame:
    """Pending requests with retries collapsed: one row per ``request_id``.

    Retries are identical copies; the earliest ``received_at`` is kept (all
    other columns are equal among copies).  Partial aggregation collapses the
    copies inside each input partition before the shuffle.
    """
    return pending.groupBy("request_id").agg(
        F.first("dataset_id", ignorenulls=True).alias("dataset_id"),
        F.first("features").alias("features"),
        F.min("received_at").alias("received_at"),
        F.first("client", ignorenulls=True).alias("client"),
    )


def classify_requests(pending: DataFrame, datasets: DataFrame) -> DataFrame:
    """Distinct requests with their first failing reason (null when scorable)."""
    req = distinct_requests(pending)
    joined = req.join(catalogue(datasets), req.dataset_id == F.col("_ds_id"), "left")
    return joined.select(
        "request_id", "dataset_id", "features", "received_at", "client",
        F.col("_width").alias("width"),
        reason_expr(F.col("features"), None, None).alias("reason"),
    )


def scorable_requests(pending: DataFrame, datasets: DataFrame) -> DataFrame:
    return classify_requests(pending, datasets).where(F.col("reason").isNull()).drop("reason")


def quarantined_requests(pending: DataFrame, datasets: DataFrame) -> DataFrame:
    return (classify_requests(pending, datasets).where(F.col("reason").isNotNull())
            .select("request_id", "dataset_id", "received_at", "reason"))
