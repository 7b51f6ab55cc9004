"""Confusion counts and F1 for binary predictions (class 1 is positive)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_aggs(cls: str = "class", pred: str = "prediction") -> list[Column]:
    c, p = F.col(cls), F.col(pred)
    return [
        F.count_if((c == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((c == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((c == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((c == 0) & (p == 0)).cast("bigint").alias("tn"),
    ]


def f1_expr(tp="tp", fp="fp", fn="fn") -> Column:
    """``tp / (tp + (fp + fn) / 2)``, and 0.0 when there are no positives or errors."""
    tp, fp, fn = F.col(tp), F.col(fp), F.col(fn)
    denom = tp + (fp + fn) / 2.0
    return F.when(tp + fp + fn == 0, F.lit(0.0)).otherwise(tp / denom)


def confusion_by(df: DataFrame, keys: list[str], cls: str = "class", pred: str = "prediction") -> DataFrame:
    """One row per key with ``tp, fp, fn, tn``: a single partially aggregated pass."""
    return df.groupBy(*keys).agg(*confusion_aggs(cls, pred))


def outcome_expr(cls: str = "class", pred: str = "prediction") -> Column:
    c, p = F.col(cls), F.col(pred)
    return (F.when((c == 1) & (p == 1), "tp").when((c == 0) & (p == 1), "fp")
            .when((c == 1) & (p == 0), "fn").when((c == 0) & (p == 0), "tn"))


def predict_expr(score: Column) -> Column:
    """Class 1 iff the decision value is strictly positive (a score of 0 is class 0)."""
    return (score > 0).cast("int")
