"""Dense-vector arithmetic on ``array<double>`` columns with built-in higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a, b) -> Column:
    """Sum of element-wise products; null when the lengths differ."""
    a, b = _col(a), _col(b)
    prod = F.zip_with(a, b, lambda x, y: x * y)
    return F.when(F.size(a) == F.size(b), F.aggregate(prod, F.lit(0.0), lambda acc, v: acc + v))


def sqdist(a, b) -> Column:
    """Squared Euclidean distance; null when the lengths differ."""
    a, b = _col(a), _col(b)
    diff = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.when(F.size(a) == F.size(b), F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))


def sumsq(a) -> Column:
    """Sum of squares of the entries."""
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, v: acc + v * v)



def all_finite(a) -> Column:
    """True when every entry is non-null and finite (no NaN, no infinity)."""
    return F.forall(
        _col(a),
        lambda v: v.isNotNull() & ~F.isnan(v) & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf"))),
    )


def is_finite(v) -> Column:
    v = _col(v)
    return v.isNotNull() & ~F.isnan(v) & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf")))
