"""Explicit feature maps as Column expressions.

The order of the mapped entries fixes the order of the learned weights, so it
is part of each map's definition.  With ``a = x[0]`` and ``b = x[1]``:

* raw:        x unchanged
* quadratic:  (a, b, ab, a^2, b^2)
* cubic:      (a, b, ab, a^2 b, a b^2, a^3, b^3)   (no a^2 or b^2 term)
* radial:     (a, b, a^2 + b^2)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hingeline.functions.vectors import _col

EXPLICIT_MAPS = ("raw", "quadratic", "cubic", "radial")
KERNEL_MAPS = ("gaussian", "polynomial")
DUAL_MAPS = ("standardized",)


def first_two(x) -> Column:
    x = _col(x)
    return F.array(x[0], x[1])


def quadratic(x) -> Column:
    x = _col(x)
    a, b = x[0], x[1]
    return F.array(a, b, a * b, a * a, b * b)


def cubic(x) -> Column:
    x = _col(x)
    a, b = x[0], x[1]
    return F.array(a, b, a * b, a * a * b, a * b * b, a * a * a, b * b * b)


def radial_two(x) -> Column:
    """(a, b, a^2 + b^2) from the first two coordinates."""
    x = _col(x)
    a, b = x[0], x[1]
    return F.array(a, b, a * a + b * b)


def radial_full(x) -> Column:
    """All coordinates followed by the sum of their squares (any width)."""
    x = _col(x)
    return F.array_append(x, F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v))


def append_bias(x) -> Column:
    return F.array_append(_col(x), F.lit(1.0))


def drop_at(x, pos: int) -> Column:
    """The array without its entry at zero-based ``pos``."""
    return F.filter(_col(x), lambda v, i: i != F.lit(pos))


def explicit_map(feature_map, x) -> Column:
    """Apply the explicit map named by a string column (or literal) to ``x``."""
    fm = _col(feature_map) if not isinstance(feature_map, str) or feature_map not in EXPLICIT_MAPS else F.lit(feature_map)
    x = _col(x)
    return (
        F.when(fm == "raw", x)
        .when(fm == "quadratic", quadratic(x))
        .when(fm == "cubic", cubic(x))
        .when(fm == "radial", radial_two(x))
    )


def mapped_width(feature_map: str, width: int) -> int:
    return {"raw": width, "quadratic": 5, "cubic": 7, "radial": 3}[feature_map]
