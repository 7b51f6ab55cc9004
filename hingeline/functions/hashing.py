"""Layout-independent pseudo-random numbers derived from an md5 of a text key.

``unit_hash(text)`` takes the first 8 hex digits of ``md5(text)`` as an
unsigned 32-bit integer and divides by 2**32, giving a value in [0, 1).
Because it depends only on the key, splits and landmark choices do not change
with partitioning, row order or retries, and the same numbers can be
reproduced in any SQL engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(text: Column) -> Column:
    """md5-based uniform number in [0, 1) of a string column."""
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def split_u(split_seed, point_id) -> Column:
    """The train/test split number of a point: ``unit_hash('<seed>:<point_id>')``."""
    return unit_hash(F.concat(_str(split_seed), F.lit(":"), _str(point_id)))


def landmark_v(split_seed, point_id) -> Column:
    """The landmark ranking number of a point: ``unit_hash('<seed>:l:<point_id>')``."""
    return unit_hash(F.concat(_str(split_seed), F.lit(":l:"), _str(point_id)))


def tagged_u(seed, tag: str, row_id) -> Column:
    """Generator randomness: ``unit_hash('<seed>:<tag><id>')``."""
    return unit_hash(F.concat(_str(seed), F.lit(":" + tag), _str(row_id)))


def _str(c) -> Column:
    c = F.lit(c) if not isinstance(c, (Column, str)) else (F.col(c) if isinstance(c, str) else c)
    return c.cast("string")
