"""Size checks before broadcasting a table or shipping model state with task code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalogue tables (datasets, run configurations, stored-model terms) are broadcast only below this
# many rows; above it the join is planned as an ordinary shuffle join.
MAX_BROADCAST_ROWS = 2_000_000

# Landmarks, support vectors and stored centers travel with task code in groups of at most this many
# doubles (or one model); each group is one pass over the rows.
GROUP_VALUES = 50_000_000


def groups(sizes: dict[int, int], most: int | None = None) -> list[list[int]]:
    """The keys in order, in groups whose sizes add up to at most ``most`` or that hold one key."""
    most, out, total = GROUP_VALUES if most is None else most, [], 0
    for key in sorted(sizes):
        total += sizes[key]
        if not out or total > most:
            out.append([])
            total = sizes[key]
        out[-1].append(key)
    return out


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting a catalogue table reads parquet footers only, so the check is
    cheap compared with the join it protects.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
