"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingeline.session import written


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node around it: the larger neighbours, or those that are smaller and the node itself."""
    if larger_only:
        near = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = near.join(smallest.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
    if larger_only:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(smallest.select("a", F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached from it, for every node of edges (a, b) that isn't the smallest.

    Alternates two steps that pull neighbours towards the smallest node, until
    each component is a star.  A step joins edges with one row per node and
    never gathers a node's neighbours.
    """
    state, edges = None, written(edges.filter("a <> b").select("a", "b"), "edges")
    while True:
        edges = written(_to_smallest(_to_smallest(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
