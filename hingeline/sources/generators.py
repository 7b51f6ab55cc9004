"""Synthetic labelled shapes generated on executors from a hash of the row id.

Randomness is ``u(tag, id) = unit_hash('805:' || tag || id)`` (the first 8 hex
digits of an md5 as a fraction of 2**32), so a row's values depend only on its
id: generation is repeatable, independent of partitioning, and reproducible in
any SQL engine with md5.  Gaussian noise on coordinate j is Box-Muller:

    noise * sqrt(-2 ln(1 - u('n<j>a:', id))) * cos(2 pi u('n<j>b:', id))

Rows are produced by exploding id ranges: each (dataset, chunk) row becomes
one task's worth of ids, so large ``n`` spreads over many tasks with no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hingeline.functions.hashing import tagged_u

SEED = 805
CHUNK = 200_000


def _u(tag: str, row_id) -> Column:
    return tagged_u(SEED, tag, row_id)


def _noise(j: int, row_id, noise: Column) -> Column:
    a, b = _u(f"n{j}a:", row_id), _u(f"n{j}b:", row_id)
    return noise * F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - a)) * F.cos(F.lit(2.0 * math.pi) * b)


def _ids(datasets: DataFrame, shape: str, n: int) -> DataFrame:
    """One row per (dataset of ``shape``, id in 0..n-1), spread over tasks by id chunk."""
    chunks = max(1, math.ceil(n / CHUNK))
    d = datasets.where(F.col("shape") == shape).select(
        "dataset_id", "width", "noise", "factor", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_chunk"))
    if chunks > 1:
        d = d.repartition("dataset_id", "_chunk")
    lo = F.col("_chunk") * CHUNK
    hi = F.least(lo + CHUNK, F.lit(n)) - 1
    return d.select("dataset_id", "width", "noise", "factor",
                    F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))).alias("id"))


def make_blobs(datasets: DataFrame, n: int = 2000) -> DataFrame:
    """Two Gaussian blobs per blobs dataset; label = id % 2 picks the centre."""
    r = _ids(datasets, "blobs", n).withColumn("label", (F.col("id") % 2).cast("int"))
    # Coordinate j of centre c is 20 * u('c:', 2c + j) - 10; features add noise on every coordinate.
    feats = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda j: (
        F.lit(20.0) * tagged_u(SEED, "c:", F.col("label") * 2 + j) - F.lit(10.0)
        + F.col("noise") * F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - tagged_u_dyn("n", j, "a:", F.col("id"))))
        * F.cos(F.lit(2.0 * math.pi) * tagged_u_dyn("n", j, "b:", F.col("id")))))
    return r.select("dataset_id", "id", feats.alias("features"), "label")


def tagged_u_dyn(prefix: str, j: Column, suffix: str, row_id: Column) -> Column:
    """``u(prefix || j || suffix, id)`` with a coordinate index computed per element."""
    from hingeline.functions.hashing import unit_hash

    return unit_hash(F.concat(F.lit(f"{SEED}:{prefix}"), j.cast("string"), F.lit(suffix), row_id.cast("string")))


def make_moons(datasets: DataFrame, n: int = 2000) -> DataFrame:
    """Two interleaved half circles per moons dataset."""
    r = _ids(datasets, "moons", n)
    k = F.floor(F.col("id") / 2)
    theta = F.lit(math.pi) * k / F.lit(n / 2 - 1)
    lab = (F.col("id") % 2).cast("int")
    x = F.when(lab == 0, F.cos(theta)).otherwise(F.lit(1.0) - F.cos(theta))
    y = F.when(lab == 0, F.sin(theta)).otherwise(F.lit(0.5) - F.sin(theta))
    return r.select("dataset_id", "id", F.array(x + _noise(0, F.col("id"), F.col("noise")),
                                                y + _noise(1, F.col("id"), F.col("noise"))).alias("features"),
                    lab.alias("label"))


def make_circles(datasets: DataFrame, n: int = 2000) -> DataFrame:
    """Two concentric rings per circles dataset: radius 1 (class 0) and ``factor`` (class 1)."""
    r = _ids(datasets, "circles", n)
    k = F.floor(F.col("id") / 2)
    theta = F.lit(2.0 * math.pi) * k / F.lit(n / 2)
    lab = (F.col("id") % 2).cast("int")
    radius = F.when(lab == 0, F.lit(1.0)).otherwise(F.col("factor"))
    return r.select("dataset_id", "id", F.array(
        radius * F.cos(theta) + _noise(0, F.col("id"), F.col("noise")),
        radius * F.sin(theta) + _noise(1, F.col("id"), F.col("noise"))).alias("features"), lab.alias("label"))


def make_swiss_roll(datasets: DataFrame, n: int = 2000) -> DataFrame:
    """A three-coordinate roll per roll dataset with its position ``t`` (no label)."""
    r = _ids(datasets, "roll", n)
    t = F.lit(1.5 * math.pi) * (F.lit(1.0) + F.lit(2.0) * _u("t:", F.col("id")))
    noise = F.col("noise")
    feats = F.array(t * F.cos(t) + _noise(0, F.col("id"), noise),
                    F.lit(21.0) * _u("h:", F.col("id")) + _noise(2, F.col("id"), noise),
                    t * F.sin(t) + _noise(1, F.col("id"), noise))
    return r.select("dataset_id", "id", feats.alias("features"), t.alias("t"))
