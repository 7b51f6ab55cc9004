"""Per-configuration training input: rows, classes, the hashed split, landmarks and moments.

``run_configs`` is a fixed catalogue of training settings.  A configuration's
rows are the valid current points of its dataset; a point belongs to every
configuration of its dataset, so the fan-out is a broadcast join against the
small catalogue and the large point table is never shuffled for it.

The split is ``u('<split_seed>:<point_id>') < train_fraction`` (see
:mod:`hingeline.functions.hashing`), so membership depends only on the key.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hingeline.functions.hashing import landmark_v, split_u
from hingeline.functions.sizing import broadcast_if_small

CONFIG_COLUMNS = (
    "config_id", "name", "dataset_id", "feature_map", "solver", "max_iter", "lr", "reg", "sigma",
    "degree", "gamma", "c", "train_fraction", "split_seed", "n_landmarks", "fit_bias", "gradient",
    "label_cut",
)



def class_expr(label, label_cut) -> F.Column:
    """Binary class: ``label``, or ``label >= label_cut`` where a cut is set."""
    label = F.col(label) if isinstance(label, str) else label
    label_cut = F.col(label_cut) if isinstance(label_cut, str) else label_cut
    return F.when(label_cut.isNotNull(), (label >= label_cut).cast("int")).otherwise(label)


def config_rows(valid: DataFrame, run_configs: DataFrame, where: F.Column | None = None) -> DataFrame:
    """Every (configuration, valid point) pair with ``class``, ``u`` and ``part``.

    ``valid`` holds the valid current points (``point_id, dataset_id,
    features, label``...).  ``where`` filters the configuration catalogue
    before the join (for example one feature map).
    """
    cfg = run_configs.select(*CONFIG_COLUMNS)
    if where is not None:
        cfg = cfg.where(where)
    cfg = broadcast_if_small(cfg.withColumnRenamed("dataset_id", "_cfg_ds"))
    j = valid.join(cfg, valid.dataset_id == F.col("_cfg_ds")).drop("_cfg_ds")
    u = split_u(F.col("split_seed"), F.col("point_id"))
    return j.withColumn("class", class_expr("label", "label_cut")).withColumn("u", u).withColumn(
        "part", F.when(F.col("u") < F.col("train_fraction"), F.lit("train")).otherwise(F.lit("test")))


def select_landmarks(spark: SparkSession, rows: DataFrame, features_col: str = "features") -> DataFrame:
    """Landmarks of each kernel configuration: ``config_id, pos, point_id, features``.

    The landmarks are the ``n_landmarks`` training rows with the smallest
    ``v = u('<split_seed>:l:<point_id>')`` (ties by ``point_id``), listed by
    ascending ``point_id``.  Because ``v`` is uniform, the winners of a
    configuration with N training rows lie below a threshold close to k/N:
    a narrow filter keeps a few more than k candidates per configuration
    without shuffling the training rows, and only those candidates are
    ranked.  When a threshold keeps fewer than k candidates it is widened to
    1.0 (every row), so the result is exact for any data.
    """
    tr = rows.where(F.col("part") == "train").select(
        "config_id", "point_id", F.col(features_col).alias("features"), "n_landmarks",
        landmark_v(F.col("split_seed"), F.col("point_id")).alias("v")).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["config_id"]: (r["n"], r["k"]) for r in tr.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("n_landmarks").alias("k")).collect()}
    tau = {}
    for cid, (n, k) in counts.items():
        k = k or 0
        want = k + 8.0 * math.sqrt(k) + 32.0
        tau[cid] = 1.0 if n <= want else min(1.0, want / n)
    for _ in range(2):
        tau_df = spark.createDataFrame([(int(c), float(t)) for c, t in tau.items()] or [(0, 0.0)],
                                       "config_id bigint, tau double")
        cand = tr.join(F.broadcast(tau_df), "config_id").where(F.col("v") < F.col("tau"))
        got = {r["config_id"]: r["n"] for r in cand.groupBy("config_id").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        short = [c for c, (n, k) in counts.items() if got.get(c, 0) < min(n, k or 0) and tau[c] < 1.0]
        if not short:
            break
        for c in short:
            tau[c] = 1.0
    cand = cand.persist(StorageLevel.MEMORY_AND_DISK)
    cand.count()
    tr.unpersist()
    w_rank = Window.partitionBy("config_id").orderBy("v", "point_id")
    kept = cand.withColumn("_r", F.row_number().over(w_rank)).where(F.col("_r") <= F.col("n_landmarks"))
    w_pos = Window.partitionBy("config_id").orderBy("point_id")
    return kept.select("config_id", (F.row_number().over(w_pos) - 1).cast("int").alias("pos"),
                       "point_id", "features")


def landmark_arrays(landmarks: DataFrame) -> DataFrame:
    """One row per configuration: ``centers`` and ``center_ids`` in ``pos`` order.

    Each group holds at most ``n_landmarks`` rows, so the collected arrays are
    bounded by the configuration, not by the data.
    """
    agg = landmarks.groupBy("config_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "point_id", "features"))).alias("_l"))
    return agg.select("config_id",
                      F.transform("_l", lambda s: s["features"]).alias("centers"),
                      F.transform("_l", lambda s: s["point_id"]).alias("center_ids"))


def training_moments(rows: DataFrame) -> DataFrame:
    """Per configuration and coordinate: mean, population deviation and scale.

    ``scale`` is the deviation, or 1.0 where it is 0.  Each task adds up whole
    vectors and sends one partial result per configuration, so even a
    configuration that holds a third of all rows is summed in parallel.
    """
    found = Summarizer.metrics("mean", "variance", "count").summary(array_to_vector("features"))
    agg = rows.where(F.col("part") == "train").groupBy("config_id").agg(found.alias("_m"))
    both = F.arrays_zip(vector_to_array("_m.mean").alias("mean"), vector_to_array("_m.variance").alias("variance"))
    each = agg.select("config_id", F.col("_m.count").alias("n"), F.posexplode(both).alias("pos", "_v"))
    std = F.sqrt(F.col("_v.variance") * (F.col("n") - 1) / F.col("n"))
    return each.select("config_id", F.col("pos").cast("int").alias("pos"), F.col("_v.mean").alias("mean"), std.alias("std"),
                       F.when(std == 0, F.lit(1.0)).otherwise(std).alias("scale"))


def moment_arrays(moments: DataFrame) -> DataFrame:
    """One row per configuration: ``mean`` and ``scale`` arrays in coordinate order."""
    agg = moments.groupBy("config_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "mean", "scale"))).alias("_m"))
    return agg.select("config_id",
                      F.transform("_m", lambda s: s["mean"]).alias("mean"),
                      F.transform("_m", lambda s: s["scale"]).alias("scale"))


def standardize(col, mean, scale) -> F.Column:
    """``(x[i] - mean[i]) / scale[i]`` element-wise."""
    col = F.col(col) if isinstance(col, str) else col
    mean = F.col(mean) if isinstance(mean, str) else mean
    scale = F.col(scale) if isinstance(scale, str) else scale
    return F.zip_with(F.zip_with(col, mean, lambda a, m: a - m), scale, lambda d, s: d / s)
