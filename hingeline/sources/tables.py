"""Declared schemas and readers for the point, fix, request and catalogue tables.

Landing files are read with a declared schema rather than an inferred one, so
a file whose columns drift fails loudly instead of silently changing types.
Only the columns a job selects are read: Catalyst prunes the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.IntegerType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

LABEL_FIXES_SCHEMA = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("fixed_at", T.TimestampType()),
    T.StructField("fixed_by", T.StringType()),
    T.StructField("reason", T.StringType()),
])

PENDING_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
])

DATASETS_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("shape", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_classes", T.IntegerType()),
    T.StructField("noise", T.DoubleType()),
    T.StructField("factor", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RUN_CONFIGS_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("feature_map", T.StringType()),
    T.StructField("solver", T.StringType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("reg", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("degree", T.IntegerType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("train_fraction", T.DoubleType()),
    T.StructField("split_seed", T.LongType()),
    T.StructField("n_landmarks", T.IntegerType()),
    T.StructField("fit_bias", T.BooleanType()),
    T.StructField("gradient", T.StringType()),
    T.StructField("label_cut", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("config_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "points": POINTS_SCHEMA,
    "label_fixes": LABEL_FIXES_SCHEMA,
    "pending_points": PENDING_SCHEMA,
    "datasets": DATASETS_SCHEMA,
    "run_configs": RUN_CONFIGS_SCHEMA,
    "models": MODELS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def points(self) -> DataFrame:
        return self._read("points")

    @property
    def label_fixes(self) -> DataFrame:
        return self._read("label_fixes")

    @property
    def pending_points(self) -> DataFrame:
        return self._read("pending_points")

    @property
    def datasets(self) -> DataFrame:
        return self._read("datasets")

    @property
    def run_configs(self) -> DataFrame:
        return self._read("run_configs")

    @property
    def models(self) -> DataFrame:
        return self._read("models")


def stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over landing files of table ``name`` (a folder or a glob), with its declared schema."""
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def table_glob(root: str, name: str) -> str:
    """A glob naming one table's file or folder, usable as a stream source path."""
    return os.path.join(root, f"{name}.parquet*")
