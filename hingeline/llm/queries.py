"""The operators of this sub-package applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.llm import decontamination, hardnegatives, language, neardup, neighbours, packing, periodic, quality, secrets, substrings, tokenfiles
from hingeline.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, left_out: int) -> Column:
    """Whether a document is in the fold that models don't learn from, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == left_out, F.lit(False))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of them."""
    docs = table(spark, root, "documents")
    model = language.fit(docs.filter(~fold(4, 2)), tokenizer_file("piece_bpe_32k.model"))
    return language.identify(docs, model, "doc_id", fold(4, 2).alias("held_out"))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with few or no changes."""
    return decontamination.find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    return packed_pieces(table(spark, root, "documents"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts by kind, all positions, and how many look live or copied."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in range(len(secrets.KINDS))]
    return found.select(
        "doc_id",
        *(n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, secrets.KINDS)),
        F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"),
        secrets.listed(F.concat("base", secrets.bare(F.col("live")))).alias("spans"),
        F.size("live").alias("n_live"),
        "n_copied",
    )


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same word pairs; the first of each group is kept."""
    found = neardup.near_duplicates(table(spark, root, "documents"), words=2, percent=80)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learned from the labels of three quarters of them."""
    docs = table(spark, root, "documents")
    model = quality.learn(docs, table(spark, root, "labels").filter(~fold(4, 2)))
    scored = quality.score(docs, model, "doc_id", fold(4, 2).alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere too, as a checksum."""
    left = substrings.remove_repeats(table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every fiftieth vector and each of its five positives, the three hardest rows of other labels."""
    return hardnegatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of all documents to files, and reports from these where each document lies, with a checksum of its ids."""
    path = fresh_dir(spark, "tokens")
    tokenfiles.write_tokens(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return tokenfiles.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, its longest one, and checksums of all runs and of the text without repeats."""
    found = periodic.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    length, period = F.col("_longest.length"), -F.col("_longest.period")
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
