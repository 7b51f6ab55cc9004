"""Turn a table of documents into packed training sequences.

Each stage takes the documents that the one before it kept.  All stages but the
last return documents in the columns they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingeline.functions.sizing import broadcast_if_small
from hingeline.llm import decontamination, language, neardup, queries, secrets
from hingeline.session import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents without any text in a language, such as empty ones and rows of digits.

    When no document has a label, no language can be learned; every text with letters stays.
    """
    model = language.fit(docs, queries.tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.filter(language.has_letters(F.col("text")))
    found = language.identify(docs, model, F.struct(*docs.columns).alias("doc"))
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates: five-word shingles, similarity 0.8 or more.

    Of rows that repeat an id and its text, one stays.  Different texts of one id
    stay together, unless each of them is a copy.
    """
    groups = neardup.near_duplicates(docs, words=5, percent=80).filter("doc_id is not null")
    seen = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("_copied"), F.count("*").alias("_rows"))
    seen = written(seen.filter("_copied or _rows > 1").withColumnRenamed("doc_id", "_seen"), "copies")
    repeated = broadcast_if_small(seen.filter("not _copied").select("_seen"))
    once = docs.join(broadcast_if_small(seen.select("_seen")), F.col("doc_id") == F.col("_seen"), "left_anti")
    again = docs.join(repeated, F.col("doc_id") == F.col("_seen"), "left_semi")
    return once.unionAll(again.dropDuplicates(["doc_id", "text"]))


def leave_out_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that hold an item of the benchmark."""
    return decontamination.without_items(docs, queries.table(spark, root, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Masks credentials that look live; examples that many owners copy stay, and so does every document."""
    found = secrets.find_secrets(docs).filter(F.size("live") > 0)
    live = written(found.select(F.col("doc_id").alias("_id"), F.col("text_code").alias("_code"), F.col("live").alias("_live")).dropDuplicates(["_id", "_code"]), "live")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_code"))
    text = F.when(F.col("_live").isNull(), F.col("text")).otherwise(secrets.masked(F.col("text"), F.col("_live")))
    changed = docs.join(broadcast_if_small(live), same, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return changed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places all tokens of the documents in training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", leave_out_benchmark_items),
    ("secrets", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents below ``root``; each one's result is written before the next reads it."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
