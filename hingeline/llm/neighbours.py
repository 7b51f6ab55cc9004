"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors get one more coordinate that makes all of them equally long, so that
the largest inner product is the smallest distance.  A bounded sample is halved
again and again until its clusters are small and of similar size; their centres
head the posting lists.  Every vector of the table goes into its nearest list,
and vectors near a border into several.  The centres are searched through a
graph of near centres, and a query reads only lists whose centre is not much
further away than the nearest one.

Lists and queries meet in blocks of bounded size, so a list of any length
spreads over many tasks.  Equal vectors are stored once, with the smallest of
their ids: no answer can hold more of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hingeline.session import written

LIST_ROWS = 256
MAX_LISTS = 2048
SAMPLE_PER_LIST = 24
COPIES = 4
COPY_RATIO = 1.15
PROBES = 64
PROBE_RATIO = 1.5
BLOCK_ROWS = 1024
LINKS = 16


def halve(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Which of the points go to the second of two clusters of equal size."""
    a, b = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(8):
        side = points @ (b - a)
        second = side > np.median(side)
        if second.all() or not second.any():
            break
        a, b = points[~second].mean(axis=0), points[second].mean(axis=0)
    if second.all() or not second.any():
        second = np.arange(len(points)) % 2 == 1
    return second


def balanced_centres(points: np.ndarray, lists: int) -> np.ndarray:
    """Centres of clusters that hold about as many points each."""
    rng, open_, done = np.random.default_rng(12), [points], []
    most = max(2, len(points) / max(1, lists))
    while open_:
        some = open_.pop()
        if len(some) <= most * 1.42:
            done.append(some.mean(axis=0))
        else:
            second = halve(some, rng)
            open_ += [some[~second], some[second]]
    return np.array(done, np.float32)


@dataclass
class CentreGraph:
    """Centres with links from each to its nearest and to a few random ones."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray) -> CentreGraph:
        n, near = len(centres), []
        for at in range(0, n, 512):
            near.append(np.argsort(cls._distances(centres[at : at + 512], centres), axis=1)[:, : LINKS + 1])
        random = np.random.default_rng(13).integers(0, n, (n, 4))
        return cls(centres, np.concatenate([np.concatenate(near), random], axis=1))

    @staticmethod
    def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0)

    def search(self, x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centres found for each row, nearest first, and their distances.

        Each row walks from its best centre to that one's links until its best
        ``count`` centres have all been visited.
        """
        n, rows = len(self.centres), np.arange(len(x))
        count = min(count, n)
        seen = np.full((len(x), n), np.inf, np.float32)
        fresh = np.zeros((len(x), n), bool)
        start = np.unique(np.linspace(0, n - 1, 16).astype(int))
        seen[:, start], fresh[:, start] = self._distances(x, self.centres[start]), True
        lengths, norms = (x**2).sum(axis=1), (self.centres**2).sum(axis=1)
        while len(rows):
            limit = np.partition(seen[rows], count - 1, axis=1)[:, count - 1]
            open_ = np.where(fresh[rows], seen[rows], np.inf)
            step = np.argpartition(open_, min(3, n - 1), axis=1)[:, :4]
            good = np.take_along_axis(open_, step, axis=1) <= limit[:, None]
            good &= np.isfinite(np.take_along_axis(open_, step, axis=1))
            going = good.any(axis=1)
            rows, step, good = rows[going], step[going], good[going]
            if not len(rows):
                break
            r, c = np.repeat(rows, step.shape[1])[good.ravel()], step[good]
            fresh[r, c] = False
            r, c = np.repeat(r, self.links.shape[1]), self.links[c].ravel()
            new = ~np.isfinite(seen[r, c])
            r, c = r[new], c[new]
            seen[r, c] = np.maximum(lengths[r] + norms[c] - 2 * np.einsum("ij,ij->i", x[r], self.centres[c]), 0)
            fresh[r, c] = True
        best = np.argpartition(seen, count - 1, axis=1)[:, :count]
        found = np.take_along_axis(seen, best, axis=1)
        order = np.argsort(found, axis=1, kind="stable")
        return np.take_along_axis(best, order, axis=1), np.sqrt(np.take_along_axis(found, order, axis=1))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _first_ids(ids: Column, count: int) -> Column:
    return F.slice(F.array_sort(F.flatten(F.collect_list(ids))), 1, count)


def _lists(vectors: DataFrame, graph: CentreGraph, length: float, count: int, ratio: float, stored: bool) -> DataFrame:
    """(list, code, vector) for each list that a vector goes into or, as a query, reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                x = _matrix(part.column(1)).astype(np.float64)
                more = np.sqrt(np.maximum(length**2 - (x**2).sum(axis=1), 0)) if stored else np.zeros(len(x))
                lists, far = graph.search(np.column_stack([x, more]).astype(np.float32), count)
                row, place = np.nonzero(far <= ratio * far[:, :1] + 1e-6)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[row, place]), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))], names=["list", "code", "vector"]
                )

    return vectors.select("code", "vector").mapInArrow(run, "list long, code long, vector array<double>")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows of each list gathered into blocks of about ``BLOCK_ROWS``."""
    sizes = rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_blocks")).withColumnRenamed("list", "_list")
    dealt = rows.join(sizes, F.col("list") == F.col("_list")).withColumn("_block", F.pmod("code", "_blocks"))
    return dealt.groupBy("list", "_block").agg(F.collect_list(F.struct("code", "vector")).alias(name)).drop("_block")


def nearest(table: DataFrame, queries: Column, count: int = 20, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score: the ``count`` rows found with the largest inner product for each row that ``queries`` selects.

    Answers come nearest first, ties by the smaller id, and leave out the query
    itself.  Rows with a null id and vectors that are null, zero, of another
    width than most, or hold null or non-finite components take no part.  Rows
    that repeat an id count once.
    """
    vectors = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")).filter(
        usable(F.col("vector")) & F.col("id").isNotNull()
    )
    width = vectors.agg(F.mode(F.size("vector"))).first()[0]
    vectors = vectors.filter(F.size("vector") == F.lit(width)).withColumn("code", F.xxhash64("vector"))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The smallest ids of each vector in a batch."""
        for batch in batches:
            code, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            order = np.lexsort((ids, code))
            same = np.zeros(len(order), bool)
            same[1:] = (code[order][1:] == code[order][:-1]) & (ids[order][1:] == ids[order][:-1])
            order = order[~same]
            _, first, size = np.unique(code[order], return_index=True, return_counts=True)
            some = order[np.arange(len(order)) - np.repeat(first, size) <= count]
            yield batch.take(pa.array(some))

    few = vectors.select("code", "id", "vector").mapInArrow(thin, "code long, id long, vector array<double>")
    salted = few.groupBy("code", F.pmod("id", F.lit(64)).alias("_salt")).agg(_first_ids(F.array("id"), count + 1).alias("ids"), F.first("vector").alias("vector"))
    stored = written(salted.groupBy("code").agg(F.array_distinct(_first_ids(F.col("ids"), count + 1)).alias("ids"), F.first("vector").alias("vector")), "vectors")
    total, length = stored.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return table.sparkSession.createDataFrame([], schema)
    length = float(np.sqrt(length))
    lists = int(min(MAX_LISTS, -(-total // LIST_ROWS)))
    share = min(1.0, lists * SAMPLE_PER_LIST / total)
    sample = _matrix(stored.filter(F.pmod(F.xxhash64("code"), F.lit(1 << 30)) <= share * (1 << 30)).select("vector").toArrow()["vector"].combine_chunks())
    if not len(sample):
        sample = _matrix(stored.limit(1).select("vector").toArrow()["vector"].combine_chunks())
    sample = np.column_stack([sample, np.sqrt(np.maximum(length**2 - (sample**2).sum(axis=1), 0))])
    graph = CentreGraph.build(balanced_centres(sample, lists))

    asked = vectors.filter("asks").select("code", "id").distinct()
    questions = asked.groupBy("code").count().select("code").join(stored.select("code", "vector"), "code")
    posted = _blocks(_lists(stored, graph, length, COPIES, COPY_RATIO, True), "stored")
    asking = _blocks(_lists(questions, graph, length, PROBES, PROBE_RATIO, False), "asking")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking_rows, stored_rows in zip(batch.column(0), batch.column(1)):
                question, answer = asking_rows.values.field("code").to_numpy(), stored_rows.values.field("code").to_numpy()
                scores = _matrix(asking_rows.values.field("vector")) @ _matrix(stored_rows.values.field("vector")).T
                keep = min(count + 1, len(answer))
                # Everything that ties with the last one kept stays.
                limit = np.partition(scores, len(answer) - keep, axis=1)[:, len(answer) - keep]
                q, a = np.nonzero(scores >= limit[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(question[q]), pa.array(answer[a]), pa.array(scores[q, a])], names=["code", "found", "score"])

    hits = asking.join(posted, "list").select("asking", "stored").mapInArrow(best, "code long, found long, score double")
    hits = hits.groupBy("code", "found").agg(F.max("score").alias("score"))
    near = Window.partitionBy("code").orderBy(F.desc("score"))
    hits = hits.withColumn("_place", F.rank().over(near)).filter(F.col("_place") <= count + 1)
    ids = stored.select(F.col("code").alias("found"), "ids")
    answers = hits.join(ids, "found").select("code", F.explode("ids").alias("vec_id"), "score").groupBy("code").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, count + 1).alias("answers")
    )
    others = asked.join(answers, "code").select(F.col("id").alias("query_id"), F.slice(F.filter("answers", lambda a: a["vec_id"] != F.col("id")), 1, count).alias("answers"))
    return others.select("query_id", F.posexplode("answers").alias("_at", "_answer")).select(
        "query_id", (F.col("_at") + 1).cast("int").alias("rank"), F.col("_answer.vec_id").alias("vec_id"), (-F.col("_answer.order")).alias("score")
    )
