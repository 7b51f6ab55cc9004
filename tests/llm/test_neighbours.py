import math
import random

from pyspark.sql import functions as F

from hingeline.llm.neighbours import nearest


def test_answers_equal_all_pairs_on_a_small_table_with_odd_vectors(spark):
    rng = random.Random(15)
    vectors = {i: [rng.gauss(0, 1) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 420)}
    odd = {500: None, 501: [0.0] * 6, 502: [1.0, None, 1.0, 1.0, 1.0, 1.0], 503: [math.nan] * 6, 504: [math.inf] * 6, 505: [1.0], 506: []}
    rows = [*vectors.items(), *odd.items(), (7, vectors[7]), (None, vectors[7])]
    found = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == {i for i in vectors if i % 20 == 0}
    for q, answers in found.items():
        scores = sorted((-round(sum(a * b for a, b in zip(vectors[q], v)), 9), i) for i, v in vectors.items() if i != q)
        assert [(answers[k][0], round(answers[k][1], 9)) for k in range(1, 6)] == [(i, -s) for s, i in scores[:5]]


def test_recall_on_clustered_vectors(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    found = {(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") % 20 == 0, 20).collect()}
    vectors = {r.vec_id: r.embedding for r in table.collect()}
    asked = [q for q in vectors if q % 20 == 0][:40]
    true = {(q, i) for q in asked for _, i in sorted((-sum(map(float.__mul__, vectors[q], v)), i) for i, v in vectors.items() if i != q)[:20]}
    assert len(true & found) >= 0.9 * len(true)


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert nearest(table, F.lit(True)).count() == 0
