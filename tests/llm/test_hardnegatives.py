import math
import random

import numpy as np
from pyspark.sql import functions as F

from hingeline.llm import hardnegatives
from hingeline.llm.hardnegatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def plain_negatives(rows, every):
    """The same rules by comparing each anchor with all rows."""
    ids = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (v, label) in ids.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (w, _) in ids.items() if i != a)
        for s, p in [(s, i) for s, i in scores if ids[i][1] == label][:5]:
            hard = [(t, i) for t, i in scores if ids[i][1] != label and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(a, p, k + 1, i, -s, -t) for k, (t, i) in enumerate(hard[:3])]
    return sorted(out)


def made_up_vectors(seed, n):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        centre = np.eye(8)[i % 3] * (1 + i % 2)
        v = [1.0, 0, 0, 0, 0, 0, 0, 0] if i % 4 == 0 else (centre + rng.normal(0, 0.3, 8)).tolist()
        rows.append((i, np.float32(v).tolist(), int(rng.integers(0, 4)), 0))
    return rows


def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hardnegatives, "CLUSTER_ANCHORS", 30)
    monkeypatch.setattr(hardnegatives, "GROUP_ANCHORS", 25)
    monkeypatch.setattr(hardnegatives, "GROUP_ROWS", 400)
    monkeypatch.setattr(hardnegatives, "STEP_ROWS", 16)
    rows = made_up_vectors(3, 600)
    odd = [(900, None, 1, 0), (950, [1.0] * 8, None, 0), (960, [float("nan")] * 8, 1, 0), (970, [None] + [1.0] * 7, 1, 0), (1000, [0.0] * 8, 2, 0), (1001, [-1.0] * 8, 2, 0)]
    found = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows + odd, 10)


def test_members_stop_walking_before_the_end_of_the_list(spark):
    rng = np.random.default_rng(5)
    import pyarrow as pa

    x = np.concatenate([np.tile([200.0, 10, 0, 0], (50, 1)) + rng.integers(0, 9, (50, 4)), np.tile([-200.0, 10, 0, 0], (3000, 1))])
    asks = pa.table({"anchor": [0], "label": [1], "norm": [float(np.linalg.norm(x[0]))], "vector": [x[0].tolist()], "most": [[math.inf]], "least": [[-math.inf]]})
    # The far rows carry nonsense in place of a vector: reading them would change the answer.
    far = np.where(np.arange(len(x)) < 50, np.linalg.norm(x, axis=1), -150.0)
    x[1100:] = 1e6
    rows = pa.table({"id": np.arange(len(x)), "label": np.ones(len(x), np.int32), "bound": far, "vector": x.tolist()})
    found = hardnegatives.best_in_list(asks, rows, True, 5)
    assert set(found["id"].to_pylist()) <= set(range(1, 50)) and found.num_rows == 5


def test_repeated_ids_other_widths_and_empty_tables(spark):
    rows = made_up_vectors(4, 60)
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, rows[0], rows[1], (77, [1.0], 1, 0), (None, rows[0][1], 1, 0), (78, [], 1, 0)], SCHEMA)
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == plain_negatives(rows, 10)
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
