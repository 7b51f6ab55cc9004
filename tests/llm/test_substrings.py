import random
from collections import Counter

from hingeline.llm.substrings import remove_repeats


def plain(texts, length):
    """What is left of each text, by counting every string."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_removal_equals_a_count_of_all_strings(spark):
    rng = random.Random(18)
    shared = ["".join(rng.choices("abcdé ", k=k)) for k in (199, 200, 201, 350, 900)]
    texts = []
    for i in range(150):
        parts = [rng.choice(shared)[rng.choice([0, 0, 30]) :] if rng.random() < 0.5 else "".join(rng.choices("efgh", k=rng.randint(0, 300))) for _ in range(rng.randint(1, 4))]
        if i % 4 == 0:  # a changed character inside a copy
            parts = [p[:150] + "#" + p[151:] for p in parts]
        texts.append("".join(parts))
    texts += [None, "", "x" * 199, "y" * 200, "z" * 201, "xyz" * 300, texts[0], "w" * 50_000]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    for length in (200, 40):
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length=length).collect()}
        for i, expected in enumerate(plain(texts[:-1] + ["w" * 5000], length)[:-1]):
            assert found[i] == expected, i
        assert found[len(texts) - 1] == (50_000, 50_000, 1, b"")


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a" * 50 + "b" * 250), (1, "a" * 50 + "b" * 250), (None, "c")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, 300, 300]
    assert remove_repeats(docs.limit(0)).count() == 0
