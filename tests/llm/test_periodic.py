import random

import numpy as np

from hingeline.llm.periodic import find_runs, periodic_runs


def plain_runs(words, least=12):
    """Every run by comparing the words at each lag."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            if words[at] != words[at + period]:
                at += 1
                continue
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period), period)
            at = end
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_words(rng):
    """Invented word sequences with nested, touching and changed repeats."""
    letters = "ab" if rng.random() < 0.5 else "abcdefgh"
    words = []
    for _ in range(rng.randint(1, 5)):
        unit = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 17, 30, 70]))
        if rng.random() < 0.5:
            unit = unit * rng.randint(1, 20) + rng.choices(letters, k=rng.randint(0, 2))
        words += (unit * rng.randint(1, 6))[: rng.randint(1, 400)]
    return words


def test_runs_equal_those_found_by_comparing_at_every_lag():
    rng = random.Random(3)
    for _ in range(60):
        texts = [made_up_words(rng) for _ in range(12)] + [[], ["a"] * 300, ["a", "b"] * 60 + ["b", "a"] * 90, ["a"] * 50 + ["b"] + ["a"] * 80 + ["b"] + ["a"] * 50]
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        codes = np.array([hash(("w", w)) % (1 << 63) for t in texts for w in t], dtype=np.uint64)
        text, runs = find_runs(codes, first)
        for i, words in enumerate(texts):
            assert [tuple(r) for r in runs[text == i].tolist()] == plain_runs(words), words


def test_collapsed_texts_and_odd_rows(spark):
    loop = "Again and again " * 40
    rows = [(1, f"start {loop} end", 5), (2, None, 5), (3, "", 5), (4, " \n\t", 5), (1, f"start {loop} end", 5), (None, "é " * 12, 5), (6, "a b c", 5), (7, "x " * 40_000, 5), (8, "Go go " * 6, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [tuple(x) for x in by_id[1].runs] == [(1, 120, 3)] and by_id[1].collapsed == "start Again and again end"
    assert [by_id[i].runs for i in (2, 3, 4, 6)] == [[]] * 4 and [by_id[i].collapsed for i in (2, 3, 4, 6)] == ["", "", "", "a b c"]
    assert [tuple(x) for x in by_id[None].runs] == [(0, 12, 1)] and by_id[None].collapsed == "é"
    assert [tuple(x) for x in by_id[7].runs] == [(0, 40_000, 1)]
    assert by_id[8].collapsed == "Go go"


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
