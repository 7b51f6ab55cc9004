import random

from hingeline.llm.components import components
from hingeline.llm.neardup import near_duplicates


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def smallest_reachable(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = {}
    for base in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 8, 40, 200]))
        for copy in range(rng.choice([1, 3, 12])):
            changed = [rng.choice(vocabulary) if rng.random() < 0.05 * (copy % 3) else w for w in words]
            texts[len(texts)] = "\t ".join(changed).upper() if copy % 2 else " ".join(changed)
    texts |= {9000: None, 9001: "", 9002: " \n", 9003: "é É", 9004: "É é"}
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, component_id int")
    for k in (2, 5):
        sets = {i: shingles(t, k) for i, t in texts.items()}
        ids = [i for i in sets if sets[i]]
        links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        expected = smallest_reachable(sets, links)
        found = {r.doc_id: r for r in near_duplicates(docs, words=k).collect()}
        assert {i: r.component_id for i, r in found.items()} == expected
        assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 600)] + [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(90)]
    rng.shuffle(edges)
    expected = smallest_reachable({n for e in edges for n in e}, edges)
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: c for n, c in expected.items() if n != c}


def test_pairs_in_a_large_group_that_is_just_not_alike_enough(spark):
    # Pages made up for the test: one template, and each with words of its own.  Only two of a couple are alike.
    rng = random.Random(8)
    template = [f"t{i}" for i in range(400)]
    texts = {}
    for couple in range(300):
        own = [f"c{couple}x{i}" for i in range(36)]
        for page in range(2):
            texts[2 * couple + page] = " ".join(template + own + [f"p{couple}y{page}z{i}" for i in range(20)])
    ids = list(texts)
    rng.shuffle(ids)
    sets = {i: shingles(t, 1) for i, t in texts.items()}
    alike = [len(sets[0] & sets[i]) / len(sets[0] | sets[i]) for i in (1, 2)]
    assert alike[0] > 0.9 and 0.77 < alike[1] < 0.8
    found = near_duplicates(spark.createDataFrame([(i, texts[i]) for i in ids], "doc_id long, text string"), words=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in ids}


def test_scattered_copies_of_one_text_equal_all_pairs(spark):
    # Copies made up for the test: from nearly the same to just not alike enough, some with changes in common.
    rng = random.Random(12)
    base = [f"t{i}" for i in range(150)]
    series = [[(rng.randrange(150), f"s{k}x{i}") for i in range(14)] for k in range(12)]
    texts = {}
    for i in range(260):
        words = list(base)
        changes = [(rng.randrange(150), f"o{i}x{j}") for j in range(rng.choice([1, 3, 6, 9, 14, 18]))]
        for at, word in changes[: 5 if i % 3 == 0 else None] + (series[i % 12] if i % 3 == 0 else []):
            words[at] = word
        texts[i] = " ".join(words)
    sets = {i: shingles(t, 2) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    assert len(set(expected.values())) > 20
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == expected
