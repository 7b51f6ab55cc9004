import random

import numpy as np
import pyarrow as pa

from hingeline.llm import decontamination, language, quality, queries
from hingeline.llm.decontamination import best_end


def edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row), row.index(min(row))


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(6)
    for _ in range(400):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        assert best_end(pattern, text, 99) == edits(pattern, text)


def test_items_are_found_with_few_changes_and_short_overlaps_are_not(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    items = {i: " ".join(rng.choices(words, k=30)) for i in range(20)}
    docs, expected = {}, set()
    for i, item in items.items():
        around = " ".join(rng.choices(words, k=50))
        changed = list(item)
        for at in rng.sample(range(len(item)), 8):
            changed[at] = "#"
        docs[i], docs[100 + i], docs[200 + i] = f"{around} {item.upper()} {around}", f"{around}\n{''.join(changed)}", f"{around} {item[:60]} {around}"
        expected |= {(i, i, 0), (100 + i, i, 8)}
    docs |= {900: None, 901: ""}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    bench = spark.createDataFrame([*items.items(), (77, None), (78, " "), (None, "abc")], "item_id long, text string")
    for block in (4_000_000, 1000):
        found = decontamination.find_items(table, bench, block_chars=block).collect()
        assert {(r.doc_id, r.item_id, r.errors) for r in found} == expected and len(found) == len(expected)
        assert all(decontamination.fold(docs[r.doc_id])[r.start : r.end] == items[r.item_id] for r in found if not r.errors)
    assert decontamination.find_items(table, bench.limit(0)).count() == 0
    assert decontamination.without_items(table, bench).count() == len(docs) - len(expected)


def test_forward_sums_over_all_segmentations():
    vocabulary = language.Vocabulary([b"ab", b" a", b"bc", b" abc"])
    chances = np.random.default_rng(8).random((vocabulary.size, 2)) / 9
    known = {}

    def walk(state, piece):
        for byte in np.flatnonzero(vocabulary.step[state]):
            following = vocabulary.step[state, byte]
            if vocabulary.piece[following] >= 0:
                known[piece + bytes([byte])] = chances[vocabulary.piece[following]]
            walk(following, piece + bytes([byte]))

    walk(1, b"")

    def total(word):
        return 1 if not word else sum(known[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in known)

    words = [b"abc", b"b", b"abcabc"]
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    scores = language.word_scores(vocabulary, chances, data, ends - [len(w) for w in words], ends)
    assert np.allclose(np.exp(scores), [total(b" " + w) for w in words])


def held_out(df, root, spark, column):
    rows = df.filter("held_out").join(spark.read.parquet(f"{root}/{column[0]}.parquet"), "doc_id").select(column[1], column[2]).dropna().collect()
    return sum(a == b for a, b in rows) / len(rows)


def test_languages_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert held_out(queries.identify_languages(spark, root), root, spark, ("documents", "lang", "lang_pred")) > 0.97


def test_texts_without_letters_and_tables_without_labels(spark):
    docs = spark.createDataFrame([(1, "the cat sat", "en"), (2, "12 !", "en"), (3, None, "en"), (4, "x" * 5000, None)], "doc_id long, text string, lang string")
    path = queries.tokenizer_file("piece_bpe_32k.model")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit(docs, path), "doc_id").collect()}
    assert found == {1: "en", 2: "und", 3: "und", 4: "en"}
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs.limit(0), path), "doc_id").collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    assert held_out(queries.score_quality(spark, root), root, spark, ("labels", "quality", "predicted")) > 0.95


def test_features_of_odd_texts():
    texts = ["", None, "\n\n", "a", "A b.\nA b.\nc", "é" * 10000, " x"]
    together = quality.features(pa.array(texts))
    assert np.isfinite(together).all()
    assert np.allclose(together, np.vstack([quality.features(pa.array([t], pa.string())) for t in texts]))
    assert quality.features(pa.array([], pa.string())).shape == (0, len(quality.FEATURES))
    assert np.allclose(quality.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0)).scores(together), 0.5)
