import random

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    # Documents, benchmark items and the credential are made up for the test.
    rng = random.Random(19)
    words = ["".join(rng.choices("abcdefghijklmn", k=rng.randint(2, 9))) for _ in range(3000)]
    clean = {i: " ".join(rng.choices(words, k=120)) for i in range(60)}
    item = " ".join(rng.choices(words, k=40))
    texts = clean | {100: None, 101: "12 34 !", 102: clean[5] + " more", 103: clean[6].upper(), 104: f"{clean[7][::-1]} {item} end", 105: clean[8][::-1] + " password=Ab12Cd34Ef56Gh78"}
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = [{100, 101}, {102, 103}, {104}, set()]
    for k, ((_, stage), lost) in enumerate(zip(corpus_pipeline.STAGES, gone)):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/{k}")
        after = spark.read.parquet(f"{tmp_path}/{k}")
        assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in after.collect()} == lost
        docs = after
    left = {r.doc_id: r for r in docs.collect()}
    assert {i: left[i].text for i in clean} == clean
    assert left[105].text.endswith(" [secret]") and left[105].n_chars == len(left[105].text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left)


def test_one_of_repeated_rows_stays_and_no_text_is_lost_with_a_copy(spark):
    rng = random.Random(20)
    text = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(50))
    one, two, three = text(), text(), text()
    rows = [(1, one), (1, one), (2, one), (3, one), (3, two), (4, three), (4, three), (4, None), (None, two), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(kept, key=repr) == sorted([(1, one), (3, one), (3, two), (4, three), (4, None), (None, two), (None, None)], key=repr)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_without_any_language_label_stay(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = {1: "some words in a row", 2: "и ещё слова", 3: "12 34 !", 4: "", 5: None}
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: texts[i] for i in (1, 2)}
