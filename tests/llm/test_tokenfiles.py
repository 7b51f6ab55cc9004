import os
import random

import numpy as np
import pyarrow as pa
import tokenizers

from hingeline.llm import tokenfiles
from hingeline.llm.tokenfiles import Codes, encode_ids, encode_texts, read_documents, tokens_at, write_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATH = os.path.join(FOLDER, "word_bpe_49k.json")


def test_any_id_is_read_back_on_its_own():
    rng = np.random.default_rng(4)
    for ids in (np.zeros(0, int), np.array([0]), np.array([2**32 - 1, 0, 7]), rng.integers(0, 50_000, 70_001), (rng.pareto(0.4, 3000) * 20).clip(0, 2**32 - 1)):
        ids = ids.astype(np.uint32)
        codes = Codes(encode_ids(ids))
        assert (codes.all() == ids).all() and codes.count == len(ids)
        some = rng.integers(0, max(1, len(ids)), 50 if len(ids) else 0)
        assert (codes.at(some) == ids[some]).all()


def test_rare_long_ids_take_a_level_of_their_own():
    ids = np.where(np.arange(100_000) % 50, np.arange(100_000) % 128, 40_000)
    assert len(tokenfiles.level_widths(ids)) == 2
    assert len(encode_ids(ids)) < 1.25 * len(ids)


def test_ids_equal_the_plain_tokenizer_on_mixed_characters():
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "É", "́", "　", "\u0085", "Σ", "中", "'s", "don't", "23", "!?", "<|endoftext|>", "<|startoftext|>x", "Word", "\x1c", "\x00", "😀"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, name))
        for _ in range(40):
            texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(20)] + [None, ""]
            ids, firsts = encode_texts(pa.array(texts), os.path.join(FOLDER, name))
            for i, text in enumerate(texts):
                assert ids[firsts[i] : firsts[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]


def test_documents_and_single_tokens_come_back_from_the_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfiles, "SEGMENT_TOKENS", 500)
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["one", "Two", "zebra", "xyzzy"], k=rng.choice([1, 5, 40, 300]))) for i in rng.sample(range(5000), 300)} | {-3: None, 9000: "", 9001: "word " * 3000}
    rows = [*texts.items(), (17_000, "twice"), (17_000, "twice")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    write_tokens(docs, str(tmp_path / "tokens"), PATH)
    plain = tokenizers.Tokenizer.from_file(PATH)
    stream, expected = [], []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((i, len(stream), len(ids), ids))
        stream += ids
    found = read_documents(spark, str(tmp_path / "tokens")).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    asked = [*rng.sample(range(len(stream)), 100), 0, len(stream) - 1, 5, 5, -1, len(stream), None]
    single = tokens_at(spark.createDataFrame([(p,) for p in asked], "position long"), str(tmp_path / "tokens")).collect()
    assert sorted((r.position, r.id) for r in single) == [(p, stream[p]) for p in sorted({p for p in asked if p is not None and 0 <= p < len(stream)})]


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "tokens"), PATH)
    assert read_documents(spark, str(tmp_path / "tokens")).count() == 0
