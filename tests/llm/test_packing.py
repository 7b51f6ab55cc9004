import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from hingeline.llm.packing import EncodedTexts, best_fit, pack, token_pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    tokenizer = tokenizers.Tokenizer.from_file(PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_ids_equal_the_plain_tokenizer_on_mixed_characters(plain):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\n\n", "\t", "a", "é", "à", " ", "　", "\u0085", "œ", "中", "'s", "don't", "23", ".", "!?", "<|endoftext|>", "word", "Ã", "\r\n", "\x1c", "\x00", "ß", "😀"]
    for _ in range(60):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(20)] + [None, ""]
        ids, firsts = EncodedTexts(pa.array(texts), PATH).ids(0, len(texts), 1)
        for i, text in enumerate(texts):
            assert ids[firsts[i] : firsts[i + 1]].tolist() == plain(text)


def test_every_token_lies_in_exactly_one_piece_of_a_full_sequence(spark, plain):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["one", "two", "zebra", "xyzzy"], k=rng.choice([1, 5, 40, 90, 300]))) for i in range(400)} | {900: None, 901: "", 902: "word " * 9000}
    rows = [(i, t, "hot" if i % 3 else f"s{i % 5}" if i % 2 else None, "kept") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, sequence_id string")
    pieces = token_pieces(docs, PATH).withColumn("crc", F.crc32("ids")).drop("ids")
    packed = pack(pieces).collect()
    spans, places = {}, {}
    for r in packed:
        ids = np.array(plain(texts[r.doc_id]), dtype="<u4")
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.crc and r.doc_tokens == len(ids)
        spans.setdefault(r.doc_id, []).append((r.start, r.length))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(spans) == set(texts)
    for group, ends in ((spans, {i: len(plain(t)) for i, t in texts.items()}), (places, None)):
        for key, found in group.items():
            at = 0
            for start, length in sorted(found):
                assert start == at
                at += length
            assert at == ends[key] if ends else at <= 2048
    assert sum(r.length for r in packed) / (2048 * len(places)) > 0.9


def test_windows_follow_the_shares(spark):
    rows = [(i, "a" if i % 4 else "b", 0, 100) for i in range(4000)]
    pieces = spark.createDataFrame(rows, "doc_id long, source string, start long, length long")
    windows = {}
    for r in pack(pieces, window_sequences=10, shares={"a": 0.5, "b": 0.5}).collect():
        windows.setdefault(r.sequence_id >> 24, {"a": 0, "b": 0})[r.source] += r.length
    both = [windows[w] for w in sorted(windows)][: int(1000 * 100 / 10240)]
    assert all(abs(w["a"] - 10240) <= 100 and abs(w["b"] - 10240) <= 100 for w in both)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack(token_pieces(docs, PATH)).count() == 0


def test_best_fit_keeps_to_the_capacity():
    bins, offsets = best_fit([7, 3, 6, 4, 10, 2], 10)
    assert len(set(bins)) == 4 and sorted(zip(bins, offsets))[0][1] == 0
