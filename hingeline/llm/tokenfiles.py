"""Token ids of a corpus in files that give any token without decoding its neighbours.

Ids are stored as directly addressable codes.  An id's lowest bits lie in a
first level, one fixed-width chunk for each token.  A bitmap says which ids go on; their
next bits lie in the next level, and so on.  A directory of counts over the
bitmap tells where in the next level a token continues, so any token is read
with a few look-ups.  The widths of the levels are those that take the least
room for the ids at hand.

``write_tokens`` stores documents by ascending id.  A folder holds ``segments``,
Parquet rows with the codes of some hundred thousand tokens each, and ``parts``,
the number of tokens before each part of the corpus.  Spark commits both, so a
lost executor leaves no half-written files, and any file system will do.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hingeline.functions.sizing import broadcast_if_small
from hingeline.llm.units import JoinedIds, known_units
from hingeline.llm.words import Words, slices, span_codes

END_ID = 1
SEGMENT_TOKENS = 1 << 18
_WORDS_PER_COUNT = 8
_HEAD = struct.Struct("<qq")
_LEVEL = struct.Struct("<qqqqq")


def level_widths(ids: np.ndarray) -> list[int]:
    """Widths of the levels that take the fewest bits for these ids: each token pays for its chunks and a bit in each level but the last."""
    sizes = np.bincount(np.frexp(ids.astype(np.float64))[1], minlength=33)
    longer = sizes.sum() - np.cumsum(sizes)  # ids with more than so many bits
    longer[0] = sizes.sum()
    top = max(1, int(np.flatnonzero(sizes).max(initial=1)))
    best: list[tuple[int, list[int]]] = [(0, [])] * (top + 1)
    for low in range(top - 1, -1, -1):
        ways = [(int(longer[low]) * (high - low + (high < top)) + best[high][0], [high - low, *best[high][1]]) for high in range(low + 1, min(top, low + 24) + 1)]
        best[low] = min(ways)
    return best[0][1]


def _chunks(values: np.ndarray, width: int) -> bytes:
    size = -(-width // 8)
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :size], axis=1, bitorder="little")[:, :width]
    return np.packbits(bits, bitorder="little").tobytes() + bytes(4)


def encode_ids(ids: np.ndarray) -> bytes:
    """The directly addressable codes of unsigned 32-bit ids."""
    widths, parts, heads, rest = level_widths(ids), [], [], ids.astype(np.uint32)
    at = _HEAD.size + _LEVEL.size * len(widths)
    for k, width in enumerate(widths):
        chunks = _chunks(rest & np.uint32((1 << width) - 1), width)
        bitmap = directory = b""
        count, later = len(rest), rest >> np.uint32(width)
        if k < len(widths) - 1:
            size = 8 * _WORDS_PER_COUNT
            bits = np.packbits(later > 0, bitorder="little").tobytes()
            bitmap = bits + bytes(-len(bits) % size + size)
            ones = np.bitwise_count(np.frombuffer(bitmap, "<u8")).reshape(-1, _WORDS_PER_COUNT).sum(axis=1)
            directory = (np.cumsum(ones) - ones).astype("<u8").tobytes()
            rest = later[later > 0]
        heads.append(_LEVEL.pack(width, count, at, at + len(chunks), at + len(chunks) + len(bitmap)))
        parts += [chunks, bitmap, directory]
        at += len(chunks) + len(bitmap) + len(directory)
    return _HEAD.pack(len(ids), len(widths)) + b"".join(heads + parts)


class Codes:
    """Reads single tokens from what ``encode_ids`` returned."""

    def __init__(self, blob: bytes):
        self.blob = np.frombuffer(blob, np.uint8)
        self.count, levels = _HEAD.unpack_from(blob)
        self.levels = [_LEVEL.unpack_from(blob, _HEAD.size + _LEVEL.size * k) for k in range(levels)]

    def _chunks(self, level: int, places: np.ndarray) -> np.ndarray:
        width, _, start, bitmap, _ = self.levels[level]
        # The four bytes from every byte on, as one number each: a chunk has at most 24 bits.
        numbers = np.ndarray((bitmap - start - 3,), "<u4", self.blob, start, (1,))
        bit = places * width
        return (numbers[bit >> 3] >> (bit & 7).astype(np.uint32)) & np.uint32((1 << width) - 1)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places (from 0), in any order."""
        ids, going, shift = np.zeros(len(places), np.uint32), np.arange(len(places)), 0
        for k, (width, _, _, bitmap, directory) in enumerate(self.levels):
            ids[going] |= self._chunks(k, places) << np.uint32(shift)
            if k == len(self.levels) - 1:
                break
            words = self.blob[bitmap:directory].view("<u8")
            counts = self.blob[directory : directory + 8 * (len(words) // _WORDS_PER_COUNT)].view("<u8")
            more = (words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1
            going, places, shift = going[more], places[more], shift + width
            word = places >> 6
            block = word // _WORDS_PER_COUNT
            before = np.bitwise_count(words[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))).astype(np.int64)
            for j in range(_WORDS_PER_COUNT - 1):
                whole = block * _WORDS_PER_COUNT + j
                before += np.where(whole < word, np.bitwise_count(words[whole]), 0)
            places = counts[block].astype(np.int64) + before
        return ids

    def all(self) -> np.ndarray:
        """All ids; in order, each level's tokens follow one another, so nothing has to be looked up."""
        ids, going, shift = np.zeros(self.count, np.uint32), np.arange(self.count), 0
        for k, (width, count, _, bitmap, directory) in enumerate(self.levels):
            ids[going] |= self._chunks(k, np.arange(count)) << np.uint32(shift)
            going, shift = going[np.unpackbits(self.blob[bitmap:directory], count=count, bitorder="little").view(bool)] if directory > bitmap else going, shift + width
        return ids


def _encode_words(tokenizer: Tokenizer, last: np.ndarray, words: list[bytes], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which words were encoded, how many ids each has, and the ids; words of plain letters go many at a time.

    ``last`` says which ids end a word.
    """
    simple, odd = np.flatnonzero(plain), np.flatnonzero(~plain)
    sizes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for at in range(0, len(simple), 2000):
        some = simple[at : at + 2000]
        ids = np.array(tokenizer.encode(b" ".join([words[i] for i in some.tolist()]).decode(), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(last[ids])
        if len(ends) != len(some):
            raise ValueError("The tokenizer doesn't mark the ends of words.")
        sizes.append(np.diff(ends, prepend=-1))
        found.append(ids)
    for e in tokenizer.encode_batch([words[i].decode() for i in odd.tolist()], add_special_tokens=False):
        sizes.append(np.array([len(e.ids)]))
        found.append(np.array(e.ids, np.uint32))
    return np.concatenate([simple, odd]), np.concatenate(sizes), np.concatenate(found)


@lru_cache(1)
def _word_ends(path: str) -> np.ndarray:
    """Which ids end a word, by the mark that word-level vocabularies put there."""
    tokenizer = _tokenizer(path)[0]
    last = np.zeros(tokenizer.get_vocab_size() + 1, bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return last


@lru_cache(1)
def _tokenizer(path: str) -> tuple[Tokenizer, bool]:
    """The tokenizer, and whether it drops white space and encodes each word, and letters and other characters in it, on their own."""
    tokenizer = Tokenizer.from_file(path)

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return tokenizer, not ids(" \t\n\r ") and ids("two words,\n12") == ids("two") + ids("words") + ids(",") + ids("12")


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of stretches that are encoded on their own, and which have only letters a-z.

    These are words, cut between letters and other characters.  Words with
    apostrophes, special tokens or characters beyond ASCII stay whole.
    """
    data = words.data
    letter = (data > 96) & (data < 123)
    whole = np.concatenate([[0], np.cumsum((data == 39) | (data == 60) | (data > 127), dtype=np.int32)])
    cut = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    word = np.searchsorted(words.start, cut, "right") - 1
    inside = (word >= 0) & (cut > words.start[word]) & (cut < words.end[word]) if len(words.start) else np.zeros(len(cut), bool)
    cut, word = cut[inside], word[inside]
    cut = cut[whole[words.end[word]] == whole[words.start[word]]]
    start, end = (np.sort(np.concatenate([edge, cut]), kind="stable") for edge in (words.start, words.end))
    others = np.concatenate([[0], np.cumsum(~letter, dtype=np.int32)])
    return start, end, others[end] == others[start]


def encode_texts(texts: pa.Array, path: str, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts end to end, ``end_id`` after each, and where each begins (one more entry than texts)."""
    tokenizer, by_word = _tokenizer(path)
    if not by_word:
        found = [np.array([*e.ids, end_id], np.uint32) for e in tokenizer.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])
    words = Words(texts, codes=False)
    start, end, letters = _stretches(words)
    codes, first, unit = np.unique(span_codes(words.raw, start, end), return_index=True, return_inverse=True)
    units = known_units(path)
    units.make_room()
    new = np.flatnonzero(~units.known(codes))
    if len(new):
        raw, last, at = words.raw.tobytes(), _word_ends(path), first[new]
        some = [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]
        order, sizes, flat = _encode_words(tokenizer, last, some, letters[at] & last.any())
        units.add(codes[new[order]], np.cumsum(sizes) - sizes, sizes, flat)
    return JoinedIds(units, codes, unit, np.searchsorted(start, words.offsets)).ids(0, len(texts), end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Writes the ids of all texts to a new folder, by ascending document id, with ``end_id`` after each text.

    Null ids come first; rows that repeat an id are separate documents, ordered
    by a hash of their texts.  A null or empty text has only the end id.  A
    document is never split over segments.  Every executor needs the tokenizer
    file.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes, ids = [], [], []
        part = before = held = 0

        def segment() -> pa.RecordBatch:
            row = [[part], [before], [held], [pa.concat_arrays(names)], [np.concatenate(sizes)], [encode_ids(np.concatenate(ids))]]
            return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(row, schema)], schema=schema)

        schema = None
        for batch in (some for whole in batches for some in slices(whole, 1, 1 << 20)):
            schema = schema or pa.schema(
                [("part", pa.int32()), ("before", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(batch.column(0).type)), ("doc_tokens", pa.list_(pa.int64())), ("codes", pa.binary())]
            )
            found, firsts = encode_texts(batch.column(1), tokenizer_path, end_id)
            names.append(batch.column(0))
            sizes.append(np.diff(firsts))
            ids.append(found)
            part, held = batch.column(2)[0].as_py(), held + len(found)
            if held >= SEGMENT_TOKENS:
                yield segment()
                names, sizes, ids, before, held = [], [], [], before + held, 0
        if held:
            yield segment()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(text_col).alias("turn"))
    dealt = rows.repartitionByRange("id", "turn").sortWithinPartitions("id", "turn").select("id", "text", F.spark_partition_id().alias("part"))
    dealt.mapInArrow(encode, f"part int, before long, tokens long, doc_ids array<{kind}>, doc_tokens array<long>, codes binary").write.parquet(f"{path}/segments")
    # One row for each part: as many as the write had tasks.
    sizes = docs.sparkSession.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first")).write.parquet(f"{path}/parts")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.parquet(f"{path}/parts")
    return spark.read.parquet(f"{path}/segments").join(broadcast_if_small(parts), "part").withColumn("first", F.col("first") + F.col("before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of each document that ``write_tokens`` stored.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sizes = batch.column(2)[k].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = Codes(batch.column(3)[k].as_py()).all().astype("<u4")
                bounds = np.concatenate([[0], ends]) * 4
                blob = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[k].values, pa.array(batch.column(0)[k].as_py() + ends - sizes), pa.array(sizes), blob.cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"]
                )

    stored = _segments(spark, path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    return stored.select("first", "doc_ids", "doc_tokens", "codes").mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids binary")


def tokens_at(positions: DataFrame, path: str, *, position_col: str = "position") -> DataFrame:
    """position and id of each distinct position in the corpus, counted from 0; positions outside it are left out.

    Only the tokens asked for are decoded.
    """
    stored = _segments(positions.sparkSession, path)
    # Segments and positions meet by stretches of the corpus, and a segment covers few of them.
    size = F.lit(SEGMENT_TOKENS)
    covered = stored.select("part", "before", "first", "tokens", F.explode(F.sequence(F.floor(F.col("first") / size), F.floor((F.col("first") + F.col("tokens") - 1) / size))).alias("stretch"))
    asked = positions.select(F.col(position_col).cast("long").alias("position")).filter("position is not null").distinct().withColumn("stretch", F.floor(F.col("position") / size))
    placed = asked.join(covered, "stretch").filter("position >= first and position < first + tokens")

    def look_up(asked: pa.Table, stored: pa.Table) -> pa.Table:
        places = asked["position"].to_numpy()
        if not len(places):
            return pa.table({"position": pa.array([], pa.int64()), "id": pa.array([], pa.int64())})
        ids = Codes(stored["codes"][0].as_py()).at(places - asked["first"][0].as_py())
        return pa.table({"position": places, "id": ids.astype(np.int64)})

    blobs = stored.select(F.col("part").alias("of"), F.col("before").alias("from"), "codes")
    # A group holds the distinct positions of one segment, so never more than its tokens.
    return placed.groupBy("part", "before").cogroup(blobs.groupBy("of", "from")).applyInArrow(look_up, "position long, id long")
