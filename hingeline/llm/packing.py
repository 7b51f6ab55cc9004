"""Tokenise documents and pack them into training sequences with a controlled mixture of sources.

``token_pieces`` turns each document into token ids, ends it with an end id
and cuts it into pieces no longer than a sequence.  ``pack`` places every piece
in exactly one sequence.

Every source is a queue of pieces served by deficit round-robin.  One round
fills one window of sequences.  In each round a source earns its share of the
window's tokens, and sends the pieces that its credit covers; what it could
not spend is carried to the next round.  A queue that is never empty has sent
all pieces that end at or before ``rounds * quantum`` tokens, so the round of a
piece follows from the running total of its queue, and windows can be filled
independently of each other on any number of executors.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hingeline.llm.units import JoinedIds, known_units
from hingeline.llm.words import slices, span_codes, text_bytes
from hingeline.session import written

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 256
END_ID = 1


@lru_cache(1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _special(tokenizer: Tokenizer, raw: bytes, cuts: np.ndarray) -> np.ndarray:
    """Which stretches hold the string of a special token; it has an id of its own, and no white space inside."""
    found = np.zeros(len(cuts) - 1, bool)
    for token in tokenizer.get_added_tokens_decoder().values():
        at = raw.find(name := token.content.encode())
        while at >= 0:
            found[np.searchsorted(cuts, at, "right") - 1] = True
            at = raw.find(name, at + 1)
    return found


def _cut_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a text can be cut without changing its byte-level BPE ids, and which of the stretches between are plain.

    The tokenizer's pattern never joins a visible character with white space
    after it.  So a single space between visible characters begins a new
    token, and a single line feed there is one.  Bytes that could belong to
    other white space are not taken as visible.  A plain stretch is visible
    characters with at most a space before them.
    """
    n = len(data)
    visible = np.zeros(n + 2, bool)
    visible[1:-1] = (data > 32) & (data < 127)
    pair = np.flatnonzero(data[:-1] == 0xC3) + 1
    visible[pair] = visible[pair + 1] = True
    alone = visible[:-2] & visible[2:]
    cut = np.zeros(n + 1, bool)
    feeds = np.flatnonzero(alone & (data == 10))
    cut[:n] = alone & (data == 32)
    cut[feeds] = cut[feeds + 1] = cut[offsets] = True
    cuts = np.flatnonzero(cut)
    odd = np.concatenate([[0], np.cumsum(~visible[1:-1], dtype=np.int32)])
    begin = cuts[:-1] + (data[cuts[:-1]] == 32)
    return cuts, (odd[cuts[1:]] == odd[begin]) & (begin < cuts[1:])


def _encode_units(tokenizer: Tokenizer, units: list[bytes], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all units end to end, the plain ones first, and how many each unit has; plain units are encoded many at a time, one to a line."""
    feed = tokenizer.encode("\n", add_special_tokens=False).ids[0]
    sizes, found = np.zeros(len(units), dtype=np.int64), [np.zeros(0, np.uint32)]
    simple = np.flatnonzero(plain)
    for at in range(0, len(simple), 2000):
        block = simple[at : at + 2000]
        lines = b"\n".join([units[i] for i in block.tolist()]).decode()
        ids = np.array(tokenizer.encode(lines, add_special_tokens=False).ids, dtype=np.uint32)
        ends = np.append(np.flatnonzero(ids == feed), len(ids))
        if len(ends) != len(block):
            raise ValueError("The tokenizer joins line feeds with other characters; it isn't a byte-level BPE.")
        sizes[block] = np.diff(ends, prepend=-1) - 1
        found.append(ids[ids != feed])
    rest = np.flatnonzero(~plain)
    for i, e in zip(rest, tokenizer.encode_batch([units[i].decode() for i in rest], add_special_tokens=False)):
        sizes[i] = len(e.ids)
        found.append(np.array(e.ids, dtype=np.uint32))
    return np.concatenate(found), sizes


class EncodedTexts(JoinedIds):
    """Token ids of a batch of texts; each distinct stretch between safe cut points is encoded once."""

    def __init__(self, texts: pa.Array, path: str):
        data, offsets = text_bytes(texts)
        cuts, plain = _cut_points(data, offsets)
        codes, first, unit = np.unique(span_codes(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        units = known_units(path)
        units.make_room()
        new = np.flatnonzero(~units.known(codes))
        if len(new):
            raw = data.tobytes()
            plain &= ~_special(_tokenizer(path), raw, cuts)
            new = new[np.argsort(~plain[first[new]], kind="stable")]
            at = first[new]
            flat, sizes = _encode_units(_tokenizer(path), [raw[a:b] for a, b in zip(cuts[at].tolist(), cuts[at + 1].tolist())], plain[at])
            units.add(codes[new], np.cumsum(sizes) - sizes, sizes, flat)
        super().__init__(units, codes, unit, np.searchsorted(cuts[:-1], offsets))


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pieces of each document: doc_id, source, start, length, ids (little-endian unsigned 32-bit), doc_tokens.

    A null or empty text is one piece that holds the end id.  Repeated rows are
    separate documents.  ``tokenizer_path`` is a byte-level BPE file that every
    executor can read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            texts = EncodedTexts(batch.column(1), tokenizer_path)
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, firsts = texts.ids(at, at + part.num_rows, end_id)
                tokens = np.diff(firsts)
                pieces = -(-tokens // sequence_tokens)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence_tokens
                length = np.minimum(tokens[doc] - start, sequence_tokens)
                bounds = np.append(firsts[doc] + start, len(ids)) * 4
                blob = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), part.column(2).take(pa.array(doc)), pa.array(start), pa.array(length), blob.cast(pa.binary()), pa.array(tokens[doc])],
                    names=["doc_id", "source", "start", "length", "ids", "doc_tokens"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string"), F.col(source_col).cast("string")).mapInArrow(
        cut, f"doc_id {kind}, source string, start long, length long, ids binary, doc_tokens long"
    )


def running_total(df: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Adds the running total of ``value`` within each group, this row included.

    Rows are dealt by range of (group, order), so a group of any size spreads
    over many tasks; each task's rows then start from what earlier tasks hold.
    """
    df = written(df, "running-total")  # dealing by range reads its input twice
    sorted_rows = written(df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "running-total")
    sums = sorted_rows.groupBy("_part", group).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select(F.col("_part").alias("_p"), F.col(group).alias("_g"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sorted_rows.withColumn("_within", F.sum(value).over(within))
        .join(base, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
        .withColumn(out, F.col("_base") + F.col("_within"))
        .drop("_part", "_p", "_g", "_base", "_within")
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length, longest first, each into the fullest bin that has room."""
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    room: list[tuple[int, int]] = []
    used = 0
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, used
            used += 1
        bins[i], offsets[i] = b, capacity - left
        if left > lengths[i]:
            insort(room, (left - lengths[i], b))
    return bins, offsets


def pack(
    pieces: DataFrame,
    *,
    shares: dict[str, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """Adds sequence_id and offset to pieces that have doc_id, source, start and length; other columns stay.

    ``shares`` gives each source's part of every window; by default it is the
    source's part of all tokens, so every window mirrors the corpus and all
    queues end together.  With other shares, a source that runs dry leaves later
    windows shorter.  A source missing from ``shares`` keeps its natural part.
    Null sources form one queue.  The order within a queue is by a hash of
    doc_id, so that neighbours in the input are spread over windows.
    """
    window_tokens = sequence_tokens * window_sequences
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    placed = pieces.select(*names, F.xxhash64("doc_id").alias("_turn"))
    queued = running_total(placed, "source", ["_turn", "doc_id", "start"], "length", "_sent")
    totals = queued.groupBy("source").agg(F.max("_sent").alias("_total"))
    everything = totals.agg(F.sum("_total")).first()[0] or 1
    share: Column = F.col("_total") / F.lit(float(everything))
    if shares:
        given = F.create_map(*[F.lit(x) for kv in shares.items() for x in kv])
        share = F.coalesce(F.try_element_at(given, F.col("source")), share)
    quanta = totals.select(F.col("source").alias("_s"), (share * window_tokens).alias("_quantum"))
    turns = queued.join(quanta, F.col("source").eqNullSafe(F.col("_s"))).withColumn(
        "_window", F.ceil(F.col("_sent") / F.col("_quantum")).cast("long")
    )

    def fill(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column("length").to_pylist(), sequence_tokens)
        base = table.column("_window")[0].as_py() * (1 << 24)
        return table.select(names).append_column("sequence_id", pa.array([base + b for b in bins], pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))

    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return turns.select(*names, "_window").groupBy("_window").applyInArrow(fill, schema)
