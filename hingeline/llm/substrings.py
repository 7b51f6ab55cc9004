"""Remove every stretch of text that occurs more than once in the corpus, to the byte.

A string of ``length`` bytes is judged through its anchor: of all shorter grams
in it, the one with the smallest code.  Equal strings have equal anchors at the
same place, so only strings whose anchor occurs again need a closer look.
Neighbouring strings mostly share an anchor; they are handled together as one
stretch.  Stretches that are equal as a whole repeat as a whole.  Where an
anchor has different stretches, which happens at the edges of copied text, one
of each kind is fetched and their suffixes are sorted: strings that begin two
neighbouring suffixes repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingeline.llm.suffixes import suffix_order
from hingeline.llm.words import code_sums, mix, slices, text_bytes
from hingeline.session import written

LENGTH = 200
GRAM = 64
CELL = 16
BUCKET_STRETCHES = 5_000
MAX_BROADCAST_ENTRIES = 2_000_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings that share an anchor: text, first and last begin of a string in it, code of the anchor and of the whole stretch."""
    sizes = np.diff(offsets)
    if not (sizes >= length).any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    code = code_sums(data)
    gram = min(GRAM, length)
    begins = np.arange(len(data) - gram + 1)
    grams = code(begins, begins + gram)
    lowest = _sliding_min((grams & ~np.uint64(0xFFFFFFFF)) | begins.astype(np.uint64), length - gram + 1)
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int8)
    long = sizes >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    first = np.ones(len(anchor), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first[offsets[:-1][long]] = True
    low = np.flatnonzero(first & inside)
    text = np.searchsorted(offsets, low, "right") - 1
    high = np.minimum(np.append(low[1:], len(anchor)) - 1, offsets[text + 1] - length)
    at = anchor[low]
    return text, low, high, grams[at], mix(code(low, high + length) + mix((at - low).astype(np.uint64)))


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _cells(data: np.ndarray, ends: np.ndarray, anchors: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cuts stretches into cells of up to ``CELL`` neighbouring strings, counted from the anchor.

    Gives the first and last begin in each cell, the begins between which it
    could lie, and numbers for equal middles (the bytes that every string of a
    cell has, with the anchor) and for equal cells.
    """
    code, gram = code_sums(data), min(GRAM, length)
    starts = np.append(0, ends[:-1])
    begin = np.arange(len(data) - gram + 1)
    hits = np.flatnonzero(code(begin, begin + gram) == np.repeat(anchors, ends - starts)[: len(begin)])
    at = hits[np.searchsorted(hits, starts)]
    lowest, highest = (starts - at) // CELL, (ends - length - at) // CELL
    counts = highest - lowest + 1
    stretch = np.repeat(np.arange(len(ends)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + lowest[stretch]
    low = at[stretch] + number * CELL
    high = low + CELL - 1
    first, last = np.maximum(low, starts[stretch]), np.minimum(high, ends[stretch] - length)
    place = mix(anchors[stretch] + mix(number.astype(np.uint64)))
    middle = np.unique(code(high, low + length) + place, return_inverse=True)[1]
    whole = np.unique(mix(code(first, last + length) + place) + (first - low).astype(np.uint64), return_inverse=True)[1]
    return first, last, low, high, middle, whole


def repeated(blobs: list[bytes], anchors: np.ndarray, length: int) -> list[list[int]]:
    """For each stretch, runs of begins (first, last, ...) of strings that occur in it or in another one again.

    Cells that are equal repeat as a whole.  Where cells have the same middle but
    differ around it, the middle becomes one symbol and the suffixes of all such
    cells are sorted, which brings equal strings together.
    """
    sizes = np.array([len(b) for b in blobs])
    data, ends = np.frombuffer(b"".join(blobs), np.uint8), np.cumsum(sizes)
    first, last, low, high, middle, whole = _cells(data, ends, anchors, length)
    marked = np.zeros(len(data) + 1, bool)
    often = np.bincount(whole)[whole]
    _, one = np.unique(whole, return_index=True)
    kinds = np.bincount(middle[one])
    for x, y in zip(first[often > 1].tolist(), last[often > 1].tolist()):
        marked[x : y + 1] = True

    one = one[kinds[middle[one]] > 1]
    first, last, low, high, middle = first[one], last[one], low[one], high[one], middle[one]
    left, right = high - first, last - low
    width = left + right + 2  # the middle and an end
    cell = np.repeat(np.arange(len(one)), width)
    place = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    beyond = place - left[cell]
    source = np.where(beyond < 0, first[cell] + place, low[cell] + length + beyond - 1)
    symbols = data[np.minimum(source, len(data) - 1)].astype(np.int64) + 1
    symbols = np.where(beyond == 0, 257 + middle[cell], np.where(place == width[cell] - 1, 0, symbols))
    order = suffix_order(symbols)
    same, padded = np.arange(1, len(order)), np.append(symbols, np.zeros(CELL, np.int64))
    for k in range(CELL):
        same = same[padded[order[same] + k] == padded[order[same - 1] + k]]
    found = np.concatenate([order[same], order[same - 1]])
    found = found[place[found] <= (last - first)[cell[found]]]
    marked[first[cell[found]] + place[found]] = True

    runs_first, runs_last = _runs(marked)
    blob = np.searchsorted(ends, runs_first, "right")
    out: list[list[int]] = [[] for _ in blobs]
    for b, x, y in zip(blob.tolist(), (runs_first - (ends - sizes)[blob]).tolist(), (runs_last - (ends - sizes)[blob]).tolist()):
        out[b] += [x, y]
    return out


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (key, spans) with runs that touch or overlap made one."""
    for batch in batches:
        sizes = np.diff(batch.column(1).offsets.to_numpy()) // 2
        row = np.repeat(np.arange(len(sizes)), sizes) << 32
        pairs = batch.column(1).flatten().to_numpy().reshape(-1, 2) + row[:, None]
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        last = np.maximum.accumulate(pairs[:, 1])
        first = np.append(True, pairs[1:, 0] > last[:-1] + 1)[: len(pairs)]
        ends = last[np.append(np.flatnonzero(first)[1:] - 1, len(pairs) - 1)] if len(pairs) else last
        spans = np.column_stack([pairs[first, 0], ends])
        offsets = 2 * np.searchsorted(spans[:, 0] >> 32, np.arange(len(sizes) + 1))
        values = pa.array((spans & 0xFFFFFFFF).ravel().astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)], names=["key", "spans"])


def _broadcast_lists(df: DataFrame, column: str) -> DataFrame:
    """``df`` to be broadcast if its lists are short enough in all, else as it is."""
    return F.broadcast(df) if (df.agg(F.sum(F.size(column) + 1)).first()[0] or 0) <= MAX_BROADCAST_ENTRIES else df


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """For each key of (key, text) with repeated strings: ``spans``, a list of the first and last begin of each run of them."""

    def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 2 << 20):
                data, offsets = text_bytes(part.column(1))
                text, low, high, anchor, whole = stretches(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), pa.array((low - offsets[text]).astype(np.int32)), pa.array((high - offsets[text]).astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["key", "low", "high", "anchor", "whole"],
                )

    listed = written(texts.mapInArrow(list_stretches, "key long, low int, high int, anchor long, whole long"), "stretches")
    anchors = listed.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("alike")).filter("n > 1")
    again = written(listed.join(anchors.select("anchor", "alike"), "anchor"), "repeated")

    # One of each kind of stretch, where an anchor has several kinds.
    kinds = again.filter("not alike").groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "low", "high")).alias("one"))
    kinds = written(kinds.select("anchor", "whole", "n", "one.*"), "kinds")
    buckets = max(1, -(-kinds.count() // BUCKET_STRETCHES))
    wanted = written(kinds.groupBy("key").agg(F.collect_list(F.struct("anchor", "whole", "low", "high")).alias("wanted")), "wanted")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[], [], []]
            for text, places in zip(batch.column(0), batch.column(1)):
                raw = text.as_py().encode()
                for w in places.as_py():
                    for column, value in zip(rows, (w["anchor"], w["whole"], raw[w["low"] : w["high"] + length])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, (pa.int64(), pa.int64(), pa.binary()))], names=["anchor", "whole", "bytes"])

    def compare(table: pa.Table) -> pa.Table:
        return pa.table({"anchor": table["anchor"], "whole": table["whole"], "runs": pa.array(repeated(table["bytes"].to_pylist(), table["anchor"].to_numpy().view(np.uint64), length), pa.list_(pa.int32()))})

    fetched = texts.join(_broadcast_lists(wanted, "wanted"), "key").select("text", "wanted").mapInArrow(fetch, "anchor long, whole long, bytes binary").dropDuplicates(["anchor", "whole"])
    runs = fetched.groupBy(F.pmod("anchor", F.lit(buckets))).applyInArrow(compare, "anchor long, whole long, runs array<int>")
    judged = kinds.select("anchor", "whole", "n").join(runs, ["anchor", "whole"])
    edges = again.filter("not alike").join(judged, ["anchor", "whole"]).select(
        "key", F.when(F.col("n") > 1, F.array("low", "high")).otherwise(F.transform("runs", lambda r: r + F.col("low"))).alias("spans")
    )
    whole = again.filter("alike").select("key", F.array("low", "high").alias("spans"))
    spans = whole.unionAll(edges).filter(F.size("spans") > 0).groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return spans.mapInArrow(_merged, "key long, spans array<int>")


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the remaining bytes, ``kept``, of each document.

    A byte goes if a string of ``length`` bytes that covers it also begins
    anywhere else, in this or another document; all copies go, the first too.
    Null texts count as empty.  Repeated rows are copies of each other.
    ``length`` is at least 16.
    """
    if length < CELL:
        raise ValueError(f"length must be at least {CELL}, not {length}")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    spans = written(repeated_spans(texts.select("key", "text"), length), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 2 << 20):
                data, offsets = text_bytes(part.column(1))
                gone = np.zeros(len(data) + 1, np.int32)
                found = part.column(2)
                edges = found.drop_null().flatten().to_numpy().reshape(-1, 2).astype(np.int64)
                sizes = np.array([len(s) // 2 if s.is_valid else 0 for s in found])
                base = np.repeat(offsets[:-1], sizes)
                np.add.at(gone, edges[:, 0] + base, 1)
                np.add.at(gone, edges[:, 1] + base + length, -1)
                gone = np.cumsum(gone[:-1]) > 0
                total = np.concatenate([[0], np.cumsum(gone)])
                begins = gone & ~np.append(False, gone[:-1])
                at = offsets[:-1][np.diff(offsets) > 0]
                begins[at] = gone[at]
                starts = np.concatenate([[0], np.cumsum(begins)])
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v.astype(np.int64)) for v in (np.diff(offsets), total[offsets[1:]] - total[offsets[:-1]], starts[offsets[1:]] - starts[offsets[:-1]])), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    marked = texts.join(_broadcast_lists(spans, "spans"), "key", "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
