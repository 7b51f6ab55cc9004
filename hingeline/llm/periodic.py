"""Periodic runs: stretches of words that repeat with a fixed period, such as looping output or tiled templates.

A run is a stretch of words in which words one period apart are the same, which
no word beside it continues, and which holds the period at least twice.

Periods below ``DIRECT`` are found by comparing the text with itself at every
such lag.  Longer ones are found scale by scale, each for periods from a power
of two up to the next.  A scale hashes short sequences of words and marks the
smallest hash of every window.  A window and the same window one period later
hold the same words, so the places they mark lie exactly one period apart.
Equal marks at such a distance are seeds, and each seed is extended as far as
the words agree.

Inside a run of a much shorter period, marks would be as dense as that period.
So sequences within such a run are never marked.  The only longer runs that
this hides lie where two runs of one short period touch, and those follow from
the two runs' bounds.  So a text of n words has a number of seeds near n log n
at most, also if it is one word repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingeline.llm.words import Words, mix, sequence_codes, slices, span_codes

LEAST_WORDS = 12
DIRECT = 16
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0xD6E8FEB86659FD93)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _window(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of ``width`` values in a row, from each place on."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _agreement(code: Callable, total: int, one: np.ndarray, other: np.ndarray, longest: int, back: bool) -> np.ndarray:
    """How many words agree from two places on, or before them if ``back``."""
    far = np.zeros(len(one), np.int64)
    room = one if back else total - other
    step = 1 << int(longest).bit_length()
    while step:
        more = np.minimum(far + step, room)
        same = code(one - more, one) == code(other - more, other) if back else code(one, one + more) == code(other, other + more)
        far = np.where(same, more, far)
        step >>= 1
    return far


def _extended(code: Callable, total: int, place: np.ndarray, lag: np.ndarray, longest: int) -> np.ndarray:
    """Distinct runs (start, end, period) around places whose word recurs after ``lag``."""
    after = _agreement(code, total, place, place + lag, longest, False)
    before = _agreement(code, total, place, place + lag, longest, True)
    found = np.stack([place - before, place + after + lag, lag], axis=1)[before + after >= lag]
    return np.unique(found, axis=0)


def _direct(words: np.ndarray, lag: int, least: int) -> np.ndarray:
    """Runs of a short period, by comparing every word with the one ``lag`` later."""
    same = np.flatnonzero(words[lag:] == words[:-lag])
    if not len(same):
        return np.zeros((0, 3), np.int64)
    breaks = np.flatnonzero(np.diff(same) > 1)
    start, end = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)] + 1 + lag
    long = end - start >= max(least, 2 * lag)
    return np.stack([start[long], end[long], np.full(long.sum(), lag)], axis=1)


def _where_runs_touch(code: Callable, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of the longer runs that two touching runs of one period can form."""
    places, lags = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    one, other = runs[:-1], runs[1:]
    most = np.minimum(np.minimum(one[:, 1] - one[:, 0], other[:, 1] - other[:, 0]), (other[:, 1] - one[:, 0]) // 2)
    touch = (one[:, 2] == other[:, 2]) & (one[:, 1] >= other[:, 0]) & (most >= np.maximum(DIRECT, 4 * one[:, 2]))
    for i in np.flatnonzero(touch).tolist():
        (a, _, period), (b, *_) = one[i].tolist(), other[i].tolist()
        turns = b + np.arange(period)
        fits = turns[code(turns, turns + period) == code(np.array([a]), np.array([a + period]))]
        if len(fits):
            lag = np.arange((int(fits[0]) - a) % period, int(most[i]) + 1, period)
            lag = lag[lag >= DIRECT]
            lags.append(lag)
            places.append(np.maximum(a, b - lag))
    return np.concatenate(places), np.concatenate(lags)


def _seeds(code: Callable, places: np.ndarray, runs: np.ndarray, total: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags, from ``scale`` up to twice that, at which equal sequences are the smallest of their windows."""
    size = scale // 2
    hashes = code(places, np.minimum(places + size, total))
    inside = runs[(2 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    if len(inside):
        cover = np.bincount(inside[:, 0], minlength=total + 1) - np.bincount(inside[:, 1] - size + 1, minlength=total + 1)
        hashes[np.cumsum(cover)[places] > 0] = _NEVER
    width = scale - size + 1
    smallest = _window(np.minimum, hashes, width)
    edge = np.zeros(width - 1, np.uint64)
    marked = np.flatnonzero((hashes == _window(np.maximum, np.concatenate([edge, smallest, edge]), width)) & (hashes != _NEVER))
    marked = marked[np.argsort(hashes[marked], kind="stable")]
    value, place = hashes[marked], places[marked]
    found, lags, ahead = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    while ahead < len(place):
        lag = place[ahead:] - place[:-ahead]
        near = (value[ahead:] == value[:-ahead]) & (lag < 2 * scale)
        if not near.any():
            break
        near &= lag >= scale
        found.append(place[:-ahead][near])
        lags.append(lag[near])
        ahead += 1
    return np.concatenate(found), np.concatenate(lags)


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``least`` words or more in a batch of texts: each one's text, and its start, length and period in words.

    ``words`` holds a code for each word, text by text; ``first`` is where each text begins (one more entry than texts).
    """
    sizes = np.diff(first)
    begin = first[:-1] + np.arange(len(sizes))
    total = len(words) + len(sizes)
    # A code of its own between two texts ends every run there.
    line = mix(np.arange(total, dtype=np.uint64) + _ODD)
    line[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)] = words
    code, longest = sequence_codes(line), int(sizes.max(initial=0))
    shortest = min(least, DIRECT // 2)
    found = np.concatenate([np.zeros((0, 3), np.int64), *(_direct(line, lag, shortest) for lag in range(1, min(DIRECT, longest // 2 + 1)))])
    new, scale = found, DIRECT
    while len(new) or 2 * scale <= longest:
        touching = _where_runs_touch(code, new)
        if len(touching[0]):
            found = np.concatenate([found, _extended(code, total, *touching, longest)])
        if 2 * scale > longest:
            break
        long = np.flatnonzero(sizes >= 2 * scale)
        places = np.arange(sizes[long].sum()) + np.repeat(begin[long] - np.cumsum(sizes[long]) + sizes[long], sizes[long])
        new = _extended(code, total, *_seeds(code, places, found, total, scale), longest)
        found, scale = np.concatenate([found, new]), 2 * scale
    found = found[found[:, 1] - found[:, 0] >= least]
    # A run is found at multiples of its period too; the smallest counts.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    other = np.ones(len(found), bool)
    other[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[other]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    text = np.searchsorted(begin, found[:, 0], "right") - 1
    return text, np.stack([found[:, 0] - begin[text], found[:, 1] - found[:, 0], found[:, 2]], axis=1)


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between."""
    data, size = words.raw.copy(), len(words.raw)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    start, end = words.start[keep], words.end[keep].copy()
    goes_on = np.zeros(len(text), bool)
    goes_on[:-1] = text[1:] == text[:-1]
    data[end[goes_on]] = 32
    end[goes_on] += 1
    edges = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    lengths = np.bincount(text, end - start, len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    kept = data[np.cumsum(edges[:-1]) > 0]
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(kept)).cast(pa.string())


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """doc_id, runs and collapsed of each row.

    ``runs`` lists every run of at least ``least`` words by start, then period:
    its first word's number from 0, its length and its smallest period, all in
    words.  ``collapsed`` is the text with only the first period of each run, one
    space between words.  A null or empty text has no runs and an empty
    ``collapsed``.  Repeated rows are treated each on its own.  Words are
    compared by 64-bit codes, upper and lower case apart.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1, 2 << 20)):
            words = Words(batch.column(1), codes=False)
            text, runs = find_runs(span_codes(words.raw, words.start, words.end), words.first, least)
            start, length, period = runs.T
            begin = words.first[text] + start
            cover = np.bincount(begin + period, minlength=len(words.start) + 1) - np.bincount(begin + length, minlength=len(words.start) + 1)
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (start, length, period)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), fields), _joined(words, np.cumsum(cover[:-1]) == 0)], names=["doc_id", "runs", "collapsed"]
            )

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"doc_id {kind}, runs {RUNS}, collapsed string")
