"""Score the quality of texts with a generalised additive model that has pairwise interactions.

The model is a sum of lookup tables: one per feature, indexed by the bin of its
value, and some per pair of features.  Shallow trees are boosted in cycles, one
feature after another, each on what the sum so far leaves unexplained, and are
added into the table of their feature.  The pairs that explain most of the rest
are then boosted in the same way.  A text is scored by adding up its bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hingeline.functions.sizing import broadcast_if_small
from hingeline.llm.words import Words, mix, slices

SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
CYCLES = 120
PAIRS = 8
RATE = 0.1
_SMOOTH = 5.0

FEATURES = [
    "words", "letters", "capitals", "digits", "marks", "space", "feeds", "beyond_ascii", "word_length", "long_words", "short_words",
    "distinct_words", "top_word", "distinct_pairs", "marked_words", "capital_words", "distinct_lines", "line_words", "symbols", "sentence_words",
]


def _share(count: np.ndarray, of: np.ndarray) -> np.ndarray:
    return count / np.maximum(of, 1)


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text, from its whole length; null counts as empty."""
    found = Words(texts)
    n, sizes = len(texts), np.diff(found.offsets)
    raw = found.raw

    def bytes_in(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(total[found.offsets])

    words = np.diff(found.first)
    doc = np.repeat(np.arange(n), words)
    length = found.end - found.start

    def words_in(mask: np.ndarray) -> np.ndarray:
        return np.bincount(doc[mask], minlength=n)

    def distinct(codes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many different codes each text has, and how often it has its most frequent one."""
        _, at, count = np.unique(mix(of.astype(np.uint64) + np.uint64(1)) ^ codes, return_index=True, return_counts=True)
        top = np.zeros(n, np.int64)
        np.maximum.at(top, of[at], count)
        return np.bincount(of[at], minlength=n), top

    letters, feeds = bytes_in(((found.data >= 97) & (found.data <= 122)) | (raw >= 128)), bytes_in(raw == 10)
    marks = bytes_in(np.isin(raw, np.frombuffer(b".,;:!?'\"()-", np.uint8)))
    symbols = bytes_in(np.isin(raw, np.frombuffer(b"|<>{}[]#$%&*+/=@\\^_~`", np.uint8)))
    last = found.data[np.maximum(found.end - 1, 0)] if len(doc) else np.zeros(0, np.uint8)
    first = raw[found.start] if len(doc) else np.zeros(0, np.uint8)
    kinds, top = distinct(found.code, doc)
    inner = doc[1:] == doc[:-1]
    pairs, _ = distinct((mix(found.code[:-1]) + found.code[1:])[inner], doc[1:][inner])
    # A line's code is the sum over its words, each by its place in the line.
    line = np.searchsorted(np.flatnonzero(raw == 10), found.start) if len(doc) else np.zeros(0, np.int64)
    begin = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | ~inner)) if len(doc) else np.zeros(0, np.int64)
    place = np.arange(len(doc)) - np.repeat(begin, np.diff(np.append(begin, len(doc))))
    lines = np.add.reduceat(mix(found.code + place.astype(np.uint64)), begin) if len(doc) else np.zeros(0, np.uint64)
    line_kinds, _ = distinct(lines, doc[begin])
    line_count = np.bincount(doc[begin], minlength=n)
    ends = words_in(np.isin(last, np.frombuffer(b".!?", np.uint8)))
    return np.column_stack([
        np.log1p(words), _share(letters, sizes), _share(bytes_in((raw >= 65) & (raw <= 90)), letters), _share(bytes_in((raw >= 48) & (raw <= 57)), sizes),
        _share(marks, sizes), _share(sizes - np.bincount(doc, length, n), sizes), _share(feeds, sizes), _share(bytes_in(raw >= 128), sizes),
        _share(np.bincount(doc, length, n), words), _share(words_in(length >= 12), words), _share(words_in(length <= 3), words),
        _share(kinds, words), _share(top, words), _share(pairs, words - 1), _share(words_in(np.isin(last, np.frombuffer(b".,;:!?", np.uint8))), words),
        _share(words_in((first >= 65) & (first <= 90)), words), _share(line_kinds, line_count), _share(words, line_count), _share(symbols, sizes), _share(words, ends),
    ])


def _leaf(g: np.ndarray, h: np.ndarray) -> float:
    return g.sum() / (h.sum() + _SMOOTH)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins into two leaves."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    gain = left_g**2 / (left_h + _SMOOTH) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + _SMOOTH) - g.sum() ** 2 / (h.sum() + _SMOOTH)
    best = int(gain.argmax())
    return float(gain[best]), best + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The value of every bin under a tree of the given depth, from the sums of gradients and curvatures in the bins."""
    gain, cut = _split(g, h) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), _leaf(g, h))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts a grid of bins along one side and each half along the other."""
    best = (0.0, np.zeros(g.shape))
    for turn in (False, True):
        a, b = (g.T, h.T) if turn else (g, h)
        for cut in range(1, len(a)):
            gain, values = -a.sum() ** 2 / (b.sum() + _SMOOTH), np.empty(a.shape)
            for rows in (slice(0, cut), slice(cut, None)):
                x, y = a[rows].sum(axis=0), b[rows].sum(axis=0)
                more, at = _split(x, y)
                gain += more + x.sum() ** 2 / (y.sum() + _SMOOTH)
                values[rows, :at], values[rows, at:] = _leaf(x[:at], y[:at]), _leaf(x[at:], y[at:])
            if gain > best[0]:
                best = (gain, values.T if turn else values)
    return best


@dataclass
class AdditiveModel:
    """``base`` plus one table per feature plus one per pair, all in log-odds."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.base + sum(self.tables[k, b[:, k]] for k in range(b.shape[1]))
        for (i, j), table in self.pairs.items():
            total = total + table[b[:, i] * PAIR_BINS // BINS, b[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learns to tell rows with ``y`` 1 from those with 0; without rows every score is a half."""
    edges = [np.unique(np.quantile(x[:, k], np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0) for k in range(len(FEATURES))]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((len(FEATURES), BINS)))
    if not len(x):
        return model
    b, total = model.bins(x), np.full(len(x), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(CYCLES):
        for k in range(len(FEATURES)):
            g, h = slopes()
            step = RATE * _tree(np.bincount(b[:, k], g, BINS), np.bincount(b[:, k], h, BINS))
            model.tables[k] += step
            total += step[b[:, k]]
    coarse, side = b * PAIR_BINS // BINS, (PAIR_BINS, PAIR_BINS)

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        cell, (g, h) = coarse[:, i] * PAIR_BINS + coarse[:, j], slopes()
        return _pair_tree(*(np.bincount(cell, v, PAIR_BINS**2).reshape(side) for v in (g, h)))

    gains = sorted(((pair_tree(i, j)[0], i, j) for i in range(len(FEATURES)) for j in range(i)), reverse=True)
    for _ in range(CYCLES // 4):
        for _, i, j in gains[:PAIRS]:
            step = RATE * pair_tree(i, j)[1]
            model.pairs[i, j] = model.pairs.get((i, j), 0) + step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def learn(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fits the model on about ``sample_rows`` labelled documents, chosen by a hash of their id, or on all if there are fewer."""
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropna()
    share = min(1.0, sample_rows / max(1, known.count()))
    some = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < share * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 4 << 20):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(features(part.column(1))), pa.list_(pa.float64()))], names=["label", "x"])

    rows = docs.join(broadcast_if_small(some), F.col(id_col) == F.col("_id")).select("_label", text_col).mapInArrow(run, "label double, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, rows["label"].to_numpy())


def score(docs: DataFrame, model: AdditiveModel, *keep: Column | str, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of each document and its score from 0 to 1; empty and null texts are scored like any other."""
    kept = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = kept.drop("_text").schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1, 4 << 20):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(model.scores(features(part.column(part.num_columns - 1))))], names=schema.names)

    return kept.mapInArrow(run, schema)
