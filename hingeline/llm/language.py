"""Language identification by unigram piece models, summed over all segmentations.

Every language has a probability for each piece of one fixed vocabulary.  A
word's probability is the sum, over all ways to cut it into pieces, of the
product of their probabilities; the forward algorithm gives it in one pass.  A
text's probability is the product over its words.

Piece probabilities are fitted by expectation maximisation on the word counts
of a bounded sample of labelled documents.  Scoring handles each distinct word
of a batch once, as array operations over all words of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hingeline.llm.words import Words, slices, span_codes

SAMPLE_DOCS = 1500
MAX_WORD = 40
UNKNOWN = "und"
_SMOOTH = 0.01


class Vocabulary:
    """Pieces as a table of byte transitions: ``step[state, byte]`` is the next state or 0, ``piece[state]`` the piece that ends there or -1.

    State 1 is the start.  Pieces are lower-cased, a leading space marks the
    begin of a word, and every single byte is a piece, so any word can be cut.
    """

    def __init__(self, pieces: list[bytes]):
        known = sorted({bytes([b]) for b in range(256)} | {p for p in pieces if p})
        self.size, self.longest = len(known), max(map(len, known))
        self.step = np.zeros((2 + sum(map(len, known)), 256), dtype=np.int32)
        ends, free = [], 2
        for p in known:
            state = 1
            for b in p:
                if not self.step[state, b]:
                    self.step[state, b] = free
                    free += 1
                state = self.step[state, b]
            ends.append(state)
        self.step = self.step[:free]
        self.piece = np.full(free, -1, dtype=np.int64)
        self.piece[ends] = np.arange(self.size)


def vocabulary_pieces(path: str) -> list[bytes]:
    """The lower-cased pieces of a sentencepiece model file, with a space for its word mark."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        model.id_to_piece(i).replace("▁", " ").encode().lower()
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


def _by_length(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of the words of each length and their bytes as a matrix, after a leading space."""
    sizes = end - start
    order = np.argsort(sizes, kind="stable")
    for n in np.unique(sizes):
        alike = order[np.searchsorted(sizes[order], n) : np.searchsorted(sizes[order], n, "right")]
        for at in range(0, len(alike), 20_000):
            some = alike[at : at + 20_000]
            yield some, np.concatenate([np.full((len(some), 1), 32, np.uint8), data[start[some][:, None] + np.arange(n)]], axis=1)


def _cuts(vocabulary: Vocabulary, text: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Every piece in every word: its begin, its end, the words that have it there, and the pieces."""
    n = text.shape[1]
    for i in range(n):
        rows, state = np.arange(len(text)), np.ones(len(text), np.int32)
        for j in range(i, min(n, i + vocabulary.longest)):
            state = vocabulary.step[state, text[rows, j]]
            alive = state > 0
            if not alive.all():
                rows, state = rows[alive], state[alive]
            if not len(rows):
                break
            piece = vocabulary.piece[state]
            real = piece >= 0
            yield i, j + 1, rows[real], piece[real]


def word_scores(vocabulary: Vocabulary, chances: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability in each language; words are at most ``MAX_WORD`` bytes long."""
    out = np.empty((len(start), chances.shape[1]))
    for some, text in _by_length(data, start, end):
        forward = np.zeros((text.shape[1] + 1, len(some), chances.shape[1]))
        forward[0] = 1
        for i, j, rows, piece in _cuts(vocabulary, text):
            forward[j, rows] += forward[i, rows] * chances[piece]
        out[some] = np.log(np.maximum(forward[-1], 1e-300))
    return out


def fit_chances(vocabulary: Vocabulary, words: list[bytes], counts: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Piece probabilities of each language (columns of ``counts``: how often it has each word) after some rounds of expectation maximisation."""
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    chances = np.full((vocabulary.size, counts.shape[1]), 1 / vocabulary.size)
    for _ in range(rounds):
        expected = np.full(chances.shape, _SMOOTH)
        for some, text in _by_length(data, ends - np.array([len(w) for w in words]), ends):
            pieces = list(_cuts(vocabulary, text))
            forward = np.zeros((text.shape[1] + 1, len(some), counts.shape[1]))
            backward = np.zeros_like(forward)
            forward[0] = backward[-1] = 1
            for i, j, rows, piece in pieces:
                forward[j, rows] += forward[i, rows] * chances[piece]
            for i, j, rows, piece in sorted(pieces, key=lambda p: -p[0]):
                backward[i, rows] += chances[piece] * backward[j, rows]
            weight = counts[some] / np.maximum(forward[-1], 1e-300)
            for i, j, rows, piece in pieces:
                share = forward[i, rows] * chances[piece] * backward[j, rows] * weight[rows]
                for k in range(counts.shape[1]):
                    expected[:, k] += np.bincount(piece, share[:, k], vocabulary.size)
        chances = expected / expected.sum(axis=0)
    return chances


def _parts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of the words, the longer ones in parts of ``MAX_WORD`` bytes, and the word each part is of."""
    parts = -(-(words.end - words.start) // MAX_WORD)
    word = np.repeat(np.arange(len(parts)), parts)
    start = words.start[word] + (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)) * MAX_WORD
    return start, np.minimum(start + MAX_WORD, words.end[word]), word


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    chances: np.ndarray
    vocabulary_path: str


def fit(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
) -> LanguageModel:
    """Learns from about ``sample_docs`` documents of each language, chosen by a hash of their id, or all if there are fewer."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), vocabulary_path)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / sizes[k]))])
    turn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            words = Words(batch.column(1), codes=False)
            start, end, word = _parts(words)
            doc = np.searchsorted(words.first, word, "right") - 1
            raw = words.data.tobytes()
            table = pa.table({"lang": batch.column(0).take(pa.array(doc)), "word": pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())})
            yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).rename_columns(["lang", "word", "n"]).to_batches()

    rows = (
        labelled.filter(turn < F.element_at(share, F.col("lang")))
        .select("lang", "text")
        .mapInArrow(count, "lang string, word binary, n long")
        .groupBy("word", "lang")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    words, at = np.unique(np.array(rows["word"].to_pylist(), dtype=object), return_inverse=True) if rows.num_rows else (np.zeros(0, object), np.zeros(0, int))
    counts = np.zeros((len(words), len(languages)))
    counts[at, np.searchsorted(languages, rows["lang"].to_pylist())] = rows["n"].to_numpy()
    prior = np.log(np.array([sizes[k] for k in languages]) / sum(sizes.values()))
    return LanguageModel(languages, prior, fit_chances(Vocabulary(vocabulary_pieces(vocabulary_path)), list(words), counts), vocabulary_path)


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; null for null texts."""
    return text.rlike(r"\p{L}")


def identify(docs: DataFrame, model: LanguageModel, *keep: Column | str, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of each document with lang_pred and score, the posterior probability of that language.

    Texts that are null or have no letter, and all texts when nothing was
    learned, get ``und`` and score 0.  Equal languages: the first by name.
    """
    kept = docs.select(*keep, F.when(has_letters(F.col(text_col)), F.col(text_col)).alias("_text"))
    schema = kept.drop("_text").schema.add("lang_pred", "string").add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        # Made for each task, so that no worker holds the table when the job has ended.
        vocabulary = Vocabulary(vocabulary_pieces(model.vocabulary_path)) if model.languages else None
        for batch in (part for whole in batches for part in slices(whole, whole.num_columns - 1)):
            texts = batch.column(batch.num_columns - 1)
            best, chance = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if model.languages and texts.null_count < len(texts):
                words = Words(texts)
                start, end, word = _parts(words)
                if len(start) > len(words.start):
                    words.first = np.searchsorted(word, words.first)
                    words.start, words.end = start, end
                    words.code = span_codes(words.data, start, end)
                _, first, at = np.unique(words.code, return_index=True, return_inverse=True)
                scores = word_scores(vocabulary, model.chances, words.data, words.start[first], words.end[first])
                doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
                total = np.stack([np.bincount(doc, scores[at, k], len(texts)) for k in range(len(model.languages))], axis=1) + model.prior
                share = np.exp(total - total.max(axis=1, keepdims=True))
                real = texts.is_valid().to_numpy(zero_copy_only=False)
                best[real] = share[real].argmax(axis=1)
                chance[real] = (1 / share.sum(axis=1))[real]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(chance)], names=schema.names
            )

    return kept.mapInArrow(score, schema)
