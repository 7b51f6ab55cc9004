"""Find benchmark items that occur in documents, with a few errors allowed.

An item of m characters may differ from its copy by k edits.  Cut into k + 1
pieces, at least one piece must then occur unchanged, so an automaton over all
pieces finds every candidate, and Myers' bit-parallel edit distance over the
text around the hit decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingeline.functions.sizing import broadcast_if_small
from hingeline.session import written

ERROR_SHARE = 0.05
BLOCK_CHARS = 4_000_000

#: A-Z as a-z and every white-space byte as a space, byte for byte, so that positions stay.
_FOLD = bytes(32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fold(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).decode("utf-8", "surrogatepass")


def best_end(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Fewest edits of ``pattern`` against any stretch of ``text``, and the first end of such a stretch; None above the budget."""
    m, ones = len(pattern), (1 << len(pattern)) - 1
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best = ones, 0, m, (min(m, budget + 1), 0)
    last = 1 << (m - 1)
    for j, c in enumerate(text):
        eq = where.get(c, 0)
        across = (((eq & up) + up) ^ up) | eq | down
        more, less = down | ~(across | up) & ones, up & across
        if more & last:
            score += 1
        elif less & last:
            score -= 1
        more, less = more << 1 & ones, less << 1 & ones
        up, down = less | ~(across | more) & ones, more & across
        if score < best[0]:
            best = (score, j + 1)
    return best if best[0] <= budget else None


class ItemIndex:
    """An automaton over the pieces of folded items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = [(i, fold(t).strip()) for i, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(self.items):
            if text:
                parts = self.budget(text, error_share) + 1
                cuts = [len(text) * p // parts for p in range(parts + 1)]
                for a, b in zip(cuts, cuts[1:]):
                    pieces.setdefault(text[a:b], []).append((n, a))
        self.share = error_share
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    @staticmethod
    def budget(text: str, error_share: float) -> int:
        return int(len(text) * error_share)

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item id, errors, start and end of the best occurrence of each item in ``text``."""
        if not len(self.automaton):
            return
        text = fold(text)
        windows: dict[int, list[list[int]]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for n, at in places:
                begin = end + 1 - size - at
                spans = windows.setdefault(n, [])
                k = self.budget(self.items[n][1], self.share)
                if spans and spans[-1][0] <= begin <= spans[-1][1] + k:
                    spans[-1][1] = max(spans[-1][1], begin)
                else:
                    spans.append([begin, begin])
        for n, spans in windows.items():
            item_id, item = self.items[n]
            k = self.budget(item, self.share)
            best = None
            for low, high in spans:
                a, b = max(0, low - k), high + len(item) + k
                found = best_end(item, text[a:b], k if best is None else best[0] - 1)
                if found:
                    end = a + found[1]
                    back = best_end(item[::-1], text[a:end][::-1], found[0])
                    best = (found[0], end - back[1], end)
                    if not best[0]:
                        break
            if best:
                yield item_id, *best


def find_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    error_share: float = ERROR_SHARE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, errors, start, end (characters, end exclusive).

    An item may be changed by ``error_share`` of its length in edits; case and
    the kind of white space never count.  Of several occurrences the one with
    the fewest errors is given.  Null and empty texts and items match nothing.
    Repeated rows of documents give repeated rows; repeated items count once.
    Items are taken in blocks of at most ``block_chars`` characters (or one
    item), each of which is searched for in all documents.
    """
    known = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).filter(
        F.col("item_id").isNotNull() & (F.length(F.trim("text")) > 0)
    ).distinct()
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) * 2 if size > block_chars else 1
    kind = docs.schema[id_col].dataType.simpleString()
    item_kind = items.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, errors int, start int, end int"
    texts = docs.select(F.col(id_col), F.col(text_col))

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, error_share)
            for batch in batches:
                rows = [(i, *found) for i, text in zip(batch.column(0), batch.column(1)) if text.is_valid for found in index.matches(text.as_py())]
                columns = list(zip(*rows)) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.as_py() for x in columns[0]], batch.schema[0].type), pa.array(columns[1], None if rows else pa.int64()), *(pa.array(c, pa.int32()) for c in columns[2:])],
                    names=["doc_id", "item_id", "errors", "start", "end"],
                )

        return texts.mapInArrow(run, schema)

    found = []
    for b in range(blocks):
        rows = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        found.append(search([(r[0], r[1]) for r in rows]))
    return reduce(DataFrame.unionAll, found)


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which no item was found; those with a null doc_id stay."""
    leaks = written(find_items(docs, items, **options).select(F.col("doc_id").alias("_leak")).distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks), F.col(options.get("id_col", "doc_id")) == F.col("_leak"), "left_anti")
