"""Token ids of texts put together from stretches that were encoded before.

A tokenizer gives most stretches of a text, such as words, the same ids
wherever they stand.  So each process encodes a distinct stretch once and
copies its ids from then on.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


class KnownUnits:
    """Ids of the distinct stretches that this process has encoded, by their code; emptied beyond ``LIMIT`` of them."""

    LIMIT = 3_000_000

    def __init__(self) -> None:
        self.codes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def make_room(self) -> None:
        if len(self.codes) > self.LIMIT:
            self.__init__()

    def known(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.codes, codes)
        return (at < len(self.codes)) & (self.codes[np.minimum(at, len(self.codes) - 1)] == codes) if len(self.codes) else np.zeros(len(codes), bool)

    def add(self, codes: np.ndarray, begins: np.ndarray, sizes: np.ndarray, flat: np.ndarray) -> None:
        order = np.argsort(codes := np.concatenate([self.codes, codes]), kind="stable")
        self.codes, self.begins = codes[order], np.concatenate([self.begins, begins + len(self.flat)])[order]
        self.sizes, self.flat = np.concatenate([self.sizes, sizes])[order], np.concatenate([self.flat, flat])


@lru_cache(2)
def known_units(path: str) -> KnownUnits:
    """The stretches that this process has encoded with the tokenizer at ``path``."""
    return KnownUnits()


class JoinedIds:
    """Ids of texts that consist of known stretches.

    ``codes`` are the distinct stretches, ``unit`` the place there of every
    stretch of the texts, and ``first_unit`` where each text begins (one more entry
    than texts).
    """

    def __init__(self, units: KnownUnits, codes: np.ndarray, unit: np.ndarray, first_unit: np.ndarray):
        place = np.searchsorted(units.codes, codes)
        self.flat, self.sizes, self.begins = units.flat, units.sizes[place], units.begins[place]
        self.unit, self.first_unit = unit, first_unit

    def ids(self, start: int, stop: int, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts from ``start`` to ``stop`` end to end, ``end_id`` after each, and where each begins (one more entry than texts)."""
        bounds = self.first_unit[start : stop + 1]
        unit = self.unit[bounds[0] : bounds[-1]]
        lengths = self.sizes[unit]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        firsts = ends[bounds - bounds[0]] + np.arange(len(bounds))
        ids = np.full(ends[-1] + stop - start, end_id, dtype=np.uint32)
        keep = np.ones(len(ids), bool)
        keep[firsts[1:] - 1] = False
        ids[keep] = self.flat[np.arange(ends[-1]) + np.repeat(self.begins[unit] - ends[:-1], lengths)]
        return ids, firsts
