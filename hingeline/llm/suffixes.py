"""Sort the suffixes of a sequence in linear time, by groups of equal Lyndon prefixes.

A Lyndon word is smaller than each of its own proper suffixes.  Suffixes with the
same longest Lyndon prefix form a group.  Groups are completed from the greatest
down: each suffix in a complete group lengthens the prefix of the closest earlier
suffix that is smaller, which lifts that one into a greater group.  One pass from
the smallest suffix up then gives every suffix its place within its group.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Each suffix's group and closest earlier smaller suffix (-1: none), and each group's first rank; the empty suffix has rank 0 and group -1."""
    n = len(symbols)
    _, kind, count = np.unique(symbols, return_inverse=True, return_counts=True)
    members = [m.tolist() for m in np.split(np.argsort(kind, kind="stable"), np.cumsum(count)[:-1])]
    group, size, rank = [*kind.tolist(), -1], count.tolist(), [0] * len(count)
    above, below = list(range(1, len(count) + 1)), list(range(-1, len(count) - 1))
    places = list(range(-1, n + 2))
    before, after = places[: n + 1], places[2:]  # neighbours among the suffixes of incomplete groups

    def lift(suffixes: list[int], old: int) -> None:
        """Makes ``suffixes`` of group ``old`` a group of their own, right above it."""
        new, up = len(size), above[old]
        for s in suffixes:
            group[s] = new
        size[old] -= len(suffixes)
        size.append(len(suffixes))
        members.append(suffixes)
        rank.append(0)
        above.append(up)
        below.append(old)
        above[old] = below[up] = new

    g, free = len(count) - 1, n + 1
    while g >= 0:
        free -= size[g]
        rank[g] = free
        parents = []
        for i in members[g] if size[g] else ():
            if group[i] == g:
                p, q = before[i], after[i]
                after[p], before[q] = q, p
                parents.append(p)
        members[g] = None
        if len(parents) == 1:
            old = group[parents[0]]
            if old >= 0 and size[old] > 1:
                lift(parents, old)
        elif parents:
            alike: dict[tuple[int, int], list[int]] = {}
            for p, times in Counter(parents).items():
                if p >= 0:
                    alike.setdefault((times, group[p]), []).append(p)
            for times, old in sorted(alike, reverse=True):
                lift(alike[times, old], old)
        g = below[g]
    return group, before, rank


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``symbols`` begin, smallest first; a suffix is greater than its own beginnings."""
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    group, smaller, rank = lyndon_groups(symbols)
    order = [n] * (n + 1)
    for s in order:  # a place is filled before the loop comes to it
        i = s - 1
        g = group[i]
        while g >= 0:
            order[rank[g]] = i
            rank[g] += 1
            group[i] = -1
            i = smaller[i]
            g = group[i]
    return np.array(order[1:])
