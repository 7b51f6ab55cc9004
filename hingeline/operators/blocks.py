"""Training rows packed into blocks, for loops that pass over them many times.

A block holds up to ``BLOCK_ROWS`` rows of one configuration as plain arrays, so a
pass hands it to NumPy without touching single rows.  Rows that lie close together
share a block.  Tasks have equal work, and few of them hold rows of the same
configuration.  A Gaussian
kernel is then evaluated only at landmarks near the block: at all others its
values are below 1e-21, less than the rounding of the sums that they would enter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingeline.functions.sizing import groups
from hingeline.operators.mapping import kernel_parts, kernel_work, reach

BLOCK_ROWS = 2048
# Rows of a block where it doesn't matter how close they lie.
LONG_BLOCK_ROWS = 16_384
# Rows that a task sorts into blocks at a time, and the values that they may hold.
SORTED_ROWS, SORTED_VALUES = 1 << 18, 1 << 22
# Rows of a task: at least the first number even if cores stay idle, at most the second.
TASK_ROWS = (20_000, 1_000_000)
# Nanoseconds that a task's rows may take in a pass, which also bounds the bytes it holds.  Starting a task takes about 50 million.
TASK_WORK = 3e8
# Nanoseconds of a row about which nothing is known.
DEFAULT_WORK = 1200.0


def mapper_groups(config_ids, mappers: dict | None) -> list[list[int]]:
    """Configurations in groups whose landmarks are few enough to travel together."""
    return groups({int(c): int(mappers[c][1].size) if mappers and c in mappers else 0 for c in config_ids})


def close_together(x: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """``rows`` of ``x`` in groups of at most ``BLOCK_ROWS``, halved along their widest coordinate."""
    if len(rows) <= BLOCK_ROWS:
        return [rows]
    some, half = x[rows], len(rows) // 2
    low, high = reach(some)
    order = np.argpartition(some[:, (high - low).argmax()], half)
    return close_together(x, rows[order[:half]]) + close_together(x, rows[order[half:]])


def row_work(width: int, mapper: tuple | None = None) -> float:
    """About how many nanoseconds a pass takes for a row of ``width`` values, to be mapped by ``mapper`` if there is one."""
    return 32.0 * (width + 1) + (kernel_work(mapper) if mapper else 0.0)


def near_rows(mappers: dict[int, tuple]) -> set[int]:
    """The configurations whose kernel leaves out landmarks far from a block."""
    return {c for c, m in mappers.items() if isinstance(m[0], str) and m[0] == "gaussian"}


def task_count(n: int, work: float, cores: int) -> int:
    """In how many tasks to pass over ``n`` rows that take ``work`` nanoseconds together."""
    least = max(n / TASK_ROWS[1], work / TASK_WORK)
    return max(1, min(cores * math.ceil(least / cores), n // TASK_ROWS[0]))


def packed(rows: DataFrame, config_ids, n: int, work: dict[int, float] | None = None, stored: dict[int, tuple] | None = None,
           near: set[int] | None = None) -> DataFrame:
    """The ``n`` rows (config_id, fold, class, x) of some configurations as cached blocks.

    All rows of a configuration must have the same width.  ``work`` says how much
    of a pass each configuration takes, in nanoseconds (by default all take the same), and tasks
    get equal parts of it.  A ``point_id``, if there is one, spreads rows that are
    equal in everything else over several tasks.  ``stored`` has the mappers of
    configurations whose blocks shall hold kernel rows instead of coordinates.
    ``near`` names those whose rows shall share a block with rows close to them (by default all).
    """
    stored = stored or {}

    def pack(batches):
        import pyarrow as pa

        def blocks(c: int, parts: list) -> pa.RecordBatch:
            fold, cls, x = (np.concatenate(p) for p in zip(*parts))
            if near is None or c in near:
                cells = close_together(x, np.arange(len(x)))
            else:
                cells = [slice(k, k + LONG_BLOCK_ROWS) for k in range(0, len(x), LONG_BLOCK_ROWS)]
            if c in stored:
                x = np.concatenate([k.copy() for _, _, k in kernel_parts(stored[c], x)])
            return pa.RecordBatch.from_arrays(
                [pa.array([c] * len(cells), pa.int64()), pa.array([len(fold[k]) for k in cells], pa.int32()),
                 *(pa.array([v[k].tobytes() for k in cells], pa.binary()) for v in (fold, cls, x))], names=["config_id", "n", "fold", "class", "x"])

        held, parts, count = None, [], 0
        for b in batches:
            if b.num_rows == 0:
                continue
            cid, fold, cls = (b.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            off, flat = b.column(3).offsets.to_numpy(), b.column(3).values.to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(cid)) + 1).tolist(), len(cid)]
            for s, e in zip(cuts, cuts[1:]):
                x = flat[off[s]:off[e]].reshape(e - s, -1).astype("<f8")
                width = len(stored[int(cid[s])][1]) if int(cid[s]) in stored else x.shape[1]
                if parts and (held != cid[s] or count + e - s > SORTED_ROWS or (count + e - s) * width > SORTED_VALUES):
                    yield blocks(held, parts)
                    parts, count = [], 0
                held, count = int(cid[s]), count + e - s
                parts.append((fold[s:e].astype("<i4"), cls[s:e].astype("<i4"), x))
        if parts:
            yield blocks(held, parts)

    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = task_count(n, sum(work[c] for c in config_ids) if work else n * DEFAULT_WORK, cores)
    ids = [int(c) for c in config_ids]
    part = np.array([work[c] if work else 1.0 for c in ids])
    part = part / part.sum() * tasks
    # Configurations lie one after the other on a line, cut into tasks; a configuration's rows spread evenly over its stretch.
    places = rows.sparkSession.createDataFrame(list(zip(ids, (np.cumsum(part) - part).tolist(), part.tolist())), "config_id bigint, _from double, _part double")
    # Numbers are compared more quickly than arrays, so these come last.
    order = ["config_id"] + ["point_id"] * ("point_id" in rows.columns) + ["x"]
    spread = F.pmod(F.xxhash64(*order), F.lit(1 << 20)) / (1 << 20)
    task = F.least(F.floor(F.col("_from") + F.col("_part") * spread), F.lit(tasks - 1)).cast("int")
    some = rows.join(F.broadcast(places), "config_id").repartitionById(tasks, task).sortWithinPartitions(*order)
    return some.select("config_id", "fold", "class", "x").mapInArrow(
        pack, "config_id bigint, n int, fold binary, class binary, x binary").persist(StorageLevel.MEMORY_AND_DISK)


def block_sums(blocks: DataFrame, weights: dict[int, np.ndarray], mappers: dict, value: Callable) -> dict[int, np.ndarray]:
    """One pass over blocks: per configuration, the sums of ``x.T @ m``, row by row, and then of ``more``.

    ``value(config_id, scores, fold, cls)`` gives ``(m, more)`` for some rows, whose
    ``scores`` are ``x @ weights``; ``m`` is None where only the list ``more`` is asked for.
    ``mappers`` names configurations whose rows are coordinates to be mapped to kernel rows.
    Tasks add up their blocks and Spark adds up the tasks, so the driver gets one
    vector for each configuration.
    """
    out = {}
    for some in mapper_groups(weights, mappers):
        here, kernels = {c: weights[c] for c in some}, {c: m for c, m in mappers.items() if c in some}

        def partial(batches, here=here, kernels=kernels):
            import pyarrow as pa

            held: dict[int, list] = {}
            for c, fold, cls, x in _blocks(batches, here):
                w = here[c]
                for rows, near, k in kernel_parts(kernels[c], x) if c in kernels else [(slice(None), slice(None), x)]:
                    m, more = value(c, k @ w[near], fold[rows], cls[rows])
                    total = held.setdefault(c, [np.zeros(w.shape if m is not None else 0), np.zeros(len(more))])
                    if m is not None:
                        total[0][near] += k.T @ m
                    total[1] = total[1] + more
            sums = [np.append(g.ravel(), more).tolist() for g, more in held.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), pa.array(sums, pa.list_(pa.float64()))], names=["config_id", "v"])

        total = blocks.where(F.col("config_id").isin(some)).mapInArrow(partial, "config_id bigint, v array<double>").groupBy("config_id").agg(Summarizer.sum(array_to_vector("v")).alias("v"))
        out |= {r[0]: np.array(r[1]) for r in total.select("config_id", vector_to_array("v")).collect()}
    return out


def _blocks(batches, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Configuration, folds, classes and rows of each block of the ``wanted`` configurations."""
    for b in batches:
        for i, (c, n) in enumerate(zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            if c in wanted:
                fold, cls, x = (np.frombuffer(b.column(k)[i].as_buffer(), t) for k, t in ((2, "<i4"), (3, "<i4"), (4, "<f8")))
                yield c, fold, cls, x.reshape(n, -1)
