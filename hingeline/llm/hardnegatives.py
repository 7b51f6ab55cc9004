"""Hard negatives for contrastive training: rows of another class that lie nearly as close to an anchor as its positives.

Anchors are clustered by direction.  For every row, the angle to a cluster's
centre and the widest angle of its anchors bound the row's score with any of
them.  So one list of all rows, sorted by this bound, serves the whole cluster:
an anchor walks it from the top and stops as soon as the bound falls below the
worst score that it still needs.  The result is exact.

The lists are never stored.  A list is cut into a few bands by its bounds; the rows
of one band meet the anchors that still walk, in groups of limited size on both
sides, and the next band is read only for those that cannot stop yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hingeline.functions.sizing import broadcast_if_small
from hingeline.llm.neighbours import balanced_centres
from hingeline.session import written

POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT = 50
MOST_PERCENT = 95
LEVELS = 256
CLUSTER_ANCHORS = 1024
MAX_CENTRES = 1024
GROUP_ANCHORS = 2048
GROUP_ROWS = 32_768
STEP_ROWS = 1024
SAMPLE_ROWS = 20_000
BANDS = (1 / 8,)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class AnchorClusters:
    """Unit centres, the widest angle of the anchors of each, and where the bands of each list end."""

    centres: np.ndarray
    widest: np.ndarray
    ends: np.ndarray

    def angles(self, x: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(x @ self.centres.T / np.maximum(norms, 1e-300)[:, None], -1, 1))

    def bounds(self, x: np.ndarray) -> np.ndarray:
        """An upper bound of each row's inner product with any unit vector of each cluster."""
        norms = np.sqrt((x**2).sum(axis=1))
        # A little more than the cosine, so that rounding never hides a row.
        return norms[:, None] * (np.cos(np.maximum(self.angles(x, norms) - self.widest, 0)) + 1e-6)


def _sample(rows: DataFrame, total: int, most: int) -> np.ndarray:
    """The vectors of about ``most`` rows, chosen by a hash of their ids, or of all if there are fewer."""
    share = min(1.0, most / max(1, total))
    some = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= share * (1 << 30)).select("vector")
    return _matrix(some.toArrow()["vector"])


def _clusters(rows: DataFrame, total: int, asking: DataFrame, anchors: int) -> tuple[AnchorClusters, DataFrame]:
    """Clusters of the anchors, and every anchor with its cluster."""
    some = _sample(asking, anchors, SAMPLE_ROWS)
    if not len(some):
        some = _matrix(asking.limit(1).select("vector").toArrow()["vector"])
    units = some / np.maximum(np.sqrt((some**2).sum(axis=1)), 1e-300)[:, None]
    centres = balanced_centres(units, min(MAX_CENTRES, -(-anchors // CLUSTER_ANCHORS))).astype(np.float64)
    centres /= np.maximum(np.sqrt((centres**2).sum(axis=1)), 1e-300)[:, None]
    found = AnchorClusters(centres, np.zeros(len(centres)), np.zeros((len(centres), 0)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(2))
            norms = np.sqrt((x**2).sum(axis=1))
            angles = found.angles(x, norms)
            nearest = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norms), pa.array(nearest), pa.array(angles[np.arange(len(x)), nearest])], names=["anchor", "label", "vector", "norm", "cluster", "angle"]
            )

    schema = "anchor long, label int, vector array<double>, norm double, cluster long, angle double"
    placed = written(asking.select(F.col("id").alias("anchor"), "label", "vector").mapInArrow(place, schema), "anchors")
    sizes = placed.groupBy("cluster").agg(F.max("angle").alias("angle"), F.ceil(F.count("*") / GROUP_ANCHORS).alias("blocks"))
    for r in sizes.collect():
        found.widest[r.cluster] = r.angle
    bounds = found.bounds(_sample(rows, total, SAMPLE_ROWS))
    found.ends = np.stack([*(np.quantile(bounds, 1 - share, axis=0) if len(bounds) else np.full(len(centres), -np.inf) for share in BANDS), np.full(len(centres), -np.inf)], axis=1)
    # A cluster with very many anchors, such as copies of one vector, is dealt out in blocks.
    dealt = placed.join(broadcast_if_small(sizes.select("cluster", "blocks")), "cluster").withColumn("block", F.pmod(F.xxhash64("anchor"), "blocks"))
    return found, dealt.select("anchor", "label", "vector", "norm", "cluster", "block")


def best_in_list(asks: pa.Table, rows: pa.Table, same_label: bool, count: int) -> pa.Table:
    """The ``count`` best rows for every slot of every anchor of a group, as (anchor, slot, id, score)."""
    anchors, labels, norms = (asks[c].to_numpy() for c in ("anchor", "label", "norm"))
    most, least = _matrix(asks["most"]), _matrix(asks["least"])
    slots = most.shape[1]
    x, y = _matrix(asks["vector"]), _matrix(rows["vector"])
    ids, classes, bound = (rows[c].to_numpy() for c in ("id", "label", "bound"))
    order = np.argsort(-bound, kind="stable")
    score = np.full((len(anchors), slots, count), -np.inf)
    answer = np.zeros((len(anchors), slots, count), np.int64)
    walking = np.arange(len(anchors))
    for at in range(0, len(order), STEP_ROWS):
        highest = norms[walking] * bound[order[at]]
        done = (score[walking, :, -1] > highest[:, None]) | (least[walking] > 100 * highest[:, None])
        walking = walking[~done.all(axis=1)]
        if not len(walking):
            break
        step = order[at : at + STEP_ROWS]
        step = step[np.argsort(ids[step])]  # of equal scores, the first has the smallest id
        scores = x[walking] @ y[step].T
        allowed = ((labels[walking][:, None] == classes[step]) == same_label) & (anchors[walking][:, None] != ids[step])
        for slot in range(slots):
            fits = allowed & (100 * scores <= most[walking, slot][:, None]) & (100 * scores >= least[walking, slot][:, None])
            fits &= scores >= score[walking, slot, -1][:, None]
            some = np.flatnonzero(fits.any(axis=1))
            left = np.where(fits[some], scores[some], -np.inf)
            new, best = [], []
            for _ in range(min(count, len(step))):
                top = left.argmax(axis=1)
                best.append(left[np.arange(len(some)), top])
                new.append(ids[step[top]])
                left[np.arange(len(some)), top] = -np.inf
            who = walking[some]
            both = np.concatenate([score[who, slot], np.stack(best, axis=1)], axis=1)
            names = np.concatenate([answer[who, slot], np.stack(new, axis=1)], axis=1)
            keep = np.lexsort((names, -both), axis=1)[:, :count]
            score[who, slot], answer[who, slot] = np.take_along_axis(both, keep, axis=1), np.take_along_axis(names, keep, axis=1)
    row, slot, place = np.nonzero(score > -np.inf)
    return pa.table({"anchor": anchors[row], "slot": slot.astype(np.int32), "id": answer[row, slot, place], "score": score[row, slot, place]})


def _walk(asks: DataFrame, rows: DataFrame, total: int, clusters: AnchorClusters, same_label: bool, count: int) -> DataFrame:
    """anchor, slot and found, the best ``count`` rows as (order, id) for each slot, order being the negated score.

    A slot asks for rows with ``least <= 100 * score <= most``.
    """
    turns = -(-total // GROUP_ROWS)
    found: DataFrame | None = None
    for band in range(clusters.ends.shape[1]):
        open_clusters = np.array(sorted(r[0] for r in asks.select("cluster").distinct().collect()), np.int64)
        if not len(open_clusters):
            break
        top = clusters.ends[:, band - 1] if band else np.full(len(clusters.ends), np.inf)
        end = clusters.ends[:, band]

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 2000):
                    part = batch.slice(at, 2000)
                    bounds = clusters.bounds(_matrix(part.column(2)))[:, open_clusters]
                    row, k = np.nonzero((bounds < top[open_clusters]) & (bounds >= end[open_clusters]))
                    for some in range(0, len(row), 5000):
                        r, c = row[some : some + 5000], k[some : some + 5000]
                        yield pa.RecordBatch.from_arrays(
                            [*(column.take(pa.array(r)) for column in part.columns), pa.array(open_clusters[c]), pa.array(bounds[r, c])], names=["id", "label", "vector", "of", "bound"]
                        )

        in_band = rows.select("id", "label", "vector").mapInArrow(listed, "id long, label int, vector array<double>, of long, bound double")
        blocks = asks.select(F.col("cluster").alias("of"), F.col("block").alias("facing")).distinct()
        candidates = in_band.join(broadcast_if_small(blocks), "of").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(turns)))
        spread = asks.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))))
        hits = (
            spread.groupBy("cluster", "block", "turn")
            .cogroup(candidates.groupBy("of", "facing", "part"))
            .applyInArrow(
                lambda some, others: best_in_list(some, others, same_label, count) if some.num_rows and others.num_rows else _NO_HITS,
                "anchor long, slot int, id long, score double",
            )
        )
        hits = hits.select("anchor", "slot", F.struct((-F.col("score")).alias("order"), "id").alias("hit"))
        if found is not None:
            hits = hits.unionAll(found.select("anchor", "slot", F.explode("found").alias("hit")))
        found = written(hits.groupBy("anchor", "slot").agg(F.slice(F.array_sort(F.collect_list("hit")), 1, count).alias("found")), "found")
        if band == clusters.ends.shape[1] - 1:
            break
        # An anchor stops when no row further down can change any of its slots.
        limits = F.create_map(*[F.lit(x) for k in open_clusters.tolist() for x in (k, float(end[k]))])
        highest = F.col("norm") * F.element_at(limits, F.col("cluster"))
        settled = found.select(F.col("anchor").alias("_a"), "slot", F.when(F.size("found") == count, -F.element_at("found", -1)["order"]).alias("worst"))
        worst = settled.groupBy("_a").agg(F.map_from_entries(F.collect_list(F.struct("slot", "worst"))).alias("worst"))
        needs = F.exists(
            F.arrays_zip("least", F.sequence(F.lit(0), F.size("least") - 1).alias("slot")),
            lambda s: (s["least"] <= 100 * highest) & (F.coalesce(F.try_element_at("worst", s["slot"]), F.lit(float("-inf"))) <= highest),
        )
        asks = written(asks.join(worst, F.col("anchor") == F.col("_a"), "left").filter(needs).select(*asks.columns), "walking")
    return found


_NO_HITS = pa.table({"anchor": pa.array([], pa.int64()), "slot": pa.array([], pa.int32()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    table: DataFrame,
    anchors: Column,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    levels: int = LEVELS,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the rows that ``anchors`` selects.

    Components are rounded down to whole multiples of 1/``levels``, so that scores
    are whole numbers and ties are the same on every machine.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    score.  For each, the ``negatives`` best rows of other labels follow whose score is
    from ``least_percent`` to ``most_percent`` of the positive's.  Ties go to the
    smaller id; a pair without such rows has none in the result.

    Rows without id or label and vectors that are null, of another width than
    most, or hold null or non-finite components take no part.  Of rows that repeat
    an id, the one with the smallest label and vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return table.sparkSession.createDataFrame([], SCHEMA)
    whole = F.transform("vector", lambda x: F.floor(x * levels).cast("double"))
    once = usable.filter(F.size("vector") == widths["width"]).groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"), "asks")).alias("row"))
    rows = written(once.select("id", "row.*"), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    if not asking:
        return table.sparkSession.createDataFrame([], SCHEMA)
    clusters, walking = _clusters(rows, total, rows.filter("asks"), asking)

    anything = walking.withColumn("most", F.array(F.lit(float("inf")))).withColumn("least", F.array(F.lit(float("-inf"))))
    nearest = _walk(anything, rows, total, clusters, True, positives).select(F.col("anchor").alias("_a"), F.col("found").alias("positives"))
    # Every anchor has as many slots as positives are asked for; those it lacks ask for nothing.
    wanted = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda k: F.try_element_at("positives", k)["order"])
    most = F.transform(wanted, lambda order: F.coalesce(-order * most_percent, F.lit(float("-inf"))))
    least = F.transform(wanted, lambda order: F.coalesce(-order * least_percent, F.lit(float("inf"))))
    asks = walking.join(nearest, F.col("anchor") == F.col("_a")).withColumn("most", most).withColumn("least", least)
    chosen = _walk(asks.select(*walking.columns, "most", "least"), rows, total, clusters, False, negatives)
    pairs = chosen.join(nearest, F.col("anchor") == F.col("_a")).withColumn("positive", F.element_at("positives", F.col("slot") + 1))
    return pairs.select("anchor", "positive", F.posexplode("found").alias("place", "negative")).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive.id").alias("positive_id"),
        (F.col("place") + 1).cast("int").alias("rank"),
        F.col("negative.id").alias("negative_id"),
        (-F.col("positive.order")).cast("long").alias("positive_score"),
        (-F.col("negative.order")).cast("long").alias("negative_score"),
    )
