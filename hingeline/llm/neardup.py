"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature has ``CHUNKS`` chunks of ``SLOTS`` b-bit values.  If two signatures
differ in fewer than ``2 * CHUNKS`` values, some chunk differs in one value at
most.  So each document is listed under every chunk with one value left out in
turn, and all pairs within that distance meet under some key.  Of two documents
with similarity s, each value differs with probability 1 - s: at s = 0.8 one
pair in 10,000 meets nowhere, at 0.85 one in a million.

Documents that meet are linked through the first of them, in an order that
differs between chunks, first within each task and then across tasks.  So a
key that a large share of all documents has costs one edge for each of them.
Every edge is then confirmed on the full sets of word shingles.

Two documents can be alike though neither is like the first one they meet.  So
the documents of keys that still hold several components are compared across
components too, if they share one of their rarest shingles or, where many
documents do, one of their rarest differences from the group's central one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hingeline.functions.sizing import broadcast_if_small
from hingeline.llm.components import components
from hingeline.llm.words import Words, mix, slices
from hingeline.session import written

CHUNKS = 13
SLOTS = 8
BITS = 16
_ODD = np.uint64(0xD6E8FEB86659FD93)
FEW = 20  # up to so many documents with a rare shingle are paired directly


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of each text's distinct shingles, text by text, and where each text begins (one more entry than texts).

    A shingle is ``words`` words in a row; a text with fewer words has all of them as its only shingle.
    """
    found = Words(texts)
    size = np.diff(found.first)
    code = np.append(found.code, np.zeros(words, np.uint64))
    doc = np.repeat(np.arange(len(size)), size)
    left = found.first[1:][doc] - np.arange(len(doc))
    shingle = code[: len(doc)].copy()
    for j in range(1, words):
        inside = left > j
        shingle = np.where(inside, mix(shingle * _ODD + code[j : j + len(doc)]), shingle)
    keep = (left >= words) | (left == size[doc])
    shingle, doc = shingle[keep], doc[keep]
    _, at = np.unique(mix(doc.astype(np.uint64) + _ODD) ^ shingle, return_index=True)
    at.sort()
    return shingle[at], np.searchsorted(doc[at], np.arange(len(size) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """MinHash values of each set, cut to ``BITS`` bits; sets without members must be left out."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(11)
    out = np.empty((len(first) - 1, slots), np.uint16)
    for k, (a, b) in enumerate(rng.integers(0, 1 << 32, (slots, 2), dtype=np.uint32)):
        out[:, k] = np.minimum.reduceat(x * (a | np.uint32(1)) + b, first[:-1]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS) if len(x) else 0
    return out


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """n_shingles, a 128-bit code of the set and the signature of each row of (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            shingles, first = shingle_sets(batch.column(1), words)
            size = np.diff(first)
            some = np.flatnonzero(size)
            starts = np.append(first[some], len(shingles))
            codes = np.zeros((2, len(size)), np.uint64)
            if len(some):
                codes[0, some] = np.add.reduceat(mix(shingles), starts[:-1])
                codes[1, some] = np.add.reduceat(mix(shingles ^ _ODD), starts[:-1])
            values = signatures(shingles, starts, CHUNKS * SLOTS)
            blobs: list[bytes | None] = [None] * len(size)
            for i, v in zip(some.tolist(), values):
                blobs[i] = v.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size.astype(np.int64)), *(pa.array(c.view(np.int64)) for c in codes), pa.array(blobs, pa.binary())],
                names=["id", "n_shingles", "code", "code2", "signature"],
            )

    return docs.select("id", "text").mapInArrow(run, "id long, n_shingles long, code long, code2 long, signature binary")


def _first_of_group(key: np.ndarray, node: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by key, each group led by its first member in its chunk's order; and the row of each row's leader."""
    rank = mix(node.astype(np.uint64) + chunk.astype(np.uint64) * _ODD)
    order = np.lexsort((rank, key))
    head = np.ones(len(order), bool)
    head[1:] = key[order][1:] != key[order][:-1]
    return order, order[np.flatnonzero(head)[np.cumsum(head) - 1]]


def _values(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, CHUNKS, SLOTS)


def _keys(signatures: pa.Array) -> np.ndarray:
    """A key for each chunk of each signature and each value left out of it, signature by signature."""
    values = _values(signatures).astype(np.uint64)
    spread = mix(values + (np.arange(CHUNKS * SLOTS, dtype=np.uint64).reshape(CHUNKS, SLOTS) + np.uint64(1)) * _ODD)
    return mix(spread.sum(axis=2, dtype=np.uint64)[:, :, None] - spread + np.arange(SLOTS, dtype=np.uint64)).ravel()


def candidate_edges(classes: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, chunk) of ids whose signatures meet under some key."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                ids = part.column(0).to_numpy()
                key = _keys(part.column(1))
                node = np.repeat(ids, CHUNKS * SLOTS)
                chunk = np.tile(np.repeat(np.arange(CHUNKS), SLOTS), len(ids))
                order, leader = _first_of_group(key, node, chunk)
                own = order == leader
                edge = pa.array(node[leader], mask=own)
                # An edge found here needs no partner elsewhere, so its own code deals it out evenly.
                dealt = np.where(own, key[order], mix(node[order].astype(np.uint64) * _ODD + node[leader].astype(np.uint64)))
                rows = pa.table({"key": dealt.view(np.int64), "node": node[order], "chunk": chunk[order].astype(np.int8), "lead": edge})
                inner = rows.filter(pa.array(~own)).group_by(["key", "node", "lead"]).aggregate([("chunk", "min")])
                yield from rows.filter(pa.array(own)).to_batches()
                yield from inner.select(["key", "node", "chunk_min", "lead"]).rename_columns(rows.column_names).to_batches()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int, int] | None = None
        for batch in batches:
            key, node, chunk, lead = (batch.column(i) for i in range(4))
            inner = batch.filter(lead.is_valid())
            yield pa.RecordBatch.from_arrays([inner.column(1), inner.column(3), inner.column(2)], names=["a", "b", "chunk"])
            outer = lead.is_null().to_numpy(zero_copy_only=False)
            key, node, chunk = key.to_numpy()[outer], node.to_numpy()[outer], chunk.to_numpy()[outer]
            if not len(key):
                continue
            head = np.ones(len(key), bool)
            head[1:] = key[1:] != key[:-1]
            leader = node[np.flatnonzero(head)[np.cumsum(head) - 1]]
            if last and last[0] == key[0]:
                leader[key == key[0]] = last[1]
            last = (key[-1], leader[-1])
            pairs = leader != node
            yield pa.RecordBatch.from_arrays([pa.array(node[pairs]), pa.array(leader[pairs]), pa.array(chunk[pairs])], names=["a", "b", "chunk"])

    listed = classes.select("id", "signature").mapInArrow(keys, "key long, node long, chunk byte, lead long")
    order = F.xxhash64("node", "chunk")
    found = listed.repartition("key").sortWithinPartitions("key", order).mapInArrow(meet, "a long, b long, chunk byte")
    return found.groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).agg(F.min("chunk").alias("chunk"))


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have ``100 * intersection >= percent * union``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, 1 << 20):
                n = part.num_rows
                both = pa.chunked_array([part.column(2), part.column(3)]).combine_chunks()
                shingles, first = shingle_sets(both, words)
                size = np.diff(first)
                pair = np.repeat(np.tile(np.arange(n), 2), size).astype(np.uint64)
                code = np.sort(mix(pair + _ODD) ^ shingles)
                # The two texts of a pair have equal codes for what they share, and nothing else is equal.
                common = code[1:][code[1:] == code[:-1]]
                own = mix(pair + _ODD) ^ shingles
                shared = np.bincount(pair[: first[n]].astype(np.int64)[np.isin(own[: first[n]], common)], minlength=n)
                good = pa.array((100 * shared >= percent * (size[:n] + size[n:] - shared)) & (shared > 0))
                yield part.select(["a", "b"]).filter(good)

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    some = texts.join(broadcast_if_small(ids), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    left, right = (some.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def unsettled(classes: DataFrame, joined: DataFrame) -> DataFrame:
    """id and component of the documents that meet one of another component under some key."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                node, component = (np.repeat(part.column(i).to_numpy(), CHUNKS * SLOTS) for i in range(2))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (_keys(part.column(2)).view(np.int64), node, component)], names=["key", "id", "component"])

    placed = classes.join(broadcast_if_small(joined), F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("component"), "signature")
    listed = placed.mapInArrow(keys, "key long, id long, component long")
    held = listed.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    # Of two documents, one is the first, so their pair is known.
    several = written(held.filter("n > 2 and low < high").select("key"), "several")
    return listed.join(broadcast_if_small(several), "key", "left_semi").select("id", "component").distinct()


def _placed(listed: DataFrame, by: list[str]) -> DataFrame:
    """``place`` of each shingle in its set, ``by`` naming the set: those that few sets have come first, in one order for all."""
    scope = [c for c in by if c != "id"]
    often = listed.groupBy(*scope, "shingle").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy(*by).orderBy("often", "shingle"))
    return listed.join(often, [*scope, "shingle"]).withColumn("place", place)


def _meeting(sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Pairs (a, b), a the larger, that meet under ``keys`` and may be alike enough.

    ``size`` is the size of what is listed of a document and ``n`` that of its
    whole set.  Of the shingles that two lists share, the first one's place
    bounds how many more can follow.
    """
    one, other = (sets.select(*keys, *(F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "n", "size", "place", "joined"))) for x in "ab")
    share = (100 + percent) * (F.col("size_a") + F.col("size_b")) - (100 - percent) * (F.col("n_a") + F.col("n_b"))
    most = 1 + F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    fits = (F.col("id_a") > F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & ~(F.col("joined_a") & F.col("joined_b"))
    return one.join(other, keys).filter(fits & (share <= 2 * (100 + percent) * most)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def pairs_across(docs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``docs`` (id, component), a the larger, of different components, that may be alike enough.

    Sets that share most of their shingles also share one of their rarest, in
    one order of all shingles.  Where few documents share such a shingle, they are
    paired.  Where many do, as pages of one template, each is told by how it
    differs from a reference: the most central document of the largest component
    among them.  Two documents that are alike are both like the reference, or they
    share many of these differences, and so one of their rarest.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 2, 1 << 20)):
            codes, first = shingle_sets(batch.column(2), words)
            size = np.diff(first)
            doc = pa.array(np.repeat(np.arange(len(size)), size))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(doc), batch.column(1).take(doc), pa.array(np.repeat(size, size)), pa.array(codes.view(np.int64))], names=["id", "component", "n", "shingle"])

    some = texts.join(broadcast_if_small(docs), "id").groupBy("id", "component").agg(F.min("text").alias("text"))
    listed = written(some.select("id", "component", "text").mapInArrow(shingles, "id long, component long, n long, shingle long"), "shingles")
    members = docs.groupBy("component").agg(F.count("*").alias("members"))
    first = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1
    rare = written(_placed(listed, ["id"]).filter((F.col("place") <= first) & (F.col("often") > 1)).join(members, "component"), "rare")
    held = rare.groupBy("shingle").agg(
        F.count("*").alias("held"), F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.struct("members", "component"))["component"].alias("around")
    )
    held = written(held.filter("low < high").select("shingle", "around", (F.col("held") > FEW).alias("many")), "held")
    few = rare.join(held.filter("not many"), "shingle").withColumns({"size": F.col("n"), "joined": F.lit(False)})

    around = held.filter("many").select(F.col("around").alias("component")).distinct()
    inside = listed.join(around, "component")
    # The sum of differences to all members is least where this sum is greatest.
    central = inside.join(inside.groupBy("component", "shingle").agg(F.count("*").alias("has")), ["component", "shingle"]).join(members, "component")
    central = central.groupBy("component", "id").agg(F.sum(2 * F.col("has") - F.col("members")).alias("central"), F.first("n").alias("n"))
    reference = written(central.groupBy("component").agg(F.max(F.struct("central", "id", "n")).alias("r")).select(F.col("component").alias("around"), F.col("r.id").alias("reference"), F.col("r.n").alias("n_reference")), "references")
    told = rare.join(held.filter("many"), "shingle").select("id", "component", "n", "around").distinct().join(reference, "around").filter("id <> reference")
    told = written(told, "told")
    own = told.join(listed.select("id", "shingle"), "id")
    its = told.join(listed.select(F.col("id").alias("reference"), "shingle"), "reference")
    by = ["reference", "id"]
    differing = own.unionByName(its).groupBy(*by, "component", "n", "around", "n_reference", "shingle").agg(F.count("*").alias("both")).filter("both = 1")
    placed = _placed(written(differing.drop("both"), "differing"), by).withColumn("size", F.count("*").over(Window.partitionBy(*by)))
    beyond = (100 + percent) * F.col("size") - (100 - percent) * (F.col("n") + F.col("n_reference"))
    # The least number of differences shared with a document that isn't like the reference, or with any if this one isn't.
    least = F.when(beyond > 0, F.ceil(beyond / 200)).otherwise(F.floor(percent * F.col("size") / (100 + percent)) + 1)
    near = placed.withColumns({"near": beyond <= 0, "joined": (beyond <= 0) | (F.col("component") == F.col("around"))})
    near = written(near.filter(F.col("place") <= F.col("size") - least + 1), "differences")
    to_reference = near.filter("near and component <> around").select(F.greatest("id", "reference").alias("a"), F.least("id", "reference").alias("b"))
    return _meeting(few, ["shingle"], percent).unionAll(_meeting(near, ["reference", "shingle"], percent)).unionAll(to_reference).distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; component_id is the
    smallest id that can be reached.  Null and empty texts, and null ids, are
    linked with nothing.  Rows that repeat an id stay, and count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = written(sketches(texts, words), "sketches")
    alike = sketched.filter("n_shingles > 0 and id is not null").groupBy("n_shingles", "code", "code2")
    classes = written(alike.agg(F.min("id").alias("id"), F.min("signature").alias("signature")), "classes")
    pairs = written(candidate_edges(classes).filter("a <> b"), "candidates")
    size = classes.select("id", "n_shingles", "signature")
    sizes = [size.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}")) for c in "ab"]
    possible = pairs.join(sizes[0], "a").join(sizes[1], "b").filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    links = written(confirm(possible.filter("chunk = 0"), texts, words, percent), "links")
    joined = components(links)
    # The other edges matter only where they would join two components.
    ends = [joined.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab"]
    rest = possible.filter("chunk > 0").join(ends[0], "a", "left").join(ends[1], "b", "left")
    apart = rest.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    more = confirm(apart, texts, words, percent)
    final = components(more.unionAll(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    apart = written(unsettled(classes, final), "unsettled")
    unknown = written(pairs_across(apart, texts, words, percent).join(pairs.select("a", "b"), ["a", "b"], "left_anti"), "across")
    if not unknown.isEmpty():
        found = confirm(unknown, texts, words, percent)
        final = components(found.unionAll(final.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    groups = classes.join(final, F.col("id") == F.col("node"), "left").select(
        F.col("n_shingles").alias("_n"), F.col("code").alias("_code"), F.col("code2").alias("_code2"), F.coalesce("component", "id").alias("component_id")
    )
    same = (F.col("n_shingles") == F.col("_n")) & (F.col("code") == F.col("_code")) & (F.col("code2") == F.col("_code2")) & F.col("id").isNotNull()
    return sketched.join(groups, same, "left").select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
