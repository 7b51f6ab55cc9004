"""Find credentials in documents and tell live-looking ones from widely copied examples.

Patterns give candidates with their positions.  Each candidate's value is then
counted over the whole corpus: in how many repositories it occurs, and with how
many owners.  A value that many owners have, or that fills many repositories of
one, is an example that people copy; a value that stays with few looks live.

Everything runs as DataFrame functions.  A pattern's matches come with the text
between them, so positions are running sums of lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hingeline.session import written

#: Kinds in the order in which spans that begin together are listed; pattern, the group that is the value, its least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Long mixed strings without a telling name; they count only if few owners have them.
BARE = ("bare", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,40}[0-9])[A-Za-z0-9+/_-]{20,}", 0, 20)
MAX_OWNERS = 2
MAX_REPOSITORIES = 100
#: Matches of a text are listed in blocks of this size, since adding one to a list copies the list.
_BLOCK = 256

_SPANS = "array<struct<start:int,kind:int,end:int,value:bigint>>"


def pattern_spans(text: Column, kind: int, pattern: str, group: int, shortest: int) -> Column:
    """Spans of all matches, leftmost first and without overlap, whose value has at least ``shortest`` characters."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    none = F.array().cast(_SPANS)

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["all"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(piece["value"]).alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= shortest, F.concat(seen["found"], span)).otherwise(seen["found"]).cast(_SPANS).alias("found"))

    def add_block(blocks: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(blocks, -1)["at"].alias("at"), none.alias("found"))
        return F.concat(blocks, F.array(F.aggregate(block, begin, add)))

    def spans(all_pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(all_pieces), F.lit(_BLOCK)), lambda first: F.slice(all_pieces, first, F.lit(_BLOCK)))
        return F.aggregate(blocks, F.array(F.struct(F.lit(0).alias("at"), none.alias("found"))), add_block, lambda done: F.flatten(F.transform(done, lambda b: b["found"])))

    # The pieces pass through a list of one, so that they are made once and not for every block.
    return F.when(text.rlike(pattern), F.element_at(F.transform(F.array(pieces), spans), 1)).otherwise(none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas; positions are characters, the end exclusive."""
    names = F.array(*[F.lit(k) for k in (*KINDS, BARE[0])])
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """One row per document: doc_id, text_code, its ``base`` and ``live`` spans, and how many are ``n_copied``.

    ``base`` holds every match of the named kinds.  ``live`` holds those whose
    value at most ``max_owners`` owners have, in at most ``max_repositories``
    repositories, and the long mixed strings outside base spans for which the same
    is true.  Base spans that more have are copied.  text_code is the text's xxhash64, to tell rows that repeat an id
    apart.  Null texts count as empty, null owners as one owner.  Repeated rows
    are separate documents of the same repository.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"), F.col(repository_col).cast("string").alias("_repository"), F.col(owner_col).cast("string").alias("_owner")
    ).select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", F.xxhash64("_text").alias("text_code"), "_repository", "_owner",
        F.concat(*[pattern_spans(text, i, *KINDS[k]) for i, k in enumerate(KINDS)]).alias("base"),
        pattern_spans(text, len(KINDS), *BARE[1:]).alias("_loose"),
    )
    outside = F.filter("_loose", lambda b: ~F.exists("base", lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    found = written(found.withColumn("_loose", F.when(F.size("_loose") > 0, outside).otherwise(F.col("_loose"))), "secrets")
    spans = found.select("_row", "_repository", F.coalesce("_owner", F.lit("")).alias("_owner"), F.explode(F.concat("base", "_loose")).alias("span"))
    owners = (
        spans.select(F.col("span.value").alias("_value"), "_owner", "_repository")
        .groupBy("_value", "_owner", "_repository").agg(F.lit(1).alias("_one"))
        .groupBy("_value", "_owner").agg(F.count("_one").alias("_repositories"))
        .groupBy("_value").agg(F.count("_owner").alias("_owners"), F.sum("_repositories").alias("_repositories"))
    )
    live = (F.col("_owners") <= max_owners) & (F.col("_repositories") <= max_repositories)
    judged = (
        spans.join(owners, F.col("span.value") == F.col("_value"))
        .filter(live | (F.col("span.kind") < len(KINDS)))
        .groupBy("_row")
        .agg(
            F.collect_list(F.when(live, F.col("span"))).alias("live"),
            F.count_if(~live).alias("n_copied"),
        )
    )
    return found.join(judged, "_row", "left").select(
        "doc_id", "text_code", "base", F.coalesce("live", F.array().cast(_SPANS)).alias("live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied")
    )


def bare(spans: Column) -> Column:
    """Those of the spans that no named kind has."""
    return F.filter(spans, lambda s: s["kind"] == len(KINDS))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with ``mask`` in place of each span, or of several that overlap."""

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.concat(done["text"], gap, F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], new).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(F.array_sort(spans), start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
