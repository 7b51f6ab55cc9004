import hashlib
import random
import re

from hingeline.llm import queries, secrets

PATTERNS = [
    ("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
]


def plain_spans(text):
    return sorted((m.start(), k, m.end()) for k, (_, p, fits) in enumerate(PATTERNS) for m in p.finditer(text or "") if fits(m))


def test_base_spans_equal_a_plain_scan(spark, tmp_path):
    # All credentials here are made up for the test.
    rng = random.Random(3)
    parts = ["password", "Secret", "api_key", "apikey", "=", ": ", '"', "'", " ", "é", "😀", "abc", "12345678", "token:secret: abcdefghijk", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "\n", "passwd = x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(300)] + [None, "", "token=" * 3000 + "a" * 9]
    rows = [(i, t, f"s{i % 7}" if i % 5 else None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.find_secrets(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        spans = plain_spans(text)
        digest = ",".join(f"{PATTERNS[k][0]}:{a}:{b}" for a, k, b in spans)
        assert found[i].base_sha256 == hashlib.sha256(digest.encode()).hexdigest(), text
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert set(filter(None, digest.split(","))) <= set(found[i].spans.split(","))


def test_owners_tell_copied_examples_from_live_values(spark):
    # Made-up values: one that every owner has, one that stays with one owner.
    copied, own = "Zx81kPq0Lm2Nn7Rr5Tt3Vv", "Qa9Zw8Sx7Ed6Cr5Fv4Tg3B"
    rows = [(i, f"see {copied} there", f"o{i}") for i in range(5)] + [(9, f"see {own} there", "o1")]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s.start, s.end) for s in found[9].live] == [(4, 4 + len(own))]
    assert not found[0].live


def test_a_value_in_many_repositories_of_one_owner_is_copied(spark):
    # A made-up credential.
    rows = [(i, "password=Zx81kPq0Lm2N", "o1") for i in range(6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for most, live in ((5, 0), (6, 1)):
        found = secrets.find_secrets(table, max_repositories=most).collect()
        assert {(len(r.live), r.n_copied) for r in found} == {(live, 1 - live)}


def test_a_text_with_many_matches_has_all_of_them_in_place(spark):
    # Made-up credentials.
    text = "é".join(f"token={i:08d}" for i in range(20000))
    table = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    found = secrets.find_secrets(table).first()
    assert [(s.start, s.end) for s in found.base] == [(a, b) for a, _, b in plain_spans(text)]


def test_masks_cover_overlapping_spans_once(spark):
    spans = "array(struct(6 start, 0 kind, 9 end), struct(0 start, 0 kind, 2 end), struct(7 start, 1 kind, 8 end), struct(8 start, 2 kind, 11 end))"
    row = spark.range(1).select(secrets.masked(secrets.F.lit("é1 keep 4567 8"), secrets.F.expr(spans), "#").alias("some"), secrets.masked(secrets.F.lit("all"), secrets.F.expr("array()").cast(secrets._SPANS), "#").alias("none")).first()
    assert (row.some, row.none) == ("# kee#7 8", "all")


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
