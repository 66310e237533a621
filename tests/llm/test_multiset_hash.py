"""Fingerprints: order, insertion, deletion and likeness."""

import random

from pyspark.sql import functions as F

from bazaar.llm.multiset_hash import combine, compare_versions, likeness, multiset_hash


def test_order_insertion_and_deletion(spark):
    df = spark.createDataFrame([("One. Two!\nthree", "three\nTwo! One.", "One. Two!", "three", None, "Two! Two!\nthree")], "a string, b string, c string, d string, e string, f string")
    h = {c: multiset_hash(F.col(c)) for c in df.columns}
    r = df.select((h["a"] == h["b"]).alias("order"), (combine(h["c"], h["d"]) == h["a"]).alias("added"), (combine(h["a"], h["d"], -1) == h["c"]).alias("removed"),
                  h["e"].alias("empty"), (h["f"] == h["a"]).alias("other")).first()
    assert r.order and r.added and r.removed and not r.other and set(r.empty) == {0}


def test_likeness_follows_what_texts_share(spark):
    rng = random.Random(1)
    lines = [" ".join(rng.choices("abcdefghijkl", k=30)) for _ in range(400)]
    rows = [(n, k, "\n".join(lines[:n]), "\n".join(lines[k : n + k])) for n in (10, 200) for k in (0, n // 2, n)]
    df = spark.createDataFrame(rows, "n int, k int, a string, b string")
    for r in df.select("n", "k", likeness(multiset_hash(F.col("a")), multiset_hash(F.col("b"))).alias("near")).collect():
        assert abs(r.near - (1 - r.k / r.n)) < 0.3 and (r.k or r.near == 1)


def test_likeness_of_texts_many_times_as_long(spark):
    texts = spark.createDataFrame([("\n".join("abcdefgh" * 20), "\n".join("abcdwxyz" * 20))], "a string, b string")
    hashes = texts.select(*[multiset_hash(F.col(c)).alias(c) for c in "ab"]).collect()
    df = spark.createDataFrame(hashes, "a array<long>, b array<long>")
    a, b = (combine(F.array_repeat(F.lit(0).cast("long"), F.size(c)), F.col(c), 1 << 14) for c in "ab")
    r = df.select(likeness(F.col("a"), F.col("b")).alias("once"), likeness(a, b).alias("often")).first()
    assert 0.2 < r.once < 0.8 and abs(r.once - r.often) < 1e-9


def test_versions_of_odd_texts(spark):
    rows = [(1, None, None, "x"), (2, "", "é", ""), (None, "same", "same", None), (4, "long. " * 60_000, "long. ", "z")]
    got = compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, following string")).collect()
    near = {r.doc_id: (r.n_chars, r.near_edited, r.near_next) for r in got}
    assert near[1] == (0, 1, 0) and near[2][1:] == (0, 1) and near[None] == (4, 1, 0)
    assert len({len(r.fingerprint) for r in got}) == 1 and {r.doc_id for r in got if r.fingerprint == r.edited_fingerprint} == {1, None}
