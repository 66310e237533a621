"""SimHash links against a comparison of all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from bazaar.llm import simhash_dedup as s


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(x, seed=42).intdigest() for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = {i: i for i in prints}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_documents_with_copies_and_odd_rows(spark):
    rng = random.Random(1)
    vocabulary = ["Alpha", "beta", "Été", "x", "GAMMA.", "d,"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice((2, 5, 60, 300)))) for _ in range(60)]
    texts += [t + " tail" for t in texts[:30]] + texts[:10] + [None, "", " \n\t", "one", "a b c", "z " * 70_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("id", F.lit("clash"))
    got = {r.id: (r.fingerprint & (2**64 - 1), r.component_id) for r in s.near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == plain_components(prints)
    assert s.drop_near_duplicates(df).count() == len(set(plain_components(prints).values()))


def test_links_of_crowded_fingerprints_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(s, "BLOCK", 40)
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 4, np.uint64)
    prints = set()
    for c in centres.tolist():
        for _ in range(150):
            prints.add(c ^ int(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 7), np.uint64))))
    prints = dict(enumerate(sorted(prints)))
    signed = [(int(np.uint64(p).astype(np.int64)), i) for i, p in prints.items()]
    links = s.near_links(spark.createDataFrame(signed, "fingerprint long, name long")).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 4 for r in links)
    found = {r.node: r.component for r in s.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_components(prints)


def test_null_ids_repeated_ids_and_no_rows(spark):
    rows = [(None, "only here and nowhere else at all"), (3, "some words to share here"), (None, "some words to share here"), (3, "some words to share here")]
    got = s.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert s.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_without_an_id_of_their_own_stay(spark):
    shared = "some words to share here"
    rows = [(None, "only here and nowhere else at all"), (None, shared), (3, shared), (3, shared), (3, "a different text under the same id"), (None, "x y z"), (None, "x y z")]
    got = s.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t) for i, t in {rows[0], rows[2], rows[4], rows[5]})
