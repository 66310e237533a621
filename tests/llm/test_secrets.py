"""Secrets against Python patterns and a comparison of all parts; all credentials are invented."""

import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from bazaar.llm import jobs
from bazaar.llm.secrets import KINDS, REACH, ROLES, STRONG, WEAK, find_secrets, running_sums


def plain(text):
    """Strong spans as ``kind, start, end``."""
    out = []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, group, least in (("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)):
        out += [(kind, *m.span()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def linked(text, strong):
    weak = [(kind, *m.span()) for kind, pattern in WEAK.items() for m in re.finditer(pattern, text, re.ASCII)]
    secret = lambda part: ROLES[part[0]] == "secret"
    return {
        x for x in weak
        if any(secret(x) != secret(y) and abs(x[1] - y[1]) <= REACH for y in strong + weak) and not any(y[1] < x[2] and x[1] < y[2] for y in strong)
    }


def spans(parts):
    return [(KINDS[p["rank"]], p["start"], p["end"]) for p in parts]


def test_invented_texts(spark):
    rng = random.Random(4)
    pieces = [
        "password=abc123", "PassWord : 'x'", "api_key=\"k.9/9+\"", "token=token=1", "secret=token:abcdef", "AKIA" + "Z" * 16, "AKIA123", "xAKIAAKIA" + "9" * 18,
        "0a" * 12, "0a" * 11, "user=anna", "login: bob7", "https://db.example/x", "host=10.0.0.7:80", "Zx81aa77Pq0012345", "é", "naïve words", "\n\n", "." * 90,
        "client_id=77aa", "q" * 150, "api-key=abcdefgh", "tokens: 1234567", "A" * 30 + "1",
    ]
    texts = [None, "", "user=anna", "user=anna Zx81aa77Pq0012345", "Zx81aa77Pq0012345 " + "." * 300 + " user=anna", "token=abcdef1 " * 2000]
    texts += [" ".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[3]), (3, texts[3]), (9000, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"x": F.lit("clash"), "strong": F.lit(1), "text_key": F.lit(1)})
    found = find_secrets(docs).collect()
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(str(r[0]) for r in rows)
    some = 0
    for r in found:
        text = texts[r.doc_id if r.doc_id is not None and r.doc_id < 9000 else 3] or ""
        strong = plain(text)
        assert spans(r.strong) == strong
        assert set(spans(r.linked)) == linked(text, strong) and len(r.linked) == len(set(r.linked)), text
        some += bool(r.linked)
    assert some > 50 and find_secrets(docs.limit(0)).count() == 0


def test_weak_parts_need_each_other(spark):
    rows = [(0, "user=anna went home"), (1, "order Zx81aa77Pq0012345 sent"), (2, "user=anna, order Zx81aa77Pq0012345")]
    found = {r.doc_id: spans(r.linked) for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == found[1] == [] and sorted(found[2]) == [("account", 0, 9), ("key", 17, 34)]


def test_running_sums_of_any_length(spark):
    for n in (0, 1, 127, 128, 129, 1000):
        df = spark.createDataFrame([([i % 7 for i in range(n)],)], "v array<long>")
        assert df.select(running_sums(F.col("v"))).first()[0] == [sum(i % 7 for i in range(k + 1)) for k in range(n)]


def test_job_on_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = jobs.secret_spans(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for k, *_ in want) for kind in STRONG]
        line = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(line.encode()).hexdigest() and set(filter(None, line.split(","))) <= set(r.spans.split(","))
