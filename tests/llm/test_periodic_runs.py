"""Periodic runs against a search at every distance, over invented texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from bazaar.llm.periodic_runs import PRIME, _squared_differences, periodic_runs, summarize_runs


def brute_force(words):
    out = []
    for d in range(1, len(words) // 2 + 1):
        i = 0
        while i + d < len(words):
            j = i
            while j + d < len(words) and words[j] == words[j + d]:
                j += 1
            length = j + d - i
            if j > i and length >= max(12, 2 * d) and not any(words[i + q : i + length] == words[i : i + length - q] for q in range(1, d)):
                out.append((i, d, length))
            i = j + 1
    return sorted(out)


def test_squared_differences_are_exact():
    rng = np.random.default_rng(1)
    for size in (2, 4, 16):
        top = int(((PRIME - 1) / size) ** 0.5)
        blocks, windows = (rng.integers(0, top, (3, n)).astype(np.uint64) for n in (size, 3 * size - 1))
        windows[0, 1 : size + 1], blocks[1], windows[1] = blocks[0], 0, top - 1
        got = _squared_differences(blocks, windows) % np.uint64(PRIME)
        for row in range(3):
            for shift in range(2 * size):
                assert got[row, shift] == sum((int(a) - int(b)) ** 2 for a, b in zip(blocks[row], windows[row, shift:]))


def test_runs_of_invented_texts(spark):
    rng = random.Random(2)
    texts = [None, "", "  \n", "no run here", "ha " * 5000, "é\x0bé\t" * 6, " ".join(bin(i).count("1") % 2 * "b" or "a" for i in range(300))]
    for _ in range(150):
        words = [rng.choice("abcdefghij"[: rng.choice([1, 2, 10])]) for _ in range(rng.randrange(150))]
        if len(words) > 20 and rng.random() < 0.7:
            first = rng.randrange(len(words) - 10)
            period = rng.randrange(1, len(words) - first)
            words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[9]), (9, texts[9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit("old"), "start": F.lit(1), "longest": F.lit("x")})
    found = periodic_runs(docs.repartition(3)).collect()
    assert len(found) == len(rows) and {"start", "longest"} <= set(found[0].asDict())
    for r in found:
        words = ((texts[9] if r.doc_id is None else texts[r.doc_id]) or "").split()
        want = brute_force(words) if len(words) < 5000 else [(0, 1, 5000)]
        assert [(x.start, x.period, x.length) for x in r.runs] == want
        gone = {i for s, p, n in want for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    row = summarize_runs(periodic_runs(docs.filter("doc_id = 4"))).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 5000, 1, 5_000_000)
    assert periodic_runs(docs.limit(0)).count() == 0
