"""Line dedup against a comparison of all lines, on invented text."""

import random

from pyspark.sql import functions as F

from bazaar.llm.line_dedup import LEAST_WORDS, MOST_EDITS, drop_repeated_lines, edit_distance

WORDS = ["".join(random.Random(i).choices("abcdefghé", k=1 + i % 7)) for i in range(400)]


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at : at + (kind > 0)] = [] if kind == 2 else [rng.choice(WORDS)]
    return words


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(rows):
    """Each row's text without lines that an earlier line equals or nearly equals."""
    seen, out = [], []
    for doc, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = [w for w in line.split(" ") if w]

            def near(other):
                n = min(len(words), len(other))
                most = max(1, min(4, n // 16))
                return n >= 10 and abs(len(words) - len(other)) <= most and distance(words, other) <= most

            if not words or not any(line == s or near(w) for s, w in seen):
                kept.append(line)
            if words:
                seen.append((line, words))
        out.append((doc, None if text is None else "\n".join(kept)))
    return out


def test_edit_distance_within_the_band(spark):
    rng = random.Random(4)
    pairs = []
    for _ in range(300):
        a = rng.choices(range(9), k=rng.randrange(LEAST_WORDS, 70))
        pairs.append((a, [int(x) for x in edited(rng, list(map(str, a)), rng.randrange(0, 7)) if x.isdigit()]))
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    for r in df.withColumn("d", edit_distance(F.col("a"), F.col("b"))).collect():
        assert min(r.d, MOST_EDITS + 1) == min(distance(r.a, r.b), MOST_EDITS + 1), r


def test_documents_with_shared_and_edited_lines(spark):
    rng = random.Random(5)
    shared = [rng.choices(WORDS, k=n) for n in (5, 9, 10, 15, 16, 17, 31, 32, 33, 36, 47, 48, 49, 52, 63, 64, 65, 68, 90, 200)]
    rows = []
    for i in range(160):
        lines = [" ".join(edited(rng, rng.choice(shared), rng.randrange(0, 6))) for _ in range(rng.randrange(0, 5))]
        rows.append((i, "\n".join(lines + rng.choice([[], [""], ["short"], ["", "  ", "}"]]))))
    rows += [(200, None), (201, ""), (202, rows[0][1]), (203, "x" * 1_500), (204, "y" + "x" * 1_500), (205, "\n".join(["again"] * 3000))]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("at", "line", "doc", "repeated", "_id", "gone")})
    got = {r.doc_id: r for r in drop_repeated_lines(df).collect()}
    assert {k: r.text for k, r in got.items()} == dict(expected(rows))
    assert got[205].lines_dropped == 2999 and got[200].lines_dropped == 0 and got[0].repeated == got[0].gone == "clash"


def test_repeated_and_null_ids_and_no_rows(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "b\nc"), (None, "a\nnew"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_repeated_lines(df).collect()
    assert len(got) == 5 and sorted(r.text for r in got if r.doc_id is None and r.text) == ["a\nnew"]
    texts = [r.text for r in got if r.doc_id == 1]
    assert texts.count("") + texts.count("c") + texts.count("a") + texts.count("b") + texts.count("a\nb") + texts.count("b\nc") == 3
    assert drop_repeated_lines(df.limit(0)).count() == 0
