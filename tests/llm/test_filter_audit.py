"""The filter audit against a run of each order over invented texts, and against SQL over whole tables."""

import os
import random
import re
from importlib import resources
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from bazaar.llm import jobs
from bazaar.llm.filter_audit import audit_filters
from tests.helpers import assert_same, duck_rows, spark_rows

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def fails(row, rows):
    doc, text, _ = row
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows),
    }
    return {x for x, failed in found.items() if failed}


def brute_force(rows, labels):
    out = {}
    failed = [(r, fails(r, rows)) for r in rows]
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], f) for r, f in failed if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, x in enumerate(order, 1):
                gone = [m for m in left if x in m[1]]
                left = [m for m in left if x not in m[1]]
                lost = [labels.get(doc, (0, 0)) for doc, _ in gone]
                out[part, order, step] = (
                    len(left), len(gone), sum(x in f for _, f in mine) - len(gone), sum(f == {x} for _, f in mine),
                    sum(q == 1 for q, _ in lost), sum(t == 1 for _, t in lost),
                )
    return out


def test_all_orders_of_invented_texts(spark):
    rng = random.Random(3)
    pool = ["", None, "short", "A B C " * 20, "word " * 60, "50 % " + " ".join(f"w{i}" for i in range(60)), " ".join(f"é{i}" for i in range(55))]
    texts = pool + [" ".join(rng.choices(["Ab", "c", "d|", "ef g", "h\x0bi"] + [f"x{i}" for i in range(rng.choice([5, 90]))], k=rng.randrange(30, 90))) for _ in range(25)]
    rows = [(i, rng.choice(texts), rng.choice(["web", "", None, "books"])) for i in range(150)]
    rows += [(7, rows[7][1], rows[7][2]), (None, "short", "web"), (200, None, "nulls only")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"hash": F.lit("x"), "part": F.lit(1), "bits": F.lit(2)})
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(docs, marks).collect()}
    want = brute_force(rows, labels)
    assert set(got) == set(want)
    for key, row in want.items():
        assert tuple(got[key][c] for c in COLUMNS) == row, key
        share = sum(v[1] for k, v in want.items() if k[0] == key[0] and k[1][k[2] - 1] == key[1][key[2] - 1])
        assert got[key].shapley == share
    assert audit_filters(docs.limit(0), marks).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables_against_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    want = duck_rows(con, resources.files("bazaar.llm").joinpath("filter_audit.sql").read_text())
    assert_same(spark_rows(jobs.filter_audit(spark, root)), want)
