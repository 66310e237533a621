"""Each stage of the corpus pipeline on invented documents: clashing names, repeated rows, null ids and texts, no rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

STAGES = dict(pipeline.STAGES)
CLASHES = ("tail", "expected_grade", "copies", "copy", "size", "taken", "repeated", "document", "times", "doc", "_id")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of which the labels call shouting ones unusable."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(2, 9))) for _ in range(500)]
    rows = []
    for i in range(240):
        text = " ".join(rng.choices(words, k=rng.randrange(30, 80)))
        rows.append((i, text.upper() + " $$$ !!!" if i % 4 == 0 else text, "en", f"s{i % 3}", len(text)))
    path = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    odd = rows[100:160] * 2 + [(None, rows[101][1], "en", None, 5), (None, None, None, None, None), (1000, "", "en", "s1", 0), (1000, rows[102][1], "en", "s1", 9)]
    docs = spark.createDataFrame(odd, schema).withColumns({c: F.lit(f"old {c}") for c in CLASHES})
    docs.write.parquet(f"{path}/odd.parquet")
    return path


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_keep_columns_and_take_odd_rows(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/odd.parquet")
    found = STAGES[name](spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(r[c] == f"old {c}" for r in rows for c in CLASHES)
    before, after = (Counter((r.doc_id, r.text) for r in x) for x in (docs.collect(), rows))
    if name == "quality classifier":
        assert all(after[k] in (0, n) for k, n in before.items()) and set(after) <= set(before)
        assert not any(k[1] and "$$$" in k[1] for k in after) and sum(after.values()) > 80
    elif name == "line dedup":
        # equal rows are one document; the text without an id comes first and empties both rows of document 101
        assert len(rows) == sum(before.values()) and {r.doc_id for r in rows if not r.text} == {None, 101, 1000}
    elif name == "SimHash near-dedup":
        assert max(after.values()) == 1 and {k[1] for k in after} >= {k[1] for k in before if k[1]}
    else:
        assert set(after) <= set(before) and "" not in {k[1] for k in after}
        words = lambda counts: sum(n * len((k[1] or "").split()) for k, n in counts.items())
        assert 0.8 * words(before) < words(after) <= 1.01 * words(before)
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_a_row(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    for (s, at, n), (s2, at2, _) in zip(places, places[1:]):
        assert at2 == (at + n if s2 == s else 0)
    assert all(r.doc_id % 4 for r in pieces)
