"""Word hashes against a plain sum, and the models' held-out accuracy."""

import os
import random
import zlib

import numpy as np
import pytest

from bazaar.llm import jobs, quality, text_hash, toxicity

WORDS = "the of river stone light over under green tall walk".split()


def prose(rng, n=80):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def test_words_hash_alike_wherever_they_stand():
    texts = [b"One two  one", b"", b"two", "Été one".encode() + b" x" * 700_000, b"y" * 1_500_000]
    seen = {}
    for data, owner in text_hash.blocks(texts):
        assert len(data) == len(owner) <= text_hash.BLOCK
        starts, [whole, first] = text_hash.word_hashes(text_hash.LOWER[data], text_hash.SPACE, (2,))
        for at, h, f in zip(starts[:6].tolist(), whole.tolist(), first.tolist()):
            word = bytes(data[at:]).split(None, 1)[0].lower()
            assert seen.setdefault(word, h) == h
            assert len(word) > 2 or f == h
    assert len(set(seen.values())) == len(seen) > 4


def test_grades_are_ordered_and_odd_rows_are_graded(spark):
    rng = random.Random(1)
    make = [lambda: " ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=50)), lambda: prose(rng) + " x | y" * 15, lambda: prose(rng)]
    rows = [(i, make[i % 3]() if i < 300 else None, "clash") for i in range(302)] + [(None, "", "x"), (7, "word " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tail string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, grade int")
    model = quality.learn_grades(docs, ratings)
    found = quality.grade(docs, model).collect()
    assert len(found) == len(rows) and all(r.tail[0] >= r.tail[1] for r in found)
    held = [r for r in found if r.doc_id is not None and 200 <= r.doc_id < 300]
    assert np.mean([sum(p >= 0.5 for p in r.tail) == r.doc_id % 3 for r in held]) > 0.95
    empty = quality.learn_grades(docs, ratings.limit(0))
    assert {r.expected_grade for r in quality.grade(docs, empty).collect()} == {0.5}


def test_toxic_words_are_learned_from_positives_alone(spark):
    rng = random.Random(2)
    # made-up insults stand in for toxic words
    bad = ["zorgish", "blargface", "snivelot"]
    texts = {i: prose(rng) + (f" you {rng.choice(bad)}{rng.choice(['', 's', 'ly'])} {rng.choice(bad)}" if i % 5 == 0 else "") for i in range(900)}
    docs = spark.createDataFrame([*texts.items(), (None, None), (2000, ""), (2001, prose(rng, 60_000))], "doc_id long, text string")
    model = toxicity.learn_toxic(docs, spark.createDataFrame([(i,) for i in range(0, 450, 5)], "doc_id long"), 0.2)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(found) == 903 and found[2000] < 0.5 and found[2001] < 0.5
    assert np.mean([(found[i] >= 0.5) == (i % 5 == 0) for i in range(450, 900)]) > 0.97
    none = toxicity.learn_toxic(docs, docs.limit(0), 0.1)
    assert all(abs(r.score - 0.1) < 1e-6 for r in toxicity.score(docs, none).collect())


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_labels_are_met(spark, folder):
    labels = {r.doc_id: r for r in spark.read.parquet(folder + "/labels.parquet").collect()}
    scores = [r for r in jobs.toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in scores)
    assert np.mean([r.predicted == labels[r.doc_id].toxic for r in scores]) > 0.93
    grades = [r for r in jobs.document_grades(spark, folder).collect() if r.doc_id in labels]
    assert np.mean([r.kept == (labels[r.doc_id].quality == 1) for r in grades]) > 0.98
