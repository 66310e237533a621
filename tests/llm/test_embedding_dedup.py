"""Links of the pivot index against all pairs."""

import numpy as np

from bazaar.llm import embedding_dedup as e


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(e, "BLOCK", 60)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 24))
    crowd = base[0] + rng.normal(size=(200, 24)) * 0.12
    pairs = base[1:80] + rng.normal(size=(79, 24)) * 0.2
    x = np.concatenate([base, crowd, pairs, base[5:8], base[5:8], base[9:12] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in e.near_vectors(df).collect()}
    assert len(got) == len(rows)
    for i in range(len(odd)):
        assert (got[5000 + i].n_links, got[5000 + i].component_id, got[5000 + i].kept) == (0, 5000 + i, True)
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.95 * near.sum()
    for i in range(len(x)):
        c = got[i].component_id
        assert c <= i and got[c].kept and (c == i or near[i].any())
    assert got[len(x) - 1].component_id == 11 and got[len(x) - 4].component_id == got[7].component_id


def test_single_and_no_vectors(spark):
    one = spark.createDataFrame([(4, [1.0, 2.0]), (9, [2.0, 4.0])], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in e.near_vectors(one).collect()) == [(4, 1, 4), (9, 1, 4)]
    assert e.near_vectors(one.limit(0)).count() == 0
