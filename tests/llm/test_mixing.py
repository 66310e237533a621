"""Budgets, exact subset sums and the mix of small tables."""

import numpy as np
from pyspark.sql import functions as F

from bazaar.llm.mixing import fit_budget, mix, targets


def test_targets_share_all_words_within_the_limit():
    assert targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    got = targets([1000, 10, 90, 0], [1, 2, 3, 4])
    assert got[1:] == [30, 270, 0] and abs(got[0] - 800) < 1e-9


def test_budgets_are_met_exactly_where_a_subset_does():
    rng = np.random.default_rng(4)
    for _ in range(40):
        lengths = rng.choice(np.arange(1, 60), 8, replace=False)
        counts = rng.integers(1, 5, 8)
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        reachable = {0}
        for n, c in zip(lengths.tolist(), counts.tolist()):
            reachable = {s + k * n for s in reachable for k in range(c + 1)}
        taken = fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (taken * lengths).sum() == max(s for s in reachable if s <= budget)
        near = fit_budget(lengths, counts * 100, budget * 100, window=200)
        assert 0 <= budget * 100 - (near * lengths).sum() <= 60 and (near <= counts * 100).all()


def test_few_very_long_documents_fill_what_they_can():
    assert fit_budget(np.array([100_000]), np.array([3]), 210_000).tolist() == [2]
    assert fit_budget(np.array([100_000, 5]), np.array([3, 2]), 210_000).tolist() == [2, 2]


def test_mix_of_odd_rows(spark):
    rows = [(i, "w " * (i % 17 + 1), "b" if i % 3 else "a") for i in range(600)]
    rows += [(1000 + i, "x y", "hot") for i in range(900)] + [(5, "w", None), (5, "w", None), (None, "a b", None), (7, None, "a"), (8, " \n", "empty")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = mix(df).collect()
    assert len(got) == len(rows) and sum(r.size for r in got) == sum(len((t or "").split()) for _, t, _ in rows)
    for source in ("a", "b", "hot", "empty", None):
        own = [r for r in got if r.source == source]
        assert all(r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size for r in own)
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2, source
    again = {(r.doc_id, r.size, r.taken) for r in mix(df.repartition(5)).collect()}
    assert again == {(r.doc_id, r.size, r.taken) for r in got}
    assert mix(df.limit(0)).count() == 0
