"""Connected components against a plain union-find, and long chains."""

import random

from bazaar.operators.components import connected_components
from bazaar.operators.graph import customer_item_communities


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_random_graph_loops_and_nulls(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    want = union_find([(a, b) for a, b in edges if a != b])
    df = spark.createDataFrame([*edges, (7, 7), (None, 5), (5, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_a_shuffled_chain_of_buyers_is_one_circle(spark):
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    sales = [(c, f"item{i + d}") for i, c in enumerate(ids) for d in (0, 1)]
    rows = customer_item_communities(spark.createDataFrame(sales, "customer_id long, item string")).collect()
    assert {(r.component, r.size) for r in rows} == {(0, 1000)} and len(rows) == 1000
