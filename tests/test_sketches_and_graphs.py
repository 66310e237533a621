"""Approximate aggregates within their stated bounds; baskets, components and ranks against brute force."""

import collections
import datetime as dt
import math
import os
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaar.functions.ranking import global_rank
from bazaar.operators import analytics, baskets, graph, sketches
from bazaar.sources import tables as t


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sales_rows(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, pq.read_table(t.table_path(root, "shop_sales")).to_pylist()


def test_approx_top_items_bounds(spark, sales_rows):
    root, rows = sales_rows
    k = 20
    true = collections.Counter(r["item"] for r in rows)
    n = len(rows)
    got = {r.item: r.est_sold for r in sketches.approx_top_items(t.sales(spark, root), k).collect()}
    assert len(got) <= k
    for item, c in true.items():
        if c > n / k:
            assert item in got, item
    for item, est in got.items():
        assert true[item] <= est <= true[item] + n / k, item


def test_approx_distinct_customers_bounds(spark, sales_rows):
    root, rows = sales_rows
    exact = collections.defaultdict(set)
    for r in rows:
        exact[(r["sale_date"].strftime("%Y-%m"), r["vendor"])].add(r["customer_id"])
    got = {(r.month, r.vendor): r.customers for r in sketches.approx_distinct_customers(t.sales(spark, root)).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        if len(ids) < 100:
            assert got[key] == len(ids), key
        else:
            assert abs(got[key] - len(ids)) <= 0.05 * len(ids), key


def test_approx_quantiles_rank_error(spark, sales_rows):
    root, rows = sales_rows
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r["category"] if r["category"] is not None else "(uncategorized)"].append(r["amount"])
    for r in sketches.approx_item_price_quantiles(t.sales(spark, root)).collect():
        vals = sorted(groups[r.category])
        n = len(vals)
        assert r.sales == n
        for q, v in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            # within 1% of n, rounded outward to whole ranks
            lowest, highest = max(1, math.floor(q * n - 0.01 * n)), math.ceil(q * n + 0.01 * n)
            assert any(lowest <= rk <= highest for rk in ranks), (r.category, q)


def test_frequent_itemsets_brute_force(spark):
    # made-up baskets: two customers buying overlapping items on a few days
    day = dt.datetime(2024, 1, 1, 12)
    raw = [(1, day, "a"), (1, day, "b"), (1, day, "c"), (2, day, "a"), (2, day, "b"),
           (1, day + dt.timedelta(days=1), "a"), (1, day + dt.timedelta(days=1), "b"),
           (3, day, "c"), (3, day, ""), (3, day, "c")]
    df = spark.createDataFrame(raw, "customer_id long, sale_date timestamp_ntz, item string")
    got = {tuple(r.items): r.baskets for r in baskets.frequent_itemsets(df, min_support=0.5).collect()}
    assert got == {("a",): 3, ("b",): 3, ("c",): 2, ("a", "b"): 3}
    pairs = baskets.basket_pairs(df, min_baskets=3).collect()
    assert [(p.item_a, p.item_b, p.baskets) for p in pairs] == [("a", "b", 3)]
    assert math.isclose(pairs[0].support, 0.75) and math.isclose(pairs[0].lift, 0.75 / (0.75 * 0.75))


def test_pairs_of_a_customer_who_buys_most_items_daily(spark):
    # made-up sales: one customer buys 200 items a day for 60 days, and a rare one once
    days = spark.range(60).select(F.expr("timestamp_ntz'2024-01-01 09:00:00' + make_dt_interval(cast(id as int))").alias("sale_date"))
    sales = days.select(F.lit(1).alias("customer_id"), "sale_date", F.explode(F.sequence(F.lit(100), F.lit(299)).cast("array<string>")).alias("item"))
    rare = spark.sql("select 1 as customer_id, timestamp_ntz'2024-01-01 09:00:00' as sale_date, 'rare' as item")
    found = baskets.basket_pairs(sales.unionByName(rare), min_baskets=20)
    totals = found.agg(F.count("*"), F.min("baskets"), F.max("baskets"), F.min("lift"), F.sum((F.col("item_a") < F.col("item_b")).cast("int"))).first()
    assert tuple(totals) == (200 * 199 // 2, 60, 60, 1.0, 200 * 199 // 2)


def test_price_outliers_match_plain_medians(spark, sales_rows):
    root, rows = sales_rows
    prices = collections.defaultdict(list)
    for r in rows:
        if r["item"]:
            prices[r["item"]].append(r["amount"])
    usual = {}
    for item, amounts in prices.items():
        middle = statistics.median(amounts)
        spread = statistics.median(abs(a - middle) for a in amounts)
        if len(amounts) >= 5 and spread > 0:
            usual[item] = (middle, spread)
    expected = sorted(
        (r["id"], r["item"], r["amount"], *map(float, usual[r["item"]]))
        for r in rows if r["item"] in usual and abs(r["amount"] - usual[r["item"]][0]) > 5 * usual[r["item"]][1]
    )
    got = analytics.price_outliers(t.sales(spark, root)).collect()
    assert sorted((r.id, r.item, r.amount, r.median_amount, r.mad) for r in got) == expected
    assert all(math.isclose(r.score, abs(r.amount - r.median_amount) / r.mad) for r in got)


def test_top_items_with_ties_at_the_cut(spark):
    df = spark.createDataFrame([(x,) for x in "ccbbaad"], "item string")
    assert [tuple(r) for r in sketches.approx_top_items(df, 2).collect()] == [("a", 2), ("b", 2)]
    assert sketches.approx_top_items(df.limit(0), 2).collect() == []


def test_communities_match_union_find(spark, sales_rows):
    root, rows = sales_rows
    buyers = collections.defaultdict(set)
    for r in rows:
        buyers[r["item"]].add(r["customer_id"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for item, cs in buyers.items():
        if len(cs) < 50:
            cs = sorted(cs)
            for c in cs:
                find(c)
            for c in cs[1:]:
                a, b = find(cs[0]), find(c)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comp = collections.defaultdict(list)
    for c in list(parent):
        comp[find(c)].append(c)
    want = {c: (min(m), len(m)) for m in comp.values() for c in m}
    got = {r.customer_id: (r.component, r.size) for r in graph.customer_item_communities(t.sales(spark, root)).collect()}
    assert got == want


def test_global_rank_matches_sorted_positions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id"))
    ranked = global_rank(df, [F.asc("v"), F.asc("id")], "pos").collect()
    assert sorted(r.pos for r in ranked) == list(range(1, 5001))
    assert all(r.pos == r.v + 1 for r in ranked)


def test_sessions_split_on_gaps_over_day_boundaries(spark):
    # made-up sales of one customer around midnight and of another on the same instant
    base = dt.datetime(2024, 3, 1, 23, 50)
    raw = [(1, base, "x", 1), (1, base + dt.timedelta(minutes=20), "y", 2),
           (1, base + dt.timedelta(minutes=50), "x", 3), (1, base + dt.timedelta(minutes=81), "z", 4),
           (2, base, "x", 5), (2, base, "x", 6)]
    df = spark.createDataFrame(raw, "customer_id long, sale_date timestamp_ntz, item string, amount long")
    got = sorted((r.customer_id, r.session_start, r.sales, r.credits, r.items)
                 for r in analytics.shopping_sessions(df, 30).collect())
    assert got == [(1, base, 3, 6, 2), (1, base + dt.timedelta(minutes=81), 1, 4, 1), (2, base, 2, 11, 1)]
