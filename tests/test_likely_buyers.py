"""The forecast of buyers against simple rankings, and on made-up sales."""

import datetime as dt

import pandas as pd

from bazaar.operators.buyers import likely_buyers
from bazaar.sources import tables as t

AS_OF = dt.date(2024, 12, 1)


def share_in_order(score, bought) -> float:
    """The share of pairs of a buyer and another in which the buyer has the higher score, ties counting half."""
    rank, n = pd.Series(score).rank().to_numpy(), bought.sum()
    return (rank[bought].sum() - n * (n + 1) / 2) / (n * (len(bought) - n))


def test_ranks_buyers_better_than_counts_and_recency(spark, sf001):
    sales = t.sales(spark, sf001)
    got = likely_buyers(sales, AS_OF).toPandas()
    old = sales.toPandas()
    old, later = old[old.sale_date < "2024-12-01"], old[(old.sale_date >= "2024-12-01") & (old.sale_date < "2024-12-31")]
    assert sorted(got.customer_id) == sorted(old.customer_id.unique())
    assert set(got.customer_id[got.bought]) == set(later.customer_id) & set(old.customer_id)
    recent = old[old.sale_date >= "2023-12-01"].groupby("customer_id").size().reindex(got.customer_id).fillna(0)
    last = old.groupby("customer_id").sale_date.max().reindex(got.customer_id)
    bought = got.bought.to_numpy()
    ours = share_in_order(got.probability, bought)
    assert ours >= max(share_in_order(recent.to_numpy(), bought), share_in_order(last.to_numpy(), bought))
    assert 2 / 3 <= got.probability.mean() / bought.mean() <= 1.5


def test_later_sales_change_no_probability_and_short_histories(spark):
    row = lambda i, customer, day: (i, day, "Shop", "cake", customer, 5, None, None)
    day = dt.datetime(2024, 12, 1)
    old = [row(i, i % 7, day - dt.timedelta(days=1 + i * 5 % 211)) for i in range(150)] + [row(900, None, day - dt.timedelta(days=3))]
    later = [row(1000 + i, i, day + dt.timedelta(days=i * 10)) for i in range(5)] + [row(2000, 50, day)]
    frame = lambda rows: spark.createDataFrame(rows, t.SALES_SCHEMA)
    before, after = ({r.customer_id: r for r in likely_buyers(frame(x), AS_OF).collect()} for x in (old, old + later))
    assert {k: round(r.probability, 9) for k, r in before.items()} == {k: round(r.probability, 9) for k, r in after.items()}
    assert {k for k, r in after.items() if r.bought} == {0, 1, 2} and not any(r.bought for r in before.values())
    [only] = likely_buyers(frame([row(1, 3, day - dt.timedelta(days=2)), row(2, 4, day)]), AS_OF).collect()
    assert tuple(only) == (3, 0.5, False)
    assert likely_buyers(frame([]), AS_OF).count() == 0
