"""Hand-computed cases on a six-sale ledger: boundaries, gaps, empty periods."""

import datetime as dt

import pytest

from bazaar.functions.period import Period
from bazaar.operators import recommend, report

AS_OF = dt.date(2024, 5, 15)
YTD = Period(ytd=True)


@pytest.fixture(scope="module")
def ledger(spark):
    # made-up ledger: three customers, one shop, midnight sale times
    day = dt.datetime
    sales = spark.createDataFrame(
        [
            (1, day(2023, 12, 10), "Shop", "rifle", 1, 100, "Weaponsmith", "Rifle"),
            (2, day(2024, 1, 5), "Shop", "rifle", 1, 200, "Weaponsmith", "Rifle"),
            (3, day(2024, 3, 2), "Shop", "cake", 2, 50, "Chef", "Chef"),
            (4, day(2024, 4, 15), "Shop", "rifle", 2, 300, "Weaponsmith", "Rifle"),
            (5, day(2024, 4, 20), "Shop", "rifle", 2, 301, "Weaponsmith", "Rifle"),
            (6, day(2024, 5, 1), "Shop", "rock", 3, 10, None, None),
        ],
        "id long, sale_date timestamp_ntz, vendor string, item string, customer_id long, amount long, "
        "profession string, category string",
    )
    purchases = spark.createDataFrame(
        [(1, day(2024, 2, 1), "vial", "Field Supply", 40, "Blood"), (2, day(2024, 4, 1), "ore", "Field Supply", 25, None)],
        "id long, sale_date timestamp_ntz, item string, vendor string, amount long, category string",
    )
    return sales, purchases


def test_restock_counts_the_lower_bound_day(ledger):
    sales, _ = ledger
    rows = recommend.restock_items(sales, AS_OF).collect()
    assert [(r.item, r.sold, r.credits, r.last_sold) for r in rows] == [("rifle", 2, 601, dt.datetime(2024, 4, 20))]


def test_hot_categories_round_half_away(ledger):
    sales, _ = ledger
    rows = recommend.hot_categories(sales, AS_OF).collect()
    assert [(r.category, r.sales, r.credits, r.avg_price) for r in rows] == [
        ("Rifle", 2, 601, 301.0),
        ("(uncategorized)", 1, 10, 10.0),
    ]


def test_trending_uses_the_two_full_months_before(ledger):
    sales, _ = ledger
    rows = recommend.trending_categories(sales, AS_OF).collect()
    assert [(r.category, r.last_month, r.prev_month, r.delta) for r in rows] == [("Rifle", 2, 0, 2), ("Chef", 0, 1, -1)]


def test_sales_kpis_year_to_date(ledger):
    sales, _ = ledger
    r = report.sales_kpis(sales, YTD, AS_OF).collect()[0]
    assert tuple(r) == (861, 5, 172.0, 301, 3, 3)


def test_monthly_sales_zero_after_gap(ledger):
    sales, _ = ledger
    rows = report.monthly_sales(sales, YTD, AS_OF).collect()
    assert [(r.month, r.mom_credits_delta) for r in rows] == [
        ("2024-01", 200), ("2024-03", 50), ("2024-04", 551), ("2024-05", -591)
    ]


def test_category_margin_meets_uncategorized_groups(ledger):
    sales, purchases = ledger
    rows = report.category_margin(sales, purchases, YTD, AS_OF).collect()
    assert {r.category: r.margin for r in rows} == {"Rifle": 801, "Chef": 50, "(uncategorized)": -15, "Blood": -40}


def test_customer_summary(ledger):
    sales, _ = ledger
    r = report.customer_summary(sales, YTD, AS_OF).collect()[0]
    assert tuple(r) == (3, 2, 2, 287.0, 66.7)


def test_empty_period_gives_zeros(ledger):
    sales, purchases = ledger
    later = dt.date(2030, 1, 1)
    assert tuple(report.sales_kpis(sales, YTD, later).collect()[0]) == (0, 0, 0.0, 0, 0, 0)
    assert tuple(report.purchase_kpis(purchases, YTD, later).collect()[0]) == (0, 0, 0.0, 0)
    assert tuple(report.customer_summary(sales, YTD, later).collect()[0]) == (0, 0, 0, None, 0.0)


def test_month_period_spills_like_calendar_arithmetic():
    assert Period(months=1).start(dt.date(2023, 3, 31)) == dt.date(2023, 3, 3)
    assert Period(months=12).start(dt.date(2024, 12, 15)) == dt.date(2023, 12, 15)
    assert Period(days=30).start(dt.date(2024, 12, 15)) == dt.date(2024, 11, 15)
    assert Period(all_history=True, ytd=True).start(AS_OF) is None
