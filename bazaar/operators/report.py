"""Period report: headline figures, monthly trends, category and customer sections.

Every section reads the facts through one period filter (``sale_date`` at or
after the period start, no upper bound), aggregates with partial (map-side)
aggregation, and only then joins or ranks, so shuffles carry one row per group
and per map task rather than raw facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.labels import category_label, month_of, profession_label
from bazaar.functions.period import Period, date_literal, filter_period, ntz_literal
from bazaar.functions.ranking import rank_labels, top_k


def _zero():
    return F.lit(0).cast("long")


def _avg_whole(c: str = "amount"):
    """Mean rounded half away from zero to a whole number, kept as a double."""
    return F.round(F.avg(c), 0).cast("double")


def filter_dimensions(
    sales: DataFrame, professions: Sequence[str] | None = None, categories: Sequence[str] | None = None
) -> DataFrame:
    """Keep sales whose profession and category are in the given lists.

    An absent or empty list means no filter on that column; a NULL label never
    matches a given list; both lists must hold when both are given.
    """
    out = sales
    if professions:
        out = out.filter(F.col("profession").isin(list(professions)))
    if categories:
        out = out.filter(F.col("category").isin(list(categories)))
    return out


def period_bounds(
    sales: DataFrame, purchases: DataFrame, period: Period, as_of: dt.date
) -> DataFrame:
    """``period_label, start_date, end_date`` of the range a report covers."""
    spark = sales.sparkSession
    label = period.label(as_of)
    if period.all_history:
        days = sales.select(F.to_date("sale_date").alias("d")).unionByName(
            purchases.select(F.to_date("sale_date").alias("d"))
        )
        return days.agg(
            F.lit(label).alias("period_label"),
            F.min("d").alias("start_date"),
            F.max("d").alias("end_date"),
        )
    start = period.start(as_of)
    return spark.range(1).select(
        F.lit(label).alias("period_label"),
        date_literal(start).alias("start_date"),
        date_literal(as_of).alias("end_date"),
    )


def sales_kpis(sales: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    """One row of headline sales figures; all zeros when the period is empty."""
    s = filter_period(sales, period, as_of)
    agg = s.agg(
        F.sum("amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_sales"),
        _avg_whole().alias("avg_sale"),
        F.max("amount").alias("max_sale"),
        F.countDistinct("item").alias("distinct_items"),
        F.countDistinct("customer_id").alias("distinct_customers"),
    )
    return agg.select(
        F.coalesce("total_revenue", _zero()).alias("total_revenue"),
        F.col("total_sales").cast("long").alias("total_sales"),
        F.coalesce("avg_sale", F.lit(0.0)).alias("avg_sale"),
        F.coalesce("max_sale", _zero()).alias("max_sale"),
        F.col("distinct_items").cast("long").alias("distinct_items"),
        F.col("distinct_customers").cast("long").alias("distinct_customers"),
    )


def purchase_kpis(purchases: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    """One row of headline purchase figures; all zeros when the period is empty."""
    p = filter_period(purchases, period, as_of)
    agg = p.agg(
        F.sum("amount").alias("total_spent"),
        F.count(F.lit(1)).alias("total_purchases"),
        _avg_whole().alias("avg_purchase"),
        F.countDistinct("vendor").alias("distinct_vendors"),
    )
    return agg.select(
        F.coalesce("total_spent", _zero()).alias("total_spent"),
        F.col("total_purchases").cast("long").alias("total_purchases"),
        F.coalesce("avg_purchase", F.lit(0.0)).alias("avg_purchase"),
        F.col("distinct_vendors").cast("long").alias("distinct_vendors"),
    )


SUMMARY_METRICS = (
    "total_revenue",
    "total_spent",
    "gross_margin",
    "total_sales",
    "avg_sale",
    "avg_purchase",
    "distinct_items",
    "active_customers",
    "vendors_purchased_from",
)


def summary_kpis(sales: DataFrame, purchases: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    """Nine ``metric, value`` rows, including gross margin = revenue - spend."""
    s = sales_kpis(sales, period, as_of)
    p = purchase_kpis(purchases, period, as_of)
    wide = s.crossJoin(p).select(  # both sides are exactly one row
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("total_spent").cast("double").alias("total_spent"),
        (F.col("total_revenue") - F.col("total_spent")).cast("double").alias("gross_margin"),
        F.col("total_sales").cast("double").alias("total_sales"),
        F.col("avg_sale").cast("double").alias("avg_sale"),
        F.col("avg_purchase").cast("double").alias("avg_purchase"),
        F.col("distinct_items").cast("double").alias("distinct_items"),
        F.col("distinct_customers").cast("double").alias("active_customers"),
        F.col("distinct_vendors").cast("double").alias("vendors_purchased_from"),
    )
    return wide.unpivot([], list(SUMMARY_METRICS), "metric", "value")


def _prev_month(month_col: str = "month"):
    return F.date_format(F.add_months(F.to_date(F.concat(F.col(month_col), F.lit("-01"))), -1), "yyyy-MM")


def monthly_sales(sales: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    """Monthly sales and credits with the change against the previous calendar month.

    The previous month counts only when it is the calendar month just before
    (a gap month yields zeros). The comparison runs over the per-month
    aggregate, one row per calendar month, so the facts are scanned once.
    """
    s = filter_period(sales, period, as_of)
    monthly = s.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("credits")
    )
    w = Window.orderBy("month")
    adjacent = F.lag("month").over(w) == _prev_month()
    out = monthly.select(
        "month",
        "sales",
        "credits",
        F.when(adjacent, F.lag("sales").over(w)).otherwise(_zero()).alias("prev_sales"),
        F.when(adjacent, F.lag("credits").over(w)).otherwise(_zero()).alias("prev_credits"),
    )
    return out.select(
        "month",
        "sales",
        "credits",
        F.coalesce("prev_sales", _zero()).alias("prev_sales"),
        F.coalesce("prev_credits", _zero()).alias("prev_credits"),
        (F.col("sales") - F.coalesce("prev_sales", _zero())).alias("mom_sales_delta"),
        (F.col("credits") - F.coalesce("prev_credits", _zero())).alias("mom_credits_delta"),
    ).orderBy("month")


def _by_label(df: DataFrame, label, name: str, count_name: str) -> DataFrame:
    return df.groupBy(label.alias(name)).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum("amount").alias("credits"),
        _avg_whole().alias("avg_price"),
    )


def sales_by_category(sales: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    g = _by_label(filter_period(sales, period, as_of), category_label(), "category", "sales")
    ranked = rank_labels(g, [F.desc("credits"), F.desc("sales"), F.asc("category")])
    return ranked.select("rank", "category", "sales", "credits", "avg_price").orderBy("rank")


def sales_by_profession(sales: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    g = _by_label(filter_period(sales, period, as_of), profession_label(), "profession", "sales")
    ranked = rank_labels(g, [F.desc("credits"), F.desc("sales"), F.asc("profession")])
    return ranked.select("rank", "profession", "sales", "credits", "avg_price").orderBy("rank")


def _items(sales: DataFrame) -> DataFrame:
    return sales.groupBy("item").agg(
        F.count(F.lit(1)).alias("sold"), F.sum("amount").alias("credits"), F.max("sale_date").alias("last_sold")
    )


def top_items_by_quantity(sales: DataFrame, period: Period, as_of: dt.date, k: int = 10) -> DataFrame:
    g = _items(filter_period(sales, period, as_of))
    t = top_k(g, [F.desc("sold"), F.desc("credits"), F.asc("item")], k)
    return t.select("rank", "item", "sold", "credits", "last_sold").orderBy("rank")


def top_items_by_credits(sales: DataFrame, period: Period, as_of: dt.date, k: int = 10) -> DataFrame:
    g = _items(filter_period(sales, period, as_of))
    t = top_k(g, [F.desc("credits"), F.desc("sold"), F.asc("item")], k)
    return t.select("rank", "item", "credits", "sold", "last_sold").orderBy("rank")


def top_vendors(sales: DataFrame, period: Period, as_of: dt.date, k: int = 10) -> DataFrame:
    g = filter_period(sales, period, as_of).groupBy("vendor").agg(
        F.sum("amount").alias("credits"), F.count(F.lit(1)).alias("sales")
    )
    t = top_k(g, [F.desc("credits"), F.desc("sales"), F.asc("vendor")], k)
    return t.select("rank", "vendor", "credits", "sales").orderBy("rank")


def monthly_purchases(purchases: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    p = filter_period(purchases, period, as_of)
    return (
        p.groupBy(month_of().alias("month"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("credits"))
        .orderBy("month")
    )


def purchases_by_category(purchases: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    g = _by_label(filter_period(purchases, period, as_of), category_label(), "category", "purchases")
    ranked = rank_labels(g, [F.desc("credits"), F.desc("purchases"), F.asc("category")])
    return ranked.select("rank", "category", "purchases", "credits", "avg_price").orderBy("rank")


def top_purchase_vendors(purchases: DataFrame, period: Period, as_of: dt.date, k: int = 10) -> DataFrame:
    g = filter_period(purchases, period, as_of).groupBy("vendor").agg(
        F.sum("amount").alias("credits"), F.count(F.lit(1)).alias("purchases")
    )
    t = top_k(g, [F.desc("credits"), F.desc("purchases"), F.asc("vendor")], k)
    return t.select("rank", "vendor", "credits", "purchases").orderBy("rank")


def category_margin(sales: DataFrame, purchases: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    """Credits earned minus credits spent per category label.

    Written as one aggregate over the union of both fact tables (instead of a
    full outer join of two aggregates) so the labels meet in a single shuffle;
    the two uncategorized groups share the ``(uncategorized)`` label.
    """
    s = filter_period(sales, period, as_of).select(
        category_label().alias("category"), F.col("amount").alias("s_amt"), _zero().alias("p_amt")
    )
    p = filter_period(purchases, period, as_of).select(
        category_label().alias("category"), _zero().alias("s_amt"), F.col("amount").alias("p_amt")
    )
    g = s.unionByName(p).groupBy("category").agg(
        F.sum("s_amt").alias("sales_credits"), F.sum("p_amt").alias("purchase_credits")
    )
    g = g.withColumn("margin", F.col("sales_credits") - F.col("purchase_credits"))
    ranked = rank_labels(g, [F.desc("margin"), F.desc("sales_credits"), F.asc("category")])
    return ranked.select("rank", "category", "sales_credits", "purchase_credits", "margin").orderBy("rank")


def _percent_half_even(part, whole):
    """``100 * part / whole`` rounded to one decimal, half to even, in exact integer arithmetic."""
    scaled = F.lit(1000) * part
    q = F.floor(scaled / whole).cast("long")
    twice_rem = (scaled - q * whole) * 2
    up = (twice_rem > whole) | ((twice_rem == whole) & (q % 2 == 1))
    return ((q + F.when(up, 1).otherwise(0)) / F.lit(10.0)).cast("double")


def customer_summary(sales: DataFrame, period: Period, as_of: dt.date) -> DataFrame:
    """Active, new and returning customers, average spend and repeat rate.

    One aggregate per customer over *all* history gives, in the same pass,
    the first-ever sale, the lifetime count and the in-period figures; the
    global counts then come from a second, one-row aggregate.
    """
    start = period.start(as_of)
    in_period = F.lit(True) if start is None else (F.col("sale_date") >= ntz_literal(start))
    per_customer = sales.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(in_period).alias("n_period"),
        F.sum(F.when(in_period, F.col("amount"))).alias("credits_period"),
    )
    is_new = F.lit(True) if start is None else (F.col("first_sale") >= ntz_literal(start))
    active = F.col("n_period") > 0
    g = per_customer.agg(
        F.count_if(active).alias("active_customers"),
        F.count_if(active & is_new).alias("new_customers"),
        F.count_if(active & (F.col("n_all") > 1)).alias("returning_customers_lifetime"),
        F.sum("credits_period").alias("credits"),
    )
    act = F.col("active_customers")
    return g.select(
        F.col("active_customers").cast("long").alias("active_customers"),
        F.col("new_customers").cast("long").alias("new_customers"),
        F.col("returning_customers_lifetime").cast("long").alias("returning_customers_lifetime"),
        F.when(act > 0, F.round(F.col("credits") / act, 2)).cast("double").alias("avg_spend_per_customer"),
        F.when(act > 0, _percent_half_even(F.col("returning_customers_lifetime"), act))
        .otherwise(F.lit(0.0))
        .alias("repeat_rate"),
    )


def _customer_ranking(
    sales: DataFrame, customers: DataFrame, period: Period, as_of: dt.date, k: int, by_orders: bool
) -> DataFrame:
    g = filter_period(sales, period, as_of).groupBy("customer_id").agg(
        F.sum("amount").alias("credits"),
        F.count(F.lit(1)).alias("orders"),
        F.min("sale_date").alias("first"),
        F.max("sale_date").alias("last"),
    )
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    known = g.join(names, "customer_id", "inner")
    order = (
        [F.desc("orders"), F.desc("credits"), F.asc("customer_id")]
        if by_orders
        else [F.desc("credits"), F.desc("orders"), F.asc("customer_id")]
    )
    t = top_k(known, order, k)
    return t.select("rank", "customer_id", "customer", "credits", "orders", "first", "last").orderBy("rank")


def top_customers_by_spend(
    sales: DataFrame, customers: DataFrame, period: Period, as_of: dt.date, k: int = 10
) -> DataFrame:
    return _customer_ranking(sales, customers, period, as_of, k, by_orders=False)


def top_customers_by_orders(
    sales: DataFrame, customers: DataFrame, period: Period, as_of: dt.date, k: int = 10
) -> DataFrame:
    return _customer_ranking(sales, customers, period, as_of, k, by_orders=True)


REPORT_SECTIONS = (
    "summary_kpis",
    "monthly_sales",
    "sales_by_category",
    "sales_by_profession",
    "top_items_by_quantity",
    "top_items_by_credits",
    "top_vendors",
    "monthly_purchases",
    "purchases_by_category",
    "top_purchase_vendors",
    "category_margin",
    "customer_summary",
    "top_customers_by_spend",
    "top_customers_by_orders",
)


def period_report(
    sales: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    period: Period,
    as_of: dt.date,
    k: int = 10,
) -> dict[str, DataFrame]:
    """The period bounds plus the fourteen report sections, as lazy DataFrames."""
    return {
        "period_bounds": period_bounds(sales, purchases, period, as_of),
        "summary_kpis": summary_kpis(sales, purchases, period, as_of),
        "monthly_sales": monthly_sales(sales, period, as_of),
        "sales_by_category": sales_by_category(sales, period, as_of),
        "sales_by_profession": sales_by_profession(sales, period, as_of),
        "top_items_by_quantity": top_items_by_quantity(sales, period, as_of, k),
        "top_items_by_credits": top_items_by_credits(sales, period, as_of, k),
        "top_vendors": top_vendors(sales, period, as_of, k),
        "monthly_purchases": monthly_purchases(purchases, period, as_of),
        "purchases_by_category": purchases_by_category(purchases, period, as_of),
        "top_purchase_vendors": top_purchase_vendors(purchases, period, as_of, k),
        "category_margin": category_margin(sales, purchases, period, as_of),
        "customer_summary": customer_summary(sales, period, as_of),
        "top_customers_by_spend": top_customers_by_spend(sales, customers, period, as_of, k),
        "top_customers_by_orders": top_customers_by_orders(sales, customers, period, as_of, k),
    }
