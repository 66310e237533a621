"""All-history analytics and sketch jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import analytics as a
from bazaar.operators import sketches as k
from bazaar.operators import stock
from bazaar.plans.params import DEFAULT_PERIOD, INDEX_BASE_MONTH, REPORT_DATE
from bazaar.sources import tables as t


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return a.revenue_rollup(t.sales(spark, root))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    return a.running_balance(t.sales(spark, root), t.purchases(spark, root))


def category_month_trend(spark: SparkSession, root: str) -> DataFrame:
    return a.category_month_trend(t.sales(spark, root))


def sales_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return a.sales_heatmap(t.sales(spark, root))


def shopping_sessions(spark: SparkSession, root: str) -> DataFrame:
    return a.shopping_sessions(t.sales(spark, root), gap_minutes=30)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return a.cohort_retention(t.sales(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return a.customer_rfm(t.sales(spark, root), REPORT_DATE)


def churned_customers(spark: SparkSession, root: str) -> DataFrame:
    return a.churned_customers(t.sales(spark, root), t.customers(spark, root), REPORT_DATE, 5, 180)


def slow_movers(spark: SparkSession, root: str) -> DataFrame:
    return a.slow_movers(t.sales(spark, root), REPORT_DATE, 90)


def item_margin(spark: SparkSession, root: str) -> DataFrame:
    return a.item_margin(t.sales(spark, root), t.purchases(spark, root))


def item_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return a.item_price_stats(t.sales(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return a.price_outliers(t.sales(spark, root))


def customer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return a.customer_name_variants(t.customers(spark, root), t.sales(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return k.approx_distinct_customers(t.sales(spark, root))


def approx_item_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return k.approx_item_price_quantiles(t.sales(spark, root))


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    return k.approx_top_items(t.sales(spark, root), 20)


def category_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return a.category_price_trend(t.sales(spark, root))


def vendor_price_index(spark: SparkSession, root: str) -> DataFrame:
    return a.vendor_price_index(t.sales(spark, root), INDEX_BASE_MONTH)


def stock_targets(spark: SparkSession, root: str) -> DataFrame:
    """Units of each item that meet thirty days' demand nine times out of ten, by the last twelve months."""
    return stock.stock_targets(t.sales(spark, root), REPORT_DATE, DEFAULT_PERIOD.start(REPORT_DATE))
