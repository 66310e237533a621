"""Report, recommendation and saved-query jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.period import Period, filter_period as _filter_period
from bazaar.operators import recommend, report, saved
from bazaar.plans.params import (
    DEFAULT_PERIOD,
    EXAMPLE_CATEGORIES,
    EXAMPLE_PROFESSIONS,
    MIN_SALES,
    RECENT_DAYS,
    REPORT_DATE,
    TOP,
    TOP_K,
)
from bazaar.sources import tables as t


def filter_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return report.filter_dimensions(t.sales(spark, root), EXAMPLE_PROFESSIONS, EXAMPLE_CATEGORIES)


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    return _filter_period(t.sales(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    s, p = t.sales(spark, root), t.purchases(spark, root)
    runs = [Period(all_history=True), Period(ytd=True), DEFAULT_PERIOD]
    out = None
    for period in runs:
        b = report.period_bounds(s, p, period, REPORT_DATE)
        out = b if out is None else out.unionByName(b)
    return out


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return report.sales_kpis(t.sales(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def purchase_kpis(spark: SparkSession, root: str) -> DataFrame:
    return report.purchase_kpis(t.purchases(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    return report.summary_kpis(t.sales(spark, root), t.purchases(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_sales(t.sales(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return report.sales_by_category(t.sales(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def sales_by_profession(spark: SparkSession, root: str) -> DataFrame:
    return report.sales_by_profession(t.sales(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def top_items_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return report.top_items_by_quantity(t.sales(spark, root), DEFAULT_PERIOD, REPORT_DATE, TOP_K)


def top_items_by_credits(spark: SparkSession, root: str) -> DataFrame:
    return report.top_items_by_credits(t.sales(spark, root), DEFAULT_PERIOD, REPORT_DATE, TOP_K)


def top_vendors(spark: SparkSession, root: str) -> DataFrame:
    return report.top_vendors(t.sales(spark, root), DEFAULT_PERIOD, REPORT_DATE, TOP_K)


def monthly_purchases(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_purchases(t.purchases(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def purchases_by_category(spark: SparkSession, root: str) -> DataFrame:
    return report.purchases_by_category(t.purchases(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def top_purchase_vendors(spark: SparkSession, root: str) -> DataFrame:
    return report.top_purchase_vendors(t.purchases(spark, root), DEFAULT_PERIOD, REPORT_DATE, TOP_K)


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    return report.category_margin(t.sales(spark, root), t.purchases(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return report.customer_summary(t.sales(spark, root), DEFAULT_PERIOD, REPORT_DATE)


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return report.top_customers_by_spend(
        t.sales(spark, root), t.customers(spark, root), DEFAULT_PERIOD, REPORT_DATE, TOP_K
    )


def top_customers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    return report.top_customers_by_orders(
        t.sales(spark, root), t.customers(spark, root), DEFAULT_PERIOD, REPORT_DATE, TOP_K
    )


def period_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole report as ``section, row_no, row`` with each row as JSON text."""
    sections = report.period_report(
        t.sales(spark, root), t.purchases(spark, root), t.customers(spark, root), DEFAULT_PERIOD, REPORT_DATE, TOP_K
    )
    out = None
    for name, df in sections.items():
        cols = df.columns
        key = "rank" if "rank" in cols else ("month" if "month" in cols else None)
        payload = F.to_json(F.struct(*[F.col(c) for c in cols]))
        numbered = df.select(
            F.lit(name).alias("section"),
            (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("row_key"),
            payload.alias("row"),
        )
        out = numbered if out is None else out.unionByName(numbered)
    return out


def restock_items(spark: SparkSession, root: str) -> DataFrame:
    return recommend.restock_items(t.sales(spark, root), REPORT_DATE, RECENT_DAYS, MIN_SALES, TOP)


def hot_categories(spark: SparkSession, root: str) -> DataFrame:
    return recommend.hot_categories(t.sales(spark, root), REPORT_DATE, RECENT_DAYS, TOP)


def trending_categories(spark: SparkSession, root: str) -> DataFrame:
    return recommend.trending_categories(t.sales(spark, root), REPORT_DATE)


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommendations(t.sales(spark, root), REPORT_DATE, RECENT_DAYS, MIN_SALES, TOP)


def audit_sales(spark: SparkSession, root: str) -> DataFrame:
    return saved.audit_sales(t.sales(spark, root))


def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    return saved.customer_lifetime(t.sales(spark, root), t.customers(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return saved.category_revenue(t.sales(spark, root))


def profession_revenue(spark: SparkSession, root: str) -> DataFrame:
    return saved.profession_revenue(t.sales(spark, root))


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    return saved.yearly_totals(t.sales(spark, root))


def yearly_credits(spark: SparkSession, root: str) -> DataFrame:
    return saved.yearly_credits(t.sales(spark, root), t.purchases(spark, root))
