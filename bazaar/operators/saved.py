"""All-history saved queries: audits, lifetime figures and yearly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.labels import SAVED_QUERY_LABEL, fill, year_of


def audit_sales(sales: DataFrame) -> DataFrame:
    """Whole sales rows with a NULL or negative amount, an empty vendor or item, or no date.

    A NULL vendor or item is not flagged, and whitespace-only text is not empty.
    """
    bad = (
        F.col("amount").isNull()
        | (F.col("amount") < 0)
        | (F.col("vendor") == "")
        | (F.col("item") == "")
        | F.col("sale_date").isNull()
    )
    return sales.filter(bad)


def customer_lifetime(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime spend, order count, first and last dates and average ticket per customer."""
    g = sales.groupBy("customer_id").agg(
        F.sum("amount").alias("lifetime_spent"),
        F.count(F.lit(1)).alias("purchases"),
        F.min("sale_date").alias("_first"),
        F.max("sale_date").alias("_last"),
        F.round(F.avg("amount"), 2).alias("avg_ticket"),
    )
    named = customers.select("id", "name").join(g, F.col("id") == F.col("customer_id"), "inner")
    return named.select(
        "id",
        "name",
        "lifetime_spent",
        "purchases",
        F.to_date("_first").alias("first_purchase"),
        F.to_date("_last").alias("last_purchase"),
        F.col("avg_ticket").cast("double").alias("avg_ticket"),
    ).orderBy(F.desc("lifetime_spent"), F.asc("id"))


def _revenue_by(sales: DataFrame, column: str) -> DataFrame:
    return (
        sales.groupBy(fill(column, SAVED_QUERY_LABEL).alias(column))
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("revenue"), F.asc(column))
    )


def category_revenue(sales: DataFrame) -> DataFrame:
    return _revenue_by(sales, "category")


def profession_revenue(sales: DataFrame) -> DataFrame:
    return _revenue_by(sales, "profession")


def yearly_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy(year_of().alias("year"))
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("total_sales"))
        .orderBy("year")
    )


def yearly_credits(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Yearly sales credits, then yearly purchase credits, stacked untagged."""
    s = sales.groupBy(year_of().alias("year")).agg(F.sum("amount").alias("total_credits"))
    p = purchases.groupBy(year_of().alias("year")).agg(F.sum("amount").alias("total_credits"))
    return s.unionByName(p)
