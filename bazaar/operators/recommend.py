"""Restocking and category recommendations from recent sales.

All three lists read the sales table after the optional profession and
category filters; the date bound and the filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.labels import category_label, month_of
from bazaar.functions.period import Period, filter_period, ntz_literal
from bazaar.functions.ranking import rank_labels, top_k
from bazaar.operators.report import filter_dimensions


def restock_items(
    sales: DataFrame,
    as_of: dt.date,
    days: int = 30,
    min_sales: int = 2,
    top: int = 20,
    professions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Items sold at least ``min_sales`` times recently, most recently sold first."""
    s = filter_period(filter_dimensions(sales, professions, categories), Period(days=days), as_of)
    g = (
        s.groupBy("item")
        .agg(F.count(F.lit(1)).alias("sold"), F.sum("amount").alias("credits"), F.max("sale_date").alias("last_sold"))
        .filter(F.col("sold") >= min_sales)
    )
    t = top_k(g, [F.desc("last_sold"), F.desc("sold"), F.desc("credits"), F.asc("item")], top)
    return t.select("rank", "item", "sold", "credits", "last_sold").orderBy("rank")


def hot_categories(
    sales: DataFrame,
    as_of: dt.date,
    days: int = 30,
    top: int = 20,
    professions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Categories ranked by recent sale count."""
    s = filter_period(filter_dimensions(sales, professions, categories), Period(days=days), as_of)
    g = s.groupBy(category_label().alias("category")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("credits"),
        F.round(F.avg("amount"), 0).cast("double").alias("avg_price"),
    )
    t = top_k(g, [F.desc("sales"), F.desc("credits"), F.asc("category")], top)
    return t.select("rank", "category", "sales", "credits", "avg_price").orderBy("rank")


def _month_key(d: dt.date, back: int) -> str:
    idx = d.year * 12 + (d.month - 1) - back
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def trending_categories(
    sales: DataFrame,
    as_of: dt.date,
    professions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Category sale counts of the last two full calendar months and their change.

    The months are counted from the first of ``as_of``'s month, so short months
    never shift the comparison; one grouped pass with two conditional counts
    replaces the two-sided outer join.
    """
    last_key, prev_key = _month_key(as_of, 1), _month_key(as_of, 2)
    lo = dt.date(int(prev_key[:4]), int(prev_key[5:]), 1)
    hi = dt.date(as_of.year, as_of.month, 1)
    s = filter_dimensions(sales, professions, categories).filter(
        (F.col("sale_date") >= ntz_literal(lo)) & (F.col("sale_date") < ntz_literal(hi))
    )
    m = month_of()
    g = s.groupBy(category_label().alias("category")).agg(
        F.count_if(m == F.lit(last_key)).alias("last_month"),
        F.count_if(m == F.lit(prev_key)).alias("prev_month"),
    )
    g = g.withColumn("delta", F.col("last_month") - F.col("prev_month"))
    ranked = rank_labels(g, [F.desc("delta"), F.desc("last_month"), F.asc("category")])
    return ranked.select("rank", "category", "last_month", "prev_month", "delta").orderBy("rank")


def recommendations(
    sales: DataFrame,
    as_of: dt.date,
    days: int = 30,
    min_sales: int = 2,
    top: int = 20,
    professions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """The restock, hot-category and trending lists stacked under one schema."""
    null_long = F.lit(None).cast("long")
    r = restock_items(sales, as_of, days, min_sales, top, professions, categories).select(
        F.lit("restock").alias("section"),
        "rank",
        F.col("item").alias("name"),
        F.col("sold").alias("count_value"),
        F.col("credits").cast("long").alias("credits"),
        null_long.alias("delta"),
    )
    h = hot_categories(sales, as_of, days, top, professions, categories).select(
        F.lit("hot").alias("section"),
        "rank",
        F.col("category").alias("name"),
        F.col("sales").alias("count_value"),
        F.col("credits").cast("long").alias("credits"),
        null_long.alias("delta"),
    )
    t = trending_categories(sales, as_of, professions, categories).select(
        F.lit("trending").alias("section"),
        "rank",
        F.col("category").alias("name"),
        F.col("last_month").alias("count_value"),
        null_long.alias("credits"),
        F.col("delta").cast("long").alias("delta"),
    )
    return r.unionByName(h).unionByName(t)
