"""Market-basket analysis: items bought together by one customer on one day.

Pairs are counted directly among the items common enough to form one. Sets of
any size come from Spark ML's distributed FP-growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.sources.workspace import stage


def baskets(sales: DataFrame) -> DataFrame:
    """``customer_id, day, items``: the distinct non-empty item texts of one customer on one date."""
    return (
        sales.filter(F.col("item") != "")
        .groupBy("customer_id", F.to_date("sale_date").alias("day"))
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def _fp_growth(b: DataFrame, min_count: int) -> DataFrame:
    """All item sets in at least ``min_count`` baskets: ``items, freq``."""
    n = b.count()
    if n == 0:
        return b.sparkSession.createDataFrame([], "items array<string>, freq long")
    # FP-growth keeps sets with freq >= ceil(minSupport * n); half a basket below
    # the wanted count keeps floating-point rounding from raising the bar.
    support = max(min_count - 0.5, 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(b)
    return model.freqItemsets


def basket_pairs(sales: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Item pairs found together in at least ``min_baskets`` baskets, with support, confidence and lift.

    Items in fewer baskets are in no such pair and leave the baskets first. A
    basket's pairs are counted where they are made, before the shuffle.
    """
    b = stage(baskets(sales).select(F.monotonically_increasing_id().alias("basket"), "items"), "baskets")
    n = b.count()
    held = b.select("basket", F.explode("items").alias("item"))
    singles = stage(held.groupBy("item").agg(F.count(F.lit(1)).alias("n_item")).filter(F.col("n_item") >= min_baskets), "items")
    common = held.join(singles.select("item"), "item").groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("items"))
    firsts = common.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = (
        firsts.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= min_baskets)
    )
    a = singles.select(F.col("item").alias("item_a"), F.col("n_item").alias("n_a"))
    bb = singles.select(F.col("item").alias("item_b"), F.col("n_item").alias("n_b"))
    j = pairs.join(a, "item_a").join(bb, "item_b")
    total = F.lit(float(n))
    support = F.col("baskets") / total
    return j.select(
        "item_a",
        "item_b",
        F.col("baskets").cast("long").alias("baskets"),
        support.alias("support"),
        (F.col("baskets") / F.col("n_a")).alias("confidence"),
        (support / ((F.col("n_a") / total) * (F.col("n_b") / total))).alias("lift"),
    )


def frequent_itemsets(sales: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Every item set contained in at least ``min_support`` of all baskets."""
    b = baskets(sales).select("items")
    n = b.count()
    threshold = min_support * n
    sets = _fp_growth(b, max(int(math.ceil(threshold)), 1)).filter(F.col("freq") >= F.lit(threshold))
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("baskets"),
        (F.col("freq") / F.lit(float(max(n, 1)))).alias("support"),
    )
