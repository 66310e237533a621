"""Approximate aggregates with stated error bounds, each one sketch per group made in one pass.

* distinct customers: theta sketches;
* price quantiles: KLL sketches;
* heavy hitters: frequent-items summaries (``approx_top_k``).

Sketches have a fixed size and merge, so groups of any size cost the same to combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.labels import category_label, month_of

# Distinct values that a theta sketch keeps, as a power of two: exact up to that many, then within 0.8 % (one standard error).
DISTINCT_KEPT = 14
# Size of a KLL sketch: quantiles are off by about 0.1 % of the ranks, and exact for groups smaller than this.
QUANTILE_SIZE = 4096


def approx_distinct_customers(sales: DataFrame) -> DataFrame:
    """Per month and shop: exact sale count and approximate distinct customers."""
    sketch = F.call_function("theta_sketch_agg", F.col("customer_id"), F.lit(DISTINCT_KEPT))
    found = sales.groupBy(month_of().alias("month"), "vendor").agg(F.count(F.lit(1)).alias("sales"), sketch.alias("sketch"))
    return found.select("month", "vendor", "sales", F.call_function("theta_sketch_estimate", "sketch").cast("long").alias("customers"))


def approx_item_price_quantiles(sales: DataFrame) -> DataFrame:
    """Per category label: exact count and approximate 25th, 50th and 75th percentile prices, which are prices that occur."""
    sketch = F.call_function("kll_sketch_agg_bigint", F.col("amount"), F.lit(QUANTILE_SIZE))
    found = sales.groupBy(category_label().alias("category")).agg(F.count(F.lit(1)).alias("sales"), sketch.alias("sketch"))
    return found.select("category", "sales", *[
        F.call_function("kll_sketch_get_quantile_bigint", F.col("sketch"), F.lit(q).cast("double")).alias(name)
        for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75))
    ])


# Items that a heavy-hitter summary keeps; its counts are too high by a few times N / ITEMS_TRACKED at most.
ITEMS_TRACKED = 10_000


def approx_top_items(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items sold most, ties by item, with counts that are never too low.

    One pass over the sales: each partition's frequent-items summary has a fixed size, and summaries merge.
    """
    found = sales.filter(F.col("item").isNotNull()).agg(F.expr(f"approx_top_k(item, {ITEMS_TRACKED}, {ITEMS_TRACKED})").alias("top"))
    items = found.select(F.explode("top").alias("t")).select("t.item", F.col("t.count").alias("est_sold"))
    return items.orderBy(F.desc("est_sold"), F.asc("item")).limit(k)
