"""Connected buyer circles: customers linked through rarely bought items.

Each rare item links its buyers to the smallest of them, one edge per buyer, so
no customer pairs are ever listed; the circles are the components of that graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.components import connected_components
from bazaar.sources.workspace import stage


def customer_item_communities(sales: DataFrame, max_buyers: int = 50) -> DataFrame:
    """``customer_id, component, size`` over items with fewer than ``max_buyers`` distinct buyers.

    ``component`` is the smallest customer id of the connected component.
    """
    pairs = stage(sales.select("customer_id", "item").distinct(), "buyers")
    rare = (
        pairs.groupBy("item")
        .agg(F.count(F.lit(1)).alias("_buyers"), F.min("customer_id").alias("_first"))
        .filter(F.col("_buyers") < max_buyers)
    )
    links = pairs.join(rare.select("item", "_first"), "item").select(F.col("customer_id").alias("a"), F.col("_first").alias("b"))
    found = connected_components(links)
    labels = stage(
        links.select(F.col("a").alias("customer_id")).distinct()
        .join(found.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("component")),
        "circles",
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("customer_id", "component", "size")
