"""How much to keep in stock, from the demand of the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.period import date_literal, ntz_literal


def stock_targets(sales: DataFrame, as_of: dt.date, start: dt.date, days: int = 30, service: int = 90) -> DataFrame:
    """``item, counted_days, recent, target, peak``: units that meet ``days`` days' demand on ``service`` per cent of days.

    The demand of a day is the number of sales on it and the ``days - 1`` days
    before. Days count from ``start``, or from an item's first sale if that is
    later, to ``as_of``. ``recent`` is the demand of ``as_of``, ``peak`` the
    highest. Items without a name are left out.

    A sale raises the demand on its day and lowers it ``days`` days later, so an
    item needs one row for each change of its demand, not one for each day.
    """
    before = start - dt.timedelta(days=days)  # older sales only tell that the item was sold by then
    sold = sales.filter((F.col("item") != "") & (F.col("sale_date") < ntz_literal(as_of + dt.timedelta(days=1))))
    daily = sold.groupBy("item", F.greatest(F.to_date("sale_date"), date_literal(before)).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    change = F.explode(F.array(
        F.struct(F.greatest("day", date_literal(start)).alias("day"), F.col("n").alias("change")),
        F.struct(F.greatest(F.date_add("day", days), date_literal(start)).alias("day"), (-F.col("n")).alias("change")),
    )).alias("c")
    changes = daily.select("item", change).select("item", "c.*").filter(F.col("day") <= date_literal(as_of))
    changes = changes.groupBy("item", "day").agg(F.sum("change").alias("change"))

    by_day = Window.partitionBy("item").orderBy("day")
    until = F.coalesce(F.lead("day").over(by_day), date_literal(as_of + dt.timedelta(days=1)))
    spans = changes.select("item", "day", F.sum("change").over(by_day).alias("demand"), F.datediff(until, "day").alias("days"))
    total = F.sum("days").over(Window.partitionBy("item"))
    ranked = spans.withColumns({"upto": F.sum("days").over(Window.partitionBy("item").orderBy("demand")), "total": total})
    met = F.col("upto") * 100 >= F.col("total") * service
    return ranked.groupBy("item").agg(
        F.first("total").cast("int").alias("counted_days"), F.max_by("demand", "day").alias("recent"),
        F.min(F.when(met, F.col("demand"))).alias("target"), F.max("demand").alias("peak"),
    )
