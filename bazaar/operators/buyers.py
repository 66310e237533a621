"""Who is likely to buy soon, learned from who bought after earlier dates."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.period import date_literal, ntz_literal
from bazaar.sources.workspace import stage

#: Sales are counted over these many days before a date, and over all time.
SPANS = (30, 90, 180, 365)


def buying_history(sales: DataFrame, dates: list[dt.date], days: int) -> DataFrame:
    """``customer_id, date, f_..., bought``: what a customer's sales before each date look like, and whether they buy in the ``days`` from it on.

    Customers without a sale before a date have no row for it. Sales are added
    up by day first, so a customer with very many is no more than their days.
    """
    end = max(dates) + dt.timedelta(days=days)
    daily = sales.filter(F.col("customer_id").isNotNull() & (F.col("sale_date") < ntz_literal(end)))
    daily = daily.groupBy("customer_id", F.to_date("sale_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    seen = daily.select("customer_id", "day", "n", F.explode(F.array(*map(date_literal, dates))).alias("date"))
    ago = F.datediff("date", "day")
    counts = {f"n{span}": F.sum(F.when(ago.between(1, span), F.col("n")).otherwise(0)) for span in SPANS}
    grouped = seen.filter(ago > -days).groupBy("customer_id", "date").agg(
        *[c.alias(name) for name, c in counts.items()],
        F.sum(F.when(ago > 0, F.col("n")).otherwise(0)).alias("ever"),
        F.count_if(ago > 0).alias("active"),
        F.min(F.when(ago > 0, ago)).alias("last"), F.max(ago).alias("first"),
        F.max(ago <= 0).alias("bought"),
    ).filter("ever > 0")
    rate = F.log((F.col("active") + 0.5) / (F.col("first") + days))
    features = [F.log1p(c).alias(f"f_{c}") for c in (*counts, "ever", "active", "last", "first")]
    return grouped.select("customer_id", "date", *features, rate.alias("f_rate"), "bought")


def likely_buyers(sales: DataFrame, as_of: dt.date, days: int = 30, lessons: int = 6) -> DataFrame:
    """``customer_id, probability, bought`` for each customer with a sale before ``as_of``.

    ``probability`` is that of a sale in the ``days`` from ``as_of`` on, by a
    logistic regression on the same question asked ``lessons`` times before, each
    ``days`` earlier, so that all answers were known by ``as_of``. Without
    both buyers and others to learn from it is the share of buyers, or a half.
    """
    dates = [as_of - dt.timedelta(days=days * i) for i in range(lessons + 1)]
    history = stage(buying_history(sales, dates, days), "buying-history")
    now = F.col("date") == date_literal(as_of)
    lesson = history.filter(~now).withColumn("label", F.col("bought").cast("double"))
    share = lesson.agg(F.avg("label")).first()[0]
    asked = history.filter(now)
    if share in (None, 0.0, 1.0):
        return asked.select("customer_id", F.lit(0.5 if share is None else share).alias("probability"), "bought")
    inputs = VectorAssembler(inputCols=[c for c in history.columns if c.startswith("f_")], outputCol="features")
    model = Pipeline(stages=[inputs, LogisticRegression(maxIter=50, regParam=1e-3, probabilityCol="chances")]).fit(lesson)
    return model.transform(asked).select("customer_id", vector_to_array("chances")[1].alias("probability"), "bought")
