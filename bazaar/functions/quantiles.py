"""Exact order statistics per group without collecting a group into one task.

Values are first counted per ``(group, value)`` -- partial aggregation folds a
hot group map-side -- and the running count over each group's distinct values
then locates the wanted positions. A group contributes one row per distinct
value, never one row per fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``groups..., value, cnt, cum, n``: running counts over each group's sorted distinct values."""
    return running_counts(df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt")), groups, value)


def running_counts(counted: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``counted`` (``groups..., value, cnt``) with the running count ``cum`` and the group's total ``n``."""
    w = Window.partitionBy(*groups).orderBy(value)
    return counted.withColumn(
        "cum", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("n", F.sum("cnt").over(Window.partitionBy(*groups)))


def value_at(position: Column, value: str) -> Column:
    """Aggregate: the value whose running-count interval ``(cum - cnt, cum]`` holds ``position``."""
    hit = (F.col("cum") - F.col("cnt") < position) & (F.col("cum") >= position)
    return F.min(F.when(hit, F.col(value)))


def lower_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, qs: dict[str, float], nearest: bool = False
) -> DataFrame:
    """Per group, for each ``name -> q``, the value at position ``ceil(q * n)`` (1-based, ascending).

    With ``nearest`` the position is the one closest to ``q * n`` instead.
    """
    vc = value_counts(df, groups, value)

    def position(q: float):
        raw = F.lit(q) * F.col("n")
        pos = F.floor(raw + F.lit(0.5)) if nearest else F.ceil(raw)
        return F.least(F.greatest(pos, F.lit(1)), F.col("n"))

    aggs = [value_at(position(q), value).alias(name) for name, q in qs.items()]
    return vc.groupBy(*groups).agg(F.first("n").alias("n"), *aggs)


def median_of_counts(vc: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group of running value counts, the median (mean of the two middle values for an even count) and ``n``."""
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    return vc.groupBy(*groups).agg(
        F.first("n").alias("n"),
        ((value_at(lo, value).cast("double") + value_at(hi, value).cast("double")) / 2).alias(name),
    )
