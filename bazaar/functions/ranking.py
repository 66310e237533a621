"""Ordering helpers that keep ranking work distributed.

* :func:`top_k` -- ``orderBy(...).limit(k)`` plans as a per-partition top-k followed
  by a merge of at most ``k`` rows per partition, so numbering the survivors
  touches only ``k`` rows.
* :func:`rank_labels` -- numbering for aggregated outputs holding one row per
  label (category, profession, vendor); their size is the label vocabulary,
  not the fact table.
* :func:`global_rank` -- positions over an unbounded DataFrame (one row per
  customer, say) from a range-partitioned sort, per-partition counts and a
  broadcast of one offset per partition; no single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.sources.workspace import ensure_checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_labels(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of a per-label aggregate (bounded by the label vocabulary)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in ``order`` (ties must be broken by ``order``).

    The sorted data is checkpointed so partition boundaries are fixed; each
    row's position is its partition's offset plus its index inside the
    partition, read from ``monotonically_increasing_id``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_off") + local + F.lit(1))
        .drop("_pid", "_mid", "_off")
    )
