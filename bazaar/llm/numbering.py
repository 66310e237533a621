"""Work on groups however large one of them is: gapless row numbers, and pairs dealt out in blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str) -> DataFrame:
    """Add ``column``: 0, 1, 2, ... inside each group of ``keys`` (which hold no nulls).

    ``order`` names the columns that decide a row's place; equal rows share no
    number but may swap theirs. A group is split by a hash of ``order`` into
    buckets of about ``ROWS_PER_BUCKET`` rows, each numbered by itself and moved
    up by the rows of the buckets before it. ``df`` is read three times, so pass
    a stored table.
    """
    buckets = df.count() // ROWS_PER_BUCKET + 1
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(0), *order), F.lit(buckets)))
    group = [*keys, "_bucket"]
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(*group).count()
        .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1
    return (
        tagged.withColumn("_place", place)
        .join(offsets, group)
        .withColumn(column, F.col("_place") + F.col("_before"))
        .drop("_bucket", "_place", "_before")
    )


def block_pairs(rows: Column, size: int, name: str) -> tuple[Column, Column]:
    """``block, parts``: how to compare all pairs of a group of ``rows`` in parts of at most two blocks.

    A row belongs to one block of about ``size`` rows, by a hash of column
    ``name``. It takes part wherever its block meets another or itself, so each
    pair of rows of different blocks is together in one part.
    """
    blocks = F.ceil(rows / size).cast("int")
    own = F.pmod(F.xxhash64(F.lit(1), name), blocks).cast("int")
    return own, F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.least(b, own) * blocks + F.greatest(b, own))
