"""A daily sales summary that is stored and kept current, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.labels import category_label
from bazaar.sources.store import LedgerStore

SUMMARY = "daily_sales"


def refresh_daily_sales(store: LedgerStore) -> list[str]:
    """Bring the stored summary up to date; returns the months that were counted anew.

    Each month of the summary remembers which files of the sales table it was
    counted from. Months whose files are still the same are neither read nor
    written, whatever changed the others: new mail, replaced sales, an import.
    A refresh that broke off counts its months again, so nothing counts twice.
    """
    current = store.month_versions("shop_sales")
    counted = store.read("summary_months").groupBy("month").agg(F.max_by("version", "counted_at").alias("version"))
    known = {r.month: r.version for r in counted.collect()}  # one row per calendar month
    changed = sorted(month for month, version in current.items() if known.get(month) != version)
    if not changed:
        return []
    grouped = store.read_months("shop_sales", changed).groupBy(
        "month", F.to_date("sale_date").alias("day"), "vendor", category_label().alias("category")
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("credits"))
    store.overwrite_months(SUMMARY, grouped, changed)
    versions = store.spark.createDataFrame([(m, current[m]) for m in changed], "month string, version string")
    store.append("summary_months", versions.withColumn("counted_at", F.current_timestamp()))
    return changed


def daily_sales(store: LedgerStore) -> DataFrame:
    """The stored summary: ``day, vendor, category, sales, credits``."""
    return store.read(SUMMARY).select("day", "vendor", "category", "sales", "credits")
