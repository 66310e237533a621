"""Display labels for missing classifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNCATEGORIZED = "(uncategorized)"
UNKNOWN = "(unknown)"
# The saved all-history revenue queries use a capitalised label for both columns.
SAVED_QUERY_LABEL = "Uncategorized"


def fill(c: str | Column, label: str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(label))


def category_label(c: str = "category") -> Column:
    return fill(c, UNCATEGORIZED)


def profession_label(c: str = "profession") -> Column:
    return fill(c, UNKNOWN)


def month_of(c: str = "sale_date") -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def year_of(c: str = "sale_date") -> Column:
    return F.date_format(F.col(c), "yyyy")
