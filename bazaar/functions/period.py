"""Reporting periods: which sales a report covers.

A period starts at midnight of a date derived from ``as_of`` and has no
upper bound, so rows dated after ``as_of`` still count. Precedence when several
options are set: ``all`` > ``ytd`` > ``months``; ``days`` is used by the
recommendation jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """One of: all history, year to date, the last N months or the last N days."""

    months: int | None = 12
    days: int | None = None
    ytd: bool = False
    all_history: bool = False

    def start(self, as_of: dt.date) -> dt.date | None:
        """First day covered, or None for all history."""
        if self.all_history:
            return None
        if self.ytd:
            return dt.date(as_of.year, 1, 1)
        if self.days is not None:
            return as_of - dt.timedelta(days=self.days)
        months = 12 if self.months is None else self.months
        # First of the month N months back, plus (day - 1) days: may spill into
        # the following month (31 March minus one month is 3 March).
        idx = as_of.year * 12 + (as_of.month - 1) - months
        first = dt.date(idx // 12, idx % 12 + 1, 1)
        return first + dt.timedelta(days=as_of.day - 1)

    def label(self, as_of: dt.date) -> str:
        if self.all_history:
            return "All history"
        if self.ytd:
            return f"Year to date {as_of.year}"
        if self.days is not None:
            return f"Last {self.days} days up to {as_of.isoformat()}"
        return f"Last {12 if self.months is None else self.months} months up to {as_of.isoformat()}"


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def ntz_literal(d: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if not isinstance(d, dt.datetime):
        d = dt.datetime(d.year, d.month, d.day)
    return F.expr(f"TIMESTAMP_NTZ'{d.strftime('%Y-%m-%d %H:%M:%S')}'")


def date_literal(d: dt.date) -> Column:
    return F.expr(f"DATE'{d.isoformat()}'")


def since(df: DataFrame, start: dt.date | None, column: str = "sale_date") -> DataFrame:
    """Rows at or after midnight of ``start``; the literal bound reaches the Parquet scan."""
    if start is None:
        return df
    return df.filter(F.col(column) >= ntz_literal(start))


def filter_period(df: DataFrame, period: Period, as_of: dt.date, column: str = "sale_date") -> DataFrame:
    return since(df, period.start(as_of), column)
