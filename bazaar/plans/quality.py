"""Ledger data-quality jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import mail as m
from bazaar.operators import quality as q
from bazaar.sources import tables as t


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return q.constraint_violations(
        t.customers(spark, root), t.sales(spark, root), t.purchases(spark, root), t.ledger(spark, root)
    )


def incomplete_ingests(spark: SparkSession, root: str) -> DataFrame:
    return q.incomplete_ingests(t.ledger(spark, root), t.sales(spark, root), t.purchases(spark, root))


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lines = m.mail_lines(m.scan_mail_files(t.mail_files(spark, root)))
    return q.ledger_reconciliation(t.ledger(spark, root), lines, t.sales(spark, root), t.purchases(spark, root))
