"""Mail parsing and mail-folder quality jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import mail as m
from bazaar.operators import mail_quality as q
from bazaar.plans.params import SELLER_TAG
from bazaar.sources import tables as t


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    return m.scan_mail_files(t.mail_files(spark, root))


def parsed_mail(spark: SparkSession, root: str) -> DataFrame:
    return m.parse_mail(_scanned(spark, root), SELLER_TAG)


def scan_mail_files(spark: SparkSession, root: str) -> DataFrame:
    return m.scan_mail_files(t.mail_files(spark, root), keep_content=False)


def mail_lines(spark: SparkSession, root: str) -> DataFrame:
    return m.mail_lines(_scanned(spark, root)).select("file_path", "mail_id", "lines", "n_lines")


def parse_mail_events(spark: SparkSession, root: str) -> DataFrame:
    return m.parse_mail_events(m.mail_lines(_scanned(spark, root))).select(
        "file_path", "mail_id", "event_type", "epoch_seconds", "event_time", "body"
    )


def extract_sales(spark: SparkSession, root: str) -> DataFrame:
    return m.extract_sales(parsed_mail(spark, root))


def extract_purchases(spark: SparkSession, root: str) -> DataFrame:
    return m.extract_purchases(parsed_mail(spark, root))


def mail_rejects(spark: SparkSession, root: str) -> DataFrame:
    return m.mail_rejects(parsed_mail(spark, root))


def strip_item_suffix(spark: SparkSession, root: str) -> DataFrame:
    return parsed_mail(spark, root).filter("s_ok").select(
        "file_path", F.col("s_item").alias("item"), "item_clean"
    )


def classify_sales(spark: SparkSession, root: str) -> DataFrame:
    return m.classify_sales(parsed_mail(spark, root))


def classify_purchases(spark: SparkSession, root: str) -> DataFrame:
    return m.classify_purchases(parsed_mail(spark, root))


def duplicate_mail_copies(spark: SparkSession, root: str) -> DataFrame:
    return q.duplicate_mail_copies(m.mail_lines(_scanned(spark, root)))


def late_mail_lag(spark: SparkSession, root: str) -> DataFrame:
    return q.late_mail_lag(m.parse_mail_events(m.mail_lines(_scanned(spark, root))))


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return q.ingest_quality_report(parsed_mail(spark, root))


def new_mail(spark: SparkSession, root: str) -> DataFrame:
    return q.new_mail(parsed_mail(spark, root), t.ledger(spark, root))
