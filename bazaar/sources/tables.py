"""The ledger's tables as stored Parquet, and their schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``mail_files`` (raw mail listing), ``csv_lines`` (raw export lines),
``shop_customers``, ``shop_sales``, ``shop_purchases`` and ``mail_ingests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("profession", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("item", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)
CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("total_spent", T.LongType()),
        T.StructField("total_purchases", T.LongType()),
    ]
)
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("mail_id", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_mtime", T.LongType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("purchase_id", T.LongType()),
    ]
)
MAIL_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_mtime", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "shop_sales": SALES_SCHEMA,
    "shop_purchases": PURCHASES_SCHEMA,
    "shop_customers": CUSTOMERS_SCHEMA,
    "mail_ingests": LEDGER_SCHEMA,
    "mail_files": MAIL_FILES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_sales")


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_purchases")


def customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_customers")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mail_ingests")


def mail_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mail_files")


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines")


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
