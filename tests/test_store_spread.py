"""Writes to the store are shared out evenly and leave few files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.sources.store import LedgerStore, fact_schema


@pytest.fixture
def as_planned(spark):
    """Joins shuffle as they do with large tables, and small parts are not put together."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def sales_of(spark, n: int, months: int, key):
    day = F.make_date(F.lit(2020), (F.col("id") % months + 1).cast("int"), F.lit(1)).cast("timestamp_ntz")
    rows = spark.range(n).select(
        "id", day.alias("sale_date"), F.lit("v").alias("vendor"), F.lit("i").alias("item"), F.lit(1).cast("long").alias("customer_id"),
        F.lit(5).cast("long").alias("amount"), *[F.lit(None).cast("string").alias(c) for c in ("profession", "category")], key.alias("source_key"),
    )
    return rows.repartition(8)


def test_appending_adds_few_files(spark, tmp_path, as_planned):
    store = LedgerStore(spark, str(tmp_path))
    rows = store.stage(sales_of(spark, 2400, 12, F.col("id").cast("string")), "rows")
    assert store.append_facts("shop_sales", rows) == 2400 and store.append_facts("shop_sales", rows) == 0
    assert len(store.read("shop_sales").inputFiles()) <= 12 + 8


def test_rewriting_a_month_of_facts_without_keys_is_shared_out(spark, tmp_path, as_planned):
    store = LedgerStore(spark, str(tmp_path))
    stored = sales_of(spark, 4000, 1, F.lit(None).cast("string"))
    stored.withColumn("month", F.lit("2020-01")).write.partitionBy("month").parquet(str(tmp_path / "shop_sales"))
    new = (9000, dt.datetime(2020, 1, 2), "v", "new", 1, 5, None, None, "/a.mail")
    add = store.stage(spark.createDataFrame([new], fact_schema("shop_sales")), "add")
    drop = store.stage(spark.createDataFrame([(7, "2020-01")], "id long, month string"), "drop")
    store.rewrite_facts("shop_sales", drop, add)
    assert {r.id for r in store.read("shop_sales").select("id").collect()} == {*range(4000), 9000} - {7}
    staged = spark.read.parquet(str(tmp_path / "_staging" / store.run_id / "*-rewrite-shop_sales"))
    assert max(r["count"] for r in staged.groupBy(F.input_file_name()).count().collect()) < 2000
