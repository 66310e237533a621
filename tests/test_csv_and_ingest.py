"""CSV cleaning against Python's csv module, and the laws of the incremental ingest."""

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaar.operators import ingest as ing
from bazaar.operators import mail as m
from bazaar.sources import tables as t
from bazaar.sources.store import LedgerStore

DATE = re.compile(r"^(1[0-2]|0[1-9]|[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9])/([0-9]{2})$")
PRICE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def clean_py(header, fields):
    if len(fields) < len(header):
        return ("short_row",)
    row = dict(zip(header, fields))
    d = DATE.match(row.get("Date") or "")
    day = None
    if d:
        yy = int(d.group(3))
        try:
            day = dt.datetime(yy + (1900 if yy >= 69 else 2000), int(d.group(1)), int(d.group(2)))
        except ValueError:
            day = None
    if day is None:
        return ("bad_date",)
    price = (row.get("Price") or "").replace(",", "").replace('"', "").strip()
    if not PRICE.match(price):
        return ("bad_price",)
    amount = int(float(price))
    if amount < 0:
        return ("negative_price",)

    def label(k):
        return (row.get(k) or "").strip() or None

    return (None, day, row["Vendor"].strip(), row["Customer"].strip(), row["Item"].strip(), amount,
            label("Profession"), label("Category"))


@pytest.fixture(scope="module")
def small_store(spark, tmp_path_factory):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = LedgerStore.seed(spark, str(tmp_path_factory.mktemp("store")), root)
    return root, store


def run_once(spark, root, store):
    parsed = m.parse_mail(m.scan_mail_files(t.mail_files(spark, root)), "Qorvin")
    plan = ing.plan_ingest(parsed, store.read("mail_ingests"), store.facts("shop_sales"), store.facts("shop_purchases"))
    staged = store.stage(plan, "outcomes")
    return staged, ing.apply_ingest(store, staged)


def test_ingest_laws(spark, small_store):
    root, store = small_store
    scanned = m.scan_mail_files(t.mail_files(spark, root)).count()
    sales_before = store.read("shop_sales").count()
    purchases_before = store.read("shop_purchases").count()
    first, counts = run_once(spark, root, store)
    assert sum(counts.values()) == scanned
    ins = first.filter("outcome = 'inserted'")
    new_sales = ins.filter("event_type = 'sale' AND NOT reprocess").count()
    new_purchases = ins.filter("event_type = 'purchase' AND NOT reprocess").count()
    assert store.read("shop_sales").count() == sales_before + new_sales
    assert store.read("shop_purchases").count() == purchases_before + new_purchases
    # failed files leave no ledger row; every inserted file has exactly one
    ledger = store.read("mail_ingests")
    failed = first.filter("outcome = 'failed' AND NOT reprocess").select("file_path")
    assert ledger.join(failed, "file_path", "left_semi").count() == 0
    assert ledger.join(ins.select("file_path"), "file_path", "left_semi").count() == ins.count()
    assert ledger.groupBy("file_path").count().filter("count > 1").count() == 0
    # ids stay unique
    for name in ("shop_sales", "shop_purchases", "mail_ingests", "shop_customers"):
        df = store.read(name)
        assert df.select("id").distinct().count() == df.count(), name
    # a second run inserts only files that are still incomplete and keeps fact counts
    n_sales, n_purchases = store.read("shop_sales").count(), store.read("shop_purchases").count()
    second, _ = run_once(spark, root, store)
    assert second.filter("outcome = 'inserted' AND NOT reprocess").count() == 0
    assert store.read("shop_sales").count() == n_sales
    assert store.read("shop_purchases").count() == n_purchases


def test_append_is_retry_safe(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    assert store.read("shop_sales").count() == 0  # never written reads as empty
    rows = spark.createDataFrame(
        # made-up sales for the test
        [(dt.datetime(2024, 1, 2, 3, 4, 5), "Shop", "rifle", 1, 10, None, None, "a"),
         (dt.datetime(2024, 2, 2, 3, 4, 5), "Shop", "rifle", 1, 20, None, None, "b")],
        "sale_date timestamp_ntz, vendor string, item string, customer_id long, amount long, "
        "profession string, category string, source_key string",
    )
    staged = store.with_new_ids(rows, "shop_sales")
    assert store.append_facts("shop_sales", staged) == 2
    assert store.append_facts("shop_sales", staged) == 0
    assert store.read("shop_sales").select("month").distinct().count() == 2
    store.rewrite_facts("shop_sales", drop=store.read("shop_sales").filter("source_key = 'a'").select("id", "month"))
    left = store.read("shop_sales").collect()
    assert [r.source_key for r in left] == ["b"]
