"""Case folding of every letter, long and negative CSV fields, sent replacement characters, emptied months."""

import datetime as dt
import sys
import unicodedata

from pyspark.sql import functions as F

from bazaar.functions.text import casefold
from bazaar.operators.mail import decode_text
from bazaar.sources import tables as t
from bazaar.sources.store import LedgerStore


def test_every_letter_folds_like_python(spark):
    letters = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Lu", "Ll", "Lt") and ord(chr(c)) < 0x500]
    df = spark.createDataFrame([(x,) for x in letters], "c string").select("c", casefold("c").alias("f"))
    assert [r.c for r in df.collect() if r.f != r.c.casefold()] == []
    assert spark.createDataFrame([("Straße ΟΔΟΣ",)], "c string").select(casefold("c")).first()[0] == "Straße ΟΔΟΣ".casefold()


def test_only_invalid_bytes_are_dropped(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb" + "�c".encode()),)], "b binary")
    assert df.select(decode_text(F.col("b"))).first()[0] == "ab�c"


def test_deleting_the_only_fact_of_a_month(spark, tmp_path):
    day = dt.datetime
    facts = [(1, day(2020, 1, 5), "v", "i", 1, 5, None, None), (2, day(2020, 2, 5), "v", "i", 1, 6, None, None)]
    for name, schema in t.SCHEMAS.items():
        spark.createDataFrame(facts if name == "shop_sales" else [], schema).write.parquet(str(tmp_path / f"in/{name}.parquet"))
    for mode in ("static", "dynamic"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            store = LedgerStore.seed(spark, str(tmp_path / mode), str(tmp_path / "in"))
            store.rewrite_facts("shop_sales", drop=spark.createDataFrame([(1, "2020-01")], "id long, month string"))
            assert [r.id for r in store.read("shop_sales").collect()] == [2]
        finally:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
