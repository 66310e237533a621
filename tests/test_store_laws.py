"""Customer resolution and ledger merges on a small made-up store."""

import datetime as dt

from bazaar.operators.ingest import resolve_customer_ids
from bazaar.sources import tables as t
from bazaar.sources.store import LedgerStore


def test_names_match_exactly_and_get_one_id(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    # made-up customers and incoming sale names
    store.replace("shop_customers", spark.createDataFrame([(7, "Mira", 0, 0)], t.CUSTOMERS_SCHEMA))
    names = spark.createDataFrame([("Mira",), ("mira",), ("mira",), ("Oren",)], "customer string")
    got = {r.customer: (r.existing, r.customer_id) for r in resolve_customer_ids(store, names).collect()}
    assert got["Mira"] == (True, 7)
    assert not got["mira"][0] and not got["Oren"][0]
    assert len({got["mira"][1], got["Oren"][1], 7}) == 3
    stored = store.read("shop_customers").collect()
    assert sorted(r.name for r in stored) == ["Mira", "Oren", "mira"]
    assert all(r.total_spent == 0 and r.total_purchases == 0 for r in stored if r.name != "Mira")
    again = {r.customer: r.customer_id for r in resolve_customer_ids(store, names).collect()}
    assert again == {k: v[1] for k, v in got.items()} and store.read("shop_customers").count() == 3
