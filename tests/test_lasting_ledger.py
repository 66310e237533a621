"""A ledger that lives across many calls: loads, refreshes, repairs and imports, on made-up mail, sales and names."""

import collections
import datetime as dt
import random

import pytest

from bazaar.operators import repairs
from bazaar.operators.ingest import load_mail, update_ledger
from bazaar.operators.mail import read_mail_folder
from bazaar.operators.summary import daily_sales, refresh_daily_sales
from bazaar.sources import tables as t
from bazaar.sources.store import LedgerStore

DAY = dt.datetime


def mail(mail_id, when, item="rifle", customer="Mira", price=10, vendor="Ironreach Weapons"):
    """A made-up sale notice."""
    body = f"Vendor: {vendor} has sold {item} to {customer} for {price} credits."
    return "\n".join([mail_id, "auctioneer", "Vendor Sale Complete", f"TIMESTAMP: {int(when.replace(tzinfo=dt.timezone.utc).timestamp())}", body, "bye"]).encode()


def sale(id_, day, customer_id=1, amount=5, vendor="Shop", item="cake", profession="Chef", category="Chef"):
    return (id_, day, vendor, item, customer_id, amount, profession, category)


@pytest.fixture
def ledger(spark, tmp_path):
    """Makes a store of given rows; tables not named are empty."""
    def make(**rows):
        folder = str(tmp_path / f"tables{random.random()}")
        for name, schema in t.SCHEMAS.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
        return LedgerStore.seed(spark, folder + "-store", folder)
    return make


def listing(spark, files):
    return spark.createDataFrame([(path, 100 + i, bytearray(content)) for i, (path, content) in enumerate(files)], t.MAIL_FILES_SCHEMA)


@pytest.mark.parametrize("by_arrival", [False, True])
def test_reprocessed_mail_claims_its_id_before_copies(spark, ledger, by_arrival):
    store = ledger(
        shop_customers=[(1, "Mira", 0, 0)], shop_sales=[sale(7, DAY(2024, 3, 1), category=None), sale(8, DAY(2024, 1, 1))],
        mail_ingests=[(1, None, "/b.mail", 1, DAY(2024, 3, 1), 7, None)],
    )
    content = mail("m1", DAY(2024, 4, 2))
    before = store.month_versions("shop_sales")
    done = {r.file_path: r for r in load_mail(store, listing(spark, [("/a.mail", content), ("/b.mail", content), ("/c.mail", content)]), "Q", by_arrival).collect()}
    assert {p: r.outcome for p, r in done.items()} == {"/a.mail": "skipped", "/b.mail": "inserted", "/c.mail": "skipped"}
    sales = {r.id: r for r in store.read("shop_sales").collect()}
    assert len(sales) == 2 and 7 not in sales  # the old sale went, in another month than the new one's
    [row] = store.read("mail_ingests").collect()
    assert (row.mail_id, row.file_path, row.sale_id) == ("m1", "/b.mail", max(sales))
    assert store.month_versions("shop_sales")["2024-01"] == before["2024-01"]  # not rewritten


def test_repeated_loads_and_a_missing_folder(spark, ledger, tmp_path):
    store = ledger()
    files = [(f"/{i}.mail", mail(f"m{i % 6}", DAY(2024, 1 + i % 3, 5), customer=f"c{i % 4}")) for i in range(8)] + [("/x.mail", b"m9\nno mail")]
    rows = [update_ledger(store, listing(spark, files[:n]), "Q").first() for n in (4, 9, 9)]
    rows.append(update_ledger(store, read_mail_folder(spark, str(tmp_path / "nowhere")), "Q").first())
    assert [tuple(r) for r in rows] == [
        (4, 4, 0, 0, 0, 4, 0, 4), (9, 2, 0, 6, 1, 6, 0, 4), (9, 0, 0, 8, 1, 6, 0, 4), (0, 0, 0, 0, 0, 6, 0, 4),
    ]
    assert store.decisions().select("run").distinct().count() == 3  # the last call had no files


def grouped(store):
    out = collections.Counter(), collections.Counter()
    for r in store.read("shop_sales").collect():
        key = (r.sale_date.date(), r.vendor, r.category or "(uncategorized)")
        out[0][key] += 1
        out[1][key] += r.amount
    return {(*k, n, out[1][k]) for k, n in out[0].items()}


def test_summary_follows_every_change(spark, ledger):
    store = ledger(
        shop_customers=[(1, "Mira", 0, 0)], mail_ingests=[(1, "m1", "/b.mail", 1, DAY(2024, 3, 1), 1, None)],
        shop_sales=[sale(1, DAY(2024, 3, 1), category=None)] + [sale(i, DAY(2024, 1 + i % 2, 3, 5), amount=i) for i in range(2, 9)],
    )
    assert refresh_daily_sales(store) == ["2024-01", "2024-02", "2024-03"] and refresh_daily_sales(store) == []
    untouched = set(store.read("daily_sales").filter("month = '2024-02'").inputFiles()) - set(store.read("daily_sales").filter("month = '2024-03'").inputFiles())
    load_mail(store, listing(spark, [("/b.mail", mail("m1", DAY(2024, 1, 9))), ("/d.mail", mail("m2", DAY(2024, 5, 9)))]), "Q")
    assert refresh_daily_sales(store) == ["2024-01", "2024-03", "2024-05"]
    assert {tuple(r) for r in daily_sales(store).collect()} == grouped(store)
    assert untouched <= set(store.read("daily_sales").inputFiles())
    assert refresh_daily_sales(store) == []


def test_merged_customers_keep_all_sales(spark, ledger):
    names = ["Mira Vale", "mira  vale ", "MIRA VALE", "Straße", "STRASSE", "Móra", "Mora"]
    sales = [sale(i, DAY(2024, 1 + i % 3, 2), customer_id=i % 9, amount=i) for i in range(1, 40)]
    store = ledger(shop_customers=[(i, n, 99, 99) for i, n in enumerate(names)], shop_sales=sales)
    into = {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6}
    rows = {r.id: r for r in repairs.merge_customers(store).collect()}
    assert {k: (r.name, r.merged) for k, r in rows.items()} == {0: ("Mira Vale", 2), 3: ("Straße", 1), 5: ("Móra", 0), 6: ("Mora", 0)}
    for k, r in rows.items():
        own = [s[5] for s in sales if into.get(s[4], s[4]) == k]
        assert (r.total_spent, r.total_purchases) == (sum(own), len(own))
    stored = {r.id: r for r in store.facts("shop_sales").collect()}
    assert {i: r.customer_id for i, r in stored.items()} == {s[0]: into.get(s[4], s[4]) for s in sales}
    assert all(tuple(stored[s[0]])[5:] == s[5:] for s in sales)
    assert all(r.merged == 0 for r in repairs.merge_customers(store).collect())


def test_labels_get_their_standard_spelling(spark, ledger):
    labels = [("chef", " TWO hand\t"), ("Chef", "Two Hand"), ("", "Odd One"), ("  ", None), ("loot", "RIFLE")]
    store = ledger(
        shop_sales=[sale(i, DAY(2024, 1 + i % 2, 1), profession=p, category=c) for i, (p, c) in enumerate(labels)],
        shop_purchases=[(1, DAY(2024, 1, 1), "vial", "Field", 3, "blood"), (2, DAY(2024, 1, 1), "vial", "Field", 3, "Blood")],
    )
    got = {(r.table_name, r.id): (r.profession, r.category) for r in repairs.standardize_labels(store).collect()}
    assert got == {
        ("shop_sales", 0): ("Chef", "Two Hand"), ("shop_sales", 2): (None, "Odd One"), ("shop_sales", 3): (None, None),
        ("shop_sales", 4): ("loot", "Rifle"), ("shop_purchases", 1): (None, "Blood"),
    }
    assert {r.id: (r.profession, r.category) for r in store.facts("shop_sales").collect()}[0] == ("Chef", "Two Hand")
    assert repairs.standardize_labels(store).count() == 0


#: Made-up exports: two files with their columns in another order, bad lines among them.
EXPORTS = {
    "a.csv": ["Date,Vendor,Customer,Item,Price", "1/2/24,Shop,Mira,cake,5", "1/2/24,Shop,Mira,cake,5", "13/1/24,Shop,Nobody,cake,5", "2/3/24,Shop,Oren,pie,7"],
    "b.csv": ["Price,Item,Customer,Vendor,Date", "9,rifle,Oren,Arms,3/4/24", "x,rifle,Ghost,Arms,3/4/24", "", "1,rifle,New One,Arms,3/4/24"],
}
LINES = [(f, i, line) for f, lines in EXPORTS.items() for i, line in enumerate(lines, 1)]


def test_rebuilt_ledger(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "store"))
    files = [("/a.mail", mail("m1", DAY(2024, 1, 5), customer="Oren", price=3)), ("/b.mail", mail("m1", DAY(2024, 1, 5), customer="Oren", price=3))]
    repairs.rebuild_ledger(store, spark.createDataFrame(LINES, t.CSV_LINES_SCHEMA), listing(spark, files), "Q")
    got = {(r.fact_type, r.month, r.category): (r.facts, r.credits, r.customers) for r in repairs.facts_by_month(store).collect()}
    assert got == {
        ("sale", "2024-01", "(uncategorized)"): (2, 10, 1), ("sale", "2024-01", "Rifle"): (1, 3, 1),
        ("sale", "2024-02", "(uncategorized)"): (1, 7, 1), ("sale", "2024-03", "(uncategorized)"): (2, 10, 2),
    }
    totals = {r.name: (r.total_spent, r.total_purchases) for r in store.read("shop_customers").collect()}
    assert totals == {"Mira": (10, 2), "Oren": (19, 3), "New One": (1, 1)}
