"""Mail parsing checked against a plain-Python parse of every file in the folder."""

import os
import re

import pyarrow.parquet as pq
import pytest

from bazaar.functions.rules import PURCHASE_RULES, SALE_RULES
from bazaar.operators import mail as m
from bazaar.operators.mail_quality import new_mail
from bazaar.sources import tables as t

TAG = "Qorvin"
SALE = re.compile(
    r"Vendor:\s*(.+?)\s+has sold\s+(.+?)\s+to\s+(.+?)\s+for\s+([0-9]+)\s+credits", re.IGNORECASE
)
PURCHASE = re.compile(r'You have won the auction of "(.+?)" from "(.+?)" for ([0-9]+) credits', re.IGNORECASE)
STAMP = re.compile(r"TIMESTAMP:\s*([0-9]+)", re.IGNORECASE)


def is_mail(path: str, content: bytes) -> bool:
    name = path.rsplit("/", 1)[-1]
    return name.lower().endswith(".mail") and not name.startswith(("_", ".")) and len(content) > 0


def lines_of(content: bytes) -> list[str]:
    text = content.decode("utf-8", errors="ignore")
    return [s.strip() for s in re.split(r"\r\n|\r|\n", text) if s.strip()]


def classify_sale_py(vendor: str, item: str):
    v, i = vendor.casefold(), item.casefold()
    for rule in SALE_RULES:
        if rule.keyword in v:
            for ir in rule.items:
                if any(k in i for k in ir.keywords):
                    return (ir.profession or rule.profession, ir.category)
            return (rule.profession, rule.category)
    return (None, None)


def classify_purchase_py(item: str):
    i = item.casefold()
    for ir in PURCHASE_RULES:
        if any(k in i for k in ir.keywords):
            return ir.category
    return None


def parse_py(path: str, content: bytes):
    lines = lines_of(content)
    mail_id = lines[0] if lines else None
    out = {"file_path": path, "mail_id": mail_id, "n_lines": len(lines)}
    if len(lines) < 6:
        return {**out, "reason": "too_few_lines"}
    ts = STAMP.search(lines[3])
    if not ts:
        return {**out, "reason": "missing_timestamp"}
    epoch = int(ts.group(1))
    if epoch > 253402300799:
        return {**out, "reason": "invalid_timestamp"}
    subject, body = lines[2], lines[4]
    if "Vendor Sale Complete" in subject:
        s = SALE.search(body)
        if not s:
            return {**out, "reason": "bad_sale_body"}
        vendor, item, customer = (g.strip() for g in s.groups()[:3])
        clean = re.sub(r"\s*\|\s*" + re.escape(TAG) + r"\s*$", "", item, flags=re.IGNORECASE)
        prof, cat = classify_sale_py(vendor, clean)
        return {**out, "type": "sale", "epoch": epoch, "vendor": vendor, "item": item, "item_clean": clean,
                "customer": customer, "amount": int(s.group(4)), "profession": prof, "category": cat}
    if "Vendor Item Purchased" in subject:
        p = PURCHASE.search(body)
        if not p:
            return {**out, "reason": "bad_purchase_body"}
        item, vendor = p.group(1).strip(), p.group(2).strip()
        return {**out, "type": "purchase", "epoch": epoch, "vendor": vendor, "item": item,
                "amount": int(p.group(3)), "category": classify_purchase_py(item)}
    return {**out, "reason": "unknown_event"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    table = pq.read_table(t.table_path(root, "mail_files")).to_pylist()
    expected = {r["file_path"]: parse_py(r["file_path"], r["content"]) for r in table if is_mail(r["file_path"], r["content"])}
    return root, expected


def test_scan_keeps_mail_files_only(spark, folder):
    root, expected = folder
    got = {r.file_path for r in m.scan_mail_files(t.mail_files(spark, root), keep_content=False).collect()}
    assert got == set(expected)


def test_lines_and_mail_id(spark, folder):
    root, expected = folder
    got = m.mail_lines(m.scan_mail_files(t.mail_files(spark, root))).select("file_path", "mail_id", "n_lines")
    got = {r.file_path: (r.mail_id, r.n_lines) for r in got.collect()}
    assert got == {p: (e["mail_id"], e["n_lines"]) for p, e in expected.items()}


def test_every_file_is_sale_purchase_or_reject(spark, folder):
    root, expected = folder
    parsed = m.parse_mail(m.scan_mail_files(t.mail_files(spark, root)), TAG)
    sales = {r.file_path: r for r in m.extract_sales(parsed).collect()}
    purchases = {r.file_path: r for r in m.extract_purchases(parsed).collect()}
    rejects = {r.file_path: r.reject_reason for r in m.mail_rejects(parsed).collect()}
    assert not (set(sales) & set(purchases)) and not (set(sales) & set(rejects))
    assert set(sales) | set(purchases) | set(rejects) == set(expected)
    for path, e in expected.items():
        if "reason" in e:
            assert rejects.get(path) == e["reason"], path
        elif e["type"] == "sale":
            r = sales[path]
            assert (r.vendor, r.item, r.customer, r.amount) == (e["vendor"], e["item"], e["customer"], e["amount"]), path
        else:
            r = purchases[path]
            assert (r.item, r.vendor, r.amount) == (e["item"], e["vendor"], e["amount"]), path


def test_classification_and_suffix(spark, folder):
    root, expected = folder
    parsed = m.parse_mail(m.scan_mail_files(t.mail_files(spark, root)), TAG)
    for r in m.classify_sales(parsed).collect():
        e = expected[r.file_path]
        assert (r.item_clean, r.profession, r.category) == (e["item_clean"], e["profession"], e["category"]), r
    for r in m.classify_purchases(parsed).collect():
        assert r.category == expected[r.file_path]["category"], r


def test_new_mail_first_copy_in_path_order(spark, folder):
    root, expected = folder
    ledger = pq.read_table(t.table_path(root, "mail_ingests")).to_pylist()
    ids = {r["mail_id"] for r in ledger if r["mail_id"] is not None}
    paths = {r["file_path"] for r in ledger}
    parseable = sorted((p for p, e in expected.items() if "type" in e), key=lambda p: p.split("/"))
    want, claimed = {}, set()
    for p in parseable:
        mid = expected[p]["mail_id"]
        if mid and mid in ids:
            want[p] = "known_mail_id"
        elif p in paths:
            want[p] = "known_path"
        elif mid in claimed:
            want[p] = "later_copy"
        else:
            want[p] = None
            claimed.add(mid)
    parsed = m.parse_mail(m.scan_mail_files(t.mail_files(spark, root)), TAG)
    got = {r.file_path: r.why_not for r in new_mail(parsed, t.ledger(spark, root)).collect()}
    assert got == want


def test_rule_order_cases(spark):
    # made-up vendor and item names chosen to hit rule-order corner cases
    rows = [
        ("Armor and Vehicles", "XJ-6 Bone Trim", "Artisan", "Vehicle"),
        ("Acme Weapons", "Launcher Pistol", "Weaponsmith", "Commando"),
        ("World Drops", "Launcher Pistol", "loot", "Pistol"),
        ("Chef Weapons", "Rifle", "Chef", "Chef"),
        ("Pharmaceuticals", "Reactive Buff", "Bio-Engineer", "BE Tissue"),
        ("Pharmaceuticals Weapons", "Rifle", None, None),
        ("STRASSE Pets", "Golden EGG", "Bio-Engineer", "Incubation"),
        ("Nobody", "Rifle", None, None),
    ]
    from pyspark.sql import functions as F

    from bazaar.functions.rules import classify_sale

    df = spark.createDataFrame([r[:2] for r in rows], "vendor string, item string")
    got = df.select(classify_sale(F.col("vendor"), F.col("item")).alias("l")).collect()
    assert [(g.l.profession, g.l.category) for g in got] == [r[2:] for r in rows]
