"""Mail-folder checks against plain-Python versions over a whole folder."""

import collections
import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from bazaar.operators import mail as m
from bazaar.operators import mail_quality as q
from bazaar.sources import tables as t
from tests.test_mail_parsing import is_mail, lines_of, parse_py


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    rows = [r for r in pq.read_table(t.table_path(root, "mail_files")).to_pylist() if is_mail(r["file_path"], r["content"])]
    return root, rows


def utc_month(epoch: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)).strftime("%Y-%m")


def test_late_mail_lag(spark, folder):
    root, rows = folder
    lags = collections.defaultdict(list)
    for r in rows:
        e = parse_py(r["file_path"], r["content"])
        if e.get("reason") not in ("too_few_lines", "missing_timestamp", "invalid_timestamp"):
            epoch = e.get("epoch")
            if epoch is None:  # parsed timestamp but the body failed: recompute the epoch
                import re

                epoch = int(re.search(r"TIMESTAMP:\s*([0-9]+)", lines_of(r["content"])[3], re.I).group(1))
            lags[utc_month(epoch)].append(r["file_mtime"] - epoch)
    want = {}
    for month, xs in lags.items():
        xs.sort()
        want[month] = (len(xs), sum(1 for x in xs if x > 86400), xs[-1], xs[math.ceil(len(xs) / 2) - 1])
    got = q.late_mail_lag(m.parse_mail_events(m.mail_lines(m.scan_mail_files(t.mail_files(spark, root)))))
    assert {r.month: (r.mails, r.late_mails, r.max_lag_seconds, r.median_lag_seconds) for r in got.collect()} == want


def test_late_mail_lag_splits_each_text_once(spark, folder):
    got = q.late_mail_lag(m.parse_mail_events(m.mail_lines(m.scan_mail_files(t.mail_files(spark, folder[0])))))
    assert got._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_duplicate_mail_copies(spark, folder):
    root, rows = folder
    groups = collections.defaultdict(list)
    for r in rows:
        ls = lines_of(r["content"])
        if ls:
            groups[ls[0]].append((r["file_path"], r["content"]))
    want = {
        k: (len(v), sorted(p for p, _ in v), len({c for _, c in v}) == 1) for k, v in groups.items() if len(v) >= 2
    }
    got = q.duplicate_mail_copies(m.mail_lines(m.scan_mail_files(t.mail_files(spark, root))))
    assert {r.mail_id: (r.copies, list(r.paths), r.same_content) for r in got.collect()} == want


def test_ingest_quality_report(spark, folder):
    root, rows = folder
    want = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        e = parse_py(r["file_path"], r["content"])
        key = (utc_month(r["file_mtime"]), e.get("type") or e["reason"])
        want[key][0] += 1
        want[key][1] += len(r["content"])
    got = q.ingest_quality_report(m.parse_mail(m.scan_mail_files(t.mail_files(spark, root)), "Qorvin"))
    assert {(r.month, r.outcome): [r.files, r.bytes] for r in got.collect()} == dict(want)


def test_customer_name_variants_match_python_casefold(spark, folder):
    import re

    from bazaar.operators.analytics import customer_name_variants

    root, _ = folder
    customers = pq.read_table(t.table_path(root, "shop_customers")).to_pylist()
    sales = pq.read_table(t.table_path(root, "shop_sales")).to_pylist()
    per = collections.defaultdict(lambda: [0, 0])
    for s in sales:
        per[s["customer_id"]][0] += 1
        per[s["customer_id"]][1] += s["amount"]
    forms = collections.defaultdict(list)
    for c in customers:
        forms[re.sub(r"\s+", " ", c["name"].casefold().strip())].append(c)
    want = {
        k: (sorted(c["id"] for c in v), sorted(c["name"] for c in v),
            sum(per[c["id"]][0] for c in v), sum(per[c["id"]][1] for c in v))
        for k, v in forms.items() if len(v) >= 2
    }
    got = customer_name_variants(t.customers(spark, root), t.sales(spark, root)).collect()
    assert {r.name_key: (list(r.ids), list(r.names), r.sales, r.credits) for r in got} == want
