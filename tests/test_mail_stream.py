"""Mail that arrives in several files, and mail that is parsed once for all its uses."""

import pytest

from bazaar.operators import ingest as ing
from bazaar.operators import mail as m
from bazaar.operators.mail_quality import new_mail
from bazaar.sources import tables as t


@pytest.fixture
def listing(spark, tmp_path):
    """Six mails made up for the test, too short to parse, in three files."""
    rows = [(f"/mail/{i}.mail", i, bytearray(f"id{i}\n", "ascii")) for i in range(6)]
    path = str(tmp_path / "landing")
    spark.createDataFrame(rows, t.MAIL_FILES_SCHEMA).repartition(3).write.parquet(path)
    return path


def test_new_mail_is_parsed_once(spark, listing):
    parsed = m.parse_mail(m.scan_mail_files(spark.read.parquet(listing)), "tag")
    found = new_mail(parsed, t.empty(spark, t.LEDGER_SCHEMA))
    assert not [f for f in found.inputFiles() if listing in f]


def test_decisions_do_not_parse_the_mail_again(spark, listing):
    parsed = m.parse_mail(m.scan_mail_files(spark.read.parquet(listing)), "tag")
    plan = ing.plan_ingest(parsed, *(t.empty(spark, s) for s in (t.LEDGER_SCHEMA, t.SALES_SCHEMA, t.PURCHASES_SCHEMA)))
    assert [r.outcome for r in plan.collect()] == ["failed"] * 6
    assert not [f for f in plan.inputFiles() if listing in f]
