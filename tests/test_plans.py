"""Physical plan properties of the report jobs: pushed filters, pruned scans, JVM-only evaluation."""

import os

import pytest

from bazaar.plans import analytics, mail, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    "job",
    [reports.sales_kpis, reports.monthly_sales, reports.sales_by_category, reports.top_items_by_quantity,
     reports.category_margin, reports.restock_items, reports.hot_categories, reports.trending_categories],
)
def test_period_filter_reaches_the_scan(spark, root, job):
    text = plan_text(job(spark, root))
    assert "GreaterThanOrEqual(sale_date" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, root):
    text = plan_text(reports.top_vendors(spark, root))
    assert "ReadSchema: struct<sale_date:timestamp_ntz,vendor:string,amount:bigint>" in text


def test_aggregates_are_partial_before_the_shuffle(spark, root):
    text = plan_text(reports.top_items_by_quantity(spark, root))
    assert "partial_count" in text and "TakeOrderedAndProject" in text


@pytest.mark.parametrize("job", [analytics.revenue_rollup, analytics.shopping_sessions, analytics.item_price_stats,
                                 mail.extract_sales, mail.mail_rejects])
def test_no_python_in_the_plan(spark, root, job):
    text = plan_text(job(spark, root))
    assert "EvalPython" not in text and "MapInPandas" not in text
