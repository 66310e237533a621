"""Ingest and ledger-maintenance jobs.

Each job copies the ledger tables of ``table_dir`` into a fresh store under
the session's shared checkpoint folder, runs against that store and returns
what it wrote, read back from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import ingest as ing
from bazaar.operators import mail as m
from bazaar.operators import repairs
from bazaar.plans.params import SELLER_TAG
from bazaar.sources import tables as t
from bazaar.sources.store import LedgerStore
from bazaar.sources.workspace import new_work_dir


def new_store(spark: SparkSession, root: str) -> LedgerStore:
    return LedgerStore.seed(spark, new_work_dir(spark, "store"), root)


def parsed_folder(spark: SparkSession, root: str) -> DataFrame:
    return m.parse_mail(m.scan_mail_files(t.mail_files(spark, root)), SELLER_TAG)


def ingest_mail(spark: SparkSession, root: str) -> DataFrame:
    """Load the mail folder into the ledger and report what became of each file."""
    return ing.load_mail(new_store(spark, root), t.mail_files(spark, root), SELLER_TAG).select(*ing.OUTCOME_COLUMNS)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of one ingest run over the whole folder against the stored ledger (decisions only)."""
    plan = ing.plan_ingest(
        parsed_folder(spark, root), t.ledger(spark, root), t.sales(spark, root), t.purchases(spark, root)
    )
    return ing.summarize(plan)


def append_facts(spark: SparkSession, root: str) -> DataFrame:
    """Append the new facts of an ingest run, retry the same append, and report per-month counts.

    Returns ``table_name, month, rows_before, rows_added, rows_after``; the
    retried append must add nothing.
    """
    store = new_store(spark, root)

    def month_counts() -> DataFrame:
        parts = [
            store.read(name).groupBy(F.lit(name).alias("table_name"), "month").agg(F.count(F.lit(1)).alias("n"))
            for name in ("shop_sales", "shop_purchases")
        ]
        return store.stage(parts[0].unionByName(parts[1]), "month-counts")

    before = month_counts()
    plan = ing.plan_ingest(parsed_folder(spark, root), t.ledger(spark, root), t.sales(spark, root), t.purchases(spark, root))
    staged_sales, staged_purchases = ing.fact_rows(store, store.log_decisions(plan))
    for name, staged in (("shop_sales", staged_sales), ("shop_purchases", staged_purchases)):
        store.append_facts(name, staged)
        again = store.append_facts(name, staged)
        if again:
            raise RuntimeError(f"retried append added {again} rows to {name}")
    after = month_counts()
    j = before.withColumnRenamed("n", "rows_before").join(
        after.withColumnRenamed("n", "rows_after"), ["table_name", "month"], "full_outer"
    )
    zero = F.lit(0).cast("long")
    return j.select(
        "table_name",
        "month",
        F.coalesce("rows_before", zero).alias("rows_before"),
        (F.coalesce("rows_after", zero) - F.coalesce("rows_before", zero)).alias("rows_added"),
        F.coalesce("rows_after", zero).alias("rows_after"),
    )


def resolve_customers(spark: SparkSession, root: str) -> DataFrame:
    """Attach customer ids to the sales of new mail, creating missing customers."""
    from bazaar.operators.mail_quality import new_mail

    store = new_store(spark, root)
    parsed = store.stage(parsed_folder(spark, root).drop("content", "lines"), "parsed")
    fresh = new_mail(parsed, store.read("mail_ingests")).filter("is_new").select("file_path")
    names = parsed.filter("s_ok").join(fresh, "file_path", "left_semi").select(F.col("s_customer").alias("customer"))
    return store.stage(ing.resolve_customer_ids(store, names), "resolved")


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.maintenance import rewrite_customer_totals

    return rewrite_customer_totals(new_store(spark, root))


def backfill_missing_labels(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.maintenance import backfill_missing_labels as backfill

    return backfill(new_store(spark, root), SELLER_TAG)


def reprocess_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Re-ingest scanned files whose stored fact lacks labels, replacing old facts when they parse."""
    store = new_store(spark, root)
    plan = ing.plan_ingest(parsed_folder(spark, root), t.ledger(spark, root), t.sales(spark, root), t.purchases(spark, root))
    plan = store.log_decisions(plan.filter("reprocess"))
    ing.apply_ingest(store, plan)
    replaced = F.col("outcome") == "inserted"
    return plan.select(
        "file_path",
        F.col("old_fact_id"),
        F.when(replaced, F.lit("replaced")).otherwise(F.lit("kept")).alias("outcome"),
        F.when(replaced, F.col("profession")).alias("profession"),
        F.when(replaced, F.col("category")).alias("category"),
    )


def import_sales_csv(spark: SparkSession, root: str) -> DataFrame:
    from bazaar.operators.maintenance import import_sales_csv as run_import

    return run_import(new_store(spark, root), t.csv_lines(spark, root))


def clean_csv_sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean the CSV lines and quarantine the rejected ones in a store; returns every line."""
    from bazaar.operators.csv_sales import clean_csv_sales as clean

    store = LedgerStore(spark, new_work_dir(spark, "csv"))
    out = store.stage(clean(t.csv_lines(spark, root), keep_line=True), "csv-clean")
    rejected = out.filter(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", "reject_reason", "line", F.lit(store.run_id).alias("run_id")
    )
    store.append("csv_rejects", rejected)
    return out.drop("line")


def export_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write monthly sales, monthly purchases and category margin as CSV folders; returns row counts."""
    from bazaar.operators import report
    from bazaar.operators.maintenance import export_csv
    from bazaar.plans.params import DEFAULT_PERIOD, REPORT_DATE

    out = new_work_dir(spark, "export")
    s, p = t.sales(spark, root), t.purchases(spark, root)
    reports = {
        "monthly_sales": report.monthly_sales(s, DEFAULT_PERIOD, REPORT_DATE),
        "monthly_purchases": report.monthly_purchases(p, DEFAULT_PERIOD, REPORT_DATE),
        "category_margin": report.category_margin(s, p, DEFAULT_PERIOD, REPORT_DATE),
    }
    rows = [(name, export_csv(df, f"{out}/{name}")) for name, df in reports.items()]
    return spark.createDataFrame(rows, "report string, data_rows long")


def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    return repairs.merge_customers(new_store(spark, root))


def standardize_labels(spark: SparkSession, root: str) -> DataFrame:
    return repairs.standardize_labels(new_store(spark, root))


def rebuild_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger built anew from the exports and the mail folder, as counts by month and category."""
    store = LedgerStore(spark, new_work_dir(spark, "rebuild"))
    repairs.rebuild_ledger(store, t.csv_lines(spark, root), t.mail_files(spark, root), SELLER_TAG)
    return repairs.facts_by_month(store)
