"""Incremental mail ingest: decide per file, then write facts, customers and ledger rows.

Deciding is a DataFrame plan over the parsed folder and the stored
ledger (two equi-joins for "already loaded", a grouped minimum for "first copy
of a mail id", a join with the incomplete paths). Writing reads only the
staged decisions, so retrying a run re-applies the same decisions and every
step is idempotent: facts are keyed by their mail path, customers by exact
name, ledger rows by path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.mail import parse_mail, scan_mail_files
from bazaar.operators.mail_quality import first_claims, ledger_flags, path_order
from bazaar.operators.quality import incomplete_facts
from bazaar.sources.store import FACT_TABLES, LedgerStore
from bazaar.sources.workspace import stage

OUTCOME_COLUMNS = (
    "file_path",
    "mail_id",
    "outcome",
    "reject_reason",
    "event_type",
    "event_time",
    "vendor",
    "item",
    "customer",
    "amount",
    "profession",
    "category",
)
PARSED_COLUMNS = (
    "file_path",
    "mail_id",
    "file_mtime",
    "s_ok",
    "p_ok",
    "reject_reason",
    "event_time",
    "s_vendor",
    "p_vendor",
    "item_clean",
    "p_item",
    "s_customer",
    "s_amount",
    "p_amount",
    "profession",
    "category",
)


def plan_ingest(
    parsed: DataFrame, ledger: DataFrame, sales: DataFrame, purchases: DataFrame, by_arrival: bool = False
) -> DataFrame:
    """Per scanned file: ``skipped``, ``failed`` or ``inserted``, with the fields to store.

    Files whose stored fact lacks labels are reprocessed: ``inserted`` if they
    parse, else ``failed``. They come first; then, in path order (or arrival
    order when ``by_arrival``), the others:

    * skipped: the mail id or path is in the ledger, or a parseable file before
      this one has the same mail id;
    * failed: the file does not parse (``reject_reason``);
    * inserted: everything else.

    Extra columns: ``file_mtime``, ``reprocess``, ``old_fact_type``, ``old_fact_id``, ``old_fact_month``.

    The parsed fields are stored first: every file is looked at twice, for the
    first copies and for its own outcome, but parsed once.
    """
    flagged = ledger_flags(parsed.select(*PARSED_COLUMNS), ledger)
    inc = incomplete_facts(ledger, sales, purchases).select(
        "file_path", *[F.col(c).alias(f"old_{c}") for c in ("fact_type", "fact_id", "fact_month")]
    )
    j = stage(flagged.join(inc, "file_path", "left"), "parsed")
    known = F.col("known_mail_id") | F.col("known_path")
    reprocess = F.col("old_fact_id").isNotNull()
    parseable = F.col("s_ok") | F.col("p_ok")
    order = ([F.col("file_mtime")] if by_arrival else []) + [path_order().alias("p")]
    j = j.withColumn("_key", F.struct(~reprocess, *order))
    firsts = first_claims(j.filter(parseable & (reprocess | ~known)), F.col("_key"))
    j = j.join(firsts, "mail_id", "left")
    later_copy = F.col("_first").isNotNull() & (F.col("_key") > F.col("_first"))
    outcome = (
        F.when(known & ~reprocess, F.lit("skipped"))
        .when(~reprocess & later_copy, F.lit("skipped"))
        .when(F.col("reject_reason").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("inserted"))
    )
    j = j.withColumn("outcome", outcome)
    ins = F.col("outcome") == "inserted"
    sale = F.col("s_ok")

    def keep(c):
        return F.when(ins, c)

    return j.select(
        "file_path",
        "mail_id",
        "outcome",
        F.when(F.col("outcome") == "failed", F.col("reject_reason")).alias("reject_reason"),
        keep(F.when(sale, F.lit("sale")).otherwise(F.lit("purchase"))).alias("event_type"),
        keep(F.col("event_time")).alias("event_time"),
        keep(F.when(sale, F.col("s_vendor")).otherwise(F.col("p_vendor"))).alias("vendor"),
        keep(F.when(sale, F.col("item_clean")).otherwise(F.col("p_item"))).alias("item"),
        keep(F.when(sale, F.col("s_customer"))).alias("customer"),
        keep(F.when(sale, F.col("s_amount")).otherwise(F.col("p_amount"))).alias("amount"),
        keep(F.col("profession")).alias("profession"),
        keep(F.col("category")).alias("category"),
        "file_mtime",
        F.coalesce(reprocess, F.lit(False)).alias("reprocess"),
        "old_fact_type",
        "old_fact_id",
        "old_fact_month",
    )


def summarize(outcomes: DataFrame) -> DataFrame:
    """``inserted, skipped, failed`` counts of one run."""
    o = F.col("outcome")
    return outcomes.agg(
        F.count_if(o == "inserted").cast("long").alias("inserted"),
        F.count_if(o == "skipped").cast("long").alias("skipped"),
        F.count_if(o == "failed").cast("long").alias("failed"),
    )


def resolve_customer_ids(store: LedgerStore, names: DataFrame) -> DataFrame:
    """``customer, existing, customer_id`` for distinct names, appending the new ones.

    Matching is exact (case, accents and inner spaces matter). New names get
    one fresh id each and are stored with zero totals.
    """
    wanted = names.select(F.col("customer").alias("name")).filter(F.col("name").isNotNull()).distinct()
    current = store.read("shop_customers").groupBy("name").agg(F.min("id").alias("id"))
    found = store.stage(wanted.join(current, "name", "left"), "customer-names")
    missing = found.filter(F.col("id").isNull()).select("name")
    new = store.with_new_ids(
        missing.withColumn("total_spent", F.lit(0).cast("long")).withColumn("total_purchases", F.lit(0).cast("long")),
        "shop_customers",
    )
    store.append("shop_customers", new.select("id", "name", "total_spent", "total_purchases"))
    existing = found.filter(F.col("id").isNotNull()).select(
        F.col("name").alias("customer"), F.lit(True).alias("existing"), F.col("id").alias("customer_id")
    )
    created = new.select(F.col("name").alias("customer"), F.lit(False).alias("existing"), F.col("id").alias("customer_id"))
    return existing.unionByName(created)


def _month(c: str):
    return F.date_format(F.col(c), "yyyy-MM")


def fact_rows(store: LedgerStore, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged new sale and purchase rows (with fresh ids) for the inserted files of ``plan``.

    Sale customers are resolved by exact name first, creating missing ones.
    Both results keep a ``reprocess`` flag.
    """
    ins = plan.filter(F.col("outcome") == "inserted")
    sales_in = ins.filter(F.col("event_type") == "sale")
    purch_in = ins.filter(F.col("event_type") == "purchase")
    ids = resolve_customer_ids(store, sales_in.select("customer"))
    sale_rows = sales_in.join(ids.select("customer", "customer_id"), "customer", "inner").select(
        F.col("event_time").alias("sale_date"),
        "vendor",
        "item",
        "customer_id",
        "amount",
        "profession",
        "category",
        F.col("file_path").alias("source_key"),
        "reprocess",
    )
    purchase_rows = purch_in.select(
        F.col("event_time").alias("sale_date"),
        "item",
        "vendor",
        "amount",
        "category",
        F.col("file_path").alias("source_key"),
        "reprocess",
    )
    return store.with_new_ids(sale_rows, "shop_sales"), store.with_new_ids(purchase_rows, "shop_purchases")


def record_loaded(store: LedgerStore, loaded: DataFrame, run_time: dt.datetime) -> None:
    """Add a ledger row for the stored fact of each path in ``loaded(mail_id, file_path, file_mtime, month)``."""
    keys = loaded.select(F.col("file_path").alias("source_key"), "month")
    months = store.months_in(keys)
    none = F.lit(None).cast("long")
    links = [
        store.read_months(name, months).join(keys, ["month", "source_key"], "left_semi")
        .select(F.col("source_key").alias("file_path"), sale.alias("sale_id"), purchase.alias("purchase_id"))
        for name, sale, purchase in zip(FACT_TABLES, (F.col("id"), none), (none, F.col("id")))
    ]
    current = store.read("mail_ingests")
    # a ledger row that a broken-off run left behind is replaced, not doubled
    ledger_rows = loaded.drop("month").join(links[0].unionByName(links[1]), "file_path")
    fresh = store.with_new_ids(ledger_rows.withColumn("inserted_at", F.lit(run_time).cast("timestamp")), "mail_ingests").select(current.columns)
    if current.join(fresh, "file_path", "left_semi").limit(1).count():
        store.replace("mail_ingests", current.join(fresh, "file_path", "left_anti").unionByName(fresh))
    else:
        store.append("mail_ingests", fresh)


def apply_ingest(store: LedgerStore, plan: DataFrame, run_time: dt.datetime | None = None) -> dict[str, int]:
    """Write a stored :func:`plan_ingest` result into the store; returns the run counts.

    Order: customers, facts (new ones appended; months rewritten where a fact
    is replaced), ledger rows, reject quarantine.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    ins = plan.filter(F.col("outcome") == "inserted")
    redo = ins.filter(F.col("reprocess"))
    any_redo = redo.limit(1).count() > 0
    for name, staged, kind in zip(FACT_TABLES, fact_rows(store, plan), ("sale", "purchase")):
        store.append_facts(name, staged.filter(~F.col("reprocess")))
        if any_redo:
            replaced = redo.filter(F.col("old_fact_type") == kind)
            store.rewrite_facts(
                name,
                drop=replaced.select(F.col("old_fact_id").alias("id"), F.col("old_fact_month").alias("month")),
                add=staged.filter(F.col("reprocess")),
            )

    record_loaded(store, ins.select("mail_id", "file_path", "file_mtime", _month("event_time").alias("month")), run_time)

    failed = plan.filter(F.col("outcome") == "failed").select(
        "file_path", "mail_id", "reject_reason", "file_mtime", F.lit(store.run_id).alias("run_id")
    )
    quarantined = store.read("mail_rejects").select("file_path")
    store.append("mail_rejects", store.stage(failed.join(quarantined, "file_path", "left_anti"), "rejects"))

    counts = summarize(plan).collect()[0].asDict()
    return {k: int(v) for k, v in counts.items()}


def load_mail(store: LedgerStore, files: DataFrame, tag: str, by_arrival: bool = False) -> DataFrame:
    """Load a mail listing ``file_path, file_mtime, content`` into the store; returns what was decided for each file.

    Call it again whenever new mail has come: files that the ledger knows are
    skipped, except those due for reprocessing. The decisions are kept in the
    store's log before anything is written.
    """
    parsed = parse_mail(scan_mail_files(files), tag)
    plan = store.log_decisions(plan_ingest(parsed, store.read("mail_ingests"), *map(store.facts, FACT_TABLES), by_arrival))
    counts = apply_ingest(store, plan)
    print(f"[ingest] inserted={counts['inserted']} skipped={counts['skipped']} failed={counts['failed']}")
    return plan


def update_ledger(store: LedgerStore, files: DataFrame, tag: str) -> DataFrame:
    """One row on a :func:`load_mail` call: files by what became of them, and the rows of the tables afterwards.

    ``found`` is the sum of ``added``, ``replaced``, ``skipped`` and ``failed``.
    """
    is_ = lambda outcome: F.col("outcome") == outcome
    counted = load_mail(store, files, tag).agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(is_("inserted") & ~F.col("reprocess")).alias("added"),
        F.count_if(is_("inserted") & F.col("reprocess")).alias("replaced"),
        F.count_if(is_("skipped")).alias("skipped"),
        F.count_if(is_("failed")).alias("failed"),
    )
    rows = {short: store.read(name).count() for short, name in (("sales", "shop_sales"), ("purchases", "shop_purchases"), ("customers", "shop_customers"))}
    return store.stage(counted.select("*", *[F.lit(n).cast("long").alias(c) for c, n in rows.items()]), "update")
