"""Repairs of a stored ledger: customers kept twice, labels typed by hand, imports made by mistake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.rules import PURCHASE_RULES, SALE_RULES
from bazaar.functions.text import casefold, nullif_blank, ustrip
from bazaar.operators.analytics import customer_totals, name_form
from bazaar.operators.maintenance import rewrite_customer_totals
from bazaar.sources.store import LedgerStore


def merge_customers(store: LedgerStore) -> DataFrame:
    """Make one customer of those whose names differ only in letter case or white space.

    The lowest id stays, under its name as stored; the sales of the others move
    to it, in the months they are in, before the others go. So a run that broke
    off is finished by the next. Returns ``id, name, merged, total_spent,
    total_purchases`` of every customer left, ``merged`` being how many others
    it took in.
    """
    customers = store.read("shop_customers")
    named = customers.select("id", name_form().alias("form"))
    groups = named.groupBy("form").agg(F.min("id").alias("into"), (F.count(F.lit(1)) - 1).alias("merged")).filter("merged > 0")
    groups = store.stage(groups, "customer-groups")
    moves = store.stage(named.join(groups, "form").filter("id <> into").select(F.col("id").alias("customer_id"), "into"), "customer-moves")

    sales = store.read("shop_sales")
    moved = store.stage(sales.join(moves, "customer_id").withColumn("customer_id", F.col("into")).select(sales.columns), "moved-sales")
    store.rewrite_facts("shop_sales", drop=moved, add=moved)
    left = customers.join(moves, F.col("id") == F.col("customer_id"), "left_anti")
    store.replace("shop_customers", customer_totals(left, store.facts("shop_sales")))
    merged = groups.select(F.col("into").alias("id"), "merged")
    return store.read("shop_customers").join(merged, "id", "left").select(
        "id", "name", F.coalesce("merged", F.lit(0)).cast("long").alias("merged"), "total_spent", "total_purchases"
    )


def standard_labels() -> tuple[list[str], list[str]]:
    """All professions and all categories that the rules can give, in their spelling."""
    items = [rule for vendor in SALE_RULES for rule in vendor.items]
    professions = {r.profession for r in (*SALE_RULES, *items)} - {None}
    categories = {r.category for r in (*SALE_RULES, *items, *PURCHASE_RULES)} - {None}
    return sorted(professions), sorted(categories)


def _standard(label: str, standard: list[str]) -> Column:
    """A label in its standard spelling if it has one, NULL if it is blank, else as it is."""
    spelling = F.create_map(*[F.lit(x) for s in standard for x in (s.casefold(), s)])
    known = F.element_at(spelling, casefold(ustrip(label)))
    return F.when(nullif_blank(label).isNotNull(), F.coalesce(known, F.col(label)))


def standardize_labels(store: LedgerStore) -> DataFrame:
    """Give the stored facts' professions and categories their standard spelling.

    Letter case and outer white space of a standard label don't matter; blank
    labels become NULL; others stay as they are. Only months with a changed
    fact are rewritten. Returns ``table_name, id, profession, category`` of the changed facts.
    """
    professions, categories = standard_labels()
    found = []
    for name, labels in (("shop_sales", {"profession": professions, "category": categories}), ("shop_purchases", {"category": categories})):
        facts = store.read(name).withColumns({f"new_{c}": _standard(c, standard) for c, standard in labels.items()})
        same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in labels]
        changed = facts.filter(~(same[0] & same[-1])).withColumns({c: F.col(f"new_{c}") for c in labels})
        changed = store.stage(changed.drop(*[f"new_{c}" for c in labels]), "relabelled")
        store.rewrite_facts(name, drop=changed, add=changed)
        profession = F.col("profession") if "profession" in labels else F.lit(None).cast("string")
        found.append(changed.select(F.lit(name).alias("table_name"), "id", profession.alias("profession"), "category"))
    return found[0].unionByName(found[1])


def undo_csv_import(store: LedgerStore, import_id: str) -> int:
    """Take back the CSV import ``import_id``; returns how many sales went.

    Exactly the sales that it added go, and then customers that only imports
    taken back so far had created and that have no sales left. Taking an import
    back again changes nothing.
    """
    keys = F.col("source_key").startswith(f"csv:{import_id}:")
    drop = store.stage(store.read("shop_sales").filter(keys).select("id", "month"), "undone-sales")
    store.append("undone_imports", store.spark.createDataFrame([(import_id,)], "import_id string"))
    store.rewrite_facts("shop_sales", drop=drop)
    created = store.read("imported_customers").join(store.read("undone_imports").distinct(), "import_id").select("customer_id").distinct()
    unused = store.stage(created.join(store.read("shop_sales"), "customer_id", "left_anti"), "unused-customers")
    customers = store.read("shop_customers").join(unused, F.col("id") == F.col("customer_id"), "left_anti")
    store.replace("shop_customers", customer_totals(customers, store.facts("shop_sales")))
    return drop.count()


def rebuild_ledger(store: LedgerStore, csv_lines: DataFrame, mail_files: DataFrame, tag: str) -> None:
    """Fill an empty store from the raw exports and the mail folder, exports first, and total up its customers."""
    from bazaar.operators.ingest import load_mail
    from bazaar.operators.maintenance import import_sales_csv

    import_sales_csv(store, csv_lines, "rebuild")
    load_mail(store, mail_files, tag)
    rewrite_customer_totals(store)


def facts_by_month(store: LedgerStore) -> DataFrame:
    """``fact_type, month, category, facts, credits, customers`` of all stored sales and purchases."""
    names = store.read("shop_customers").select(F.col("id").alias("customer_id"), "name")
    label = F.coalesce("category", F.lit("(uncategorized)")).alias("category")
    # one row per customer, month and category before names are looked up
    per = store.read("shop_sales").groupBy("month", label, "customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("c"))
    sales = per.join(names, "customer_id", "left").groupBy(F.lit("sale").alias("fact_type"), "month", "category").agg(
        F.sum("n").alias("facts"), F.sum("c").alias("credits"), F.count_distinct("name").alias("customers")
    )
    purchases = store.read("shop_purchases").groupBy(F.lit("purchase").alias("fact_type"), "month", label).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("amount").alias("credits"), F.lit(0).cast("long").alias("customers")
    )
    return sales.unionByName(purchases)
