"""All-history analytics over the sales and purchase facts.

Per-entity work (customers, items) is aggregated before any window, and
windows over a possibly hot entity (one customer may own a large share of the
sales) are split into calendar-day chunks whose boundaries are stitched
together from one summary row per chunk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.labels import category_label, month_of, profession_label, year_of
from bazaar.functions.period import date_literal, ntz_literal
from bazaar.functions.quantiles import lower_quantiles, median_of_counts, running_counts, value_counts
from bazaar.functions.ranking import global_rank
from bazaar.functions.text import WS, casefold, ustrip

_LEVELS = {0: "category", 1: "profession", 3: "year", 7: "total"}


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Sales and credits by year > profession > category with every subtotal and a grand total."""
    labelled = sales.select(
        year_of().alias("year"),
        profession_label().alias("profession"),
        category_label().alias("category"),
        "amount",
    )
    g = labelled.rollup("year", "profession", "category").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("credits"), F.grouping_id().alias("_gid")
    )
    level = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return g.select(level.alias("level"), "year", "profession", "category", "sales", "credits")


def running_balance(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Daily income, spend, net and the running balance over all days with activity.

    The running sum runs over one row per calendar day, a series bounded by
    the calendar rather than by the facts.
    """
    zero = F.lit(0).cast("long")
    s = sales.select(F.to_date("sale_date").alias("day"), F.col("amount").alias("income"), zero.alias("spend"))
    p = purchases.select(F.to_date("sale_date").alias("day"), zero.alias("income"), F.col("amount").alias("spend"))
    daily = s.unionByName(p).groupBy("day").agg(F.sum("income").alias("income"), F.sum("spend").alias("spend"))
    daily = daily.withColumn("net", F.col("income") - F.col("spend"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("balance", F.sum("net").over(w)).orderBy("day")


def _prev_month_key(c: str = "month") -> Column:
    return F.date_format(F.add_months(F.to_date(F.concat(F.col(c), F.lit("-01"))), -1), "yyyy-MM")


def category_month_trend(sales: DataFrame) -> DataFrame:
    """Per category and month: sales, credits, the previous calendar month's values and the month share.

    One aggregate per (category, month); the previous month comes from a lag
    within each category that counts only when the months are adjacent, and
    the month total from a window over the same aggregate, so the facts are
    scanned once.
    """
    g = sales.groupBy(category_label().alias("category"), month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("credits")
    )
    w = Window.partitionBy("category").orderBy("month")
    adjacent = F.lag("month").over(w) == _prev_month_key()
    zero = F.lit(0).cast("long")
    out = g.select(
        "category",
        "month",
        "sales",
        "credits",
        F.when(adjacent, F.lag("sales").over(w)).otherwise(zero).alias("prev_sales"),
        F.when(adjacent, F.lag("credits").over(w)).otherwise(zero).alias("prev_credits"),
        F.sum("credits").over(Window.partitionBy("month")).alias("_month_credits"),
    )
    return out.select(
        "category",
        "month",
        "sales",
        "credits",
        F.coalesce("prev_sales", zero).alias("prev_sales"),
        F.coalesce("prev_credits", zero).alias("prev_credits"),
        (F.col("sales") - F.coalesce("prev_sales", zero)).alias("sales_delta"),
        (F.col("credits") - F.coalesce("prev_credits", zero)).alias("credits_delta"),
        F.try_divide(F.col("credits").cast("double"), F.col("_month_credits").cast("double")).alias("share"),
    )


def sales_heatmap(sales: DataFrame) -> DataFrame:
    """Sales and credits by ISO weekday (1 = Monday) and hour, skipping date-only (midnight) rows."""
    timed = sales.filter(F.col("sale_date") != F.to_date("sale_date").cast("timestamp_ntz"))
    return timed.groupBy(
        (F.weekday("sale_date") + 1).cast("int").alias("weekday"), F.hour("sale_date").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("credits"))


def session_starts(sales: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``customer_id, sale_date, session_start`` for every distinct sale instant.

    A session starts at a customer's first sale and whenever the previous
    sale is more than ``gap_minutes`` earlier. The look-back runs inside
    (customer, day) chunks; the first instant of a chunk looks at the previous
    chunk's last instant, and instants before a chunk's first start inherit
    the last start of earlier chunks, both from one summary row per chunk.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    inst = sales.select("customer_id", "sale_date").distinct().withColumn("_day", F.to_date("sale_date"))
    in_chunk = Window.partitionBy("customer_id", "_day").orderBy("sale_date")
    inst = inst.withColumn("_prev", F.lag("sale_date").over(in_chunk))
    chunks = inst.groupBy("customer_id", "_day").agg(F.max("sale_date").alias("_last"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    chunks = chunks.withColumn("_prev_chunk_last", F.lag("_last").over(by_day)).drop("_last")
    inst = inst.join(chunks, ["customer_id", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_chunk_last"))
    inst = inst.withColumn("_is_start", prev.isNull() | (F.col("sale_date") > prev + gap))
    inst = inst.withColumn(
        "_start_here",
        F.max(F.when(F.col("_is_start"), F.col("sale_date"))).over(
            in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    starts = inst.groupBy("customer_id", "_day").agg(
        F.max(F.when(F.col("_is_start"), F.col("sale_date"))).alias("_chunk_start")
    )
    starts = starts.withColumn(
        "_carried",
        F.last("_chunk_start", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_chunk_start")
    inst = inst.join(starts, ["customer_id", "_day"])
    return inst.select(
        "customer_id", "sale_date", F.coalesce("_start_here", "_carried").alias("session_start")
    )


def shopping_sessions(sales: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per customer session: start, end, sales, credits and distinct items."""
    starts = session_starts(sales, gap_minutes)
    tagged = sales.join(starts, ["customer_id", "sale_date"])
    return tagged.groupBy("customer_id", "session_start").agg(
        F.max("sale_date").alias("session_end"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("credits"),
        F.countDistinct("item").alias("items"),
    )


def _month_index(c: str = "sale_date") -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def _month_text(idx: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers by first-purchase month and how many of them buy in each later month."""
    active = sales.select("customer_id", _month_index().alias("_m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_c"))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    g = (
        active.join(first, "customer_id")
        .groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    out = g.join(sizes, "_c")
    return out.select(
        _month_text(F.col("_c")).alias("cohort"),
        "months_after",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def _ntile5(rank: Column, n: Column) -> Column:
    """Group 1..5 of position ``rank`` among ``n`` (sizes differ by at most one, earlier not smaller)."""
    q = F.floor(n / 5)
    rem = n - q * 5
    big = rem * (q + 1)
    head = F.ceil(F.try_divide(rank, q + 1))
    tail = rem + F.ceil(F.try_divide(rank - big, q))
    return F.when(rank <= big, head).otherwise(tail).cast("int")


def customer_rfm(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 quintile scores and ``rfm`` text.

    Customers are numbered in each measure's order (ties by ``customer_id``)
    with a distributed global rank and cut into five near-equal groups.
    """
    per = sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("_last"), F.count(F.lit(1)).alias("frequency"), F.sum("amount").alias("monetary")
    )
    per = per.select(
        "customer_id",
        F.datediff(date_literal(as_of), F.to_date("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    n = per.agg(F.count(F.lit(1)).alias("_n"))
    r = global_rank(per.select("customer_id", "recency_days"), [F.asc("recency_days"), F.asc("customer_id")], "_r")
    f = global_rank(per.select("customer_id", "frequency"), [F.asc("frequency"), F.asc("customer_id")], "_f")
    m = global_rank(per.select("customer_id", "monetary"), [F.asc("monetary"), F.asc("customer_id")], "_mr")
    j = (
        per.join(r.select("customer_id", "_r"), "customer_id")
        .join(f.select("customer_id", "_f"), "customer_id")
        .join(m.select("customer_id", "_mr"), "customer_id")
        .crossJoin(F.broadcast(n))  # one row: the customer count
    )
    j = j.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(6) - _ntile5(F.col("_r"), F.col("_n"))).cast("int").alias("r_score"),
        _ntile5(F.col("_f"), F.col("_n")).alias("f_score"),
        _ntile5(F.col("_mr"), F.col("_n")).alias("m_score"),
    )
    return j.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def churned_customers(
    sales: DataFrame, customers: DataFrame, as_of: dt.date, min_sales: int = 5, quiet_days: int = 180
) -> DataFrame:
    """Customers with at least ``min_sales`` sales and none in the last ``quiet_days`` days."""
    start = as_of - dt.timedelta(days=quiet_days)
    per = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("credits"), F.max("sale_date").alias("last_sale")
    )
    quiet = per.filter((F.col("sales") >= min_sales) & (F.col("last_sale") < ntz_literal(start)))
    names = customers.select(F.col("id").alias("customer_id"), "name")
    return quiet.join(names, "customer_id", "left").select(
        "customer_id",
        "name",
        "sales",
        "credits",
        "last_sale",
        F.datediff(date_literal(as_of), F.to_date("last_sale")).cast("int").alias("days_quiet"),
    )


def slow_movers(sales: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Items with sales in the past but none in the last ``days`` days."""
    start = as_of - dt.timedelta(days=days)
    per = sales.filter(F.col("item") != "").groupBy("item").agg(
        F.count(F.lit(1)).alias("sold"),
        F.sum("amount").alias("credits"),
        F.max("sale_date").alias("last_sold"),
        F.countDistinct("vendor").alias("vendors"),
    )
    return per.filter(F.col("last_sold") < ntz_literal(start))


def item_key(c: str = "item") -> Column:
    return ustrip(casefold(F.col(c)))


def item_margin(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per case-folded item name: units and credits sold against units and credits bought."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    s = sales.select(item_key().alias("item_key"), one.alias("s_n"), F.col("amount").alias("s_amt"), zero.alias("p_n"), zero.alias("p_amt"))
    p = purchases.select(item_key().alias("item_key"), zero.alias("s_n"), zero.alias("s_amt"), one.alias("p_n"), F.col("amount").alias("p_amt"))
    g = (
        s.unionByName(p)
        .filter(F.col("item_key") != "")
        .groupBy("item_key")
        .agg(
            F.sum("s_n").alias("sold"),
            F.sum("s_amt").alias("sales_credits"),
            F.sum("p_n").alias("bought"),
            F.sum("p_amt").alias("purchase_credits"),
        )
    )
    return g.withColumn("margin", F.col("sales_credits") - F.col("purchase_credits"))


def item_price_stats(sales: DataFrame) -> DataFrame:
    """Exact price distribution per item: count, min, lower quartiles and median, max, mean."""
    basic = sales.groupBy("item").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("mean_amount"),
    )
    qs = lower_quantiles(sales, ["item"], "amount", {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return basic.join(qs.drop("n"), "item").select(
        "item", "sales", "min_amount", "p25", "median", "p75", "max_amount", "mean_amount"
    )


def price_outliers(sales: DataFrame, min_sales: int = 5, threshold: float = 5.0) -> DataFrame:
    """Sales whose price is more than ``threshold`` median absolute deviations from the item median."""
    s = sales.filter(F.col("item") != "").select("id", "item", "amount")
    prices = value_counts(s, ["item"], "amount")
    med = median_of_counts(prices, ["item"], "amount", "median_amount").filter(F.col("n") >= min_sales).drop("n")
    dev = prices.join(med, "item").withColumn("_dev", F.abs(F.col("amount") - F.col("median_amount")))
    counted = running_counts(dev.groupBy("item", "median_amount", "_dev").agg(F.sum("cnt").alias("cnt")), ["item", "median_amount"], "_dev")
    usual = median_of_counts(counted, ["item", "median_amount"], "_dev", "mad").drop("n").filter(F.col("mad") > 0)
    # the sales themselves meet one row per item, once
    score = F.abs(F.col("amount") - F.col("median_amount")) / F.col("mad")
    far = F.abs(F.col("amount") - F.col("median_amount")) > F.lit(threshold) * F.col("mad")
    return s.join(usual, "item").filter(far).select("id", "item", "amount", "median_amount", "mad", score.alias("score"))


def name_form(c: str = "name") -> Column:
    """Case-folded, stripped name with inner whitespace runs collapsed to one space."""
    return F.regexp_replace(ustrip(casefold(F.col(c))), r"(?U)" + WS + "+", " ")


def customer_name_variants(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Names that differ only in case or whitespace, grouped as merge candidates."""
    per = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_c"))
    c = customers.select("id", "name", name_form().alias("name_key"))
    j = c.join(per, c["id"] == per["customer_id"], "left")
    return (
        j.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.array_sort(F.collect_list("name")).alias("names"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("sales"),
            F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("credits"),
        )
        .filter(F.col("_k") >= 2)
        .drop("_k")
    )


def customer_totals(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Each customer's lifetime spend and sale count recomputed from the sales (0 without sales)."""
    per = sales.groupBy("customer_id").agg(F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n"))
    j = customers.select("id", "name").join(per, F.col("id") == F.col("customer_id"), "left")
    return j.select(
        "id",
        "name",
        F.coalesce("_s", F.lit(0)).cast("long").alias("total_spent"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("total_purchases"),
    )


def category_price_trend(sales: DataFrame) -> DataFrame:
    """Monthly average sale price per category and its change against the previous calendar month.

    ``avg_price`` is the month's mean amount rounded half away from zero to a
    whole number; ``prev_avg_price``, ``price_change`` and ``change_pct`` are
    NULL when the category sold nothing in the month just before.
    """
    g = sales.groupBy(category_label().alias("category"), month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.round(F.avg("amount"), 0).cast("double").alias("avg_price")
    )
    w = Window.partitionBy("category").orderBy("month")
    prev = F.when(F.lag("month").over(w) == _prev_month_key(), F.lag("avg_price").over(w))
    out = g.withColumn("prev_avg_price", prev)
    return out.select(
        "category",
        "month",
        "sales",
        "avg_price",
        "prev_avg_price",
        (F.col("avg_price") - F.col("prev_avg_price")).alias("price_change"),
        F.try_divide(F.lit(100.0) * (F.col("avg_price") - F.col("prev_avg_price")), F.col("prev_avg_price")).alias(
            "change_pct"
        ),
    )


def vendor_price_index(sales: DataFrame, base_month: str) -> DataFrame:
    """Monthly price level per category against ``base_month`` (100), comparing each item with itself.

    An item's price in a month is the lower median of its amounts. Items sold
    both then and in the base month count, weighted by their sales in the base
    month. ``price_index`` is NULL without such items or if they cost nothing then.
    """
    items = sales.filter(F.col("item") != "").select(category_label().alias("category"), month_of().alias("month"), "item", "amount")
    prices = lower_quantiles(items, ["category", "month", "item"], "amount", {"price": 0.5})
    base = prices.filter(F.col("month") == base_month).select(
        "category", "item", F.col("price").cast("double").alias("base_price"), F.col("n").alias("base_sales")
    )
    found = prices.join(base, ["category", "item"], "left").groupBy("category", "month").agg(
        F.sum("n").cast("long").alias("sales"),
        F.count("base_sales").alias("matched_items"),
        F.sum(F.col("price") * F.col("base_sales")).alias("now"),
        F.sum(F.col("base_price") * F.col("base_sales")).alias("then"),
    )
    return found.select("category", "month", "sales", "matched_items", F.when(F.col("then") > 0, F.col("now") * 100 / F.col("then")).alias("price_index"))
