"""What each quality filter removes on its own and behind the others, whatever their order.

Every document is tested once by all filters. An existential self-join finds
those whose text occurs under a smaller id; their ids join the ids of other
failures, and what remains is one small count for each combination of failed
filters, from which every order of the filters follows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.sources.workspace import broadcast_if_small, stage

#: The filter that a document fails when an earlier one has the same text.
COPY = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that need one text only, by letter: whether it fails them.

    A: under 50 words; B: under 65 % of the words distinct; C: over 5 % of the
    characters capitals A-Z; D: a sign that prose seldom holds.
    """
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    size, capitals = F.size(words), F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": size < 50,
        "B": F.size(F.array_distinct(words)) * 100 < size * 65,
        "C": capitals * 100 > F.length(text) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def earlier_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts(doc_id, hash, text, ...)`` whose text also occurs under a smaller ``doc_id``.

    Hashes alone tell which texts can occur twice; only those are compared. Of
    equal texts the smallest id answers for all, so a crowd of copies costs each
    of them one comparison. A null id is neither smaller nor larger than another.
    """
    repeated = texts.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    several = texts.join(broadcast_if_small(stage(repeated, "repeated-hashes"), 16), "hash", "left_semi")
    # stored, so that the join can split a text with very many copies over several tasks
    firsts = stage(several.groupBy("hash", "text").agg(F.min("doc_id").alias("first")), "first-copies").alias("f")
    earlier = (F.col("f.hash") == F.col("t.hash")) & (F.col("f.text") == F.col("t.text")) & (F.col("f.first") < F.col("t.doc_id"))
    return several.alias("t").join(firsts, earlier, "left_semi")


def failed_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by source and by the letters of all filters they fail.

    ``failed`` is empty for documents that pass all. Null texts count as empty,
    null sources as the empty string. Equal rows count each; ``labels`` may hold
    an id several times, and one good or toxic label is enough.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("hash"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    tested = stage(texts.select("doc_id", "hash", "part", bits.alias("bits")), "failures")
    copy_bit = 1 << "ABCDE".index(COPY)
    copies = earlier_copies(texts).select("doc_id", "hash", "part", F.lit(copy_bit).alias("bits"))

    is_copy = F.col("bits") == copy_bit
    failures = (
        tested.filter("bits > 0").union(copies).groupBy("doc_id", "hash", "part")
        .agg(F.bit_or("bits").alias("bits"), F.greatest(F.count_if(is_copy), F.count_if(~is_copy)).alias("n"))
    )
    marks = labels.filter("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))]
    )
    def total(mark: str) -> Column:
        return F.coalesce(F.sum(F.col("n") * F.col(mark)), F.lit(0)).alias(mark)

    failed = failures.join(marks, "doc_id", "left").groupBy("part", "bits").agg(F.sum("n").alias("n"), total("good"), total("toxic"))
    letters = F.concat(*[F.when(F.col("bits").bitwiseAND(F.lit(1 << i)) > 0, x).otherwise("") for i, x in enumerate("ABCDE")])
    everything = tested.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    clean = (
        everything.select("part", "n").union(failed.select("part", -F.col("n"))).groupBy("part").agg(F.sum("n").alias("n"))
        .select("part", F.lit("").alias("failed"), "n", zero.alias("good"), zero.alias("toxic"))
    )
    return clean.union(failed.select("part", letters.alias("failed"), "n", "good", "toxic"))


def audit_orders(combinations: DataFrame) -> DataFrame:
    """Every order of the five filters, step by step, from the counts of :func:`failed_combinations`.

    A document goes at the first step whose filter it fails. ``shapley`` sums
    what a filter removes over all orders, a fair share of what all remove.
    """
    orders = F.explode(F.lit(["".join(p) for p in permutations("ABCDE")])).alias("filter_order")
    # failed letters become '!', so the first one is the step at which the documents go
    gone = F.expr("instr(translate(filter_order, failed, repeat('!', length(failed))), '!')")
    each = combinations.select("*", orders).withColumn("gone", gone).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails, here = F.contains("failed", letter), F.col("gone") == F.col("step")
    stays = (F.col("gone") == 0) | (F.col("gone") > F.col("step"))

    def total(when: Column, column: str = "n") -> Column:
        return F.sum(F.when(when, F.col(column)).otherwise(0))

    steps = each.groupBy("part", "filter_order", "step").agg(
        total(stays).alias("kept"), total(here).alias("removed"), total(fails & ~here).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"), total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"),
    )
    shares = steps.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return steps.withColumn("letter", letter).join(shares, ["part", "letter"]).drop("letter")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, filter_order, step`` with the counts ``kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``.

    One row for each source, each order of the filters ``ABCDE`` and each step. No documents, no rows.
    """
    return audit_orders(stage(failed_combinations(docs, labels), "combinations"))
