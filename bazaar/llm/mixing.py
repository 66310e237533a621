"""Mix sources to target weights, fitting each source's word budget by subset sums.

A source whose target is over its size gives whole copies of itself first. What
is left of the budget is met by counts of documents per exact length: lengths
take their share from long to short, and a bounded-knapsack table fills the last
words. Only those counts leave the executors' aggregation; the documents that
fill them are drawn by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.numbering import number_within
from bazaar.sources.workspace import stage

#: Words at the end of a budget that the knapsack table fills.
WINDOW = 1 << 14


def targets(sizes: list[int], weights: list[float], limit: int = 3) -> list[float]:
    """Shares of the sum of ``sizes`` by weight; none exceeds ``limit`` times its size, the excess goes to the others."""
    found, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > limit * sizes[i]}
        for i in full or free:
            found[i] = float(limit * sizes[i]) if full else weights[i] * unit
        left -= sum(found[i] for i in full)
        free = free - full if full else set()
    return found


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, window: int = WINDOW) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as found.

    ``lengths`` are distinct and positive. All but about ``window`` words are
    taken in proportion to the counts, so the selection keeps the source's
    spread of lengths; the rest is the largest subset sum of what is left.
    """
    taken = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.astype(np.int64)
    order, bulk, seen, used = np.argsort(-lengths), max(0, budget - window), 0, 0
    for i in order:
        seen += int(lengths[i] * counts[i])
        taken[i] = min(int(counts[i]), max(0, bulk * seen // total - used) // int(lengths[i]))
        used += int(taken[i] * lengths[i])
    for i in order:  # a long document's share may be left over
        more = min(int(counts[i] - taken[i]), max(0, budget - used - window) // int(lengths[i]))
        taken[i] += more
        used += int(more * lengths[i])
    for i in order:  # more is left than the table spans: only documents longer than the window remain, one may still fit
        if budget - used > window * 2 and taken[i] < counts[i] and lengths[i] <= budget - used:
            taken[i] += 1
            used += int(lengths[i])
    left = min(budget - used, window * 2)
    via = np.full(left + 1, -1, np.int64)
    via[0] = len(lengths)
    for i in order[::-1]:
        length, new = int(lengths[i]), via >= 0
        if length > left or via[left] >= 0:
            break
        for _ in range(int(counts[i] - taken[i])):
            step = np.zeros_like(new)
            step[length:] = new[:-length]
            new = step & (via < 0)
            if not new.any():
                break
            via[new] = i
    at = int(np.flatnonzero(via >= 0)[-1])
    while at:
        taken[via[at]] += 1
        at -= int(lengths[via[at]])
    return taken


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), limit: int = 3, seed: int = 7) -> DataFrame:
    """``doc_id, size, source, source_size, target, taken`` for each row of ``docs(doc_id, text, source)``.

    ``size`` counts words between ASCII white space, zero for a null text.
    Sources in the order of their names' code points, null last, weigh
    ``weights`` in turn; together their ``target`` words equal all words.
    ``taken`` is ``size`` times the copies the mix holds, 0 to ``limit``. One row
    per source reaches the driver. Rows that repeat a ``doc_id`` are drawn one by one.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = stage(
        docs.select("doc_id", F.coalesce(words.cast("long"), F.lit(0)).alias("size"), F.col("source").cast("string").alias("source")),
        "sizes",
    ).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    sums = sized.groupBy("key").agg(F.sum("size").alias("size")).collect()
    sums.sort(key=lambda r: (r.key == "", r.key))
    wanted = targets([r.size for r in sums], [weights[i % len(weights)] for i in range(len(sums))], limit)
    plan = [(r.key, r.size, t, int(t // r.size) if r.size else 0) for r, t in zip(sums, wanted)]
    sources = docs.sparkSession.createDataFrame(plan, "key string, source_size long, target double, copies long")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        budget = int(round(group.target[0] - group.copies[0] * group.source_size[0]))
        group = group.assign(extra=fit_budget(group["size"].to_numpy(), group["count"].to_numpy(), budget))
        return group[["key", "size", "extra"]]

    lengths = sized.filter("size > 0").groupBy("key", "size").count().join(sources, "key")
    extra = lengths.groupBy("key").applyInPandas(fit, "key string, size long, extra long")
    drawn = number_within(sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")), ["key", "size"], ["draw", "doc_id"], "place")
    copies = F.col("copies") + (F.col("place") < F.coalesce("extra", F.lit(0))).cast("long")
    return (
        drawn.join(extra, ["key", "size"], "left").join(sources, "key")
        .select("doc_id", "size", "source", "source_size", "target", (F.col("size") * copies).alias("taken"))
    )
