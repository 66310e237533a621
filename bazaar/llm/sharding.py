"""Put documents into shards of near equal bytes, keeping equal texts together.

Groups of equal texts go, largest first, to the shard that holds least, found
through a heap (longest processing time first). Groups whose sizes differ by
less than one part in 512 are alike for that, so the plan is made from a few
thousand classes at any corpus size; inside a class every shard takes a turn once
loads are level.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.intervals import hand_out
from bazaar.llm.numbering import number_within
from bazaar.sources.workspace import stage

#: Bytes that a document costs beside its text.
OVERHEAD = 16


def schedule(classes: list[tuple[float, int]], shards: int) -> list[tuple[int, int, int]]:
    """``(class, groups, shard)``: where the groups of each class go, in turn.

    ``classes`` holds the mean size and the number of groups, largest size first.
    """
    heap, plan = [(0.0, s) for s in range(shards)], []
    for k, (size, count) in enumerate(classes):
        while count:
            if count >= shards and max(heap)[0] - heap[0][0] <= size:
                each = count // shards
                plan += [(k, each, s) for _, s in sorted(heap)]
                heap = [(load + each * size, s) for load, s in heap]
                heapq.heapify(heap)
                count -= each * shards
            else:
                load, s = heap[0]
                heapq.heapreplace(heap, (load + size, s))
                plan.append((k, 1, s))
                count -= 1
    return plan


def shard_by_bytes(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus ``OVERHEAD``, ``slot`` the row's place
    in its shard, without gaps from 0. Null texts have size ``OVERHEAD``, no
    checksum, and form one group. A group larger than a shard's share makes its
    shard larger than the others, as it isn't split.
    """
    text = F.col("text").cast("string")
    sized = stage(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.coalesce(F.unhex(F.md5(text)), F.lit(b"")).alias("same"),
        ),
        "sizes",
    )
    # the leading ten bits of a group's size
    scale = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.floor(F.log2("bytes")).cast("int") - 9, F.lit(0)))
    groups = stage(
        sized.groupBy("same").agg(F.sum("size").alias("bytes")).withColumn("class", -F.floor(F.col("bytes") / scale).cast("long") * scale),
        "groups",
    )
    classes = groups.groupBy("class").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).orderBy("class").collect()
    plan = schedule([(r.bytes / r.n, r.n) for r in classes], shards)
    before = np.cumsum([0, *(r.n for r in classes)]).tolist()
    offsets = docs.sparkSession.createDataFrame([(r["class"], b) for r, b in zip(classes, before)], "class long, before long")
    numbered = number_within(groups, ["class"], ["same"], "place").join(F.broadcast(offsets), "class")
    ends = np.cumsum([n for _, n, _ in plan], dtype=np.int64)
    placed = hand_out(
        numbered.select("same", (F.col("place") + F.col("before")).alias("place")),
        "place", ends, {"shard": np.array([s for _, _, s in plan], np.int64)},
    )
    dealt = stage(sized.join(placed, "same").select("doc_id", "size", "text_crc32", F.col("shard").cast("int")), "dealt")
    return number_within(dealt, ["shard"], ["doc_id", "text_crc32"], "slot")
