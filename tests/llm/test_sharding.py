"""Largest-first scheduling against a plain heap, and shards of small tables."""

import heapq
import random
import zlib
from collections import defaultdict

from bazaar.llm.sharding import schedule, shard_by_bytes


def test_classes_end_as_level_as_single_groups():
    sizes = sorted([random.Random(1).randrange(1, 50) for _ in range(3000)] + [5000, 900], reverse=True)
    heap = [0] * 7
    for s in sizes:
        heapq.heapreplace(heap, heap[0] + s)
    loads = [0] * 7
    for k, n, shard in schedule([(s, sizes.count(s)) for s in sorted(set(sizes), reverse=True)], 7):
        loads[shard] += n * sorted(set(sizes), reverse=True)[k]
    assert sorted(loads) == sorted(heap)


def test_equal_texts_stay_together_and_bytes_are_level(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randrange(0, 900)) for i in range(3000)] + [(9000 + i, "same text") for i in range(800)]
    rows += [(None, "no id"), (4, None), (5, None), (4, "again"), (4, "again"), (6, "")]
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text_crc32) for r in got if r.text_crc32 is not None) == sorted(
        (i if i is not None else -1, zlib.crc32(t.encode())) for i, t in rows if t is not None
    )
    shards, loads, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in got:
        shards[r.text_crc32].add(r.shard)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values()) and set(loads) == set(range(8))
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
