"""Pack documents into sequences of a fixed token length.

All pieces of one length are alike, so the plan is made from the count of pieces
per length, at most one number for each length a sequence can have. A reduction
first fixes sets of pieces that dominate every other way to fill their sequence
(Martello and Toth): some best packing holds them. The rest is packed by best
fit, longest first. Each piece then finds its place by its number among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.intervals import hand_out
from bazaar.llm.numbering import number_within
from bazaar.llm.tokens import encoder
from bazaar.sources.workspace import stage


class Plan:
    """Intervals of pieces, by length, with the sequence and offset of each interval's first piece."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.capacity, self.sequences, self.rows = capacity, 0, []
        self.done = np.zeros_like(self.left)

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        """The next ``count`` pieces of ``length`` go to ``sequence`` and those after it, one each."""
        self.done[length] += count
        self.rows.append((length, int(self.done[length]), sequence, offset))
        self.left[length] -= count

    def open(self, lengths: tuple[int, ...], count: int) -> None:
        """``count`` new sequences that start with pieces of ``lengths``."""
        offset = 0
        for length in lengths if count else ():
            self.put(length, count, self.sequences, offset)
            offset += length
        self.sequences += count


def reduce(plan: Plan) -> None:
    """Fix the sequences that some best packing is sure to hold.

    Two pieces that fill a sequence dominate all sets with either of them. So does
    a piece alone if nothing fits beside it, and a piece with the longest partner
    that fits if no two pieces fit beside it.
    """
    for length in range(plan.capacity, 0, -1):
        room = plan.capacity - length
        if length == room:
            plan.open((length, length), int(plan.left[length]) // 2)
        elif length > room and room:
            plan.open((length, room), int(min(plan.left[length], plan.left[room])))
    for length in range(plan.capacity, plan.capacity // 2, -1):
        room = plan.capacity - length
        while plan.left[length]:
            fitting = np.flatnonzero(plan.left[: room + 1])
            if not len(fitting):
                plan.open((length,), int(plan.left[length]))
                continue
            shortest = np.repeat(fitting[:2], np.minimum(plan.left[fitting[:2]], 2))[:2]
            if len(shortest) == 2 and shortest.sum() <= room:
                return  # and so for every shorter piece, beside which there is more room
            plan.open((length, int(fitting[-1])), int(min(plan.left[length], plan.left[fitting[-1]])))


def best_fit(plan: Plan) -> None:
    """Pack what is left, longest first, each piece where the least room remains."""
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(plan.capacity + 1)]  # room: runs of sequences
    for length in range(plan.capacity, 0, -1):
        room = length
        while plan.left[length]:
            while room <= plan.capacity and not rooms[room]:
                room += 1
            if room > plan.capacity:
                each = plan.capacity // length
                full, rest = divmod(int(plan.left[length]), each)
                first = plan.sequences
                if full:
                    plan.open((length,) * each, full)
                    rooms[plan.capacity - each * length].append((first, full))
                if rest:
                    first = plan.sequences
                    plan.open((length,) * rest, 1)
                    rooms[plan.capacity - rest * length].append((first, 1))
                break
            first, count = rooms[room].pop()
            used = min(count, int(plan.left[length]))
            plan.put(length, used, first, plan.capacity - room)
            rooms[room - length].append((first, used))
            if used < count:
                rooms[room].append((first + used, count - used))
            room = room - length if room >= 2 * length else room


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's token ids, ``end_id`` last.

    ``tokenizer`` is the text of a tokenizer's JSON definition. A document longer
    than ``capacity`` is cut so that only its first piece is shorter than that.
    """
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids = encode(text.as_py() or b"") + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(cut: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``cut``, rows of :func:`pieces`.

    The pieces of a sequence follow each other without a gap from offset 0.
    Documents may repeat: each row is a piece of its own.
    """
    cut = stage(cut, "pieces")
    counts = {r.length: r["count"] for r in cut.groupBy("length").count().collect()}
    plan = Plan(counts, capacity)
    reduce(plan)
    best_fit(plan)
    before = dict(zip(sorted(counts), np.cumsum([0, *(counts[k] for k in sorted(counts))]).tolist()))
    rows = np.array(sorted((before[n] + end, s, o) for n, end, s, o in plan.rows), np.int64).reshape(-1, 3)
    numbered = number_within(cut, ["length"], ["doc_id", "piece", "start"], "place")
    offsets = cut.sparkSession.createDataFrame(list(before.items()), "length long, before long")
    numbered = numbered.join(F.broadcast(offsets), "length").withColumn("place", F.col("place") + F.col("before"))
    placed = hand_out(numbered, "place", rows[:, 0], {"sequence_id": rows[:, 1], "offset": rows[:, 2]}, step="sequence_id")
    return placed.select(*cut.columns, "sequence_id", "offset")
