"""Compressed files of token ids, coded with range asymmetric numerals.

A folder holds ``frequencies``, one table of id counts shared by all files, and
``blocks``, Parquet rows that each hold a run of whole documents in ascending
``doc_id`` order. A block's ids are dealt to interleaved lanes, so numpy codes a
row of lanes at a time; it keeps the lanes' states at checkpoints, from which
parts can be decoded side by side, and a checksum of its ids. Spark commits the
files, so a lost executor leaves no half-written block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count as count_from

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tokens import encoder
from bazaar.sources.workspace import stage

#: Frequencies add up to 2**SCALE.
SCALE = 20
#: Ids in a block (documents are not cut), lanes, and rows of lanes between checkpoints.
BLOCK, LANES, ROWS = 1 << 19, 1024, 128
_LOWEST = np.uint64(1 << 31)
#: Bytes of ids that are counted together.
COUNTED = 1 << 22
#: Partitions whose counts one task adds up.
COUNTS = 256


class Coder:
    """Codes ids by a table of their frequencies."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        share = np.maximum(1, counts.astype(np.float64) / max(1, counts.sum()) * ((1 << SCALE) - len(ids))).astype(np.int64)
        if len(ids):
            share[np.argmax(share)] += (1 << SCALE) - share.sum()
        self.ids = ids.astype(np.uint32)
        self.share, self.start = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(ids), dtype=np.uint32), share)
        self.place = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
        self.place[ids] = np.arange(len(ids))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
        """``words, states, offsets``: the code, and lanes' states and places in it at each checkpoint."""
        rows = -(-len(ids) // LANES)
        symbols = np.zeros(rows * LANES, np.uint32)
        symbols[: len(ids)] = self.place[ids]
        state, words, states, offsets, size = np.full(LANES, _LOWEST), [], [], [], 0
        for r in range(rows - 1, -1, -1):  # the decoder goes the other way
            s = symbols[r * LANES : (r + 1) * LANES]
            share = self.share[s]
            full = state >= share << np.uint64(63 - SCALE)
            words.append(state[full].astype("<u4")[::-1])
            size += len(words[-1])
            state = np.where(full, state >> np.uint64(32), state)
            state = (state // share << np.uint64(SCALE)) + state % share + self.start[s]
            if r % ROWS == 0:
                states.append(state)
                offsets.append(size)
        code = np.concatenate([*words, np.zeros(0, "<u4")])[::-1]
        return code.tobytes(), np.array(states[::-1], "<u8").tobytes(), (size - np.array(offsets[::-1], "<i8")).tobytes()

    def decode(self, n: int, words: bytes, states: bytes, offsets: bytes, part: int | None = None) -> np.ndarray:
        """The block's ``n`` ids, or those from checkpoint ``part`` to the next."""
        code, starts = np.frombuffer(words, "<u4"), np.frombuffer(offsets, "<i8")
        first, last = (0, -(-n // LANES)) if part is None else (part * ROWS, min((part + 1) * ROWS, -(-n // LANES)))
        out = np.zeros(((last - first), LANES), np.uint32)
        if last > first:
            state, at = np.frombuffer(states, "<u8").reshape(-1, LANES)[first // ROWS], int(starts[first // ROWS])
        for r in range(last - first):
            slot = state & np.uint64((1 << SCALE) - 1)
            s = self.symbol[slot]
            out[r] = self.ids[s]
            state = self.share[s] * (state >> np.uint64(SCALE)) + slot - self.start[s]
            empty = np.flatnonzero(state < _LOWEST)
            state[empty] = state[empty] << np.uint64(32) | code[at : at + len(empty)]
            at += len(empty)
        return out.reshape(-1)[: n - first * LANES]


def _tokens(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, ids, counts``: each document's packed ids, then one row per partition with how often it holds each id."""
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, press = encoder(tokenizer).encode, zstandard.ZstdCompressor(1).compress
        total, uncounted = np.zeros(0, np.int64), bytearray()

        def counted() -> np.ndarray:
            found = np.bincount(np.frombuffer(bytes(uncounted), "<u4"), minlength=len(total))
            uncounted.clear()
            found[: len(total)] += total
            return found

        def rows(docs: pa.Array, ids: list[bytes | None], counts: bytes | None) -> pa.RecordBatch:
            return pa.record_batch([docs, pa.array(ids, pa.binary()), pa.array([counts] * len(ids), pa.binary())], ["doc_id", "ids", "counts"])

        for batch in batches:
            packed = []
            for text in batch.column(1).cast(pa.binary()):
                ids = encode(text.as_py() or b"") + end
                uncounted += ids
                if len(uncounted) > COUNTED:
                    total = counted()
                # bytes of equal weight side by side compress better
                packed.append(press(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()))
            yield rows(batch.column(0), packed, None)
        yield rows(pa.array([None], pa.int64()), [None], counted().tobytes())

    return docs.mapInArrow(run, "doc_id long, ids binary, counts binary")


def _unpacked(packed: pa.Array) -> Iterator[np.ndarray]:
    unpress = zstandard.ZstdDecompressor().decompress
    for ids in packed:
        yield np.ascontiguousarray(np.frombuffer(unpress(ids.as_py()), np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Encode ``docs(doc_id, text)``, each followed by ``end_id``, into files in the new ``folder``.

    ``tokenizer`` is the text of a tokenizer's JSON definition; null texts count as
    empty. Rows with a null ``doc_id`` come first, those that repeat one stay side by side.
    """
    spark = docs.sparkSession
    # dealt out before they are encoded, since finding the ranges runs over the rows once by itself
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    stored = stage(_tokens(dealt, tokenizer, end_id).withColumn("part", F.spark_partition_id()), "tokens")
    ordered = stored.filter("ids is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                found = np.frombuffer(counts.as_py(), np.int64)
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    counts = stored.filter("counts is not null").select("counts")
    merged = counts.coalesce(counts.count() // COUNTS + 1)
    counted = merged.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counted.coalesce(1).write.parquet(f"{folder}/frequencies")
    coder = _coder(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, docs, lengths, ids = [], [], [], []
        names = count_from(TaskContext.get().partitionId() << 32)

        def block() -> pa.RecordBatch:
            joined = np.concatenate(ids)
            row = {"part": parts[0], "block": next(names), "docs": docs, "lengths": lengths, "n": len(joined), "crc32": zlib.crc32(joined.tobytes())}
            row |= dict(zip(("words", "states", "offsets"), coder.encode(joined)))
            return pa.RecordBatch.from_pylist([row], _BLOCK)

        for batch in batches:
            for part, doc, own in zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist(), _unpacked(batch.column("ids"))):
                if ids and (part != parts[0] or sum(lengths) + len(own) > BLOCK):
                    yield block()
                    parts, docs, lengths, ids = [], [], [], []
                parts.append(part)
                docs.append(doc)
                lengths.append(len(own))
                ids.append(own)
        if ids:
            yield block()

    # stored rows are read in the order they were written in, so a part's blocks follow each other
    ordered.mapInArrow(write, _SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")


_SCHEMA = "part int, block long, docs array<long>, lengths array<long>, n long, crc32 long, words binary, states binary, offsets binary"
_LONGS = pa.list_(pa.int64())
_BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("docs", _LONGS), ("lengths", _LONGS), ("n", pa.int64()), ("crc32", pa.int64()),
                    ("words", pa.binary()), ("states", pa.binary()), ("offsets", pa.binary())])


def _coder(spark: SparkSession, folder: str) -> Coder:
    """The shared table: at most one row per id of the vocabulary."""
    rows = np.array(sorted(tuple(r) for r in spark.read.parquet(f"{folder}/frequencies").collect()), np.int64).reshape(-1, 2)
    return Coder(rows[:, 0], rows[:, 1])


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files, ``start`` counting all ids before it."""
    coder = _coder(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = coder.decode(b["n"], b["words"], b["states"], b["offsets"])
                if zlib.crc32(ids.tobytes()) != b["crc32"]:
                    raise ValueError(f"damaged block of part {b['part']}, documents {b['docs'][0]} to {b['docs'][-1]}")
                ends = np.cumsum(b["lengths"])
                sums = [zlib.crc32(own.tobytes()) for own in np.split(ids, ends[:-1])]
                columns = (b["docs"], [b["block"]] * len(ends), ends - b["lengths"], b["lengths"], sums)
                yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["doc_id", "block", "inside", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    found = blocks.mapInArrow(read, "doc_id long, block long, inside long, n_tokens long, ids_crc32 long")
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *(r.n for r in parts)]).tolist()
    starts = spark.createDataFrame([(r.part, b) for r, b in zip(parts, before)], "part int, start long")
    earlier = Window.partitionBy("part").orderBy(F.col("docs")[0], "block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.select("part", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).join(F.broadcast(starts), "part")
    return found.join(placed, "block").select("doc_id", (F.col("start") + F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
