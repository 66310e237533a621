"""Near-duplicate documents by SimHash, joined with a pigeonring filter.

A fingerprint's 64 bits form a ring of ``limit + 1`` segments. If two
fingerprints differ in at most ``limit`` bits, the ring has a segment from which
every chain of k segments differs in at most ``k * limit / (limit + 1)`` bits:
none in the first segment, at most one in the first two, and so on. So they agree
on that segment and on one half of the next, which makes the lookup key; pairs
that share a key must keep all chain budgets before the full comparison.

Only distinct fingerprints are compared, and within a key each one that has been
reached is never compared as a target again, so a large group of near copies
yields a chain of links instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bazaar.llm.numbering import block_pairs
from bazaar.operators.components import connected_components
from bazaar.sources.workspace import stage

SEED = 42
#: Fingerprints compared in one piece; a key that more of them share is split into pairs of blocks.
BLOCK = 1 << 16
#: Groups up to this size are compared position by position for a whole batch at once.
SMALL = 32


def simhash(text: bytes | None, words: int = 4) -> int:
    """The fingerprint of a text's word shingles, repeats counted; zero without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    n = max(1, len(tokens) - words + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + BLOCK], stops[at : at + BLOCK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def _printed(rows: DataFrame, words: int) -> DataFrame:
    """``rows`` with a ``fingerprint`` in place of their last column, a text."""
    names = [*rows.columns[:-1], "fingerprint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts = batch.columns
            yield pa.record_batch([*others, pa.array([simhash(t.as_py(), words) for t in texts.cast(pa.binary())], pa.int64())], names)

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())]))


def fingerprints(docs: DataFrame, words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, fingerprint`` (a signed 64-bit number) for each document; a null text counts as empty."""
    return _printed(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")), words)


def segments(limit: int) -> list[int]:
    """Bit masks of the ring's ``limit + 1`` segments."""
    edges = [round(64 * i / (limit + 1)) for i in range(limit + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def ring_keys(limit: int) -> list[int]:
    """Masks of the lookup keys: a segment with one half of the next."""
    ring, keys = segments(limit), []
    for i, mask in enumerate(ring):
        following = ring[(i + 1) % len(ring)]
        low = following & -following
        half = low * ((1 << (following.bit_count() // 2)) - 1)
        keys += [mask | half, mask | (following ^ half)]
    return keys


def _near(differing: np.ndarray, start: int, limit: int) -> np.ndarray:
    """Which differences keep the budget of every chain from segment ``start`` on."""
    ring, chain = segments(limit), 0
    near = np.ones(differing.shape, bool)
    for k in range(1, limit + 2):
        chain |= ring[(start + k - 1) % len(ring)]
        near &= np.bitwise_count(differing & np.uint64(chain)) <= k * limit // (limit + 1)
    return near


def _links(slot: int, values: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is near within one key's fingerprints."""
    left = np.arange(len(values))
    reached: list[int] = []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        at = reached.pop()
        hit = _near(values[left] ^ values[at], slot // 2, limit)
        for other in left[hit].tolist():
            reached.append(other)
            yield at, other
        left = left[~hit]


def _compare(limit: int):
    """Links among rows sorted by (slot, key, part); a group may go on in the next batch."""

    def links(slots, group, values, names):
        found_a, found_b = [], []
        edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        sizes = np.diff(edges)
        small = np.repeat(sizes <= SMALL, sizes)
        for lag in range(1, min(SMALL, int(sizes.max()))):
            at = np.flatnonzero((group[lag:] == group[:-lag]) & small[lag:])
            for start in range(limit + 1):
                own = at[slots[at] // 2 == start]
                own = own[_near(values[own] ^ values[own + lag], start, limit)]
                found_a.append(names[own])
                found_b.append(names[own + lag])
        for k in np.flatnonzero(sizes > SMALL):
            part = slice(edges[k], edges[k + 1])
            pairs = np.array(list(_links(int(slots[edges[k]]), values[part], limit)), int).reshape(-1, 2)
            found_a.append(names[part][pairs[:, 0]])
            found_b.append(names[part][pairs[:, 1]])
        return pa.record_batch([np.concatenate([*x, np.zeros(0, np.int64)]) for x in (found_a, found_b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)])
            held = table if held is None else np.concatenate([held, table], axis=1)
            changes = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0))
            if len(changes):
                done, held = held[:, : changes[-1] + 1], held[:, changes[-1] + 1 :]
                yield links(*_grouped(done))
        if held is not None and held.shape[1]:
            yield links(*_grouped(held))

    return run


def _grouped(rows: np.ndarray):
    slots, values, names = rows[0], rows[3].view(np.uint64), rows[4]
    group = np.cumsum(np.r_[0, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)])
    return slots, group, values, names


def near_links(named: DataFrame, limit: int = 4) -> DataFrame:
    """``a, b``: names of fingerprints that connect all within ``limit`` bits of each other.

    ``named`` is a stored table ``fingerprint, name`` of distinct fingerprints.
    """
    keys = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
        for i, m in enumerate(ring_keys(limit))
    ])
    rows = named.select(F.explode(keys).alias("k"), "fingerprint", "name").select("k.slot", "k.key", "fingerprint", "name")
    shared = rows.groupBy("slot", "key").count().filter(F.col("count") > 1)
    _, parts = block_pairs(F.col("count"), BLOCK, "fingerprint")
    spread = (
        rows.join(shared, ["slot", "key"])
        .select("slot", "key", F.explode(parts).alias("part"), "fingerprint", "name")
        .repartition("slot", "key", "part")
        .sortWithinPartitions("slot", "key", "part")
    )
    return spread.mapInArrow(_compare(limit), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, words: int = 4, limit: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, fingerprint, component_id`` for each row of ``docs``.

    Documents whose fingerprints differ in at most ``limit`` bits are linked;
    ``component_id`` is the smallest id that links reach, the row's own included.
    Texts that are null, empty or only white space have fingerprint zero and are
    linked like any other. Rows with a null id get their fingerprint's component,
    which is null if only such rows hold it.
    """
    own = stage(fingerprints(docs, words, id_column, text_column), "fingerprints")
    named = stage(own.groupBy("fingerprint").agg(F.min("id").alias("name")).filter("name is not null"), "named")
    found = connected_components(near_links(named, limit))
    classes = named.join(found, named.name == found.node, "left").select(
        "fingerprint", F.coalesce("component", "name").alias("component_id")
    )
    return own.join(classes, "fingerprint", "left").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, limit: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay when one document remains of each group of near copies.

    It is the one with the smallest ``doc_id``, one without an id only if none
    has any. Rows equal in ``doc_id`` and ``text`` are one document; different
    texts are different documents, whatever their ids.
    """
    own = stage(_printed(docs.select("doc_id", F.xxhash64("text").alias("doc"), "text"), words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc")).alias("first")
    named = stage(own.groupBy("fingerprint").agg(first).withColumn("name", F.col("fingerprint")), "named")
    found = connected_components(near_links(named.select("fingerprint", "name"), limit))
    firsts = named.join(found, named.name == found.node, "left").groupBy(F.coalesce("component", "name")).agg(F.min("first").alias("first"))
    firsts = stage(firsts.select(F.col("first.doc_id").alias("_id"), F.col("first.doc").alias("_doc")), "kept")

    def among_firsts(rows: DataFrame, doc: Column) -> DataFrame:
        return rows.join(firsts, (doc == firsts["_doc"]) & rows["doc_id"].eqNullSafe(firsts["_id"]), "left_semi")

    kept = among_firsts(docs, F.xxhash64(docs["text"]))
    return kept if among_firsts(own, own["doc"]).count() == firsts.count() else kept.dropDuplicates(["doc_id", "text"])
