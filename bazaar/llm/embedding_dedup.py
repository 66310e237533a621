"""Near-duplicate vectors through an index of pivot permutations.

A vector is described by its nearest reference points, the pivots, nearest
first. Similar vectors see the same pivots near them, so candidates come from
inverted lists, one per pivot, and must share a number of pivots before their
cosine is taken in double precision. Equal vectors are compared once. Counts and
a spanning set of links leave a list, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.numbering import block_pairs
from bazaar.operators.components import connected_components
from bazaar.sources.workspace import stage

#: Vectors in a block; longer lists are compared in pairs of blocks.
BLOCK = 2048
#: Pivots at most; there are four times the square root of the number of vectors up to that.
PIVOTS = 1024


def unit(rows: list, dims: int) -> np.ndarray:
    """Vectors of length one in double precision, shorter ones padded with zeros."""
    out = np.zeros((len(rows), dims))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    if len(rows):  # very large or small components would leave the range when squared
        out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def apart(points: np.ndarray, limit: float = 0.7) -> np.ndarray:
    """The points without those that have a cosine over ``limit`` with an earlier one.

    Otherwise a crowd of similar vectors holds many pivots, and its members agree on few.
    """
    cosines, kept = points @ points.T, []
    for i in range(len(points)):
        if not kept or cosines[i, kept].max() <= limit:
            kept.append(i)
    return points[kept]


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``roots`` holds each item's set by its first item."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _links(group: pd.DataFrame, dims: int, threshold: float, shared: int) -> pd.DataFrame:
    """Linked vectors of one part of a pivot's list, each pair in the list of the first pivot that both have."""
    pivot, vectors, pivots = int(group.point[0]), unit(list(group.vector), dims), np.stack(group.pivots)
    copies, block = group.copies.to_numpy(), group.block.to_numpy()
    crossing = len(np.unique(block)) > 1
    count, roots = np.zeros(len(group), np.int64), np.arange(len(group))
    for at in range(0, len(group), 256):
        own = pivots[at : at + 256]
        common = np.zeros((len(own), len(group) - at), np.uint8)
        for i in range(own.shape[1]):
            for j in range(own.shape[1]):
                common += own[:, i, None] == pivots[None, at:, j]
        near = (common >= shared) & (vectors[at : at + 256] @ vectors[at:].T >= threshold)
        a, b = np.nonzero(np.triu(near, 1))
        a, b = a + at, b + at
        if crossing:
            a, b = a[block[a] != block[b]], b[block[a] != block[b]]
        for k in range(0, len(a), 1 << 18):
            x, y = a[k : k + (1 << 18)], b[k : k + (1 << 18)]
            both = (pivots[x][:, :, None] == pivots[y][:, None, :]).any(axis=2)
            first = np.where(both, pivots[x], np.iinfo(np.int32).max).min(axis=1) == pivot
            x, y = x[first], y[first]
            np.add.at(count, x, copies[y])
            np.add.at(count, y, copies[x])
            roots = join_roots(roots, x, y)
    linked = np.flatnonzero(count)
    names = group.name_id.to_numpy()
    return pd.DataFrame({"a": names[linked], "b": names[roots[linked]], "links": count[linked]})


def near_vectors(vectors: DataFrame, threshold: float = 0.95, nearest: int = 8, shared: int = 3, seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors(vec_id, embedding)``.

    Two vectors are linked if they share ``shared`` of their ``nearest`` pivots and
    their cosine is ``threshold`` or more; copies count as other vectors.
    ``component_id`` is the smallest id that links reach. Null, empty and zero
    vectors, and those with a null or non-finite component, link with nothing.
    Vectors of unequal length are compared as if padded with zeros. The pivots
    are a sample of at most ``PIVOTS`` vectors; every vector is indexed.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(value, lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select("vec_id", F.when(usable, value).alias("vector"))
    rows = stage(rows.withColumns({"k1": F.xxhash64("vector"), "k2": F.xxhash64(F.lit(seed), "vector")}), "vectors")
    groups = rows.filter("vector is not null").groupBy("k1", "k2")
    distinct = stage(groups.agg(F.min("vec_id").alias("name_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).filter("name_id is not null"), "distinct")
    total, dims = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    wanted = min(PIVOTS, int(4 * total**0.5) + nearest)
    chosen = distinct.orderBy(F.xxhash64(F.lit(seed), "name_id")).limit(wanted).select("vector").collect()
    points = apart(unit([r.vector for r in chosen], dims or 1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = unit(batch.column("vector").to_pylist(), dims) @ points.T
            order = np.argsort(-seen, axis=1, kind="stable")[:, :nearest].astype(np.int32)
            yield batch.append_column("pivots", pa.array(list(order), pa.list_(pa.int32())))

    schema = "name_id long, copies long, vector array<double>, pivots array<int>"
    index = stage(distinct.select("name_id", "copies", "vector").mapInArrow(describe, schema), "index")
    listed = index.select("name_id", "copies", "vector", "pivots", F.explode("pivots").alias("point"))
    sizes = index.select(F.explode("pivots").alias("point")).groupBy("point").count()
    block, parts = block_pairs(F.col("count"), BLOCK, "name_id")
    spread = listed.join(F.broadcast(sizes), "point").select("point", "name_id", "copies", "vector", "pivots", block.alias("block"), F.explode(parts).alias("part"))
    # few vectors may have fewer pivots than a candidate must share
    least = min(shared, len(points))
    found = stage(
        spread.groupBy("point", "part").applyInPandas(lambda g: _links(g, dims, threshold, least), "a long, b long, links long"), "links"
    )
    counts = found.groupBy(F.col("a").alias("name_id")).agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("a", "b")).withColumnRenamed("node", "name_id")
    named = distinct.select("k1", "k2", "name_id", "copies").join(counts, "name_id", "left").join(classes, "name_id", "left")
    named = named.select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "name_id").alias("component"))
    known = F.col("vector").isNotNull()
    return (
        rows.withColumn("k1", F.when(known, F.col("k1"))).join(named, ["k1", "k2"], "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
