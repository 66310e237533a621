"""Find passages that repeat themselves: runs of words with a period, by convolving blocks of text.

A run of period q is at least 2q words long, so for one block length, a power
of two near q, a whole block lies in it and occurs again q words later. At each
of these lengths the squared differences between a block and the window behind
it are summed for all shifts at once, by number-theoretic transforms and
therefore exactly. Where the sum is zero the shift is a possible period, and the
match is extended to both sides as far as it goes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: A prime whose field has roots of unity for all lengths up to 2**27, and a generator.
PRIME, ROOT = 15 * 2**27 + 1, 31
#: Words that a run has at least.
LEAST_WORDS = 12
#: Words searched together, and numbers transformed together.
WORDS, CELLS = 1 << 19, 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    product = a * b
    return product - product // np.uint64(PRIME) * np.uint64(PRIME)


@lru_cache(maxsize=None)
def _roots(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a root of unity of order ``size``, half of them, and of its inverse."""
    out = []
    for root in (pow(ROOT, (PRIME - 1) // size, PRIME), pow(ROOT, PRIME - 1 - (PRIME - 1) // size, PRIME)):
        powers = np.ones(1, np.uint64)
        while len(powers) < size // 2:
            powers = np.r_[powers, _times(powers, np.uint64(pow(root, len(powers), PRIME)))]
        out.append(powers)
    return out[0], out[1]


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    n, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(n, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        total = a + b
        rows = np.stack([np.where(total >= PRIME, total - np.uint64(PRIME), total), _times(a + np.uint64(PRIME) - b, _roots(2 * half)[0])], axis=2)
        half //= 2
    return rows.reshape(n, size)


def _restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_transform`."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        a, b = pairs[:, :, 0], _times(pairs[:, :, 1], _roots(2 * half)[1])
        total, apart = a + b, a + np.uint64(PRIME) - b
        rows = np.stack([np.where(x >= PRIME, x - np.uint64(PRIME), x) for x in (total, apart)], axis=2)
        half *= 2
    return _times(rows.reshape(n, size), np.uint64(pow(size, -1, PRIME)))


def _squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row and shift: the sum of squared differences of the block and the window from there on.

    Sums stay below the prime, so they are exact.
    """
    size, shifts = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    room = 1 << int(windows.shape[1] - 1).bit_length()
    padded = np.zeros((2, len(blocks), room), np.uint64)
    padded[0, :, :size], padded[1, :, : windows.shape[1]] = blocks[:, ::-1], windows
    found = _transform(padded.reshape(-1, room)).reshape(padded.shape)
    products = _restore(_times(found[0], found[1]))[:, size - 1 : size - 1 + shifts]
    squares = np.cumsum(np.pad(windows * windows, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
    own = (blocks * blocks).sum(axis=1, dtype=np.uint64)[:, None]
    return own + squares[:, size:][:, :shifts] - squares[:, :shifts] - products - products


def _next_same(words: np.ndarray, lead: int) -> np.ndarray:
    """For each place, the next one where the same ``lead`` words begin, or a place far off."""
    n = max(0, len(words) - lead + 1)
    grams = sum((words[i : n + i].astype(np.uint64) * _ODD ** np.uint64(i + 1) for i in range(1, lead)), words[:n].astype(np.uint64) * _ODD)
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    found = np.full(len(words), 3 * len(words))
    found[order[same]] = order[same + 1]
    return found


def _repeats(words: np.ndarray, ends: np.ndarray, size: int, again: np.ndarray) -> Iterator[np.ndarray]:
    """``place, distance`` rows: blocks of ``size`` words and where they occur again.

    The distances are those for which this size serves. A block whose first
    words don't come again that soon is passed over; the others are convolved.
    """
    nearest, farthest = (1 if size == 2 else 2 * size - 1), 4 * size - 2
    places = np.arange(0, len(words), size)
    places = places[(places + size + nearest <= ends[places]) & (again[places] <= places + farthest)]
    codes = (words % int(((PRIME - 1) / size) ** 0.5)).astype(np.uint64)
    codes = np.pad(codes, (0, 5 * size))
    step = max(1, CELLS // (4 * size))
    for some in (places[i : i + step] for i in range(0, len(places), step)):
        blocks = codes[some[:, None] + np.arange(size)]
        windows = codes[some[:, None] + np.arange(nearest, farthest + size)]
        row, shift = np.nonzero(_squared_differences(blocks, windows) % np.uint64(PRIME) == 0)
        place, distance = some[row], shift + nearest
        inside = place + distance + size <= ends[place]
        yield np.stack([place[inside], distance[inside]], axis=1)


class _Sums:
    """Compares stretches of a text by sums modulo a prime, of two kinds."""

    def __init__(self, words: np.ndarray):
        self.powers, self.sums = [], []
        for base in (1_234_567_891, 987_654_321):
            powers = np.ones(1, np.uint64)
            while len(powers) <= len(words):
                powers = np.r_[powers, _times(powers, np.uint64(pow(base, len(powers), PRIME)))]
            self.powers.append(powers)
            self.sums.append(np.r_[np.uint64(0), np.cumsum(_times(words.astype(np.uint64) + np.uint64(base), powers[: len(words)]))])

    def equal(self, a: np.ndarray, apart: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from ``a`` on come again ``apart`` words later."""
        same = np.ones(len(a), bool)
        for powers, sums in zip(self.powers, self.sums):
            first, second = ((sums[x + length] - sums[x]) % np.uint64(PRIME) for x in (a, a + apart))
            same &= _times(first, powers[apart]) == second
        return same


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``start, period, length`` rows of all runs in texts put one behind the other.

    ``words`` holds a number for each word, ``starts`` where each text begins. A
    run is at least ``LEAST_WORDS`` words and two periods long, can't be extended
    and has no smaller period.
    """
    lengths = np.diff(np.r_[starts, len(words)])
    begins, ends = np.repeat(starts, lengths), np.repeat(starts + lengths, lengths)
    found, size, sums, again = [], 2, None, None
    while 2 * (2 * size - 1) <= lengths.max(initial=0) or size == 2:
        if size <= 4:
            again = _next_same(words, size)
        seeds = np.concatenate([np.zeros((0, 2), np.int64), *_repeats(words, ends, size, again)])
        size *= 2
        if not len(seeds):
            continue
        # neighbouring blocks with one distance lie in the same stretch: the first will do
        seeds = seeds[np.lexsort((seeds[:, 0], seeds[:, 1]))]
        follows = (np.diff(seeds[:, 0]) == size // 2) & (np.diff(seeds[:, 1]) == 0)
        place, apart = seeds[np.r_[True, ~follows]].T
        sums = sums or _Sums(words)
        left, right = np.zeros_like(place), np.zeros_like(place)
        for step in (1 << b for b in range(int(lengths.max()).bit_length(), -1, -1)):
            fits = np.flatnonzero(place + right + apart + step <= ends[place])
            right[fits] += step * sums.equal((place + right)[fits], apart[fits], step)
            fits = np.flatnonzero(place - left - step >= begins[place])
            left[fits] += step * sums.equal((place - left)[fits] - step, apart[fits], step)
        length = left + right + apart
        whole = length >= np.maximum(LEAST_WORDS, 2 * apart)
        found.append(np.stack([place - left, length, apart], axis=1)[whole])
    rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
    rows = rows[np.lexsort(rows.T[::-1])]
    # of the periods of one stretch the smallest
    first = np.r_[True, (np.diff(rows[:, :2], axis=0) != 0).any(axis=1)][: len(rows)]
    start, length, period = rows[first].T
    found = np.stack([start, period, length], axis=1)
    return found[np.lexsort((period, start))]


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, in groups of about ``WORDS`` words."""
    held, size = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()
        if held and size + len(words) > WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def _collapsed(words: list[bytes], runs: list[list[int]]) -> bytes:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, period, length in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


_LONGS = ("start", "period", "length")
_RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in _LONGS]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of ``text``.

    ``runs`` lists each run's ``start`` (a word's number, from 0), ``period`` and
    ``length`` in words, by start and period; ``collapsed`` is the text without
    the words that a run repeats, joined by single spaces. Words are parted by
    ASCII white space. Null texts count as empty and have no runs; earlier
    columns of those names are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            runs, collapsed = [], []
            for group in _groups(texts):
                numbers: defaultdict = defaultdict(count().__next__)
                lengths = np.array([len(words) for words in group])
                starts = np.cumsum(lengths) - lengths
                flat = np.fromiter((numbers[w] for words in group for w in words), np.int64, int(lengths.sum()))
                found = find_runs(flat, starts)
                owner = np.searchsorted(starts, found[:, 0], side="right") - 1
                found[:, 0] -= starts[owner]
                cuts = np.searchsorted(owner, np.arange(len(group) + 1))
                for i, words in enumerate(group):
                    own = found[cuts[i] : cuts[i + 1]].tolist()
                    runs.append([dict(zip(_LONGS, r)) for r in own])
                    collapsed.append(_collapsed(words, own))
            others = [c for c in batch.schema.names if c != "text"]
            columns = [batch.column(c) for c in others] + [pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, [*others, "runs", "collapsed"])

    kept = docs.drop("runs", "collapsed")
    fields = [f for f in kept.schema if f.name != "text"]
    found = StructType([StructField(c, LongType()) for c in _LONGS])
    schema = StructType([*fields, StructField("runs", ArrayType(found)), StructField("collapsed", StringType())])
    return kept.withColumn("text", kept["text"].cast("string")).mapInArrow(run, schema)


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row per document of :func:`periodic_runs`: its longest run, and digests of all runs and of the collapsed text.

    Of runs of one length the first counts, then that of the smaller period. ``exponent_milli``
    is a thousand times the number of periods in the longest run, rounded down. Without runs its columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
