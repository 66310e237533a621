"""Hash every word of many texts at once with numpy.

A word's hash is the sum of its bytes times powers of an odd number, modulo
2^64. Running sums over a block give it for all words without a loop, and the
hash of a word's first bytes as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
#: ASCII capitals as small letters, other bytes as they are.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Bytes that are no part of a word of letters and digits.
MARKS = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in range(256)])
#: A byte's kind: small letter (any non-ASCII byte too), capital, digit, or the byte itself.
KIND = np.select(
    [(_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122)), (_BYTES >= 48) & (_BYTES <= 57), SPACE],
    [65, 97, 48, 32], _BYTES,
).astype(np.uint8)


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + 2, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_ODD), _powers(pow(_ODD, -1, 1 << 64))


def blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``bytes, text``: whole texts in blocks of at most ``BLOCK`` bytes, with each byte's text number.

    A white space follows each text. Longer texts go on in the next block, if
    possible from a white space on.
    """
    held: list[bytes] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        while True:
            cut = len(text)
            if cut >= BLOCK:
                cut = max(text.rfind(b" ", 0, BLOCK - 1), text.rfind(b"\n", 0, BLOCK - 1)) + 1 or BLOCK - 1
            if held and size + cut + 1 > BLOCK:
                yield np.frombuffer(b" ".join(held) + b" ", np.uint8), np.repeat(owners, [len(h) + 1 for h in held])
                held, owners, size = [], [], 0
            held.append(text[:cut])
            owners.append(i)
            size += cut + 1
            text = text[cut:]
            if not text:
                break
    if held:
        yield np.frombuffer(b" ".join(held) + b" ", np.uint8), np.repeat(owners, [len(h) + 1 for h in held])


def word_hashes(data: np.ndarray, between: np.ndarray, firsts: tuple[int, ...] = ()) -> tuple[np.ndarray, list[np.ndarray]]:
    """``starts, hashes``: where words begin in ``data`` and their hashes, then those of their first n bytes.

    ``between`` says for each byte value whether it parts words; the last byte of ``data`` must.
    """
    inside = ~between[data]
    edges = np.flatnonzero(np.diff(np.r_[False, inside]))
    starts, ends = edges[::2], edges[1::2]
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + 1) * _UP[: len(data)])]
    return starts, [
        _mixed((sums[stop] - sums[starts]) * _DOWN[starts]) for stop in (ends, *(np.minimum(ends, starts + n) for n in firsts))
    ]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slots(hashes: np.ndarray, view: int, bits: int) -> np.ndarray:
    """Hashed feature numbers below ``2**bits``; each view of a word has its own."""
    return (_mixed(hashes + np.uint64(view * _ODD % (1 << 64))) >> np.uint64(64 - bits)).astype(np.int64)
