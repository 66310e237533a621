"""Document fingerprints that add up: the hash of a text is the sum of its paragraphs' hashes.

Paragraphs, cut after sentence ends so that an edit changes only a part of them,
are hashed to wide vectors that are summed modulo powers of two. The order of
paragraphs does not matter, and one can be added to a fingerprint or taken out
without the rest of the text. The first lanes tell unequal texts apart; the
others sum random signs, so their products estimate how much two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lanes of 32 bits for equality, two from each of four hashes.
EXACT = 8
#: Sums of 60 bits, each of two 30-bit fields that count a hash's bits; no text of up to 2 GB fills one.
PACKED = 30
_LOW, _WORD, _FIELD = (1 << 32) - 1, (1 << 60) - 1, (1 << 30) - 1
_SPREAD = 1 | 1 << 30
_PARTS = r"\n+|(?<=[.!?])\s+"


def _whole(x: int) -> Column:
    return F.lit(x).cast("long")


def multiset_hash(text: Column) -> Column:
    """The fingerprint as an array of longs: the total weight, ``EXACT`` lanes, ``PACKED`` sums.

    A paragraph weighs the square root of its length, so what two texts share
    counts by length. A null text counts as empty; an empty text has only zeros.
    """
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), _PARTS), lambda p: p != "")
    hashed = F.transform(parts, lambda p: F.struct(
        F.ceil(F.sqrt(F.length(p))).cast("long").alias("w"), *[F.xxhash64(F.lit(i), p).alias(f"h{i}") for i in range(EXACT // 2 + 1)]
    ))

    def lanes(h: Column) -> Column:
        def total(value, mask: int) -> Column:
            return F.aggregate(h, _whole(0), lambda s, x: (s + value(x)).bitwiseAND(_whole(mask)))

        exact = [total(lambda x, i=i: F.shiftrightunsigned(x[f"h{i // 2}"], 32 * (i % 2)).bitwiseAND(_whole(_LOW)), _LOW) for i in range(EXACT)]
        signs = [total(lambda x, j=j: F.shiftrightunsigned(x[f"h{EXACT // 2}"], j).bitwiseAND(_whole(_SPREAD)) * x["w"], _WORD) for j in range(PACKED)]
        return F.array(total(lambda x: x["w"], _WORD), *exact, *signs)

    return F.transform(F.array(hashed), lanes)[0]


def combine(whole: Column, part: Column, sign: int = 1) -> Column:
    """``whole`` with the paragraphs of ``part`` added, or taken out if ``sign`` is -1."""
    masks = F.array(_whole(_WORD), *[_whole(_LOW)] * EXACT, *[_whole(_WORD)] * PACKED)
    summed = F.zip_with(whole, part, lambda a, b: a + b * sign)
    return F.zip_with(summed, masks, lambda s, m: s.bitwiseAND(m))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share, by length, of paragraphs that two fingerprints' texts have in common, 0 to 1."""
    def signs(x: Column) -> Column:
        fields = F.flatten(F.transform(F.slice(x, EXACT + 2, PACKED), lambda s: F.array(*[F.shiftrightunsigned(s, k).bitwiseAND(_whole(_FIELD)) for k in (0, 30)])))
        return F.transform(fields, lambda f: (f * 2 - x[0]).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    def share(both: Column) -> Column:
        x, y = both["x"], both["y"]
        size = product(x, x) + product(y, y)
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(x, y) * 2 / size))).otherwise(0.0)

    pair = F.array(F.struct(signs(a).alias("x"), signs(b).alias("y")))
    return F.when(a == b, 1.0).otherwise(F.transform(pair, share)[0])


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits, of one length for all texts."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def compare_versions(versions: DataFrame) -> DataFrame:
    """``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    ``versions(doc_id, text, edited, following)`` holds each document's text, an
    edited version and another text to compare it with; nulls count as empty.
    """
    # an array of one struct keeps each hash a value that is worked out once
    hashes = F.array(F.struct(*[multiset_hash(F.col(c)).alias(c) for c in ("text", "edited", "following")]))
    found = versions.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), F.explode(hashes).alias("h"),
    )
    return found.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("h.text")).alias("fingerprint"), as_text(F.col("h.edited")).alias("edited_fingerprint"),
        likeness(F.col("h.text"), F.col("h.edited")).alias("near_edited"), likeness(F.col("h.text"), F.col("h.following")).alias("near_next"),
    )
