"""Remove lines that repeat earlier ones, exactly or but for a few words.

Exact repeats are found by hash. A near copy differs from an earlier line in few
words, the more the longer the line. A line is split into one segment more than
the edits allowed, so that a near copy holds one segment unchanged, shifted by no
more than the edits before and after it leave room for. Segments, and the runs of
words that may match those of another line, for each length in reach, are joined
by hash. Pairs whose words differ too much are left out, the others verified by a
banded bit-parallel edit distance. All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.sources.workspace import broadcast_if_small, stage

#: Shorter lines are only compared exactly: another word makes another line of them.
LEAST_WORDS = 10
#: One edit is allowed for this many words, but at least one and at most ``MOST_EDITS``.
WORDS_PER_EDIT, MOST_EDITS = 16, 4


def allowed_edits(n: Column) -> Column:
    """How many words may be replaced, added or left out in a near copy of a line of ``n`` words; of two lines the shorter counts."""
    return F.greatest(F.lit(1), F.least(F.lit(MOST_EDITS), F.floor(n / WORDS_PER_EDIT).cast("int")))


def words_of(line: Column) -> Column:
    """A hash of each word, words being parted by spaces."""
    return F.transform(F.array_remove(F.split(line, " "), ""), lambda w: F.xxhash64(w))


def _shifts(edits: int, shorter: int) -> list[tuple[int, int]]:
    """``segment, shift``: where the segments of a line may lie in one that it is ``shorter`` than, by so many words.

    Edits before a segment, and after it, that leave one of the others unchanged first are ruled out.
    """
    return [
        (i, shift) for i in range(edits + 1)
        for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)
    ]


def segment_keys(words: Column) -> tuple[Column, Column]:
    """Hashes of a line's own segments, and of further runs of words to look up in lines up to ``MOST_EDITS`` words shorter.

    Written out for each number of edits, so that it compiles to plain loops.
    """
    own, others = [], []
    none = F.array().cast("array<bigint>")
    for edits in range(1, MOST_EDITS + 1):
        for shorter in range(edits + 1):
            length, parts = F.size(words) - shorter, edits + 1
            longer = length % parts
            base, keys = ((length - longer) / parts).cast("int"), {True: [], False: []}
            for i, shift in _shifts(edits, shorter):
                start = base * i + F.greatest(F.lit(0), longer - (parts - i)) + shift
                size = base + (longer >= parts - i).cast("int")
                keys[shorter == shift == 0].append(F.xxhash64(length, F.lit(i), F.slice(words, start + 1, size)))
            for found, of in ((own, keys[True]), (others, keys[False])):
                if of:
                    found.append(F.when(allowed_edits(length) == edits, F.array(*of)).otherwise(none))
    return F.concat(*own), F.concat(*others)


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def edit_distance(first: Column, second: Column, edits: int = MOST_EDITS) -> Column:
    """The edit distance of two arrays if it is at most ``edits``, else some larger number.

    Only cells within ``edits`` of the diagonal are followed, one bit each, by
    whole-word operations per element (Myers, Hyyrö). Arrays are longer than ``edits``.
    """
    top, mask = 2 * edits, (1 << (2 * edits + 1)) - 1
    whole = lambda x: F.lit(x).cast("long")
    bit = lambda x, at: F.call_function("shiftright", x, at).bitwiseAND(whole(1)).cast("int")
    off = lambda x: x.bitwiseXOR(whole(mask))

    def distance(row: Column) -> Column:
        a, b = row["a"], row["b"]
        turn = F.size(a) - edits

        def step(s: Column, i: Column) -> Column:
            vp, vn = s["vp"], s["vn"]
            same = _let(F.get(b, i), lambda c: sum(
                (F.when(F.get(a, i - edits + k) == c, whole(1 << k)).otherwise(whole(0)) for k in range(1, top + 1)),
                F.when(F.get(a, i - edits) == c, whole(1)).otherwise(whole(0)),
            ))
            diagonal = _let(same, lambda x: (x.bitwiseAND(vp) + vp).bitwiseXOR(vp).bitwiseOR(x).bitwiseOR(vn).bitwiseAND(whole(mask)))

            def following(d: Column) -> Column:
                up, down = vn.bitwiseOR(off(d.bitwiseOR(vp))), d.bitwiseAND(vp)
                half = F.shiftright(d, 1)
                side = F.lit(top - 1) - (i - turn)
                return F.struct(
                    down.bitwiseOR(off(half.bitwiseOR(up))).alias("vp"),
                    half.bitwiseAND(up).alias("vn"),
                    (s["d"] + F.when(i < turn, 1 - bit(d, F.lit(top))).otherwise(bit(up, side) - bit(down, side))).alias("d"),
                )

            return _let(diagonal, following)

        start = F.struct(whole(mask - ((1 << edits) - 1)).alias("vp"), whole(0).alias("vn"), F.lit(edits).alias("d"))
        return F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step, lambda s: s["d"])

    near = F.abs(F.size(first) - F.size(second)) <= edits
    return F.when(~near, F.lit(edits + 1)).otherwise(_let(F.struct(first.alias("a"), second.alias("b")), distance))


_PLACE = ("doc_id", "doc", "at")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, doc, at, line, h1, h2``: the lines that aren't blank; ``doc`` tells texts of one id apart."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.filter(F.trim("line") != "").select("*", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


def _signs(words: Column) -> Column:
    """64 bits, each the parity of the words that hash to it; an edit changes two at most."""
    turned = lambda s, w: s.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int")))
    return F.aggregate(words, F.lit(0).cast("long"), turned)


def near_earlier_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """``h1``: hashes of the lines that are near copies of a line that comes first before them.

    Lines that share a segment are first measured against the earliest of them
    only, which settles crowds of near copies with one pair a line. What that
    leaves meets all earlier lines that share a segment.
    """
    hashed = lines.select("h1", F.struct(*_PLACE).alias("place"), F.explode(F.array(words_of(F.col("line")))).alias("words")).filter(F.size("words") >= LEAST_WORDS)
    own, others = segment_keys(F.col("words"))
    # the lambda keeps this step out of whole-stage code, where so many keys would make one method too long
    n_own = _let(F.size("words"), lambda n: allowed_edits(n) + 1)
    stored = stage(hashed.select("h1", n_own.alias("n_own"), F.concat(own, others).alias("keys")), "line-keys")
    keys = stored.select("h1", "n_own", F.posexplode("keys").alias("at", "key")).select("h1", "key", (F.col("at") < F.col("n_own")).alias("own"))
    # a short hash tells whether a key has several lines
    short = F.hash("h1")
    shared = keys.groupBy("key").agg(F.min(short).alias("a"), F.max(short).alias("b"), F.max("own").alias("own")).filter("own and a <> b")
    shared = broadcast_if_small(stage(shared.select("key"), "shared-segments"), 16)
    members = stage(keys.join(shared, "key").groupBy("h1", "key").agg(F.max("own").alias("own")), "sharing-lines")
    named = stage(members.select("h1").distinct().join(distinct.groupBy("h1").agg(F.min("first").alias("first")), "h1"), "named-lines")
    about = F.struct("first", "h1", F.size("words").alias("n"), _signs(F.col("words")).alias("signs")).alias("about")
    # only the line at the first place counts, so the words of copies need no shuffle
    texts = stage(hashed.join(broadcast_if_small(named, 48), "h1").filter("place = first").select("h1", "words", about), "line-words")
    if texts.count() > named.count():  # equal rows share that place
        texts = stage(texts.dropDuplicates(["h1"]), "line-words")
    members = stage(members.join(texts.select("h1", "about"), "h1"), "members")

    def alike(a: str, b: str) -> Column:
        most = allowed_edits(F.least(f"{a}.n", f"{b}.n"))
        differing = F.bit_count(F.col(f"{a}.signs").bitwiseXOR(F.col(f"{b}.signs")))
        return (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= most) & (differing <= 2 * most)

    def near(pairs: DataFrame) -> DataFrame:
        first, second = (texts.select(F.col("h1").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
        pairs = pairs.distinct().join(first, "a").join(second, "b")
        most = allowed_edits(F.least(F.size("words_a"), F.size("words_b")))
        # measured in a step of its own: as a filter, the optimizer would copy the long expression
        measured = pairs.select("a", most.alias("most"), edit_distance(F.col("words_a"), F.col("words_b")).alias("distance"))
        return stage(stage(measured, "distances").filter("distance <= most").select(F.col("a").alias("h1")).distinct(), "near")

    earliest = members.groupBy("key").agg(F.min("about").alias("e"))
    settled = near(
        members.join(earliest, "key").filter((F.col("h1") != F.col("e.h1")) & alike("about", "e"))
        .select(F.col("h1").alias("a"), F.col("e.h1").alias("b"))
    )
    later = members.join(settled, "h1", "left_anti").select("key", F.col("own").alias("own_x"), F.col("about").alias("x"))
    earlier = members.select("key", F.col("own").alias("own_y"), F.col("about").alias("y"))
    pairs = later.join(earlier, "key").filter((F.col("y.first") < F.col("x.first")) & (F.col("own_x") | F.col("own_y")) & alike("x", "y"))
    return settled.union(near(pairs.select(F.col("x.h1").alias("a"), F.col("y.h1").alias("b"))))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, doc, repeated``: for each document with any, the numbers of its lines that repeat earlier ones.

    Lines are in the order of ``doc_id`` and their number. One repeats an earlier
    line if it equals it or, with ``LEAST_WORDS`` words or more, comes within
    ``allowed_edits`` words of it. Blank lines repeat nothing.
    """
    lines = _lines(docs)
    distinct = stage(
        lines.select("h1", "h2", F.struct(*_PLACE).alias("place")).groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")),
        "distinct-lines",
    )
    earlier = near_earlier_lines(lines, distinct).withColumn("near", F.lit(True))
    repeats = stage(
        distinct.join(earlier, "h1", "left").filter("times > 1 or near")
        .select("h1", "h2", "first", F.coalesce("near", F.lit(False)).alias("near")),
        "repeats",
    )
    found = lines.drop("line").join(broadcast_if_small(repeats, 48), ["h1", "h2"]).filter(F.col("near") | (F.struct(*_PLACE) != F.col("first")))
    return found.groupBy("doc_id", "doc").agg(F.collect_set("at").alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each text cut to its lines that repeat no earlier one, and ``lines_dropped``.

    Every row stays, with an empty text if all its lines go. Rows equal in
    ``doc_id`` and ``text`` are one document and keep the same lines. Null texts
    stay null; an earlier column ``lines_dropped`` is replaced.
    """
    docs = docs.drop("lines_dropped")
    gone = stage(repeated_lines(docs), "repeated").select(F.struct("doc_id", "doc", "repeated").alias("gone"))
    # all columns in one struct, so that no name of theirs can clash
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    same = (F.col("text_hash") == F.col("gone.doc")) & F.col("row.doc_id").eqNullSafe(F.col("gone.doc_id"))
    lines = F.split("row.text", "\n")
    kept = _let(lines, lambda own: F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "gone.repeated"), lambda i: F.get(own, i)))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return rows.join(broadcast_if_small(gone, 64), same, "left").select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], F.coalesce(F.size("gone.repeated"), F.lit(0)).alias("lines_dropped")
    )
