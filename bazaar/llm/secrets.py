"""Find credentials in texts: plain secrets, and weak parts that only together give access.

Some strings are secrets wherever they stand. Others, such as a user name, a random
looking token or a server address, are harmless alone. Those are collected with
their places, and an interval join within ``REACH`` characters reports the ones
that have a complementary part near them. All of it is built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.sources.workspace import stage

#: Characters around a part in which another one completes it.
REACH = 200
#: Kinds of secrets reported wherever they stand: pattern, the group to measure and its least length.
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Kinds reported only next to a complementary part.
WEAK = {
    "account": r"""(?i:\b(?:user|username|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "endpoint": r"""\b[a-z][a-z0-9+]{1,20}://[^\s"'<>]{4,}|(?i:\b(?:host|server|endpoint))["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:/_-]{4,}""",
    "key": r"\b(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9][A-Za-z0-9+/_-]{15,}",
}
#: One of these is in every match, so most texts need no pattern.
NEEDS = {"assign": ":=", "account": ":=", "endpoint": ":=", "access": ["AKIA"]}
KINDS = [*STRONG, *WEAK]
#: What a part says: who asks, with what secret, or where.
ROLES = {"assign": "secret", "access": "who", "hex": "secret", "account": "who", "endpoint": "where", "key": "secret"}
_CHUNK = 128


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def running_sums(values: Column) -> Column:
    """The sums of all values up to each one, chunk by chunk so that long arrays take no quadratic time."""
    zero, none = F.lit(0).cast("long"), F.array().cast("array<bigint>")

    def add(all_: Column, start: Column) -> Column:
        return F.aggregate(all_, F.struct(start.alias("s"), none.alias("out")), lambda acc, v: F.struct(
            (acc["s"] + v).alias("s"), F.concat(acc["out"], F.array(acc["s"] + v)).alias("out")
        ))["out"]

    def chunked(v: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / _CHUNK)), lambda i: add(F.slice(v, (i * _CHUNK + 1).cast("int"), _CHUNK), zero))
        return _let(parts, lambda p: _let(add(F.transform(p, F.array_max), zero), lambda ends: F.flatten(
            F.transform(p, lambda sums, i: F.transform(sums, lambda s: s + F.when(i == 0, zero).otherwise(F.get(ends, i - 1))))
        )))

    return F.when(F.size(values) == 0, none).otherwise(_let(values, chunked))


def spans(text: Column, kind: str) -> Column:
    """``start, rank, end`` of a kind's matches in ``text``, in code points, ``rank`` being the kind's place in ``KINDS``."""
    pattern, group, least = STRONG.get(kind) or (WEAK[kind], 0, 0)

    def located(between: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        sizes = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
        # the texts between matches and the matches, in turn, give the places
        steps = F.zip_with(between, matches, lambda b, m: F.length(b) + F.coalesce(F.length(m), F.lit(0)).cast("long"))
        found = F.arrays_zip(running_sums(steps).alias("end"), matches.alias("m"), sizes.alias("s"))
        good = F.filter(found, lambda x: F.length(x["s"]) >= least)
        return F.transform(good, lambda x: F.struct(
            (x["end"] - F.length(x["m"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end")
        ))

    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")
    possible = reduce(lambda a, b: a | b, [F.contains(text, F.lit(x)) for x in NEEDS.get(kind, [""])])
    return F.when(~possible, none).otherwise(
        _let(F.split(text, pattern, -1), lambda between: F.when(F.size(between) > 1, located(between)).otherwise(none))
    )


def _is(part: Column, *roles: str) -> Column:
    return part["rank"].isin([i for i, kind in enumerate(KINDS) if ROLES[kind] in roles])


def completed_parts(texts: DataFrame) -> DataFrame:
    """``text_key, linked``: of each text's weak parts those that another part completes.

    ``texts(text_key, strong, weak)`` holds one row per text. A secret and an
    account or address complete each other if they begin within ``REACH``
    characters; weak parts of a string already found as a secret don't count.
    """
    cell = lambda start: F.floor(start / REACH)
    weak = texts.select("text_key", F.explode("weak").alias("x")).withColumn("cell", cell(F.col("x.start")))
    parts = texts.select("text_key", F.explode(F.concat("strong", "weak")).alias("y"))
    parts = parts.withColumn("cell", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: cell(F.col("y.start")) + i)))
    x, y = F.col("x"), F.col("y")
    completes = _is(x, "secret") != _is(y, "secret")
    covers = (y["rank"] < len(STRONG)) & (y["start"] < x["end"]) & (x["start"] < y["end"])
    near = weak.join(parts, ["text_key", "cell"]).filter(F.abs(x["start"] - y["start"]) <= REACH)
    judged = near.groupBy("text_key", "x").agg(F.bool_or(completes).alias("complete"), F.bool_or(covers).alias("covered"))
    return judged.filter("complete and not covered").groupBy("text_key").agg(F.collect_list("x").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, strong, linked`` for each row of ``docs(doc_id, text)``: where its secrets are.

    Both are arrays of ``start, rank, end`` in code points, ``rank`` being a kind's
    place in ``KINDS``: secrets by themselves, by start and kind, and weak parts
    that a part near them completes (see :func:`completed_parts`). A null text
    counts as empty. Copies of a text are judged once and get the same spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    strong, weak = (F.array_sort(F.concat(*[spans(text, kind) for kind in kinds])) for kinds in (STRONG, WEAK))
    found = stage(
        docs.select("doc_id", strong.alias("strong"), weak.alias("weak"), F.md5(text.cast("binary")).alias("text_key"))
        .withColumn("text_key", F.when(F.size("weak") > 0, F.col("text_key"))),
        "secret-parts",
    )
    open_ = found.filter("text_key is not null")
    linked = stage(completed_parts(open_.dropDuplicates(["text_key"])), "linked-parts")
    none = F.array().cast(found.schema["weak"].dataType)
    judged = open_.join(linked, "text_key", "left").select("doc_id", "strong", F.coalesce("linked", none).alias("linked"))
    return found.filter("text_key is null").select("doc_id", "strong", none.alias("linked")).union(judged)


def as_text(parts: Column) -> Column:
    """``kind:start:end`` of each part, by start and kind, joined by commas."""
    kinds = F.lit(KINDS)
    return F.array_join(F.transform(F.array_sort(parts), lambda p: F.concat_ws(":", F.get(kinds, p["rank"]), p["start"], p["end"])), ",")
