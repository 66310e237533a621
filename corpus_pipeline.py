"""From raw documents to packed training sequences.

The stages run in order, each on what the one before it kept, stored in between:
unusable documents go, repeated lines go, one document of each group of near
copies stays, sources are mixed to their target weights, and the result is packed
into sequences. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import line_dedup, mixing, packing, quality, simhash_dedup
from bazaar.llm.jobs import tokenizer_definition
from bazaar.sources.tables import read_table
from bazaar.sources.workspace import broadcast_if_small, stage


def keep_usable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are likelier usable than not, by a model of the folder's labels.

    Each row is judged by its text alone: equal rows stay or go together, null
    ids don't matter, null texts count as empty.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    plain = docs.select("doc_id", "text", *[F.col(c).alias(f"document_{i}") for i, c in enumerate(others)])
    model = quality.learn_grades(plain, quality.overall_grade(read_table(spark, root, "labels")))
    kept = quality.grade(plain, model).filter(F.col("tail")[0] >= 0.5)
    return kept.select("doc_id", "text", *[F.col(f"document_{i}").alias(c) for i, c in enumerate(others)]).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that repeat earlier ones; null texts stay null."""
    found = line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return found.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies; of equal rows one."""
    return simhash_dedup.drop_near_duplicates(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix takes it; documents without words stay out.

    Documents are told apart by all their columns. Equal rows count as several
    documents, and together come as often as the mix takes them.
    """
    row = [x for c in docs.columns for x in (F.col(c), F.isnull(c))]
    key = F.struct(F.xxhash64(*row).alias("h1"), F.xxhash64(F.lit(1), *row).alias("h2"))
    taken = mixing.mix(docs.select(key.alias("doc_id"), "text", "source")).filter("size > 0")
    times = F.sum((F.col("taken") / F.col("size")).cast("int"))
    plan = stage(taken.groupBy("doc_id").agg(times.alias("times"), F.count(F.lit(1)).alias("rows")).filter("times > 0"), "mix")
    found = docs.select(F.struct(*docs.columns).alias("document"), key.alias("doc_id")).join(broadcast_if_small(plan, 32), "doc_id")
    once = found.filter("rows = 1").union(found.filter("rows > 1").dropDuplicates(["doc_id"]))
    return once.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack(packing.pieces(docs, tokenizer_definition("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_usable),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
