"""The corpus operators applied to whole tables of a folder.

Each job takes ``(spark, table_dir)``. Tokenizer definitions are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import embedding_dedup, filter_audit as audit, line_dedup, mixing, packing, quality, secrets, sharding, simhash_dedup, token_files as files, toxicity
from bazaar.sources.tables import read_table
from bazaar.sources.workspace import new_work_dir


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id its near copies lead to."""
    found = simhash_dedup.near_duplicates(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Each document's expected grade (0 unusable, 1 toxic, 2 good) and whether it is likelier usable than not."""
    docs = read_table(spark, root, "documents")
    model = quality.learn_grades(docs, quality.overall_grade(read_table(spark, root, "labels")))
    found = quality.grade(docs.select("doc_id", "text"), model)
    usable = F.col("tail")[0]
    return found.select("doc_id", "expected_grade", usable.alias("usable"), F.col("tail")[1].alias("good"), (usable >= 0.5).alias("kept"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score; a fifth of the documents, by a checksum of their id, is kept out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").filter(~held_out)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.learn_toxic(docs.filter(~held_out), labels.filter("toxic = 1"), prior)
    found = toxicity.score(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """How many vectors each vector is nearly equal to, and the smallest id those links reach."""
    return embedding_dedup.near_vectors(read_table(spark, root, "embeddings"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to compressed files, read them back and sum up each document."""
    folder = new_work_dir(spark, "token-files")
    files.write_tokens(read_table(spark, root, "documents"), tokenizer_definition("word_bpe_49k.json"), folder, end_id=2)
    return files.read_summaries(spark, folder)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without the lines that repeat earlier ones, and how many went."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "text", "lines_dropped")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document's pieces in training sequences of 2048 tokens."""
    cut = packing.pieces(read_table(spark, root, "documents"), tokenizer_definition("byte_bpe_50k.json"))
    return packing.pack(cut)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and slot among 40 shards of near equal bytes."""
    found = sharding.shard_by_bytes(read_table(spark, root, "documents"), 40)
    return found.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source in every order, with the good and toxic documents lost."""
    found = audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, how many of each plain kind, and a digest of those."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    ranks = F.transform("strong", lambda p: p["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(secrets.STRONG)]
    digest = F.sha2(secrets.as_text(F.col("strong")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secrets.as_text(F.concat("strong", "linked")).alias("spans"))
