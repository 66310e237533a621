"""Checks over the mail folder: duplicate copies, arrival lag, parse outcomes, new mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.quantiles import running_counts, value_at
from bazaar.operators.mail import epoch_to_wall_clock, fence
from bazaar.sources.workspace import stage

LATE_SECONDS = 86400


def duplicate_mail_copies(lines: DataFrame) -> DataFrame:
    """Mail ids found in two or more files, with their sorted paths and whether the bytes agree."""
    return (
        lines.filter(F.col("mail_id").isNotNull())
        .groupBy("mail_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("file_path")).alias("paths"),
            (F.min("content") == F.max("content")).alias("same_content"),
        )
        .filter(F.col("copies") >= 2)
    )


def late_mail_lag(events: DataFrame) -> DataFrame:
    """Per event month: mails, mails later than a day, maximum and lower-median lag in seconds."""
    timed = fence(events.select("file_mtime", "epoch_seconds")).filter(F.col("epoch_seconds").isNotNull()).select(
        F.date_format(epoch_to_wall_clock(F.col("epoch_seconds")), "yyyy-MM").alias("month"),
        (F.col("file_mtime") - F.col("epoch_seconds")).alias("lag"),
    )
    # Every figure comes from the counts of equal lags, so the mail is parsed once.
    counts = running_counts(timed.groupBy("month", "lag").agg(F.count(F.lit(1)).alias("cnt")), ["month"], "lag")
    return counts.groupBy("month").agg(
        F.sum("cnt").alias("mails"),
        F.sum(F.when(F.col("lag") > LATE_SECONDS, F.col("cnt")).otherwise(0)).alias("late_mails"),
        F.max("lag").alias("max_lag_seconds"),
        value_at(F.ceil(F.col("n") / 2), "lag").alias("median_lag_seconds"),
    )


def ingest_quality_report(parsed: DataFrame) -> DataFrame:
    """Monthly (UTC month of the file time) counts and bytes of files per parse outcome."""
    outcome = (
        F.when(F.col("s_ok"), F.lit("sale")).when(F.col("p_ok"), F.lit("purchase")).otherwise(F.col("reject_reason"))
    )
    month = F.date_format(epoch_to_wall_clock(F.col("file_mtime")), "yyyy-MM")
    return parsed.groupBy(month.alias("month"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("long").alias("bytes")
    )


def path_order(path: str = "file_path"):
    """Path order: '/'-separated segments compared left to right as strings."""
    return F.split(F.col(path), "/")


def ledger_flags(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``known_mail_id`` and ``known_path``: whether the ledger already holds this mail."""
    ids = ledger.filter(F.col("mail_id").isNotNull()).select("mail_id").distinct().withColumn(
        "known_mail_id", F.lit(True)
    )
    paths = ledger.select("file_path").distinct().withColumn("known_path", F.lit(True))
    return (
        files.join(ids, "mail_id", "left")
        .join(paths, "file_path", "left")
        .withColumn("known_mail_id", F.coalesce("known_mail_id", F.lit(False)) & (F.col("mail_id") != ""))
        .withColumn("known_path", F.coalesce("known_path", F.lit(False)))
    )


def first_claims(claimers: DataFrame, order_key) -> DataFrame:
    """``mail_id, _first``: the smallest order key among files that claim each mail id.

    A grouped minimum (partial aggregation folds copies map-side) instead of a
    window, so a mail id copied into many files never lands in one task.
    """
    return claimers.groupBy("mail_id").agg(F.min(order_key).alias("_first"))


def new_mail(parsed: DataFrame, ledger: DataFrame, by_arrival: bool = False) -> DataFrame:
    """Which parseable files are new: unknown to the ledger and the first copy of their mail id.

    Path order decides between copies; with ``by_arrival`` the earlier
    ``file_mtime`` wins first.
    """
    parseable = parsed.filter(F.col("s_ok") | F.col("p_ok"))
    # stored, since it is read twice and the mail should be parsed once
    flagged = stage(ledger_flags(parseable.select("file_path", "mail_id", "file_mtime"), ledger), "parsed")
    key = (
        F.struct(F.col("file_mtime"), path_order().alias("p")) if by_arrival else F.struct(path_order().alias("p"))
    )
    flagged = flagged.withColumn("_key", key)
    unknown = flagged.filter(~F.col("known_mail_id") & ~F.col("known_path"))
    firsts = first_claims(unknown, F.col("_key"))
    out = flagged.join(firsts, "mail_id", "left")
    why = (
        F.when(F.col("known_mail_id"), F.lit("known_mail_id"))
        .when(F.col("known_path"), F.lit("known_path"))
        .when(F.col("_key") > F.col("_first"), F.lit("later_copy"))
    )
    return out.select(
        "file_path", "mail_id", why.isNull().alias("is_new"), why.alias("why_not")
    )
