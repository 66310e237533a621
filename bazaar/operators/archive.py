"""An archive of the mail folder: its many small files in a few large ones by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.mail import epoch_to_wall_clock, scan_mail_files
from bazaar.sources.store import LedgerStore
from bazaar.sources.tables import MAIL_FILES_SCHEMA

#: Mail bytes, before compression, that one archive file holds.
FILE_BYTES = 256 << 20


def archived_mail(store: LedgerStore) -> DataFrame:
    """The archived files as a mail listing, which loads like the folder itself."""
    return store.read("mail_archive").select(*MAIL_FILES_SCHEMA.names)


def archive_mail(store: LedgerStore, files: DataFrame) -> DataFrame:
    """Add the mail files whose path is not archived yet; returns ``month, added, files, bytes`` of the archive as read back.

    Files stay as they are, byte for byte, whether they parse or not; of several
    rows with one path and month one is kept. Months are those of ``file_mtime`` in
    UTC. What was written is compared with the folder: originals may go once
    the call has returned. A call that is repeated adds nothing.
    """
    month = F.coalesce(F.date_format(epoch_to_wall_clock(F.col("file_mtime")), "yyyy-MM"), F.lit("undated"))
    mail = scan_mail_files(files).select(*MAIL_FILES_SCHEMA.names, month.alias("month"))
    new = mail.join(store.read("mail_archive").select("file_path"), "file_path", "left_anti")
    # at most one row for each calendar month
    sizes = {r.month: r.bytes // FILE_BYTES + 1 for r in new.groupBy("month").agg(F.sum(F.length("content")).alias("bytes")).collect()}
    run = store.new_run()
    if sizes:
        parts = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("month")]
        dealt = new.withColumn("part", F.pmod(F.xxhash64("file_path"), parts)).repartition(sum(sizes.values()), "month", "part")
        once = dealt.dropDuplicates(["month", "part", "file_path"]).drop("part")
        store.append_months("mail_archive", once.withColumn("run", F.lit(run)))

    archive = store.read("mail_archive")
    exact = ["file_path", F.xxhash64("file_mtime", "content").alias("hash"), F.length("content").alias("length")]
    written = archive.filter(F.col("run") == run).select(*exact)
    changed = written.join(mail.select(*exact), ["file_path", "hash", "length"], "left_anti").count()
    missing = mail.select("file_path").join(archive.select("file_path"), "file_path", "left_anti").filter("file_path is not null").count()
    if changed or missing:
        raise RuntimeError(f"the mail archive lacks {missing} files and differs in {changed}: keep the originals")
    return archive.groupBy("month").agg(
        F.count_if(F.col("run") == run).alias("added"), F.count(F.lit(1)).alias("files"), F.coalesce(F.sum(F.length("content")), F.lit(0)).cast("long").alias("bytes")
    )
