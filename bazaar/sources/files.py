"""Readers for raw inputs kept as files: exported CSV folders.

The mail folder reader lives with the mail operators
(:func:`bazaar.operators.mail.read_mail_folder`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_lines(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """``source_file, line_no, line`` for every line of the CSV files below ``path``.

    Each file is read whole (``wholetext``) so lines keep their 1-based
    numbers; one export file must fit in a task's memory, while the files
    themselves are spread over tasks. Lines end at CR, LF or CRLF.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(path, wholetext=True)
        .select(F.input_file_name().alias("source_file"), F.col("value"))
    )
    lines = F.split(F.regexp_replace(F.col("value"), r"(\r\n|\r|\n)$", ""), r"\r\n|\r|\n")
    return files.select("source_file", F.posexplode(lines).alias("pos", "line")).select(
        "source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )
