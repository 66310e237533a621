"""Mail parsing: from a folder listing to typed sale and purchase events.

A mail file is one event. Its non-blank lines are, in order: mail id, sender,
subject, ``TIMESTAMP: <epoch seconds>``, body, footer. Everything here is a
narrow, row-local transformation built from JVM string functions, so the
whole chain (decode, split, parse, extract, classify) runs as one codegen'd
stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.rules import classify_purchase, classify_sale
from bazaar.functions.text import WS, casefold, put_back, set_aside, ustrip
from bazaar.sources.tables import MAIL_FILES_SCHEMA
from bazaar.sources.workspace import path_exists

# Subjects that mark the two event kinds (case-sensitive substrings, sale first).
SALE_SUBJECT = "Vendor Sale Complete"
PURCHASE_SUBJECT = "Vendor Item Purchased"
MIN_LINES = 6
# Largest epoch second whose UTC time is still in year 9999.
MAX_EPOCH = 253402300799

# Java regexes: (?i) case-insensitive, (?U) Unicode classes and case, (?d) only
# LF ends a line for '.'. Fields are lazy, so the leftmost shortest split wins.
TIMESTAMP_RE = r"(?iU)TIMESTAMP:" + WS + r"*([0-9]+)"
SALE_RE = (
    r"(?iUd)Vendor:" + WS + r"*(.+?)" + WS + r"+has sold" + WS + r"+(.+?)" + WS + r"+to" + WS
    + r"+(.+?)" + WS + r"+for" + WS + r"+([0-9]+)" + WS + r"+credits"
)
PURCHASE_RE = r'(?iUd)You have won the auction of "(.+?)" from "(.+?)" for ([0-9]+) credits'

REJECT_REASONS = (
    "too_few_lines",
    "missing_timestamp",
    "invalid_timestamp",
    "bad_sale_body",
    "bad_purchase_body",
    "unknown_event",
)


def scan_mail_files(listing: DataFrame, keep_content: bool = True) -> DataFrame:
    """Keep the listing rows that count as mail.

    The last path segment must end in ``.mail`` (any case) and must not start
    with ``_`` or ``.``; empty files are dropped. Adds ``size`` in bytes.
    """
    name = F.regexp_extract(F.col("file_path"), r"([^/]*)$", 1)
    is_mail = (
        F.lower(name).endswith(".mail")
        & ~name.startswith("_")
        & ~name.startswith(".")
        & (F.length("content") > 0)
    )
    out = listing.filter(is_mail).withColumn("size", F.length("content").cast("long"))
    return out if keep_content else out.select("file_path", "file_mtime", "size")


def read_mail_folder(spark, path: str) -> DataFrame:
    """A folder listing ``file_path, file_mtime, content`` read with the binary file source.

    Recurses into sub-folders and keeps ``*.mail`` in any case; the
    modification time is kept to the whole second. A missing folder has no files.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], MAIL_FILES_SCHEMA)
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[mM][aA][iI][lL]")
        .load(path)
    )
    return df.select(
        F.col("path").alias("file_path"),
        F.unix_seconds(F.col("modificationTime")).alias("file_mtime"),
        F.col("content"),
    )


def decode_text(content: Column) -> Column:
    """UTF-8 text with invalid byte sequences dropped; a replacement character that was sent stays."""
    text = content.cast("string")
    valid = F.call_function("make_valid_utf8", set_aside(text, "\uFFFD"))
    cleaned = put_back(F.replace(valid, F.lit("\uFFFD"), F.lit("")), "\uFFFD")
    return F.when(F.call_function("is_valid_utf8", text), text).otherwise(cleaned)


# Whitespace other than LF, for stripping each line of LF-separated text.
_WS_NOT_LF = r"[\s\x{1c}-\x{1f}&&[^\n]]"
# Multi-line mode where only LF ends a line: strip every line's edges.
_EDGES = r"(?dmU)^" + _WS_NOT_LF + r"+|" + _WS_NOT_LF + r"+$"
# ASCII text has white space at a line's edge only if it holds one of these, or begins or ends with a space.
_EDGE_SIGNS = (" \n", "\n ", "\t", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x1f")


def _has_edges(text: Column) -> Column:
    """Whether lines of ``text`` may have white space to strip: a cheap test that is never wrongly false."""
    found = (F.octet_length(text) != F.char_length(text)) | text.startswith(" ") | text.endswith(" ")
    for sign in _EDGE_SIGNS:
        found = found | text.contains(sign)
    return found


def mail_lines(files: DataFrame) -> DataFrame:
    """Add ``lines`` (cleaned non-blank lines), ``n_lines`` and ``mail_id`` (first line or NULL).

    Lines end at CR, LF or CRLF; each line loses surrounding Unicode whitespace
    and blank lines are dropped. Done on the whole text with one split (no
    per-element lambdas), so the stage keeps whole-stage code generation; only
    text that may have white space to strip goes through a regex.
    """
    # A CR of its own ends a line too; that of a CRLF leaves a blank line, which is dropped.
    text = F.replace(decode_text(F.col("content")), F.lit("\r"), F.lit("\n"))
    stripped = F.when(_has_edges(F.col("_text")), F.regexp_replace("_text", _EDGES, "")).otherwise(F.col("_text"))
    lines = F.array_remove(F.split(stripped, "\n"), "")
    # Fenced, so that a filter on anything read from the lines doesn't split the text again.
    return (
        fence(spread(files).withColumn("_text", text).withColumn("lines", lines).drop("_text"))
        .withColumn("n_lines", F.size("lines").cast("int"))
        .withColumn("mail_id", F.get(F.col("lines"), 0))
    )


def epoch_to_wall_clock(epoch: Column, tz: str = "UTC") -> Column:
    """Epoch seconds as TIMESTAMP_NTZ wall-clock time in ``tz``, whatever the session zone."""
    utc = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.floor(epoch / 86400).cast("int"), F.lit(0), F.lit(0), (epoch % 86400).cast("decimal(18,6)")
    )
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def parse_mail_events(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``event_type``, ``epoch_seconds``, ``event_time`` and ``body`` to :func:`mail_lines` rows.

    With fewer than six lines all four are NULL. ``event_type`` comes from the
    third line, the epoch from the fourth (NULL when absent or beyond year
    9999), the body is the fifth line. ``_ts_state`` keeps why a timestamp
    is missing for the reject table.
    """
    ok = F.col("n_lines") >= MIN_LINES
    subject = F.get(F.col("lines"), 2)
    ts_line = F.get(F.col("lines"), 3)
    digits = F.regexp_replace(F.regexp_extract(ts_line, TIMESTAMP_RE, 1), r"^0+(?=[0-9])", "")
    has_ts = ts_line.rlike(TIMESTAMP_RE)
    in_range = (F.length(digits) <= 12) & (digits.cast("long") <= F.lit(MAX_EPOCH))
    epoch = F.when(ok & has_ts & in_range, digits.cast("long"))
    event_type = (
        F.when(~ok, F.lit(None).cast("string"))
        .when(subject.contains(SALE_SUBJECT), F.lit("sale"))
        .when(subject.contains(PURCHASE_SUBJECT), F.lit("purchase"))
        .otherwise(F.lit("unknown"))
    )
    ts_state = (
        F.when(~ok, F.lit(None).cast("string"))
        .when(~has_ts, F.lit("missing"))
        .when(~in_range, F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    return (
        lines.withColumn("event_type", event_type)
        .withColumn("epoch_seconds", epoch)
        .withColumn("event_time", epoch_to_wall_clock(F.col("epoch_seconds"), tz))
        .withColumn("body", F.when(ok, F.get(F.col("lines"), 4)))
        .withColumn("_ts_state", ts_state)
    )


# Field separator for the one-pass group capture below.
_SEP = "\u0001\u0002\u0003"


def _capture(body: Column, pattern: str, groups: int) -> Column:
    """All groups of the leftmost match of ``pattern`` in one regex pass, joined by ``_SEP``; ``body`` itself without a match.

    The words around the groups are longer than the separators, so a match never gives ``body``.
    """
    refs = _SEP.join(f"${i}" for i in range(1, groups + 1))
    flags, rest = pattern[: pattern.index(")") + 1], pattern[pattern.index(")") + 1 :]
    whole = flags + "^.*?" + rest + ".*$"
    return F.regexp_replace(body, whole, refs)


def _sale_candidate(body: Column) -> Column:
    """Cheap literal tests every sale body must pass before the full pattern runs."""
    low = F.lower(body)
    return (
        low.contains("vendor:")
        & low.contains("has sold")
        & body.rlike(r"(?iU)for" + WS + r"+[0-9]+" + WS + r"+credits")
    )


def _purchase_candidate(body: Column) -> Column:
    low = F.lower(body)
    return low.contains('you have won the auction of "') & low.contains('" from "') & low.contains(" credits")


def extract_fields(events: DataFrame) -> DataFrame:
    """Add sale (``s_*``) and purchase (``p_*``) fields and the first ``reject_reason``.

    ``s_ok`` / ``p_ok`` mark files whose body matches the pattern of their
    subject; every other parsed file gets exactly one reject reason. Each
    body is matched once: literal prefilters skip bodies that cannot match,
    and the groups of a match are captured together in one array column.
    """
    body = F.col("body")
    timed = F.col("event_time").isNotNull()
    is_sale = timed & (F.col("event_type") == "sale")
    is_purchase = timed & (F.col("event_type") == "purchase")
    out = events.withColumn("_s", F.when(is_sale & _sale_candidate(body), _capture(body, SALE_RE, 4))).withColumn(
        "_p", F.when(is_purchase & _purchase_candidate(body), _capture(body, PURCHASE_RE, 3))
    )
    out = out.withColumn("_s_match", F.coalesce(F.col("_s") != body, F.lit(False))).withColumn(
        "_p_match", F.coalesce(F.col("_p") != body, F.lit(False))
    )
    out = out.withColumn("_s", F.when(F.col("_s_match"), F.split("_s", _SEP))).withColumn(
        "_p", F.when(F.col("_p_match"), F.split("_p", _SEP))
    )
    out = (
        out.withColumn("s_amount", F.get(F.col("_s"), 3).try_cast("long"))
        .withColumn("p_amount", F.get(F.col("_p"), 2).try_cast("long"))
        .withColumn("s_ok", F.col("_s_match") & F.col("s_amount").isNotNull())
        .withColumn("p_ok", F.col("_p_match") & F.col("p_amount").isNotNull())
    )
    s_ok, p_ok = F.col("s_ok"), F.col("p_ok")
    reason = (
        F.when(F.col("n_lines") < MIN_LINES, F.lit("too_few_lines"))
        .when(F.col("_ts_state") == "missing", F.lit("missing_timestamp"))
        .when(F.col("_ts_state") == "invalid", F.lit("invalid_timestamp"))
        .when(~timed, F.lit("invalid_timestamp"))
        .when(F.col("event_type") == "sale", F.when(~s_ok, F.lit("bad_sale_body")))
        .when(F.col("event_type") == "purchase", F.when(~p_ok, F.lit("bad_purchase_body")))
        .otherwise(F.lit("unknown_event"))
    )
    return (
        out.withColumn("s_vendor", F.when(s_ok, ustrip(F.get(F.col("_s"), 0))))
        .withColumn("s_item", F.when(s_ok, ustrip(F.get(F.col("_s"), 1))))
        .withColumn("s_customer", F.when(s_ok, ustrip(F.get(F.col("_s"), 2))))
        .withColumn("s_amount", F.when(s_ok, F.col("s_amount")))
        .withColumn("p_item", F.when(p_ok, ustrip(F.get(F.col("_p"), 0))))
        .withColumn("p_vendor", F.when(p_ok, ustrip(F.get(F.col("_p"), 1))))
        .withColumn("p_amount", F.when(p_ok, F.col("p_amount")))
        .withColumn("reject_reason", reason)
        .drop("_s_match", "_p_match", "_s", "_p")
    )


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions.

    Parsing is CPU-bound per file; a listing stored as one large row group
    would otherwise be parsed by a single task. With many input splits this
    does nothing.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def strip_item_suffix(item: Column, tag: str) -> Column:
    """Remove one trailing ``| <tag>`` (any case and spacing, tag taken literally)."""
    quoted = r"\Q" + tag.replace(r"\E", r"\E\\E\Q") + r"\E"
    return F.regexp_replace(item, r"(?iU)" + WS + r"*\|" + WS + r"*" + quoted + WS + r"*$", "")


def parse_mail(files: DataFrame, tag: str, tz: str = "UTC") -> DataFrame:
    """Scanned mail files -> one row per file with every parse, extract and classify column.

    Adds ``item_clean`` (sale item without the seller tag), ``profession`` and
    ``category`` for extracted sales and purchases.
    """
    # Fenced after each step: as one, the generated code is too long for the JVM to compile, and is interpreted.
    ev = fence(extract_fields(fence(parse_mail_events(mail_lines(files), tz))))
    item_clean = F.when(F.col("s_ok"), strip_item_suffix(F.col("s_item"), tag))
    parsed = (
        ev.withColumn("item_clean", item_clean)
        .withColumn("_vf", casefold(F.coalesce(F.col("s_vendor"), F.lit(""))))
        .withColumn("_if", casefold(F.coalesce(F.col("item_clean"), F.lit(""))))
        .withColumn("_pf", casefold(F.coalesce(F.col("p_item"), F.lit(""))))
        .withColumn("_labels", classify_sale(F.col("_vf"), F.col("_if"), folded=True))
        .withColumn(
            "profession", F.when(F.col("s_ok"), F.col("_labels.profession"))
        )
        .withColumn(
            "category",
            F.when(F.col("s_ok"), F.col("_labels.category")).when(
                F.col("p_ok"), classify_purchase(F.col("_pf"), folded=True)
            ),
        )
        .drop("_labels", "_vf", "_if", "_pf")
    )
    return fence(parsed)


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so later filters cannot be pushed into the parse.

    A filter on a parsed column would otherwise be rewritten in terms of the
    parse expressions, moved below the repartition in :func:`spread` and
    evaluated there again per reference.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def extract_sales(parsed: DataFrame) -> DataFrame:
    return parsed.filter("s_ok").select(
        "file_path",
        "event_time",
        F.col("s_vendor").alias("vendor"),
        F.col("s_item").alias("item"),
        F.col("s_customer").alias("customer"),
        F.col("s_amount").alias("amount"),
    )


def extract_purchases(parsed: DataFrame) -> DataFrame:
    return parsed.filter("p_ok").select(
        "file_path",
        "event_time",
        F.col("p_item").alias("item"),
        F.col("p_vendor").alias("vendor"),
        F.col("p_amount").alias("amount"),
    )


def mail_rejects(parsed: DataFrame) -> DataFrame:
    """The quarantine table: each unparseable file with its first failure reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select("file_path", "mail_id", "reject_reason")


def classify_sales(parsed: DataFrame) -> DataFrame:
    return parsed.filter("s_ok").select(
        "file_path", F.col("s_vendor").alias("vendor"), "item_clean", "profession", "category"
    )


def classify_purchases(parsed: DataFrame) -> DataFrame:
    return parsed.filter("p_ok").select("file_path", F.col("p_item").alias("item"), "category")
