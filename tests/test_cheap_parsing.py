"""Mail text is stripped like Python does it, by a regex only where that is needed."""

import re

from bazaar.operators import mail as m
from bazaar.sources import tables as t


def test_lines_lose_white_space_and_only_odd_text_needs_a_regex(spark):
    # made-up mail texts with odd line ends and white space
    texts = ["a\r\nb c\r\n", "a\rb\r\r\nc", " a\n\n b \t\n", " a \nb　", "a\x1f\nb\x0b", "﻿a\n", "\n \n", "a\x1c\x1db\n c", "é\n\x85b"]
    files = spark.createDataFrame([(x, 1, bytearray(x.encode())) for x in texts], t.MAIL_FILES_SCHEMA)
    lines = m.mail_lines(files)
    for row in lines.collect():
        ends = row.file_path.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        assert row.lines == [x.strip() for x in ends if x.strip()], repr(row.file_path)
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1


def test_generated_code_is_short_enough_to_be_compiled(spark, capsys):
    # The JVM interprets methods of more than 8,000 bytes, which doubles the time for each mail.
    files = spark.createDataFrame([("a.mail", 1, bytearray(b"x"))], t.MAIL_FILES_SCHEMA)
    m.parse_mail(m.scan_mail_files(files), "Tag").explain("codegen")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
