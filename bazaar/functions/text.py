"""Text cleaning expressions that match Python's str semantics on the JVM side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as whitespace. Java's Unicode \s
# (White_Space) lacks the four information separators U+001C..U+001F, so they
# are listed explicitly.
WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = r"(?U)^" + WS + r"+|" + WS + r"+$"
_RUNS = r"(?U)" + WS + r"+"


def is_ascii(text: Column) -> Column:
    """Whether ``text`` has ASCII characters only, for which plainer and faster expressions do."""
    return F.octet_length(text) == F.char_length(text)


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, like Python's ``str.strip()``."""
    return F.regexp_replace(_col(c), _STRIP, "")


_MARK = "\ue000"
# Small Cherokee letters fold to capitals, which came first.
_CHEROKEE = [*zip(range(0xAB70, 0xABC0), range(0x13A0, 0x13F0)), *zip(range(0x13F8, 0x13FE), range(0x13F0, 0x13F6))]


def set_aside(text: Column, char: str) -> Column:
    """Write ``char`` as a pair of other characters until :func:`put_back`; a text that holds those already comes back unharmed."""
    return F.replace(F.replace(text, F.lit(_MARK), F.lit(_MARK + "0")), F.lit(char), F.lit(_MARK + "1"))


def put_back(text: Column, char: str) -> Column:
    return F.replace(F.replace(text, F.lit(_MARK + "1"), F.lit(char)), F.lit(_MARK + "0"), F.lit(_MARK))


def casefold(c: Column | str) -> Column:
    """Full Unicode case folding (``ß`` -> ``ss``), like Python's ``str.casefold()``.

    The empty text between the two steps keeps the optimizer from dropping the
    first. Dotless i has no folding of its own, and a final sigma becomes a plain one.
    ASCII text needs its letters lowered and no more.
    """
    text = _col(c)
    upper = F.concat(F.upper(F.translate(set_aside(text, "ı"), "ẞ", "ß")), F.lit(""))
    small, capital = ("".join(map(chr, x)) for x in zip(*_CHEROKEE))
    folded = put_back(F.translate(F.lower(upper), "ς" + small, "σ" + capital), "ı")
    return F.when(is_ascii(text), F.lower(text)).otherwise(folded)


def squash_spaces(c: Column | str) -> Column:
    """Strip and replace inner whitespace runs with one space."""
    return F.regexp_replace(ustrip(c), _RUNS, " ")


def nullif_blank(c: Column | str) -> Column:
    """Stripped text, or NULL when nothing is left."""
    s = ustrip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
