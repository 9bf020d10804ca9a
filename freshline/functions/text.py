"""Column expressions for dirty export text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by strip: ASCII white space, NEL and every Unicode
# separator (no-break and ideographic spaces, line and paragraph separators).
WS_CLASS = r"\t\n\x0B\f\r \x{85}\p{Z}"
WS_CHARS = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(c, F.lit(WS_CHARS))


def missing_stripped(s: Column, na_tokens: Iterable[str]) -> Column:
    """True when already-stripped text is null, empty or an NA token; never null.

    One list for all values: Spark looks a longer list up as a set, which keeps the generated code short.
    """
    return F.coalesce(s.isNull() | s.isin("", *na_tokens), F.lit(True))


def present_stripped(s: Column, na_tokens: Iterable[str]) -> Column:
    """Already-stripped text, or null when it counts as missing."""
    return F.when(~missing_stripped(s, na_tokens), s)


def present_text(c: Column, na_tokens: Iterable[str]) -> Column:
    """Stripped text, or null when the value counts as missing (null, blank, NA token).

    Convenience form for small tables; on large inputs strip once into a
    column and use present_stripped on it.
    """
    return present_stripped(strip_ws(c), na_tokens)


def digits_only(c: Column) -> Column:
    """All decimal digits of the text, in order, as a long; null if none."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(d != "", d.try_cast("long"))


def lead_count(c: Column) -> Column:
    """First run of digits and commas, commas removed, as a long; null if none."""
    run = F.regexp_replace(F.regexp_extract(c, r"([0-9,]+)", 1), ",", "")
    return F.when(run != "", run.try_cast("long"))


def lead_pct(c: Column) -> Column:
    """First run of digits and points directly followed by '%', as a double."""
    run = F.regexp_extract(c, r"([0-9.]+)%", 1)
    return F.when(run != "", run.try_cast("double"))
