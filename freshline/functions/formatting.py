"""Number formatting for report text, with decimal rounding of the exact double.

Spark's round() rounds 0.35 up, while the exact binary value of 0.35 lies just
below it. format_number rounds the exact value, so it is the basis here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(x: Column, decimals: int) -> Column:
    """x rounded to the nearest decimal of its exact double value, as a double."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "").cast("double")


def fixed_text(x: Column, decimals: int) -> Column:
    """x as plain text with a fixed number of decimals (no separators)."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def count_text(n: Column) -> Column:
    """Count truncated to an integer, with ',' thousands separators."""
    return F.format_number(F.floor(n), 0)


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double; null on a zero or null base."""
    return F.try_divide(part.cast("double"), F.nullif(whole.cast("double"), F.lit(0.0))) * F.lit(100.0)


def pct_or_zero(part: Column, whole: Column) -> Column:
    """part / whole * 100, or 0 on a zero base."""
    return F.when(F.coalesce(whole, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        part.cast("double") / whole.cast("double") * F.lit(100.0)
    )


def pct_text(part: Column, whole: Column, decimals: int = 1) -> Column:
    """'12.3%' of part in whole, or '0%' on a zero base."""
    return F.when(F.coalesce(whole, F.lit(0)) == 0, F.lit("0%")).otherwise(
        F.concat(fixed_text(part.cast("double") / whole.cast("double") * F.lit(100.0), decimals), F.lit("%"))
    )


def count_pct_text(part: Column, whole: Column) -> Column:
    """'61,304  (54.5%)': count, two spaces and the share in parentheses."""
    return F.concat(count_text(part), F.lit("  ("), pct_text(part, whole), F.lit(")"))


def millions_text(n: Column) -> Column:
    """'3.19M': n in millions with two decimals."""
    return F.concat(fixed_text(n.cast("double") / F.lit(1_000_000.0), 2), F.lit("M"))
