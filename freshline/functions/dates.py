"""Date parsing, re-skip months, data age and age buckets as Column expressions.

All timestamps are naive (TIMESTAMP_NTZ), so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshline.config import BUCKETS, UNKNOWN_BUCKET
from freshline.functions.text import WS_CLASS

# Accepted NUMBER CREATED AT layouts: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd'.
CREATED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# A re-skip mark in the tags: 'Re', optional '-', 'Skipped', white space, year-month.
# Group 1 is the year-month text.
RESKIP_PATTERN = rf"(?i)Re-?Skipped[{WS_CLASS}]+([0-9]{{4}}-[0-9]{{1,2}})"

MICROS_PER_DAY = 86_400_000_000
DAYS_PER_YEAR = 365.25


def ntz_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd[ HH:mm:ss]' text."""
    return F.lit(text).cast("timestamp_ntz")


def parse_created_text(s: Column, strict: bool = True) -> Column:
    """Stripped NUMBER CREATED AT text (null when missing) to TIMESTAMP_NTZ.

    Text must be 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' (midnight); anything
    else fails the job in strict mode and gives null otherwise. Pass a column
    reference, not an expression: s is read several times.
    """
    # A leap second, :60, is the start of the next minute.
    leap = F.when(s.endswith(":60"), F.concat(F.left(s, F.lit(17)), F.lit("59")).try_cast("timestamp_ntz") + F.expr("interval 1 second"))
    ts = F.when(s.rlike(CREATED_AT_PATTERN), F.coalesce(s.try_cast("timestamp_ntz"), leap))
    if not strict:
        return ts
    return F.coalesce(ts, F.when(s.isNotNull(), F.raise_error(F.concat(F.lit("unparseable NUMBER CREATED AT: "), s))))


def reskip_mark(tags: Column, tags_lower: Column) -> Column:
    """'yyyy-M' text of the first re-skip mark in the tags; empty text when there is none.

    The mark matches 'skipped' in any ASCII case, so tags whose lower-cased
    text lacks 'skipped' cannot hold one: the regular expression runs only on
    the few rows that pass that substring test.
    """
    return F.when(tags_lower.contains("skipped"), F.regexp_extract(tags, RESKIP_PATTERN, 1)).otherwise(F.lit(""))


def reskip_parts(mark: Column) -> tuple[Column, Column]:
    """(year text, month text) of a reskip_mark column; empty texts when there is no mark."""
    return F.substring_index(mark, "-", 1), F.when(mark != "", F.substring_index(mark, "-", -1)).otherwise(F.lit(""))


def reskip_from_parts(year: Column, month_text: Column, tags: Column, strict: bool = True) -> Column:
    """Midnight of day 1 of the re-skip month, from its year and month text (column references or cheap expressions).

    A month outside 1-12 fails the job in strict mode and gives null otherwise.
    """
    month = month_text.try_cast("int")
    found = year != ""
    valid = month.between(1, 12)
    ts = F.when(
        found & valid,
        F.make_timestamp_ntz(year.cast("int"), month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)),
    )
    if not strict:
        return ts
    return F.when(
        found & ~valid,
        F.raise_error(F.concat(F.lit("impossible re-skip month in tags: "), tags)),
    ).otherwise(ts)


def skipped_month(ts: Column) -> Column:
    """'Skipped yyyy-MM' label of a timestamp; null for null."""
    return F.when(ts.isNotNull(), F.concat(F.lit("Skipped "), F.date_format(ts, "yyyy-MM")))


def age_days(ts: Column, as_of: str) -> Column:
    """Whole elapsed days from ts to as_of, rounded down (future gives negative)."""
    micros = F.timestamp_diff("MICROSECOND", ts, ntz_literal(as_of))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")


def age_years(days: Column) -> Column:
    return days.cast("double") / F.lit(DAYS_PER_YEAR)


def age_bucket(days: Column) -> Column:
    """Bucket of an age in days: Unknown, '<1 year' (future included), '1-2 years', '2+ years'."""
    return (
        F.when(days.isNull(), F.lit(UNKNOWN_BUCKET))
        .when(days <= 365, F.lit(BUCKETS[0]))
        .when(days <= 730, F.lit(BUCKETS[1]))
        .otherwise(F.lit(BUCKETS[2]))
    )


def bucket_of(ts: Column, as_of: str) -> Column:
    return age_bucket(age_days(ts, as_of))
