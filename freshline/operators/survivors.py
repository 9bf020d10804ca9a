"""Deduplication: one surviving number per property.

The survivor of a property is its oldest number (undated last, ties to the
smallest row_id). It is found with an aggregate, min over a struct whose first
fields are the sort key, rather than a window. The aggregate combines rows
map-side before the shuffle, so a property that holds a large share of all
rows reaches the reducer as one partial row per map task instead of as one
giant window partition. The same pass also picks the survivor among the
property's wrong-number rows, so both cohorts cost a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshline.functions.dates import age_days, age_bucket, ntz_literal, skipped_month

PROPERTY_KEYS = ("client", "property_key")

# Columns of the deduplicated table, in order.
SURVIVOR_COLUMNS = (
    "client", "property_key", "row_id", "id", "folio", "address", "zip", "created_at",
    "status", "is_wrong", "tier", "tags", "skipped_month", "is_reskipped",
)

# Cleaned columns a survivor record carries: everything the survivor table and
# its variants read, plus reskip_at for the override. Pass-through columns that
# no survivor output shows (phone, notes, source, file) stay out of the shuffle.
SURVIVOR_FIELDS = (
    "row_id", "id", "folio", "address", "zip", "created_at", "status", "is_wrong", "tier", "tags",
    "skipped_month", "reskip_at", "property_key",
)

_EPOCH = "1970-01-01 00:00:00"


def _sort_key(newest: bool) -> Column:
    created = F.col("created_at")
    if newest:
        date_key = F.timestamp_diff("MICROSECOND", created, ntz_literal(_EPOCH))
    else:
        date_key = F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), created)
    return F.struct(
        created.isNull().alias("undated"),
        F.coalesce(date_key, F.lit(0)).alias("date_key"),
        F.col("row_id").alias("row_id"),
    )


def property_states(
    numbers: DataFrame,
    keys: tuple[str, ...] = PROPERTY_KEYS,
    newest: bool = False,
    fields: tuple[str, ...] = SURVIVOR_FIELDS,
) -> DataFrame:
    """One row per key with struct columns `full` and `wrong` (null if no wrong row).

    Each struct holds the sort key `k` and the survivor's columns `v`, the
    input columns named in `fields`; n_rows counts the key's input rows.
    Catalyst cannot prune fields out of a min over a struct, so `fields`
    decides what the shuffle and the scan carry: pass only what is read later.
    """
    payload_cols = [c for c in numbers.columns if c not in keys and c in fields]
    record = F.struct(_sort_key(newest).alias("k"), F.struct(*payload_cols).alias("v"))
    return numbers.groupBy(*keys).agg(
        F.min(record).alias("full"),
        F.min(F.when(F.col("is_wrong"), record)).alias("wrong"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def merge_states(states: DataFrame, keys: tuple[str, ...] = PROPERTY_KEYS) -> DataFrame:
    """One row per property from the states of any number of batches, in any order and however often each is given.

    The survivor of all rows is the best of the batches' survivors.
    """
    return states.groupBy(*keys).agg(F.min("full").alias("full"), F.min("wrong").alias("wrong"))


def override_columns(v: Column) -> dict[str, Column]:
    """Re-skip override of a survivor record `v`: the tag month replaces the date."""
    reskipped = v["reskip_at"].isNotNull()
    return {
        "created_before": v["created_at"],
        "created_at": F.coalesce(v["reskip_at"], v["created_at"]),
        "skipped_month": F.when(reskipped, skipped_month(v["reskip_at"])).otherwise(v["skipped_month"]),
        "is_reskipped": reskipped,
    }


def survivors(states: DataFrame, cohort: str = "full", keys: tuple[str, ...] = PROPERTY_KEYS) -> DataFrame:
    """Flatten one cohort of property_states, with the re-skip override applied.

    Carries every cleaned column of the survivor plus `created_before` (the
    date before the override) and `is_reskipped`; the full cohort also gets
    `in_wrong`, true when the property has a wrong-number survivor.
    """
    rows = states.where(F.col(cohort).isNotNull()) if cohort != "full" else states
    v = F.col(cohort)["v"]
    over = override_columns(v)
    payload = [f for f in states.schema[cohort].dataType["v"].dataType.fieldNames()]
    cols = [F.col(k) for k in keys]
    for name in payload:
        if name in over:
            continue
        cols.append(v[name].alias(name))
    cols += [c.alias(n) for n, c in over.items()]
    if cohort == "full" and "wrong" in states.columns:
        cols.append(F.col("wrong").isNotNull().alias("in_wrong"))
    return rows.select(*cols)


def with_age(df: DataFrame, as_of: str, ts: str = "created_at") -> DataFrame:
    """Add age_days and bucket of a timestamp column."""
    days = age_days(F.col(ts), as_of)
    return df.withColumn("age_days", days).withColumn("bucket", age_bucket(F.col("age_days")))


def dedup_label(n: Column) -> Column:
    """Survivor-count label: round(n / 1000), halves to even, then 'k'."""
    return F.concat(F.bround(n.cast("double") / F.lit(1000.0), 0).cast("long").cast("string"), F.lit("k"))
