"""Shared plan fragments: cleaned numbers and per-property states from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.config import DEFAULT_CONFIG, FreshnessConfig
from freshline.operators.cleaning import annotate_numbers
from freshline.operators.survivors import SURVIVOR_FIELDS, property_states, survivors, with_age

# Survivor fields the flattened property view reads.
VIEW_FIELDS = ("row_id", "created_at", "reskip_at", "skipped_month", "tier", "status")
from freshline.sources.tables import load_tier_rules, read_table, spread


def raw_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "phone_numbers"), key="row_id")


def annotated(
    spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG, whole_word_tags: bool = False
) -> DataFrame:
    """Cleaned numbers with the reskip_at helper column."""
    rules = load_tier_rules(spark, base_dir, config)
    return annotate_numbers(raw_numbers(spark, base_dir), rules, config, whole_word_tags)


def states(
    spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG,
    fields: tuple[str, ...] = SURVIVOR_FIELDS,
) -> DataFrame:
    """One row per (client, property_key) with the full and wrong-cohort survivors carrying `fields`."""
    return property_states(annotated(spark, base_dir, config), fields=fields)


def cohort(spark: SparkSession, base_dir: str, name: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Survivors of one cohort ('full' or 'wrong'), overridden and aged."""
    return with_age(survivors(states(spark, base_dir, config), name), config.as_of)


def property_view(states_df: DataFrame, as_of: str) -> DataFrame:
    """One row per property with both cohorts flattened side by side.

    Columns: client, property_key, full_* and wrong_* for row_id, created_at,
    tier, status, bucket and is_reskipped, plus in_wrong.
    """
    from freshline.functions.dates import age_bucket, age_days
    from freshline.operators.survivors import override_columns

    cols = [F.col("client"), F.col("property_key")]
    for name in ("full", "wrong"):
        v = F.col(name)["v"]
        over = override_columns(v)
        days = age_days(over["created_at"], as_of)
        cols += [
            v["row_id"].alias(f"{name}_row_id"),
            over["created_at"].alias(f"{name}_created_at"),
            over["created_before"].alias(f"{name}_created_before"),
            v["tier"].alias(f"{name}_tier"),
            v["status"].alias(f"{name}_status"),
            over["is_reskipped"].alias(f"{name}_is_reskipped"),
            days.alias(f"{name}_age_days"),
            F.when(F.col(name).isNotNull(), age_bucket(days)).alias(f"{name}_bucket"),
        ]
    cols.append(F.col("wrong").isNotNull().alias("in_wrong"))
    cols.append(F.col("n_rows"))
    return states_df.select(*cols)


def properties(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    return property_view(states(spark, base_dir, config, VIEW_FIELDS), config.as_of)
