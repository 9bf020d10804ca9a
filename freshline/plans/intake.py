"""Intake checks: sources that no alias covers, and unreadable export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.config import DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.dates import parse_created_text, reskip_mark, reskip_parts
from freshline.functions.text import present_stripped, strip_ws
from freshline.functions.tiers import TierRules
from freshline.operators.cleaning import clean_numbers
from freshline.operators.joins import bounded_broadcast
from freshline.plans.common import annotated
from freshline.plans.duckdb_sql import NA_LIST_SQL, WITH_CLEANED, strip_sql
from freshline.plans.numbers import write_all_numbers
from freshline.sources.tables import read_table

# --- SQL stating the audit's result over the input tables (DuckDB dialect) ---

SOURCE_AUDIT_SQL = WITH_CLEANED + f""", uncovered AS (
  SELECT *, CASE WHEN {strip_sql('raw_source')} = '' OR raw_source IN ({NA_LIST_SQL}) THEN NULL ELSE raw_source END AS source
  FROM cleaned WHERE raw_source IS NULL OR raw_source NOT IN (SELECT alias FROM source_aliases)
), known AS (
  SELECT lower({strip_sql('alias')}) AS form, min(tier) AS tier FROM source_aliases GROUP BY ALL HAVING count(DISTINCT tier) = 1
), counted AS (
  SELECT client, source, count(*) AS numbers, count(*) FILTER (WHERE tier <> 'Unknown') AS recovered,
    count(*) FILTER (WHERE tier = 'Unknown') AS unknown, count(DISTINCT property_key) AS properties
  FROM uncovered GROUP BY ALL
)
SELECT c.*, k.tier AS suggested_tier FROM counted c LEFT JOIN known k ON k.form = lower({strip_sql('c.source')})"""

# --- queries ---


def source_audit(numbers: DataFrame, aliases: DataFrame, na_tokens) -> DataFrame:
    """SOURCE values that equal no alias, per client: how often tags saved the tier, and the tier they probably mean.

    A tier is suggested when the aliases that differ only in case or surrounding
    white space agree on it. Missing values share one row. Rows are combined per
    property before they are counted, so a very common source is no single task.
    """
    raw = F.col("raw_source")
    missing = raw.isNull() | (strip_ws(raw) == "") | raw.isin(list(na_tokens))
    known = bounded_broadcast(aliases.select(F.col("alias").alias("raw_source")).distinct())
    per_property = (
        numbers.join(known, "raw_source", "left_anti").groupBy("client", F.when(~missing, raw).alias("source"), "property_key")
        .agg(F.count(F.lit(1)).alias("numbers"), F.count_if(F.col("tier") != "Unknown").alias("recovered"))
    )
    counted = per_property.groupBy("client", "source").agg(
        F.sum("numbers").alias("numbers"), F.sum("recovered").alias("recovered"), F.count(F.lit(1)).alias("properties"),
    )
    normal = lambda c: F.lower(strip_ws(F.col(c)))
    meant = (
        aliases.groupBy(normal("alias").alias("form")).agg(F.min("tier").alias("suggested_tier"), F.max("tier").alias("other"))
        .where("suggested_tier = other").drop("other")
    )
    return counted.withColumn("form", normal("source")).join(bounded_broadcast(meant), "form", "left").select(
        "client", "source", "numbers", "recovered", (F.col("numbers") - F.col("recovered")).alias("unknown"), "properties", "suggested_tier",
    )


def source_capture_audit(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole intake audit: which SOURCE values no alias covers, and what that costs in attribution."""
    return source_audit(annotated(spark, base_dir, config), read_table(spark, base_dir, "source_aliases"), config.na_tokens)


def with_faults(raw: DataFrame, na_tokens) -> DataFrame:
    """Raw export rows with `faults`: the fields (created_at, tags) on which strict cleaning would fail."""
    texts = raw.withColumns({
        "_created": present_stripped(strip_ws(F.col("created_at")), na_tokens),
        "_mark": reskip_mark(F.col("tags"), F.lower("tags")),
    })
    bad_date = F.col("_created").isNotNull() & parse_created_text(F.col("_created"), strict=False).isNull()
    month = reskip_parts(F.col("_mark"))[1].try_cast("int")
    bad_month = (F.col("_mark") != "") & ~F.coalesce(month.between(1, 12), F.lit(False))
    faults = F.array_compact(F.array(F.when(bad_date, "created_at"), F.when(bad_month, "tags")))
    return texts.withColumn("faults", faults).drop("_created", "_mark")


def tolerant_intake(raw: DataFrame, rules: TierRules, out_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load every readable export row and set the others aside; one result row per unreadable field.

    Under `out_dir`, `quarantine` gets the unreadable rows as they came and
    `all_numbers` the cleaned others, so each row is in one of the two.
    """
    checked = with_faults(raw, config.na_tokens)
    aside = checked.where(F.size("faults") > 0)
    aside.write.parquet(f"{out_dir}/quarantine")
    write_all_numbers(clean_numbers(checked.where(F.size("faults") == 0).drop("faults"), rules, config), f"{out_dir}/all_numbers")
    kept = raw.sparkSession.read.schema(aside.schema).parquet(f"{out_dir}/quarantine")
    field = F.explode("faults").alias("field")
    return kept.select("row_id", "file_id", "client", "created_at", "tags", field).select(
        "row_id", "file_id", "client", "field", F.when(F.col("field") == "tags", F.col("tags")).otherwise(F.col("created_at")).alias("value"),
    )
