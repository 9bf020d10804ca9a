"""Number-level queries: cleaning and its parts, per-row ageing and month volumes.

Every query here is a projection of the export (no shuffle) except the two
volume tables, which aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from freshline.config import DEFAULT_CONFIG, EXPORT_HEADERS, FreshnessConfig
from freshline.functions.dates import age_bucket, age_days, age_years
from freshline.operators.cleaning import CLEAN_COLUMNS
from freshline.plans.common import annotated
from freshline.plans.duckdb_sql import WITH_CLEANED, age_days_sql, bucket_sql, cleaned_cte
from freshline.sources.storage import write_by_client
from freshline.sources.workspace import new_run_dir

# --- SQL stating each query's result over the input tables (DuckDB dialect) ---

CLEANED_NUMBERS_SQL = WITH_CLEANED + "SELECT " + ", ".join(CLEAN_COLUMNS) + " FROM cleaned"
PARSED_CREATED_AT_SQL = WITH_CLEANED + "SELECT row_id, created_at, created_at IS NOT NULL AS is_dated FROM cleaned"
NORMALIZED_STATUS_SQL = WITH_CLEANED + "SELECT row_id, status, is_wrong FROM cleaned"
RESKIP_MONTH_SQL = WITH_CLEANED + "SELECT row_id, reskip_at FROM cleaned"
SOURCE_TIER_SQL = WITH_CLEANED + "SELECT row_id, tier FROM cleaned"
PROPERTY_KEY_SQL = WITH_CLEANED + "SELECT row_id, client, property_key FROM cleaned"
SKIPPED_MONTH_SQL = WITH_CLEANED + "SELECT row_id, skipped_month FROM cleaned"
NUMBER_AGE_BUCKET_SQL = WITH_CLEANED + (
    f"SELECT row_id, {age_days_sql('created_at')} AS age_days, "
    f"{age_days_sql('created_at')} / 365.25::DOUBLE AS age_years, "
    f"{bucket_sql(age_days_sql('created_at'))} AS bucket FROM cleaned"
)
WHOLE_WORD_TIER_SQL = "WITH " + cleaned_cte(whole_words=True) + "\nSELECT row_id, tier FROM cleaned"
MONTHLY_SKIP_VOLUME_SQL = WITH_CLEANED + (
    "SELECT client, skipped_month, count(*) AS numbers, count(DISTINCT property_key) AS properties "
    "FROM cleaned GROUP BY client, skipped_month"
)
WRONG_RATE_BY_AGE_TIER_SQL = WITH_CLEANED + f""", tracked AS (
  SELECT * FROM cleaned WHERE client IN (SELECT client FROM cleaned WHERE is_wrong)
)
SELECT tier, {bucket_sql(age_days_sql('created_at'))} AS bucket, count(*) AS numbers,
  count(*) FILTER (WHERE is_wrong) AS wrong_numbers,
  count(*) FILTER (WHERE is_wrong) * 100.0 / count(*) AS wrong_rate_pct
FROM tracked GROUP BY ALL"""


# --- queries ---

def parsed_created_at(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """NUMBER CREATED AT as a naive timestamp for every exported number."""
    return annotated(spark, base_dir, config).select(
        "row_id", "created_at", F.col("created_at").isNotNull().alias("is_dated")
    )


def normalized_status(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wrong-number flag and status with missing values read as 'Unknown'."""
    return annotated(spark, base_dir, config).select("row_id", "status", "is_wrong")


def reskip_months(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first re-skip month recorded in each row's tags."""
    return annotated(spark, base_dir, config).select("row_id", "reskip_at")


def source_tiers(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Provider tier of each number from SOURCE, TAGS and tier launch floors."""
    return annotated(spark, base_dir, config).select("row_id", "tier")


def whole_word_tiers(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tier attribution with T8, T6 and T2 tag markers matched only as whole words."""
    return annotated(spark, base_dir, config, whole_word_tags=True).select("row_id", "tier")


def property_keys(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The folio|address|zip key that deduplication groups on."""
    return annotated(spark, base_dir, config).select("row_id", "client", "property_key")


def skipped_months(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """'Skipped yyyy-MM' label of each number's own creation date."""
    return annotated(spark, base_dir, config).select("row_id", "skipped_month")


def number_ages(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Age in days and years and the age bucket of every number."""
    days = age_days(F.col("created_at"), config.as_of)
    return (
        annotated(spark, base_dir, config)
        .select("row_id", days.alias("age_days"))
        .select("row_id", "age_days", age_years(F.col("age_days")).alias("age_years"),
                age_bucket(F.col("age_days")).alias("bucket"))
    )


def cleaned_numbers(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The all-numbers table as a DataFrame (no write)."""
    return annotated(spark, base_dir, config).select(*CLEAN_COLUMNS)


def write_all_numbers(cleaned: DataFrame, out_dir: str) -> None:
    """Write cleaned numbers partitioned by client, under the export headers.

    SOURCE holds the attributed tier and `Skipped Month-YYYY` the month label,
    as the CRM import expects; raw_source, is_wrong and property_key keep their
    own names so the table can be read back without recomputation.
    """
    write_by_client(cleaned.withColumnsRenamed(EXPORT_HEADERS), out_dir)


def read_all_numbers(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The written table under the column names and types of `schema`; clients stay text even if all look like numbers."""
    back = {v: k for k, v in EXPORT_HEADERS.items()}
    df = spark.read.schema(StructType([StructField(EXPORT_HEADERS.get(f.name, f.name), f.dataType) for f in schema])).parquet(out_dir)
    return df.select(*[F.col(f"`{c}`").alias(back.get(c, c)) for c in df.columns]).select(*CLEAN_COLUMNS)


def clean_export_numbers(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole cleaning job: check, clean and write every client's numbers, then return the written table."""
    out_dir = new_run_dir(spark, "all_numbers")
    cleaned = cleaned_numbers(spark, base_dir, config)
    write_all_numbers(cleaned, out_dir)
    return read_all_numbers(spark, out_dir, cleaned.schema)


def monthly_skip_volume(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Numbers and distinct properties per client and skip month (null month for undated numbers)."""
    return annotated(spark, base_dir, config).groupBy("client", "skipped_month").agg(
        F.count(F.lit(1)).alias("numbers"),
        F.countDistinct("property_key").alias("properties"),
    )


def wrong_rate_by_age_tier(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wrong-number rate per tier and age bucket over clients that log wrong numbers.

    A number's own date ages it (no re-skip override). Numbers are counted per
    client first, so only those counts are shuffled and searched for clients
    that track outcomes.
    """
    numbers = annotated(spark, base_dir, config)
    bucket = age_bucket(age_days(F.col("created_at"), config.as_of))
    counts = numbers.groupBy("client", "tier", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("numbers"), F.count_if(F.col("is_wrong")).alias("wrong_numbers"))
    tracked = counts.withColumn("_tracks", F.sum("wrong_numbers").over(Window.partitionBy("client"))).where("_tracks > 0")
    return (
        tracked.groupBy("tier", "bucket")
        .agg(F.sum("numbers").alias("numbers"), F.sum("wrong_numbers").alias("wrong_numbers"))
        .withColumn("wrong_rate_pct", F.col("wrong_numbers") / F.col("numbers") * F.lit(100.0))
    )
