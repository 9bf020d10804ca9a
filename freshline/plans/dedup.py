"""Property-level queries: survivors, cohorts, dedup variants, import feed and run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.config import DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.dates import age_bucket, age_days
from freshline.functions.text import present_stripped, strip_ws
from freshline.operators.cleaning import property_key
from freshline.operators.joins import bounded_broadcast
from freshline.operators.ranking import ranked_within
from freshline.operators.survivors import (
    SURVIVOR_COLUMNS,
    dedup_label,
    property_states,
    survivors,
    with_age,
)
from freshline.plans.common import annotated, properties, states
from freshline.plans.duckdb_sql import (
    WITH_SURVIVORS,
    age_days_sql,
    bucket_sql,
    cleaned_cte,
    present_sql,
    survivors_cte,
)
from freshline.sources.storage import write_by_client
from freshline.sources.workspace import new_run_dir

# --- SQL stating each query's result over the input tables (DuckDB dialect) ---

PROPERTY_SURVIVORS_SQL = WITH_SURVIVORS + "SELECT " + ", ".join(SURVIVOR_COLUMNS) + " FROM surv"
WRONG_COHORT_SURVIVORS_SQL = WITH_SURVIVORS + (
    "SELECT client, property_key, row_id, created_at, tier, is_reskipped, bucket FROM wsurv"
)
NEWEST_SURVIVORS_SQL = (
    "WITH " + cleaned_cte() + ",\n" + survivors_cte(order="created_at DESC NULLS LAST") + "\n"
    "SELECT client, property_key, row_id, created_at, tier, is_reskipped FROM surv"
)
ID_SURVIVORS_SQL = (
    "WITH " + cleaned_cte() + f""", by_id AS (SELECT *, {present_sql('id')} AS property_id FROM cleaned),
""" + survivors_cte("by_id", partition="client, property_id") + "\n"
    "SELECT client, property_id, row_id, property_key, created_at, tier, is_reskipped FROM surv"
)
IMPORT_FEED_SQL = WITH_SURVIVORS + """, flags AS (SELECT client, bool_or(is_reskipped) AS has_reskip FROM surv GROUP BY client)
SELECT s.client, s.property_key, s.folio, s.address, s.zip, s.skipped_month AS tag
FROM surv s JOIN flags f USING (client)
WHERE NOT f.has_reskip OR (s.created_at IS NOT NULL AND s.age_days <= 365)"""
RESKIP_DETECT_SQL = WITH_SURVIVORS + (
    "SELECT client, bool_or(is_reskipped) AS has_reskip, count(*) FILTER (WHERE is_reskipped) AS reskipped_count "
    "FROM surv GROUP BY client"
)
RUN_COUNTS_SQL = WITH_SURVIVORS + """, feed AS (
  SELECT s.client, count(*) AS n FROM surv s
  JOIN (SELECT client, bool_or(is_reskipped) AS has_reskip FROM surv GROUP BY client) f USING (client)
  WHERE NOT f.has_reskip OR (s.created_at IS NOT NULL AND s.age_days <= 365) GROUP BY s.client
)
SELECT c.client, c.source_rows, c.source_rows AS clean_rows, p.properties,
  coalesce(w.n, 0) AS wrong_properties, coalesce(feed.n, 0) AS import_rows,
  CAST(CAST(round_even(p.properties / 1000.0, 0) AS BIGINT) AS VARCHAR) || 'k' AS dedup_label
FROM (SELECT client, count(*) AS source_rows FROM phone_numbers GROUP BY client) c
JOIN (SELECT client, count(*) AS properties FROM surv GROUP BY client) p USING (client)
LEFT JOIN (SELECT client, count(*) AS n FROM wsurv GROUP BY client) w USING (client)
LEFT JOIN feed USING (client)"""
RESKIP_FRESHNESS_GAIN_SQL = WITH_SURVIVORS + f"""
SELECT client, {bucket_sql(age_days_sql('created_before'))} AS bucket_before, bucket AS bucket_after, count(*) AS n
FROM surv WHERE is_reskipped GROUP BY ALL"""
DATE_RANGE_SQL = WITH_SURVIVORS + (
    "SELECT client, min(created_at) AS range_start, max(created_at) AS range_end FROM surv GROUP BY client"
)
REFRESH_CANDIDATES_SQL = WITH_SURVIVORS + """
SELECT client, property_key,
  row_number() OVER (PARTITION BY client ORDER BY created_at, row_id) AS position,
  folio, address, zip, created_at, tier, age_days,
  (client, property_key) IN (SELECT (client, property_key) FROM wsurv) AS in_wrong_cohort
FROM surv WHERE bucket = '2+ years'"""

# --- queries ---

def survivor_table(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """One overridden survivor per (client, property_key), as a DataFrame (no write)."""
    return survivors(states(spark, base_dir, config), "full").select(*SURVIVOR_COLUMNS)


def write_survivors(survivor_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the deduplicated table partitioned by client, rows in row_id order, plus a manifest.

    Range partitioning on (client, row_id) splits a large client over many
    tasks while every file stays sorted. The manifest (one JSON line per
    client: survivor count and its 'Nk' label) is computed from the written
    table, not by re-running the deduplication.
    """
    n = int(survivor_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        survivor_rows.repartitionByRange(n, "client", "row_id")
        .sortWithinPartitions("client", "row_id")
        .write.mode("errorifexists")
        .partitionBy("client")
        .parquet(f"{out_dir}/survivors")
    )
    written = survivor_rows.sparkSession.read.schema(survivor_rows.schema).parquet(f"{out_dir}/survivors")
    manifest = written.groupBy("client").agg(F.count(F.lit(1)).alias("survivors"))
    manifest.withColumn("label", dedup_label(F.col("survivors"))).coalesce(1).write.json(f"{out_dir}/manifest")
    return written.select(*survivor_rows.columns)


def property_survivors(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole dedup job: keep each property's oldest number, apply the re-skip override, write and return it."""
    return write_survivors(survivor_table(spark, base_dir, config), new_run_dir(spark, "survivors"))


def wrong_cohort_survivors(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """One survivor per property among wrong-number rows only, aged by its oldest wrong number."""
    fields = ("row_id", "created_at", "reskip_at", "skipped_month", "tier")
    rows = with_age(survivors(states(spark, base_dir, config, fields), "wrong"), config.as_of)
    return rows.select("client", "property_key", "row_id", "created_at", "tier", "is_reskipped", "bucket")


def newest_survivors(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Variant: keep each property's newest number (undated still last)."""
    fields = ("row_id", "created_at", "reskip_at", "skipped_month", "tier")
    st = property_states(annotated(spark, base_dir, config), newest=True, fields=fields)
    return survivors(st, "full").select("client", "property_key", "row_id", "created_at", "tier", "is_reskipped")


def id_survivors(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Variant: deduplicate on the trimmed property ID; rows without an ID form one group per client."""
    rows = annotated(spark, base_dir, config).withColumn("_id", strip_ws(F.col("id"))).withColumn(
        "property_id", present_stripped(F.col("_id"), config.na_tokens)
    ).drop("_id")
    fields = ("row_id", "property_key", "created_at", "reskip_at", "skipped_month", "tier")
    st = property_states(rows, keys=("client", "property_id"), fields=fields)
    return survivors(st, "full", keys=("client", "property_id")).select(
        "client", "property_id", "row_id", "property_key", "created_at", "tier", "is_reskipped"
    )


def client_reskip_flags(survivor_rows: DataFrame) -> DataFrame:
    """Per client: whether any survivor was re-skipped, and how many."""
    return survivor_rows.groupBy("client").agg(
        F.bool_or("is_reskipped").alias("has_reskip"),
        F.count_if(F.col("is_reskipped")).alias("reskipped_count"),
    )


def reskip_detect(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per client: whether any survivor carries a re-skip date, and how many do."""
    fields = ("created_at", "reskip_at", "skipped_month")
    return client_reskip_flags(survivors(states(spark, base_dir, config, fields), "full"))


def import_feed(survivor_rows: DataFrame, as_of: str) -> DataFrame:
    """Survivors eligible for re-import, as (client, property_key, folio, address, zip, tag).

    A client with any re-skipped survivor re-imports only data under one year
    old; other clients re-import everything. Pass survivors that are already
    written: they are read twice. The flag table, one row per client, is counted
    and broadcast under the usual bound, so survivors are not shuffled by client.
    """
    flags = bounded_broadcast(client_reskip_flags(survivor_rows).select("client", "has_reskip"))
    days = age_days(F.col("created_at"), as_of)
    recent = F.col("created_at").isNotNull() & (days <= 365)
    return (
        survivor_rows.join(flags, "client")
        .where(~F.col("has_reskip") | recent)
        .select("client", "property_key", "folio", "address", "zip", F.col("skipped_month").alias("tag"))
    )


FEED_HEADERS = {"folio": "FOLIO", "address": "ADDRESS", "zip": "ZIP", "tag": "Skipped Month-YYYY"}


def write_feed(feed: DataFrame, out_dir: str, na_tokens) -> DataFrame:
    """Write the feed per client under its four headers; return it read back, with the property key made anew."""
    write_by_client(feed.select("client", *FEED_HEADERS).withColumnsRenamed(FEED_HEADERS), out_dir)
    schema = "client string, " + ", ".join(f"`{header}` string" for header in FEED_HEADERS.values())
    back = feed.sparkSession.read.schema(schema).parquet(out_dir).withColumnsRenamed({v: k for k, v in FEED_HEADERS.items()})
    return back.withColumn("property_key", property_key(*[strip_ws(F.col(c)) for c in ("folio", "address", "zip")], na_tokens)).select("client", "property_key", *FEED_HEADERS)


def import_feed_export(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole import job: write the four-column re-import feed per client and return it."""
    out_dir = new_run_dir(spark, "import_feed")
    fields = ("row_id", "folio", "address", "zip", "created_at", "reskip_at", "skipped_month")
    rows = survivors(states(spark, base_dir, config, fields), "full").select(
        "client", "property_key", "folio", "address", "zip", "created_at", "skipped_month", "is_reskipped")
    rows.write.parquet(f"{out_dir}/survivors")
    written = spark.read.schema(rows.schema).parquet(f"{out_dir}/survivors")
    return write_feed(import_feed(written, config.as_of), f"{out_dir}/feed", config.na_tokens)


def run_counts(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-client row counts of a run: source, cleaned, properties, wrong properties, import rows.

    Everything comes from one aggregation over the property states: the
    import count needs only whether the client was re-skipped and how many of
    its survivors are under one year old.
    """
    view = properties(spark, base_dir, config)
    recent = F.col("full_created_at").isNotNull() & (F.col("full_age_days") <= 365)
    counts = view.groupBy("client").agg(
        F.sum("n_rows").alias("source_rows"),
        F.count(F.lit(1)).alias("properties"),
        F.count_if(F.col("in_wrong")).alias("wrong_properties"),
        F.bool_or("full_is_reskipped").alias("has_reskip"),
        F.count_if(recent).alias("recent"),
    )
    return counts.select(
        "client", "source_rows", F.col("source_rows").alias("clean_rows"), "properties", "wrong_properties",
        F.when(F.col("has_reskip"), F.col("recent")).otherwise(F.col("properties")).alias("import_rows"),
        dedup_label(F.col("properties")).alias("dedup_label"),
    )


def reskip_freshness_gain(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """How re-skip dates move surviving properties between age buckets, per client."""
    view = properties(spark, base_dir, config).where("full_is_reskipped")
    before = age_bucket(age_days(F.col("full_created_before"), config.as_of))
    return view.groupBy("client", before.alias("bucket_before"), F.col("full_bucket").alias("bucket_after")).agg(
        F.count(F.lit(1)).alias("n")
    )


def date_range(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest and latest survivor date per client, after the re-skip override."""
    return properties(spark, base_dir, config).groupBy("client").agg(
        F.min("full_created_at").alias("range_start"), F.max("full_created_at").alias("range_end")
    )


def refresh_candidate_list(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per client, every property whose data is 2+ years old, oldest first, for re-skiptracing."""
    fields = ("row_id", "folio", "address", "zip", "created_at", "reskip_at", "skipped_month", "tier")
    rows = with_age(survivors(states(spark, base_dir, config, fields), "full"), config.as_of)
    flagged = rows.where(F.col("bucket") == "2+ years").withColumnRenamed("in_wrong", "in_wrong_cohort")
    ranked = ranked_within(flagged, ["client"], [F.col("created_at"), F.col("row_id")])
    return ranked.select(
        "client", "property_key", "position", "folio", "address", "zip", "created_at", "tier", "age_days",
        "in_wrong_cohort",
    )
