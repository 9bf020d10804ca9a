"""Ingest queries: export dialects, newest exports, staging and incremental survivor upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.config import DEFAULT_CONFIG, FreshnessConfig
from freshline.operators.cleaning import annotate_numbers
from freshline.operators.joins import bounded_broadcast
from freshline.operators.survivors import PROPERTY_KEYS, merge_states, property_states, survivors
from freshline.sources.exports import (
    default_stage_root,
    file_layouts,
    latest_rows,
    newest_files,
    stage_exports,
)
from freshline.sources.tables import load_tier_rules, read_table, spread
from freshline.sources.workspace import new_run_dir

# --- SQL stating each query's result over the input tables (DuckDB dialect) ---

MIXED_DIALECT_SQL = """WITH d AS (
  SELECT file_id, client, CASE WHEN contains(header_line, ';') THEN ';' ELSE ',' END AS delimiter, header_line
  FROM export_files
), c AS (
  SELECT file_id, client, delimiter,
    list_transform(string_split(header_line, delimiter),
      lambda x: regexp_replace(x, '^[\\t\\n\\x0B\\f\\r \\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r \\x{85}\\p{Z}]+$', '', 'g')) AS columns
  FROM d
)
SELECT file_id, client, delimiter, columns, list_contains(columns, 'ID') AS has_id,
  list_filter(['FOLIO', 'ADDRESS', 'ZIP', 'NUMBER CREATED AT', 'STATUS', 'SOURCE', 'TAGS'],
    lambda h: NOT list_contains(columns, h)) AS missing_required
FROM c"""

LATEST_EXPORT_SQL = """WITH newest AS (
  SELECT client, arg_max(file_id, (exported_at, file_id)) AS file_id FROM export_files GROUP BY client
)
SELECT row_id, file_id, client, folio, address, zip, created_at, status, source, tags
FROM phone_numbers WHERE file_id IN (SELECT file_id FROM newest)"""

STAGING_SQL = """SELECT p.row_id, p.file_id, p.client, p.id, p.folio, p.address, p.zip, p.phone, p.phone_type,
  p.created_at, p.status, p.source, p.tags, p.notes, f.file_name, f.exported_at
FROM phone_numbers p LEFT JOIN export_files f USING (file_id)"""


# --- queries ---

def mixed_dialect_ingest(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each export file's delimiter and column layout, read from its first line."""
    return file_layouts(read_table(spark, base_dir, "export_files"))


def latest_export_numbers(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Only the rows of each client's newest export file."""
    rows = latest_rows(read_table(spark, base_dir, "phone_numbers"), read_table(spark, base_dir, "export_files"))
    return rows.select("row_id", "file_id", "client", "folio", "address", "zip", "created_at", "status", "source",
                       "tags")


def export_staging_refresh(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG,
                           refresh: bool = False) -> DataFrame:
    """Raw export rows staged once as a typed copy per client, reused by later runs."""
    return stage_exports(spark, base_dir, default_stage_root(spark, base_dir), refresh=refresh)


def split_latest_batch(numbers: DataFrame, export_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(earlier rows, rows of each client's newest file) of an export."""
    newest = bounded_broadcast(newest_files(export_files).select("file_id"))
    return numbers.join(newest, "file_id", "left_anti"), numbers.join(newest, "file_id", "left_semi")


def upsert_batch(batch_states: DataFrame, store_dir: str) -> DataFrame:
    """Add a batch's survivors to a stored table and return the table's survivors, one row per property.

    A batch is written as it is, so its cost follows its own size; a property that
    several batches hold is settled when the table is read. A batch that is applied
    again after a stop changes nothing.
    """
    rows = batch_states.select(*PROPERTY_KEYS, "full", "wrong")
    rows.write.mode("append").parquet(store_dir)
    return merge_states(rows.sparkSession.read.schema(rows.schema).parquet(store_dir))


def survivor_merge_upsert(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build survivors from all but each client's newest export, then upsert the newest files into them.

    The result equals deduplication over every row received.
    """
    rules = load_tier_rules(spark, base_dir, config)
    numbers = spread(read_table(spark, base_dir, "phone_numbers"), key="row_id")
    earlier, batch = split_latest_batch(numbers, read_table(spark, base_dir, "export_files"))
    store = f"{new_run_dir(spark, 'survivor_store')}/survivors"
    fields = ("row_id", "created_at", "reskip_at", "skipped_month", "tier")
    for rows in (earlier, batch):
        merged = upsert_batch(property_states(annotate_numbers(rows, rules, config), fields=fields), store)
    return survivors(merged, "full").select(
        "client", "property_key", "row_id", "created_at", "tier", "skipped_month", "is_reskipped"
    )
