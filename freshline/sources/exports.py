"""Export files: dialect detection, newest-file selection, CSV ingest and staging."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshline.config import REQUIRED_HEADERS
from freshline.functions.text import strip_ws
from freshline.operators.joins import bounded_broadcast
from freshline.sources import storage
from freshline.sources.tables import read_table
from freshline.sources.workspace import output_root

# snake_case name of every known export header.
HEADER_NAMES = {
    "ID": "id", "FOLIO": "folio", "ADDRESS": "address", "ZIP": "zip", "PHONE": "phone",
    "PHONE TYPE": "phone_type", "NUMBER CREATED AT": "created_at", "STATUS": "status",
    "SOURCE": "source", "TAGS": "tags", "NOTES": "notes",
}

RAW_COLUMNS = ("row_id", "file_id", "client", "id", "folio", "address", "zip", "phone", "phone_type",
               "created_at", "status", "source", "tags", "notes")


def delimiter_of(header_line: Column) -> Column:
    """';' when the first line contains one anywhere, else ','."""
    return F.when(header_line.contains(";"), F.lit(";")).otherwise(F.lit(","))


def header_columns(header_line: Column) -> Column:
    """Header names split on the detected delimiter, each stripped, in file order."""
    parts = F.when(header_line.contains(";"), F.split(header_line, ";")).otherwise(F.split(header_line, ","))
    return F.transform(parts, lambda x: strip_ws(x))


def file_layouts(export_files: DataFrame) -> DataFrame:
    """Delimiter, column names, ID presence and missing required headers of each export file."""
    cols = header_columns(F.col("header_line"))
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return export_files.select(
        "file_id", "client", delimiter_of(F.col("header_line")).alias("delimiter"), cols.alias("columns"),
    ).select(
        "file_id", "client", "delimiter", "columns",
        F.array_contains("columns", "ID").alias("has_id"),
        F.filter(required, lambda h: ~F.array_contains(F.col("columns"), h)).alias("missing_required"),
    )


def newest_files(export_files: DataFrame) -> DataFrame:
    """The newest export file of each client: greatest exported_at, ties to the greater file_id."""
    order = F.struct(F.col("exported_at"), F.col("file_id"))
    return export_files.groupBy("client").agg(F.max_by("file_id", order).alias("file_id"))


def latest_rows(numbers: DataFrame, export_files: DataFrame) -> DataFrame:
    """Rows of each client's newest export file only.

    The newest-file table has one row per client and comes from the small
    export_files table, so it is counted and, under the broadcast bound,
    broadcast to the number rows, which are then filtered without a shuffle.
    """
    newest = bounded_broadcast(newest_files(export_files).select("file_id"))
    return numbers.join(newest, "file_id", "left_semi")


def stage_key(base_dir: str) -> str:
    return hashlib.sha1(base_dir.encode()).hexdigest()[:16]


def staged_rows(numbers: DataFrame, export_files: DataFrame) -> DataFrame:
    """Raw rows with their export file's name and export time (null when the file is unknown)."""
    files = export_files.select("file_id", "file_name", F.col("exported_at").cast(T.TimestampNTZType()).alias("exported_at"))
    return numbers.join(files, "file_id", "left").select(*RAW_COLUMNS, "file_name", "exported_at")


def stage_exports(spark: SparkSession, base_dir: str, stage_root: str, refresh: bool = False) -> DataFrame:
    """Typed columnar copy of the raw export, partitioned by client, built once and reused.

    An existing committed build is reused unless refresh is asked. A build
    stopped part-way has no _SUCCESS marker and is ignored; the next run
    writes a fresh build beside it, so no row is lost or duplicated.
    """
    root = stage_root.rstrip("/")
    rows = staged_rows(read_table(spark, base_dir, "phone_numbers"), read_table(spark, base_dir, "export_files"))
    out_cols = (*RAW_COLUMNS, "file_name", "exported_at")
    if not refresh:
        for name in reversed(storage.child_dirs(spark, root)):
            path = f"{root}/{name}"
            if name.startswith("attempt-") and storage.committed(spark, path):
                return spark.read.schema(rows.schema).parquet(path).select(*out_cols)
    path = f"{root}/{storage.new_attempt_name()}"
    storage.write_by_client(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*out_cols)


def default_stage_root(spark: SparkSession, base_dir: str) -> str:
    return f"{output_root(spark)}/freshline/stage/{stage_key(base_dir)}"
