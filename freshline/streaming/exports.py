"""Structured Streaming jobs over export files as they land.

Each export file lands as Parquet in a folder of its own under a landing folder.
Three jobs consume it:

- clean_numbers_stream: stateless cleaning, appended to a Parquet file sink
  whose commit log gives exactly-once output across restarts;
- survivor_stream: keeps each property's winning number in a plain Parquet
  table, so a late, older number replaces the current survivor. Every batch is
  deduplicated, compared with the winners so far, and appends those that changed;
- the same changes move properties between the clients' age buckets, which a
  second table keeps as differences per batch.

A batch that is replayed after a stop appends the same rows again. Readers take
the best winner per property and each batch's differences once, so that
changes nothing.

A batch has costs that do not depend on its size, and survivors are compared with
all earlier winners. So a backlog is worked off in a few batches, however many files it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshline.config import DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.dates import age_bucket, age_days
from freshline.functions.tiers import TierRules
from freshline.operators.cleaning import annotate_numbers
from freshline.operators.survivors import PROPERTY_KEYS, override_columns, property_states, survivors
from freshline.sources.storage import exists, folder_bytes

RAW_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("file_id", T.LongType()),
    T.StructField("client", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("folio", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("zip", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("phone_type", T.StringType()), T.StructField("created_at", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("tags", T.StringType()), T.StructField("notes", T.StringType()),
])

STREAM_CLEAN_COLUMNS = ("row_id", "client", "created_at", "status", "is_wrong", "tier", "property_key", "skipped_month")
SURVIVOR_STREAM_COLUMNS = ("client", "property_key", "row_id", "created_at", "tier", "skipped_month", "is_reskipped")

# Fields a winning record keeps: the columns above before the override.
STATE_FIELDS = ("row_id", "created_at", "reskip_at", "skipped_month", "tier")

# About so many batches take all that has landed, unless they would give a core less than its least share.
BACKLOG_BATCHES = 8
LEAST_CORE_BYTES = 4 << 20


def batch_bytes(landed: int, cores: int) -> int:
    """Size of a micro-batch: a fixed share of what has landed, but enough to keep every core busy."""
    return max(LEAST_CORE_BYTES * cores, landed // BACKLOG_BATCHES)


def landed_numbers(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw export rows in the order in which files landed.

    A micro-batch takes whole files, `files_per_batch` of them or else `batch_bytes`.
    """
    size = batch_bytes(folder_bytes(spark, landing_dir), spark.sparkContext.defaultParallelism)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", size)
    return spark.readStream.schema(RAW_SCHEMA).option(*limit).option("recursiveFileLookup", True).parquet(landing_dir)


def clean_numbers_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, rules: TierRules,
                         config: FreshnessConfig = DEFAULT_CONFIG, files_per_batch: int | None = None) -> None:
    """Clean every landed row and append it to the all-numbers sink; runs until the landing folder is drained."""
    cleaned = annotate_numbers(landed_numbers(spark, landing_dir, files_per_batch), rules, config)
    query = (
        cleaned.select(*STREAM_CLEAN_COLUMNS).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", out_dir)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_clean_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed rows of the all-numbers sink (files of unfinished batches are not listed)."""
    return spark.read.parquet(out_dir).select(*STREAM_CLEAN_COLUMNS)


def _winners(changes: DataFrame) -> DataFrame:
    """The current winner of every property that changed: the best one it ever had."""
    return changes.groupBy(*PROPERTY_KEYS).agg(F.min("full").alias("full"))


def _bucket(winner: Column, as_of: str) -> Column:
    return F.when(winner.isNotNull(), age_bucket(age_days(override_columns(winner["v"])["created_at"], as_of)))


def apply_winners(numbers: DataFrame, batch_id: int, out_root: str, as_of: str) -> None:
    """Append the winners of a batch of cleaned numbers that are new or better, and what they change in the clients' age counts."""
    session, changes_dir = numbers.sparkSession, f"{out_root}/survivors"
    now = property_states(numbers, fields=STATE_FIELDS).select(*PROPERTY_KEYS, "full", _bucket(F.col("full"), as_of).alias("bucket"))
    if exists(session, changes_dir):
        earlier = session.read.parquet(changes_dir).where(F.col("batch") < batch_id)
        known = earlier.groupBy(*PROPERTY_KEYS).agg(F.min(F.struct("full", "bucket")).alias("before"))
        now = now.join(known, [*PROPERTY_KEYS], "left").where(F.col("before").isNull() | (F.col("full") < F.col("before.full")))
        now = now.withColumn("left_bucket", F.col("before.bucket")).drop("before")
    else:
        now = now.withColumn("left_bucket", F.lit(None).cast("string"))
    now.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(changes_dir)
    written = session.read.parquet(changes_dir).where(F.col("batch") == batch_id).select(*PROPERTY_KEYS, "bucket", "left_bucket").dropDuplicates([*PROPERTY_KEYS])
    steps = F.explode(F.array(F.struct(F.col("bucket"), F.lit(1).alias("n")), F.struct(F.col("left_bucket").alias("bucket"), F.lit(-1).alias("n"))))
    counts = written.select("client", steps.alias("s")).where("s.bucket is not null").groupBy("client", "s.bucket").agg(F.sum("s.n").alias("n"))
    counts.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(f"{out_root}/age_counts")


def survivor_stream(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str, rules: TierRules,
                    config: FreshnessConfig = DEFAULT_CONFIG, files_per_batch: int | None = None) -> None:
    """Keep survivors and per-client age counts current while export files land; runs until the landing folder is drained."""
    numbers = annotate_numbers(landed_numbers(spark, landing_dir, files_per_batch), rules, config)
    query = (
        numbers.writeStream
        .foreachBatch(lambda batch, batch_id: apply_winners(batch, batch_id, out_root, config.as_of))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_survivors(spark: SparkSession, out_root: str) -> DataFrame:
    """Current survivors, with the re-skip override applied."""
    return survivors(_winners(spark.read.parquet(f"{out_root}/survivors")), "full").select(*SURVIVOR_STREAM_COLUMNS)


def read_age_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current number of surviving properties per client and age bucket."""
    per_batch = spark.read.parquet(f"{out_root}/age_counts").groupBy("batch", "client", "bucket").agg(F.max("n").alias("n"))
    return per_batch.groupBy("client", "bucket").agg(F.sum("n").alias("n")).where("n > 0")
