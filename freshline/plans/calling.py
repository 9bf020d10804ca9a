"""What callers work from: queues to dial, wrong numbers to clean up, and whether refreshes helped.

A number is the digits of its phone text, so layouts of the same number are one.
Rows are first combined per property and number, before any join, so deliveries
that repeat rows add nothing and a property with very many rows reaches the
shuffle as its distinct numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.config import BUCKETS, DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.dates import bucket_of
from freshline.functions.text import strip_ws
from freshline.operators.joins import bounded_broadcast
from freshline.operators.ranking import ranked_within
from freshline.operators.survivors import PROPERTY_KEYS, override_columns, property_states
from freshline.plans.common import annotated
from freshline.plans.duckdb_sql import WITH_SURVIVORS, strip_sql
from freshline.sources.storage import parts_for, write_by_client, written_once
from freshline.sources.workspace import new_run_dir

DO_NOT_CALL = "do not call"

# Over how many tasks the numbers of one property are dealt at most.
PROPERTY_SHARES = 16

# --- SQL stating each query's result over the input tables (DuckDB dialect) ---

_WITH_NUMBERS = WITH_SURVIVORS + f""", numbered AS (
  SELECT *, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS number,
    lower({strip_sql('status')}) = '{DO_NOT_CALL}' AS refused
  FROM cleaned
), refusals AS (SELECT DISTINCT client, number FROM numbered WHERE refused AND number IS NOT NULL)"""

CALLING_QUEUE_SQL = _WITH_NUMBERS + """, left_over AS (
  SELECT * FROM numbered WHERE number IS NOT NULL AND (client, number) NOT IN (SELECT (client, number) FROM refusals)
    AND (client, property_key) NOT IN (SELECT (client, property_key) FROM cleaned WHERE is_wrong)
), best AS (
  SELECT *, row_number() OVER (PARTITION BY client, number ORDER BY created_at DESC NULLS LAST, row_id) AS rn FROM left_over
), counted AS (SELECT client, number, count(DISTINCT property_key) AS properties FROM left_over GROUP BY ALL)
SELECT client, number, row_number() OVER (PARTITION BY client ORDER BY created_at DESC NULLS LAST, number) AS position,
  created_at, property_key, properties
FROM best JOIN counted USING (client, number) WHERE rn = 1"""

WRONG_NUMBER_CLEANUP_SQL = _WITH_NUMBERS + """, bad AS (
  SELECT client, property_key, max(created_at) AS last_wrong, count(DISTINCT number) AS wrong_numbers
  FROM numbered WHERE is_wrong GROUP BY ALL
), others AS (
  SELECT client, property_key, number, min(created_at) AS first_seen
  FROM numbered WHERE number IS NOT NULL GROUP BY ALL HAVING NOT bool_or(is_wrong)
), recovered AS (
  SELECT o.client, o.property_key, count(*) AS n FROM others o JOIN bad USING (client, property_key)
  WHERE date_trunc('month', first_seen) > date_trunc('month', last_wrong)
    AND (o.client, o.number) NOT IN (SELECT (client, number) FROM refusals)
  GROUP BY ALL
)
SELECT b.client, b.property_key, wrong_numbers, coalesce(r.n, 0) AS recovered_numbers, w.bucket,
  CASE WHEN r.n > 0 THEN 'recycle' WHEN w.bucket IN ('1-2 years', '2+ years') THEN 'refresh' ELSE 'review' END AS action
FROM bad b JOIN wsurv w USING (client, property_key) LEFT JOIN recovered r USING (client, property_key)"""

RESKIP_LIFT_SQL = _WITH_NUMBERS + """, refreshed AS (
  SELECT client, property_key, created_at AS refreshed_at FROM surv
  WHERE is_reskipped AND client IN (SELECT client FROM cleaned WHERE is_wrong)
), outcomes AS (
  SELECT n.client, n.property_key, n.number, n.created_at < refreshed_at AS is_before,
    bool_or(n.status <> 'Unknown') AS dialed, bool_or(n.is_wrong) AS wrong
  FROM numbered n JOIN refreshed USING (client, property_key)
  WHERE n.created_at IS NOT NULL AND n.number IS NOT NULL GROUP BY ALL
), counted AS (
  SELECT client, count(*) FILTER (WHERE is_before AND dialed) AS before_dialed, count(*) FILTER (WHERE is_before AND wrong) AS before_wrong,
    count(*) FILTER (WHERE NOT is_before AND dialed) AS after_dialed, count(*) FILTER (WHERE NOT is_before AND wrong) AS after_wrong
  FROM outcomes GROUP BY ALL
), totals AS (
  SELECT client, r.n AS reskipped_properties, coalesce(before_dialed, 0) AS before_dialed, coalesce(before_wrong, 0) AS before_wrong,
    coalesce(after_dialed, 0) AS after_dialed, coalesce(after_wrong, 0) AS after_wrong
  FROM (SELECT client, count(*) AS n FROM refreshed GROUP BY ALL) r LEFT JOIN counted USING (client)
)
SELECT *, before_wrong / nullif(before_dialed, 0) * 100 AS before_wrong_pct, after_wrong / nullif(after_dialed, 0) * 100 AS after_wrong_pct,
  before_wrong / nullif(before_dialed, 0) * 100 - after_wrong / nullif(after_dialed, 0) * 100 AS lift_points
FROM totals"""

# --- queries ---


def dialled_number(phone: Column) -> Column:
    """The digits of a phone text; null when it has none."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(digits != "", digits)


def refused(status: Column) -> Column:
    """Whether a call outcome says that the number must not be called."""
    return F.coalesce(F.lower(strip_ws(status)) == DO_NOT_CALL, F.lit(False))


def with_numbers(rows: DataFrame) -> DataFrame:
    """Cleaned rows with `number` and `refused`."""
    return rows.withColumns({"number": dialled_number(F.col("phone")), "refused": refused(F.col("status"))})


def with_exclusions(pairs: DataFrame, parts: int) -> DataFrame:
    """Pairs of property and number that have a number, with `excluded`: whether the property has a wrong number.

    A property may hold a large share of all numbers, so its pairs are dealt
    over several of the `parts` tasks, and its mark goes to each of them.
    """
    share = F.pmod(F.hash("number"), F.lit(PROPERTY_SHARES)).alias("share")
    keys = [*PROPERTY_KEYS, "share"]
    wrong = pairs.where("is_wrong").select(*PROPERTY_KEYS).distinct().select(
        *PROPERTY_KEYS, F.explode(F.sequence(F.lit(0), F.lit(PROPERTY_SHARES - 1))).alias("share"), F.lit(True).alias("marked"))
    dealt = pairs.where("number is not null").select("*", share).repartition(parts, *keys)
    return dealt.join(wrong, keys, "left").withColumn("excluded", F.col("marked").isNotNull()).drop("share", "marked")


def calling_queue(rows: DataFrame) -> DataFrame:
    """Each client's distinct numbers to dial, freshest first, with their position in the queue.

    Numbers of a property that has a wrong number stay out, and so do numbers that
    anyone of the client marked as not to be called, even on a row that is left
    out itself. The date and property shown are those of the number's newest row.
    """
    pairs = written_once(
        with_numbers(rows).groupBy(*PROPERTY_KEYS, "number").agg(
            F.max(F.struct("created_at", (-F.col("row_id")).alias("first"))).alias("newest"),
            F.bool_or("is_wrong").alias("is_wrong"),
            F.bool_or("refused").alias("refused"),
        ), "number_pairs")
    parts = parts_for(pairs)
    allowed = ~F.col("excluded")
    numbers = (
        with_exclusions(pairs, parts).groupBy("client", "number")
        .agg(F.max(F.when(allowed, F.struct("newest.*", "property_key"))).alias("newest"), F.count_if(allowed).alias("properties"), F.bool_or("refused").alias("refused"))
        .where("newest is not null and not refused")
        .select("client", "number", "newest.created_at", "newest.property_key", "properties")
    )
    ranked = ranked_within(numbers, ["client"], [F.col("created_at").desc_nulls_last(), F.col("number")], num_partitions=parts)
    return ranked.select("client", "number", "position", "created_at", "property_key", "properties")


def write_queue(queue: DataFrame, out_dir: str) -> DataFrame:
    """Write the queue in a folder per client, rows and files in the order of their positions; return it read back."""
    spark = queue.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = queue.repartitionByRange(n, "client", "position").sortWithinPartitions("client", "position")
    ordered.write.partitionBy("client").parquet(out_dir)
    return spark.read.schema(queue.schema).parquet(out_dir).select(*queue.columns)


def calling_queue_export(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole calling job: write and return each client's queue of numbers to dial."""
    return write_queue(calling_queue(annotated(spark, base_dir, config)), f"{new_run_dir(spark, 'calling_queue')}/queue")


def cleanup_decisions(rows: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """(one decision per property with a wrong number, the recovered numbers to dial instead).

    A number is recovered when it first came in a later month than the property's
    last wrong number. Properties without one go to a fresh look-up once their data
    is over a year old, else their source needs a review.
    """
    created, wrong = F.col("created_at"), F.col("is_wrong")
    pairs = written_once(
        with_numbers(rows).groupBy(*PROPERTY_KEYS, "number").agg(
            F.min(created).alias("first_seen"), F.bool_or(wrong).alias("is_wrong"), F.max(F.when(wrong, created)).alias("last_wrong"),
            F.min(F.when(wrong, F.struct(created.isNull().alias("undated"), created, F.col("row_id"), F.col("reskip_at")))).alias("oldest_wrong"),
            F.bool_or("refused").alias("refused"),
        ), "number_pairs")
    properties = pairs.where("is_wrong").groupBy(*PROPERTY_KEYS).agg(
        F.max("last_wrong").alias("last_wrong"), F.min("oldest_wrong").alias("oldest_wrong"), F.count("number").alias("wrong_numbers"),
    )
    refusals = pairs.where("refused and number is not null").select("client", "number").distinct()
    month = lambda c: F.date_trunc("MONTH", F.col(c))
    recovered = written_once(
        pairs.where("number is not null and not is_wrong and first_seen is not null")
        .join(properties.select(*PROPERTY_KEYS, F.col("last_wrong").alias("bad_until")), [*PROPERTY_KEYS])
        .where(month("first_seen") > month("bad_until"))
        .join(refusals, ["client", "number"], "left_anti").select(*PROPERTY_KEYS, "number", "first_seen"), "recovered_numbers")
    counts = recovered.groupBy(*PROPERTY_KEYS).agg(F.count(F.lit(1)).alias("found"))
    aged = bucket_of(F.coalesce("oldest_wrong.reskip_at", "oldest_wrong.created_at"), as_of)
    decided = properties.join(counts, [*PROPERTY_KEYS], "left").select(
        *PROPERTY_KEYS, "wrong_numbers", F.coalesce("found", F.lit(0)).cast("long").alias("recovered_numbers"), aged.alias("bucket"),
    )
    action = F.when(F.col("recovered_numbers") > 0, "recycle").when(F.col("bucket").isin(*BUCKETS[1:]), "refresh").otherwise("review")
    return decided.withColumn("action", action), recovered


def wrong_number_cleanup(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole cleanup job: decide on every wrong-number property and write, per client, what to dial and what to look up."""
    decisions, recovered = cleanup_decisions(annotated(spark, base_dir, config), config.as_of)
    decisions = written_once(decisions, "cleanup_decisions")
    out_dir = new_run_dir(spark, "wrong_number_cleanup")
    write_by_client(recovered, f"{out_dir}/recycle")
    write_by_client(decisions.where("action = 'refresh'").select(*PROPERTY_KEYS, "bucket"), f"{out_dir}/refresh")
    return decisions


def outcome_lift(rows: DataFrame) -> DataFrame:
    """Wrong-number rates of re-skipped properties before and after their refresh, per client that logs wrong numbers.

    The rows are read twice, for the refresh dates and for the outcomes, so what both need is cleaned and written once.
    """
    dialed = (F.col("status") != "Unknown").alias("dialed")
    numbers = written_once(
        rows.select(*PROPERTY_KEYS, "row_id", "created_at", "reskip_at", "is_wrong", dialed, dialled_number(F.col("phone")).alias("number")), "dialled_numbers")
    states = property_states(numbers, fields=("created_at", "reskip_at"))
    over = override_columns(F.col("full")["v"])
    found = written_once(
        states.select(*PROPERTY_KEYS, F.when(over["is_reskipped"], over["created_at"]).alias("refreshed_at"), F.col("wrong").isNotNull().alias("has_wrong"))
        .where("has_wrong or refreshed_at is not null"), "refreshed_properties")
    logging = bounded_broadcast(found.where("has_wrong").select("client").distinct())
    refreshed = found.where("refreshed_at is not null").join(logging, "client", "left_semi").drop("has_wrong")
    outcomes = (
        numbers.where("created_at is not null and number is not null").join(refreshed, [*PROPERTY_KEYS])
        .groupBy(*PROPERTY_KEYS, "number", (F.col("created_at") < F.col("refreshed_at")).alias("is_before"))
        .agg(F.bool_or("dialed").alias("dialed"), F.bool_or("is_wrong").alias("wrong"))
    )
    counts = {f"{period}_{what}": (F.col("is_before") == (period == "before")) & F.col(what) for period in ("before", "after") for what in ("dialed", "wrong")}
    counted = outcomes.groupBy("client").agg(*[F.count_if(holds).alias(name) for name, holds in counts.items()])
    rate = lambda period: (F.try_divide(F.col(f"{period}_wrong").cast("double"), F.col(f"{period}_dialed")) * 100).alias(f"{period}_wrong_pct")
    return (
        refreshed.groupBy("client").agg(F.count(F.lit(1)).alias("reskipped_properties")).join(counted, "client", "left")
        .select("client", "reskipped_properties", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts])
        .select("client", "reskipped_properties", "before_dialed", "before_wrong", rate("before"), "after_dialed", "after_wrong", rate("after"))
        .withColumn("lift_points", F.col("before_wrong_pct") - F.col("after_wrong_pct"))
    )


def reskip_outcome_lift(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole review job: do numbers from after a re-skip turn out wrong less often than those from before?"""
    return outcome_lift(annotated(spark, base_dir, config))
