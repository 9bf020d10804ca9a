"""How portfolios change from one export delivery to the next, and how they will age.

The run history follows every property's survivor through all deliveries in one
pass. A delivery can only replace a survivor by an older number, so a property
has one winner per delivery that touched it; each change of winner adds one
property on the new winner's date and takes one off the old winner's date. Summed
per client and day, these changes are few, whatever the number of properties, and
the days on which dated properties grow from one age bucket into the next follow
from them. No delivery is deduplicated on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.config import DEFAULT_CONFIG, FreshnessConfig
from freshline.operators.joins import bounded_broadcast
from freshline.operators.survivors import PROPERTY_KEYS, override_columns, property_states
from freshline.plans.common import annotated, states
from freshline.plans.dedup import FEED_HEADERS
from freshline.plans.duckdb_sql import WITH_CLEANED, WITH_SURVIVORS, cleaned_cte, survivors_cte
from freshline.sources.exports import newest_files
from freshline.sources.storage import write_by_client, written_once
from freshline.sources.tables import read_table
from freshline.sources.workspace import new_run_dir

# --- SQL stating each query's result over the input tables (DuckDB dialect) ---

RUN_HISTORY_SQL = WITH_CLEANED + """, runs AS (
  SELECT *, row_number() OVER (PARTITION BY client ORDER BY exported_at, file_id) AS run_no FROM export_files
), covered AS (
  SELECT r.client, r.run_no, r.exported_at, c.property_key, c.row_id, c.created_at, c.reskip_at
  FROM runs r JOIN runs e ON e.client = r.client AND e.run_no <= r.run_no
  JOIN cleaned c ON c.client = e.client AND c.file_id = e.file_id
), winners AS (
  SELECT *, row_number() OVER (PARTITION BY client, run_no, property_key ORDER BY created_at ASC NULLS LAST, row_id) AS rn,
    count(*) OVER (PARTITION BY client, run_no, property_key) AS n_rows
  FROM covered
), aged AS (
  SELECT client, run_no, property_key, n_rows, floor(date_diff('microsecond', coalesce(reskip_at, created_at),
    CAST(CAST(exported_at AS DATE) AS TIMESTAMP)) / 86400000000.0) AS days
  FROM winners WHERE rn = 1
), firsts AS (SELECT client, run_no, count(*) AS n FROM (
  SELECT client, property_key, min(run_no) AS run_no FROM aged GROUP BY ALL) GROUP BY ALL
), counted AS (
  SELECT client, run_no, sum(n_rows) AS source_rows, count(*) AS properties,
    count(*) FILTER (WHERE days <= 365) AS under_1, count(*) FILTER (WHERE days > 365 AND days <= 730) AS one_to_2,
    count(*) FILTER (WHERE days > 730) AS two_plus, count(*) FILTER (WHERE days IS NULL) AS undated
  FROM aged GROUP BY ALL
)
SELECT r.client, r.run_no, r.file_id, r.exported_at, coalesce(source_rows, 0) AS source_rows,
  coalesce(properties, 0) AS properties, coalesce(f.n, 0) AS new_properties, coalesce(under_1, 0) AS under_1,
  coalesce(one_to_2, 0) AS one_to_2, coalesce(two_plus, 0) AS two_plus, coalesce(undated, 0) AS undated
FROM runs r LEFT JOIN counted c USING (client, run_no) LEFT JOIN firsts f USING (client, run_no)"""

FEED_DELTA_SQL = (
    "WITH " + cleaned_cte() + """, newest AS (
  SELECT client, arg_max(file_id, (exported_at, file_id)) AS newest_id FROM export_files GROUP BY client
), received AS (SELECT c.*, newest_id FROM cleaned c JOIN newest USING (client)),
""" + survivors_cte("received", "now_surv") + ",\n"
    + survivors_cte("(SELECT * FROM received WHERE file_id <> newest_id)", "before_surv") + """
SELECT n.client, n.property_key, CASE WHEN b.row_id IS NULL THEN 'new' ELSE 'retagged' END AS change,
  n.folio, n.address, n.zip, n.skipped_month AS tag, b.skipped_month AS previous_tag
FROM now_surv n LEFT JOIN before_surv b ON b.client = n.client AND b.property_key = n.property_key
WHERE b.row_id IS NULL OR b.skipped_month IS DISTINCT FROM n.skipped_month"""
)

REFRESH_FORECAST_SQL = WITH_SURVIVORS + """, months AS (
  SELECT m AS month_no, CAST(DATE '2026-06-09' + to_months(CAST(m AS INTEGER)) AS DATE) AS on_date FROM range(13) t(m)
), counted AS (
  SELECT s.client, month_no, on_date,
    floor(date_diff('microsecond', s.created_at, CAST(on_date AS TIMESTAMP)) / 86400000000.0) AS days
  FROM surv s CROSS JOIN months
), totals AS (
  SELECT client, month_no, on_date, count(*) FILTER (WHERE days <= 365) AS under_1,
    count(*) FILTER (WHERE days > 365 AND days <= 730) AS one_to_2, count(*) FILTER (WHERE days > 730) AS two_plus
  FROM counted GROUP BY ALL
)
SELECT *, two_plus - lag(two_plus, 1, 0) OVER (PARTITION BY client ORDER BY month_no) AS coming_due FROM totals"""

#: First whole days of age of the buckets after the youngest one.
SECOND_YEAR, LATER_YEARS = 366, 731

# --- queries ---


def counted_from(ts: Column) -> Column:
    """The first day at whose midnight `ts` is zero whole days old; null for null.

    The age in whole days on any other day is the plain difference of the two days.
    """
    midnight = F.date_trunc("DAY", ts).cast("timestamp_ntz")
    return F.date_add(ts.cast("date"), F.when(ts > midnight, 1).otherwise(0))


def numbered_runs(export_files: DataFrame) -> DataFrame:
    """client, run_no, file_id and exported_at of every file; a client's files are numbered from 1 as they were exported."""
    order = Window.partitionBy("client").orderBy("exported_at", "file_id")
    return export_files.select(
        "client", F.row_number().over(order).cast("long").alias("run_no"), "file_id",
        F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
    )


def run_history(numbers: DataFrame, export_files: DataFrame) -> DataFrame:
    """One row per export file: the client's portfolio as it stood after that delivery, aged on its day.

    `numbers` are cleaned numbers with reskip_at. Rows whose file is not one of
    the client's files count in no run. A window sorts a property's deliveries
    (at most one row for each) or a client's days, never raw rows.
    """
    runs = written_once(numbered_runs(export_files), "runs")
    delivered = numbers.join(bounded_broadcast(runs.select("client", "file_id", "run_no")), ["client", "file_id"])
    per_run = property_states(delivered, (*PROPERTY_KEYS, "run_no"), fields=("created_at", "reskip_at"))
    by_run = Window.partitionBy(*PROPERTY_KEYS).orderBy("run_no")
    best = per_run.select(
        *PROPERTY_KEYS, "run_no", "n_rows",
        F.min("full").over(by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("winner"),
    )
    dated = best.select(
        *PROPERTY_KEYS, "run_no", "n_rows",
        counted_from(override_columns(F.col("winner")["v"])["created_at"]).alias("day"),
    )
    moved = dated.select(
        "client", "run_no", "n_rows", "day", F.lag("day").over(by_run).alias("left_day"),
        F.lag("run_no").over(by_run).isNull().alias("is_new"),
    )
    # The change of winner as one property more on a day and one less on another.
    gained = F.struct(F.col("day"), F.lit(1).alias("n"), F.col("is_new").cast("int").alias("new"), F.col("n_rows").alias("source_rows"))
    lost = F.struct(F.col("left_day").alias("day"), F.lit(-1).alias("n"), F.lit(0).alias("new"), F.lit(0).cast("long").alias("source_rows"))
    changes = (
        moved.select("client", "run_no", F.explode(F.when(F.col("is_new"), F.array(gained)).otherwise(F.array(gained, lost))).alias("c"))
        .groupBy("client", "run_no", F.col("c.day").alias("day"))
        .agg(F.sum("c.n").alias("n"), F.sum("c.new").alias("new"), F.sum("c.source_rows").alias("source_rows"))
    )
    return _over_time(changes, runs)


def _over_time(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Running totals of the changes at every run, with properties passing into the next bucket as they age.

    A change takes effect in its own run. What it adds to a younger bucket moves on
    by itself on a later day; such a step counts before any run of that day.
    """
    placed = changes.join(bounded_broadcast(runs.select("client", "run_no", F.to_date("exported_at").alias("on_date"))), ["client", "run_no"])
    second, later = F.date_add("day", SECOND_YEAR), F.date_add("day", LATER_YEARS)
    n, none = F.col("n"), F.lit(0).cast("long")

    def step(on, run_no, under_1, one_to_2, two_plus, undated, new=none, source_rows=none):
        return F.struct(on.alias("on_date"), run_no.cast("long").alias("run_no"), under_1.alias("under_1"), one_to_2.alias("one_to_2"),
                        two_plus.alias("two_plus"), undated.alias("undated"), new.alias("new_properties"), source_rows.alias("source_rows"))

    now = F.col("on_date")
    counted = lambda holds: F.when(holds, n).otherwise(none)
    arrival = step(now, F.col("run_no"), counted(now < second), counted((now >= second) & (now < later)), counted(now >= later),
                   counted(F.col("day").isNull()), F.col("new"), F.col("source_rows"))
    ageing = F.array(
        F.when(now < second, step(second, none, -n, n, none, none)),
        F.when(now < later, step(later, none, none, -n, n, none)),
    )
    steps = placed.select("client", F.explode(F.array_compact(F.concat(F.array(arrival), ageing))).alias("s")).select("client", "s.*")
    marks = runs.select("client", F.to_date("exported_at").alias("on_date"), "run_no", "file_id", "exported_at")
    days = (
        steps.unionByName(marks, allowMissingColumns=True).groupBy("client", "on_date", "run_no")
        .agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("under_1", "one_to_2", "two_plus", "undated", "new_properties", "source_rows")],
             F.max("file_id").alias("file_id"), F.max("exported_at").alias("exported_at"))
    )
    so_far = Window.partitionBy("client").orderBy("on_date", "run_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(c).over(so_far)
    return days.select(
        "client", "run_no", "file_id", "exported_at", total("source_rows").alias("source_rows"),
        (total("under_1") + total("one_to_2") + total("two_plus") + total("undated")).alias("properties"), "new_properties",
        *[total(c).alias(c) for c in ("under_1", "one_to_2", "two_plus", "undated")],
    ).where("file_id is not null")


def portfolio_run_history(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole history job: how each client's portfolio grew and aged from one export delivery to the next."""
    return run_history(annotated(spark, base_dir, config), read_table(spark, base_dir, "export_files"))


def feed_delta(numbers: DataFrame, export_files: DataFrame) -> DataFrame:
    """Properties that are new, or carry another month tag, since the client's previous delivery.

    Both survivors of a property, over all rows and over the rows outside the
    newest file, come from one aggregation.
    """
    newest = bounded_broadcast(newest_files(export_files).withColumnRenamed("file_id", "newest_id"))
    fields = ("folio", "address", "zip", "created_at", "reskip_at", "skipped_month")
    # The second cohort of property_states, elsewhere the wrong numbers, is here what was known before.
    known = numbers.join(newest, "client").withColumn("is_wrong", ~F.col("file_id").eqNullSafe(F.col("newest_id")))
    both = property_states(known, fields=fields)
    now, before = F.col("full")["v"], F.col("wrong")["v"]
    tag = override_columns(now)["skipped_month"]
    previous = F.when(F.col("wrong").isNotNull(), override_columns(before)["skipped_month"])
    return both.select(
        *PROPERTY_KEYS, F.when(F.col("wrong").isNull(), "new").otherwise("retagged").alias("change"),
        now["folio"].alias("folio"), now["address"].alias("address"), now["zip"].alias("zip"),
        tag.alias("tag"), previous.alias("previous_tag"),
    ).where((F.col("change") == "new") | ~F.col("tag").eqNullSafe(F.col("previous_tag")))


def import_feed_delta(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole re-import job: write each client's feed of changed properties only, and return the changes."""
    delta = written_once(feed_delta(annotated(spark, base_dir, config), read_table(spark, base_dir, "export_files")), "feed_delta")
    write_by_client(delta.select("client", *FEED_HEADERS).withColumnsRenamed(FEED_HEADERS), f"{new_run_dir(spark, 'import_feed_delta')}/feed")
    return delta


def refresh_forecast(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG, months: int = 12) -> DataFrame:
    """Per client and month ahead: survivors by age bucket if nothing is refreshed, and how many come due."""
    created = override_columns(F.col("full")["v"])["created_at"]
    by_day = (
        states(spark, base_dir, config, ("created_at", "reskip_at")).groupBy("client", counted_from(created).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month_no")
    on_date = F.add_months(F.lit(config.as_of_date).cast("date"), F.col("month_no"))
    days = F.date_diff("on_date", "day")
    sum_where = lambda holds: F.coalesce(F.sum(F.when(holds, F.col("n"))), F.lit(0).cast("long"))
    counted = by_day.select("client", "day", "n", ahead).withColumn("on_date", on_date).groupBy("client", "month_no", "on_date").agg(
        sum_where(days < SECOND_YEAR).alias("under_1"),
        sum_where((days >= SECOND_YEAR) & (days < LATER_YEARS)).alias("one_to_2"),
        sum_where(days >= LATER_YEARS).alias("two_plus"),
    )
    before = F.lag("two_plus", 1, 0).over(Window.partitionBy("client").orderBy("month_no"))
    return counted.select("client", F.col("month_no").cast("long").alias("month_no"), "on_date", "under_1", "one_to_2", "two_plus",
                          (F.col("two_plus") - before).alias("coming_due"))
