"""Nested per-client metrics records: built from exports, saved as JSON lines, and read back.

A record holds a client's portfolio size, aged counts and rounded shares,
wrong-number figures, age distributions, tier-by-age maps and data range.
Records built here and stored snapshots share one typed layout, so every
book-level query runs on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshline.config import BUCKETS, DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.formatting import round_exact
from freshline.plans.common import properties
from freshline.plans.duckdb_sql import WITH_SURVIVORS
from freshline.plans.portfolio import BUCKET_COLUMNS, cohort_rows
from freshline.sources.tables import read_table
from freshline.sources.workspace import new_run_dir

COUNT_MAP = T.MapType(T.StringType(), T.LongType())
TIER_MAP = T.MapType(T.StringType(), COUNT_MAP)

# Layout of a stored metrics record body (JSON object).
BODY_SCHEMA = T.StructType([
    T.StructField("total", T.LongType()),
    T.StructField("one_plus_count", T.LongType()),
    T.StructField("one_plus_pct", T.DoubleType()),
    T.StructField("two_plus_count", T.LongType()),
    T.StructField("two_plus_pct", T.DoubleType()),
    T.StructField("age_dist", COUNT_MAP),
    T.StructField("wrong_count", T.LongType()),
    T.StructField("wrong_share_pct", T.DoubleType()),
    T.StructField("wrong_age_dist", COUNT_MAP),
    T.StructField("meta", T.StructType([
        T.StructField("generated", T.StringType()),
        T.StructField("range_start", T.StringType()),
        T.StructField("range_end", T.StringType()),
    ])),
    T.StructField("source_full", TIER_MAP),
    T.StructField("source_wrong", TIER_MAP),
    T.StructField("ext_total", T.LongType()),
])

METRIC_COLUMNS = (
    "client", "total", "one_plus_count", "one_plus_pct", "two_plus_count", "two_plus_pct", "wrong_count",
    "wrong_share_pct", "age_dist", "wrong_age_dist", "source_full", "source_wrong", "range_start", "range_end",
)

SNAPSHOT_COLUMNS = (
    "client", "total", "one_plus_count", "one_plus_pct", "two_plus_count", "two_plus_pct", "wrong_count",
    "wrong_share_pct", "ext_total", "age_dist", "wrong_age_dist", "source_full", "source_wrong",
    "generated", "range_start", "range_end",
)

_JSON_FIELDS = (
    '{"total":"BIGINT","one_plus_count":"BIGINT","one_plus_pct":"DOUBLE","two_plus_count":"BIGINT",'
    '"two_plus_pct":"DOUBLE","wrong_count":"BIGINT","wrong_share_pct":"DOUBLE","ext_total":"BIGINT",'
    '"age_dist":"MAP(VARCHAR,BIGINT)","wrong_age_dist":"MAP(VARCHAR,BIGINT)",'
    '"source_full":"MAP(VARCHAR,MAP(VARCHAR,BIGINT))","source_wrong":"MAP(VARCHAR,MAP(VARCHAR,BIGINT))",'
    '"meta":{"generated":"VARCHAR","range_start":"VARCHAR","range_end":"VARCHAR"}}'
)


def _date_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"


SNAPSHOT_SCAN_SQL = f"""WITH j AS (SELECT client, json_transform(body, '{_JSON_FIELDS}') AS b FROM metric_snapshots)
SELECT client, b.total, b.one_plus_count, b.one_plus_pct, b.two_plus_count, b.two_plus_pct, b.wrong_count,
  b.wrong_share_pct, b.ext_total, b.age_dist, b.wrong_age_dist, b.source_full, b.source_wrong,
  {_date_sql('b.meta.generated')} AS generated, {_date_sql('b.meta.range_start')} AS range_start,
  {_date_sql('b.meta.range_end')} AS range_end
FROM j"""

CLIENT_METRICS_SQL = WITH_SURVIVORS + """, rows AS (
  SELECT client, 'full' AS cohort, tier, bucket FROM surv UNION ALL SELECT client, 'wrong', tier, bucket FROM wsurv
), m AS (
  SELECT client, cohort, tier,
    count(*) FILTER (WHERE bucket = '<1 year') AS u1, count(*) FILTER (WHERE bucket = '1-2 years') AS o2,
    count(*) FILTER (WHERE bucket = '2+ years') AS tp
  FROM rows GROUP BY ALL
), maps AS (
  SELECT client,
    map_from_entries(list((tier, MAP {'<1 year': u1, '1-2 years': o2, '2+ years': tp, 'Total': u1 + o2 + tp}))
      FILTER (WHERE cohort = 'full')) AS source_full,
    coalesce(map_from_entries(list((tier, MAP {'<1 year': u1, '1-2 years': o2, '2+ years': tp, 'Total': u1 + o2 + tp}))
      FILTER (WHERE cohort = 'wrong')), MAP {}) AS source_wrong
  FROM m GROUP BY client
), f AS (
  SELECT client, count(*) AS total, count(*) FILTER (WHERE bucket = '<1 year') AS u1,
    count(*) FILTER (WHERE bucket = '1-2 years') AS o2, count(*) FILTER (WHERE bucket = '2+ years') AS tp,
    strftime(min(created_at), '%Y-%m-%d') AS range_start, strftime(max(created_at), '%Y-%m-%d') AS range_end
  FROM surv GROUP BY client
), w AS (
  SELECT client, count(*) AS wrong_count, count(*) FILTER (WHERE bucket = '<1 year') AS u1,
    count(*) FILTER (WHERE bucket = '1-2 years') AS o2, count(*) FILTER (WHERE bucket = '2+ years') AS tp
  FROM wsurv GROUP BY client
)
SELECT f.client, f.total, f.o2 + f.tp AS one_plus_count,
  CAST(printf('%.1f', CAST(f.o2 + f.tp AS DOUBLE) / f.total * 100) AS DOUBLE) AS one_plus_pct,
  f.tp AS two_plus_count, CAST(printf('%.1f', CAST(f.tp AS DOUBLE) / f.total * 100) AS DOUBLE) AS two_plus_pct,
  coalesce(w.wrong_count, 0) AS wrong_count,
  CASE WHEN w.wrong_count > 0 THEN CAST(printf('%.2f', CAST(w.wrong_count AS DOUBLE) / f.total * 100) AS DOUBLE) END AS wrong_share_pct,
  MAP {'<1 year': f.u1, '1-2 years': f.o2, '2+ years': f.tp} AS age_dist,
  CASE WHEN w.wrong_count > 0 THEN MAP {'<1 year': w.u1, '1-2 years': w.o2, '2+ years': w.tp}
       ELSE MAP {} END AS wrong_age_dist,
  maps.source_full, maps.source_wrong, f.range_start, f.range_end
FROM f LEFT JOIN w USING (client) JOIN maps USING (client)"""


def _bucket_map(u1: Column, o2: Column, tp: Column, total: Column | None = None) -> Column:
    items = [F.lit(BUCKETS[0]), u1, F.lit(BUCKETS[1]), o2, F.lit(BUCKETS[2]), tp]
    if total is not None:
        items += [F.lit("Total"), total]
    return F.create_map(*items)


def metrics_records(view: DataFrame) -> DataFrame:
    """One nested metrics record per client from the property view, in a single aggregation chain.

    Properties are counted per (client, cohort, tier) first, so the per-client
    step only combines a few dozen rows per client.
    """
    rows = cohort_rows(view)
    per_tier = rows.groupBy("client", "cohort", "tier").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("bucket") == b).alias(c) for b, c in zip(BUCKETS, BUCKET_COLUMNS)],
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    )
    u1, o2, tp = (F.col(c) for c in BUCKET_COLUMNS)
    entry = F.struct(F.col("tier"), _bucket_map(u1, o2, tp, u1 + o2 + tp))
    full, wrong = F.col("cohort") == "full", F.col("cohort") == "wrong"

    def total_of(cond: Column, c: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("long")

    per_client = per_tier.groupBy("client").agg(
        total_of(full, F.col("n")).alias("total"),
        *[total_of(full, F.col(c)).alias(c) for c in BUCKET_COLUMNS],
        total_of(wrong, F.col("n")).alias("wrong_count"),
        *[total_of(wrong, F.col(c)).alias(f"wrong_{c}") for c in BUCKET_COLUMNS],
        F.map_from_entries(F.collect_list(F.when(full, entry))).alias("source_full"),
        F.map_from_entries(F.collect_list(F.when(wrong, entry))).alias("source_wrong"),
        F.min(F.when(full, F.col("first"))).alias("first"),
        F.max(F.when(full, F.col("last"))).alias("last"),
    )
    total, wrong_n = F.col("total"), F.col("wrong_count")
    one_plus = F.col("one_to_2") + F.col("two_plus")
    has_wrong = wrong_n > 0
    empty = F.create_map().cast(COUNT_MAP)
    return per_client.select(
        "client", "total",
        one_plus.alias("one_plus_count"),
        round_exact(one_plus / total * F.lit(100.0), 1).alias("one_plus_pct"),
        F.col("two_plus").alias("two_plus_count"),
        round_exact(F.col("two_plus") / total * F.lit(100.0), 1).alias("two_plus_pct"),
        "wrong_count",
        F.when(has_wrong, round_exact(wrong_n / total * F.lit(100.0), 2)).alias("wrong_share_pct"),
        _bucket_map(*(F.col(c) for c in BUCKET_COLUMNS)).alias("age_dist"),
        F.when(has_wrong, _bucket_map(*(F.col(f"wrong_{c}") for c in BUCKET_COLUMNS))).otherwise(empty)
        .alias("wrong_age_dist"),
        "source_full",
        F.when(has_wrong, F.col("source_wrong")).otherwise(F.create_map().cast(TIER_MAP)).alias("source_wrong"),
        F.date_format("first", "yyyy-MM-dd").alias("range_start"),
        F.date_format("last", "yyyy-MM-dd").alias("range_end"),
    )


def live_metrics(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Metrics records computed from the current exports (no write)."""
    return metrics_records(properties(spark, base_dir, config))


def age_sum_flags(metrics: DataFrame) -> DataFrame:
    """Clients whose age_dist values do not add up to total (undated properties)."""
    bucket_sum = F.aggregate(F.map_values("age_dist"), F.lit(0).cast("long"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return metrics.select("client", "total", bucket_sum.alias("bucket_sum")).where(F.col("bucket_sum") != F.col("total"))


def write_metrics(metrics: DataFrame, out_dir: str, generated: str) -> DataFrame:
    """Save one JSON line per client (meta.generated = run date) and the age-sum flags; return the saved records.

    The flags are computed from the saved records, so the records are built
    from the numbers once.
    """
    meta = F.struct(F.lit(generated).alias("generated"), F.col("range_start"), F.col("range_end"))
    body = [c for c in METRIC_COLUMNS if c not in ("client", "range_start", "range_end")]
    metrics.select("client", *body, meta.alias("meta")).write.mode("errorifexists").json(f"{out_dir}/records")
    schema = T.StructType([T.StructField("client", T.StringType())] + [BODY_SCHEMA[c] for c in body]
                          + [BODY_SCHEMA["meta"]])
    saved = metrics.sparkSession.read.schema(schema).json(f"{out_dir}/records").select(
        "client", *body, F.col("meta.range_start").alias("range_start"), F.col("meta.range_end").alias("range_end")
    ).select(*METRIC_COLUMNS)
    age_sum_flags(saved).coalesce(1).write.mode("errorifexists").json(f"{out_dir}/age_sum_flags")
    return saved


def client_metrics_build(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole metrics job: build every client's record from its exports, save it as JSON lines and return it."""
    return write_metrics(live_metrics(spark, base_dir, config), new_run_dir(spark, "metrics"), config.as_of_date)


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Typed rows from stored metrics records (client, body JSON text)."""
    b = F.from_json(F.col("body"), BODY_SCHEMA)

    def as_date(c: Column) -> Column:
        return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))

    parsed = snapshots.select("client", b.alias("b"))
    return parsed.select(
        "client",
        *[F.col(f"b.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:13]],
        as_date(F.col("b.meta.generated")).alias("generated"),
        as_date(F.col("b.meta.range_start")).alias("range_start"),
        as_date(F.col("b.meta.range_end")).alias("range_end"),
    )


def snapshot_metrics_scan(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored per-client metrics records as typed rows."""
    return parse_snapshots(read_table(spark, base_dir, "metric_snapshots"))
