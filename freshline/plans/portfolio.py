"""Per-client portfolio figures over the property view.

All queries read one row per property (both cohorts side by side, see
plans.common.property_view) and aggregate per client, so the only large
shuffle is the deduplication itself; everything after it works on partial
aggregates with one row per client, cohort, tier or bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.config import BUCKETS, DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.formatting import pct, pct_or_zero, round_exact
from freshline.plans.common import annotated, properties
from freshline.plans.duckdb_sql import WITH_SURVIVORS
from freshline.sources.tables import load_tier_rules

BUCKET_COLUMNS = ("under_1", "one_to_2", "two_plus")

# --- SQL stating each query's result over the input tables (DuckDB dialect) ---

_COHORT_ROWS = """, cohort_rows AS (
  SELECT client, property_key, 'full' AS cohort, tier, bucket, status FROM surv
  UNION ALL SELECT client, property_key, 'wrong', tier, bucket, status FROM wsurv
), matrix AS (
  SELECT client, cohort, tier,
    count(*) FILTER (WHERE bucket = '<1 year') AS under_1,
    count(*) FILTER (WHERE bucket = '1-2 years') AS one_to_2,
    count(*) FILTER (WHERE bucket = '2+ years') AS two_plus,
    count(*) FILTER (WHERE bucket <> 'Unknown') AS total
  FROM cohort_rows GROUP BY ALL
)"""

SOURCE_AGE_MATRIX_SQL = WITH_SURVIVORS + _COHORT_ROWS + """
SELECT *, CAST(row_number() OVER (PARTITION BY client, cohort ORDER BY total DESC, tier) AS INT) AS tier_rank
FROM matrix"""

MATRIX_MARGINS_SQL = WITH_SURVIVORS + _COHORT_ROWS + """
SELECT client, cohort, tier, false AS is_total, under_1, one_to_2, two_plus, total FROM matrix
UNION ALL
SELECT client, cohort, 'Total', true, sum(under_1), sum(one_to_2), sum(two_plus), sum(total) FROM matrix GROUP BY ALL"""

AGE_DISTRIBUTION_SQL = WITH_SURVIVORS + _COHORT_ROWS + """, grid AS (
  SELECT c.client, k.cohort, b.bucket, b.bucket_no
  FROM (SELECT DISTINCT client FROM phone_numbers) c
  CROSS JOIN (VALUES ('full'), ('wrong')) k(cohort)
  CROSS JOIN (VALUES ('<1 year', 1), ('1-2 years', 2), ('2+ years', 3)) b(bucket, bucket_no)
), counted AS (
  SELECT g.client, g.cohort, g.bucket, CAST(g.bucket_no AS INT) AS bucket_no,
    (SELECT count(*) FROM cohort_rows r WHERE r.client = g.client AND r.cohort = g.cohort AND r.bucket = g.bucket) AS n
  FROM grid g
)
SELECT *, CASE WHEN sum(n) OVER (PARTITION BY client, cohort) = 0 THEN 0.0
  ELSE n * 100.0 / sum(n) OVER (PARTITION BY client, cohort) END AS share_pct
FROM counted"""

STATUS_DISTRIBUTION_SQL = WITH_SURVIVORS + _COHORT_ROWS + """, s AS (
  SELECT client, cohort, status, count(*) AS n FROM cohort_rows GROUP BY ALL
)
SELECT client, cohort, status, n, n * 100.0 / sum(n) OVER (PARTITION BY client, cohort) AS share_pct,
  CAST(row_number() OVER (PARTITION BY client, cohort ORDER BY n DESC, status) AS INT) AS status_rank
FROM s"""

PORTFOLIO_SUMMARY_SQL = WITH_SURVIVORS + """, f AS (
  SELECT client, count(*) AS total,
    count(*) FILTER (WHERE bucket = '<1 year') AS under_1,
    count(*) FILTER (WHERE bucket IN ('1-2 years', '2+ years')) AS one_plus,
    count(*) FILTER (WHERE bucket = '2+ years') AS two_plus
  FROM surv GROUP BY client
), w AS (SELECT client, count(*) AS wrong_count FROM wsurv GROUP BY client)
SELECT client, total, under_1, under_1 * 100.0 / total AS under_1_pct, one_plus, one_plus * 100.0 / total AS one_plus_pct,
  two_plus, two_plus * 100.0 / total AS two_plus_pct, coalesce(wrong_count, 0) AS wrong_count,
  coalesce(wrong_count, 0) * 100.0 / total AS wrong_rate_pct
FROM f LEFT JOIN w USING (client)"""

WRONG_SUMMARY_SQL = WITH_SURVIVORS + """, f AS (SELECT client, count(*) AS total FROM surv GROUP BY client),
w AS (
  SELECT client, count(*) AS wrong_count,
    count(*) FILTER (WHERE bucket = '<1 year') AS recent,
    count(*) FILTER (WHERE bucket IN ('1-2 years', '2+ years')) AS one_plus,
    count(*) FILTER (WHERE bucket = '2+ years') AS two_plus
  FROM wsurv GROUP BY client
)
SELECT client, coalesce(wrong_count, 0) AS wrong_count,
  CASE WHEN wrong_count > 0 THEN CAST(printf('%.2f', CAST(wrong_count AS DOUBLE) / total * 100) AS DOUBLE) END AS portfolio_share_pct,
  coalesce(recent, 0) AS recent, coalesce(one_plus, 0) AS one_plus,
  CASE WHEN wrong_count > 0 THEN one_plus * 100.0 / wrong_count END AS one_plus_pct,
  coalesce(two_plus, 0) AS two_plus,
  CASE WHEN wrong_count > 0 THEN two_plus * 100.0 / wrong_count END AS two_plus_pct
FROM f LEFT JOIN w USING (client)"""

TIER_INSIGHTS_SQL = WITH_SURVIVORS + _COHORT_ROWS + """, sizes AS (
  SELECT client, count(*) FILTER (WHERE cohort = 'full') AS full_n, count(*) FILTER (WHERE cohort = 'wrong') AS wrong_n
  FROM cohort_rows GROUP BY client
), m AS (
  SELECT client,
    coalesce(sum(total) FILTER (WHERE cohort = 'full' AND tier = 'T1'), 0) AS t1_count,
    coalesce(sum(two_plus) FILTER (WHERE cohort = 'full' AND tier = 'T1'), 0) AS t1_two_plus,
    coalesce(sum(total) FILTER (WHERE cohort = 'full' AND tier = 'T6'), 0) AS t6_count,
    coalesce(sum(total) FILTER (WHERE cohort = 'full' AND tier = 'T8'), 0) AS t8_count,
    coalesce(sum(total) FILTER (WHERE cohort = 'wrong' AND tier = 'T1'), 0) AS wrong_t1_count
  FROM matrix GROUP BY client
)
SELECT client, CAST(t1_count AS BIGINT) AS t1_count, t1_count * 100.0 / full_n AS t1_share_pct,
  CAST(t1_two_plus AS BIGINT) AS t1_two_plus, CAST(t6_count AS BIGINT) AS t6_count,
  CAST(t8_count AS BIGINT) AS t8_count, CAST(wrong_t1_count AS BIGINT) AS wrong_t1_count,
  CASE WHEN wrong_n > 0 THEN wrong_t1_count * 100.0 / wrong_n END AS wrong_t1_share_pct
FROM sizes JOIN m USING (client)"""

LAUNCH_PHRASE_SQL = WITH_SURVIVORS + """, items AS (
  SELECT DISTINCT s.client, s.tier, f.floor_date FROM surv s JOIN tier_floors f ON f.tier = s.tier
), listed AS (
  SELECT client, list(tier || ' in ' || strftime(floor_date, '%B %Y') ORDER BY floor_date, tier) AS parts
  FROM items GROUP BY client
)
SELECT c.client, CASE
    WHEN parts IS NULL THEN ''
    WHEN len(parts) = 1 THEN parts[1]
    ELSE array_to_string(parts[1:len(parts) - 1], ', ') || ' and ' || parts[len(parts)] END AS phrase
FROM (SELECT DISTINCT client FROM phone_numbers) c LEFT JOIN listed USING (client)"""

ACTIVE_PORTFOLIO_SQL = WITH_SURVIVORS + """, active AS (
  SELECT * FROM surv WHERE (client, property_key) NOT IN (SELECT (client, property_key) FROM wsurv)
), und AS (SELECT client, count(*) FILTER (WHERE bucket = 'Unknown') AS undated FROM active GROUP BY client)
SELECT c.client, b.bucket,
  (SELECT count(*) FROM active a WHERE a.client = c.client AND a.bucket = b.bucket) AS n,
  coalesce(u.undated, 0) AS undated
FROM (SELECT DISTINCT client FROM phone_numbers) c
CROSS JOIN (VALUES ('<1 year'), ('1-2 years'), ('2+ years')) b(bucket)
LEFT JOIN und u ON u.client = c.client"""

COHORT_RECONCILIATION_SQL = WITH_SURVIVORS + """, tagged AS (
  SELECT client, bucket, (client, property_key) IN (SELECT (client, property_key) FROM wsurv) AS is_w FROM surv
), grid AS (
  SELECT c.client, b.bucket FROM (SELECT DISTINCT client FROM phone_numbers) c
  CROSS JOIN (VALUES ('<1 year'), ('1-2 years'), ('2+ years'), ('Unknown'), ('Total')) b(bucket)
)
SELECT g.client, g.bucket,
  (SELECT count(*) FROM tagged t WHERE t.client = g.client AND (g.bucket = 'Total' OR t.bucket = g.bucket) AND NOT t.is_w) AS active,
  (SELECT count(*) FROM tagged t WHERE t.client = g.client AND (g.bucket = 'Total' OR t.bucket = g.bucket) AND t.is_w) AS wrong,
  (SELECT count(*) FROM tagged t WHERE t.client = g.client AND (g.bucket = 'Total' OR t.bucket = g.bucket)) AS total
FROM grid g"""

WRONG_FROM_TAGS_SQL = WITH_SURVIVORS + """, tagged AS (
  SELECT client, count(DISTINCT property_key) AS tagged_wrong FROM cleaned
  WHERE is_wrong OR contains(lower(tags), 'wrong_number') GROUP BY client
), f AS (SELECT client, count(*) AS total FROM surv GROUP BY client),
w AS (SELECT client, count(*) AS status_wrong FROM wsurv GROUP BY client)
SELECT client, coalesce(status_wrong, 0) AS status_wrong, coalesce(tagged_wrong, 0) AS tagged_wrong,
  coalesce(tagged_wrong, 0) * 100.0 / total AS tagged_wrong_pct
FROM f LEFT JOIN w USING (client) LEFT JOIN tagged USING (client)"""

TIER_WRONG_RATE_SQL = WITH_SURVIVORS + """, per AS (
  SELECT client, tier, count(*) AS properties,
    count(*) FILTER (WHERE (client, property_key) IN (SELECT (client, property_key) FROM wsurv)) AS wrong_properties
  FROM surv GROUP BY ALL
), tracked AS (
  SELECT * FROM per QUALIFY sum(wrong_properties) OVER (PARTITION BY client) > 0
)
SELECT client, tier, properties, wrong_properties,
  CAST(wrong_properties AS DOUBLE) / properties * 100 AS wrong_rate_pct,
  CAST(row_number() OVER (PARTITION BY client
    ORDER BY CAST(wrong_properties AS DOUBLE) / properties * 100 DESC, tier) AS INT) AS rate_rank
FROM tracked"""

FRESHNESS_TREND_SQL = WITH_SURVIVORS + """, m AS (
  SELECT client, make_date(year(created_at), month(created_at), 1) AS month, count(*) AS n
  FROM surv WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT client, month, n,
  n * 100.0 / sum(n) OVER (PARTITION BY client) AS share_pct,
  sum(n) OVER (PARTITION BY client ORDER BY month) * 100.0 / sum(n) OVER (PARTITION BY client) AS cumulative_pct
FROM m"""


# --- building blocks ---

def cohort_rows(view: DataFrame) -> DataFrame:
    """Two rows per property with a wrong-number survivor, one otherwise.

    Columns: client, property_key, cohort ('full' or 'wrong'), tier, bucket, status, created_at.
    """
    def rec(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("cohort"),
            F.col(f"{name}_tier").alias("tier"),
            F.col(f"{name}_bucket").alias("bucket"),
            F.col(f"{name}_status").alias("status"),
            F.col(f"{name}_created_at").alias("created_at"),
        )

    both = F.array(rec("full"), F.when(F.col("in_wrong"), rec("wrong")))
    return view.select("client", "property_key", F.explode(F.filter(both, lambda x: x.isNotNull())).alias("r")).select(
        "client", "property_key", "r.*"
    )


def bucket_counts(bucket: Column) -> list[Column]:
    return [F.count_if(bucket == b).alias(n) for b, n in zip(BUCKETS, BUCKET_COLUMNS)]


def tier_matrix(view: DataFrame) -> DataFrame:
    """Counts per (client, cohort, tier) and bucket; total leaves undated properties out."""
    rows = cohort_rows(view)
    return rows.groupBy("client", "cohort", "tier").agg(*bucket_counts(F.col("bucket"))).withColumn(
        "total", F.col("under_1") + F.col("one_to_2") + F.col("two_plus")
    )


def client_figures(view: DataFrame) -> DataFrame:
    """One row per client with full- and wrong-cohort sizes and bucket counts."""
    fb, wb = F.col("full_bucket"), F.col("wrong_bucket")
    return view.groupBy("client").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(fb == b).alias(n) for b, n in zip(BUCKETS, BUCKET_COLUMNS)],
        F.count_if(F.col("in_wrong")).alias("wrong_count"),
        *[F.count_if(wb == b).alias(f"wrong_{n}") for b, n in zip(BUCKETS, BUCKET_COLUMNS)],
        F.min("full_created_at").alias("range_start"),
        F.max("full_created_at").alias("range_end"),
    )


# --- queries ---

def source_age_matrix(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Properties per client, cohort, tier and age bucket, tiers ranked by total."""
    m = tier_matrix(properties(spark, base_dir, config))
    w = Window.partitionBy("client", "cohort").orderBy(F.desc("total"), F.asc("tier"))
    return m.withColumn("tier_rank", F.row_number().over(w).cast("int"))


def matrix_margins(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The tier-by-age matrix with a 'Total' margin row per client and cohort (one rollup)."""
    rows = cohort_rows(properties(spark, base_dir, config))
    rolled = (
        rows.rollup("client", "cohort", "tier")
        .agg(*bucket_counts(F.col("bucket")), F.grouping_id().alias("_level"))
        .where(F.col("_level") <= 1)
    )
    return rolled.select(
        "client", "cohort",
        F.when(F.col("_level") == 1, F.lit("Total")).otherwise(F.col("tier")).alias("tier"),
        (F.col("_level") == 1).alias("is_total"),
        *BUCKET_COLUMNS,
        (F.col("under_1") + F.col("one_to_2") + F.col("two_plus")).alias("total"),
    )


def age_distribution(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Three bucket rows per client and cohort with each bucket's share of dated properties."""
    fig = client_figures(properties(spark, base_dir, config))
    entries = []
    for cohort, prefix in (("full", ""), ("wrong", "wrong_")):
        for no, (b, n) in enumerate(zip(BUCKETS, BUCKET_COLUMNS), start=1):
            entries.append(F.struct(F.lit(cohort).alias("cohort"), F.lit(b).alias("bucket"),
                                    F.lit(no).alias("bucket_no"), F.col(prefix + n).alias("n"),
                                    (F.col(prefix + "under_1") + F.col(prefix + "one_to_2")
                                     + F.col(prefix + "two_plus")).alias("dated")))
    rows = fig.select("client", F.explode(F.array(*entries)).alias("r")).select("client", "r.*")
    return rows.select(
        "client", "cohort", "bucket", "bucket_no", "n", pct_or_zero(F.col("n"), F.col("dated")).alias("share_pct")
    )


def status_distribution(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Surviving properties per call status and cohort, with shares and ranks."""
    counts = cohort_rows(properties(spark, base_dir, config)).groupBy("client", "cohort", "status").agg(
        F.count(F.lit(1)).alias("n")
    )
    size = Window.partitionBy("client", "cohort")
    rank = size.orderBy(F.desc("n"), F.asc("status"))
    return counts.select(
        "client", "cohort", "status", "n",
        (F.col("n") / F.sum("n").over(size) * F.lit(100.0)).alias("share_pct"),
        F.row_number().over(rank).cast("int").alias("status_rank"),
    )


def portfolio_summary(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headline figures per client: size, aged counts and shares, wrong-number count and rate."""
    f = client_figures(properties(spark, base_dir, config))
    one_plus = F.col("one_to_2") + F.col("two_plus")
    return f.select(
        "client", "total",
        "under_1", pct(F.col("under_1"), F.col("total")).alias("under_1_pct"),
        one_plus.alias("one_plus"), pct(one_plus, F.col("total")).alias("one_plus_pct"),
        "two_plus", pct(F.col("two_plus"), F.col("total")).alias("two_plus_pct"),
        "wrong_count", pct(F.col("wrong_count"), F.col("total")).alias("wrong_rate_pct"),
    )


def wrong_summary(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The wrong-number cohort per client: size, share of portfolio and age mix."""
    f = client_figures(properties(spark, base_dir, config))
    w = F.col("wrong_count")
    one_plus = F.col("wrong_one_to_2") + F.col("wrong_two_plus")
    has = w > 0
    return f.select(
        "client", "wrong_count",
        F.when(has, round_exact(pct(w, F.col("total")), 2)).alias("portfolio_share_pct"),
        F.col("wrong_under_1").alias("recent"),
        one_plus.alias("one_plus"), F.when(has, pct(one_plus, w)).alias("one_plus_pct"),
        F.col("wrong_two_plus").alias("two_plus"), F.when(has, pct(F.col("wrong_two_plus"), w)).alias("two_plus_pct"),
    )


def tier_insights(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tier figures quoted in each client's findings."""
    rows = cohort_rows(properties(spark, base_dir, config))
    dated = F.col("bucket") != "Unknown"
    full, wrong = F.col("cohort") == "full", F.col("cohort") == "wrong"

    def n(cond: Column) -> Column:
        return F.count_if(cond)

    agg = rows.groupBy("client").agg(
        n(full).alias("full_n"), n(wrong).alias("wrong_n"),
        n(full & (F.col("tier") == "T1") & dated).alias("t1_count"),
        n(full & (F.col("tier") == "T1") & (F.col("bucket") == "2+ years")).alias("t1_two_plus"),
        n(full & (F.col("tier") == "T6") & dated).alias("t6_count"),
        n(full & (F.col("tier") == "T8") & dated).alias("t8_count"),
        n(wrong & (F.col("tier") == "T1") & dated).alias("wrong_t1_count"),
    )
    return agg.select(
        "client", "t1_count", pct(F.col("t1_count"), F.col("full_n")).alias("t1_share_pct"),
        "t1_two_plus", "t6_count", "t8_count", "wrong_t1_count",
        pct(F.col("wrong_t1_count"), F.col("wrong_n")).alias("wrong_t1_share_pct"),
    )


def launch_phrase(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per client, the newer tiers among its survivors with their launch months, as 'a, b and c'."""
    rules = load_tier_rules(spark, base_dir, config)
    view = properties(spark, base_dir, config)
    floors = rules.floor_map()
    floor = F.try_element_at(floors, F.col("full_tier"))
    item = F.when(floor.isNotNull(), F.struct(floor.alias("floor"), F.col("full_tier").alias("tier")))
    per_client = view.groupBy("client").agg(F.array_sort(F.collect_set(item)).alias("items"))
    parts = F.transform(
        F.col("items"), lambda x: F.concat(x["tier"], F.lit(" in "), F.date_format(x["floor"], "MMMM yyyy"))
    )
    size = F.size(parts)
    phrase = (
        F.when(size == 0, F.lit(""))
        .when(size == 1, F.element_at(parts, 1))
        .otherwise(F.concat(F.array_join(F.slice(parts, 1, size - 1), ", "), F.lit(" and "), F.element_at(parts, -1)))
    )
    return per_client.select("client", phrase.alias("phrase"))


def active_portfolio(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Variant: age mix of properties that carry no wrong number, plus their undated count."""
    view = properties(spark, base_dir, config)
    active = ~F.col("in_wrong")
    per = view.groupBy("client").agg(
        *[F.count_if(active & (F.col("full_bucket") == b)).alias(n) for b, n in zip(BUCKETS, BUCKET_COLUMNS)],
        F.count_if(active & (F.col("full_bucket") == "Unknown")).alias("undated"),
    )
    entries = [F.struct(F.lit(b).alias("bucket"), F.col(n).alias("n")) for b, n in zip(BUCKETS, BUCKET_COLUMNS)]
    return per.select("client", F.explode(F.array(*entries)).alias("r"), "undated").select(
        "client", "r.bucket", "r.n", "undated"
    )


def cohort_reconciliation(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Variant: every bucket split into active and wrong-number properties, aged once by the survivor."""
    view = properties(spark, base_dir, config)
    names = (*BUCKETS, "Unknown")
    aggs = []
    for i, b in enumerate(names):
        in_b = F.col("full_bucket") == b
        aggs += [F.count_if(in_b & ~F.col("in_wrong")).alias(f"a{i}"), F.count_if(in_b & F.col("in_wrong")).alias(f"w{i}")]
    per = view.groupBy("client").agg(*aggs)
    entries = [F.struct(F.lit(b).alias("bucket"), F.col(f"a{i}").alias("active"), F.col(f"w{i}").alias("wrong"))
               for i, b in enumerate(names)]
    total_a = sum((F.col(f"a{i}") for i in range(len(names))), F.lit(0))
    total_w = sum((F.col(f"w{i}") for i in range(len(names))), F.lit(0))
    entries.append(F.struct(F.lit("Total").alias("bucket"), total_a.cast("long").alias("active"),
                            total_w.cast("long").alias("wrong")))
    return per.select("client", F.explode(F.array(*entries)).alias("r")).select(
        "client", "r.bucket", "r.active", "r.wrong", (F.col("r.active") + F.col("r.wrong")).alias("total")
    )


def wrong_from_tags(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Variant: compare the status-based wrong cohort with one that also counts 'wrong_number' tags."""
    numbers = annotated(spark, base_dir, config)
    tag_wrong = F.col("is_wrong") | F.coalesce(F.lower(F.col("tags")).contains("wrong_number"), F.lit(False))
    per_property = numbers.groupBy("client", "property_key").agg(
        F.bool_or("is_wrong").alias("status_wrong"), F.bool_or(tag_wrong).alias("tag_wrong")
    )
    per = per_property.groupBy("client").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status_wrong")).alias("status_wrong"),
        F.count_if(F.col("tag_wrong")).alias("tagged_wrong"),
    )
    return per.select("client", "status_wrong", "tagged_wrong",
                      pct(F.col("tagged_wrong"), F.col("total")).alias("tagged_wrong_pct"))


def tier_wrong_rate_by_client(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each tier's properties that carry a wrong number, per client that logs call outcomes.

    A property counts under the tier of its surviving number. Tiers are ranked
    within the client by that share, highest first, so the provider batches
    that send callers to wrong numbers most often come first. Clients with no
    wrong number at all do not track outcomes and are left out.
    """
    view = properties(spark, base_dir, config)
    per = view.groupBy("client", F.col("full_tier").alias("tier")).agg(
        F.count(F.lit(1)).alias("properties"), F.count_if(F.col("in_wrong")).alias("wrong_properties")
    )
    client = Window.partitionBy("client")
    rate = pct(F.col("wrong_properties"), F.col("properties"))
    tracked = per.withColumn("_client_wrong", F.sum("wrong_properties").over(client)).where("_client_wrong > 0")
    return tracked.select(
        "client", "tier", "properties", "wrong_properties", rate.alias("wrong_rate_pct"),
        F.row_number().over(client.orderBy(rate.desc(), F.asc("tier"))).cast("int").alias("rate_rank"),
    )


def client_freshness_trend(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per client and month, the surviving properties dated in that month and their running share.

    Dates are the survivors' dates after the re-skip override, so a refresh
    moves properties into recent months. share_pct is the month's share of
    the client's dated survivors and cumulative_pct the share dated in or
    before it: a client whose refreshes keep pace has little mass in old months.
    """
    ts = F.col("full_created_at")
    months = (
        properties(spark, base_dir, config).where(ts.isNotNull())
        .groupBy("client", F.make_date(F.year(ts), F.month(ts), F.lit(1)).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    client = Window.partitionBy("client")
    running = client.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(client)
    return months.select(
        "client", "month", "n",
        pct(F.col("n"), total).alias("share_pct"),
        pct(F.sum("n").over(running), total).alias("cumulative_pct"),
    )
