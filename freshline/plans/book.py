"""Book-wide figures: all client portfolios combined, from metrics records.

Metrics records have one row per client, so these queries are global
aggregates over a small table. They take the records as a DataFrame, which
lets the same code serve stored snapshots and records freshly built from
exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.config import BUCKETS, DEFAULT_CONFIG, REPORTING_TIERS, FreshnessConfig
from freshline.functions.formatting import count_pct_text, count_text, millions_text, pct, pct_or_zero
from freshline.operators.joins import one_row_broadcast
from freshline.plans.metrics import CLIENT_METRICS_SQL, SNAPSHOT_SCAN_SQL, live_metrics, snapshot_metrics_scan

# --- SQL stating each query's result over the input tables (DuckDB dialect) ---

_SNAP = "WITH snap AS (" + SNAPSHOT_SCAN_SQL + ")"
_BOOK = _SNAP + """, book AS (
  SELECT *, coalesce(age_dist['<1 year'], 0) AS u1, coalesce(age_dist['1-2 years'], 0) AS o2,
    coalesce(age_dist['2+ years'], 0) AS tp
  FROM snap WHERE client <> 'Quillon Property Group'
)"""

BOOK_AGE_TOTALS_SQL = _BOOK + """
SELECT count(*) AS client_count, sum(total) AS total, sum(u1) AS under_1, sum(o2) AS one_to_2, sum(tp) AS two_plus,
  sum(o2) + sum(tp) AS one_plus,
  sum(u1) * 100.0 / nullif(sum(total), 0) AS under_1_pct, sum(o2) * 100.0 / nullif(sum(total), 0) AS one_to_2_pct,
  sum(tp) * 100.0 / nullif(sum(total), 0) AS two_plus_pct, (sum(o2) + sum(tp)) * 100.0 / nullif(sum(total), 0) AS one_plus_pct
FROM book"""

BOOK_WRONG_TOTALS_SQL = _BOOK + """, t AS (
  SELECT *, coalesce(wrong_age_dist['<1 year'], 0) AS wu1, coalesce(wrong_age_dist['1-2 years'], 0) AS wo2,
    coalesce(wrong_age_dist['2+ years'], 0) AS wtp
  FROM book WHERE wrong_count > 0
)
SELECT count(*) AS tracked_clients, coalesce(sum(wrong_count), 0) AS wrong_total, coalesce(sum(total), 0) AS wrong_base,
  sum(wrong_count) * 100.0 / nullif(sum(total), 0) AS wrong_rate_pct,
  coalesce(sum(wu1), 0) AS wrong_under_1, coalesce(sum(wo2), 0) AS wrong_one_to_2, coalesce(sum(wtp), 0) AS wrong_two_plus,
  (sum(wo2) + sum(wtp)) * 100.0 / nullif(sum(wrong_count), 0) AS wrong_one_plus_pct
FROM t"""

TRACKING_GAP_SQL = _BOOK + """
SELECT count(*) FILTER (WHERE coalesce(wrong_count, 0) = 0) AS untracked_clients,
  coalesce(sum(total) FILTER (WHERE coalesce(wrong_count, 0) = 0), 0) AS untracked_total,
  coalesce(sum(total) FILTER (WHERE coalesce(wrong_count, 0) = 0), 0) * 100.0 / nullif(sum(total), 0) AS untracked_share_pct,
  (count(*) FILTER (WHERE wrong_count > 0)) || ' of ' || count(*) AS tracking_label,
  coalesce(list(client ORDER BY client) FILTER (WHERE coalesce(wrong_count, 0) = 0), []) AS untracked_names
FROM book"""

_TIERS = _BOOK + """, cells AS (
  SELECT CASE WHEN e.key IN ('T1', 'T2', 'T3', 'T6', 'T8', 'Others', 'Unknown') THEN e.key ELSE 'Unknown' END AS tier,
    coalesce(e.value['<1 year'], 0) AS u1, coalesce(e.value['1-2 years'], 0) AS o2,
    coalesce(e.value['2+ years'], 0) AS tp, coalesce(e.value['Total'], 0) AS tot
  FROM book, unnest(map_entries(source_full)) AS x(e)
), tiers AS (
  SELECT tier, sum(u1) AS under_1, sum(o2) AS one_to_2, sum(tp) AS two_plus, sum(tot) AS total
  FROM cells GROUP BY tier HAVING sum(tot) > 0
)"""

BOOK_SOURCE_AGE_SQL = _TIERS + """
SELECT tier, CAST(under_1 AS BIGINT) AS under_1, CAST(one_to_2 AS BIGINT) AS one_to_2, CAST(two_plus AS BIGINT) AS two_plus,
  CAST(total AS BIGINT) AS total, total * 100.0 / (SELECT sum(total) FROM book) AS share_pct,
  CAST(row_number() OVER (ORDER BY total DESC, tier) AS INT) AS tier_rank
FROM tiers
UNION ALL
SELECT 'Total', sum(under_1), sum(one_to_2), sum(two_plus), sum(total),
  sum(total) * 100.0 / (SELECT sum(total) FROM book), NULL FROM tiers"""

STALE_CONCENTRATION_SQL = _TIERS + """
SELECT
  (SELECT coalesce(sum(total), 0) FROM tiers WHERE tier = 'T1') * 100.0 / nullif((SELECT sum(total) FROM book), 0) AS t1_share_pct,
  (SELECT sum(one_to_2 + two_plus) * 100.0 / nullif(sum(total), 0) FROM tiers WHERE tier = 'T1') AS t1_one_plus_pct,
  (SELECT coalesce(sum(total), 0) FROM tiers WHERE tier IN ('T3', 'T6', 'T8')) AS newer_tiers_total,
  (SELECT coalesce(sum(two_plus), 0) FROM tiers WHERE tier IN ('T1', 'T2', 'Unknown')) * 100.0
    / nullif((SELECT sum(tp) FROM book), 0) AS legacy_two_plus_pct"""

ATTRIBUTION_GAP_SQL = _TIERS + """
SELECT coalesce((SELECT sum(total) FROM tiers WHERE tier = 'Unknown'), 0) AS unknown_total,
  coalesce((SELECT sum(total) FROM tiers WHERE tier = 'Unknown'), 0) * 100.0 / nullif((SELECT sum(total) FROM book), 0)
    AS unknown_share_pct"""

RECOVERY_ESTIMATE_SQL = _BOOK + """
SELECT sum(tp) AS two_plus, CAST(floor(sum(tp) * 0.20) AS BIGINT) AS recoverable FROM book"""

_ALL = _SNAP + """, allc AS (
  SELECT *, coalesce(age_dist['<1 year'], 0) AS u1, coalesce(age_dist['1-2 years'], 0) AS o2,
    coalesce(age_dist['2+ years'], 0) AS tp FROM snap
)"""


def _share_sql(x: str, t: str = "total") -> str:
    return f"CASE WHEN coalesce({t}, 0) = 0 THEN 0.0 ELSE {x} * 100.0 / {t} END"


CLIENTS_BY_SIZE_SQL = _ALL + f"""
SELECT client, CAST(row_number() OVER (ORDER BY total DESC, client) AS INT) AS position, total,
  {_share_sql('u1')} AS under_1_pct, {_share_sql('o2')} AS one_to_2_pct, {_share_sql('tp')} AS two_plus_pct,
  {_share_sql('(o2 + tp)')} AS one_plus_pct
FROM allc"""

CLIENTS_BY_STALENESS_SQL = _BOOK + f""", per AS (
  SELECT client, total, {_share_sql('u1')} AS under_1_pct, {_share_sql('o2')} AS one_to_2_pct,
    {_share_sql('tp')} AS two_plus_pct, {_share_sql('(o2 + tp)')} AS one_plus_pct FROM book
)
SELECT client, CAST(row_number() OVER (ORDER BY one_plus_pct DESC, client) AS INT) AS position, total,
  under_1_pct, one_to_2_pct, two_plus_pct, one_plus_pct FROM per
UNION ALL
SELECT 'All clients', NULL, sum(total), {_share_sql('sum(u1)', 'sum(total)')}, {_share_sql('sum(o2)', 'sum(total)')},
  {_share_sql('sum(tp)', 'sum(total)')}, {_share_sql('(sum(o2) + sum(tp))', 'sum(total)')} FROM book"""

CLIENTS_BY_WRONG_RATE_SQL = _BOOK + """
SELECT client, CAST(row_number() OVER (ORDER BY wrong_share_pct DESC NULLS LAST, client) AS INT) AS position,
  wrong_count, total, wrong_share_pct
FROM book WHERE wrong_count > 0"""

REFRESH_PRIORITY_SQL = _BOOK + f"""
SELECT CAST(row_number() OVER (ORDER BY tp DESC, client) AS INT) AS rank, client, tp AS two_plus,
  {_share_sql('tp')} AS share_pct
FROM book ORDER BY tp DESC, client LIMIT 6"""

AGE_SUM_CHECK_SQL = _SNAP + """, s AS (
  SELECT client, total, coalesce(list_sum(list_filter(map_values(age_dist), lambda x: x IS NOT NULL)), 0) AS bucket_sum FROM snap
)
SELECT client, total, CAST(bucket_sum AS BIGINT) AS bucket_sum, total - bucket_sum AS gap, total - bucket_sum = 0 AS ok FROM s"""

def _count_text_sql(x: str) -> str:
    return f"format('{{:,}}', CAST(floor({x}) AS BIGINT))"


def _count_pct_sql(x: str) -> str:
    return (f"{_count_text_sql(x)} || '  (' || CASE WHEN coalesce(total, 0) = 0 THEN '0%' "
            f"ELSE printf('%.1f', CAST({x} AS DOUBLE) / total * 100) || '%' END || ')'")


FORMATTED_BOOK_FIGURES_SQL = _ALL + f"""
SELECT client, {_count_text_sql('total')} AS total_text, {_count_pct_sql('(o2 + tp)')} AS one_plus_text,
  {_count_pct_sql('tp')} AS two_plus_text, printf('%.2f', total / 1000000.0) || 'M' AS total_millions
FROM allc"""


def _month_sql(x: str) -> str:
    return (f"coalesce(strftime(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({x} AS DATE) END, '%b %Y'), '?')")


RANGE_LABEL_SQL = """WITH m AS (
  SELECT client, json_extract_string(body, '$.meta.range_start') AS s, json_extract_string(body, '$.meta.range_end') AS e
  FROM metric_snapshots
)
SELECT client, """ + _month_sql("s") + " || ' – ' || " + _month_sql("e") + " AS label FROM m"

BOOK_TOTALS_FROM_EXPORTS_SQL = "WITH snap AS (" + CLIENT_METRICS_SQL + """), book AS (
  SELECT *, coalesce(age_dist['<1 year'], 0) AS u1, coalesce(age_dist['1-2 years'], 0) AS o2,
    coalesce(age_dist['2+ years'], 0) AS tp
  FROM snap WHERE client <> 'Quillon Property Group'
)""" + BOOK_AGE_TOTALS_SQL[BOOK_AGE_TOTALS_SQL.index("\nSELECT count(*) AS client_count"):]

SNAPSHOT_VS_LIVE_SQL = "WITH snap AS (" + SNAPSHOT_SCAN_SQL + "), live AS (" + CLIENT_METRICS_SQL + """)
SELECT coalesce(s.client, l.client) AS client, s.total AS stored_total, l.total AS live_total,
  l.total - s.total AS total_change, s.two_plus_count AS stored_two_plus, l.two_plus_count AS live_two_plus,
  s.wrong_count AS stored_wrong, l.wrong_count AS live_wrong, s.client IS NOT NULL AND l.client IS NOT NULL AS in_both
FROM snap s FULL OUTER JOIN live l ON s.client = l.client"""

TIER_INVENTORY_SQL = _SNAP + """
SELECT client, coalesce(array_to_string(list_sort(map_keys(source_full)), ','), '') AS tiers FROM snap"""


# --- building blocks ---

def without_excluded(metrics: DataFrame, config: FreshnessConfig) -> DataFrame:
    if not config.excluded_clients:
        return metrics
    return metrics.where(~F.col("client").isin(list(config.excluded_clients)))


def with_bucket_counts(metrics: DataFrame) -> DataFrame:
    """Add under_1, one_to_2 and two_plus from age_dist (absent or null counts 0)."""
    names = ("under_1", "one_to_2", "two_plus")
    return metrics.withColumns(
        {n: F.coalesce(F.try_element_at("age_dist", F.lit(b)), F.lit(0)).cast("long") for b, n in zip(BUCKETS, names)}
    )


def age_totals(metrics: DataFrame) -> DataFrame:
    """One-row book totals of the age mix of the given records."""
    m = with_bucket_counts(metrics)
    agg = m.agg(
        F.count(F.lit(1)).alias("client_count"),
        F.sum("total").alias("total"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("under_1", "one_to_2", "two_plus")],
    )
    total = F.col("total")
    one_plus = F.col("one_to_2") + F.col("two_plus")
    return agg.select(
        "client_count", "total", "under_1", "one_to_2", "two_plus", one_plus.alias("one_plus"),
        pct(F.col("under_1"), total).alias("under_1_pct"), pct(F.col("one_to_2"), total).alias("one_to_2_pct"),
        pct(F.col("two_plus"), total).alias("two_plus_pct"), pct(one_plus, total).alias("one_plus_pct"),
    )


def tracking() -> Column:
    """A client tracks call outcomes when it logged at least one wrong number."""
    return F.coalesce(F.col("wrong_count") > 0, F.lit(False))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of df (equi-join on a constant key)."""
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(one_row_broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)


def tier_cells(metrics: DataFrame) -> DataFrame:
    """One row per (client, reporting tier) cell of source_full, unlisted tiers folded into Unknown."""
    cells = metrics.select("client", F.explode("source_full").alias("tier", "cells"))

    def cell(name: str) -> Column:
        return F.coalesce(F.try_element_at("cells", F.lit(name)), F.lit(0)).cast("long")

    fold = F.when(F.col("tier").isin(list(REPORTING_TIERS)), F.col("tier")).otherwise(F.lit("Unknown"))
    return cells.select(
        fold.alias("tier"), cell(BUCKETS[0]).alias("under_1"), cell(BUCKETS[1]).alias("one_to_2"),
        cell(BUCKETS[2]).alias("two_plus"), cell("Total").alias("total"),
    )


def source_age(metrics: DataFrame) -> DataFrame:
    """Book tier-by-age table with shares, ranks and a Total row."""
    per_tier = tier_cells(metrics).groupBy("tier").agg(
        *[F.sum(c).alias(c) for c in ("under_1", "one_to_2", "two_plus", "total")]
    ).where(F.col("total") > 0)
    book_total = metrics.agg(F.sum("total").alias("book_total"))
    ranked = per_tier.withColumn(
        "tier_rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("tier"))).cast("int")
    )
    margin = per_tier.agg(*[F.sum(c).alias(c) for c in ("under_1", "one_to_2", "two_plus", "total")]).select(
        F.lit("Total").alias("tier"), "under_1", "one_to_2", "two_plus", "total",
        F.lit(None).cast("int").alias("tier_rank"),
    ).where(F.col("total").isNotNull())
    rows = ranked.unionByName(margin)
    return with_scalars(rows, book_total).select(
        "tier", "under_1", "one_to_2", "two_plus", "total",
        pct(F.col("total"), F.col("book_total")).alias("share_pct"), "tier_rank",
    )


def _tier_sum(table: DataFrame, tiers: tuple[str, ...], column: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("tier").isin(list(tiers)), F.col(column))), F.lit(0)).cast("long")


def snapshots(spark: SparkSession, base_dir: str, config: FreshnessConfig) -> DataFrame:
    return without_excluded(snapshot_metrics_scan(spark, base_dir, config), config)


# --- queries ---

def book_age_totals(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Age mix of the whole book from stored metrics, excluded clients left out."""
    return age_totals(snapshots(spark, base_dir, config))


def book_totals_from_exports(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Book age totals from metrics built straight from the current exports."""
    return age_totals(without_excluded(live_metrics(spark, base_dir, config), config))


def book_wrong_totals(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wrong-number figures pooled over the clients that track call outcomes."""
    m = snapshots(spark, base_dir, config).where(tracking())
    w = {n: F.coalesce(F.try_element_at("wrong_age_dist", F.lit(b)), F.lit(0)).cast("long")
         for b, n in zip(BUCKETS, ("wu1", "wo2", "wtp"))}
    agg = m.withColumns(w).agg(
        F.count(F.lit(1)).alias("tracked_clients"),
        F.coalesce(F.sum("wrong_count"), F.lit(0)).alias("wrong_total"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("wrong_base"),
        F.coalesce(F.sum("wu1"), F.lit(0)).alias("wrong_under_1"),
        F.coalesce(F.sum("wo2"), F.lit(0)).alias("wrong_one_to_2"),
        F.coalesce(F.sum("wtp"), F.lit(0)).alias("wrong_two_plus"),
    )
    return agg.select(
        "tracked_clients", "wrong_total", "wrong_base",
        pct(F.col("wrong_total"), F.col("wrong_base")).alias("wrong_rate_pct"),
        "wrong_under_1", "wrong_one_to_2", "wrong_two_plus",
        pct(F.col("wrong_one_to_2") + F.col("wrong_two_plus"), F.col("wrong_total")).alias("wrong_one_plus_pct"),
    )


def tracking_gap(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clients that log no wrong numbers, their volume and share of the book."""
    m = snapshots(spark, base_dir, config)
    untracked = ~tracking()
    agg = m.agg(
        F.count_if(untracked).alias("untracked_clients"),
        F.coalesce(F.sum(F.when(untracked, F.col("total"))), F.lit(0)).cast("long").alias("untracked_total"),
        F.sum("total").alias("book_total"),
        F.count_if(~untracked).alias("tracked"),
        F.count(F.lit(1)).alias("all_clients"),
        F.array_sort(F.collect_list(F.when(untracked, F.col("client")))).alias("untracked_names"),
    )
    return agg.select(
        "untracked_clients", "untracked_total",
        pct(F.col("untracked_total"), F.col("book_total")).alias("untracked_share_pct"),
        F.concat(F.col("tracked").cast("string"), F.lit(" of "), F.col("all_clients").cast("string"))
        .alias("tracking_label"),
        "untracked_names",
    )


def book_source_age(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The book's tier-by-age matrix with each reporting tier's share."""
    return source_age(snapshots(spark, base_dir, config))


def stale_concentration(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Where the book's stale data sits: T1 weight and age, newer-tier volume, legacy share of 2+ records."""
    m = snapshots(spark, base_dir, config)
    tiers = source_age(m).where(F.col("tier") != "Total")
    t = tiers.agg(
        _tier_sum(tiers, ("T1",), "total").alias("t1_total"),
        _tier_sum(tiers, ("T1",), "one_to_2").alias("t1_o2"),
        _tier_sum(tiers, ("T1",), "two_plus").alias("t1_tp"),
        _tier_sum(tiers, ("T3", "T6", "T8"), "total").alias("newer_tiers_total"),
        _tier_sum(tiers, ("T1", "T2", "Unknown"), "two_plus").alias("legacy_tp"),
    )
    b = age_totals(m).select("total", "two_plus")
    return with_scalars(t, b).select(
        pct(F.col("t1_total"), F.col("total")).alias("t1_share_pct"),
        pct(F.col("t1_o2") + F.col("t1_tp"), F.col("t1_total")).alias("t1_one_plus_pct"),
        "newer_tiers_total",
        pct(F.col("legacy_tp"), F.col("two_plus")).alias("legacy_two_plus_pct"),
    )


def attribution_gap(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Book records with no identifiable source tier (Unknown after folding)."""
    m = snapshots(spark, base_dir, config)
    tiers = source_age(m).where(F.col("tier") != "Total")
    u = tiers.agg(_tier_sum(tiers, ("Unknown",), "total").alias("unknown_total"))
    b = m.agg(F.sum("total").alias("book_total"))
    return with_scalars(u, b).select("unknown_total", pct(F.col("unknown_total"), F.col("book_total")).alias("unknown_share_pct"))


def recovery_estimate(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stale records a refresh could recover: the book's 2+ count times the recovery rate, rounded down."""
    b = age_totals(snapshots(spark, base_dir, config))
    return b.select("two_plus", F.floor(F.col("two_plus") * F.lit(config.recovery_rate)).cast("long").alias("recoverable"))


def _client_shares(m: DataFrame) -> DataFrame:
    m = with_bucket_counts(m)
    t = F.col("total")
    return m.select(
        "client", "total",
        pct_or_zero(F.col("under_1"), t).alias("under_1_pct"),
        pct_or_zero(F.col("one_to_2"), t).alias("one_to_2_pct"),
        pct_or_zero(F.col("two_plus"), t).alias("two_plus_pct"),
        pct_or_zero(F.col("one_to_2") + F.col("two_plus"), t).alias("one_plus_pct"),
        "under_1", "one_to_2", "two_plus",
    )


SHARE_COLUMNS = ("under_1_pct", "one_to_2_pct", "two_plus_pct", "one_plus_pct")


def clients_by_size(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """All clients ranked by portfolio size, with age shares."""
    s = _client_shares(snapshot_metrics_scan(spark, base_dir, config))
    pos = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("client"))).cast("int")
    return s.select("client", pos.alias("position"), "total", *SHARE_COLUMNS)


def clients_by_staleness(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clients ranked by the share of 1+ year old data, with an all-clients row."""
    s = _client_shares(snapshots(spark, base_dir, config))
    pos = F.row_number().over(Window.orderBy(F.desc("one_plus_pct"), F.asc("client"))).cast("int")
    ranked = s.select("client", pos.alias("position"), "total", *SHARE_COLUMNS)
    sums = s.agg(*[F.sum(c).alias(c) for c in ("total", "under_1", "one_to_2", "two_plus")])
    t = F.col("total")
    everyone = sums.select(
        F.lit("All clients").alias("client"), F.lit(None).cast("int").alias("position"), "total",
        pct_or_zero(F.col("under_1"), t).alias("under_1_pct"),
        pct_or_zero(F.col("one_to_2"), t).alias("one_to_2_pct"),
        pct_or_zero(F.col("two_plus"), t).alias("two_plus_pct"),
        pct_or_zero(F.col("one_to_2") + F.col("two_plus"), t).alias("one_plus_pct"),
    )
    return ranked.unionByName(everyone)


def clients_by_wrong_rate(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracking clients ranked by their stored wrong-number share."""
    m = snapshots(spark, base_dir, config).where(F.col("wrong_count") > 0)
    pos = F.row_number().over(Window.orderBy(F.desc_nulls_last("wrong_share_pct"), F.asc("client"))).cast("int")
    return m.select("client", pos.alias("position"), "wrong_count", "total", "wrong_share_pct")


def refresh_priority(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG,
                     top: int = 6) -> DataFrame:
    """The clients with the most 2+ year old properties (top six), with their own share."""
    s = _client_shares(snapshots(spark, base_dir, config))
    ranked = s.orderBy(F.desc("two_plus"), F.asc("client")).limit(top)
    pos = F.row_number().over(Window.orderBy(F.desc("two_plus"), F.asc("client"))).cast("int")
    return ranked.select(pos.alias("rank"), "client", "two_plus", F.col("two_plus_pct").alias("share_pct"))


def age_sum_check(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per client: do the stored bucket counts add up to the stored total?"""
    m = snapshot_metrics_scan(spark, base_dir, config)
    s = F.aggregate(F.coalesce(F.map_values("age_dist"), F.array().cast("array<long>")), F.lit(0).cast("long"),
                    lambda a, x: a + F.coalesce(x, F.lit(0).cast("long")))
    return m.select("client", "total", s.alias("bucket_sum")).select(
        "client", "total", "bucket_sum", (F.col("total") - F.col("bucket_sum")).alias("gap"),
        ((F.col("total") - F.col("bucket_sum")) == 0).alias("ok"),
    )


def tier_inventory(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The source tiers present in each client's stored metrics, sorted and comma-joined."""
    m = snapshot_metrics_scan(spark, base_dir, config)
    tiers = F.coalesce(F.array_join(F.array_sort(F.map_keys("source_full")), ","), F.lit(""))
    return m.select("client", tiers.alias("tiers"))


def formatted_book_figures(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each client's headline counts and shares rendered as report text."""
    m = with_bucket_counts(snapshot_metrics_scan(spark, base_dir, config))
    one_plus = F.col("one_to_2") + F.col("two_plus")
    return m.select(
        "client",
        count_text(F.col("total")).alias("total_text"),
        count_pct_text(one_plus, F.col("total")).alias("one_plus_text"),
        count_pct_text(F.col("two_plus"), F.col("total")).alias("two_plus_text"),
        millions_text(F.col("total")).alias("total_millions"),
    )


def range_label_of(start: Column, end: Column) -> Column:
    """'Mon YYYY – Mon YYYY' from yyyy-MM-dd texts, '?' for a missing or invalid end."""
    def month(c: Column) -> Column:
        d = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))
        return F.coalesce(F.date_format(d, "MMM yyyy"), F.lit("?"))

    return F.concat(month(start), F.lit(" – "), month(end))


def range_label(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each client's data range as 'Mon YYYY – Mon YYYY'."""
    from freshline.plans.metrics import BODY_SCHEMA
    from freshline.sources.tables import read_table

    b = F.from_json(F.col("body"), BODY_SCHEMA)
    rows = read_table(spark, base_dir, "metric_snapshots").select("client", b["meta"].alias("meta"))
    return rows.select("client", range_label_of(F.col("meta.range_start"), F.col("meta.range_end")).alias("label"))


def snapshot_vs_live_drift(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored versus freshly computed totals, 2+ counts and wrong counts per client."""
    stored = snapshot_metrics_scan(spark, base_dir, config).select(
        "client", F.col("total").alias("stored_total"), F.col("two_plus_count").alias("stored_two_plus_raw"),
        F.col("wrong_count").alias("stored_wrong"), F.lit(True).alias("_s"),
    )
    live = live_metrics(spark, base_dir, config).select(
        "client", F.col("total").alias("live_total"), F.col("two_plus_count").alias("live_two_plus"),
        F.col("wrong_count").alias("live_wrong"), F.lit(True).alias("_l"),
    )
    j = stored.join(live, "client", "full")
    return j.select(
        "client", "stored_total", "live_total", (F.col("live_total") - F.col("stored_total")).alias("total_change"),
        F.col("stored_two_plus_raw").alias("stored_two_plus"), "live_two_plus", "stored_wrong", "live_wrong",
        (F.col("_s").isNotNull() & F.col("_l").isNotNull()).alias("in_both"),
    )
