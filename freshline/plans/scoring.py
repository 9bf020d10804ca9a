"""Client profiles, archetypes, recommendations, account urgency and the playbook.

Everything here works on one row per client. The rule logic is plain column
arithmetic and CASE chains; recommendation candidates are an array per row
sorted with a comparator, so picking the top three needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.config import DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.formatting import fixed_text, pct_or_zero
from freshline.plans.book import range_label_of, snapshots, with_bucket_counts, without_excluded
from freshline.plans.metrics import CLIENT_METRICS_SQL, SNAPSHOT_SCAN_SQL, live_metrics
from freshline.sources.tables import read_table

# Health label of each account score 1-5.
HEALTH_LABELS = ("Critical", "Poor", "At Risk", "Healthy", "Thriving")

PROFILE_COLUMNS = (
    "client", "total", "under_1", "one_to_2", "two_plus", "under_1_pct", "one_to_2_pct", "two_plus_pct",
    "op", "one_plus_count", "two_plus_count", "wrong_count", "wp",
)

# --- SQL stating each query's result over the input tables (DuckDB dialect) ---

_PROFILE_TAIL = """, b AS (
  SELECT *, coalesce(age_dist['<1 year'], 0) AS u1, coalesce(age_dist['1-2 years'], 0) AS o2,
    coalesce(age_dist['2+ years'], 0) AS tp FROM snap WHERE client <> 'Quillon Property Group'
), profile AS (
  SELECT client, total, u1 AS under_1, o2 AS one_to_2, tp AS two_plus,
    CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(u1 AS DOUBLE) / total * 100 END AS under_1_pct,
    CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(o2 AS DOUBLE) / total * 100 END AS one_to_2_pct,
    CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / total * 100 END AS two_plus_pct,
    CASE WHEN coalesce(one_plus_pct, 0) = 0 THEN
      (CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(o2 + tp AS DOUBLE) / total * 100 END)
      ELSE one_plus_pct END AS op,
    CASE WHEN coalesce(one_plus_count, 0) = 0 THEN o2 + tp ELSE one_plus_count END AS one_plus_count,
    CASE WHEN coalesce(two_plus_count, 0) = 0 THEN tp ELSE two_plus_count END AS two_plus_count,
    coalesce(wrong_count, 0) AS wrong_count, coalesce(wrong_share_pct, 0.0) AS wp
  FROM b
), arch AS (
  SELECT *, CASE WHEN wp >= 15 THEN 'wrong' WHEN two_plus_pct >= 40 THEN 'stale_heavy' WHEN wp >= 10 THEN 'wrong'
    WHEN two_plus_pct >= 15 THEN 'stale_moderate' WHEN op >= 65 THEN 'aging' ELSE 'healthy' END AS archetype
  FROM profile
), acct AS (
  SELECT p.*, a.client IS NOT NULL AS has_account, coalesce(a.score, 5) AS score, a.owner,
    coalesce(a.mrr, 0) AS mrr, coalesce(a.status = 'Canceled', false) AS is_canceled
  FROM arch p LEFT JOIN accounts a USING (client)
), urg AS (
  SELECT *, two_plus_pct + 1.5 * wp + 8 * (5 - score)
    + CASE WHEN two_plus_pct < 15 AND op >= 65 THEN 15 ELSE 0 END AS urgency
  FROM acct
)"""
_PROFILE_SQL = "WITH snap AS (" + SNAPSHOT_SCAN_SQL + ")" + _PROFILE_TAIL

CLIENT_PROFILE_SQL = _PROFILE_SQL + "\nSELECT " + ", ".join(PROFILE_COLUMNS) + " FROM profile"
CLIENT_ARCHETYPE_SQL = _PROFILE_SQL + "\nSELECT client, archetype FROM arch"
ACCOUNT_ENRICHMENT_SQL = _PROFILE_SQL + """
SELECT client, has_account, CAST(score AS INT) AS score,
  ['Critical', 'Poor', 'At Risk', 'Healthy', 'Thriving'][score] AS health, owner,
  CAST(mrr AS DECIMAL(12, 2)) AS mrr, is_canceled FROM acct"""
URGENCY_RANKING_SQL = _PROFILE_SQL + """
SELECT client, urgency,
  CASE WHEN is_canceled THEN 'Win-back' WHEN urgency >= 58 THEN 'High' WHEN urgency >= 30 THEN 'Medium' ELSE 'Maintain' END AS band,
  CASE WHEN NOT is_canceled THEN CAST(row_number() OVER (PARTITION BY is_canceled ORDER BY urgency DESC, client) AS INT) END AS rank,
  is_canceled
FROM urg"""
REVENUE_AT_RISK_SQL = _PROFILE_SQL + """, cls AS (
  SELECT CASE WHEN is_canceled THEN 'lost' WHEN score <= 3 THEN 'at_risk' ELSE 'stable' END AS class, mrr FROM acct
)
SELECT k.class, count(c.class) AS accounts, CAST(coalesce(sum(c.mrr), 0) AS DECIMAL(14, 2)) AS mrr,
  CASE WHEN k.class <> 'stable' THEN CAST(coalesce(sum(c.mrr), 0) * 12 AS DECIMAL(16, 2)) END AS annual
FROM (VALUES ('lost'), ('at_risk'), ('stable')) k(class) LEFT JOIN cls c USING (class) GROUP BY k.class"""
SEVERITY_FLAGS_SQL = _PROFILE_SQL + """
SELECT client,
  CASE WHEN op >= 90 THEN 'red' WHEN op >= 80 THEN 'amber' ELSE 'none' END AS one_plus_level,
  CASE WHEN two_plus_pct >= 40 THEN 'red' WHEN two_plus_pct >= 20 THEN 'amber' ELSE 'none' END AS two_plus_level,
  CASE WHEN wrong_count = 0 THEN 'not_captured' WHEN wp >= 15 THEN 'red' WHEN wp >= 8 THEN 'amber' ELSE 'none' END AS wrong_level,
  CASE WHEN wrong_count = 0 THEN 'none captured' ELSE printf('%.1f', wp) || '%' END AS wrong_text
FROM profile"""
HEADLINE_FIGURES_SQL = _PROFILE_SQL + """
SELECT client,
  CASE archetype WHEN 'wrong' THEN printf('%.1f', wp) || '%'
    WHEN 'stale_heavy' THEN printf('%.1f', two_plus_pct) || '%' WHEN 'stale_moderate' THEN printf('%.1f', two_plus_pct) || '%'
    WHEN 'aging' THEN printf('%.1f', op) || '%'
    ELSE CASE WHEN two_plus_pct < 5 THEN printf('%.0f', two_plus_pct) ELSE printf('%.0f', under_1_pct) END || '%' END AS figure,
  CASE archetype WHEN 'wrong' THEN 'wrong' WHEN 'stale_heavy' THEN 'stale' WHEN 'stale_moderate' THEN 'stale'
    WHEN 'aging' THEN 'aging' ELSE 'fresh' END AS kind,
  archetype = 'wrong' AND two_plus_pct >= 40 AS old_data_note
FROM arch"""
TALKING_POINTS_SQL = _PROFILE_SQL + """
SELECT client, CASE WHEN is_canceled THEN 'win_back' ELSE archetype END AS point,
  NOT is_canceled AND archetype = 'wrong' AND two_plus_pct >= 40 AS refresh_note,
  NOT is_canceled AND score <= 2 AS retention_note,
  CASE WHEN archetype IN ('stale_heavy', 'healthy') THEN two_plus_count WHEN archetype = 'aging' THEN one_to_2 END AS figure_count
FROM acct"""
TOP_RECOMMENDATIONS_SQL = _PROFILE_SQL + """, cand AS (
  SELECT client, 'refresh' AS code, 1 AS rule_no, 100 + two_plus_pct AS weight FROM arch WHERE two_plus > 0 AND two_plus_pct >= 10
  UNION ALL SELECT client, 'cleanup', 2, 90 + 2 * wp FROM arch WHERE wrong_count > 0 AND wp >= 5
  UNION ALL SELECT client, 'rolling', 3, 50 + least(one_to_2_pct, 35) FROM arch WHERE one_to_2 > 0 AND one_to_2_pct >= 5
  UNION ALL SELECT client, 'track', 4, 40 FROM arch WHERE wrong_count = 0
  UNION ALL SELECT client, 'watch', 5, 20 FROM arch WHERE wrong_count > 0 AND wp > 0 AND wp < 5
  UNION ALL SELECT client, 'maintain', 6, CASE WHEN archetype = 'healthy' THEN 65 ELSE 10 END FROM arch
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client ORDER BY weight DESC, rule_no) AS position FROM cand
)
SELECT client, CAST(position AS INT) AS position, code, CAST(rule_no AS INT) AS rule_no, CAST(weight AS DOUBLE) AS weight
FROM ranked WHERE position <= 3"""
CLIENT_SCORECARD_SQL = "WITH snap AS (" + CLIENT_METRICS_SQL + ")" + _PROFILE_TAIL + """
SELECT client, archetype, urgency,
  CASE WHEN is_canceled THEN 'Win-back' WHEN urgency >= 58 THEN 'High' WHEN urgency >= 30 THEN 'Medium' ELSE 'Maintain' END AS band,
  CASE WHEN NOT is_canceled THEN CAST(row_number() OVER (PARTITION BY is_canceled ORDER BY urgency DESC, client) AS INT) END AS rank
FROM urg"""


# --- building blocks on metrics records ---

def profiles(metrics: DataFrame) -> DataFrame:
    """Flatten metrics records into the profile used by archetypes, cards and urgency."""
    m = with_bucket_counts(metrics)
    total = F.col("total")
    o2, tp = F.col("one_to_2"), F.col("two_plus")

    def unless_zero(stored: Column, fallback: Column) -> Column:
        return F.when(F.coalesce(stored, F.lit(0)) == 0, fallback).otherwise(stored)

    return m.select(
        "client", "total", "under_1", "one_to_2", "two_plus",
        pct_or_zero(F.col("under_1"), total).alias("under_1_pct"),
        pct_or_zero(o2, total).alias("one_to_2_pct"),
        pct_or_zero(tp, total).alias("two_plus_pct"),
        unless_zero(F.col("one_plus_pct"), pct_or_zero(o2 + tp, total)).alias("op"),
        unless_zero(F.col("one_plus_count"), o2 + tp).alias("one_plus_count"),
        unless_zero(F.col("two_plus_count"), tp).alias("two_plus_count"),
        F.coalesce(F.col("wrong_count"), F.lit(0)).cast("long").alias("wrong_count"),
        F.coalesce(F.col("wrong_share_pct"), F.lit(0.0)).alias("wp"),
    )


def archetype_of(wp: Column, tp: Column, op: Column) -> Column:
    """First archetype whose rule holds."""
    return (
        F.when(wp >= 15, F.lit("wrong"))
        .when(tp >= 40, F.lit("stale_heavy"))
        .when(wp >= 10, F.lit("wrong"))
        .when(tp >= 15, F.lit("stale_moderate"))
        .when(op >= 65, F.lit("aging"))
        .otherwise(F.lit("healthy"))
    )


def with_archetype(profile: DataFrame) -> DataFrame:
    return profile.withColumn("archetype", archetype_of(F.col("wp"), F.col("two_plus_pct"), F.col("op")))


def recommendations(profile: DataFrame) -> Column:
    """Up to three candidates per client, highest weight first, ties by rule order."""
    tp, wp, mid = F.col("two_plus_pct"), F.col("wp"), F.col("one_to_2_pct")
    wrong = F.col("wrong_count")

    def cand(rule_no: int, code: str, applies: Column, weight: Column) -> Column:
        return F.when(applies, F.struct(
            F.lit(code).alias("code"), F.lit(rule_no).alias("rule_no"), weight.cast("double").alias("weight")
        ))

    candidates = F.array(
        cand(1, "refresh", (F.col("two_plus") > 0) & (tp >= 10), F.lit(100.0) + tp),
        cand(2, "cleanup", (wrong > 0) & (wp >= 5), F.lit(90.0) + F.lit(2.0) * wp),
        cand(3, "rolling", (F.col("one_to_2") > 0) & (mid >= 5), F.lit(50.0) + F.least(mid, F.lit(35.0))),
        cand(4, "track", wrong == 0, F.lit(40.0)),
        cand(5, "watch", (wrong > 0) & (wp > 0) & (wp < 5), F.lit(20.0)),
        cand(6, "maintain", F.lit(True),
             F.when(F.col("archetype") == "healthy", F.lit(65.0)).otherwise(F.lit(10.0))),
    )
    present = F.filter(candidates, lambda c: c.isNotNull())

    def order(a: Column, b: Column) -> Column:
        return (
            F.when(a["weight"] > b["weight"], F.lit(-1))
            .when(a["weight"] < b["weight"], F.lit(1))
            .when(a["rule_no"] < b["rule_no"], F.lit(-1))
            .when(a["rule_no"] > b["rule_no"], F.lit(1))
            .otherwise(F.lit(0))
        )

    return F.slice(F.array_sort(present, order), 1, 3)


def enrich(profile: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left match of profiled clients to accounts, with defaults for missing accounts."""
    acct = accounts.select(
        "client", F.lit(True).alias("has_account"), F.col("score").alias("_score"), "owner",
        F.col("mrr").alias("_mrr"), F.col("status").alias("_status"),
    )
    score = F.coalesce(F.col("_score"), F.lit(5)).cast("int")
    labels = F.array(*[F.lit(x) for x in HEALTH_LABELS])
    return profile.join(acct, "client", "left").select(
        *profile.columns,
        F.coalesce(F.col("has_account"), F.lit(False)).alias("has_account"),
        score.alias("score"),
        F.try_element_at(labels, score).alias("health"),
        "owner",
        F.coalesce(F.col("_mrr"), F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("mrr"),
        F.coalesce(F.col("_status") == "Canceled", F.lit(False)).alias("is_canceled"),
    )


def with_urgency(enriched: DataFrame) -> DataFrame:
    """Urgency score, band and rank among active accounts."""
    tp, wp, op = F.col("two_plus_pct"), F.col("wp"), F.col("op")
    urgency = (
        tp + F.lit(1.5) * wp + F.lit(8.0) * (F.lit(5) - F.col("score"))
        + F.when((tp < 15) & (op >= 65), F.lit(15.0)).otherwise(F.lit(0.0))
    )
    band = (
        F.when(F.col("is_canceled"), F.lit("Win-back"))
        .when(F.col("urgency") >= 58, F.lit("High"))
        .when(F.col("urgency") >= 30, F.lit("Medium"))
        .otherwise(F.lit("Maintain"))
    )
    order = Window.partitionBy("is_canceled").orderBy(F.desc("urgency"), F.asc("client"))
    return (
        enriched.withColumn("urgency", urgency.cast("double"))
        .withColumn("band", band)
        .withColumn("rank", F.when(~F.col("is_canceled"), F.row_number().over(order)).cast("int"))
    )


def revenue_classes(enriched: DataFrame) -> DataFrame:
    """MRR and account count per revenue class (lost, at_risk, stable); all three rows always present."""
    cls = F.when(F.col("is_canceled"), F.lit("lost")).when(F.col("score") <= 3, F.lit("at_risk")).otherwise(F.lit("stable"))
    zero = F.lit(0).cast("decimal(14,2)")
    agg = enriched.withColumn("class", cls).agg(*[
        x for c in ("lost", "at_risk", "stable") for x in (
            F.count_if(F.col("class") == c).alias(f"{c}_n"),
            F.coalesce(F.sum(F.when(F.col("class") == c, F.col("mrr"))), zero).cast("decimal(14,2)").alias(f"{c}_mrr"),
        )
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"{c}_n").alias("accounts"), F.col(f"{c}_mrr").alias("mrr"))
        for c in ("lost", "at_risk", "stable")
    ])
    out = agg.select(F.explode(rows).alias("r")).select("r.*")
    return out.withColumn(
        "annual",
        F.when(F.col("class") != "stable", (F.col("mrr") * F.lit(12)).cast("decimal(16,2)")),
    )


def severity(profile: DataFrame) -> DataFrame:
    op, tp, wp = F.col("op"), F.col("two_plus_pct"), F.col("wp")
    none_captured = F.col("wrong_count") == 0
    return profile.select(
        "client",
        F.when(op >= 90, "red").when(op >= 80, "amber").otherwise("none").alias("one_plus_level"),
        F.when(tp >= 40, "red").when(tp >= 20, "amber").otherwise("none").alias("two_plus_level"),
        F.when(none_captured, "not_captured").when(wp >= 15, "red").when(wp >= 8, "amber").otherwise("none")
        .alias("wrong_level"),
        F.when(none_captured, F.lit("none captured")).otherwise(F.concat(fixed_text(wp, 1), F.lit("%")))
        .alias("wrong_text"),
    )


def headlines(profile: DataFrame) -> DataFrame:
    """Lead figure and explanation kind per client (expects an archetype column)."""
    a = F.col("archetype")
    tp, wp, op = F.col("two_plus_pct"), F.col("wp"), F.col("op")
    figure = (
        F.when(a == "wrong", fixed_text(wp, 1))
        .when(a.isin("stale_heavy", "stale_moderate"), fixed_text(tp, 1))
        .when(a == "aging", fixed_text(op, 1))
        .when(tp < 5, fixed_text(tp, 0))
        .otherwise(fixed_text(F.col("under_1_pct"), 0))
    )
    kind = (
        F.when(a == "wrong", "wrong").when(a.isin("stale_heavy", "stale_moderate"), "stale")
        .when(a == "aging", "aging").otherwise("fresh")
    )
    return profile.select(
        "client", F.concat(figure, F.lit("%")).alias("figure"), kind.alias("kind"),
        ((a == "wrong") & (tp >= 40)).alias("old_data_note"),
    )


def talking(enriched: DataFrame) -> DataFrame:
    """Talking-point type and notes per account (expects archetype and account columns)."""
    a = F.col("archetype")
    canceled = F.col("is_canceled")
    return enriched.select(
        "client",
        F.when(canceled, F.lit("win_back")).otherwise(a).alias("point"),
        (~canceled & (a == "wrong") & (F.col("two_plus_pct") >= 40)).alias("refresh_note"),
        (~canceled & (F.col("score") <= 2)).alias("retention_note"),
        F.when(a.isin("stale_heavy", "healthy"), F.col("two_plus_count"))
        .when(a == "aging", F.col("one_to_2")).cast("long").alias("figure_count"),
    )


def profiled(spark: SparkSession, base_dir: str, config: FreshnessConfig) -> DataFrame:
    return with_archetype(profiles(snapshots(spark, base_dir, config)))


def accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "accounts")


# --- queries ---

def client_profile(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored metrics flattened into each client's profile."""
    return profiles(snapshots(spark, base_dir, config))


def client_archetype(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """One freshness archetype per profiled client."""
    return profiled(spark, base_dir, config).select("client", "archetype")


def top_recommendations(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Up to three weighted refresh recommendations per client."""
    p = profiled(spark, base_dir, config)
    return p.select("client", F.posexplode(recommendations(p)).alias("pos", "r")).select(
        "client", (F.col("pos") + 1).cast("int").alias("position"), "r.code", F.col("r.rule_no").cast("int").alias("rule_no"),
        "r.weight",
    )


def account_enrichment(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Account health, owner, revenue and status for every profiled client."""
    e = enrich(client_profile(spark, base_dir, config), accounts(spark, base_dir))
    return e.select("client", "has_account", "score", "health", "owner", "mrr", "is_canceled")


def urgency_ranking(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refresh urgency per account, its band, and the rank of active accounts."""
    u = with_urgency(enrich(client_profile(spark, base_dir, config), accounts(spark, base_dir)))
    return u.select("client", "urgency", "band", "rank", "is_canceled")


def revenue_at_risk(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly and yearly revenue that is lost, at risk or stable."""
    return revenue_classes(enrich(client_profile(spark, base_dir, config), accounts(spark, base_dir)))


def severity_flags(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Red / amber grades of each client's 1+, 2+ and wrong-number shares."""
    return severity(client_profile(spark, base_dir, config))


def headline_figures(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each client's health-card lead figure and explanation kind."""
    return headlines(profiled(spark, base_dir, config))


def talking_points(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Talking-point type and notes per account."""
    return talking(enrich(profiled(spark, base_dir, config), accounts(spark, base_dir)))


def health_cards(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole card job: one health-card record per client.

    Columns: client, archetype, figure and kind of the headline, 1+ and 2+
    counts and shares, the age mix, the data range label, whether the card
    adds the old-data note, and the ordered recommendation codes.
    """
    snap = snapshots(spark, base_dir, config)
    p = with_archetype(profiles(snap))
    cards = p.select(
        "*", recommendations(p).alias("recs")
    )
    ranges = snap.select("client", range_label_of(
        F.date_format("range_start", "yyyy-MM-dd"), F.date_format("range_end", "yyyy-MM-dd")).alias("range_label"))
    h = headlines(p)
    return cards.join(h, "client").join(ranges, "client").select(
        "client", "archetype", "figure", "kind", "one_plus_count", F.col("op").alias("one_plus_pct"),
        "two_plus_count", "two_plus_pct", "under_1_pct", "one_to_2_pct", "range_label", "old_data_note",
        F.transform("recs", lambda r: r["code"]).alias("recommendations"),
    )


def account_playbook(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole playbook job: every profiled account ranked, with owner, health, revenue class, severity,
    band and talking point, plus the totals of its revenue class."""
    e = with_urgency(enrich(profiled(spark, base_dir, config), accounts(spark, base_dir)))
    cls = F.when(F.col("is_canceled"), F.lit("lost")).when(F.col("score") <= 3, F.lit("at_risk")).otherwise(F.lit("stable"))
    rows = e.withColumn("class", cls)
    sev = severity(e)
    tp = talking(e)
    totals = revenue_classes(e).select(
        "class", F.col("accounts").alias("class_accounts"), F.col("mrr").alias("class_mrr"),
        F.col("annual").alias("class_annual"),
    )
    return rows.join(sev, "client").join(tp, "client").join(totals, "class").select(
        "rank", "client", "owner", "score", "health", "mrr", "class", "op", "two_plus_pct", "wp",
        "one_plus_level", "two_plus_level", "wrong_level", "wrong_text", "urgency", "band", "point",
        "refresh_note", "retention_note", "figure_count", "class_accounts", "class_mrr", "class_annual",
    )


def client_scorecard_from_exports(
    spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Archetype, urgency band and rank per client straight from current exports and accounts."""
    live = without_excluded(live_metrics(spark, base_dir, config), config)
    u = with_urgency(enrich(with_archetype(profiles(live)), accounts(spark, base_dir)))
    return u.select("client", "archetype", "urgency", "band", "rank")
