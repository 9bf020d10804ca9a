"""Reading past report rows back into numbers.

Report rows are headerless sheet cells addressed by label and position
(client, audience, sheet, row_no, c0..c4). A sheet is bounded by the report
layout (tens of rows), so positional logic uses windows partitioned by sheet;
the table itself can hold any number of clients and is processed in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.config import BUCKETS, DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.text import digits_only, lead_count, lead_pct, strip_ws
from freshline.plans.metrics import COUNT_MAP, TIER_MAP
from freshline.sources.tables import read_table

SHEET = ("client", "audience", "sheet")
FULL_SHEET = "Full Portfolio"
WRONG_SHEET = "Wrong Numbers"

# Row labels of the headline figures; each set lists the accepted wordings.
TOTAL_LABELS = ("Total properties in portfolio", "Active properties in portfolio")
ONE_PLUS_LABELS = ("Properties with data 1+ years old",)
TWO_PLUS_LABELS = ("Properties with data 2+ years old",)
WRONG_LABELS = ("Wrong-number properties",)
SHARE_LABELS = ("Share of portfolio", "Share of original portfolio")

# --- SQL stating each query's result over the input tables (DuckDB dialect) ---

_T = "regexp_replace(c0, '^[\\t\\n\\x0B\\f\\r \\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r \\x{85}\\p{Z}]+$', '', 'g')"
_DIGITS = "TRY_CAST(nullif(regexp_replace({c}, '[^0-9]', '', 'g'), '') AS BIGINT)"
_LEAD_COUNT = "TRY_CAST(nullif(replace(regexp_extract({c}, '([0-9,]+)', 1), ',', ''), '') AS BIGINT)"
_LEAD_PCT = "TRY_CAST(nullif(regexp_extract({c}, '([0-9.]+)%', 1), '') AS DOUBLE)"

PARSE_COUNT_CELLS_SQL = f"""SELECT client, audience, sheet, row_no, {_DIGITS.format(c='c1')} AS digits_only,
  {_LEAD_COUNT.format(c='c1')} AS lead_count, {_LEAD_PCT.format(c='c1')} AS lead_pct
FROM report_rows WHERE c1 IS NOT NULL"""


def _starts_sql(labels: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"starts_with({_T}, '{x}')" for x in labels) + ")"


def _pick_sql(sheet: str, labels: tuple[str, ...]) -> str:
    return f"arg_min(c1, row_no) FILTER (WHERE sheet = '{sheet}' AND {_starts_sql(labels)})"


LABEL_LOOKUP_SQL = f"""WITH v AS (
  SELECT client, audience, {_pick_sql(FULL_SHEET, TOTAL_LABELS)} AS total_c, {_pick_sql(FULL_SHEET, ONE_PLUS_LABELS)} AS one_c,
    {_pick_sql(FULL_SHEET, TWO_PLUS_LABELS)} AS two_c, {_pick_sql(WRONG_SHEET, WRONG_LABELS)} AS wrong_c,
    {_pick_sql(WRONG_SHEET, SHARE_LABELS)} AS share_c
  FROM report_rows GROUP BY client, audience
)
SELECT client, audience, {_DIGITS.format(c='total_c')} AS total, {_LEAD_COUNT.format(c='one_c')} AS one_plus_count,
  {_LEAD_PCT.format(c='one_c')} AS one_plus_pct, {_LEAD_COUNT.format(c='two_c')} AS two_plus_count,
  {_LEAD_PCT.format(c='two_c')} AS two_plus_pct, {_DIGITS.format(c='wrong_c')} AS wrong_count,
  {_LEAD_PCT.format(c='share_c')} AS wrong_share_pct
FROM v"""

AGE_TABLE_EXTRACT_SQL = f"""WITH r AS (SELECT *, {_T} AS t FROM report_rows),
h AS (SELECT client, audience, sheet, min(row_no) AS h FROM r WHERE t = 'Data age' GROUP BY ALL),
w AS (SELECT r.*, h.h FROM r JOIN h USING (client, audience, sheet) WHERE r.row_no > h.h AND r.row_no <= h.h + 5),
s AS (SELECT client, audience, sheet, min(row_no) AS stop FROM w WHERE t = 'Total' GROUP BY ALL)
SELECT client, audience, sheet, t AS bucket, arg_max({_DIGITS.format(c='c1')}, row_no) AS n
FROM w LEFT JOIN s USING (client, audience, sheet)
WHERE (s.stop IS NULL OR row_no < s.stop) AND t IN ('<1 year', '1-2 years', '2+ years')
GROUP BY ALL"""

SOURCE_TABLE_EXTRACT_SQL = f"""WITH r AS (SELECT *, {_T} AS t FROM report_rows),
h AS (SELECT client, audience, sheet, min(row_no) AS h FROM r WHERE t = 'SOURCE' GROUP BY ALL),
w AS (SELECT r.*, h.h FROM r JOIN h USING (client, audience, sheet) WHERE r.row_no > h.h),
s AS (SELECT client, audience, sheet, min(row_no) AS stop FROM w WHERE t IS NULL OR t IN ('Total', '') GROUP BY ALL),
k AS (SELECT w.* FROM w LEFT JOIN s USING (client, audience, sheet) WHERE s.stop IS NULL OR row_no < s.stop)
SELECT client, audience, sheet, t AS tier,
  arg_max({_DIGITS.format(c='c1')}, row_no) AS under_1, arg_max({_DIGITS.format(c='c2')}, row_no) AS one_to_2,
  arg_max({_DIGITS.format(c='c3')}, row_no) AS two_plus, arg_max({_DIGITS.format(c='c4')}, row_no) AS total
FROM k GROUP BY ALL"""

REPORT_META_EXTRACT_SQL = """WITH p AS (SELECT DISTINCT client, audience FROM report_rows),
m AS (SELECT client, audience, c0 FROM report_rows WHERE sheet = 'Full Portfolio' AND row_no = 1)
SELECT p.client, p.audience,
  TRY_CAST(nullif(regexp_extract(m.c0, 'Generated\\s+([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS generated,
  TRY_CAST(nullif(regexp_extract(m.c0, 'Data range:\\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\\s*to\\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS range_start,
  TRY_CAST(nullif(regexp_extract(m.c0, 'Data range:\\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\\s*to\\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 2), '') AS DATE) AS range_end
FROM p LEFT JOIN m USING (client, audience)"""

AUDIENCE_RECONCILE_SQL = f"""WITH l AS ({LABEL_LOOKUP_SQL})
SELECT i.client, i.total AS internal_total, c.total AS client_total,
  coalesce(i.total IS NOT NULL AND c.total IS NOT NULL AND i.total = c.total, false) AS matches
FROM (SELECT * FROM l WHERE audience = 'internal') i LEFT JOIN (SELECT * FROM l WHERE audience = 'client') c USING (client)"""

AUDIENCE_VIEW_SQL = f"""WITH r AS (SELECT *, {_T} AS t FROM report_rows WHERE audience = 'internal'),
s AS (SELECT client, sheet, min(row_no) AS s FROM r WHERE t = 'SOURCE' GROUP BY ALL),
e AS (
  SELECT s.client, s.sheet, s.s, coalesce(min(r.row_no) FILTER (WHERE r.t = 'Total' AND r.row_no > s.s), max(r.row_no)) AS e
  FROM s JOIN r USING (client, sheet) GROUP BY ALL
),
kept AS (
  SELECT r.* FROM r LEFT JOIN e USING (client, sheet)
  WHERE e.s IS NULL OR r.row_no < e.s OR (r.row_no > e.e AND NOT (r.row_no = e.e + 1
    AND r.c0 IS NULL AND r.c1 IS NULL AND r.c2 IS NULL AND r.c3 IS NULL AND r.c4 IS NULL))
)
SELECT client, 'client' AS audience, sheet,
  CAST(row_number() OVER (PARTITION BY client, sheet ORDER BY row_no) - 1 AS INT) AS row_no, c0, c1, c2, c3, c4
FROM kept"""


# --- building blocks ---

def trimmed(c: str = "c0") -> Column:
    return strip_ws(F.col(c))


def first_value(cond: Column, value: Column) -> Column:
    """Value of the lowest-row_no row that satisfies cond (an aggregate)."""
    return F.min(F.when(cond, F.struct(F.col("row_no").alias("r"), value.alias("v"))))["v"]


def label_values(rows: DataFrame) -> DataFrame:
    """Headline figures per (client, audience) read by label."""
    t = trimmed()

    def starts(labels: tuple[str, ...]) -> Column:
        out = None
        for x in labels:
            hit = t.startswith(x)
            out = hit if out is None else (out | hit)
        return F.coalesce(out, F.lit(False))

    full, wrong = F.col("sheet") == FULL_SHEET, F.col("sheet") == WRONG_SHEET
    cells = rows.groupBy("client", "audience").agg(
        first_value(full & starts(TOTAL_LABELS), F.col("c1")).alias("total_c"),
        first_value(full & starts(ONE_PLUS_LABELS), F.col("c1")).alias("one_c"),
        first_value(full & starts(TWO_PLUS_LABELS), F.col("c1")).alias("two_c"),
        first_value(wrong & starts(WRONG_LABELS), F.col("c1")).alias("wrong_c"),
        first_value(wrong & starts(SHARE_LABELS), F.col("c1")).alias("share_c"),
    )
    return cells.select(
        "client", "audience",
        digits_only(F.col("total_c")).alias("total"),
        lead_count(F.col("one_c")).alias("one_plus_count"), lead_pct(F.col("one_c")).alias("one_plus_pct"),
        lead_count(F.col("two_c")).alias("two_plus_count"), lead_pct(F.col("two_c")).alias("two_plus_pct"),
        digits_only(F.col("wrong_c")).alias("wrong_count"), lead_pct(F.col("share_c")).alias("wrong_share_pct"),
    )


def age_tables(rows: DataFrame) -> DataFrame:
    """Bucket rows among the five after each sheet's first 'Data age' header, up to 'Total'."""
    t = trimmed()
    sheet = Window.partitionBy(*SHEET)
    h = F.min(F.when(t == "Data age", F.col("row_no"))).over(sheet)
    w = rows.withColumn("t", t).withColumn("h", h).where(
        F.col("h").isNotNull() & (F.col("row_no") > F.col("h")) & (F.col("row_no") <= F.col("h") + 5)
    )
    stop = F.min(F.when(F.col("t") == "Total", F.col("row_no"))).over(sheet)
    kept = w.withColumn("stop", stop).where(
        (F.col("stop").isNull() | (F.col("row_no") < F.col("stop"))) & F.col("t").isin(list(BUCKETS))
    )
    return kept.groupBy(*SHEET, F.col("t").alias("bucket")).agg(
        F.max_by(digits_only(F.col("c1")), F.col("row_no")).alias("n")
    )


def source_tables(rows: DataFrame) -> DataFrame:
    """Tier rows after each sheet's first 'SOURCE' header, up to a 'Total', blank or empty row."""
    t = trimmed()
    sheet = Window.partitionBy(*SHEET)
    h = F.min(F.when(t == "SOURCE", F.col("row_no"))).over(sheet)
    w = rows.withColumn("t", t).withColumn("h", h).where(F.col("h").isNotNull() & (F.col("row_no") > F.col("h")))
    ends = F.col("t").isNull() | F.col("t").isin("Total", "")
    stop = F.min(F.when(ends, F.col("row_no"))).over(sheet)
    kept = w.withColumn("stop", stop).where(F.col("stop").isNull() | (F.col("row_no") < F.col("stop")))
    return kept.groupBy(*SHEET, F.col("t").alias("tier")).agg(
        *[F.max_by(digits_only(F.col(c)), F.col("row_no")).alias(n)
          for c, n in (("c1", "under_1"), ("c2", "one_to_2"), ("c3", "two_plus"), ("c4", "total"))]
    )


_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"


def report_meta(rows: DataFrame) -> DataFrame:
    """Generated date and data range per (client, audience), from row 1 of the Full Portfolio sheet."""
    pairs = rows.select("client", "audience").distinct()
    line = rows.where((F.col("sheet") == FULL_SHEET) & (F.col("row_no") == 1)).groupBy("client", "audience").agg(
        F.first("c0").alias("c0")
    )
    gen = rf"Generated{_WS}+{_DATE}"
    rng = rf"Data range:{_WS}*{_DATE}{_WS}*to{_WS}*{_DATE}"

    def date_of(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract(F.col("c0"), pattern, group), F.lit("")).try_cast("date")

    return pairs.join(line, ["client", "audience"], "left").select(
        "client", "audience", date_of(gen, 1).alias("generated"),
        date_of(rng, 1).alias("range_start"), date_of(rng, 2).alias("range_end"),
    )


def reconcile(labels: DataFrame) -> DataFrame:
    internal = labels.where(F.col("audience") == "internal").select("client", F.col("total").alias("internal_total"))
    external = labels.where(F.col("audience") == "client").select("client", F.col("total").alias("client_total"))
    j = internal.join(external, "client", "left")
    return j.select(
        "client", "internal_total", "client_total",
        F.coalesce(F.col("internal_total") == F.col("client_total"), F.lit(False)).alias("matches"),
    )


def client_view(rows: DataFrame) -> DataFrame:
    """Internal report rows without the tier block, renumbered, as the client audience sees them."""
    internal = rows.where(F.col("audience") == "internal").withColumn("t", trimmed())
    sheet = Window.partitionBy("client", "sheet")
    s = F.min(F.when(F.col("t") == "SOURCE", F.col("row_no"))).over(sheet)
    marked = internal.withColumn("s", s)
    e = F.coalesce(
        F.min(F.when((F.col("t") == "Total") & (F.col("row_no") > F.col("s")), F.col("row_no"))).over(sheet),
        F.max("row_no").over(sheet),
    )
    blank = F.col("c0").isNull() & F.col("c1").isNull() & F.col("c2").isNull() & F.col("c3").isNull() & F.col("c4").isNull()
    marked = marked.withColumn("e", e)
    in_block = F.col("s").isNotNull() & (
        F.col("row_no").between(F.col("s"), F.col("e")) | ((F.col("row_no") == F.col("e") + 1) & blank)
    )
    kept = marked.where(~in_block)
    order = Window.partitionBy("client", "sheet").orderBy("row_no")
    return kept.select(
        "client", F.lit("client").alias("audience"), "sheet",
        (F.row_number().over(order) - 1).cast("int").alias("row_no"), "c0", "c1", "c2", "c3", "c4",
    )


def report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_rows")


# --- queries ---

def parse_count_cells(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Formatted count and percentage cells of stored reports, parsed into numbers."""
    rows = report_rows(spark, base_dir).where(F.col("c1").isNotNull())
    c1 = F.col("c1")
    return rows.select("client", "audience", "sheet", "row_no", digits_only(c1).alias("digits_only"),
                       lead_count(c1).alias("lead_count"), lead_pct(c1).alias("lead_pct"))


def label_lookup(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labelled headline figures of each stored report."""
    return label_values(report_rows(spark, base_dir))


def age_table_extract(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The age-bucket table of each stored report sheet."""
    return age_tables(report_rows(spark, base_dir))


def source_table_extract(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The tier-by-age table of each stored internal report sheet."""
    return source_tables(report_rows(spark, base_dir))


def report_meta_extract(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Generated date and data range of each stored report."""
    return report_meta(report_rows(spark, base_dir))


def audience_reconcile(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether each client's internal and client reports state the same portfolio total."""
    return reconcile(label_values(report_rows(spark, base_dir)))


def audience_view(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The client-facing view of stored internal report rows."""
    return client_view(report_rows(spark, base_dir))


def extracted_metrics(rows: DataFrame) -> DataFrame:
    """One metrics record per client from its internal report rows, with audience and age-sum checks."""
    internal = rows.where(F.col("audience") == "internal")
    labels = label_values(rows)
    inner = labels.where(F.col("audience") == "internal").drop("audience")
    ages = age_tables(internal)
    age_maps = ages.groupBy("client").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("sheet") == FULL_SHEET, F.struct("bucket", "n"))))
        .alias("age_dist"),
        F.map_from_entries(F.collect_list(F.when(F.col("sheet") == WRONG_SHEET, F.struct("bucket", "n"))))
        .alias("wrong_age_dist"),
    )
    src = source_tables(internal)
    cells = F.create_map(F.lit(BUCKETS[0]), F.col("under_1"), F.lit(BUCKETS[1]), F.col("one_to_2"),
                         F.lit(BUCKETS[2]), F.col("two_plus"), F.lit("Total"), F.col("total"))
    src_maps = src.groupBy("client").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("sheet") == FULL_SHEET, F.struct("tier", cells))))
        .alias("source_full"),
        F.map_from_entries(F.collect_list(F.when(F.col("sheet") == WRONG_SHEET, F.struct("tier", cells))))
        .alias("source_wrong"),
    )
    meta = report_meta(internal).drop("audience")
    check = reconcile(labels).select("client", F.col("client_total").alias("ext_total"), F.col("matches").alias("audiences_match"))
    out = (
        inner.join(age_maps, "client", "left").join(src_maps, "client", "left")
        .join(meta, "client", "left").join(check, "client", "left")
    )
    empty_counts = F.create_map().cast(COUNT_MAP)
    empty_tiers = F.create_map().cast(TIER_MAP)
    bucket_sum = F.aggregate(F.map_values(F.coalesce("age_dist", empty_counts)), F.lit(0).cast("long"),
                             lambda a, x: a + F.coalesce(x, F.lit(0).cast("long")))
    return out.select(
        "client", "total", "one_plus_count", "one_plus_pct", "two_plus_count", "two_plus_pct", "wrong_count",
        "wrong_share_pct", "ext_total",
        F.coalesce("age_dist", empty_counts).alias("age_dist"),
        F.coalesce("wrong_age_dist", empty_counts).alias("wrong_age_dist"),
        F.coalesce("source_full", empty_tiers).alias("source_full"),
        F.coalesce("source_wrong", empty_tiers).alias("source_wrong"),
        "generated", "range_start", "range_end",
        F.coalesce("audiences_match", F.lit(False)).alias("audiences_match"),
        (bucket_sum == F.col("total")).alias("age_sum_ok"),
    )


def report_metrics_extraction(
    spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Whole extraction job: past report rows of all clients back into one metrics record per client.

    Carries the checks a reader of old reports needs: whether the internal and
    client reports agree on the total, and whether the age buckets add up.
    """
    return extracted_metrics(report_rows(spark, base_dir))
