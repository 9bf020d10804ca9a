"""Building blocks of the DuckDB SQL that states what the export queries return.

The queries' own SQL constants (beside each query) start from these common
table expressions over the input tables phone_numbers, source_aliases and
tier_floors, so tests can compare a Spark result with an independent engine.
"""

from __future__ import annotations

from freshline.config import NA_TOKENS

AS_OF_SQL = "TIMESTAMP '2026-06-09 00:00:00'"
WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"
NA_LIST_SQL = ", ".join("'" + t + "'" for t in NA_TOKENS)


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def present_sql(col: str) -> str:
    s = strip_sql(col)
    return f"(CASE WHEN {col} IS NULL OR {s} = '' OR {s} IN ({NA_LIST_SQL}) THEN NULL ELSE {s} END)"


def floor_sql(tier: str) -> str:
    return f"(SELECT CAST(floor_date AS TIMESTAMP) FROM tier_floors WHERE tier = '{tier}')"


def allowed_sql(tier: str) -> str:
    f = floor_sql(tier)
    return f"({f} IS NULL OR d IS NULL OR d >= {f})"


def age_days_sql(ts: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {ts}, {AS_OF_SQL}) / 86400000000.0) AS BIGINT)"


def bucket_sql(days: str) -> str:
    return (
        f"CASE WHEN {days} IS NULL THEN 'Unknown' WHEN {days} <= 365 THEN '<1 year' "
        f"WHEN {days} <= 730 THEN '1-2 years' ELSE '2+ years' END"
    )


def tag_tier_sql(whole_words: bool = False) -> str:
    def has(m: str) -> str:
        if whole_words and m in ("t8", "t6", "t2"):
            return f"regexp_matches(t, '(^|[^\\p{{L}}\\p{{Nd}}_]){m}([^\\p{{L}}\\p{{Nd}}_]|$)')"
        return f"contains(t, '{m}')"

    return (
        f"CASE WHEN {has('t1.2')} AND {allowed_sql('T6')} THEN 'T6' "
        f"WHEN {has('t8')} AND {allowed_sql('T8')} THEN 'T8' "
        f"WHEN {has('t6')} AND {allowed_sql('T6')} THEN 'T6' "
        f"WHEN ({has('tier 3')} OR {has('t3')}) AND {allowed_sql('T3')} THEN 'T3' "
        f"WHEN {has('t2')} THEN 'T2' "
        f"WHEN {has('t1')} OR {has('tier 1')} OR {has('tier1')} THEN 'T1' END"
    )


RESKIP_RE = f"(?i)re-?skipped{WS}+([0-9]{{4}})-([0-9]{{1,2}})"


def cleaned_cte(whole_words: bool = False) -> str:
    """CTEs n_parsed, n_dated and cleaned (one row per phone_numbers row)."""
    return f"""n_parsed AS (
  SELECT p.*,
    {present_sql('p.created_at')} AS ca_s,
    {present_sql('p.status')} AS st_p,
    regexp_extract(p.tags, '{RESKIP_RE}', 1) AS rs_y,
    regexp_extract(p.tags, '{RESKIP_RE}', 2) AS rs_m
  FROM phone_numbers p
), n_dated AS (
  SELECT *,
    TRY_CAST(ca_s AS TIMESTAMP) AS created_ts,
    CASE WHEN rs_y <> '' THEN make_timestamp(CAST(rs_y AS BIGINT), CAST(rs_m AS BIGINT), 1, 0, 0, 0) END AS reskip_at
  FROM n_parsed
), n_eff AS (
  SELECT n.*, greatest(created_ts, reskip_at) AS d, lower(n.tags) AS t,
    a.tier AS alias_tier, CAST(f.floor_date AS TIMESTAMP) AS alias_floor
  FROM n_dated n
  LEFT JOIN source_aliases a ON a.alias = n.source
  LEFT JOIN tier_floors f ON f.tier = a.tier
), cleaned AS (
  SELECT row_id, file_id, client, id, folio, address, zip, phone, phone_type,
    created_ts AS created_at,
    CASE WHEN st_p IS NULL THEN 'Unknown' ELSE status END AS status,
    coalesce(st_p IS NOT NULL AND lower(st_p) = 'wrong number', false) AS is_wrong,
    coalesce(
      CASE WHEN alias_tier IS NOT NULL AND (alias_floor IS NULL OR d IS NULL OR d >= alias_floor)
           THEN alias_tier END,
      {tag_tier_sql(whole_words)},
      'Unknown') AS tier,
    source AS raw_source, tags, notes,
    concat_ws('|', coalesce({present_sql('folio')}, ''), coalesce({present_sql('address')}, ''),
              coalesce({present_sql('zip')}, '')) AS property_key,
    CASE WHEN created_ts IS NOT NULL THEN 'Skipped ' || strftime(created_ts, '%Y-%m') END AS skipped_month,
    reskip_at
  FROM n_eff
)"""


def survivors_cte(source: str = "cleaned", name: str = "surv", order: str = "created_at ASC NULLS LAST",
                  partition: str = "client, property_key") -> str:
    """CTE `name`: one overridden survivor per partition of `source`, aged as of the run date."""
    return f"""{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY {order}, row_id) AS rn FROM {source}
), {name} AS (
  SELECT * EXCLUDE (rn, created_at, skipped_month),
    created_at AS created_before,
    coalesce(reskip_at, created_at) AS created_at,
    CASE WHEN reskip_at IS NOT NULL THEN 'Skipped ' || strftime(reskip_at, '%Y-%m') ELSE skipped_month END
      AS skipped_month,
    reskip_at IS NOT NULL AS is_reskipped,
    {age_days_sql('coalesce(reskip_at, created_at)')} AS age_days,
    {bucket_sql(age_days_sql('coalesce(reskip_at, created_at)'))} AS bucket
  FROM {name}_ranked WHERE rn = 1
)"""


WITH_CLEANED = "WITH " + cleaned_cte() + "\n"
WITH_SURVIVORS = (
    "WITH " + cleaned_cte() + ",\n" + survivors_cte() + ",\n"
    + survivors_cte("(SELECT * FROM cleaned WHERE is_wrong)", "wsurv") + "\n"
)
