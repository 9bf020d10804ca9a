"""Row-level cleaning of raw export numbers.

Cleaning is a pure projection: it keeps every row and never shuffles, unless
the source aliases are too many to be part of the plan and are joined. Each
derived column is computed once in an early projection and reused, so the
regular expressions run once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshline.config import DEFAULT_CONFIG, REQUIRED_EXPORT_COLUMNS, FreshnessConfig
from freshline.functions.dates import parse_created_text, reskip_from_parts, reskip_mark, reskip_parts, skipped_month
from freshline.functions.text import missing_stripped, present_stripped, strip_ws
from freshline.functions.tiers import TierRules, resolve_tier
from freshline.operators.joins import bounded_broadcast

# Columns of the cleaned all-numbers table, in order.
CLEAN_COLUMNS = (
    "row_id", "file_id", "client", "id", "folio", "address", "zip", "phone", "phone_type",
    "created_at", "status", "is_wrong", "tier", "raw_source", "tags", "notes",
    "property_key", "skipped_month",
)

# Pass-through columns that some exports lack; they are filled with null.
OPTIONAL_EXPORT_COLUMNS = ("id", "phone", "phone_type", "notes", "file_id")


def check_required_columns(raw: DataFrame) -> None:
    """Fail early when an export lacks a column that cleaning reads."""
    missing = [c for c in ("row_id", "client", *REQUIRED_EXPORT_COLUMNS) if c not in raw.columns]
    if missing:
        raise ValueError(f"export is missing required columns: {', '.join(missing)}")


def property_key(folio, address, zip_code, na_tokens) -> F.Column:
    """folio|address|zip from already-stripped parts, missing parts as empty text."""
    parts = [F.coalesce(present_stripped(c, na_tokens), F.lit("")) for c in (folio, address, zip_code)]
    return F.concat_ws("|", *parts)


def status_columns(stripped_status, raw_status, na_tokens) -> tuple[F.Column, F.Column]:
    """(status with 'Unknown' for missing values, wrong-number flag) from the stripped and raw status."""
    missing = missing_stripped(stripped_status, na_tokens)
    is_wrong = ~missing & (F.lower(stripped_status) == F.lit("wrong number"))
    return F.when(missing, F.lit("Unknown")).otherwise(raw_status), is_wrong


def annotate_numbers(
    raw: DataFrame,
    rules: TierRules,
    config: FreshnessConfig = DEFAULT_CONFIG,
    whole_word_tags: bool = False,
) -> DataFrame:
    """Cleaned numbers plus the helper column reskip_at used by deduplication.

    Work is staged over three projections so every regular expression runs
    once per row: the first strips text and extracts the re-skip mark, the
    second parses and normalizes from those columns, the third attributes
    the tier from the parsed dates.
    """
    check_required_columns(raw)
    for c in OPTIONAL_EXPORT_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("long" if c == "file_id" else "string"))
    tokens = config.na_tokens
    tags_lower = F.lower(F.col("tags"))
    stripped = raw.select(
        "row_id", "file_id", "client", "id", "folio", "address", "zip", "phone", "phone_type",
        "status", "source", "tags", "notes",
        strip_ws(F.col("created_at")).alias("_created"),
        strip_ws(F.col("status")).alias("_status"),
        strip_ws(F.col("folio")).alias("_folio"),
        strip_ws(F.col("address")).alias("_address"),
        strip_ws(F.col("zip")).alias("_zip"),
        reskip_mark(F.col("tags"), tags_lower).alias("_rs_mark"),
        tags_lower.alias("_tags_lower"),
    )
    stripped = stripped.withColumn("_created", present_stripped(F.col("_created"), tokens))
    rs_year, rs_month = reskip_parts(F.col("_rs_mark"))
    status, is_wrong = status_columns(F.col("_status"), F.col("status"), tokens)
    parsed = stripped.select(
        "row_id", "file_id", "client", "id", "folio", "address", "zip", "phone", "phone_type",
        parse_created_text(F.col("_created"), config.strict).alias("created_at"),
        status.alias("status"),
        is_wrong.alias("is_wrong"),
        F.col("source").alias("raw_source"),
        "tags", "notes", "_tags_lower",
        reskip_from_parts(rs_year, rs_month, F.col("tags"), config.strict).alias("reskip_at"),
        property_key(F.col("_folio"), F.col("_address"), F.col("_zip"), tokens).alias("property_key"),
    )
    alias_tier = F.try_element_at(rules.alias_map(), F.col("raw_source"))
    if rules.alias_table is not None:
        parsed = parsed.join(bounded_broadcast(rules.alias_table), F.col("raw_source") == F.col("alias"), "left")
        alias_tier = F.col("alias_tier")
    dated = parsed.withColumns({
        "_d": F.greatest(F.col("created_at"), F.col("reskip_at")),
        "_alias_tier": alias_tier,
    })
    return dated.select(
        "row_id", "file_id", "client", "id", "folio", "address", "zip", "phone", "phone_type",
        "created_at", "status", "is_wrong",
        resolve_tier(F.col("_alias_tier"), F.col("_tags_lower"), F.col("_d"), rules, whole_word_tags).alias("tier"),
        "raw_source", "tags", "notes", "property_key",
        skipped_month(F.col("created_at")).alias("skipped_month"),
        "reskip_at",
    )


def clean_numbers(raw: DataFrame, rules: TierRules, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The all-numbers table: one cleaned row per exported number."""
    return annotate_numbers(raw, rules, config).select(*CLEAN_COLUMNS)
