"""Run configuration shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field

# Cell texts that count as a missing value, besides null and blank text.
NA_TOKENS = ("N/A", "NA", "NULL", "null", "nan", "NaN", "None", "n/a", "#N/A", "<NA>")

# Export columns that cleaning needs, by their snake_case names.
REQUIRED_EXPORT_COLUMNS = ("folio", "address", "zip", "created_at", "status", "source", "tags")

# Original export headers, in the order the required-column check reports them.
REQUIRED_HEADERS = ("FOLIO", "ADDRESS", "ZIP", "NUMBER CREATED AT", "STATUS", "SOURCE", "TAGS")

# Output header of each cleaned column when a table is written back for the CRM.
EXPORT_HEADERS = {
    "id": "ID",
    "folio": "FOLIO",
    "address": "ADDRESS",
    "zip": "ZIP",
    "phone": "PHONE",
    "phone_type": "PHONE TYPE",
    "created_at": "NUMBER CREATED AT",
    "status": "STATUS",
    "tier": "SOURCE",
    "tags": "TAGS",
    "notes": "NOTES",
    "skipped_month": "Skipped Month-YYYY",
}

# Age buckets in report order.
BUCKETS = ("<1 year", "1-2 years", "2+ years")
UNKNOWN_BUCKET = "Unknown"

# Tiers that book-level reporting keeps; every other tier folds into Unknown.
REPORTING_TIERS = ("T1", "T2", "T3", "T6", "T8", "Others", "Unknown")


@dataclass(frozen=True)
class FreshnessConfig:
    """Parameters of a run.

    as_of: the instant data ages are measured against (naive, no time zone).
    strict: fail on unparseable dates and impossible re-skip months; when False
        such values become null instead.
    excluded_clients: portfolios left out of book-wide figures and scoring.
    recovery_rate: share of 2+ year records a refresh is expected to recover.
    max_rule_rows: rules held in a query's plan; more source aliases than that are joined as a table.
    """

    as_of: str = "2026-06-09 00:00:00"
    strict: bool = True
    na_tokens: tuple[str, ...] = NA_TOKENS
    excluded_clients: tuple[str, ...] = field(default=("Quillon Property Group",))
    recovery_rate: float = 0.20
    max_rule_rows: int = 10_000

    @property
    def as_of_date(self) -> str:
        return self.as_of[:10]


DEFAULT_CONFIG = FreshnessConfig()
