import os

import pytest
from compare import assert_same, duck

from freshline.plans import numbers as q

CASES = [
    (q.cleaned_numbers, q.CLEANED_NUMBERS_SQL),
    (q.parsed_created_at, q.PARSED_CREATED_AT_SQL),
    (q.normalized_status, q.NORMALIZED_STATUS_SQL),
    (q.reskip_months, q.RESKIP_MONTH_SQL),
    (q.source_tiers, q.SOURCE_TIER_SQL),
    (q.whole_word_tiers, q.WHOLE_WORD_TIER_SQL),
    (q.property_keys, q.PROPERTY_KEY_SQL),
    (q.skipped_months, q.SKIPPED_MONTH_SQL),
    (q.number_ages, q.NUMBER_AGE_BUCKET_SQL),
    (q.monthly_skip_volume, q.MONTHLY_SKIP_VOLUME_SQL),
    (q.wrong_rate_by_age_tier, q.WRONG_RATE_BY_AGE_TIER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, query, sql, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(query(spark, base), duck(base), sql)


def test_clean_job_round_trip(spark, sf_small):
    written = q.clean_export_numbers(spark, sf_small)
    assert_same(written, duck(sf_small), q.CLEANED_NUMBERS_SQL)
