import os

import pytest
from compare import assert_same, duck

from freshline.plans import portfolio as q

CASES = [
    (q.source_age_matrix, q.SOURCE_AGE_MATRIX_SQL),
    (q.matrix_margins, q.MATRIX_MARGINS_SQL),
    (q.age_distribution, q.AGE_DISTRIBUTION_SQL),
    (q.status_distribution, q.STATUS_DISTRIBUTION_SQL),
    (q.portfolio_summary, q.PORTFOLIO_SUMMARY_SQL),
    (q.wrong_summary, q.WRONG_SUMMARY_SQL),
    (q.tier_insights, q.TIER_INSIGHTS_SQL),
    (q.launch_phrase, q.LAUNCH_PHRASE_SQL),
    (q.active_portfolio, q.ACTIVE_PORTFOLIO_SQL),
    (q.cohort_reconciliation, q.COHORT_RECONCILIATION_SQL),
    (q.wrong_from_tags, q.WRONG_FROM_TAGS_SQL),
    (q.tier_wrong_rate_by_client, q.TIER_WRONG_RATE_SQL),
    (q.client_freshness_trend, q.FRESHNESS_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, query, sql, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(query(spark, base), duck(base), sql)
