import os

import pytest
from compare import assert_same, duck

from freshline.plans import scoring as q

CASES = [
    (q.client_profile, q.CLIENT_PROFILE_SQL),
    (q.client_archetype, q.CLIENT_ARCHETYPE_SQL),
    (q.top_recommendations, q.TOP_RECOMMENDATIONS_SQL),
    (q.account_enrichment, q.ACCOUNT_ENRICHMENT_SQL),
    (q.urgency_ranking, q.URGENCY_RANKING_SQL),
    (q.revenue_at_risk, q.REVENUE_AT_RISK_SQL),
    (q.severity_flags, q.SEVERITY_FLAGS_SQL),
    (q.headline_figures, q.HEADLINE_FIGURES_SQL),
    (q.talking_points, q.TALKING_POINTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, query, sql, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(query(spark, base), duck(base), sql)


def test_scorecard_from_exports(spark, sf_mid):
    assert_same(q.client_scorecard_from_exports(spark, sf_mid), duck(sf_mid), q.CLIENT_SCORECARD_SQL)


def test_cards_and_playbook_cover_every_client(spark, sf_mid):
    cards = q.health_cards(spark, sf_mid)
    profiles = q.client_profile(spark, sf_mid)
    assert cards.count() == profiles.count()
    assert all(1 <= len(r["recommendations"]) <= 3 for r in cards.collect())
    book = q.account_playbook(spark, sf_mid).collect()
    assert len(book) == profiles.count()
    ranks = sorted(r["rank"] for r in book if r["rank"] is not None)
    assert ranks == list(range(1, len(ranks) + 1))
