import pytest
from compare import assert_same, duck

from freshline.plans import book as q
from freshline.plans import metrics as m

CASES = [
    (m.snapshot_metrics_scan, m.SNAPSHOT_SCAN_SQL),
    (m.live_metrics, m.CLIENT_METRICS_SQL),
    (q.book_age_totals, q.BOOK_AGE_TOTALS_SQL),
    (q.book_wrong_totals, q.BOOK_WRONG_TOTALS_SQL),
    (q.tracking_gap, q.TRACKING_GAP_SQL),
    (q.book_source_age, q.BOOK_SOURCE_AGE_SQL),
    (q.stale_concentration, q.STALE_CONCENTRATION_SQL),
    (q.attribution_gap, q.ATTRIBUTION_GAP_SQL),
    (q.recovery_estimate, q.RECOVERY_ESTIMATE_SQL),
    (q.clients_by_size, q.CLIENTS_BY_SIZE_SQL),
    (q.clients_by_staleness, q.CLIENTS_BY_STALENESS_SQL),
    (q.clients_by_wrong_rate, q.CLIENTS_BY_WRONG_RATE_SQL),
    (q.refresh_priority, q.REFRESH_PRIORITY_SQL),
    (q.age_sum_check, q.AGE_SUM_CHECK_SQL),
    (q.tier_inventory, q.TIER_INVENTORY_SQL),
    (q.formatted_book_figures, q.FORMATTED_BOOK_FIGURES_SQL),
    (q.range_label, q.RANGE_LABEL_SQL),
    (q.book_totals_from_exports, q.BOOK_TOTALS_FROM_EXPORTS_SQL),
    (q.snapshot_vs_live_drift, q.SNAPSHOT_VS_LIVE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, query, sql, sf):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(query(spark, base), duck(base), sql)


def test_metrics_job_round_trips(spark, sf_small):
    assert_same(m.client_metrics_build(spark, sf_small), duck(sf_small), m.CLIENT_METRICS_SQL)
