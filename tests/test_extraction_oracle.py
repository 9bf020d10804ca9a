import os

import pytest
from compare import assert_same, duck

from freshline.plans import extraction as q

CASES = [
    (q.parse_count_cells, q.PARSE_COUNT_CELLS_SQL),
    (q.label_lookup, q.LABEL_LOOKUP_SQL),
    (q.age_table_extract, q.AGE_TABLE_EXTRACT_SQL),
    (q.source_table_extract, q.SOURCE_TABLE_EXTRACT_SQL),
    (q.report_meta_extract, q.REPORT_META_EXTRACT_SQL),
    (q.audience_reconcile, q.AUDIENCE_RECONCILE_SQL),
    (q.audience_view, q.AUDIENCE_VIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, query, sql, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(query(spark, base), duck(base), sql)


def test_client_view_has_no_tier_rows(spark, sf_mid):
    tiers = {r["alias"] for r in spark.read.parquet(os.path.join(sf_mid, "source_aliases.parquet")).collect()}
    tiers |= {r["tier"] for r in spark.read.parquet(os.path.join(sf_mid, "source_aliases.parquet")).collect()}
    view = q.audience_view(spark, sf_mid).collect()
    assert view
    assert not [r for r in view if r["c0"] is not None and r["c0"].strip() in tiers | {"SOURCE"}]


def test_extraction_gives_one_record_per_internal_client(spark, sf_mid):
    out = q.report_metrics_extraction(spark, sf_mid)
    internal = spark.read.parquet(os.path.join(sf_mid, "report_rows.parquet")).where("audience = 'internal'")
    assert out.count() == internal.select("client").distinct().count()
