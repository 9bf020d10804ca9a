import os
import re

import pytest
from compare import assert_same, duck

from freshline.plans import dedup as q

CASES = [
    (q.survivor_table, q.PROPERTY_SURVIVORS_SQL),
    (q.wrong_cohort_survivors, q.WRONG_COHORT_SURVIVORS_SQL),
    (q.newest_survivors, q.NEWEST_SURVIVORS_SQL),
    (q.id_survivors, q.ID_SURVIVORS_SQL),
    (q.reskip_detect, q.RESKIP_DETECT_SQL),
    (q.run_counts, q.RUN_COUNTS_SQL),
    (q.reskip_freshness_gain, q.RESKIP_FRESHNESS_GAIN_SQL),
    (q.date_range, q.DATE_RANGE_SQL),
    (q.refresh_candidate_list, q.REFRESH_CANDIDATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, query, sql, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(query(spark, base), duck(base), sql)


def test_survivor_job_writes_and_round_trips(spark, sf_small):
    assert_same(q.property_survivors(spark, sf_small), duck(sf_small), q.PROPERTY_SURVIVORS_SQL)


def test_import_job_round_trips(spark, sf_small):
    assert_same(q.import_feed_export(spark, sf_small), duck(sf_small), q.IMPORT_FEED_SQL)


def test_reskip_detection_reads_no_column_that_it_does_not_need(spark, sf_mid, capsys):
    q.reskip_detect(spark, sf_mid).explain()
    read = re.findall(r"FileScan parquet \[([^\]]*)", capsys.readouterr().out)
    assert read and not re.search(r"\b(id|notes|phone)#", read[0])
