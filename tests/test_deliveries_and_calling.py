"""Delivery, calling and intake jobs against an independent statement of their results."""

import datetime as dt
import os

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from freshline.config import NA_TOKENS
from freshline.functions.tiers import TierRules
from freshline.operators.cleaning import annotate_numbers
from freshline.plans import calling, deliveries, intake

CASES = [
    (deliveries.portfolio_run_history, deliveries.RUN_HISTORY_SQL),
    (deliveries.import_feed_delta, deliveries.FEED_DELTA_SQL),
    (deliveries.refresh_forecast, deliveries.REFRESH_FORECAST_SQL),
    (calling.calling_queue_export, calling.CALLING_QUEUE_SQL),
    (calling.wrong_number_cleanup, calling.WRONG_NUMBER_CLEANUP_SQL),
    (calling.reskip_outcome_lift, calling.RESKIP_LIFT_SQL),
    (intake.source_capture_audit, intake.SOURCE_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, query, sql, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(query(spark, base), duck(base), sql)


# Rows below are made up for the tests.
RAW = "row_id bigint, file_id bigint, client string, folio string, address string, zip string, phone string, created_at string, status string, source string, tags string"
RULES = TierRules({"Scout": "T1"}, {})


def cleaned(spark, *rows):
    """Rows of (row_id, file_id, folio, phone, created_at, status[, source[, tags]]) of one client, cleaned."""
    full = [(r[0], r[1], "C", r[2], "1 Oak St", "01234", *r[3:6], *(r[6:] + ("Scout", "")[len(r) - 6:])) for r in rows]
    return annotate_numbers(spark.createDataFrame(full, RAW), RULES)


def files(spark, *exported):
    rows = [(k, "C", dt.datetime.fromisoformat(at)) for k, at in enumerate(exported, 1)]
    return spark.createDataFrame(rows, "file_id bigint, client string, exported_at timestamp_ntz")


def test_run_history_follows_winners_and_ageing(spark):
    rows = cleaned(
        spark,
        (1, 1, "A", "1", "2024-06-01", "x"), (2, 1, "B", "2", "", "x"),
        (3, 2, "B", "3", "2025-01-01", "x"), (4, 2, "A", "1", "2024-06-01", "x"),
        (5, 3, "A", "4", "2020-01-01", "x"), (6, 9, "Z", "5", "2020-01-01", "x"),
    )
    exports = files(spark, "2025-06-01T10:00", "2025-06-02T00:00", "2025-06-02T00:00", "2027-06-01T00:00")
    got = deliveries.run_history(rows, exports).orderBy("run_no").select(
        "run_no", "source_rows", "properties", "new_properties", "under_1", "one_to_2", "two_plus", "undated")
    assert [tuple(r) for r in got.collect()] == [
        (1, 2, 2, 2, 1, 0, 0, 1),   # A is 365 days old
        (2, 4, 2, 0, 1, 1, 0, 0),   # A is 366 days old, B got a date
        (3, 5, 2, 0, 1, 0, 1, 0),   # an older number won A on the same day
        (4, 5, 2, 0, 0, 0, 2, 0),   # nothing came, both aged on
    ]


def test_repeated_delivery_changes_neither_queue_nor_feed(spark):
    first = [(1, 1, "A", "(555) 010-2000", "2025-01-01", "x"), (2, 1, "B", "5550102000", "2025-02-01", "x"),
             (3, 1, "C", "7", "2025-03-01", "Wrong Number"), (4, 1, "C", "8", "2025-03-01", "x"), (5, 1, "D", "9", "", "x"),
             (6, 1, "E", "10", "2025-03-01", "x"), (7, 1, "C", "10", "2025-03-01", " do not CALL ")]
    again = [(r[0] + 100, 2, *r[2:]) for r in first]
    once = sorted(calling.calling_queue(cleaned(spark, *first)).collect())
    assert [(r["number"], r["position"], r["properties"]) for r in once] == [("5550102000", 1, 2), ("9", 2, 1)]
    assert once[0]["property_key"] == "B|1 Oak St|01234"
    assert sorted(calling.calling_queue(cleaned(spark, *first, *again)).collect()) == once
    exports = files(spark, "2025-06-01T10:00", "2025-07-01T00:00")
    assert deliveries.feed_delta(cleaned(spark, *first, *again), exports).count() == 0


def test_aliases_that_disagree_suggest_no_tier(spark):
    rows = cleaned(spark, *[(k, 1, "A", "1", "", "x", s) for k, s in enumerate(["scout ", "LIST", "NA", None, "  ", "odd"])])
    aliases = spark.createDataFrame([("Scout", "T1"), ("SCOUT", "T1"), ("List", "T2"), ("list", "T3")], "alias string, tier string")
    got = {r["source"]: (r["numbers"], r["suggested_tier"]) for r in intake.source_audit(rows, aliases, NA_TOKENS).collect()}
    assert got == {"scout ": (1, "T1"), "LIST": (1, None), None: (3, None), "odd": (1, None)}


def test_unreadable_rows_are_set_aside_unchanged(spark, tmp_path):
    raw = spark.createDataFrame([
        (1, 1, "C", "A", "1 Oak St", "01234", "1", "2025-02-30", "x", "Scout", "Re-Skipped 2025-13"),
        (2, 1, "C", "A", "1 Oak St", "01234", "1", "2025-02-28", "x", "Scout", "Re-Skipped 2025-1, Re-Skipped 2025-13"),
        (3, 1, "C", "A", "1 Oak St", "01234", "1", " n/a ", "x", "Scout", None),
    ], RAW)
    got = intake.tolerant_intake(raw, RULES, str(tmp_path))
    assert sorted((r["row_id"], r["field"], r["value"]) for r in got.collect()) == [
        (1, "created_at", "2025-02-30"), (1, "tags", "Re-Skipped 2025-13")]
    assert spark.read.parquet(str(tmp_path / "quarantine")).drop("faults").collect() == raw.where("row_id = 1").collect()
    assert {r["row_id"] for r in spark.read.parquet(str(tmp_path / "all_numbers")).collect()} == {2, 3}


def test_numbers_of_one_property_are_dealt_over_several_tasks(spark):
    # one property with very many numbers, made up for the test
    pairs = spark.range(2000).selectExpr(
        "'C' as client", "if(id < 1900, 'A', 'B') as property_key", "cast(id as string) as number", "id = 7 as is_wrong")
    marked = calling.with_exclusions(pairs, 8)
    dealt = calling.with_exclusions(pairs.where("not is_wrong"), 8).where("property_key = 'A'")
    assert {(r["property_key"], r["excluded"]): r["count"] for r in marked.groupBy("property_key", "excluded").count().collect()} == {
        ("A", True): 1900, ("B", False): 100}
    assert dealt.select(F.spark_partition_id()).distinct().count() > 1
