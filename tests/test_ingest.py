import os

import pytest
from compare import assert_same, duck

from freshline.plans import dedup, ingest as q
from freshline.sources.exports import stage_exports


@pytest.mark.parametrize("query,sql", [
    (q.mixed_dialect_ingest, q.MIXED_DIALECT_SQL),
    (q.latest_export_numbers, q.LATEST_EXPORT_SQL),
    (q.export_staging_refresh, q.STAGING_SQL),
], ids=["mixed_dialect_ingest", "latest_export_numbers", "export_staging_refresh"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, query, sql, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(query(spark, base), duck(base), sql)


def test_upsert_equals_full_dedup(spark, sf_mid):
    want = dedup.survivor_table(spark, sf_mid).select(
        "client", "property_key", "row_id", "created_at", "tier", "skipped_month", "is_reskipped")
    got = q.survivor_merge_upsert(spark, sf_mid)
    assert sorted(got.collect()) == sorted(want.collect())


def test_stage_is_reused_and_refreshable(spark, sf_small, tmp_path):
    root = str(tmp_path / "stage")
    first = stage_exports(spark, sf_small, root)
    again = stage_exports(spark, sf_small, root)
    assert first.inputFiles() == again.inputFiles()
    fresh = stage_exports(spark, sf_small, root, refresh=True)
    assert fresh.inputFiles() != first.inputFiles()
    assert fresh.count() == first.count() == spark.read.parquet(os.path.join(sf_small, "phone_numbers.parquet")).count()


def test_stage_ignores_a_stopped_build(spark, sf_small, tmp_path):
    root = tmp_path / "stage"
    # a build folder without a commit marker stands for a run stopped part-way
    (root / "attempt-00000000000000000001-deadbeef").mkdir(parents=True)
    rows = stage_exports(spark, sf_small, str(root))
    assert rows.count() == spark.read.parquet(os.path.join(sf_small, "phone_numbers.parquet")).count()


def test_rule_tables_are_read_again_after_they_change(spark, tmp_path):
    import datetime as dt

    from freshline.sources.tables import load_tier_rules

    base = str(tmp_path)
    floors = spark.createDataFrame([("T3", dt.date(2025, 4, 1))], "tier string, floor_date date")
    floors.write.parquet(f"{base}/tier_floors.parquet")
    aliases = spark.createDataFrame([("Lead Scout", "T1")], "alias string, tier string")
    aliases.write.parquet(f"{base}/source_aliases.parquet")
    assert load_tier_rules(spark, base).aliases == {"Lead Scout": "T1"}
    replaced = spark.createDataFrame([("Lead Scout", "T2"), ("Other", "Others")], "alias string, tier string")
    replaced.write.mode("overwrite").parquet(f"{base}/source_aliases.parquet")
    assert load_tier_rules(spark, base).aliases == {"Lead Scout": "T2", "Other": "Others"}


def test_a_large_alias_table_gives_the_same_tiers(spark, sf_small, tmp_path):
    from freshline.operators.cleaning import clean_numbers
    from freshline.sources.tables import load_tier_rules, read_table

    base = str(tmp_path)
    read_table(spark, sf_small, "tier_floors").write.parquet(f"{base}/tier_floors.parquet")
    more = spark.range(20_000).selectExpr("concat('Provider ', id) as alias", "'T1' as tier")
    read_table(spark, sf_small, "source_aliases").select("alias", "tier").union(more).write.parquet(f"{base}/source_aliases.parquet")
    numbers = read_table(spark, sf_small, "phone_numbers")
    large, small = (clean_numbers(numbers, load_tier_rules(spark, folder)).select("row_id", "tier") for folder in (base, sf_small))
    assert load_tier_rules(spark, base).alias_table is not None
    assert sorted(large.collect()) == sorted(small.collect())
