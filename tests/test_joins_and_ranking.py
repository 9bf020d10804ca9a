from pyspark.sql import Window
from pyspark.sql import functions as F

from freshline.operators.joins import bounded_broadcast
from freshline.operators.ranking import ranked_within


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_broadcast_hints_only_under_the_bound(spark):
    big = spark.range(0, 2000).withColumn("k", F.col("id") % 7)
    small = spark.range(0, 7).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, max_rows=7), "k")
        plain = big.join(bounded_broadcast(small, max_rows=6), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(plain)
        assert sorted(hinted.collect()) == sorted(plain.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _brute_positions(df, group, order):
    w = Window.partitionBy(group).orderBy(*order)
    return sorted(tuple(r) for r in df.withColumn("position", F.row_number().over(w)).collect())


def test_ranked_within_matches_a_window(spark):
    # One large group, several small ones, ties broken by a unique id.
    rows = [("big", i % 13, i) for i in range(500)] + [(f"g{j}", j % 3, 1000 + j) for j in range(20)]
    df = spark.createDataFrame(rows, "grp string, score int, uid long")
    ranked = ranked_within(df, ["grp"], [F.col("score"), F.col("uid")], num_partitions=6)
    got = sorted(tuple(r) for r in ranked.select("grp", "score", "uid", "position").collect())
    assert got == _brute_positions(df, "grp", ["score", "uid"])


def test_ranked_within_without_broadcast_of_offsets(spark, monkeypatch):
    import freshline.operators.ranking as ranking

    monkeypatch.setattr(ranking, "bounded_broadcast", lambda df: bounded_broadcast(df, max_rows=0))
    rows = [("a", i, i) for i in range(50)] + [("b", i, 100 + i) for i in range(30)]
    df = spark.createDataFrame(rows, "grp string, score int, uid long")
    ranked = ranking.ranked_within(df, ["grp"], [F.col("score"), F.col("uid")], num_partitions=4)
    got = sorted(tuple(r) for r in ranked.select("grp", "score", "uid", "position").collect())
    assert got == _brute_positions(df, "grp", ["score", "uid"])
