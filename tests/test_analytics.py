import os
import random
from collections import defaultdict

import numpy as np
import pytest
from compare import duck

from freshline.config import NA_TOKENS
from freshline.plans import analytics as q
from freshline.plans.common import properties
from freshline.plans.dedup import PROPERTY_SURVIVORS_SQL


def brute_force_groups(pairs):
    """Union-find over (client, key, id) links, for checking the distributed version."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for client, key, pid in pairs:
        a, b = find(("k", client, key)), find(("k", client, key))
        if pid is not None:
            b = find(("i", client, pid))
        parent[a] = b
    groups = defaultdict(list)
    for client, key, _ in pairs:
        groups[find(("k", client, key))].append(key)
    return {(c, k): min(groups[find(("k", c, k))]) for c, k, _ in pairs}


def test_identity_groups_small_chain(spark):
    # made-up keys and ids: k1-k2 share A, k2-k3 share B, k4 has none, k5 in another client shares A
    rows = [("c1", "k1", "A"), ("c1", "k2", "A"), ("c1", "k2", " B "), ("c1", "k3", "B"), ("c1", "k4", None),
            ("c1", "k4", "N/A"), ("c2", "k5", "A"), ("c1", "k3", "B")]
    df = spark.createDataFrame(rows, "client string, property_key string, id string")
    got = {(r["client"], r["property_key"]): (r["group_key"], r["group_size"], list(r["ids"]))
           for r in q.identity_groups(df, NA_TOKENS).collect()}
    assert got[("c1", "k1")] == ("k1", 3, ["A", "B"])
    assert got[("c1", "k3")] == ("k1", 3, ["A", "B"])
    assert got[("c1", "k4")] == ("k4", 1, [])
    assert got[("c2", "k5")] == ("k5", 1, ["A"])


@pytest.mark.parametrize("order", ["sorted", "shuffled", "smallest last"])
def test_identity_groups_long_chain(spark, order):
    # made-up chain: neighbouring keys share an id, so all 400 keys form one group
    names = [f"k{i:03d}" for i in range(400)]
    if order == "shuffled":
        random.Random(1).shuffle(names)
    elif order == "smallest last":
        names = names[1:] + names[:1]
    rows = [("c", name, f"id{i + step}") for i, name in enumerate(names) for step in (0, 1)]
    got = q.identity_groups(spark.createDataFrame(rows, "client string, property_key string, id string"), NA_TOKENS).collect()
    assert len(got) == 400
    assert {(r["group_key"], r["group_size"], len(r["ids"])) for r in got} == {("k000", 400, 401)}


def test_identity_groups_match_union_find(spark, sf_mid):
    out = q.property_identity_groups(spark, sf_mid).collect()
    con = duck(sf_mid)
    from freshline.plans.duckdb_sql import WITH_CLEANED, present_sql
    pairs = con.sql(WITH_CLEANED + f"SELECT client, property_key, {present_sql('id')} FROM cleaned").fetchall()
    want = brute_force_groups(pairs)
    got = {(r["client"], r["property_key"]): r["group_key"] for r in out}
    assert got == want


def test_approx_distinct_within_three_percent(spark, sf_mid):
    con = duck(sf_mid)
    exact = dict(con.sql(PROPERTY_SURVIVORS_SQL.replace(
        "SELECT client, property_key, row_id", "SELECT client, count(*) AS n FROM (SELECT client, property_key, row_id", 1)
        + ") GROUP BY client").fetchall())
    for r in q.approx_distinct_properties(spark, sf_mid).collect():
        assert abs(r["estimated_properties"] - exact[r["client"]]) <= 0.03 * exact[r["client"]]


def test_age_quantiles_rank_within_tolerance(spark, sf_mid):
    view = properties(spark, sf_mid).where("full_created_at IS NOT NULL").select("client", "full_age_days").collect()
    ages = defaultdict(list)
    for r in view:
        ages[r["client"]].append(r["full_age_days"])
    for r in q.approx_age_quantiles(spark, sf_mid).collect():
        xs = sorted(ages[r["client"]])
        n = len(xs)
        assert r["n_dated"] == n
        for qv, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = int(np.ceil(qv * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def newton_logistic(x, y, l2, iters=100):
    """Exact optimum of mean log-loss + l2 * |w[1:]|^2 by Newton's method (brute-force check)."""
    X = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(X.shape[1])
    pen = np.full(X.shape[1], 2 * l2)
    pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - y) / len(y) + pen * w
        h = (X * (p * (1 - p))[:, None]).T @ X / len(y) + np.diag(pen)
        w -= np.linalg.solve(h, g)
    return w


def test_risk_model_matches_newton(spark, sf_mid):
    training = q.risk_training_set(properties(spark, sf_mid)).collect()
    cols = ["age_years", *[f"tier_{t}" for t in q.RISK_TIERS]]
    times = [int(r["weight"]) for r in training]
    x = np.repeat(np.array([[r[c] for c in cols] for r in training]), times, axis=0)
    y = np.repeat(np.array([r["label"] for r in training]), times)
    want = newton_logistic(x, y, q.RISK_L2)
    got = {r["feature"]: r["weight"] for r in q.wrong_number_risk_model(spark, sf_mid).collect()}
    assert got["intercept"] == pytest.approx(want[0], abs=2e-3)
    for c, w in zip(cols, want[1:]):
        assert got[c] == pytest.approx(w, abs=2e-3), c


def test_risk_scores_rank_every_dated_survivor(spark, sf_mid):
    scores = q.wrong_number_risk_scores(spark, sf_mid).collect()
    dated = properties(spark, sf_mid).where("full_created_at IS NOT NULL").count()
    assert len(scores) == dated
    by_client = defaultdict(list)
    for r in scores:
        by_client[r["client"]].append((r["risk_rank"], -r["risk"], r["property_key"]))
    for rows in by_client.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)
