import os

from freshline.plans import extraction, metrics, reports


def test_report_rows_read_back_to_the_metrics(spark, sf_mid):
    rows = reports.portfolio_report_rows(spark, sf_mid).cache()
    back = {r["client"]: r for r in extraction.extracted_metrics(rows).collect()}
    live = {r["client"]: r for r in metrics.live_metrics(spark, sf_mid).collect()}
    assert back.keys() == live.keys()
    for client, m in live.items():
        b = back[client]
        for f in ("total", "one_plus_count", "one_plus_pct", "two_plus_count", "two_plus_pct", "wrong_count"):
            assert b[f] == m[f], (client, f)
        assert b["wrong_share_pct"] == m["wrong_share_pct"]
        assert dict(b["age_dist"]) == dict(m["age_dist"])
        assert dict(b["wrong_age_dist"]) == dict(m["wrong_age_dist"])
        assert {k: dict(v) for k, v in b["source_full"].items()} == {k: dict(v) for k, v in m["source_full"].items()}
        assert {k: dict(v) for k, v in b["source_wrong"].items()} == {k: dict(v) for k, v in m["source_wrong"].items()}
        assert str(b["range_start"]) == m["range_start"] and str(b["range_end"]) == m["range_end"]
        assert b["audiences_match"] and b["age_sum_ok"] == (sum(m["age_dist"].values()) == m["total"])


def test_client_reports_hold_no_tier_rows(spark, sf_mid):
    rows = reports.portfolio_report_rows(spark, sf_mid).where("audience = 'client'").collect()
    assert rows and not [r for r in rows if r["c0"] in ("SOURCE", "T1", "T2", "T3", "T6", "T8", "Unknown", "Others")]


def test_findings_are_five_or_one_notice(spark, sf_mid):
    out = reports.finding_rows(spark, sf_mid).collect()
    sets = {}
    for r in out:
        sets.setdefault((r["client"], r["cohort"], r["audience"]), []).append(r["finding_no"])
    assert sets
    assert all(sorted(v) in ([1, 2, 3, 4, 5], [1]) for v in sets.values())
    assert all(len(v) == 5 for (c, cohort, a), v in sets.items() if cohort == "full")


def test_book_diagnosis_client_view_is_a_subset(spark, sf_mid):
    rows = reports.book_diagnosis(spark, sf_mid).collect()
    internal = {(r["section"], r["metric"]) for r in rows if r["audience"] == "internal"}
    client = {(r["section"], r["metric"]) for r in rows if r["audience"] == "client"}
    assert client and client < internal
    assert not {s for s, _ in client} & {"sources", "refresh_priority", "recovery", "untracked_volume"}
