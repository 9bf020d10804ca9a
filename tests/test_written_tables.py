"""What the jobs write, checked against values worked out by hand. All rows are made up for the tests."""

import pytest

from freshline.config import NA_TOKENS, FreshnessConfig
from freshline.functions.tiers import TierRules
from freshline.operators.cleaning import CLEAN_COLUMNS, annotate_numbers, check_required_columns
from freshline.operators.survivors import property_states
from freshline.plans import dedup, ingest, numbers, reports
from freshline.sources.csv_exports import _both_cases, read_export_csv
from freshline.streaming import exports

RAW = "row_id bigint, file_id bigint, client string, id string, folio string, address string, zip string, phone string, phone_type string, created_at string, status string, source string, tags string, notes string"
RULES = TierRules({"Scout": "T1"}, {})


def number(row_id, client="0001", created="2025-01-02", tags="", folio="F1"):
    return (row_id, 1, client, None, folio, " 1 Oak St", "01234", "555", None, created, "Answered", "Scout", tags, None)


def cleaned(spark, *rows):
    return annotate_numbers(spark.createDataFrame(list(rows), RAW), RULES, FreshnessConfig())


def test_clients_that_look_like_numbers_stay_text(spark, tmp_path):
    table = cleaned(spark, number(1), number(2, client="0002")).select(*CLEAN_COLUMNS)
    numbers.write_all_numbers(table, str(tmp_path / "all"))
    back = numbers.read_all_numbers(spark, str(tmp_path / "all"), table.schema)
    assert sorted(r["client"] for r in back.collect()) == ["0001", "0002"]
    assert sorted(back.collect()) == sorted(table.collect())


def test_feed_has_four_columns_per_client(spark, tmp_path):
    feed = spark.createDataFrame([("0001", "F1|1 Oak St|01234", "F1", " 1 Oak St", "01234", "Skipped 2025-01")],
                                 "client string, property_key string, folio string, address string, zip string, tag string")
    back = dedup.write_feed(feed, str(tmp_path / "feed"), NA_TOKENS)
    assert back.collect() == feed.collect()
    assert spark.read.parquet(str(tmp_path / "feed" / "client=0001")).columns == ["FOLIO", "ADDRESS", "ZIP", "Skipped Month-YYYY"]


def test_survivors_are_written_in_row_order_with_a_manifest(spark, tmp_path):
    from freshline.operators.survivors import SURVIVOR_COLUMNS, survivors

    rows = survivors(property_states(cleaned(spark, *[number(k, folio=f"F{k}") for k in (5, 3, 4, 1, 2)])), "full").select(*SURVIVOR_COLUMNS)
    dedup.write_survivors(rows, str(tmp_path))
    for path in (tmp_path / "survivors").rglob("*.parquet"):
        ids = [r["row_id"] for r in spark.read.parquet(str(path)).collect()]
        assert ids == sorted(ids)
    manifest = spark.read.json(str(tmp_path / "manifest")).collect()
    assert [(r["client"], r["survivors"], r["label"]) for r in manifest] == [("0001", 5, "0k")]


def test_bad_dates_and_missing_columns_fail(spark):
    with pytest.raises(Exception):
        cleaned(spark, number(1, created="soon")).collect()
    with pytest.raises(Exception):
        cleaned(spark, number(1, tags="Re-Skipped 2026-13")).collect()
    with pytest.raises(ValueError, match="zip"):
        check_required_columns(spark.createDataFrame([number(1)], RAW).drop("zip"))


def test_a_batch_applied_again_changes_nothing(spark, tmp_path):
    batches = [property_states(cleaned(spark, number(k, folio=f"F{k}"), number(k + 10, created=f"202{k}-01-01"))) for k in (4, 1)]
    for batch in [*batches, batches[0]]:
        table = ingest.upsert_batch(batch, str(tmp_path / "store"))
    assert {r["property_key"][:2]: r["full"]["v"]["row_id"] for r in table.collect()} == {"F4": 4, "F1": 11}


def test_a_replayed_stream_batch_changes_nothing(spark, tmp_path):
    batches = [cleaned(spark, number(5, created="2026-01-01"), number(6, folio="F2", created="")), cleaned(spark, number(7, created="2020-01-01")),
               cleaned(spark, number(8, created="2026-02-01"), number(3, folio="F2", created="2025-01-01"))]
    for k in (0, 1, 1, 2, 2):
        exports.apply_winners(batches[k], k, str(tmp_path), FreshnessConfig().as_of)
    assert {r["property_key"][:2]: r["row_id"] for r in exports.read_survivors(spark, str(tmp_path)).collect()} == {"F1": 7, "F2": 3}
    assert {(r["bucket"], r["n"]) for r in exports.read_age_counts(spark, str(tmp_path)).collect()} == {("2+ years", 1), ("1-2 years", 1)}


def test_csv_files_of_any_layout(spark, tmp_path):
    files = {
        1: 'ID,FOLIO,ADDRESS,ZIP,STATUS\nA1,007,"1 Oak St, ""rear""",01234,N/A\n,008," line\nbreak",,ok\n',
        2: "ZIP;FOLIO;ADDRESS\n09999;F9;9 Elm, west\n",
        3: "ADDRESS,ID,FOLIO\n3 Ash,A3,F3\n",
    }
    rows = []
    for k, text in files.items():
        (tmp_path / f"{k}.csv").write_text(text)
        rows.append((k, f"c{k}", str(tmp_path / f"{k}.csv")))
    known = spark.createDataFrame(rows, "file_id bigint, client string, path string")
    got = {(r["file_id"], r["row_no"]): (r["client"], r["id"], r["folio"], r["address"], r["zip"], r["status"]) for r in read_export_csv(spark, str(tmp_path), known).collect()}
    assert got == {
        (1, 0): ("c1", "A1", "007", '1 Oak St, "rear"', "01234", None), (1, 1): ("c1", None, "008", " line\nbreak", None, "ok"),
        (2, 0): ("c2", None, "F9", "9 Elm, west", "09999", None), (3, 0): ("c3", "A3", "F3", "3 Ash", None, None),
    }
    with pytest.raises(FileNotFoundError):
        read_export_csv(spark, str(tmp_path), known.selectExpr("file_id", "client", "cast(null as string) as path"))


def test_csv_exports_are_read_in_pieces(spark, tmp_path):
    """Small pieces cut quoted values, which hold line breaks, quotes and what looks like records; one export came in two parts."""
    import csv
    import random

    draw = random.Random(3)
    bits = ["a", '"', '""', ",", ";", "\n", "\r\n", '\n"', '",', " ", "5\" pipe", "x\n1,2,3\n"]
    want, rows = {}, []
    for k, mark in enumerate(",;,"):
        records = [["".join(draw.choices(bits, k=draw.randrange(7))) or None for _ in range(2)] + [f"{n}"] for n in range(400)]
        want |= {(k, n): tuple(record) for n, record in enumerate(records)}
        names = ["NOTES", "ADDRESS", "FOLIO"]
        for part, some in enumerate([[names, *records]] if k else [[names, *records[:150]], records[150:]]):
            path = tmp_path / f"{k}-{part}.csv"
            with open(path, "w", newline="") as out:
                csv.writer(out, delimiter=mark, lineterminator="\r\n" if k == 2 else "\n").writerows(some)
            rows.append((k, "c", str(path)))
    known = spark.createDataFrame(rows, "file_id bigint, client string, path string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        got = read_export_csv(spark, str(tmp_path), known).select("file_id", "row_no", "notes", "address", "folio").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_every_csv_export_may_have_its_own_layout(spark, tmp_path):
    rows = []
    for k in range(1_001):
        (tmp_path / f"{k}.csv").write_text(f"EXTRA {k},FOLIO\nx,F{k}\n")
        rows.append((k, "c", str(tmp_path / f"{k}.csv")))
    got = read_export_csv(spark, str(tmp_path), spark.createDataFrame(rows, "file_id bigint, client string, path string"))
    assert {(r["file_id"], r["row_no"], r["folio"]) for r in got.collect()} == {(k, 0, f"F{k}") for k in range(1_001)}


def test_client_view_of_the_book_names_no_untracked_client(spark, sf_mid):
    rows = reports.book_diagnosis(spark, sf_mid).collect()
    assert not [r for r in rows if r["audience"] == "client" and "untracked_names" in r["metric"]]
    for section in ("client_ages", "client_wrong_rates"):
        assert {r["audience"] for r in rows if r["section"] == section} == {"internal", "client"}


def test_lines_of_csv_exports_are_followed_without_a_shuffle(spark, capsys):
    # made-up lines: a quoted value that runs over a line break, then a plain record
    lines = spark.createDataFrame(
        [(1, "a.csv", 0, k, line, False, ",") for k, line in enumerate(['ID,NOTES', '1,"two', 'lines"', '2,x'])],
        "file_id bigint, name string, piece bigint, at bigint, line string, returned boolean, delimiter string").coalesce(1)
    followed = _both_cases(lines)
    followed.explain()
    assert "Exchange" not in capsys.readouterr().out
    rows = followed.orderBy("at").select("from_outside", "to_outside", "records_outside").collect()
    assert [tuple(r) for r in rows] == [(False, False, 1), (False, True, 2), (True, False, 2), (False, False, 3)]
