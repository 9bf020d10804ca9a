"""Operators on web pages. All pages and addresses are made up for the tests."""

import base64
import datetime as dt
import gzip
import hashlib
import itertools
import random

from freshline.llm import page_text, url_filters, web_archive

PAGES = "page_id bigint, url string, html string, archive string"  # archive clashes with a result column


def test_loser_tree_merges_any_runs():
    draw = random.Random(1)
    for n in range(12):
        runs = [sorted((draw.randrange(9),) for _ in range(draw.randrange(6))) for _ in range(n)]
        assert list(web_archive.LoserTree([iter(run) for run in runs])) == sorted(itertools.chain(*runs))


def test_archives_give_back_every_payload(spark):
    payloads = ["<p>é</p>", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n", "\r\n\r\n", "\n", "", None, "<p>é</p>", "x\r", "WARC/1.1"]
    rows = [(10 - k, f"http://b.example/{k}\r\nX: y" if k else None, html, "x") for k, html in enumerate(payloads)]
    got = web_archive.archived(spark.createDataFrame(rows, PAGES), dt.datetime(2026, 1, 2)).collect()
    first = {}
    for page, _, html, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page)
    want = set()
    for page, _, html, _ in rows:
        raw, refers = (html or "").encode(), first[html or ""]
        want.add((page, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), *(("response", None) if refers == page else ("revisit", refers))))
    assert {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got} == want
    ordered = [(r["url_key"], r["captured_at"], r["page_id"]) for r in sorted(got, key=lambda r: (r["part"], r["place"]))]
    assert ordered == sorted(ordered)
    assert web_archive.archived(spark.createDataFrame([], PAGES), dt.datetime(2026, 1, 2)).count() == 0


def test_records_are_fetched_by_the_index_of_several_crawls(spark, tmp_path):
    draw = random.Random(4)
    pages = {(crawl, k): "".join(chr(draw.choice([*range(1, 300), 0x4E2D, 0x1F600])) for _ in range(draw.randrange(900))) for crawl in (1, 2) for k in range(300)}
    for crawl in (1, 2):
        rows = [(k, f"http://{'ab'[k % 2]}.example/{k // 2 % 50}", html, "x") for (c, k), html in pages.items() if c == crawl]
        web_archive.write_archives(spark.createDataFrame(rows * 2, PAGES).repartition(3), str(tmp_path / f"crawl-{crawl}"), dt.datetime(2026, crawl, 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5_000)  # many pieces in each archive
    try:
        got = web_archive.merged_histories(web_archive.read_captures(spark, str(tmp_path)), together=100).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 1_200 and len({r["part"] for r in got}) > 5
    ordered = [(r["url_key"], r["captured_at"], r["page_id"]) for r in sorted(got, key=lambda r: (r["part"], r["place"]))]
    assert ordered == sorted(ordered)
    for row in got:
        with open(row["archive"].removeprefix("file:"), "rb") as archive:
            fields, payload = web_archive.record_at(archive, row["offset"], row["length"])
        assert fields["WARC-Target-URI"] == row["url"] and fields["WARC-Date"] == row["captured_at"]
        assert payload.decode() == ("" if row["record_type"] == "revisit" else pages[int(row["captured_at"][6]), row["page_id"]])
    for path in tmp_path.rglob("part-*"):
        assert gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") == sum(row["archive"].endswith(path.name) for row in got)


def test_very_long_records_are_packed_in_several_members():
    for size in (1, web_archive.MEMBER_BYTES, web_archive.MEMBER_BYTES + 1, 40_000_000):
        record = b"abcdefg\n" * (size // 8) + b"x" * (size % 8)
        members = web_archive.packed(record)
        assert members[-1] == 0 and gzip.decompress(members) == record
        assert web_archive.unpacked(members) == web_archive.unpacked(members[10:-1]) == (record, len(members))


def test_url_rules_and_patterns(spark):
    urls = ["https://WWW.Example.com/en/a", "http://m.example.com/en/b?x", "http://com/", "http://x.com", "http://a.net/fr/1#t", None, "no host",
            "http://ads.a.org/x", "http://loads.a.org/x", "http://a.org/x/login", "http://a.org/x/loginpage", "http://a.org/i.PNG", "http://a.org/i.png/x"]
    rows = [(k, url, None, "x") for k, url in enumerate(urls)]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filters.judged(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[1] == ("m.example.com", "/en/b", "example.com/en/", "block")
    assert got[2] == ("com", "/", "com/", "allow") and got[3] == ("x.com", "", None, "allow")
    assert got[4] == ("a.net", "/fr/1", "net/fr/", "block") and got[5] == got[6] == ("", "", None, "allow")
    assert [got[k][3] for k in range(7, 13)] == ["block", "allow", "block", "allow", "block", "allow"]


def test_main_text_of_marked_up_pages():
    page = ('<body><header>Site</header><div id="cookie-notice">We use</div><main><header><h1>T &amp; x</h1></header><p>a<b>b</b>c<br>d<p title="a > b">e'
            '<form>f</form><section class="comments"><p>nice</section></main><aside>r</aside><script>"</p>"</script><footer>z')
    assert page_text.main_text(page) == "T & x abc d e"
    assert page_text.main_text(None) == ""


def test_templates_drop_what_all_pages_of_a_host_share(spark):
    page = '<html><body><div class="top"><a href="/">Page {k} of this site</a></div><div class="text"><p>Own text number {k}</p><p>Read us daily</p></div>'
    rows = [(k, f"http://a.org/{k}", page.format(k=k), "x") for k in range(12)] + [(50, "http://b.org/1", page.format(k=50), "x"), (51, None, None, "x")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extracted(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[3] == ("Own text number 3", 17) and got[51] == ("", 0)
    assert got[50][0] == "Page 50 of this site Own text number 50 Read us daily"


def test_names_of_elements_around_the_content_do_not_drop_it():
    article = '<article class="post comments-open"><p>Own text</p><section class="comments"><article><p>nice</p></article></section></article>'
    for page in (f'<body class="has-sidebar">{article}', f'<html class="no-banner"><body><div class="no-sidebar">{article}</div><div class="sidebar">ad</div>',
                 '<div class="with-navbar"><main role="main" class="has-widget"><p>Own text</p></main></div><div class="related"><article>Other</article></div>',
                 '<div class="comments-open"><article>Own text</article></div>',
                 '<body class="no-sidebar"><div>Own text</div><div class="sidebar">ad</div>'):
        assert page_text.main_text(page) == "Own text"
    assert page_text.main_text('<div>Own text</div><aside><article>Other</article></aside>') == "Own text"


def test_articles_are_found_where_no_name_tells_them(spark):
    draw = random.Random(2)
    words = lambda n: " ".join(draw.choices("oak elm ash fir yew box bay fig".split(), k=n))
    rows, want = [], {}
    for k in range(15):
        title, text, note = words(3), words(60), words(9)
        want[k] = f"{title} {text} {note}"
        page = (f'<html><body><div class="qa"><p>{words(5)}</p></div><div class="qb"><h1>{title}</h1><p>{text}</p><div class="qc">{note}</div>'
                f'<form>Write to us</form></div><div class="qd">{words(6)}</div></body>')
        rows.append((k, f"http://a.org/{k}", page, "x"))
    rows.append((90, "http://a.org/odd", "<html><body><p>Another layout</p></body>", "x"))
    got = {r["page_id"]: r["text"] for r in page_text.extracted(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == want | {90: "Another layout"}
    assert page_text.main_text(rows[0][2]) != want[0]
