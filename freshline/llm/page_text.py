"""Main text of web pages, by deducing the template that pages of a host share.

Tokens are a page's tags and text blocks, told apart by where they stand.
Tokens that occur equally often on each page of a host form an equivalence
class; classes found on most pages are the template, nested by where they
stand. What a template fixes is not content: repeated text blocks, and slots
that only hold links. The article is the innermost part of the template that
holds nearly all running text of the host's pages, whatever its elements are
called; names only tell what does not belong to it inside. Where a host has no
such part, the names of elements decide alone.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.llm.storage import stored
from freshline.llm.url_filters import host_and_path
from freshline.operators.joins import MAX_BROADCAST_ROWS
from freshline.sources.tables import read_table

#: Different pages of a host from which a template is deduced, and the share of them that its tokens are on.
MIN_PAGES, MIN_SHARE = 10, 0.9
#: A slot whose characters are links to this share, over all pages of a host, is a menu.
LINK_SHARE = 0.8
#: Share of all running text of a host's pages that the part with their articles holds at least.
ARTICLE_SHARE = 0.8
#: A place at most this deep is the page as a whole (html and body).
WHOLE_PAGE = 2

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*|[^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.I | re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold other blocks; a token's place is the path of those it stands in.
CONTAINERS = set("html head body header footer nav aside main article section div form ul ol table figure details dialog menu select".split())
UNWANTED = set("head nav aside footer form dialog menu select button".split())
#: Words in the class, id or role of elements that are not part of an article.
UNWANTED_NAMES = set(
    "ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices"
    " alert popup modal overlay newsletter subscribe subscription signup login sidebar widget related recommended share sharing social"
    " comment comments disqus replies nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer masthead toolbar search".split())
#: Elements that hold a page's content whatever their names, such as a body with the class has-sidebar.
CONTENT = set("html body main article".split())
#: Names of elements whose articles are not the page's own.
FOREIGN_NAMES = set("comment comments disqus replies related recommended".split())
ARTICLE_NAMES = set("article main content post entry story".split())


class Block(NamedTuple):
    place: str
    text: str
    links: int
    wanted: bool
    article: bool
    marred: int  # depth of the innermost element around it that does not belong to an article, 0 without one


def named(attributes: str) -> list[str]:
    """The words of an element's class, id and role."""
    return re.findall(r"[a-z]+", " ".join(a or b or c for _, a, b, c in NAMED.findall(attributes)).lower())


def misnamed(contents: list[tuple[str, frozenset[int]]], foreign: set[int]) -> frozenset[int]:
    """Which elements with unwanted names hold the page's content all the same.

    `contents` has each main and article with the unwanted names around it. What
    holds the main element is wanted; what holds an article is, if no content
    stands elsewhere, and elements of comments and the like only as a last resort.
    """
    found = frozenset().union(*(around for tag, around in contents if tag == "main"))
    for allowed in (lambda around: around.isdisjoint(foreign), lambda around: True):
        if not any(around <= found for _, around in contents):
            found = found.union(*(around for _, around in contents if allowed(around)))
    return found


def blocks(page: str | None) -> tuple[list[Block], Counter]:
    """A page's text blocks in order, and how often each container tag occurs in its place."""
    page = page or ""
    out: list[Block] = []
    tags: Counter = Counter()
    # (tag, place, wanted, article, marred, unwanted names around) of the open containers
    stack = [("", "", True, False, 0, frozenset())]
    around_texts: list[frozenset[int]] = []
    contents: list[tuple[str, frozenset[int]]] = []
    foreign: set[int] = set()
    parts: list[str] = []
    links = in_link = at = 0

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(stack[-1][1], text, links, *stack[-1][2:5]))
            around_texts.append(stack[-1][5])
        parts.clear()
        links = 0

    for m in MARKUP.finditer(page):
        parts.append(page[at:m.start()])
        links += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if tag not in CONTAINERS:
            continue
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif not (m[4] or "").rstrip().endswith("/"):
            _, place, wanted, article, marred, around = stack[-1]
            words = named(m[4]) if m[4] else []
            place = f"{place}/{'.'.join([tag, *words])}"
            # An article's own header holds its title; any other header is the site's.
            foreign_tag = tag in UNWANTED or tag == "header" and not article
            wanted = wanted and not foreign_tag
            if foreign_tag or tag not in CONTENT and not UNWANTED_NAMES.isdisjoint(words):
                marred = place.count("/")
            if tag not in CONTENT and not UNWANTED_NAMES.isdisjoint(words):
                around |= {m.start()}
                if not FOREIGN_NAMES.isdisjoint(words):
                    foreign.add(m.start())
            if wanted and tag in ("main", "article"):
                contents.append((tag, around))
            article = article or tag in ("article", "main") or tag in ("div", "section") and not ARTICLE_NAMES.isdisjoint(words)
            stack.append((tag, place, wanted, article, marred, around))
            tags[place] += 1
    parts.append(page[at:])
    links += in_link * (len(page) - at)
    close()
    kept = misnamed(contents, foreign)
    return [block if around <= kept else block._replace(wanted=False) for block, around in zip(out, around_texts)], tags


def token(place: str, text: str = "") -> int:
    """64-bit name of a tag or text block in its place."""
    return xxhash.xxh3_64_intdigest(f"{place}\0{text}".encode("utf-8", "replace")) - (1 << 63)


def places(place: str) -> list[str]:
    """A place and those around it, from the page as a whole inwards."""
    parts = place.split("/")
    return ["/".join(parts[:k]) for k in range(1, len(parts) + 1)]


def tokens(pages: DataFrame) -> DataFrame:
    """host, page (a hash of the html), token, times, chars and links of every token on every page.

    For places also how deep they are, and the characters of running text anywhere inside.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = page.as_py()
                texts, tags = blocks(page)
                counted: dict[int, list[int]] = {token(place): [times, 0, 0, 0, place.count("/"), 0] for place, times in {"": 1, **tags}.items()}
                for block in texts:
                    for place in places(block.place):
                        counted[token(place)][5] += max(0, len(block.text) - block.links)
                    if block.wanted:
                        slot = counted.setdefault(token(block.place), [0] * 6)
                        slot[1] += len(block.text)
                        slot[2] += min(block.links, len(block.text))
                        counted.setdefault(token(block.place, block.text), [0, 0, 0, 1, 0, 0])[0] += 1
                name = token(page or "")
                rows += [(host, name, key, *values) for key, values in counted.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = "host string, page bigint, token bigint, times bigint, chars bigint, links bigint, is_text bigint, depth bigint, inside bigint"
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.string(), *[pa.int64()] * 8]
    return pages.select("host", "html").mapInArrow(found, schema)


def templates(pages: DataFrame) -> DataFrame:
    """host, fixed (the tokens of its template that hold no content of a page), part and depth (where its articles stand).

    Two tokens have the same occurrence vector when the sums of a hash over
    (page, times) agree, which adds up before the shuffle, so no task sees a
    whole host. A class counts as template when it is on MIN_SHARE of the host's
    different pages. `fixed` has at most as many tokens as the host's average
    page has, divided by MIN_SHARE.
    """
    seen = stored(tokens(pages), "page-tokens")
    # Copies of a page would make its own text look like a template: the sum counts each page once.
    each = seen.groupBy("host", "page", "token").agg(*[F.max(c).alias(c) for c in ("times", "chars", "links", "is_text", "depth", "inside")])
    vectors = each.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.xxhash64("page", "times").cast("decimal(20,0)")).alias("vector"),
        F.sum("chars").alias("chars"), F.sum("links").alias("links"), F.max("is_text").alias("is_text"),
        F.max("depth").alias("depth"), F.sum("inside").alias("inside"))
    sizes = each.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_pages")).where(f"host_pages >= {MIN_PAGES}")
    # Most tokens are on a page or two. They are left out before the join, where all tokens of a host meet.
    common = vectors.where(f"pages >= {MIN_SHARE * MIN_PAGES}").join(sizes, "host").where(f"pages >= {MIN_SHARE} * host_pages")
    classes = common.groupBy("host", "vector").agg(F.count(F.lit(1)).alias("class_size"))
    fixed = common.join(classes, ["host", "vector"]).where(
        # A text of the same vector as tags around it, or a slot filled with links.
        f"is_text = 1 and class_size > 1 or is_text = 0 and chars > 0 and links >= {LINK_SHARE} * chars")
    whole = common.where("is_text = 0 and token = " + str(token(""))).select("host", F.col("inside").alias("running"))
    # Places that hold most of the text lie within each other, so the deepest one is inside all others.
    articles = common.where(f"is_text = 0 and depth > {WHOLE_PAGE}").join(whole, "host").where(f"inside > {ARTICLE_SHARE} * running")
    articles = articles.groupBy("host").agg(F.max(F.struct("depth", "token")).alias("found")).select("host", F.col("found.token").alias("part"), "found.depth")
    return fixed.groupBy("host").agg(F.collect_set("token").alias("fixed")).join(articles, "host", "full")


def main_text(page: str | None, fixed: frozenset[int] = frozenset(), part: int | None = None, depth: int = 0) -> str:
    """The text of a page's content slots, blocks joined by a space.

    `part` is the place of the host's articles, if known. A page without text there is read by the names of its elements.
    """
    every = blocks(page)[0]
    inside = {place: part is not None and part in map(token, places(place)) for place in {block.place for block in every}}
    texts = [block for block in every if inside[block.place] and block.marred <= depth]
    if not texts:
        texts = [block for block in every if block.wanted]
    if fixed:
        texts = [block for block in texts if token(block.place) not in fixed and token(block.place, block.text) not in fixed]
    if any(block.article for block in texts):
        texts = [block for block in texts if block.article]
    return " ".join(block.text for block in texts)


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; other columns are ignored.

    A missing page has an empty text. Hosts with fewer than MIN_PAGES different
    pages, and pages without a host, have no template: there the elements'
    names alone decide. Repeated rows come back as often as given.
    """
    pages = pages.select("page_id", "url", "html", host_and_path("url")[0].alias("host"))
    known = stored(templates(pages), "page-templates")
    if known.limit(MAX_BROADCAST_ROWS // 10 + 1).count() <= MAX_BROADCAST_ROWS // 10:
        known = F.broadcast(known)  # else a join that splits large hosts
    pages = pages.join(known, "host", "left").select("page_id", "url", "html", "fixed", "part", "depth")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), frozenset(fixed.as_py() or ()), part.as_py(), depth.as_py() or 0) for page, fixed, part, depth in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read_table(spark, base_dir, "pages"))
