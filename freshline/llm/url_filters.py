"""URL filters: host and path rules, and pattern rules found through their rarest literal token.

Patterns are written as in public web filter lists: `*` stands for any
characters, `^` for a separator or the URL's end, a leading `||` for the start
of a host name or of one of its parents, `|` at either end for that end of the URL. A pattern
that matches must contain each of its whole literal words, so a rule is only
tried on the URLs that contain its rarest one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.operators.joins import bounded_broadcast
from freshline.sources.tables import read_table

#: (action, host and path): the host covers its subdomains; the longest fitting rule decides.
HOST_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)
#: Addresses that hold no text worth reading.
PATTERNS = (
    "||ads.", "||ads-", "||adserver.", "||tracker.", "||casino-", "||spam-", "-pills.", "/ads/", "/banner/", "/login^", "/signin^", "/logout^", "/register^", "/cart^",
    "/checkout^", "/wp-admin/", "/wp-login.php", "/cgi-bin/", "/feed/|", "?replytocom=", "&sessionid=", "?sessionid=", "/print/",
    "/search?", ".jpg|", ".png|", ".zip|", ".exe|",
)
SEPARATOR = r"(?:[^A-Za-z0-9_.%-]|$)"


def pattern_regex(pattern: str) -> str:
    """The regular expression of one pattern; letters match in either case."""
    body, start, end = pattern, "", ""
    if body.startswith("||"):
        body, start = body[2:], r"^[^/?#]*://(?:[^/?#]*\.)?"
    elif body.startswith("|"):
        body, start = body[1:], "^"
    if body.endswith("|"):
        body, end = body[:-1], "$"
    return "(?is)" + start + "".join({"*": ".*", "^": SEPARATOR}.get(c, re.escape(c)) for c in body) + end


def literal_tokens(pattern: str) -> list[str]:
    """Letter and digit runs that every matching URL has as whole runs, in lower case.

    A run beside `*` or at an open end of the pattern may go on in the URL, so it isn't one.
    """
    closed = re.sub(r"^\|\|?", "^", pattern)
    closed = re.sub(r"\|$", "^", closed)
    return sorted({m[1].lower() for m in re.finditer(r"(?<=[^A-Za-z0-9*])([A-Za-z0-9]+)(?=[^A-Za-z0-9*])", closed)})


def host_and_path(url: str) -> tuple:
    """Columns of the host (A-Z in lower case) and the path of a URL column; both empty without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = lambda group: F.coalesce(F.regexp_extract(url, parts, group), F.lit(""))
    return F.translate(found(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), found(2)


def fitting_host_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """url, host_rule and host_action of the longest rule that fits each URL.

    `urls` has url, host and path; `rules` has action and rule. Each URL looks up its
    host and the host's parents, so the work does not grow with the number of rules.
    """
    rules = rules.select("action", "rule", F.expr("substring_index(rule, '/', 1)").alias("parent"),
                         F.expr("substring(rule, instr(rule, '/'))").alias("start"))
    labels = F.split("host", r"\.", -1)
    parents = urls.select("url", "path", F.posexplode(labels).alias("k", "_"), labels.alias("labels")).select(
        "url", "path", F.expr("array_join(slice(labels, k + 1, size(labels)), '.')").alias("parent"))
    return (
        parents.join(bounded_broadcast(rules), "parent").where("startswith(path, start)")
        .groupBy("url").agg(F.max_by(F.struct("rule", "action"), F.struct(F.length("rule"), "rule")).alias("best"))
        .select("url", F.col("best.rule").alias("host_rule"), F.col("best.action").alias("host_action"))
    )


def matching_patterns(urls: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """url and pattern (the first in alphabetical order) of every URL that a pattern matches."""
    spark = urls.sparkSession
    words = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("[a-z0-9]+"), F.lit(0)))
    # A rule without a whole literal word is filed under '', which every URL looks up.
    found = urls.select("url", F.explode(F.array_append(words, "")).alias("token"))
    rules = [(p, pattern_regex(p), t) for p in dict.fromkeys(patterns) for t in literal_tokens(p) or [""]]
    rules = spark.createDataFrame(rules, "pattern string, regex string, token string")
    counts = found.join(bounded_broadcast(rules.select("token").distinct()), "token").groupBy("token").count()
    index = rules.join(bounded_broadcast(counts), "token", "left").groupBy("pattern", "regex").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    return (
        found.join(bounded_broadcast(index), "token").where(F.expr("regexp(url, regex)"))
        .groupBy("url").agg(F.min("pattern").alias("pattern"))
    )


def judged(pages: DataFrame, host_rules: Sequence[tuple[str, str]] = HOST_RULES, patterns: Sequence[str] = PATTERNS) -> DataFrame:
    """page_id, host, path, rule, verdict and pattern of every page.

    A host rule decides where one fits; else a matching pattern blocks, and all
    other URLs are allowed. A missing URL, or one without `://`, has an empty
    host and path and is allowed unless a pattern matches it. Each distinct URL
    is judged once; repeated rows keep their own row.
    """
    host, path = host_and_path("url")
    pages = pages.select("page_id", "url").select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = pages.where("url is not null").select("url", "host", "path").distinct()
    rules = pages.sparkSession.createDataFrame(list(host_rules), "action string, rule string")
    return (
        pages.join(fitting_host_rules(urls, rules), "url", "left").join(matching_patterns(urls, patterns), "url", "left")
        .select("page_id", "host", "path", F.col("host_rule").alias("rule"),
                F.coalesce("host_action", F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")).alias("verdict"), "pattern")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages' addresses may be crawled, and the rule or pattern that says so."""
    return judged(read_table(spark, base_dir, "pages"))
