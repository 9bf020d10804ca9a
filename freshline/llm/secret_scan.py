"""Secrets in texts: known forms, and strings too random to be ordinary writing.

A string of an inferred encoding is called random when it passes three tests
(even use of the alphabet, number of runs, correlation of neighbours) and is far
likelier as a random string than as ordinary writing. Short strings reach that by
luck, so the last decision controls the share of false finds among strings of the
same encoding and about the same length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.llm.storage import stored
from freshline.sources.tables import read_table

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms in the order in which spans with the same start are listed.
KNOWN = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED = 6
#: Candidates for the random strings: anything long, also of letters only; the tests tell ordinary words apart.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
RANDOM = "random"

#: Encodings: pattern and alphabet in order.
ENCODINGS = (
    ("hex", "[0-9a-f]+|[0-9A-F]+", "0123456789abcdef"),
    ("letters", "[a-z]+|[A-Z]+", "abcdefghijklmnopqrstuvwxyz"),
    ("both cases", "[A-Za-z]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base32", "[A-Z2-7]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "[0-9a-z]+|[0-9A-Z]+", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "[A-Za-z0-9+/_-]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Ordinary writing: how often letters occur, in groups of about the same share, and digits and marks within a run of them.
SHARES = (("e", 0.127), ("taoinshr", 0.07), ("dlucmwfgypb", 0.024), ("vkjxqz", 0.01), ("0123456789", 0.1), ("+/_-", 0.25))
#: Runs that ordinary writing consists of, and the chance that one begins at a symbol (of any of the other kinds).
RUN, NEW_RUN, OTHER_KINDS = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[+/_-]+", 0.1, 3
#: Largest normal deviation at which a test still counts as passed, and accepted share of false finds.
MAX_DEVIATION, FALSE_FINDS = 3.3, 0.01
#: p-values are counted in steps of a tenth of a power of ten, down to 1e-30.
STEPS, LOWEST = 10, 30
MASK = "[removed]"


def spans(text: Column | str, pattern: str) -> Column:
    """start, end and found of the leftmost non-overlapping matches; code points, end exclusive.

    The text between the matches gives their positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    span = lambda start, m: F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("found"))
    last = lambda a: F.coalesce(F.element_at(a, F.when(F.size(a) > 0, -1))["end"], F.lit(0))
    gaps = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap")))
    walked = F.aggregate(gaps, empty, lambda a, x: F.array_append(a, span(last(a) + x["gap"], x["m"])))
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(empty)


def _labelled(kind: str, place: int) -> Column:
    return F.transform(kind, lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def scanned(docs: DataFrame) -> DataFrame:
    """doc_id, row_hash, known (spans with kind and order) and candidates of every document; no texts."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select(
        "doc_id", F.xxhash64("text").alias("row_hash"), spans("text", CANDIDATE).alias("candidates"),
        *[spans("text", pattern).alias(kind) for kind, pattern in KNOWN.items()],
    )
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["found"], ASSIGNMENT, 1)) >= MIN_ASSIGNED)
    found = found.withColumn("assign", long_enough)
    ordered = [_labelled(kind, place) for place, kind in enumerate(KNOWN)]
    return found.select("doc_id", "row_hash", "candidates", F.array_sort(F.concat(*ordered)).alias("known"))


def tested(candidates: DataFrame) -> DataFrame:
    """The battery's figures for each candidate string (column `found`), with its encoding; other columns stay.

    `p` bounds the chance that ordinary writing looks so random: by how much the string is
    likelier as one drawn from its whole alphabet.
    """
    encoding = F.coalesce(*[
        F.when(F.col("found").rlike(f"^(?:{pattern})$"), F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")))
        for name, pattern, alphabet in ENCODINGS
    ])
    same_case = F.when(F.col("encoding.name").isin("hex", "letters", "base36"), F.lower("found")).otherwise(F.translate("found", "_-", "/+"))
    total = lambda values, f: F.aggregate(values, F.lit(0.0), lambda s, x: s + f(x))
    rows = (
        candidates.withColumn("encoding", encoding)
        .withColumn("symbols", F.transform(F.split(same_case, ""), lambda c: F.instr(F.col("encoding.alphabet"), c).cast("double")))
        .withColumn("symbols", F.filter("symbols", lambda v: v > 0))
        .withColumn("n", F.size("symbols").cast("double")).withColumn("k", F.length("encoding.alphabet").cast("double"))
        .withColumn("counts", F.transform(F.array_distinct("symbols"), lambda v: F.size(F.filter("symbols", lambda w: w == v)).cast("double")))
        .withColumn("squares", total("counts", lambda c: c * c))
        .withColumn("mean", total("symbols", lambda v: v) / F.col("n"))
        .withColumn("pairs", F.zip_with(F.slice("symbols", 1, F.size("symbols") - 1), F.slice("symbols", 2, F.size("symbols") - 1),
                                        lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
    )
    high = lambda v: v > F.col("k") / 2
    rows = (
        rows.withColumn("above", total("symbols", lambda v: high(v).cast("double")))
        .withColumn("runs", 1 + total("pairs", lambda x: (high(x["a"]) != high(x["b"])).cast("double")))
        .withColumn("variation", total("symbols", lambda v: (v - F.col("mean")) * (v - F.col("mean"))))
        .withColumn("together", total("pairs", lambda x: (x["a"] - F.col("mean")) * (x["b"] - F.col("mean"))))
        .withColumn("expected_runs", F.expr("2 * above * (n - above) / n + 1"))
        # chi-squared as a normal deviation, by the cube-root approximation
        .withColumn("uneven", F.expr("(cbrt((k * squares / n - n) / (k - 1)) - 1 + 2 / (9 * (k - 1))) / sqrt(2 / (9 * (k - 1)))"))
        .withColumn("run_deviation", F.expr("(runs - expected_runs) / sqrt(greatest((expected_runs - 1) * (expected_runs - 2) / (n - 1), 0.25))"))
        .withColumn("correlation", F.expr("if(variation > 0, together / variation * sqrt(n), sqrt(n))"))
        .withColumn("parts", F.regexp_count("found", F.lit(RUN)))
    )
    having = lambda symbols: F.length("found") - F.length(F.translate(F.lower("found"), symbols, ""))
    ordinary = sum((having(symbols) * -math.log(share) for symbols, share in SHARES), F.col("parts") * -math.log(NEW_RUN / OTHER_KINDS))
    ordinary = ordinary + (F.col("n") - F.col("parts")) * -math.log(1 - NEW_RUN)
    return rows.withColumn("p", F.exp(F.least(F.col("n") * F.ln("k") - ordinary, F.lit(0.0)))).withColumn(
        "passed", F.expr(f"uneven <= {MAX_DEVIATION} and abs(run_deviation) <= {MAX_DEVIATION} and abs(correlation) <= {MAX_DEVIATION}")
    ).withColumn("encoding", F.col("encoding.name"))


def random_strings(candidates: DataFrame) -> DataFrame:
    """The tested candidates that count as random.

    Within one encoding and length class (doubling from 20), p-values are
    accepted up to the largest one at which the expected number of ordinary
    strings stays below FALSE_FINDS of all accepted ones. Only counts by step
    of p meet in one place, at most STEPS * LOWEST + 1 of them per class.
    """
    step = F.floor(F.least(-F.log10("p"), F.lit(LOWEST)) * STEPS).cast("int")
    rows = tested(candidates).withColumn("step", step).withColumn("length_class", F.floor(F.log2(F.col("n") / 20)).cast("int"))
    # Written once: the tests are costly, and conditions on their results would run them again.
    rows = stored(rows.select(*candidates.columns, "encoding", "length_class", "step", "passed"), "secrets")
    group = ["encoding", "length_class"]
    counts = rows.groupBy(*group, "step").agg(F.count(F.lit(1)).alias("tested"), F.count_if("passed").alias("passed"))
    below = Window.partitionBy(*group).orderBy(F.desc("step"))
    limits = (
        counts.withColumn("accepted", F.sum("passed").over(below)).withColumn("all", F.sum("tested").over(Window.partitionBy(*group)))
        .where(F.expr(f"`all` * pow(10, -step / {STEPS}) <= {FALSE_FINDS} * accepted"))
        .groupBy(*group).agg(F.min("step").alias("limit"))
    )
    return rows.join(limits, group).where("passed and step >= limit")


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id, row_hash, known and spans (known and random ones, in order) of every document.

    A missing text counts as empty and has no spans. Random strings inside a
    known secret are not listed again. Documents that share an id are told
    apart by the hash of their text.
    """
    found = stored(scanned(docs), "secrets")
    inside = F.exists("known", lambda s: (s["start"] < F.col("candidate.end")) & (s["end"] > F.col("candidate.start")))
    candidates = found.select("doc_id", "row_hash", "known", F.explode("candidates").alias("candidate")).where(~inside)
    span = F.struct(F.col("start"), F.lit(len(KNOWN)).alias("place"), F.lit(RANDOM).alias("kind"), F.col("end"))
    random = (
        random_strings(candidates.select("doc_id", "row_hash", "candidate.*")).groupBy("doc_id", "row_hash")
        .agg(F.collect_set(span).alias("random")).select(F.col("doc_id").alias("id"), F.col("row_hash").alias("hash"), "random")
    )
    return (
        found.join(random, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("hash")), "left")
        .select("doc_id", "row_hash", "known", F.array_sort(F.concat("known", F.coalesce("random", F.array()))).alias("spans"))
    )


def listed(name: str) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets(docs).select(
        "doc_id", *[count(kind) for kind in KNOWN], F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """`docs` with every secret in `text` replaced by a mark; all other columns stay, n_chars follows the text."""
    found = secrets(docs).where("size(spans) > 0").select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), F.col("spans").alias("_spans")).distinct()
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    piece = lambda a, s: F.when(s["start"] >= a["at"], F.concat(a["out"], F.substring("text", a["at"] + 1, s["start"] - a["at"]), F.lit(MASK))).otherwise(a["out"])
    walked = F.aggregate("_spans", begin, lambda a, s: F.struct(F.greatest(a["at"], s["end"]).alias("at"), piece(a, s).alias("out")),
                         lambda a: F.concat(a["out"], F.substring("text", a["at"] + 1, F.length("text"))))
    joined = docs.join(found.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash")), "left")
    cleaned = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(walked))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the documents hold passwords, keys and other secrets."""
    return secret_report(read_table(spark, base_dir, "documents"))
