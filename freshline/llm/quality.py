"""Quality rules: how far a text's make-up lies from that of its language.

Every text gets two histograms: its characters by class, and its common
function words, both as shares. Their averages over all acceptable texts of a
language are that language's reference. A text whose Jensen-Shannon distance
to the reference is too large is rejected, and so is one whose function words
are clearly nearer to another language; texts too short for a stable histogram
are judged by the plain rules alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.llm.storage import stored
from freshline.operators.joins import bounded_broadcast
from freshline.sources.tables import read_table

# Common function words by language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on with as be at by this have from or an are not but",
    "fr": "le la les de des du et un une est en que qui dans pour pas sur au avec il elle ce ne se par",
    "de": "der die das und ist in zu den von mit ein eine nicht auf für im dem des sich als auch es an er bei",
    "es": "el la los las de del y que en un una es por con no se su para al lo como más pero sus o",
}
WORDS = list(dict.fromkeys(" ".join(COMMON_WORDS.values()).split()))

#: Words under which a text is rejected, and under which its histograms are not judged.
MIN_WORDS, MIN_WORDS_FOR_DISTANCE = 50, 100
#: Largest accepted share (percent) of words inside repeated three-word windows.
MAX_REPEAT_PERCENT = 50
#: Largest accepted Jensen-Shannon distance (0 to 1, base-2 logarithm) of the characters.
MAX_CHAR_DISTANCE = 0.26
#: Function words may be so many standard deviations further away than a language's median text, and this far in any case.
WORD_DEVIATIONS, SURE_WORD_DISTANCE = 3, 0.3
#: By how much another language must be nearer, and the texts from which its reference counts.
NEARER, MIN_REFERENCE_TEXTS = 0.05, 30

SPACE, LOWER, UPPER, DIGIT, MARK, SYMBOL, OTHER, WIDE, TAIL = range(9)
N_CLASSES = TAIL  # continuation bytes are no characters of their own


def _byte_classes() -> np.ndarray:
    classes = np.full(256, OTHER, np.uint8)
    for kind, characters in ((SPACE, " \t\n\v\f\r"), (MARK, ".,;:!?'\"()-"), (SYMBOL, "#*$%&|<>")):
        classes[list(characters.encode())] = kind
    classes[ord("a"):ord("z") + 1] = LOWER
    classes[ord("A"):ord("Z") + 1] = UPPER
    classes[ord("0"):ord("9") + 1] = DIGIT
    classes[0x80:0xC0] = TAIL
    classes[0xC0:] = WIDE
    return classes


BYTE_CLASSES = _byte_classes()


def repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice; `ids` numbers the words from 0."""
    if len(ids) < 4:
        return 0
    n = int(ids.max()) + 1
    pairs = ids[:-1] * n + ids[1:]
    if n > 1 << 20:  # three factors would overflow 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:len(ids) - 2 + shift] |= twice
    return int(covered.sum())


def measure(text: str | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, character classes, common words) of one text."""
    raw = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(BYTE_CLASSES[np.frombuffer(raw, np.uint8)], minlength=TAIL + 1)
    words = raw.split()
    numbered: dict[bytes, int] = {}
    ids = np.fromiter((numbered.setdefault(w, len(numbered)) for w in words), np.int64, len(words))
    counts = np.bincount(ids, minlength=1)
    common = [int(counts[numbered[w]]) if w in numbered else 0 for w in _ENCODED]
    seen: set[bytes] = set()
    repeats = 0
    for line in raw.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.strip():
            seen.add(line)
    return (len(words), int(kinds[LOWER:TAIL].sum()), int(kinds[SYMBOL]), repeats, repeated_words(ids),
            (kinds[:N_CLASSES] / max(1, kinds[:N_CLASSES].sum())).tolist(),
            [c / max(1, len(words)) for c in (*common, len(words) - sum(common))])


_ENCODED = [w.encode() for w in WORDS]
PROFILE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, chars array<double>, common array<double>"


def profiled(docs: DataFrame) -> DataFrame:
    """doc_id, lang ('' if missing) and the measures of every text."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py()) for t in batch.column(2)]
            columns = [pa.array(c, pa.list_(pa.float64()) if k > 4 else pa.int64()) for k, c in enumerate(zip(*rows))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, {PROFILE}"
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInArrow(measured, schema)


def distance(shares: Column | str, reference: Column | str) -> Column:
    """Jensen-Shannon distance of two columns of shares, 0 to 1."""
    part = lambda x, middle: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    terms = F.zip_with(shares, reference, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def judged(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, base_failed, char_distance, word_distance and kept.

    `docs` needs doc_id, text and lang; other columns are ignored. A missing
    text counts as empty and is rejected as too short; documents without a
    language share one reference. The limit of word_distance comes from the
    median and the quartiles of each language's own texts, which a minority of
    bad ones does not move. Repeated rows are judged alike, once each.
    """
    profiles = stored(profiled(docs), "quality").withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    )
    mean = lambda name, n: F.array(*[F.avg(F.col(name)[i]) for i in range(n)]).alias(f"{name}_reference")
    # One row per language: small enough to broadcast, so that no language has to pass through one task.
    references = stored(
        profiles.where("not base_failed").groupBy("lang")
        .agg(mean("chars", N_CLASSES), mean("common", len(WORDS) + 1), F.count(F.lit(1)).alias("texts")), "quality")
    known = references.where(F.col("lang").isin(*COMMON_WORDS) & (F.col("texts") >= MIN_REFERENCE_TEXTS))
    known = known.agg(F.collect_list(F.struct(F.col("lang").alias("name"), F.col("common_reference").alias("shares"))).alias("languages"))
    others = F.filter("languages", lambda other: (other["name"] != F.col("lang")) & (F.col("lang") != ""))
    measured = stored(
        profiles.join(bounded_broadcast(references), "lang", "left").crossJoin(F.broadcast(known))
        .withColumn("char_distance", F.coalesce(distance("chars", "chars_reference"), F.lit(0.0)))
        .withColumn("word_distance", F.coalesce(distance("common", "common_reference"), F.lit(0.0)))
        .withColumn("other_distance", F.coalesce(F.array_min(F.transform(others, lambda other: distance("common", other["shares"]))), F.lit(1.0)))
        .drop("chars", "common", "chars_reference", "common_reference", "languages", "texts"), "quality")
    quartiles = F.percentile_approx("word_distance", [0.25, 0.5, 0.75], 10_000)
    limits = measured.where(f"not base_failed and n_words >= {MIN_WORDS_FOR_DISTANCE}").groupBy("lang").agg(quartiles.alias("q"))
    # The quartiles of a normal distribution are 1.349 standard deviations apart.
    limits = stored(limits.select("lang", F.expr(f"greatest(q[1] + {WORD_DEVIATIONS} * (q[2] - q[0]) / 1.349, {SURE_WORD_DISTANCE})").alias("word_limit")), "quality")
    far = F.expr(f"char_distance > {MAX_CHAR_DISTANCE} or word_distance > word_limit or other_distance < word_distance - {NEARER}")
    return (
        measured.join(bounded_broadcast(limits), "lang", "left")
        .withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < MIN_WORDS_FOR_DISTANCE) | ~far))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "char_distance", "word_distance")
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are fit for training, and the measures behind each verdict."""
    return judged(read_table(spark, base_dir, "documents"))
