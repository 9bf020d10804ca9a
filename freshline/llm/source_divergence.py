"""How far apart the sources of a language are in the words they use, and which words set a source apart.

Every pair of sources is compared over the language's whole vocabulary. The work is
a cube with two axes of sources and one of terms, cut into cells of at most
`SOURCES` x `SOURCES` sources and about `TERMS` terms. A task gets the slices of
counts that its cell needs, compares them in numpy, and the parts of a pair are
added up along the term axis. No task holds a vocabulary or the counts of a whole
source. All figures are whole numbers, so the result does not depend on the cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.llm.storage import stored
from freshline.operators.joins import bounded_broadcast
from freshline.sources.tables import read_table

#: Sides of a cell.
SOURCES, TERMS = 64, 8192
#: Frequencies are expressed in billionths.
SCALE = 1_000_000_000
#: Bytes of text that are split into terms at once; a longer text is split as a whole.
PIECE = 1 << 23
#: What a byte of UTF-8 text counts as: ASCII letters in lower case, bytes of other characters as they are, all else as a gap (0).
LOWERED = np.zeros(256, np.uint8)
LOWERED[0x80:] = np.arange(0x80, 0x100)
LOWERED[ord("a"):ord("z") + 1] = LOWERED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

GROUP = ("lang", "source")


def source_divergence(documents: DataFrame, top_terms: int = 200, min_documents: int = 3, sources: int = SOURCES, terms: int = TERMS) -> DataFrame:
    """Divergence of each source from every other one of its language, and its most telling terms.

    `documents` has text, lang and source; a missing value counts as empty text, and
    an empty language or source is one like any other. Repeated rows are documents of
    their own; other columns are ignored. An empty table gives no rows.

    Terms are words without ASCII case; a language keeps those found in at least
    `min_documents` of its documents. A term's frequency p is in billionths, one
    occurrence added to each. Returned per lang and source: part `pair`, with every
    other source as item and the sum of floor((p-q)^2/q) over all kept terms as value;
    part `term`, with the `top_terms` terms of the greatest value against the whole
    language, of those more frequent here. rank counts from 1 by falling value, ties by item.
    `sources` and `terms` are the sides of a cell; they do not change the result.
    """
    found = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")]).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # Dealt by term, so that the counts of all sources meet and rare terms are gone before anything is written.
    counts = found.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    met = counts.withColumn("row", F.monotonically_increasing_id()).select(
        *GROUP, "term", "n", "row", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"), F.min("row").over(term).alias("term_id"))
    used = stored(met.where((F.col("docs") >= min_documents) | F.col("term").isNull()).drop("docs"), "used_terms")
    groups = stored(_groups(used, sources, terms), "term_sources")
    used = used.where("term is not null")

    # Sources are few beside terms; more than fit a broadcast are joined like any table.
    rated = used.join(bounded_broadcast(groups), [*GROUP]).withColumn("p", _frequency(F.col("n"), F.col("total"), F.col("kept_terms")))
    q = _frequency(F.col("lang_n"), F.col("lang_total"), F.col("kept_terms"))
    telling = rated.withColumn("q", q).where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    return _ranked(_pairs(rated, groups)).unionByName(_ranked(telling).where(F.col("rank") <= top_terms))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _frequency(n: Column, total: Column, kept_terms: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + kept_terms)), exact for any count; 1 where a language keeps no term."""
    above, below = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)"), (total + kept_terms).cast("decimal(19,0)")
    return F.when(below > 0, F.call_function("div", above, F.when(below > 0, below)) + 1).otherwise(F.lit(1)).cast("long")


def _groups(used: DataFrame, sources: int, terms: int) -> DataFrame:
    """Every source with its total, its place in the language, and the frequency of a term that it lacks."""
    totals = used.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count_if((F.col("row") == F.col("term_id")) & F.col("term").isNotNull()).alias("first_seen"))
    lang = Window.partitionBy("lang")
    every = totals.withColumns({"kept_terms": F.sum("first_seen").over(lang), "lang_total": F.sum("total").over(lang)})
    place = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long")
    blocks = F.count(F.lit(1)).over(lang)
    return every.select(
        *GROUP, "total", "kept_terms", "lang_total", place.alias("place"), F.floor(place / F.lit(sources)).alias("own"), F.expr(f"kept_terms div {terms} + 1").alias("term_blocks"),
        F.ceil(blocks / F.lit(sources)).cast("long").alias("source_blocks"), _frequency(F.lit(0), F.col("total"), F.col("kept_terms")).alias("absent"))


def _pairs(rated: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of every source from every other one of its language, from the cells of the cube."""
    present = rated.select("lang", F.lit(None).cast("string").alias("source"), "place", "own", "source_blocks", "term_id", "p",
                           F.pmod(F.xxhash64("term_id"), F.col("term_blocks")).alias("term_block"))
    # Each source also tells every cell the frequency of the terms that it lacks.
    absent = groups.select("lang", "source", "place", "own", "source_blocks", F.lit(-1).cast("long").alias("term_id"), F.col("absent").alias("p"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block"))
    slices = present.unionByName(absent)
    cells = slices.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)).alias("other")).select(
        "lang", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "term_block", "source", "place", "own", "term_id", "p")
    parts = cells.groupBy("lang", "block_a", "block_b", "term_block").applyInPandas(
        _compare, "lang string, source string, item string, value long, terms long, p long, q long")
    summed = parts.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"), F.max("p").alias("p"), F.max("q").alias("q"))
    sizes = groups.select(*GROUP, "kept_terms")
    # Terms that neither block of sources has are in none of its cells; they all differ alike.
    return summed.join(bounded_broadcast(sizes), [*GROUP]).select(
        *GROUP, F.lit("pair").alias("part"), "item", F.expr("value + (kept_terms - terms) * ((p - q) * (p - q) div q)").alias("value"))


def _compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
    """Both directions of every pair that the cell holds, over the terms that any of its sources has."""
    lang, block_a, block_b, _ = key
    sources = cell[cell.term_id < 0].sort_values("place")
    place, absent, name = sources.place.to_numpy(), sources.p.to_numpy(np.int64), sources.source.to_numpy(object)
    found = cell[cell.term_id >= 0]
    terms, column = np.unique(found.term_id.to_numpy(np.int64), return_inverse=True)
    p = np.repeat(absent[:, None], len(terms), axis=1)
    p[np.searchsorted(place, found.place.to_numpy()), column] = found.p.to_numpy(np.int64)
    own = sources.own.to_numpy()
    in_a, in_b = np.flatnonzero(own == block_a), np.flatnonzero(own == block_b)
    rows = [(np.zeros(0, np.int64),) * 3]
    for a in in_a:
        others = in_b[in_b > a] if block_a == block_b else in_b
        squares, this = (p[a] - p[others]) ** 2, np.full(len(others), a)
        rows += [(this, others, (squares // p[others]).sum(1)), (others, this, (squares // p[a]).sum(1))]
    one, other, sums = map(np.concatenate, zip(*rows))
    text = lambda values: pd.Series(values, dtype=object)
    return pd.DataFrame({"lang": text(np.full(len(one), lang, object)), "source": text(name[one]), "item": text(name[other]), "value": sums,
                         "terms": np.full(len(one), len(terms)), "p": absent[one], "q": absent[other]})


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source; a row without a term tells that a source exists."""
    for batch in batches:
        texts = batch.column(2).cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE)))
            yield _count_piece(batch.slice(start, stop - start), texts.buffers()[2], ends[start:stop + 1])
            start = stop


def _count_piece(rows: pa.RecordBatch, data: pa.Buffer | None, ends: np.ndarray) -> pa.RecordBatch:
    """Term counts of some texts, which lie one after the other in `data` and end at ends[1:]."""
    raw = LOWERED[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    part = raw > 0
    begins = part.copy()
    begins[1:] &= ~part[:-1]
    borders = (ends[1:-1] - ends[0])[ends[1:-1] < ends[-1]]
    begins[borders] = part[borders]
    starts = np.flatnonzero(begins)
    offsets = np.append(np.cumsum(part)[starts] - 1, part.sum()) if len(starts) else np.zeros(1, np.int64)
    letters = raw[part]
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).dictionary_encode()
    document = np.searchsorted(ends[1:] - ends[0], starts, side="right")
    names, group = {}, []
    for pair in zip(*[rows.column(k).to_pylist() for k in (0, 1)]):
        group.append(names.setdefault(pair, len(names)))
    size = max(len(terms.dictionary), 1)
    # Once per document and term, then per group and term.
    once, times = np.unique(document * size + terms.indices.to_numpy(), return_counts=True)
    keys, place = np.unique(np.array(group, np.int64)[once // size] * size + once % size, return_inverse=True)
    n, docs = np.bincount(place, times, len(keys)).astype(np.int64), np.bincount(place, minlength=len(keys))
    owner = np.append(keys // size, np.arange(len(names)))
    nothing = np.zeros(len(names), np.int64)
    columns = [pa.array([pair[k] for pair in names], pa.string()).take(pa.array(owner)) for k in (0, 1)]
    columns.append(pa.concat_arrays([terms.dictionary.take(pa.array(keys % size)).cast(pa.string()), pa.nulls(len(names), pa.string())]))
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.append(n, nothing)), pa.array(np.append(docs, nothing))], names=[*GROUP, "term", "n", "docs"])


def document_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources of the documents table compared by their words."""
    return source_divergence(read_table(spark, base_dir, "documents"))
