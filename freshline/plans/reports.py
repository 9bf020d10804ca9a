"""Report jobs: per-client findings and two-sheet reports as rows, and the book diagnosis.

Reports are tables, not workbooks: one row per sheet cell row (client,
audience, sheet, row_no, c0..c4), the layout that report extraction reads
back. Each client's rows are built from its one-row metrics record with array
and higher-order functions, so the job is a projection after the metrics
aggregation and spreads over clients like any other DataFrame.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.config import BUCKETS, DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.formatting import count_pct_text, count_text, fixed_text, pct
from freshline.plans.book import (
    age_totals,
    snapshots,
    source_age,
    tracking,
    with_bucket_counts,
    with_scalars,
)
from freshline.plans.common import properties
from freshline.plans.extraction import FULL_SHEET, WRONG_SHEET
from freshline.plans.metrics import metrics_records

AUDIENCES = ("internal", "client")
NO_WRONG_NOTICE = "No wrong-number properties captured in this export."


def _cell(x) -> Column:
    if x is None:
        return F.lit(None).cast("string")
    if isinstance(x, str):
        return F.lit(x)
    return x.cast("string")


def sheet_row(*cells) -> Column:
    """One sheet row: up to five cells, the rest empty."""
    padded = list(cells) + [None] * (5 - len(cells))
    return F.struct(*[_cell(c).alias(f"c{i}") for i, c in enumerate(padded)])


def blank() -> Column:
    return sheet_row()


ROWS_TYPE = "array<struct<c0:string,c1:string,c2:string,c3:string,c4:string>>"


def _pct1(part: Column, whole: Column) -> Column:
    return F.concat(fixed_text(pct(part, whole), 1), F.lit("%"))


def report_figures(metrics: DataFrame) -> DataFrame:
    """The metrics record plus the figures that the reports derive from it."""
    wrong = [F.coalesce(F.try_element_at("wrong_age_dist", F.lit(b)), F.lit(0)).cast("long") for b in BUCKETS]
    return with_bucket_counts(metrics).select(
        "*", (F.col("one_to_2") + F.col("two_plus")).alias("one_plus"),
        *[n.alias(name) for n, name in zip(wrong, ("w_under_1", "w_one_to_2", "w_two_plus"))],
        (wrong[1] + wrong[2]).alias("w_one_plus"),
    )


def _text(template: str, **values: Column) -> Column:
    """The template with each {name} replaced by its column."""
    parts = re.split(r"{(\w+)}", template)
    return F.concat(*[values[part] if k % 2 else F.lit(part) for k, part in enumerate(parts)])


def _share(part: Column, whole: Column) -> Column:
    return _text("{n} ({share})", n=count_text(part), share=_pct1(part, whole))


def _leading_tier(tiers: str, cell: str, found: str, none: str) -> Column:
    """`found` with the named tier that has most records in a cell of the tier table, or `none` where all have zero."""
    counts = F.transform(F.map_entries(tiers), lambda e: F.struct(F.coalesce(e["value"][cell], F.lit(0)).cast("long").alias("n"), e["key"].alias("tier")))
    lead = F.array_max(F.filter(counts, lambda x: (x["n"] > 0) & (x["tier"] != "Unknown")))
    return F.coalesce(_text(found, tier=lead["tier"], n=count_text(lead["n"])), F.lit(none))


def _largest_age_group(counts: tuple[str, ...], found: str, none: str) -> Column:
    """`found` with the age bucket that has most records; the older one of equals."""
    groups = F.array(*[F.struct(F.col(c).alias("n"), F.lit(k).alias("k"), F.lit(b).alias("bucket")) for k, (c, b) in enumerate(zip(counts, BUCKETS))])
    lead = F.array_max(groups)
    return F.when(lead["n"] > 0, _text(found, bucket=lead["bucket"], n=count_text(lead["n"]))).otherwise(F.lit(none))


def finding_texts(cohort: str, audience: str) -> Column:
    """The five findings of a cohort and audience, as an array of text.

    Each one states what the client's own figures show, so clients with
    different figures get different findings. Only the internal audience reads about tiers.
    """
    c, total, wrong = F.col, F.col("total"), F.col("wrong_count")
    internal = audience == "internal"
    if cohort == "full":
        ages = _largest_age_group(("under_1", "one_to_2", "two_plus"), "The largest age group is {bucket}, with {n} properties.", "No property has a dated number.")
        action = (
            F.when(c("two_plus") > 0, _text("Refresh due now: {n} of all properties, last looked up two or more years ago.", n=_share(c("two_plus"), total)))
            .when(c("one_to_2") > 0, _text("Refresh due within a year: {n} of all properties.", n=_share(c("one_to_2"), total)))
            .otherwise(F.lit("No refresh is due.")))
        if internal:
            return F.array(
                ages,
                _leading_tier("source_full", "Total", "{tier} supplies more properties than any other source: {n}.", "No property names its source."),
                _leading_tier("source_full", BUCKETS[0], "Among data under a year old, {tier} leads with {n} properties.", "No named source has data under a year old."),
                _leading_tier("source_full", BUCKETS[2], "Among data of two years and more, {tier} leads with {n} properties.", "No named source has data of two years and more."),
                action)
        return F.array(
            ages,
            _text("Looked up within the last year: {n}.", n=_share(c("under_1"), total)),
            _text("Looked up one to two years ago: {n}.", n=_share(c("one_to_2"), total)),
            _text("Without any dated number: {n}.", n=_share(total - c("under_1") - c("one_plus"), total)),
            action)
    rate = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    aged, portfolio = rate(c("w_one_plus"), c("w_one_plus") + c("w_under_1")), rate(c("one_plus"), c("one_plus") + c("under_1"))
    shares = {"wrong": F.concat(fixed_text(aged * 100, 1), F.lit("%")), "all": F.concat(fixed_text(portfolio * 100, 1), F.lit("%"))}
    findings = F.array(
        _text("{n} of {total} properties have a wrong number on record.", n=_share(wrong, total), total=count_text(total)),
        _largest_age_group(("w_under_1", "w_one_to_2", "w_two_plus"), "Their largest age group is {bucket}: {n}.", "None of them is dated."),
        # Both shares are of dated properties, each aged by its own oldest number.
        F.when(aged > portfolio, _text("Wrong numbers are older than the rest: {wrong} of them date from over a year ago, but {all} of all properties.", **shares))
        .when(aged < portfolio, _text("Wrong numbers are newer than the rest: {wrong} of them date from over a year ago, but {all} of all properties.", **shares))
        .otherwise(_text("Wrong numbers are as old as the rest: {wrong} of them date from over a year ago.", **shares)),
        _leading_tier("source_wrong", "Total", "No named source has more wrong numbers than {tier}: {n}.", "No wrong number names its source.") if internal
        else _text("Wrong numbers of two years and more: {n}.", n=_share(c("w_two_plus"), wrong)),
        F.when(c("w_one_plus") >= c("w_under_1"), _text("A new lookup is worth most for the {n} that are over a year old.", n=count_text(c("w_one_plus"))))
        .otherwise(_text("Check where the {n} wrong numbers from the last year came from.", n=count_text(c("w_under_1")))),
    )
    return F.when(wrong > 0, findings).otherwise(F.array(_text("None of {total} properties has a wrong number on record.", total=count_text(total))))


def _figures(spark: SparkSession, base_dir: str, config: FreshnessConfig) -> DataFrame:
    return report_figures(metrics_records(properties(spark, base_dir, config)))


def finding_rows(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The numbered findings per client, cohort and audience (one notice when there are no wrong numbers)."""
    fig = _figures(spark, base_dir, config)
    sets = F.array(*[
        F.struct(F.lit(cohort).alias("cohort"), F.lit(aud).alias("audience"), finding_texts(cohort, aud).alias("texts"))
        for cohort in ("full", "wrong") for aud in AUDIENCES
    ])
    per_set = fig.select("client", F.explode(sets).alias("s")).select("client", "s.*")
    return per_set.select("client", "cohort", "audience", F.posexplode("texts").alias("pos", "text")).select(
        "client", "cohort", "audience", (F.col("pos") + 1).cast("int").alias("finding_no"), "text"
    )


def _age_block(dist: str) -> list[Column]:
    counts = [F.coalesce(F.try_element_at(F.col(dist), F.lit(b)), F.lit(0)).cast("long") for b in BUCKETS]
    dated = counts[0] + counts[1] + counts[2]
    rows = [sheet_row("Data age", "Properties", "Share")]
    for b, n in zip(BUCKETS, counts):
        share = F.when(dated == 0, F.lit("0.0%")).otherwise(_pct1(n, dated))
        rows.append(sheet_row(f" {b} ", count_text(n), share))
    rows.append(sheet_row("Total", count_text(dated), F.lit("100.0%")))
    return rows


def _source_block(m: str) -> Column:
    entries = F.map_entries(F.col(m))

    def order(a: Column, b: Column) -> Column:
        ta, tb = a["value"]["Total"], b["value"]["Total"]
        return (F.when(ta > tb, F.lit(-1)).when(ta < tb, F.lit(1))
                .when(a["key"] < b["key"], F.lit(-1)).when(a["key"] > b["key"], F.lit(1)).otherwise(F.lit(0)))

    ranked = F.array_sort(entries, order)
    tier_rows = F.transform(ranked, lambda e: sheet_row(
        e["key"], count_text(e["value"][BUCKETS[0]]), count_text(e["value"][BUCKETS[1]]),
        count_text(e["value"][BUCKETS[2]]), count_text(e["value"]["Total"]),
    ))

    def col_sum(cell: str) -> Column:
        return F.aggregate(ranked, F.lit(0).cast("long"), lambda a, e: a + F.coalesce(e["value"][cell], F.lit(0)))

    head = F.array(sheet_row("SOURCE", *BUCKETS, "Total"))
    total = F.array(sheet_row("Total", *[count_text(col_sum(x)) for x in (*BUCKETS, "Total")]), blank())
    return F.concat(head, tier_rows, total)


def sheet_rows(audience: str, sheet: str, as_of_date: str) -> Column:
    """All rows of one sheet for the current client record."""
    c, t = F.col, F.col("total")
    title = sheet_row(F.concat(c("client"), F.lit(" – Numbers Analysis Report")))
    range_text = F.concat(F.lit("Generated " + as_of_date + "   ·   Data range: "),
                          F.coalesce(c("range_start"), F.lit("?")), F.lit(" to "), F.coalesce(c("range_end"), F.lit("?")))
    head = [title, sheet_row(range_text), blank()]
    internal = audience == "internal"
    numbered = F.transform(
        finding_texts("full" if sheet == FULL_SHEET else "wrong", audience),
        lambda x, i: sheet_row(F.concat((i + 1).cast("string"), F.lit(". "), x)),
    )
    if sheet == FULL_SHEET:
        summary = [
            sheet_row("Total properties in portfolio", t),
            sheet_row("Properties with data 1+ years old", count_pct_text(c("one_plus"), t)),
            sheet_row("Properties with data 2+ years old", count_pct_text(c("two_plus"), t)),
            sheet_row("Wrong-number properties",
                      F.concat(count_text(c("wrong_count")), F.lit("  ("), fixed_text(pct(c("wrong_count"), t), 1),
                               F.lit("% of portfolio)"))),
            blank(),
        ]
        body = F.array(*head, *summary, *_age_block("age_dist"), blank())
        middle = _source_block("source_full") if internal else F.array().cast(ROWS_TYPE)
        return F.concat(body, middle, F.array(sheet_row("Key findings")), numbered)
    w = c("wrong_count")
    summary = [
        sheet_row("Wrong-number properties", w),
        sheet_row("Share of portfolio", F.concat(fixed_text(pct(w, t), 2), F.lit("%  ("), count_text(w), F.lit(" of "),
                                                 count_text(t), F.lit(")"))),
        sheet_row("With data 1+ years old", count_pct_text(c("w_one_plus"), w)),
        sheet_row("With data 2+ years old", count_pct_text(c("w_two_plus"), w)),
        blank(),
    ]
    body = F.array(*head, *summary, *_age_block("wrong_age_dist"), blank())
    middle = _source_block("source_wrong") if internal else F.array().cast(ROWS_TYPE)
    full = F.concat(body, middle, F.array(sheet_row("Key findings")), numbered)
    return F.when(w > 0, full).otherwise(
        F.array(*head, sheet_row("Wrong-number properties", w), blank(), sheet_row(NO_WRONG_NOTICE))
    )


def portfolio_report_rows(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole report job: each client's two-sheet report for both audiences, as report rows."""
    fig = _figures(spark, base_dir, config)
    sheets = F.array(*[
        F.struct(F.lit(aud).alias("audience"), F.lit(sheet).alias("sheet"),
                 sheet_rows(aud, sheet, config.as_of_date).alias("rows"))
        for aud in AUDIENCES for sheet in (FULL_SHEET, WRONG_SHEET)
    ])
    per_sheet = fig.select("client", F.explode(sheets).alias("s")).select("client", "s.*")
    return per_sheet.select("client", "audience", "sheet", F.posexplode("rows").alias("row_no", "r")).select(
        "client", "audience", "sheet", F.col("row_no").cast("int"), "r.c0", "r.c1", "r.c2", "r.c3", "r.c4"
    )


# --- book diagnosis ---

def _metric_rows(df: DataFrame, section: str, audiences: tuple[str, ...]) -> DataFrame:
    """Unpivot a one-row-per-item table of text columns into (audience, section, metric, value)."""
    value_cols = [c for c in df.columns if c != "item"]
    long = df.select("item", F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in value_cols
    ])).alias("kv"))
    named = long.select(
        F.when(F.col("item").isNull(), F.col("kv.name")).otherwise(F.concat(F.col("item"), F.lit("."), F.col("kv.name")))
        .alias("metric"),
        F.col("kv.value").alias("value"),
    )
    aud = F.explode(F.array(*[F.lit(a) for a in audiences])).alias("audience")
    return named.select(aud, F.lit(section).alias("section"), "metric", "value")


def book_diagnosis(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole book job: the cross-client diagnosis for both audiences as (audience, section, metric, value).

    Both audiences see the age mix and the wrong-number figures, of the whole
    book and of each client, and how many clients track call outcomes. Who does not track them,
    tiers, the refresh priority list and the recovery estimate are internal only.
    """
    m = snapshots(spark, base_dir, config)
    both = AUDIENCES
    ages = age_totals(m).select(
        F.lit(None).cast("string").alias("item"), "client_count",
        count_text(F.col("total")).alias("total"),
        F.concat(fixed_text(F.col("total") / F.lit(1_000_000.0), 2), F.lit("M")).alias("total_millions"),
        *[count_pct_text(F.col(x), F.col("total")).alias(x) for x in ("under_1", "one_to_2", "two_plus", "one_plus")],
    )
    tracked = m.where(tracking())
    wrong = tracked.agg(
        F.count(F.lit(1)).alias("tracked_clients"),
        F.coalesce(F.sum("wrong_count"), F.lit(0)).alias("wrong_total"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("wrong_base"),
    ).select(
        F.lit(None).cast("string").alias("item"), "tracked_clients", count_text(F.col("wrong_total")).alias("wrong_total"),
        count_text(F.col("wrong_base")).alias("wrong_base"),
        F.concat(fixed_text(pct(F.col("wrong_total"), F.col("wrong_base")), 2), F.lit("%")).alias("wrong_rate"),
    )
    untracked = ~tracking()
    gap = m.agg(
        F.count_if(~untracked).alias("tracked"), F.count(F.lit(1)).alias("all_clients"),
        F.count_if(untracked).alias("untracked_clients"),
        F.coalesce(F.sum(F.when(untracked, F.col("total"))), F.lit(0)).alias("untracked_total"),
        F.sum("total").alias("book_total"),
        F.array_join(F.array_sort(F.collect_list(F.when(untracked, F.col("client")))), ", ").alias("untracked_names"),
    )
    coverage = gap.select(
        F.lit(None).cast("string").alias("item"),
        F.concat(F.col("tracked").cast("string"), F.lit(" of "), F.col("all_clients").cast("string")).alias("tracking"),
    )
    volume = gap.select(
        F.lit(None).cast("string").alias("item"), "untracked_clients", "untracked_names",
        count_pct_text(F.col("untracked_total"), F.col("book_total")).alias("untracked_total"),
    )
    tiers = source_age(m).select(
        F.col("tier").alias("item"), count_text(F.col("total")).alias("total"),
        F.concat(fixed_text(F.col("share_pct"), 1), F.lit("%")).alias("share"),
        count_text(F.col("two_plus")).alias("two_plus"),
    )
    per_tier = source_age(m).where(F.col("tier") != "Total")

    def tier_sum(tiers_: tuple[str, ...], col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("tier").isin(list(tiers_)), F.col(col))), F.lit(0))

    conc = with_scalars(per_tier.agg(
        tier_sum(("T1",), "total").alias("t1"), tier_sum(("T1",), "one_to_2").alias("t1_o2"),
        tier_sum(("T1",), "two_plus").alias("t1_tp"), tier_sum(("T3", "T6", "T8"), "total").alias("newer"),
        tier_sum(("T1", "T2", "Unknown"), "two_plus").alias("legacy"), tier_sum(("Unknown",), "total").alias("unknown"),
    ), age_totals(m).select(F.col("total").alias("book"), F.col("two_plus").alias("book_tp"))).select(
        F.lit(None).cast("string").alias("item"),
        F.concat(fixed_text(pct(F.col("t1"), F.col("book")), 1), F.lit("%")).alias("t1_share"),
        F.concat(fixed_text(pct(F.col("t1_o2") + F.col("t1_tp"), F.col("t1")), 1), F.lit("%")).alias("t1_one_plus"),
        count_text(F.col("newer")).alias("newer_tiers_total"),
        F.concat(fixed_text(pct(F.col("legacy"), F.col("book_tp")), 1), F.lit("%")).alias("legacy_two_plus"),
        count_pct_text(F.col("unknown"), F.col("book")).alias("unattributed"),
    )
    top = with_bucket_counts(m).orderBy(F.desc("two_plus"), F.asc("client")).limit(6)
    priority = top.select(
        F.col("client").alias("item"), count_text(F.col("two_plus")).alias("two_plus"),
        F.concat(fixed_text(pct(F.col("two_plus"), F.col("total")), 1), F.lit("%")).alias("share"),
    )
    recovery = age_totals(m).select(
        F.lit(None).cast("string").alias("item"),
        count_text(F.floor(F.col("two_plus") * F.lit(config.recovery_rate))).alias("recoverable"),
    )
    client_ages = with_bucket_counts(m).select(
        F.col("client").alias("item"), count_text(F.col("total")).alias("total"),
        *[count_pct_text(F.col(x), F.col("total")).alias(x) for x in ("under_1", "one_to_2", "two_plus")],
    )
    client_rates = tracked.select(
        F.col("client").alias("item"), count_text(F.col("wrong_count")).alias("wrong_count"),
        F.concat(fixed_text(pct(F.col("wrong_count"), F.col("total")), 2), F.lit("%")).alias("wrong_rate"),
    )
    parts = [
        _metric_rows(ages, "age_mix", both),
        _metric_rows(client_ages, "client_ages", both),
        _metric_rows(client_rates, "client_wrong_rates", both),
        _metric_rows(wrong, "wrong_numbers", both),
        _metric_rows(coverage, "tracking", both),
        _metric_rows(volume, "untracked_volume", ("internal",)),
        _metric_rows(tiers, "sources", ("internal",)),
        _metric_rows(conc, "concentration", ("internal",)),
        _metric_rows(priority, "refresh_priority", ("internal",)),
        _metric_rows(recovery, "recovery", ("internal",)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
