"""Source-tier attribution as Column expressions.

The alias and launch-floor rule tables are small configuration. They are turned
into map literals, so attribution runs inside whole-stage codegen with no join
at all. An alias table too large for that is joined instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tag markers that name a tier, tested in this order on lower-cased tags:
# (markers, tier, whether the tier's launch floor applies).
TAG_RULES = (
    (("t1.2",), "T6", True),
    (("t8",), "T8", True),
    (("t6",), "T6", True),
    (("tier 3", "t3"), "T3", True),
    (("t2",), "T2", False),
    (("t1", "tier 1", "tier1"), "T1", False),
)

# Markers that the whole-word variant matches only as whole words.
WHOLE_WORD_MARKERS = ("t8", "t6", "t2")
WORD_CHAR = r"[\p{L}\p{Nd}_]"
NON_WORD_CHAR = r"[^\p{L}\p{Nd}_]"


@dataclass(frozen=True)
class TierRules:
    """Exact SOURCE aliases and tier launch floors.

    alias_table (alias, alias_tier; aliases unique) takes the place of `aliases` where it is given.
    """

    aliases: dict[str, str]
    floors: dict[str, dt.date]
    alias_table: DataFrame | None = None

    def alias_map(self) -> Column:
        if not self.aliases:
            return F.create_map().cast("map<string,string>")
        return F.create_map(*[F.lit(x) for kv in sorted(self.aliases.items()) for x in kv])

    def floor_map(self) -> Column:
        if not self.floors:
            return F.create_map().cast("map<string,timestamp_ntz>")
        items = []
        for tier, day in sorted(self.floors.items()):
            items += [F.lit(tier), F.lit(day).cast("timestamp_ntz")]
        return F.create_map(*items)

    def allowed(self, tier: Column, d: Column) -> Column:
        """True when a tier may date from d: no floor, no date, or d on or after the floor."""
        floor = F.try_element_at(self.floor_map(), tier)
        return floor.isNull() | d.isNull() | (d >= floor)

    def allowed_fixed(self, tier: str, d: Column) -> Column:
        floor = self.floors.get(tier)
        if floor is None:
            return F.lit(True)
        return d.isNull() | (d >= F.lit(floor).cast("timestamp_ntz"))


def whole_word(text: Column, marker: str) -> Column:
    return text.rlike(f"(^|{NON_WORD_CHAR}){marker}({NON_WORD_CHAR}|$)")


def tier_from_tags(tags_lower: Column, d: Column, rules: TierRules, whole_words: bool = False) -> Column:
    """First tag rule that holds on the lower-cased tags and passes the floor; else null."""
    t = tags_lower
    expr = None
    for markers, tier, floored in TAG_RULES:
        hit = None
        for m in markers:
            test = whole_word(t, m) if (whole_words and m in WHOLE_WORD_MARKERS) else t.contains(m)
            hit = test if hit is None else (hit | test)
        cond = hit & rules.allowed_fixed(tier, d) if floored else hit
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr


def resolve_tier(
    alias_tier: Column, tags_lower: Column, d: Column, rules: TierRules, whole_words: bool = False
) -> Column:
    """Tier of a number: its exact-alias tier if allowed on d, else from tags, else 'Unknown'.

    alias_tier is the alias-map lookup of SOURCE (see TierRules.alias_map),
    tags_lower the lower-cased tags; pass column references.
    """
    guarded = F.when(alias_tier.isNotNull() & rules.allowed(alias_tier, d), alias_tier)
    return F.coalesce(guarded, tier_from_tags(tags_lower, d, rules, whole_words), F.lit("Unknown"))
